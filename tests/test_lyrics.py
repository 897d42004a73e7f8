"""Lyrics jobs against plain-Python versions of their rules."""

import math
import os
import re
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from songledger.plans import lyrics as L
from tests.oracle import assert_same_rows


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def toks(text):
    return re.sub(r"[^a-z\s]", "", text.lower()).split()


def has_text(v):
    return isinstance(v, str) and v != ""


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_polarity_valence_label(spark, folder):
    lyr, lex = _read(folder, "lyrics_corpus"), _read(folder, "lexicon").set_index("word")
    pol, val, lab = [], [], []
    for r in lyr.itertuples():
        if not has_text(r.lyrics):
            pol.append((r.track_id, None, None, None))
            val.append((r.track_id, None, None, None, None))
            lab.append((r.track_id, None, None))
            continue
        t = toks(r.lyrics)
        ps = [lex.at[w, "polarity"] for w in t if w in lex.index and not pd.isna(lex.at[w, "polarity"])]
        ss = [lex.at[w, "subjectivity"] for w in t if w in lex.index and not pd.isna(lex.at[w, "subjectivity"])]
        p = sum(ps) / len(ps) if ps else 0.0
        pol.append((r.track_id, p, sum(ss) / len(ss) if ss else 0.0, len(ps)))
        v = [0.0 if w not in lex.index or pd.isna(lex.at[w, "valence"]) else lex.at[w, "valence"] for w in t]
        s = sum(v)
        n = len(v)
        val.append((r.track_id, sum(x < 0 for x in v) / n if n else None, sum(x == 0 for x in v) / n if n else None,
                    sum(x > 0 for x in v) / n if n else None, s / math.sqrt(s * s + 15)))
        label = ("Very Negative" if p <= -0.5 else "Negative" if p < 0 else "Neutral" if p == 0
                 else "Very Positive" if p >= 0.5 else "Positive")
        lab.append((r.track_id, p, label))
    assert_same_rows(L.sentiment_polarity(spark, folder), pol)
    assert_same_rows(L.sentiment_valence(spark, folder), val)
    assert_same_rows(L.sentiment_label(spark, folder), lab)


def test_keyword_genres_and_weights(spark, folder):
    lyr, genres = _read(folder, "lyrics_corpus"), _read(folder, "genres")
    kg, rw = [], []
    for r in lyr.itertuples():
        text = r.lyrics.lower() if has_text(r.lyrics) else None
        kept = []
        if text is not None:
            for g in genres.itertuples():
                hits = sum(1 for k in set(g.keywords) if k in text)
                if hits >= g.min_hits:
                    kept.append((g.genre, hits))
        kg.append((r.track_id, [g for g, _ in kept], [h for _, h in kept]))
        labels = [g for g, _ in kept][:3]
        if not labels:
            rw.append((r.track_id, "Unknown", 1, 100.0))
            continue
        n = len(labels)
        w = [max(10.0, round(100 * (n - i) / (n * (n + 1) / 2), 2)) for i in range(n)]
        w[0] = round(100 - sum(w[1:]), 2)
        rw += [(r.track_id, g, i + 1, w[i]) for i, g in enumerate(labels)]
    assert_same_rows(L.keyword_genres(spark, folder), kg)
    assert_same_rows(L.rank_weights(spark, folder), rw)


def test_prototype_similarity(spark, folder):
    lyr, genres = _read(folder, "lyrics_corpus"), _read(folder, "genres")
    want = []
    for r in lyr.itertuples():
        e = np.asarray(r.embedding, dtype=float)
        sims = []
        for g in genres.itertuples():
            if len(g.prototypes) == 0:
                continue
            cs = [float(e @ np.asarray(p, dtype=float) / (np.linalg.norm(e) * np.linalg.norm(np.asarray(p, dtype=float))))
                  for p in g.prototypes]
            sims.append((g.genre, sum(cs) / len(cs)))
        top = sorted(sims, key=lambda x: (-x[1], x[0]))[:3]
        w = [round(s * 100, 2) for _, s in top]
        w[0] = round(100 - sum(w[1:]), 2)
        want += [(r.track_id, i + 1, g, s, w[i]) for i, (g, s) in enumerate(top)]
    got = L.prototype_similarity(spark, folder)
    assert_same_rows(got.select("track_id", "rank", "genre"), [x[:3] for x in want])
    assert_same_rows(got, want)


def test_theme_words(spark, folder):
    lyr, lex = _read(folder, "lyrics_corpus"), _read(folder, "lexicon").set_index("word")
    parts = {"NN": "noun", "NNS": "noun", "VB": "verb", "VBD": "verb", "JJ": "adjective"}
    want = []
    for r in lyr.itertuples():
        t = toks(r.lyrics) if has_text(r.lyrics) else []
        kept = [w for w in t if not (w in lex.index and lex.at[w, "stop"])]
        rows = []
        for part in ("noun", "verb", "adjective"):
            words = [w for w in kept if parts.get(lex.at[w, "tag"] if w in lex.index else "NN") == part]
            c = Counter(words)
            first = {}
            for i, w in enumerate(words):
                first.setdefault(w, i)
            top = sorted(c, key=lambda w: (-c[w], first[w]))[:5]
            rows += [(r.track_id, part, i + 1, w, c[w], f"{w} ({c[w]})", 20.0) for i, w in enumerate(top)]
        want += rows or [(r.track_id, "none", 1, None, None, "Undefined Themes", 100.0)]
    assert_same_rows(L.theme_words(spark, folder), want)


def test_linguistic_features(spark, folder):
    lyr, lex = _read(folder, "lyrics_corpus"), _read(folder, "lexicon").set_index("word")
    pol = {r["track_id"]: r["polarity"] for r in L.sentiment_polarity(spark, folder).collect()}
    want = []
    for r in lyr.itertuples():
        t = toks(r.lyrics) if has_text(r.lyrics) else []
        if not t:
            want.append((r.track_id, None, None, None, None, None, None))
            continue
        tags = [lex.at[w, "tag"] if w in lex.index else "NN" for w in t]
        n = len(t)
        want.append((r.track_id, sum(x.startswith("VB") for x in tags) / n, sum(x.startswith("NN") for x in tags) / n,
                     sum(x.startswith("JJ") for x in tags) / n, sum(map(len, t)) / n, len(set(t)) / n,
                     pol[r.track_id]))
    assert_same_rows(L.linguistic_features(spark, folder), want)


def slug(x):
    x = "".join(c for c in unicodedata.normalize("NFKD", x) if not unicodedata.combining(c))
    x = re.sub(r"[^\w\s-]|_", "", x)
    return x.lower().strip()


def test_lookup_urls(spark, folder):
    lyr = _read(folder, "lyrics_corpus")
    want = []
    for r in lyr.itertuples():
        if r.artist is None or r.title is None:
            continue
        text = slug(r.artist) + " " + slug(r.title)
        for rank, t in enumerate([text.replace(" ", "-"), text, text.replace(" ", "")], start=1):
            want.append((r.track_id, rank, f"https://lyrics.example/{t}-lyrics"))
    assert_same_rows(L.lyrics_lookup_urls(spark, folder), want)


def test_genre_classifier_quality(spark, sf001):
    preds = L.genre_classifier(spark, sf001)
    lyr = _read(sf001, "lyrics_corpus")
    rows = preds.collect()
    by_track = {}
    for r in rows:
        by_track.setdefault(r["track_id"], []).append((r["rank"], r["genre"], r["probability"]))
    labelled = lyr[lyr.lyrics.map(has_text)]
    assert set(by_track) == set(labelled.track_id)
    for v in by_track.values():
        v.sort()
        probs = [p for _, _, p in v]
        assert [k for k, _, _ in v] == [1, 2, 3]
        assert all(0 <= p <= 1 for p in probs) and probs == sorted(probs, reverse=True) and sum(probs) <= 1 + 1e-9
    truth = labelled[labelled.genre.notna()]
    hits = sum(by_track[t][0][1] == g for t, g in zip(truth.track_id, truth.genre))
    assert hits / len(truth) >= 0.5


def test_extract_lyrics_picks_best_rank(spark):
    from songledger.functions.html import lyrics_text
    # made-up page markup for the test
    page = ('<div data-lyrics-container="true">a<br/>b<div class="ad">x</div></div>'
            '<div class="lyrics">other</div><div data-lyrics-container="true">c</div>')
    assert lyrics_text(page) == "a\nb\nx\nc"
    assert lyrics_text('<div class="lyrics song">  </div><div class="Lyrics__Container">z</div>') == "z"
    assert lyrics_text("<p>nothing</p>") is None
    spread = '<div class="lyrics">\n  First line <br>\n\n<b> </b>Second line\n</div>'
    assert lyrics_text(spread) == "First line\nSecond line"
    assert lyrics_text('<div class="lyrics">I <3 you &amp; me\n\nalways<!-- ad -->now</div>after') == "I <3 you & me\nalways\nnow"


def test_slug_matches_unicode_nfkd(spark):
    from pyspark.sql import functions as F

    from songledger.functions.text import slug as spark_slug
    # made-up names mixing accents, ligatures, fractions, enclosed numbers, symbols
    names = ["Beyoncé Knowles", "Sigur Rós", "ﬁnal ½ Mix", "Ⅻ ① Band", "  Zoë — “Quoted” ", "Mötley Crüe",
             "Ĳssel ŉ", "Ｆｕｌｌ Ｗｉｄｔｈ", "a_b-c", "Ǆ ǅ ǆ", "Ωmega Ψ", "Ёлка", "x²³"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
           .select(spark_slug(F.col("n"))).collect()]
    assert got == [slug(n) for n in names]


@pytest.mark.parametrize("job,sql", [(L.sentiment_polarity, L.SENTIMENT_POLARITY_SQL),
                                     (L.sentiment_valence, L.SENTIMENT_VALENCE_SQL),
                                     (L.sentiment_label, L.SENTIMENT_LABEL_SQL)])
def test_sentiment_matches_result_sql(spark, folder, job, sql):
    from tests.oracle import assert_matches_sql
    assert_matches_sql(job(spark, folder), sql, folder)


def test_tag_table_weights(spark, sf001):
    tags = {r["track_id"]: r for r in L.lyrics_tagging(spark, sf001).collect()}
    themes = L.theme_words(spark, sf001).collect()
    parts = Counter((r["track_id"], r["part"]) for r in themes if r["part"] != "none")
    kg = {r["track_id"]: r["genres"] for r in L.keyword_genres(spark, sf001).collect()}
    for tid, row in tags.items():
        if row["lyrics_source"] != "corpus":
            continue
        want = {name: 20.0 * parts[(tid, part)] for part, name in
                [("noun", "Nouns"), ("verb", "Verbs"), ("adjective", "Descriptors")] if parts[(tid, part)]}
        p = row["polarity"]
        if p is not None and p > 0.5:
            want["Positive Emotional Themes"] = round(p * 50, 2)
        elif p is not None and p < -0.5:
            want["Negative Emotional Themes"] = round(abs(p) * 50, 2)
        assert row["theme_weights"] == (want or {"Undefined Themes": 100.0})
        g = kg[tid]
        n = len(g)
        lead = {x: 70.0 if x == "Hip Hop" else round((n - i) / (n * (n + 1) / 2) * 30, 2) for i, x in enumerate(g)}
        assert {k: round(v, 2) for k, v in row["keyword_genre_weights"].items()} == lead


def _separable_corpus(folder):
    """Made-up corpus for the test: three genres with disjoint vocabularies."""
    import random
    random.seed(3)
    vocab = {"Folk": ["river", "meadow", "fiddle", "harvest", "cottage", "lantern"],
             "Electronic": ["synth", "laser", "circuit", "neon", "voltage", "pulse"],
             "Blues": ["whiskey", "sorrow", "train", "midnight", "guitar", "rain"]}
    rows = []
    for g, words in vocab.items():
        for i in range(40):
            text = "\n".join(" ".join(random.choice(words) for _ in range(8)) for _ in range(6))
            rows.append((f"{g[:2]}{i:03d}", "Artist", f"Title {i}", text, g, [0.0] * 32))
    pd.DataFrame(rows, columns=["track_id", "artist", "title", "lyrics", "genre", "embedding"]) \
        .to_parquet(os.path.join(folder, "lyrics_corpus.parquet"))
    words = sorted({w for ws in vocab.values() for w in ws})
    pd.DataFrame({"word": words, "tag": ["NN"] * len(words), "polarity": [0.0] * len(words),
                  "subjectivity": [0.0] * len(words), "valence": [0.0] * len(words),
                  "stop": [False] * len(words)}).to_parquet(os.path.join(folder, "lexicon.parquet"))
    return {r[0]: r[4] for r in rows}


def test_cluster_themes_separates_vocabularies(spark, tmp_path):
    truth = _separable_corpus(str(tmp_path))
    got = {r["track_id"]: r["cluster"] for r in L.cluster_themes(spark, str(tmp_path)).collect()}
    assert set(got) == set(truth)
    by_genre = {}
    for tid, g in truth.items():
        by_genre.setdefault(g, set()).add(got[tid])
    assert all(len(c) == 1 for c in by_genre.values())
    assert len({next(iter(c)) for c in by_genre.values()}) == 3


def test_genre_classifier_on_separable_data(spark, tmp_path):
    truth = _separable_corpus(str(tmp_path))
    top = {r["track_id"]: r["genre"] for r in L.genre_classifier(spark, str(tmp_path)).collect() if r["rank"] == 1}
    assert sum(top[t] == g for t, g in truth.items()) / len(truth) >= 0.95


@pytest.mark.parametrize("job,sql", [(L.keyword_genres, L.KEYWORD_GENRES_SQL), (L.rank_weights, L.RANK_WEIGHTS_SQL)])
def test_genre_lists_match_result_sql(spark, folder, job, sql):
    from tests.oracle import assert_matches_sql
    assert_matches_sql(job(spark, folder), sql, folder)


def test_theme_words_match_result_sql(spark, folder):
    from tests.oracle import assert_matches_sql
    assert_matches_sql(L.theme_words(spark, folder), L.THEME_WORDS_SQL, folder)
