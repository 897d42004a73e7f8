"""Lyrics corpus analytics as Spark operators.

Lexicons, word tags, genre keywords and genre prototype embeddings are input
tables.  Documents are hash-partitioned by track once; tokens are exploded
inside each partition and joined to the lexicon,
so every later per-track aggregate or window reuses that partitioning and
adds no shuffle.  Every task holds the genre reference table, and searches
all keywords or compares all prototypes of it at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songledger.functions.text import word_tokens

NOUN_TAGS = ["NN", "NNS"]
VERB_TAGS = ["VB", "VBD"]
ADJ_TAGS = ["JJ"]
DEFAULT_TAG = "NN"


def documents(lyrics: DataFrame, key: str = "track_id", text: str = "lyrics") -> DataFrame:
    """(track_id, lyrics) hash-partitioned by track."""
    return lyrics.select(F.col(key).alias("track_id"), F.col(text).alias("lyrics")).repartition("track_id")


def has_text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def tokens(docs: DataFrame) -> DataFrame:
    """One row per token: track_id, pos (from 0), token."""
    return docs.select("track_id", F.posexplode(word_tokens("lyrics")).alias("pos", "token"))


def tagged_tokens(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokens with the lexicon's tag (``NN`` if absent), scores and stop flag."""
    lex = lexicon.select(F.col("word").alias("token"), "tag", "polarity", "subjectivity", "valence", "stop")
    return (tokens(docs).join(lex, "token", "left")
            .withColumn("tag", F.coalesce("tag", F.lit(DEFAULT_TAG)))
            .withColumn("stop", F.coalesce("stop", F.lit(False))))


def polarity(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean lexicon polarity and subjectivity over scored tokens (0 when
    none); null for tracks with null or empty lyrics."""
    agg = (tagged_tokens(docs, lexicon).groupBy("track_id")
           .agg(F.avg("polarity").alias("p"), F.avg("subjectivity").alias("s"),
                F.count("polarity").alias("n")))
    ok = has_text("lyrics")
    return (docs.join(agg, "track_id", "left")
            .select("track_id",
                    F.when(ok, F.coalesce("p", F.lit(0.0))).alias("polarity"),
                    F.when(ok, F.coalesce("s", F.lit(0.0))).alias("subjectivity"),
                    F.when(ok, F.coalesce("n", F.lit(0)).cast("bigint")).alias("scored_tokens")))


def valence(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Shares of negative, neutral and positive tokens and the compound
    score ``s / sqrt(s^2 + 15)`` of the summed valence."""
    t = tagged_tokens(docs, lexicon).withColumn("v", F.coalesce("valence", F.lit(0.0)))
    agg = t.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"),
        F.count_if(F.col("v") > 0).alias("npos"), F.count_if(F.col("v") < 0).alias("nneg"))
    ok = has_text("lyrics")
    n = F.col("n").cast("double")
    s = F.coalesce(F.col("s"), F.lit(0.0))
    neg, pos = F.col("nneg") / n, F.col("npos") / n
    return (docs.join(agg, "track_id", "left")
            .select("track_id",
                    F.when(ok, neg).alias("neg"),
                    F.when(ok, (F.col("n") - F.col("npos") - F.col("nneg")) / n).alias("neu"),
                    F.when(ok, pos).alias("pos"),
                    F.when(ok, s / F.sqrt(s * s + F.lit(15.0))).alias("compound")))


def sentiment_label(p: Column) -> Column:
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p <= -0.5, "Very Negative").when(p < 0, "Negative").when(p == 0, "Neutral")
            .when(p >= 0.5, "Very Positive").otherwise("Positive"))


# --- genres ---------------------------------------------------------------------------

def genre_rows(genres: DataFrame) -> list:
    """The rows of the genre reference table in table order."""
    ordered = genres.withColumn("_order", F.monotonically_increasing_id())
    return [r.asDict() for r in ordered.orderBy("_order").collect()]


HITS = "array<struct<genre:string,hits:int,min_hits:int>>"


def keyword_hits(lyrics: Column, rows: list) -> Column:
    """Array of (genre, hits, min_hits) for genres with hits >= min_hits, in
    table order; hits counts distinct keywords found as substrings.

    One pass over a text finds the keywords of all genres (Aho-Corasick), so
    the number of genres hardly matters.
    """
    owners: dict[str, list[int]] = {}
    for i, g in enumerate(rows):
        for keyword in set(g["keywords"] or []) - {None}:
            owners.setdefault(keyword, []).append(i)
    least = [g["min_hits"] for g in rows]
    always = Counter(owners.pop("", []))  # every text holds the empty keyword
    undemanding = {i for i, n in enumerate(least) if n is not None and n <= 0}

    @F.arrow_udf(HITS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        words = ahocorasick.Automaton()
        for keyword in owners:
            words.add_word(keyword, keyword)
        if owners:
            words.make_automaton()
        for texts in batches:
            found = []
            for text in texts.to_pylist():
                hits = Counter(always)
                for keyword in {k for _, k in words.iter(text)} if owners and text else ():
                    hits.update(owners[keyword])
                found.append([{"genre": rows[i]["genre"], "hits": hits[i], "min_hits": least[i]}
                              for i in sorted(hits.keys() | undemanding) if least[i] is not None and hits[i] >= least[i]])
            yield pa.array(found, pa.list_(pa.struct([("genre", pa.string()), ("hits", pa.int32()), ("min_hits", pa.int32())])))

    return F.when(has_text(lyrics), search(F.lower(lyrics))).otherwise(F.array().cast(HITS))


def rank_weight_array(labels: Column, floor: float = 10.0) -> Column:
    """Weights of ranked labels: label i of n gets
    ``max(floor, 100 (n - i) / (n (n + 1) / 2))`` to 2 places, the first
    adjusted so they total 100."""
    n = F.size(labels)
    raw = F.transform(labels, lambda g, i: F.greatest(
        F.lit(floor), F.round(F.lit(100.0) * (n - i) / (n * (n + 1) / 2.0), 2)))
    rest = F.aggregate(F.slice(raw, F.lit(2), F.size(raw)), F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(raw, lambda w, i: F.when(i == 0, F.round(F.lit(100.0) - rest, 2)).otherwise(w))


#: Similarities computed at a time.
SIMILARITIES = 4_000_000


def prototype_ranking(embedding: Column, rows: list, k: int = 3) -> Column:
    """Top ``k`` genres by mean cosine of the embedding to each genre's
    prototypes (genres without prototypes skipped), ties by genre name: an
    array of (genre, similarity) structs, best first.

    The mean cosine is the product with one vector per genre, the mean of its
    prototypes' directions, so all genres together are one matrix.  A vector
    of zeros is similar to nothing (0); a null embedding or one of another
    length gives null.
    """
    unit = lambda x: x / np.where(size := np.linalg.norm(x, axis=-1, keepdims=True), size, 1)
    known = sorted((g for g in rows if g["prototypes"]), key=lambda g: g["genre"])
    names = np.array([g["genre"] for g in known], object)
    directions = np.array([unit(np.array(g["prototypes"], float)).mean(axis=0) for g in known]).reshape(len(known), -1)
    size = directions.shape[1] if known else 0

    @F.arrow_udf("array<struct<genre:string,similarity:double>>")
    def rank(vectors: pa.Array) -> pa.Array:
        usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
        own = vectors.filter(usable).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size) if size else np.empty((0, 0))
        ranked = []
        for block in np.array_split(own, 1 + len(own) * len(known) // SIMILARITIES):
            similar, at = unit(block) @ directions.T, np.arange(len(block))
            best = []
            for _ in range(min(k, len(known))):
                first = similar.argmax(axis=1)  # the first of equal ones, in name order
                best.append(list(zip(names[first], similar[at, first].tolist())))
                similar[at, first] = -np.inf
            ranked += [[{"genre": g, "similarity": s} for g, s in row] for row in zip(*best)]
        rest = iter(ranked)
        return pa.array([next(rest, []) if ok else None for ok in usable.to_pylist()], pa.list_(pa.struct([("genre", pa.string()), ("similarity", pa.float64())])))

    return rank(embedding)


def similarity_weights(top: Column) -> Column:
    """Weights of ranked similarities: similarity x 100 to 2 places, the
    first adjusted so the weights total 100."""
    weights = F.transform(top, lambda x: F.round(x["similarity"] * 100.0, 2))
    rest = F.aggregate(F.slice(weights, F.lit(2), F.size(weights)), F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(top, lambda x, i: F.struct(
        x["genre"].alias("genre"), x["similarity"].alias("similarity"),
        F.when(i == 0, F.round(F.lit(100.0) - rest, 2)).otherwise(F.round(x["similarity"] * 100.0, 2))
        .alias("weight")))


# --- themes and linguistic features -------------------------------------------------------

def part_of_speech(tag: Column) -> Column:
    return (F.when(tag.isin(*NOUN_TAGS), "noun").when(tag.isin(*VERB_TAGS), "verb")
            .when(tag.isin(*ADJ_TAGS), "adjective"))


def theme_words(docs: DataFrame, lexicon: DataFrame, top: int = 5) -> DataFrame:
    """Top words per track and part of speech after stop words, ties by
    first position; tracks without a kept word get 'Undefined Themes'."""
    t = tagged_tokens(docs, lexicon).where(~F.col("stop")).withColumn("part", part_of_speech(F.col("tag")))
    counted = (t.where(F.col("part").isNotNull()).groupBy("track_id", "part", "token")
               .agg(F.count(F.lit(1)).alias("count"), F.min("pos").alias("first_pos")))
    w = Window.partitionBy("track_id", "part").orderBy(F.col("count").desc(), F.col("first_pos"))
    ranked = (counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
              .select("track_id", "part", F.col("rank").cast("int").alias("rank"), F.col("token").alias("word"),
                      F.col("count").cast("int").alias("count"),
                      F.format_string("%s (%d)", F.col("token"), F.col("count")).alias("theme"),
                      F.lit(20.0).alias("weight")))
    # Both sides stay partitioned by track, so this join adds no shuffle;
    # tracks without a kept word come out once, with null theme columns.
    joined = docs.select("track_id").join(ranked, "track_id", "left")
    defined = F.col("theme").isNotNull()
    return joined.select(
        "track_id", F.when(defined, F.col("part")).otherwise(F.lit("none")).alias("part"),
        F.when(defined, F.col("rank")).otherwise(F.lit(1)).alias("rank"), "word", "count",
        F.when(defined, F.col("theme")).otherwise(F.lit("Undefined Themes")).alias("theme"),
        F.when(defined, F.col("weight")).otherwise(F.lit(100.0)).alias("weight"))


def linguistic_features(docs: DataFrame, lexicon: DataFrame, polarity_df: DataFrame) -> DataFrame:
    t = tagged_tokens(docs, lexicon)
    agg = t.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("tag").startswith("VB")).alias("nv"),
        F.count_if(F.col("tag").startswith("NN")).alias("nn"),
        F.count_if(F.col("tag").startswith("JJ")).alias("nj"),
        F.avg(F.length("token")).alias("mean_word_length"),
        F.count_distinct("token").alias("nd"))
    n = F.col("n").cast("double")
    has = F.col("n") > 0
    return (docs.select("track_id").join(agg, "track_id", "left").join(polarity_df, "track_id", "left")
            .select("track_id",
                    F.when(has, F.col("nv") / n).alias("verb_share"),
                    F.when(has, F.col("nn") / n).alias("noun_share"),
                    F.when(has, F.col("nj") / n).alias("adj_share"),
                    F.when(has, F.col("mean_word_length")).alias("mean_word_length"),
                    F.when(has, F.col("nd") / n).alias("diversity"),
                    F.when(has, F.col("polarity")).alias("polarity")))


LEAD_GENRE = "Hip Hop"
LEAD_WEIGHT = 70.0
OTHERS_WEIGHT = 30.0


def lead_genre_weights(labels: Column) -> Column:
    """Weights of a track's keyword genres when one genre leads: the lead
    genre (Hip Hop) gets 70, label i (from 0) of n otherwise gets
    ``30 (n - i) / (n (n + 1) / 2)`` to 2 places; no floor, no adjustment.
    A map from genre to weight."""
    n = F.size(labels)
    weights = F.transform(labels, lambda g, i: F.when(g == LEAD_GENRE, F.lit(LEAD_WEIGHT)).otherwise(
        F.round(F.lit(OTHERS_WEIGHT) * (n - i) / (n * (n + 1) / 2.0), 2)))
    return F.map_from_arrays(labels, weights)


THEME_PARTS = [("noun", "Nouns"), ("verb", "Verbs"), ("adjective", "Descriptors")]
EMOTION_LIMIT = 0.5


def theme_weights(themes: DataFrame, polarity_df: DataFrame) -> DataFrame:
    """Per track, the weight of each theme kind: 20 per kept word of a part
    of speech (Nouns, Verbs, Descriptors), plus 'Positive Emotional Themes'
    or 'Negative Emotional Themes' at 50 x |polarity| beyond +-0.5;
    'Undefined Themes' = 100 when nothing else applies."""
    counts = (themes.where(F.col("part") != "none").groupBy("track_id")
              .agg(*[F.count_if(F.col("part") == part).alias(part) for part, _ in THEME_PARTS]))
    joined = polarity_df.select("track_id", "polarity").join(counts, "track_id", "left")
    p = F.col("polarity")
    entries = [F.when(F.coalesce(F.col(part), F.lit(0)) > 0,
                      F.struct(F.lit(name).alias("k"), (F.col(part) * 20.0).alias("v")))
               for part, name in THEME_PARTS]
    entries.append(F.when(p > EMOTION_LIMIT, F.struct(F.lit("Positive Emotional Themes").alias("k"),
                                                      F.round(p * 50.0, 2).alias("v")))
                   .when(p < -EMOTION_LIMIT, F.struct(F.lit("Negative Emotional Themes").alias("k"),
                                                      F.round(F.abs(p) * 50.0, 2).alias("v"))))
    kept = F.filter(F.array(*entries), lambda e: e.isNotNull())
    undefined = F.array(F.struct(F.lit("Undefined Themes").alias("k"), F.lit(100.0).alias("v")))
    return joined.select("track_id", F.map_from_entries(
        F.when(F.size(kept) > 0, kept).otherwise(undefined)).alias("theme_weights"))
