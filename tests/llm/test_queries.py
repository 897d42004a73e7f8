"""Results of the jobs on stored tables against plain Python over the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from songledger.llm import queries
from songledger.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()}


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize("job, folds, fold", [(queries.score_toxicity, 4, 2), (queries.score_quality, 5, 0)])
def test_classifiers_hold_documents_out(spark, sf0001, texts, job, folds, fold):
    rows = job(spark, sf0001).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: remainder(i, folds) == fold for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_packed_pieces_have_the_documents_ids(spark, sf0001, texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.pack_documents(spark, sf0001).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids, at = own.encode(text, add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[at: at + r.length]))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_shared_lines_stay_in_one_document(spark, sf0001, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.drop_shared_lines(spark, sf0001).collect()} == want


def test_secrets_include_all_plain_ones(spark, sf0001, texts):
    patterns = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
                "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    rows = {r.doc_id: r for r in queries.find_secrets(spark, sf0001).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        found = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
        base = [span for *_, span in sorted(found)]
        count = Counter(span.split(":")[0] for span in base)
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == (count["assign"], count["access"], count["hex"])
        assert rows[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        spans = rows[i].spans.split(",") if rows[i].spans else []
        assert set(base) <= set(spans) and spans == sorted(spans, key=lambda s: int(s.split(":")[1]))


def test_likelihood_counts_training_words(spark, sf0001, texts):
    words = lambda text: [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w] + [None]
    known = Counter(w for i, text in texts.items() if remainder(i, 5) != 1 for w in words(text))
    for r in queries.score_likelihood(spark, sf0001).collect():
        own = words(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known) == (remainder(r.doc_id, 5) == 1, len(own), sum(w in known for w in own))
        assert r.train_tokens == sum(known.values())


def test_personal_data_depends_on_the_secret(spark, sf0001):
    def replaced(secret):
        spark.conf.set("songledger.pii.secret", secret)
        return {r.doc_id: r.text for r in queries.replace_personal_data(spark, sf0001).where("n_entities > 0").collect()}

    try:
        first, again, other = replaced("a"), replaced("a"), replaced("b")
    finally:
        spark.conf.unset("songledger.pii.secret")
    assert first and first == again and first != other
