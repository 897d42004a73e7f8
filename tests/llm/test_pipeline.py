"""Every stage of the corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder of tables, texts by id): 300 documents, odd ones poor, then copies,
    a leak, a shared line and rows without text or id."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(9)
    texts = {i: words(rng, 60) + (" click here $$$ |" * 4 if i % 2 else "") for i in range(300)}
    item, line = words(rng, 40), "Licensed under the made-up terms of this corpus, all rights reserved"
    texts |= {1000 + 2 * i: texts[0] for i in range(3)} | {2000: f"{words(rng, 50)}\n{item}"}
    texts |= {3000 + 2 * i: f"{words(rng, 50)}\n{line}" for i in range(6)} | {4000: "", 4002: None}
    rows = [(i, t, "en", "x", None if t is None else len(t)) for i, t in texts.items()] + [(None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, line


def kept(spark, stage, corpus, docs=None):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet") if docs is None else docs
    out = stage(spark, docs, corpus[0])
    assert out.columns == docs.columns
    return {r.doc_id: r for r in out.collect()}


def test_poor_documents_go(spark, corpus):
    left = kept(spark, pipeline.keep_good_documents, corpus).keys()
    assert len([i for i in range(200, 300) if (i in left) == (i % 2 == 0)]) >= 95


def test_shared_lines_stay_once(spark, corpus):
    _, texts, line = corpus
    got = kept(spark, pipeline.drop_shared_lines, corpus)
    assert [i for i, r in got.items() if line in (r.text or "")] == [3010]
    assert got.keys() == texts.keys() | {None} and all(r.n_chars == len(r.text) for r in got.values())
    assert got[2000].text == texts[2000] and got[4002].text == ""


def test_one_of_similar_documents_stays(spark, corpus):
    assert kept(spark, pipeline.keep_one_of_similar, corpus).keys() == corpus[1].keys() - {1000, 1002, 1004} | {None}


def test_benchmark_leaks_go(spark, corpus):
    assert kept(spark, pipeline.drop_benchmark_leaks, corpus).keys() == corpus[1].keys() - {2000} | {None}


def test_all_stages_in_order(spark, corpus):
    packed = {r.doc_id for r in pipeline.run(spark, corpus[0]).select("doc_id").distinct().collect()}
    assert not packed & {1000, 1002, 1004, 2000} and {3000, 3010} <= packed
    assert len([i for i in range(200, 300) if (i in packed) == (i % 2 == 0)]) >= 95
    assert [name for name, _ in pipeline.STAGES] == ["quality classifier", "line dedup", "n-gram Jaccard join", "benchmark decontamination", "packing"]
