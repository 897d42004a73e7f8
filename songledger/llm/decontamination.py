"""Benchmark items inside training documents, by MinHash containment search.

An item is a short text, a document may be thousands of times longer, so
their Jaccard similarity says nothing.  Items are therefore partitioned by
size, and each size keeps as many of its smallest n-gram hashes as a document
may lack, plus one.  A document that contains the item must hold one of
these.  Pairs found so are verified on the n-grams themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from songledger.llm.grams import gram_hashes, gram_texts, words_of
from songledger.operators.tables import with_computed


def item_sketches(items: DataFrame, words: int, percent: int) -> DataFrame:
    """(item, size, hash): the MinHash sketch of each item (item, size, words),
    which is partitioned by the length of its n-grams."""
    hashed = with_computed(items, hashes=F.array_sort(F.array_distinct(gram_hashes(F.col("words"), words))))
    n = F.size("hashes")
    lacking = n - F.ceil(n * percent / 100).cast("int")
    return hashed.select("item", "size", F.explode(F.slice("hashes", F.lit(1), lacking + 1)).alias("hash"))


def contained_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 75,
                    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document and benchmark item such that the document holds at
    least ``percent`` percent of the item's distinct word n-grams.

    Returns (doc id, item id, item_grams, shared_grams).  Case is ignored.  An
    item of fewer than ``words`` words is one n-gram of its own length.  Null
    and empty texts match nothing; null ids match like others.  Rows that repeat
    an id count as one with the highest overlap.
    """
    items = with_computed(benchmark.select(F.col(item_col).alias("item"), F.col(item_text).alias("text")).distinct(),
                          words=words_of(F.col("text"), lower=True)).select("item", "words", F.least(F.size("words"), F.lit(words)).alias("size")).where("size > 0")
    sketches = item_sketches(items, words, percent)
    # One number for each of the few sizes: the largest hash of any sketch.
    bounds = sketches.groupBy("size").agg(F.max("hash")).collect()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    split = with_computed(texts.select("id", F.xxhash64("text").alias("version"), "text"), words=words_of(F.col("text"), lower=True)).drop("text")
    up_to = lambda hashes, bound: F.filter(hashes, lambda h: h <= bound)
    sought = [up_to(gram_hashes(F.col("words"), size), bound) for size, bound in bounds] or [F.array().cast("array<long>")]
    hashes = split.select("id", "version", F.explode(F.concat(*sought)).alias("hash"))
    pairs = hashes.join(sketches, "hash").select("id", "version", "item").distinct()
    # Only documents with a candidate are read again.
    found = (texts.join(pairs.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("version")))
             .select("id", "item", "text"))
    wanted = items.select(F.col("item").alias("_item"), "size", gram_texts(F.col("words"), F.col("size")).alias("item_texts"))
    again = with_computed(found.join(wanted, F.col("item").eqNullSafe(F.col("_item"))), words=words_of(F.col("text"), lower=True))
    total, shared = F.size("item_texts"), F.size(F.array_intersect(gram_texts(F.col("words"), F.col("size")), "item_texts"))
    return (again.select("id", "item", total.cast("long").alias("item_grams"), shared.cast("long").alias("shared_grams"))
            .where(100 * F.col("shared_grams") >= percent * F.col("item_grams"))
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
            .agg(F.max_by(F.struct("item_grams", "shared_grams"), F.col("shared_grams") / F.col("item_grams")).alias("best"))
            .select(id_col, item_col, "best.*"))
