"""Removal of lines that many documents share.

Line keys are hashed, and equal ranges of the hash space are dealt to tasks
that sort them by key and document, so first occurrences come out
of one pass over sorted rows.  What comes back is a run-length coded keep
map per document; text is never moved to find it.

A key that a large part of the corpus holds is first ranked in shards of
documents, as many as there are shuffle partitions.  Only the leading documents
of each shard meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_SHARDS = 64


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keep_maps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines each document loses: (id, text_hash, dropped), one row
    per document that loses any.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased.  Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose their lines everywhere but in the document
    with the largest id (all its copies of the line stay).  ``dropped`` holds
    (start, length) runs of line positions.  A null text is one empty line.
    Rows with the same id count as one document; a null id is smallest.
    """
    shards = max(LEAST_SHARDS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = F.translate(F.btrim(F.col("line"), F.lit(WHITE_SPACE)), UPPER, UPPER.lower())
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .select("id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
            .where(F.length("line") >= min_chars)
            .select("id", "text_hash", "position", key.alias("key"))
            .where(F.length("key") >= min_chars)
            # 128 bits: among trillions of lines, some would share 64.
            .select("id", "text_hash", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"))
            .withColumn("range", F.shiftrightunsigned("hash", 48))
            .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))))
    newest = F.col("id").desc_nulls_last()
    by_shard = Window.partitionBy("range", "shard", "hash", "hash2").orderBy(newest)
    by_key = Window.partitionBy("range", "hash", "hash2")
    ranked = rows.repartition("range", "shard").withColumn("place", F.dense_rank().over(by_shard))
    # A document behind min_docs others of its own shard can't be the last holder.
    behind = ranked.where(F.col("place") > min_docs)
    leading = (ranked.where(F.col("place") <= min_docs).repartition("range")
               .withColumn("place", F.dense_rank().over(by_key.orderBy(newest)))
               .withColumn("holders", F.max("place").over(by_key))
               .where((F.col("holders") >= min_docs) & (F.col("place") > 1)))
    columns = ["id", "text_hash", "position"]
    return (behind.select(*columns).unionByName(leading.select(*columns))
            .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("position")).alias("positions"))
            .select("id", "text_hash", _runs(F.col("positions")).alias("dropped")))


def _runs(positions):
    """Sorted distinct positions as (start, length) runs."""
    starts = F.filter(positions, lambda p, i: (i == 0) | (F.get(positions, i - 1) != p - 1))
    ends = F.filter(positions, lambda p, i: (i == F.size(positions) - 1) | (F.get(positions, i + 1) != p + 1))
    return F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), (e - s + 1).alias("length")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines removed that :func:`line_keep_maps` names,
    plus ``n_lines`` (before) and ``n_dropped``.

    Every row stays, also when it loses all its lines; its text is then
    empty.  The two new columns replace columns of the same names.
    """
    maps = line_keep_maps(docs, min_chars, min_docs, id_col, text_col).select(
        F.col("id").alias("_map_id"), F.col("text_hash").alias("_map_hash"), F.col("dropped").alias("_map_dropped"))
    text, runs = docs[text_col], F.col("_map_dropped")
    joined = docs.join(maps, docs[id_col].eqNullSafe(F.col("_map_id")) & (F.xxhash64(text) == F.col("_map_hash")), "left")
    return (joined.withColumns({
        "n_lines": F.size(_lines(text)).cast("long"),
        "n_dropped": F.when(runs.isNull(), 0).otherwise(F.aggregate(runs, F.lit(0), lambda n, r: n + r["length"])).cast("long"),
        text_col: F.when(runs.isNull(), F.coalesce(text, F.lit(""))).otherwise(_without(_lines(text), runs))})
        .drop("_map_id", "_map_hash", "_map_dropped"))


def _without(lines, runs):
    """The lines between the dropped runs, joined again."""
    before = lambda i: F.when(i == 0, 0).otherwise(F.get(runs, i - 1)["start"] + F.get(runs, i - 1)["length"])
    gaps = F.transform(F.sequence(F.lit(0), F.size(runs)),
                       lambda i: F.slice(lines, before(i) + 1, F.coalesce(F.get(runs, i)["start"], F.size(lines)) - before(i)))
    return F.array_join(F.flatten(gaps), "\n")
