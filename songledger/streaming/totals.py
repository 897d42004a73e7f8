"""Running income totals with Structured Streaming.

Only one thing needs state: the fingerprints of all lines seen, so that a
line delivered again counts once, however late.  New lines are summed per
micro-batch into a folder named by the batch, which a replay overwrites.
The totals are the sums over all batches, so neither restarts nor the order
of arrival change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songledger.functions.numbers import parse_amount
from songledger.sinks.versions import read_current, replace_table
from songledger.streaming.videos import landed_files

PART_SCHEMA = "song_code string, period string, lines long, units long, amount double, batch_id long"


def _sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("song_code", "period").agg(*[F.sum(c).alias(c) for c in ("lines", "units", "amount")])


def run_income_totals(spark: SparkSession, source: str, root: str, null_codes: list[str], files_per_trigger: int | None = None) -> DataFrame:
    """Consume the income lines that are new under ``source`` and return the
    totals table under ``root``.  Codes in ``null_codes`` count as null."""
    lines = landed_files(spark, source, files_per_trigger)
    # Null fields are written out, so that a null and a missing text differ.
    content = F.to_json(F.struct(*[c for c in lines.columns if c != "line_id"]), {"ignoreNullFields": "false"})
    fresh = (lines.withColumn("fingerprint", F.sha2(content, 256)).select(
        "fingerprint", F.when(~F.col("song_code").isin(null_codes), F.col("song_code")).alias("song_code"), "period", F.lit(1).alias("lines"),
        F.coalesce("units", F.lit(0)).alias("units"), F.coalesce(parse_amount("amount"), F.lit(0.0)).alias("amount"))
        .dropDuplicates(["fingerprint"]))

    def add(batch: DataFrame, batch_id: int) -> None:
        _sums(batch).write.mode("overwrite").parquet(f"{root}/parts/batch_id={batch_id}")

    (fresh.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    replace_table(_sums(spark.read.schema(PART_SCHEMA).parquet(f"{root}/parts")), f"{root}/totals")
    return read_current(spark, f"{root}/totals")
