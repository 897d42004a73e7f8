"""Histories of records that arrive as dated exports of a whole table.

A version is an unbroken run of exports that hold a key with the same values.
Exports are numbered by date, so a version is a range of numbers, and taking in
a further export, whatever its date, only cuts that number out of the stored
ranges, adds the export's own records and joins ranges that touch.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _joined(ranges: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Ranges (first, last) of one key that touch and have equal values, as one."""
    by_key = Window.partitionBy(key).orderBy("first")
    content = F.struct(*values)
    goes_on = (F.lag("last").over(by_key) + 1 == F.col("first")) & F.lag(content).over(by_key).eqNullSafe(content)
    runs = ranges.withColumn("_goes_on", F.coalesce(goes_on, F.lit(False))).withColumn("_run", F.count_if(~F.col("_goes_on")).over(by_key))
    return runs.groupBy(key, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first(content).alias("_v")).select(key, "first", "last", "_v.*")


def extend_history(history: DataFrame | None, known: list[datetime.date], records: DataFrame, added: list[datetime.date],
                   key: str, values: list[str], date: str = "exported_on") -> DataFrame:
    """``history`` (key, valid_from, valid_to, values) of the exports ``known``
    by date, brought up to date with the exports ``added``.

    ``records`` has at most one record per key and added export.  ``valid_to`` is
    the date of the next export after the version, null for one that reaches the
    newest.  An export that was known before is replaced.
    """
    dates = sorted({*known, *added})
    numbered = F.array(*[F.lit(d) for d in dates])
    number = lambda c: F.array_position(numbered, c).cast("int")
    ranges = records.select(key, number(F.col(date)).alias("first"), number(F.col(date)).alias("last"), *values)
    if history is not None:
        # The last export before valid_to that the history knew.
        earlier = F.array(*[F.lit(d) for d in sorted(known)])
        last = F.array_max(F.filter(earlier, lambda d: F.col("valid_to").isNull() | (d < F.col("valid_to"))))
        stored = history.select(key, number(F.col("valid_from")).alias("first"), number(last).alias("last"), *values)
        ranges = ranges.unionByName(_without(stored, sorted(dates.index(d) + 1 for d in set(added))))
    after = F.get(numbered, F.col("last"))
    return _joined(ranges, key, values).select(key, F.get(numbered, F.col("first") - 1).alias("valid_from"), after.alias("valid_to"), *values)


def _without(ranges: DataFrame, numbers: list[int]) -> DataFrame:
    """What is left of each range between the given numbers."""
    bounds = [0, *numbers, (1 << 31) - 1]
    part: list[Column] = [F.struct(F.greatest("first", F.lit(low + 1)).alias("first"), F.least("last", F.lit(high - 1)).alias("last"))
                          for low, high in zip(bounds, bounds[1:])]
    rest = [c for c in ranges.columns if c not in ("first", "last")]
    return ranges.select(*rest, F.inline(F.filter(F.array(*part), lambda p: p["first"] <= p["last"])))
