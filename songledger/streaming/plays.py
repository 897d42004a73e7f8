"""Plays gained between fetches, with Structured Streaming.

Keyed state holds every track's play counts by fetch, so a micro-batch reads
only its own rows and the state of their tracks.  A count that arrives late
changes its own gain and that of the fetch after it; both rows are written
again.  The table is a log of such rows in one folder per batch, which a
replay overwrites; the latest row of each track and fetch counts.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from songledger.sinks.files import ensure_table
from songledger.streaming.videos import landed_files, state_on_disk

#: Times are microseconds since 1970.
GAIN_SCHEMA = "track_id string, snapshot long, playcount long, previous long, gained long"


class _Tracks(StatefulProcessor):
    """Rows (track_id, snapshot, playcount) to new and corrected gains."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # One value, since every entry of a map would be a request of its own.
        self.history = handle.getValueState("history", "snapshots array<long>, playcounts array<long>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        counts = dict(zip(*(self.history.get() or ((), ()))))
        changed = set()
        for r in rows:
            if r.playcount > counts.get(r.snapshot, 0):
                counts[r.snapshot] = r.playcount
                changed.add(r.snapshot)
        if changed:
            self.history.update((list(counts), list(counts.values())))
        previous = None
        for snapshot in sorted(counts):
            if snapshot in changed or previous in changed:
                gained = None if previous is None else counts[snapshot] - counts[previous]
                yield Row(track_id=key[0], snapshot=snapshot, playcount=counts[snapshot], previous=previous, gained=gained)
            previous = snapshot


def gains_table(spark: SparkSession, target: str) -> DataFrame:
    """The latest row of every track and fetch in the log."""
    log = spark.read.schema(f"{GAIN_SCHEMA}, batch_id long").parquet(target)
    latest = log.groupBy("track_id", "snapshot").agg(F.max_by(F.struct("playcount", "previous", "gained"), "batch_id").alias("g"))
    return latest.select("track_id", F.timestamp_micros("snapshot").alias("snapshot"), "g.playcount",
                         F.timestamp_micros("g.previous").alias("previous"), "g.gained")


def run_play_gains(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Consume the play counts that are new under ``source`` and return the
    table of gains under ``root``.

    Counts of 0 or null (failed fetches) and rows without a track or a fetch
    time are left out.  Of several counts for one track and fetch the highest
    is taken.
    """
    target = f"{root}/gains"
    ensure_table(spark, f"{target}/batch_id=-1", spark.createDataFrame([], GAIN_SCHEMA).schema, on_drift="fail")
    counts = (landed_files(spark, source, files_per_trigger)
              .where("playcount > 0 and track_id != '' and snapshot is not null")
              .select("track_id", F.unix_micros("snapshot").alias("snapshot"), "playcount"))
    with state_on_disk(spark):
        (counts.groupBy("track_id").transformWithState(_Tracks(), GAIN_SCHEMA, "Append", "None").writeStream
         .foreachBatch(lambda gains, batch_id: gains.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return gains_table(spark, target)
