"""Incremental video ingest with Structured Streaming.

A video belongs in the table once three responses have arrived, in any order:
a channel that names its uploads playlist, a page of that playlist that lists
the video, and the video itself.  Keyed state holds what has arrived so far,
so a micro-batch reads nothing but its own responses and the state of the keys
in them:

1. per channel, the playlist that its latest response names;
2. per playlist, how many channels name it, and its videos;
3. per video, how many such playlists list it, its latest response, and
   whether the table has it.

Each step passes on changes only.  A channel may turn to another playlist, and
then its old videos leave the table unless another channel has them.  The table is
a log of changes in one folder per batch, which a replay overwrites; the latest
change of each video counts.  Values of inserted rows are never updated.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from songledger.operators import payloads as P
from songledger.sinks.files import ensure_table, is_directory

CHANGE_SCHEMA = "video_id string, published_at timestamp, listed boolean"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _Channels(StatefulProcessor):
    """Rows (channel_id, fetched_at, response_id, playlist_id) to changes in
    how many channels name a playlist."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "fetched_at long, response_id long, playlist_id string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self.latest.get()
        after = max([(r.fetched_at, r.response_id, r.playlist_id) for r in rows] + ([tuple(before)] if before else []), key=lambda x: x[:2])
        self.latest.update(after)
        old, new = before[2] if before else None, after[2]
        if old != new:
            yield from (Row(playlist_id=p, video_id=None, change=n) for p, n in ((old, -1), (new, 1)) if p is not None)


class _Playlists(StatefulProcessor):
    """Rows (playlist_id, video_id or null, change) to changes in how many
    named playlists list a video."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.channels = handle.getValueState("channels", "n int")
        self.videos = handle.getMapState("videos", "video_id string", "listed boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = (self.channels.get() or (0,))[0]
        after, fresh = before, set()
        for r in rows:
            after += r.change
            if r.video_id is not None and not self.videos.containsKey((r.video_id,)):
                fresh.add(r.video_id)
        if after != before:
            self.channels.update((after,))
        if (before > 0) != (after > 0):
            for (video,) in self.videos.keys():
                yield self._change(video, 1 if after > 0 else -1)
        for video in fresh:
            self.videos.updateValue((video,), (True,))
            if after > 0:
                yield self._change(video, 1)

    @staticmethod
    def _change(video: str, n: int) -> Row:
        return Row(video_id=video, change=n, fetched_at=None, response_id=None, published_at=None)


class _Videos(StatefulProcessor):
    """Rows (video_id, change, and a response's fetched_at, response_id and
    published_at or nulls) to videos that enter or leave the table."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.video = handle.getValueState("video", "playlists int, fetched_at long, response_id long, published_at timestamp, listed boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        playlists, fetched, response, published, listed = self.video.get() or (0, None, None, None, False)
        for r in rows:
            playlists += r.change
            if r.fetched_at is not None and (fetched is None or (r.fetched_at, r.response_id) > (fetched, response)):
                fetched, response, published = r.fetched_at, r.response_id, r.published_at
        belongs = playlists > 0 and fetched is not None
        self.video.update((playlists, fetched, response, published, belongs))
        if belongs != listed:
            yield Row(video_id=key[0], published_at=published, listed=belongs)


def video_changes(responses: DataFrame) -> DataFrame:
    """Videos that enter (``listed``) or leave the table as responses arrive."""
    def keyed(rows: DataFrame, key: str, processor: StatefulProcessor, schema: str) -> DataFrame:
        return rows.groupBy(key).transformWithState(processor, schema, "Append", "None")

    fetched = F.unix_micros("fetched_at").alias("fetched_at")
    channels = P.channel_responses(responses).select("channel_id", fetched, "response_id", F.col("c.contentDetails.relatedPlaylists.uploads").alias("playlist_id"))
    named = keyed(channels, "channel_id", _Channels(), "playlist_id string, video_id string, change int")
    pages = P.listed_videos(responses).select("playlist_id", "video_id", F.lit(0).alias("change"))
    listed = keyed(named.unionByName(pages), "playlist_id", _Playlists(),
                   "video_id string, change int, fetched_at long, response_id long, published_at timestamp")
    details = P.video_responses(responses).select("video_id", F.lit(0).alias("change"), fetched, "response_id", P.published_at(F.col("v")).alias("published_at"))
    return keyed(listed.unionByName(details), "video_id", _Videos(), CHANGE_SCHEMA)


def _write_changes(changes: DataFrame, batch_id: int, target: str) -> None:
    changes.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def video_table(spark: SparkSession, target: str) -> DataFrame:
    """The videos whose latest change in the log put them into the table."""
    log = spark.read.schema(f"{CHANGE_SCHEMA}, batch_id long").parquet(target)
    latest = log.groupBy("video_id").agg(F.max_by(F.struct("published_at", "listed"), "batch_id").alias("v"))
    return latest.where("v.listed").select("video_id", P.video_url(F.col("video_id")).alias("video_url"), "v.published_at")


#: Parquet read by one micro-batch.  Each batch opens and commits all state
#: stores, whatever it reads, so small files go together.
BATCH_BYTES = 256 << 20


def landed_files(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of a folder, or one file, as a stream.  A micro-batch
    takes ``files_per_trigger`` files, or else up to ``BATCH_BYTES``."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(spark.read.parquet(source).schema).option(*limit)
    if not is_directory(spark, source):
        # a single landed file: watch its folder for that file name only
        source, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Keyed state of several parts needs the RocksDB store."""
    before = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_KEY) if before is None else spark.conf.set(STATE_STORE_KEY, before)


def run_video_ingest(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None,
                     restarts: int = 1) -> DataFrame:
    """Consume every landed response file under ``source`` into the video
    table under ``root``; the streams are started ``restarts + 1`` times with
    an available-now trigger, each start resuming from the checkpoint.  Failed
    and unparsable responses go to an error table.  Returns the video table."""
    target = f"{root}/videos"
    ensure_table(spark, f"{target}/batch_id=-1", spark.createDataFrame([], CHANGE_SCHEMA).schema, on_drift="fail")
    for _ in range(restarts + 1):
        responses = landed_files(spark, source, files_per_trigger)
        with state_on_disk(spark):
            for query in (
                P.failed_video_responses(responses).writeStream.format("parquet").option("path", f"{root}/errors")
                    .option("checkpointLocation", f"{root}/errors_checkpoint"),
                video_changes(responses).writeStream.foreachBatch(lambda changes, batch_id: _write_changes(changes, batch_id, target))
                    .option("checkpointLocation", f"{root}/checkpoint")):
                query.trigger(availableNow=True).start().awaitTermination()
    return video_table(spark, target)
