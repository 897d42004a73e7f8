"""Streams take many small files in one micro-batch."""

import os
from datetime import datetime

from songledger.streaming.plays import run_play_gains
from songledger.streaming.totals import run_income_totals
from songledger.streaming.videos import run_video_ingest


def _in_files(spark, rows, schema, folder, files=3) -> str:
    for i in range(files):
        spark.createDataFrame(rows[i::files], schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _batches(folder) -> set[str]:
    return {name for name in os.listdir(folder) if name.startswith("batch_id=")} - {"batch_id=-1"}


def test_income_of_small_files_is_summed_in_one_batch(spark, tmp_path):
    rows = [(i, "c1", "2024Q1", 1, "1.5") for i in range(3)] + [(3, "c1", "2024Q1", 2, "1.5")]
    source = _in_files(spark, rows, "line_id long, song_code string, period string, units long, amount string", str(tmp_path / "in"))
    total = run_income_totals(spark, source, str(tmp_path / "out"), ["NULL"])
    assert [tuple(r) for r in total.select("lines", "units", "amount").collect()] == [(2, 3, 3.0)]
    assert len(_batches(tmp_path / "out/parts")) == 1


def test_plays_of_small_files_are_compared_in_one_batch(spark, tmp_path):
    rows = [("t1", datetime(2024, 1, day), 10 * day) for day in (1, 2, 3)]
    source = _in_files(spark, rows, "track_id string, snapshot timestamp, playcount long", str(tmp_path / "in"))
    gains = run_play_gains(spark, source, str(tmp_path / "out")).orderBy("snapshot")
    assert [r.gained for r in gains.collect()] == [None, 10, 10]
    assert len(_batches(tmp_path / "out/gains")) == 1


def test_responses_of_small_files_are_ingested_in_one_batch(spark, tmp_path):
    # Made-up responses of failed requests.
    rows = [(i, "videos", f"v{i}", 1, 500, datetime(2024, 1, 1), "") for i in range(3)]
    schema = "response_id long, endpoint string, request_key string, page int, status int, fetched_at timestamp, body string"
    source = _in_files(spark, rows, schema, str(tmp_path / "in"))
    assert run_video_ingest(spark, source, str(tmp_path / "out")).count() == 0
    assert len(_batches(tmp_path / "out/videos")) == 1
