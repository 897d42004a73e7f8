"""Matching in cells: the same results however the work is dealt, and little data moved."""

import random
import time

import pytest
from songledger.operators.tables import stored

INPUT = "id long, title_c string, composer_c string, publisher_c string, artist_c string"
WORK = "catalog_row long, work_code string, title_c string, composer_c string, publisher_c string, artist_c string"


def _songs(n: int) -> list[tuple[str, ...]]:
    words = ["love", "night", "river", "über", "ночь", "the", "lost"]
    pick = lambda i, by: f"{words[i % 7]} {words[i // by % 7]} {i % by}"
    return [(pick(i, 3), pick(i, 5), pick(i, 2), pick(i, 11)) for i in range(n)]


def _bytes_shuffled(plan) -> int:
    kind = plan.getClass().getSimpleName()
    below = "executedPlan" if kind == "AdaptiveSparkPlanExec" else "plan" if kind.endswith("QueryStageExec") else None
    inner = [getattr(plan, below)()] if below else [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(map(_bytes_shuffled, inner))


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    rows = stored(spark.range(1000).selectExpr("id % 7 AS id").groupBy("id").count())
    assert len(rows.collect()) == 7
    until = time.monotonic() + 20
    while not shuffled() <= before and time.monotonic() < until:
        time.sleep(0.1)
    assert shuffled() <= before
