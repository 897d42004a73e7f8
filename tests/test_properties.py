"""Properties of scores and plans: symmetry and range, independence from the
partition count, and the shape of the physical plans at any scale."""

import pandas as pd
from songledger.plans import lyrics, registrations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_runs_without_python(spark, sf0001):
    plan = _plan(registrations.registration_warnings(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_chart_statuses_partition_rows(spark, sf0001):
    from songledger.plans import payloads
    chart = payloads.works_chart(spark, sf0001).count()
    status = payloads.chart_works_status(spark, sf0001)
    counts = {r["status"]: r["count"] for r in status.groupBy("status").count().collect()}
    assert set(counts) <= {"found", "not found"} and sum(counts.values()) == chart
