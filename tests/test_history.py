"""Catalog histories against a plain reading of the exports."""

import csv
import datetime
import io
import itertools
import random

import pytest

from songledger.operators.history import extend_history
from songledger.plans import deliveries
from songledger.sources.tables import read_table

NAMES = ["Title", "Composer", "Publishers", "Main Artist"]


def plain_history(exports):
    """exports: date -> code -> values"""
    dates = sorted(exports)
    for code in {c for held in exports.values() for c in held}:
        start = None
        for i, day in enumerate(dates):
            now = exports[day].get(code)
            if start is None and now is not None:
                start = day
            if now is not None and (i + 1 == len(dates) or exports[dates[i + 1]].get(code) != now):
                yield (code, start, dates[i + 1] if i + 1 < len(dates) else None, *now)
                start = None


def plain_exports(spark, folder):
    exports = {}
    for r in sorted(read_table(spark, folder, "catalog_exports").collect(), key=lambda r: r.file_name):
        held = exports.setdefault(r.exported_on, {})
        lines = [x for x in csv.reader(io.StringIO(bytes(r.content).decode("latin-1"), newline="")) if x]
        for record in lines[1:]:
            cells = dict(zip(lines[0], record))
            if len(record) <= len(lines[0]) and cells.get("Code"):
                held.setdefault(cells["Code"], tuple(cells.get(n) or None for n in NAMES))
    return exports


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_history_of_the_delivered_exports(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = [tuple(r) for r in deliveries.catalog_history(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(plain_history(plain_exports(spark, folder)), key=repr) and got


def test_order_of_arrival_changes_nothing(spark):
    rng = random.Random(1)
    days = [datetime.date(2025, m, 1) for m in (1, 2, 3, 4)]
    exports = {d: {f"c{i}": (rng.choice("ab"),) for i in range(40) if rng.random() < 0.8} for d in days}
    want = sorted(plain_history(exports), key=repr)
    for order in list(itertools.permutations(days))[::5]:
        history, known = None, []
        for day in [*order, order[0]]:  # one export arrives twice
            records = spark.createDataFrame([(c, day, *v) for c, v in exports[day].items()], "code string, exported_on date, title string")
            history = extend_history(history, known, records, [day], "code", ["title"]).checkpoint()
            known.append(day)
        assert sorted(map(tuple, history.collect()), key=repr) == want
