"""Compare a Spark result with result SQL run by DuckDB on the same files."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def assert_matches_sql(df, sql: str, base_dir: str):
    """Same column names and the same rows (any order; floats compared with
    a tolerance) as the SQL run by DuckDB over the same files."""
    cols, rows = duckdb_rows(sql, base_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    assert_same_rows(df, rows)


def _plain(v):
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        v = v.item()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_plain(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _skeleton(v):
    if isinstance(v, float):
        return 0.0
    if isinstance(v, tuple):
        return tuple(_skeleton(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, expected, columns=None):
    """Order-insensitive equality of a DataFrame with expected row tuples;
    floats are compared with a tolerance."""
    if columns is not None:
        df = df.select(*columns)
    got = sorted((_plain(tuple(r)) for r in df.collect()), key=lambda r: repr(_skeleton(r)))
    want = sorted((_plain(tuple(r)) for r in expected), key=lambda r: repr(_skeleton(r)))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
