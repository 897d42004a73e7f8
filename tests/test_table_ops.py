"""Generic table operators on small frames built here (made-up rows)."""

import pytest
from pyspark.sql import functions as F

from songledger.operators import tables as T


def test_split_evenly_sizes(spark):
    ten = spark.range(10).withColumnRenamed("id", "k")
    got = sorted((r["k"], r["split"]) for r in T.split_evenly(ten, "k", 4).collect())
    assert [s for _, s in got] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4]
    five = spark.range(5).withColumnRenamed("id", "k")
    assert [r["split"] for r in T.split_evenly(five, "k", 4).orderBy("k").collect()] == [1, 1, 2, 2, 3]


def test_row_ordinal_dense_across_partitions(spark):
    df = spark.range(0, 1000, 7, 13).select((F.col("id") * -1).alias("k"))
    got = T.row_ordinal(df, "k").orderBy("k").collect()
    assert [r["id"] for r in got] == list(range(1, len(got) + 1))


def test_forward_fill_carries_over_partitions(spark):
    # values only at a few rows; long runs of nulls cross partition borders
    rows = [(i, f"v{i}" if i in (3, 250, 600) else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(17)
    got = {r["k"]: r["v"] for r in T.forward_fill(df, "v", "k").collect()}
    assert got[0] is None and got[2] is None
    assert got[3] == "v3" and got[249] == "v3" and got[250] == "v250" and got[999] == "v600"


def test_first_non_null_per_key(spark):
    df = spark.createDataFrame([("a", 1, None, "x"), ("a", 2, "c2", None), ("a", 3, "c3", "z"),
                                (None, 0, "n", "n"), ("b", 5, None, None)],
                               "t string, o long, code string, comp string")
    got = {r["t"]: (r["code"], r["comp"]) for r in T.first_non_null_per_key(df, "t", ["code", "comp"], "o").collect()}
    assert got == {"a": ("c2", "x"), "b": (None, None)}


def test_key_occurrences_nulls_and_hot_key(spark):
    rows = [(i, "HOT" if i % 3 == 0 else (None if i % 3 == 1 else f"k{i}")) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, key string")
    got = {r["id"]: r["n"] for r in T.key_occurrences(df, "key", "n").collect()}
    assert got[0] == 100 and got[1] is None and got[2] == 1 and len(got) == 300


def test_first_row_per_key_and_union(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early"), ("b", 9, "only")], "k string, o long, v string")
    got = {r["k"]: r["v"] for r in T.first_row_per_key(df, "k", ["o"]).collect()}
    assert got == {"a": "early", "b": "only"}
    u = T.union_by_name([df.select("k"), df.select("v")])
    assert set(u.columns) == {"k", "v"} and u.count() == 6


def test_broadcast_if_small(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "broadcast" in T.broadcast_if_small(small, 10)._jdf.queryExecution().logical().toString().lower()
    assert T.broadcast_if_small(big, 10) is big


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_per_group(spark, k):
    df = spark.createDataFrame([("g", i, -i) for i in range(10)], "g string, i long, s long")
    got = T.top_k_per_group(df, "g", [F.col("s").desc(), F.col("i")], k).collect()
    assert sorted(r["i"] for r in got) == list(range(k))


def test_with_computed_keeps_one_copy(spark):
    big = F.lit(0)
    for i in range(40):
        big = big + F.locate(f"w{i}", F.col("s"))
    df = T.with_computed(spark.createDataFrame([("w1 w2",)], "s string"), x=big)
    out = df.select((F.col("x") + 1).alias("a"), (F.col("x") * 2).alias("b"), "s")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("locate") == 40
    row = out.first()
    # "w1" is found at 1 and "w2" at 4; every other word is absent
    assert (row["a"], row["b"]) == (6, 10)


@pytest.mark.parametrize("limit", [3, 100_000])
def test_value_at_rank_refines_exactly(spark, limit):
    import random
    random.seed(5)
    ids = random.sample(range(-10**9, 10**9), 5000) + [10**12, 10**12 + 1]
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    ordered = sorted(ids)
    ranks = [1, 2, 1234, 1235, 4999, 5001, 5002]
    assert T.values_at_ranks(df, "k", ranks, buckets=16, collect_limit=limit) == [ordered[r - 1] for r in ranks]


def test_split_evenly_by_cut_values_matches_ordinals(spark):
    import random
    random.seed(9)
    ids = random.sample(range(10**6), 1003)
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    by_cut = {r["k"]: r["split"] for r in T.split_evenly(df, "k", 4).collect()}
    ordered = sorted(ids)
    size = -(-len(ids) // 4)
    assert by_cut == {v: i // size + 1 for i, v in enumerate(ordered)}
