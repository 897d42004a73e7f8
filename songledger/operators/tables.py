"""Generic table operators: de-duplication, key counts, ordinals, fills.

Row order carries meaning in the publisher's files ("first", fill-down,
splits), so every order-sensitive operator takes explicit ordering columns.
None of them puts the whole table into one partition: global positions are
built from per-partition counts, and fills carry the last value of each
partition into the next through a table with one row per partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songledger.session import checkpoint_dir


def _cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_row_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence | str) -> DataFrame:
    """The whole first row of each key by ``order`` (ties must be broken by
    the caller).  A partial aggregate keeps one row per key per task before
    the shuffle, so a hot key costs no more than a cold one."""
    key = [key] if isinstance(key, str) else list(key)
    order_cols = _cols(order)
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], F.struct(*others).alias("_row"))
    return (df.groupBy(*key).agg(F.min(packed).alias("_first"))
            .select(*key, "_first._row.*"))


def first_non_null_per_key(df: DataFrame, key: str, values: Sequence[str], order: str) -> DataFrame:
    """Per non-null key, the first non-null value of each column by ``order``,
    independently per column (pandas ``groupby().first()``)."""
    aggs = [F.min_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def key_occurrences(df: DataFrame, key: Column | str, out: str = "key_rows") -> DataFrame:
    """Each row gets the number of rows sharing its key; a null key gets null.

    Counts come from a partial + final aggregate, and rows without a key never
    enter the join's shuffle, so a table full of blank keys does not pile up
    in one task.  A skewed key is left to AQE's skew-join split.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    tmp = "_occ_key"
    keyed = df.withColumn(tmp, key_col)
    counts = keyed.where(F.col(tmp).isNotNull()).groupBy(tmp).agg(F.count(F.lit(1)).alias(out))
    with_key = keyed.where(F.col(tmp).isNotNull()).join(counts, tmp, "inner")
    without = keyed.where(F.col(tmp).isNull()).withColumn(out, F.lit(None).cast("bigint"))
    return with_key.unionByName(without).drop(tmp)


def ordered_partitions(df: DataFrame, order: Sequence | str, partitions: int | None = None) -> DataFrame:
    """Range-partition by ``order`` and stamp each row with its partition id
    (``_pid``) and 0-based position inside the partition (``_pos``).

    The result is checkpointed to the session's shared checkpoint folder so
    that later reads see exactly the same partitioning.
    """
    order_cols = _cols(order)
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    mid = F.monotonically_increasing_id()
    stamped = ranged.select("*", F.spark_partition_id().alias("_pid"),
                            (mid - F.shiftleft(F.shiftright(mid, 33), 33)).alias("_pos"))
    return stamped.checkpoint(eager=True)


def _partition_offsets(stamped: DataFrame) -> DataFrame:
    """One row per partition: rows before it.  Its size is the partition
    count, so broadcasting it is always safe."""
    counts = stamped.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def row_ordinal(df: DataFrame, order: Sequence | str, out: str = "id") -> DataFrame:
    """Dense 1-based position of each row in ``order`` (a total order)."""
    stamped = ordered_partitions(df, order)
    offsets = _partition_offsets(stamped)
    return (stamped.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_offset"))


def forward_fill(df: DataFrame, column: str, order: Sequence | str, out: str | None = None) -> DataFrame:
    """A null takes the last earlier non-null value in ``order``.

    Within a range partition the fill is a running ``last(ignorenulls)``;
    the value a partition starts with comes from the last non-null of the
    partitions before it, looked up in a one-row-per-partition table.
    """
    out = out or column
    stamped = ordered_partitions(df, order)
    w = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    filled = stamped.withColumn("_local", F.last(F.col(column), ignorenulls=True).over(w))
    tails = (stamped.where(F.col(column).isNotNull()).groupBy("_pid")
             .agg(F.max_by(F.col(column), F.col("_pos")).alias("_tail")))
    pids = stamped.select("_pid").distinct()
    wc = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (pids.join(tails, "_pid", "left")
             .select("_pid", F.last("_tail", ignorenulls=True).over(wc).alias("_carry")))
    return (filled.join(F.broadcast(carry), "_pid", "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_pid", "_pos", "_local", "_carry"))


# Value-range buckets per refinement pass, and the most values the last pass
# may bring to the driver.
RANK_BUCKETS = 4_096
RANK_COLLECT_LIMIT = 100_000


def column_stats(df: DataFrame, column: str) -> tuple:
    """(min, max, non-null count) of a column, in one aggregate."""
    c = F.col(column)
    row = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n")).first()
    return row["lo"], row["hi"], row["n"]


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int], buckets: int = RANK_BUCKETS,
                    collect_limit: int = RANK_COLLECT_LIMIT, stats: tuple | None = None) -> list[int]:
    """The values at the given ranks (from 1, ascending) of a unique
    integer column, without shuffling or sorting the table.

    A pass counts the values of a range in equal-width value buckets (one
    aggregate over one column, the range pushed down as a filter) and keeps,
    for each rank, the bucket that holds it; passes repeat until each kept
    range holds at most ``collect_limit`` values.  The kept ranges are then
    read in one small query and the ranks picked from them.  The first pass
    is shared by all ranks; with dense values it is the only one.
    """
    c = F.col(column)
    lo, hi, n = stats if stats is not None else column_stats(df, column)
    for r in ranks:
        if r < 1 or r > n:
            raise ValueError(f"rank {r} outside 1..{n}")
    # per rank: (low, high, values before the range, values in the range)
    state = {r: (lo, hi, 0, n) for r in ranks}
    while True:
        open_ranges = sorted({(a, b, before, k) for a, b, before, k in state.values() if k > collect_limit and b > a})
        if not open_ranges:
            break
        for a, b, before, _ in open_ranges:
            width = -(-(b - a + 1) // buckets)
            counts = (df.where(c.between(a, b)).groupBy(F.floor((c - F.lit(a)) / F.lit(width)).alias("bucket"))
                      .agg(F.count(F.lit(1)).alias("k")).collect())
            for r, (ra, rb, rbefore, rk) in list(state.items()):
                if (ra, rb, rbefore) != (a, b, before):
                    continue
                seen = before
                for row in sorted(counts, key=lambda x: x["bucket"]):
                    if seen + row["k"] >= r:
                        low = a + row["bucket"] * width
                        state[r] = (low, min(b, low + width - 1), seen, row["k"])
                        break
                    seen += row["k"]
    ranges = sorted({(a, b) for a, b, _, _ in state.values()})
    cond = None
    for a, b in ranges:
        term = c.between(a, b)
        cond = term if cond is None else cond | term
    values = sorted(r[0] for r in df.where(cond).select(c).collect())
    out = []
    for r in ranks:
        a, _, before, _ = state[r]
        start = next(i for i, v in enumerate(values) if v >= a)
        out.append(values[start + (r - before) - 1])
    return out


def split_evenly(df: DataFrame, order: Sequence | str, parts: int, out: str = "split") -> DataFrame:
    """Order-preserving parts of ``ceil(rows / parts)`` rows numbered from 1;
    trailing parts may be short or empty (10 rows in 4 give 3, 3, 3, 1).

    With one unique integer ordering column, the last value of each part is
    found by :func:`values_at_ranks` and every row is placed by comparing its
    value with those cut values, a projection with no shuffle.  Otherwise
    rows get global ordinals first (:func:`row_ordinal`).
    """
    cols = [order] if isinstance(order, str) else list(order)
    single = len(cols) == 1 and isinstance(cols[0], str)
    if single and df.schema[cols[0]].dataType.simpleString() in ("bigint", "int", "smallint", "tinyint"):
        stats = column_stats(df, cols[0])
        total = stats[2]
        size = max(-(-total // parts), 1)
        ranks = [k * size for k in range(1, parts) if k * size < total]
        cuts = values_at_ranks(df, cols[0], ranks, stats=stats) if ranks else []
        split = F.lit(len(cuts) + 1)
        for i, cut in reversed(list(enumerate(cuts))):
            split = F.when(F.col(cols[0]) <= F.lit(cut), F.lit(i + 1)).otherwise(split)
        return df.withColumn(out, split.cast("int"))
    total = df.count()
    size = max(-(-total // parts), 1)
    numbered = row_ordinal(df, cols, "_ordinal")
    return (numbered.withColumn(out, (F.floor((F.col("_ordinal") - 1) / F.lit(size)) + 1).cast("int"))
            .drop("_ordinal"))


def column_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """All rows of ``a`` with only the columns ``b`` lacks, in ``a``'s order."""
    keep = [c for c in a.columns if c not in set(b.columns)]
    return a.select(*keep)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name; missing columns are null, repeats kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def top_k_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows 1..k of each group in ``order`` (a total order), numbered.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so
    only k rows per group and task cross the network.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


#: Whether Spark removes the shuffle files of a query when it ends, not when the
#: driver next collects its garbage.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.  The shuffle
    files it was made from leave the disk then."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_KEY, "false")
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows
    (counted first), else unchanged so the join shuffles both sides."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are large (many keyword tests, long
    vector arithmetic), computed once per row.

    Catalyst collapses stacked projections, which copies an expression into
    every place that reads its column; for large expressions read several
    times that multiplies the work.  Passing the values through a
    one-element ``explode`` (a generator, which projections are not collapsed
    through) keeps a single evaluation.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return (df.select("*", F.explode(F.array(packed)).alias("_computed"))
            .select(*[F.col(f"`{c}`") for c in df.columns], "_computed.*"))
