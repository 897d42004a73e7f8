"""Whitening of embeddings along their leading principal components.

Entries become whole numbers (``floor(scale * entry)``), so equal vectors are
recognised and sums are exact.  Every distinct vector counts once in the
covariance.  Its matrix is never built: the eigenvectors come from products
with it, each one pass over the distinct vectors, whose tasks return sums of
a fixed size.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from songledger.llm.eigen import leading_pairs
from songledger.llm.storage import stored
from songledger.llm.vectors import as_rows, pack, unpack, whole_numbers

#: Components with less than this share of the variance are rounding noise.
LEAST_SHARE = 1e-12


def _pack(scale: int):
    def run(batches):
        for batch in batches:
            for _, wide, vectors in pack(*whole_numbers(batch.column(0), scale)[1:]):
                yield pa.RecordBatch.from_arrays([wide, vectors], ["wide", "vector"])

    return run


def _sums(vectors: DataFrame, size: int, of) -> np.ndarray:
    """``of`` gives an array for a matrix of vectors; returns the sum of these
    arrays over all distinct vectors."""
    def run(batches):
        total = of(np.empty((0, size)))
        for batch in batches:
            total = total + of(unpack(batch.column(0), batch.column(1), size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

    shape = of(np.empty((0, size))).shape
    sums = vectors.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(int(np.prod(shape)))
    result[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return result.reshape(shape)


def _project(scale: int, size: int, sums: np.ndarray, mean: np.ndarray, turn: np.ndarray):
    def run(batches):
        k = turn.shape[1]
        for batch in batches:
            places, length, entries = whole_numbers(batch.column(1), scale)
            rows = as_rows(length, entries, size)
            repeat = lambda values: pa.array(np.repeat(values, k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(places, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                repeat((rows * rows).sum(axis=1)), repeat(rows @ sums), pa.array(((rows - mean) @ turn).ravel())],
                ["id", "component", "squares", "along", "whitened"])

    return run


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector along the leading principal components, in units of their
    standard deviation: one row per vector and component, with

    * n: number of distinct vectors, after entries became whole numbers x,
    * deviation: sum of (n * x - sum of x over the distinct vectors) ** 2,
    * whitened, and explained: the component's share of all variance,
    * identity_error: largest difference between the whitened distinct vectors'
      covariance and the identity.

    Null vectors and those with null, non-finite or enormous entries (2**63
    after scaling) have no rows.  Vectors shorter than the longest count as
    ending in zeros.  Repeated rows each get their rows.  There are fewer
    components where the vectors span fewer directions, so none for a table
    with less than two distinct vectors.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    distinct = stored(rows.select("vector").mapInArrow(_pack(scale), "wide boolean, vector binary").dropDuplicates(), "vectors")
    width = F.length("vector") / F.when(F.col("wide"), 8).otherwise(2)
    n, size = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(width), F.lit(0)).cast("int")).first()
    sums = _sums(distinct, size, lambda x: x.sum(axis=0))
    mean = sums / max(n, 1)
    variance = float(_sums(distinct, size, lambda x: np.square(x - mean).sum(keepdims=True))[0, 0]) / max(n, 1)

    def product(block):
        def of(x):
            x = x - mean
            return x.T @ (x @ block)
        return _sums(distinct, size, of) / n

    values, turn = leading_pairs(product, size, components) if variance else (np.empty(0), np.empty((size, 0)))
    spread = values > LEAST_SHARE * variance
    values, turn = values[spread], turn[:, spread] / np.sqrt(values[spread])
    k = len(values)

    def moments(x):
        x = np.column_stack([(x - mean) @ turn, np.ones(len(x))])
        return x.T @ x

    second = _sums(distinct, size, moments) / max(n, 1)
    error = np.abs(second[:k, :k] - np.outer(second[k, :k], second[k, :k]) - np.eye(k)).max(initial=0.0)

    whole = np.rint(sums).astype(np.int64)
    number = lambda value: F.lit(Decimal(value))
    shares = F.array(*(F.lit(float(v / variance)) for v in values)) if k else F.array(F.lit(0.0))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_project(scale, size, whole, mean, turn), f"id {id_type}, component int, squares long, along long, whitened double")
            .select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"),
                    (number(n * n) * F.col("squares") - number(2 * n) * F.col("along") + number(sum(int(s) ** 2 for s in whole))).alias("deviation"),
                    "whitened", F.element_at(shares, F.col("component")).alias("explained"), F.lit(float(error)).alias("identity_error")))
