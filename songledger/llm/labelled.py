"""A bounded, repeatable sample of labelled documents for fitting models."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F


def held_out(key, folds: int, fold: int):
    """True for the keys kept away from training: crc32 of the key's text
    modulo ``folds`` is ``fold``."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most_docs: int, ones: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """Texts and labels of at most ``most_docs`` labelled documents, at most
    the share ``ones`` of them with label 1, chosen by a hash of the id.  Rows without an id or a 0/1 label are left out; a repeated id
    counts once."""
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label")) \
        .where(F.col("_id").isNotNull() & F.col("label").isin(0, 1))
    order = [F.xxhash64(F.col("_id").cast("string")), F.col("_id"), F.col("label")]
    picked = None
    for value, most in ((0, int(most_docs * (1 - ones))), (1, int(most_docs * ones))):
        some = known.where(F.col("label") == value).orderBy(*order).limit(most)
        picked = some if picked is None else picked.unionByName(some)
    # At most most_docs ids: small enough to broadcast at any corpus size.
    rows = (docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(picked.dropDuplicates(["_id"])), "_id")
            .toArrow())
    keys = pc.sort_indices(rows, sort_keys=[("_id", "ascending"), ("text", "ascending")])
    return rows.take(keys)
