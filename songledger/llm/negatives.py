"""Hard negatives: for an anchor and one of its positives, rows of other labels
that score nearly as high with the anchor as the positive does.

Anchors and candidates are dealt into blocks of bounded size, and every pair
of blocks is one task's work: a matrix product, of which it returns the best few
rows per anchor.  These short lists are then merged.  The first round finds the
positives, among candidates of the anchor's label only; the second round the
negatives that lie in the window under each positive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from songledger.llm.storage import stored
from songledger.llm.strassen import multiply
from songledger.llm.vectors import pack, unpack, whole_numbers

#: Rows of a block at most and, while that still keeps all cores busy, at least.
MOST_ROWS, LEAST_ROWS = 32_768, 1_024
#: Anchors and candidates multiplied at a time.
TILE = 256, 4_096


def _prepare(scale: int):
    names = ["row", "id", "label", "anchor", "wide", "vector"]

    def run(batches):
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            places, length, entries = whole_numbers(batch.column(3), scale)
            for chosen, wide, vectors in pack(length, entries):
                at = pa.array(places[chosen])
                yield pa.RecordBatch.from_arrays([pa.array(row + places[chosen]), *(batch.column(i).take(at) for i in range(3)), wide, vectors], names)
            row += len(batch)

    return run


def _best(keys: list[np.ndarray], scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores per key, ties by smaller id."""
    order = np.lexsort((ids, -scores, *keys[::-1]))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < most]


def _tiles(anchors: np.ndarray, others: np.ndarray):
    """Scores of all anchors with all candidates, tile by tile."""
    for a in range(0, len(anchors), TILE[0]):
        for c in range(0, len(others), TILE[1]):
            rows, columns = slice(a, a + TILE[0]), slice(c, c + TILE[1])
            yield rows, columns, multiply(anchors[rows].astype(np.int64), others[columns].T.astype(np.int64))


def _sides(table: pa.Table, size: int):
    """Anchors and candidates of one pair of blocks, with their vectors."""
    for role in (True, False):
        side = table.filter(table["seeks"] if role else pc.invert(table["seeks"])).combine_chunks()
        column = lambda name: side[name].chunk(0) if side[name].num_chunks else pa.array([], side[name].type)
        yield side, unpack(column("wide"), column("vector"), size) if len(side) else np.empty((0, size), np.int64)


def _merged(found: list[tuple], most: int, keys: int) -> list[np.ndarray]:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * (keys + 2)
    best = _best(columns[:keys], columns[-2], columns[-1], most)
    return [c[best] for c in columns]


def _positives(size: int, most: int):
    """The best candidates of each anchor in one pair of blocks."""
    def run(table):
        (anchors, x), (others, y) = _sides(table, size)
        own, rows, ids = (t.to_numpy() for t in (anchors["row"], others["row"], others["id"]))
        found = []
        for a, c, scores in _tiles(x, y):
            scores[own[a, None] == rows[None, c]] = np.iinfo(np.int64).min
            least = np.partition(scores, -most, axis=1)[:, -most] if scores.shape[1] > most else np.full(len(scores), np.iinfo(np.int64).min)
            at, to = np.nonzero((scores >= least[:, None]) & (scores > np.iinfo(np.int64).min))
            best = _best([at], scores[at, to], ids[c][to], most)
            found.append((own[a][at[best]], scores[at, to][best], ids[c][to[best]]))
        return pa.table(dict(zip(("row", "score", "id"), _merged(found, most, 1))))

    return run


def _negatives(size: int, most: int, low: int, high: int):
    """The best candidates under each positive in one pair of blocks."""
    def run(table):
        (anchors, x), (others, y) = _sides(table, size)
        own, labels = anchors["row"].to_numpy(), anchors["label"].to_numpy()
        ids, other_labels = others["id"].to_numpy(), others["label"].to_numpy()
        lists = anchors["positives"].combine_chunks()
        lists = lists if isinstance(lists, pa.Array) else lists.chunk(0) if lists.num_chunks else pa.array([], lists.type)
        count = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        # A negative score has no window: its lower end lies above the upper one.
        goals = np.full((len(own), count.max(initial=1)), -1, np.int64)
        goals[np.arange(goals.shape[1]) < count[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        least = np.where(goals < 0, np.iinfo(np.int64).max // 256, goals).min(axis=1)
        found = []
        for a, c, scores in _tiles(x, y):
            goal = goals[a]
            at, to = np.nonzero((100 * scores >= low * least[a, None]) & (100 * scores <= high * goal.max(axis=1)[:, None])
                                & (labels[a, None] != other_labels[None, c]))
            near = scores[at, to]
            for place in range(goal.shape[1]):
                aim = goal[at, place]
                inside = np.flatnonzero((aim >= 0) & (100 * near >= low * aim) & (100 * near <= high * aim))
                best = inside[_best([at[inside]], near[inside], ids[c][to[inside]], most)]
                found.append((own[a][at[best]], np.full(len(best), place), near[best], ids[c][to[best]]))
        return pa.table(dict(zip(("row", "place", "score", "id"), _merged(found, most, 2))))

    return run


def _block_pairs(anchors: DataFrame, others: DataFrame, blocks: tuple[int, int]) -> DataFrame:
    """Every anchor once per block of candidates and every candidate once per
    block of anchors, so that each pair of blocks meets under one key."""
    spread = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    seeking = anchors.select("*", F.lit(True).alias("seeks"), spread(blocks[0]).alias("a")).select("*", every(blocks[1]).alias("c"))
    sought = others.select("*", F.lit(False).alias("seeks"), spread(blocks[1]).alias("c")).select("*", every(blocks[0]).alias("a"))
    return seeking.unionByName(sought, allowMissingColumns=True)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``anchor`` holds and each of its positives, the best
    rows of another label whose score lies within ``window``, in percent of the
    positive's score.

    Entries become whole numbers (``floor(scale * entry)``), and a score is the
    exact inner product with the anchor, which must fit 64 bits times 100.
    Higher scores come first, ties by smaller id.  An anchor's positives are the
    first other rows of its label.  Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score; anchors without a
    positive or a negative in its window have no rows.

    Ids and labels are integers.  Rows without id, label or vector, or with null,
    non-finite or enormous entries take no part.  Vectors shorter than the
    longest count as ending in zeros.  Repeated rows count as rows of their own.
    """
    spark = rows.sparkSession
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
                        F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null and label is not null")
    usable = stored(given.mapInArrow(_prepare(scale), "row long, id long, label long, anchor boolean, wide boolean, vector binary"), "vectors")
    width = F.length("vector") / F.when(F.col("wide"), 8).otherwise(2)
    n, n_anchors, size = usable.agg(F.count(F.lit(1)), F.count_if("anchor"), F.coalesce(F.max(width), F.lit(0)).cast("int")).first()
    block = min(MOST_ROWS, max(LEAST_ROWS, n // (4 * spark.sparkContext.defaultParallelism)))
    blocks = max(1, -(-n_anchors // MOST_ROWS)), max(1, -(-n // block))
    anchors, others = usable.where("anchor").drop("anchor"), usable.drop("anchor")

    same_label = _block_pairs(anchors, others, blocks).groupBy("label", "a", "c").applyInArrow(_positives(size, positives), "row long, score long, id long")
    ranked = same_label.withColumn("place", F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id")) - 1).where(F.col("place") < positives)
    chosen = stored(ranked.select("row", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    goals = chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score")))["positive_score"].alias("positives"))
    other_label = (_block_pairs(anchors.join(goals, "row"), others, blocks).groupBy("a", "c")
                   .applyInArrow(_negatives(size, negatives, *window), "row long, place long, score long, id long"))
    rank = F.row_number().over(Window.partitionBy("row", "place").orderBy(F.desc("score"), "id"))
    return (other_label.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .join(chosen, ["row", "place"]).join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
