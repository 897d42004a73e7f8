"""Exact Jaccard self-join of documents on word n-grams, as components.

Jaccard distance is a metric, so distances to a few pivot documents rule out
most pairs.  Unrelated texts are all at distance 1, though, which no pivot
can tell apart.  The join therefore runs in three steps, each exact:

1. Documents too few of whose n-grams occur elsewhere can't have a partner.
   Only hashes are exchanged, each once per batch of documents, so a passage
   that a third of the corpus holds weighs no more than any other.
2. The rest meet where they share one of their rarest n-grams.  The smallest
   id there is the pivot; every other document is compared with it.  All
   documents compared with one pivot form its region.
3. Two documents within the limit of their pivot are connected through it.
   For any other pair, the triangle inequality bounds how far the distances
   to the pivot may differ.  Region members inside that window are compared
   in blocks of bounded size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from songledger.llm.hashing import shingle_sets, slices
from songledger.llm.storage import stored
from songledger.operators.components import connected_components

#: Similarity limit as a fraction: 100 * shared >= 75 * union.
SHARE, WHOLE = 75, 100
FLUSH_HASHES, FLUSH_DOCS = 2_000_000, 60_000
BLOCK_HASHES = 2_000_000
#: Bytes of text whose hashes one range of the first filter should hold.
RANGE_BYTES = 12_000_000
_MANY = (1 << 32) - 1


def _least(n):
    """Shared n-grams that a set of n needs at least with any partner."""
    return -(-SHARE * n // WHOLE)


def _exchange(words: int, ranges: int):
    """Map step of the first filter: the lower half of each document's
    hashes, by equal ranges of the hash space.  Documents are numbered, so
    that a range needs their places in the batch only; all else about them
    goes to one range per batch."""
    names = ("ids", "sizes", "known", "prints", "hashes", "owners")
    schema = pa.schema([("range", pa.int32()), ("first", pa.int64())] + [(c, pa.binary()) for c in names])

    def flush(first, home, ids, sets):
        sizes = np.array([len(s) for s in sets], np.int64)
        prints = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
        lower = [s[: len(s) - _least(len(s)) + -(-len(s) // 4)] for s in sets]
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in lower])
        hashes = np.concatenate(lower)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        same = hashes[1:] == hashes[:-1]
        twice = np.append(same, False) | np.insert(same, 0, False) if len(hashes) else same
        known = np.bincount(owner[twice], minlength=len(sets))
        owner = np.where(twice, _MANY, owner)
        new = np.insert(~same, 0, True) if len(hashes) else same
        hashes, owner = hashes[new], owner[new].astype(np.uint32)
        ranged = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        cuts = np.searchsorted(ranged, np.arange(ranges + 1, dtype=np.uint64))
        about = ids.tobytes(), sizes.tobytes(), known.tobytes(), prints
        used = np.union1d(np.flatnonzero(np.diff(cuts)), [home]).tolist()
        rows = [(r, first, *(about if r == home else (b"",) * 4), hashes[cuts[r]: cuts[r + 1]].astype(np.uint32).tobytes(),
                 owner[cuts[r]: cuts[r + 1]].tobytes()) for r in used]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches):
        task = TaskContext.get().partitionId()
        ids, sets, held, first, home = [], [], 0, task << 36, task * 7919
        for batch in batches:
            at = 0
            for piece in slices(batch.column(1)):
                found = shingle_sets(piece, words)
                ids.append(batch.column(0).slice(at, len(piece)).to_numpy(zero_copy_only=False))
                at += len(piece)
                sets += found
                held += sum(map(len, found))
                if held > FLUSH_HASHES or len(sets) > FLUSH_DOCS:
                    yield flush(first, home % ranges, np.concatenate(ids), sets)
                    first, home = first + len(sets), home + 1
                    ids, sets, held = [], [], 0
        if sets:
            yield flush(first, home % ranges, np.concatenate(ids), sets)

    return run


def _count(table: pa.Table) -> pa.Table:
    """Per document, how many of its hashes of one range occur elsewhere."""
    rows = table.to_pylist()
    hashes = [np.frombuffer(r["hashes"], np.uint32) for r in rows]
    _, at, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    shared = np.split(times[at] > 1, np.cumsum([len(h) for h in hashes])[:-1])
    found = []
    for r, hit in zip(rows, shared):
        owner = np.frombuffer(r["owners"], np.uint32)
        places, count = np.unique(owner[hit & (owner != _MANY)], return_counts=True)
        found.append(pa.table({"row": r["first"] + places.astype(np.int64), "shared": count}))
        if r["ids"]:
            ids, sizes, known = (np.frombuffer(r[c], np.int64) for c in ("ids", "sizes", "known"))
            prints = [r["prints"][i: i + 16] for i in range(0, 16 * len(ids), 16)]
            found.append(pa.table({"row": r["first"] + np.arange(len(ids)), "shared": known, "id": ids, "n": sizes, "print": pa.array(prints, pa.binary())}))
    schema = pa.schema([("row", pa.int64()), ("shared", pa.int64()), ("id", pa.int64()), ("n", pa.int64()), ("print", pa.binary())])
    return pa.concat_tables([schema.empty_table(), *found], promote_options="default")


def _sets(words: int):
    schema = pa.schema([("id", pa.int64()), ("print", pa.binary()), ("n", pa.int64()), ("grams", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            at = 0
            for piece in slices(batch.column(1)):
                sets = [s.view(np.int64) for s in shingle_sets(piece, words)]
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(piece)),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(ends, np.concatenate(sets))], schema=schema)
                at += len(piece)

    return run


def _join_block(table: pa.Table) -> pa.Table:
    """Links inside one block of a region: each seeker against the members
    in its distance window, one link per group that is connected so far."""
    rows = table.sort_by("id")
    ids, far, n = (rows[c].to_numpy() for c in ("id", "distance", "n"))
    seeks, member = rows["seeks"].to_numpy(), rows["member"].to_numpy()
    grams = rows["grams"].combine_chunks()
    grams = grams if isinstance(grams, pa.Array) else grams.chunk(0)
    length = grams.value_lengths().to_numpy()
    values, ends = grams.flatten().to_numpy(), np.concatenate([[0], np.cumsum(length)])
    held = np.repeat(member, length)
    owner = np.repeat(np.arange(len(ids)), length)[held]
    order = np.argsort(values[held], kind="stable")
    index, owner = values[held][order], owner[order]
    group = {int(i): int(i) for i in ids}

    def top(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    near = [int(i) for i, d in zip(ids, far) if d <= 1 - SHARE / WHOLE]
    for i in near[1:]:
        group[i] = near[0]
    found = []
    for s in np.flatnonzero(seeks):
        own = values[ends[s]: ends[s + 1]]
        low, high = np.searchsorted(index, own, "left"), np.searchsorted(index, own, "right")
        size = high - low
        places = np.arange(size.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        shared = np.bincount(owner[places], minlength=len(ids))
        window = np.abs(far - far[s]) <= 1 - SHARE / WHOLE + 1e-9
        for m in np.flatnonzero(window & (ids != ids[s]) & (WHOLE * shared >= SHARE * (n + n[s] - shared))):
            a, b = top(int(ids[s])), top(int(ids[m]))
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((int(ids[s]), int(ids[m])))
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def linked_pairs(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents whose sets are similar.

    ``sets`` holds distinct sets: id, n, grams (distinct numbers).  Each pair
    of similar sets ends up connected, though not by a link of its own where
    others connect it already.
    """
    tokens = sets.select("id", "n", F.explode("grams").alias("gram"))
    common = tokens.join(tokens.groupBy("gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "gram")
    # Rarest first; n-grams without a second holder come before all others,
    # and as no pair shares them, they are left out from here on.
    sets = stored(common.groupBy("id", "n").agg(F.array_sort(F.collect_set(F.struct("holders", "gram")))["gram"].alias("grams"))
                  .withColumn("spare", F.size("grams") - F.ceil(F.col("n") * SHARE / WHOLE).cast("int") + 1)
                  .where(F.col("spare") > 0), "common")
    meeting = sets.select("id", F.explode(F.slice("grams", F.lit(1), F.col("spare"))).alias("gram"))
    pivots = meeting.groupBy("gram").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("docs")).where(F.col("docs") > 1)
    # Pairs are narrow.  Once stored, their size is known before the sets are
    # joined to them, and only the sets of pivots move to the pivots' side.
    pairs = stored(meeting.join(pivots, "gram").where(F.col("id") != F.col("pivot")).select("id", "pivot").distinct(), "pairs")
    pivot_sets = (pairs.select(F.col("pivot").alias("id")).distinct().join(sets, "id")
                  .select(F.col("id").alias("pivot"), F.col("n").alias("pivot_n"), F.col("grams").alias("pivot_grams")))
    with_sets = pairs.join(sets, "id").join(pivot_sets, "pivot")
    shared = F.size(F.array_intersect("grams", "pivot_grams"))
    region = stored(with_sets.select("pivot", "id", "n", shared.alias("shared"), (F.col("n") + F.col("pivot_n") - shared).alias("union"))
                    .select("pivot", "id", "n", (1 - F.col("shared") / F.col("union")).alias("distance"),
                            (WHOLE * F.col("shared") >= SHARE * F.col("union")).alias("linked")), "region")
    limit = 1 - SHARE / WHOLE
    seekers = ~F.col("linked")
    # The nearest seeker's distance less the limit bounds the members that matter.
    plan = (region.groupBy("pivot").agg(F.min(F.when(seekers, F.col("distance"))).alias("nearest"), F.count(F.lit(1)).alias("docs"),
                                        F.sum(F.when(seekers, F.col("n"))).alias("seeking"), F.sum("n").alias("all"))
            .where(F.col("nearest").isNotNull() & (F.col("docs") > 1))
            .select("pivot", "nearest", F.ceil(F.col("seeking") / BLOCK_HASHES).cast("int").alias("rows"),
                    F.ceil(F.col("all") / BLOCK_HASHES).cast("int").alias("columns")))
    inside = region.join(plan, "pivot").where(F.col("distance") >= F.col("nearest") - limit - 1e-9)
    # A seeker visits all blocks of its row, a member all blocks of its
    # column; a seeker is also a member, and goes only once to the block where
    # both meet.
    row, column = (F.pmod(F.xxhash64("id"), F.col(count)).cast("int") for count in ("rows", "columns"))
    block = lambda r, c, seeks, member: F.struct(r.alias("row"), c.alias("column"), seeks.alias("seeks"), member.alias("member"))
    seeking = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: block(row, c, F.lit(True), c == column))
    held = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: block(r, column, F.lit(False), F.lit(True)))
    visits = F.when(seekers, F.concat(seeking, F.filter(held, lambda x: x["row"] != row))).otherwise(held)
    blocks = stored(inside.select("pivot", "id", "n", "distance", F.inline(visits)), "blocks")
    within = (blocks.join(sets.select("id", "grams"), "id").groupBy("pivot", "row", "column")
              .applyInArrow(_join_block, "a long, b long"))
    return region.where("linked").select(F.col("id").alias("a"), F.col("pivot").alias("b")).unionByName(within)


def similar_components(docs: DataFrame, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document: (id, n_shingles, component_id).

    A document's set holds its distinct word n-grams, A-Z lower-cased; one
    with fewer words has its whole sequence as its only n-gram.  Documents
    are linked when their sets have a Jaccard similarity of 0.75 or more, and
    ``component_id`` is the smallest id reachable by links.  Documents
    without words (null and empty texts) have empty sets and no links.  Ids
    are integers; of rows that repeat an id only one counts, the same in every
    run, and rows without an id are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(64, length // RANGE_BYTES)
    parts = texts.mapInArrow(_exchange(words, ranges), "range int, first long, ids binary, sizes binary, known binary, prints binary, hashes binary, owners binary")
    counts = (parts.groupBy("range").applyInArrow(_count, "row long, shared long, id long, n long, print binary")
              .groupBy("row").agg(F.max("id").alias("id"), F.max("n").alias("n"), F.max("print").alias("print"), F.sum("shared").alias("shared")))
    sizes = stored(counts.groupBy("id").agg(F.max(F.struct("print", "n", "shared")).alias("set")).select("id", "set.*"), "sizes")
    candidates = sizes.where("n > 0 and 16 * shared >= 3 * n").select("id", "print")
    # Equal sets are joined as one.
    first = candidates.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = candidates.join(first.where("copies > 1"), "print").where("id != first")
    wanted = stored(first.select(F.col("first").alias("id"), F.col("print").alias("wanted")), "wanted")
    distinct = stored(texts.join(wanted.select("id"), "id", "left_semi").where("text is not null")
                      .mapInArrow(_sets(words), "id long, print binary, n long, grams array<long>")
                      .join(wanted, "id").where("print = wanted").select("id", "n", "grams"), "sets")
    links = linked_pairs(distinct).unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    labels = connected_components(links)
    return (sizes.join(labels, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
