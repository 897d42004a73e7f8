"""Packing of tokenised documents into training sequences of balanced cost.

A piece of n tokens costs ``linear * n + quadratic * n * n``: the second part
is attention inside the document.  Pieces are taken in descending order, and
each goes to the cheapest sequence that has room.  A piece that doesn't fit
there is cut; its rest is taken in turn.  No piece fills a sequence alone: long
documents are cut so that each sequence also has room for cheaper ones.  So
sequences are full, and no batch waits for one sequence of costly documents.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, types as T

from songledger.llm.tokens import ByteTokenizer

#: Tokens gathered before they are packed: 2,048 sequences of 2,048 tokens.
POOL_TOKENS = 1 << 22


def assign(lengths: list[int], room: list[int], longest: int, linear: float = 1.0, quadratic: float = 1 / 2048):
    """Deal pieces of the given lengths, cut to ``longest`` tokens at most, to
    sequences with the given room.

    Returns (piece, start, length, sequence, offset) parts and the
    (piece, start, length) rests for which no room was left.
    """
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    open_ = [(0.0, s, 0) for s, r in enumerate(room) if r]
    heapq.heapify(open_)
    placed = []
    while waiting and open_:
        n, piece, start = heapq.heappop(waiting)
        cost, s, used = heapq.heappop(open_)
        take = min(-n, room[s] - used, longest)
        placed.append((piece, start, take, s, used))
        if take < -n:
            heapq.heappush(waiting, (n + take, piece, start + take))
        if used + take < room[s]:
            heapq.heappush(open_, (cost + linear * take + quadratic * take * take, s, used + take))
    return placed, [(piece, start, -n) for n, piece, start in waiting]


def _batches(batches, tokenizer: str, end_id: int, length: int, longest: int, schema: pa.Schema):
    encoder = ByteTokenizer(tokenizer)
    sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
    pool, gathered = [], 0  # (id, tokens, tokens before, tokens of the document)

    def packed(last: bool):
        nonlocal pool, gathered, sequence
        room = [length] * (gathered // length)
        if last:
            # Sequences as long as a power of two need no padding.
            room += [1 << k for k in range(length.bit_length(), -1, -1) if (gathered % length) >> k & 1]
        placed, rest = assign([len(p[1]) for p in pool], room, longest)
        for at in range(0, len(placed), 1000):
            rows = [(pool[i][0], pool[i][2] + start, n, pool[i][1][start: start + n].tobytes(), pool[i][3], sequence + s, offset)
                    for i, start, n, s, offset in placed[at: at + 1000]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        sequence += len(room)
        pool = [(pool[i][0], pool[i][1][start: start + n], pool[i][2] + start, pool[i][3]) for i, start, n in rest]
        gathered = sum(n for _, _, n in rest)

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id))
            for start in range(0, len(ids), POOL_TOKENS):
                part = ids[start: start + POOL_TOKENS]
                pool.append((key, part, start, len(ids)))
                gathered += len(part)
                if gathered >= POOL_TOKENS:
                    yield from packed(False)
    yield from packed(True)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
         longest: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, in
    pieces of at most ``longest`` (by default three quarters of that; the
    shorter, the more alike the costs and the more documents are cut).

    A document's tokens are those of its text (null: none) and ``end_id``.
    One row per piece: the document's id; ``start``, its tokens before the
    piece; ``length``; ``ids``, the piece's tokens as little-endian unsigned
    32-bit numbers; ``doc_tokens``; ``sequence_id``; and ``offset``, the
    piece's place there, without gaps from 0.  Each task packs its own rows,
    so nothing is shuffled; all its sequences are full, except that its last
    tokens go to sequences whose lengths are powers of two.  Rows that
    repeat an id are documents of their own; a null id stays null.
    """
    longest = longest or max(1, length * 3 // 4)
    kind = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, kind), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _batches(batches, tokenizer, end_id, length, longest, to_arrow_schema(schema))

    return docs.select(id_col, text_col).mapInArrow(run, schema)
