"""Vectors of whole numbers: from list columns to bytes and matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_numbers(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``floor(scale * entry)`` of a list column's usable vectors: their places
    in the column, their lengths, and all their entries.  Null vectors and those
    with null, non-finite or enormous entries (2**63 after scaling) aren't
    usable."""
    length = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = np.floor(scale * column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False))
    fits = np.abs(entries) < 2.0 ** 63
    misfits = np.concatenate([[0], np.cumsum(~fits)])
    ends = np.cumsum(length)
    usable = (misfits[ends] == misfits[ends - length]) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.flatnonzero(usable), length[usable], entries[np.repeat(usable, length)].astype(np.int64)


def as_rows(length: np.ndarray, entries: np.ndarray, size: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    if (length == size).all():
        return entries.reshape(-1, size)
    rows = np.zeros((len(length), size), entries.dtype)
    rows[np.arange(size) < length[:, None]] = entries
    return rows


def pack(length: np.ndarray, entries: np.ndarray):
    """Vectors as bytes, two a number if that holds the whole vector, else
    eight.  Yields, for each width in use, the vectors' places, whether it is
    the wide one, and their bytes."""
    beyond = np.concatenate([[0], np.cumsum(entries != entries.astype(np.int16))])
    ends = np.cumsum(length)
    wide = beyond[ends] > beyond[ends - length]
    for chosen, kind in ((~wide, np.int16), (wide, np.int64)):
        if chosen.any():
            data = entries[np.repeat(chosen, length)].astype(kind)
            offsets = np.concatenate([[0], np.cumsum(length[chosen])]) * data.itemsize
            vectors = pa.Array.from_buffers(pa.binary(), int(chosen.sum()), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            yield np.flatnonzero(chosen), pa.array(np.full(len(vectors), kind is np.int64)), vectors


def unpack(wide: pa.Array, vectors: pa.Array, size: int) -> np.ndarray:
    """The rows that ``pack`` turned into bytes, in the order given."""
    wide = wide.to_numpy(zero_copy_only=False).astype(bool)
    parts = {}
    for flag, kind in ((False, np.int16), (True, np.int64)):
        if (wide == flag).any():
            _, offsets, data = (vectors if (wide == flag).all() else vectors.filter(pa.array(wide == flag))).cast(pa.large_binary()).buffers()
            n = int((wide == flag).sum())
            shift = vectors.offset * 8 if (wide == flag).all() else 0
            ends = np.frombuffer(offsets, np.int64, n + 1, shift) // np.dtype(kind).itemsize
            entries = np.frombuffer(data, kind, ends[-1])[ends[0]:] if ends[-1] else np.empty(0, kind)
            parts[flag] = as_rows(np.diff(ends), entries, size)
    if len(parts) == 1:
        return next(iter(parts.values()))
    rows = np.zeros((len(wide), size), np.int64)
    for flag, part in parts.items():
        rows[wide == flag] = part
    return rows
