"""Word and n-gram hashes of whole Arrow text columns, computed with numpy.

A column's texts lie behind one another in one UTF-8 buffer, so the words of
thousands of texts are found and hashed by a few array operations instead of
a Python loop over words.  White space is the ASCII kind (space, tab, line
feed, vertical tab, form feed, carriage return), which never occurs inside
a multi-byte character.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Class of each byte: 0 white space, 1 ASCII punctuation, 2 anything else.
WORD_CLASS = np.full(256, 2, np.uint8)
WORD_CLASS[[9, 10, 11, 12, 13, 32]] = 0
SYMBOL_CLASS = WORD_CLASS.copy()
SYMBOL_CLASS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts (one more
    than there are texts).  A null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    start, end = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8, end - start, start) if end > start else np.zeros(0, np.uint8)
    return data, offsets - start


def slices(column: pa.Array, most_bytes: int = 4 * CHUNK_BYTES):
    """Pieces of a text column of about ``most_bytes`` of text, or one
    longer text, so that work arrays stay small whatever the batch holds."""
    _, offsets = text_buffer(column)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield column.slice(at, upto - at)
        at = upto


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    up, down = ones.copy(), ones
    up[1:], down[1:] = _BASE, _BASE_INVERSE
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    room = max(CHUNK_BYTES + 1, 1 << int(size - 1).bit_length())
    return _powers(room)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any piece ``data[i:j]`` follows as
    ``(sums[j] - sums[i]) * inverse power i``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def hash_words(column: pa.Array, lower: bool = False, symbols: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and for each text the position
    of its first word (plus the end).

    ``lower`` folds A-Z first.  ``symbols`` also splits words where ASCII
    punctuation begins or ends, so that punctuation counts as words.  Work
    arrays cover about ``CHUNK_BYTES`` at a time, or the longest word.
    """
    data, offsets = text_buffer(column)
    if lower:
        data = LOWER[data]
    kind = (SYMBOL_CLASS if symbols else WORD_CLASS)[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & (kind > 0))
    ends = np.flatnonzero(edge[1:] & (kind > 0)) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + CHUNK_BYTES, "right")))
        sums = prefix_sums(data[low:ends[upto - 1]])
        s, e = starts[at:upto] - low, ends[at:upto] - low
        hashes[at:upto] = (sums[e] - sums[s]) * powers(len(sums))[1][s]
        at = upto
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams, A-Z folded.
    A text of fewer words has its whole sequence as its only n-gram, a text
    without words none."""
    hashes, first = hash_words(column, lower=True)
    joined = hashes[: max(0, len(hashes) - words + 1)].copy()
    for k in range(1, words):
        joined = joined * _BASE + hashes[k: k + len(joined)]
    joined = mix(joined)
    sets = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= words:
            sets.append(np.unique(joined[low: high - words + 1]))
        elif high > low:
            short = np.uint64(high - low)
            with np.errstate(over="ignore"):
                for h in hashes[low:high]:
                    short = short * _BASE + h
            sets.append(mix(np.array([short])))
        else:
            sets.append(hashes[:0])
    return sets
