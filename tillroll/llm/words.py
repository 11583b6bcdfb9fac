"""Words and word shingles of text columns as 64-bit hashes, whole Arrow columns at a time.

Words are runs of characters other than the blank and the control characters 9 to 13. Hashing works
on the UTF-8 bytes of the column, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; bounds the memory of a task whatever the text lengths.
CHUNK_BYTES = 1 << 19
#: Bytes of text that operators handle at once; a longer text is handled alone.
CHUNK_TEXT = 4 << 20

_rng = np.random.Generator(np.random.PCG64(20240607))
_EXACT = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_EXACT[BLANK] = 0
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batches: Iterator[pa.RecordBatch], text: int, limit: int = CHUNK_TEXT) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high


def word_starts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string column, where each row begins in them, and where each word does."""
    column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64), np.empty(0, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64), np.empty(0, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    space = BLANK[data]
    begins = ~space
    begins[1:] &= space[:-1]
    first = offsets[:-1][(offsets[:-1] < len(data))]
    begins[first[~space[first]]] = True
    return data, offsets, np.flatnonzero(begins)


def hash_words(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and where each row's words begin.

    Row i has the hashes ``[bounds[i]:bounds[i + 1]]``; a null has none. Without ``fold_case``,
    capitals differ from small letters.
    """
    data, offsets, starts = word_starts(column)
    code = _FOLDED if fold_case else _EXACT
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + CHUNK_BYTES)))
        end = starts[high] if high < len(starts) else len(data)
        part, at = data[starts[low] : end], starts[low:high] - starts[low]
        length = np.diff(at, append=len(part))
        place = np.arange(len(part)) - np.repeat(at, length)
        powers = np.full(int(length.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        out[low:high] = np.add.reduceat(code[part] * powers[place], at)
        low = high
    return mix(out), np.searchsorted(starts, offsets).astype(np.int64)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles of ``size`` words, sorted, and where each row's begin.

    A row with fewer words has its whole sequence as one shingle; one without words has none.
    """
    counts = np.diff(bounds)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(edges[-1]) - np.repeat(edges[:-1] - bounds[:-1], n)
    end = np.repeat(bounds[1:], n)
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        here = at + i
        inside = here < end
        total += np.where(inside, words[np.where(inside, here, 0)] if len(words) else 0, _PLACE[63]) * _PLACE[i]
    total = mix(total)
    for low, high in zip(edges[:-1], edges[1:]):
        if high - low > 1:
            total[low:high].sort()
    fresh = np.ones(len(total), bool)
    fresh[1:] = total[1:] != total[:-1]
    fresh[edges[:-1][n > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return total[fresh], kept[edges]
