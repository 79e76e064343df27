"""Arrow batches as flat arrays: texts as one byte array, words and shingles as 64-bit hashes.

A whole block of texts is hashed with a handful of numpy calls, so Python does
no work per word. Blocks are cut by bytes, which bounds a task's memory
whatever the number or the length of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers: dict[int, np.ndarray] = {}


def text_blocks(batches: Iterable[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that the texts of one block hold at most `limit` bytes (or one text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low, before = 0, 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(low, high - low)
            low, before = high, int(ends[high - 1])
    pa.default_memory_pool().release_unused()  # worker processes outlive their tasks


def texts_of(batch: pa.RecordBatch, text: str) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return pc.fill_null(batch.column(text), "").to_pylist()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of UTF-8 bytes, and where each begins (one more entry than texts)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 8 * BLOCK_BYTES:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the word position at which each text begins.

    Words are runs of bytes other than ASCII white space; `lower` folds A-Z.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * _power_table(_BASE, n)[:n], out=sums[1:])
    words = (sums[ends] - sums[starts]) * _power_table(_INVERSE, n)[starts]
    return mix(words + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word n-grams.

    A text with fewer words gives its whole word sequence as one shingle; a text
    without words gives an empty set.
    """
    hashes, at = word_hashes(*flat_bytes(column))
    factor = np.uint64(_BASE)
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        grams *= factor
        grams += hashes[k:k + len(grams)]
    grams = mix(grams)
    for low, high in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if high - low >= words:
            yield np.unique(grams[low:high - words + 1])
        elif high > low:
            h = np.full(1, high - low, np.uint64)
            for w in hashes[low:high]:
                h = h * factor + w
            yield mix(h)
        else:
            yield np.empty(0, np.uint64)


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)
