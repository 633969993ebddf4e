"""Numpy views of Arrow text columns and small helpers for ragged (variable-length) rows."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column, NULL as empty; row i is bytes[offsets[i]:offsets[i + 1]]."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, values = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def free_memory() -> None:
    """Hands memory that is no longer used back to the system.

    Spark keeps Python workers for later tasks. Without this, each would hold on
    to the most it ever needed, and together they outgrow an executor.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a text column, each of at most max_bytes unless one row alone is longer."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield column.slice(start, end - start)
        start = end
    free_memory()


def batch_slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most max_bytes of text, or one longer row."""
    for batch in batches:
        start = 0
        for part in slices(batch.column(text), max_bytes):
            yield batch.slice(start, len(part))
            start += len(part)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of every (start, length), concatenated."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def words_at(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as a little-endian integer; `padded` ends in 8 spare bytes."""
    every = np.ndarray((len(padded) - 7,), np.dtype("<u8"), padded, strides=(1,))
    return every[at]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span data[start:start + length]."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = lengths.astype(np.uint64) * _MIX
    live, at, left = slice(None), starts, lengths
    while len(left):
        word = words_at(padded, at) & _WORD_MASKS[np.minimum(left, 8)]
        mixed = (hashes[live] ^ word) * _MIX
        hashes[live] = mixed ^ (mixed >> np.uint64(29))
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))
