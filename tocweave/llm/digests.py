"""Document fingerprints whose overlap tells how much of their text two documents share.

Every window of 16 bytes has an entropy, and how rare that entropy is in the corpus
ranks the window. Of each 32 neighbouring windows the rarest wins, and windows that win
often enough are the text's features. Features go, in order, into a chain of Bloom
filters: once a filter has taken 160, the next one begins. The filters are the
fingerprint. Two fingerprints are compared filter by filter, by the bits they share
beyond those that chance would give them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tocweave.llm.ragged import hash_spans, ranges, slices, text_bytes

WINDOW = 16
NEIGHBOURS = 32
LEAST_WINS = 8
CLASSES = 256
# Windows of fewer bits of entropy per byte (runs of blanks or dashes) rank last.
LEAST_ENTROPY = 2.0
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
# Shared bits up to this part of the way from chance to all count as chance.
CHANCE = 0.1
SLICE_BYTES = 1 << 20
BLOCK = 1 << 18


def _repeat_terms() -> np.ndarray:
    """What the c-th equal byte adds to a window's sum of c log2 c, in whole numbers that end below 2^14."""
    counts = np.arange(WINDOW + 1)
    sums = counts * np.log2(np.maximum(counts, 1))
    return np.diff(np.rint(sums / sums[-1] * (CLASSES * 64 - 1)).astype(np.int32), prepend=0)


_TERMS = _repeat_terms()


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Class of every window's entropy: 0 if all bytes differ, the last class if all are equal."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.uint8)
    behind, before = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for start in range(0, len(data), BLOCK):  # blocks that fit the processor's cache
        part = data[start : start + BLOCK + WINDOW - 1]
        for step in range(1, WINDOW):
            same = part[step:] == part[:-step]
            behind[start : start + min(len(same), BLOCK)] += same[:BLOCK]
            to = start + step
            before[to : to + min(len(same), BLOCK)] += same[:BLOCK]
    # Each window drops its first byte and takes in the next one.
    first = _TERMS[before[:WINDOW]].sum(dtype=np.int32)
    change = _TERMS[before[WINDOW:]] - _TERMS[behind[: n - 1]]
    return (np.concatenate([[first], change]).cumsum(dtype=np.int32) >> 6).astype(np.uint8)


def _window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first window, number of windows) of every text."""
    return offsets[:-1], np.maximum(np.diff(offsets) - WINDOW + 1, 0)


def rarity_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each entropy class, 0 for the rarest among all windows of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                data, offsets = text_bytes(part)
                starts, sizes = _window_starts(offsets)
                total += np.bincount(entropy_classes(data)[ranges(starts, sizes)], minlength=CLASSES)
        yield pa.RecordBatch.from_pydict({"class": np.arange(CLASSES), "windows": total})

    found = docs.select(text).mapInArrow(count, "class long, windows long").groupBy("class").agg(F.sum("windows"))
    windows = np.zeros(CLASSES, np.int64)
    for row in found.collect():
        windows[row[0]] = row[1]
    # Entropy falls in proportion to the class, from log2(WINDOW) bits to none.
    poor = np.log2(WINDOW) * (1 - np.arange(CLASSES) / CLASSES) < LEAST_ENTROPY
    order = np.lexsort((windows, poor))
    ranks = np.empty(CLASSES, np.uint8)
    ranks[order] = np.arange(CLASSES)
    return ranks


def features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every text's features, in order and without repeats.

    A text shorter than a window is itself its feature; an empty one has none.
    """
    starts, sizes = _window_starts(offsets)
    kind = np.uint32 if len(data) < 1 << 24 else np.uint64
    lowest = ranks[entropy_classes(data)].astype(kind) << kind(24 if kind is np.uint32 else 40)
    lowest |= np.arange(len(lowest), dtype=kind)
    place = kind((1 << (24 if kind is np.uint32 else 40)) - 1)
    some = np.flatnonzero(sizes)
    bounds = np.stack([starts[some], starts[some] + sizes[some]], axis=1).ravel()
    # The rarest window of a text is a feature in any case.
    first = np.minimum.reduceat(np.append(lowest, kind(0)), bounds)[::2] & place if len(some) else bounds
    reach = 1
    while reach < NEIGHBOURS:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    whole = ranges(starts, np.maximum(sizes - NEIGHBOURS + 1, 0))
    wins = np.bincount(lowest[whole] & place, minlength=len(data))
    wins[first] = LEAST_WINS
    chosen = np.flatnonzero(wins >= LEAST_WINS)
    short = np.flatnonzero((sizes == 0) & (np.diff(offsets) > 0))
    begin = np.concatenate([chosen, offsets[short]])
    length = np.concatenate([np.full(len(chosen), WINDOW), np.diff(offsets)[short]])
    owner = np.searchsorted(offsets, begin, "right") - 1
    hashes = hash_spans(data, begin, length)
    order = np.lexsort((begin, hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(owner[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    kept = np.sort(order[new])
    kept = kept[np.argsort(begin[kept], kind="stable")]
    return owner[kept], hashes[kept]


def filter_chains(owner: np.ndarray, hashes: np.ndarray, count: int) -> list[bytes]:
    """The Bloom filters of `count` texts, one behind the other."""
    sizes = np.bincount(owner, minlength=count)
    filters = -(-sizes // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    number = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for k in range(HASHES):
        bits[first[owner] + number // FILTER_FEATURES, hashes >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)] = True
    packed, size = np.packbits(bits, axis=1).tobytes(), FILTER_BITS // 8
    return [packed[a * size : (a + n) * size] for a, n in zip(first.tolist(), filters.tolist(), strict=True)]


def fingerprint(ranks: np.ndarray) -> Callable[[Column | str], Column]:
    """A function from a text column to its fingerprints, for windows ranked by `rarity_ranks`.

    Equal texts have equal fingerprints. A NULL or empty text has an empty one.
    Fingerprints can be compared if they were made with the same ranks.
    """

    @F.arrow_udf("binary")
    def chains(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = []
            for part in slices(column, SLICE_BYTES):
                data, offsets = text_bytes(part)
                found += filter_chains(*features(data, offsets, ranks), len(part))
            yield pa.array(found, pa.binary())

    return chains


def chain_likeness(a: bytes, b: bytes) -> float:
    """Mean over the shorter chain's filters of the best overlap with one of the other chain's, from 0 to 1."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    chains = sorted((a, b), key=lambda x: (len(x), x))  # the same whichever comes first
    a, b = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in chains)
    ones_a, ones_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for bits, ones in zip(a, ones_a.tolist(), strict=True):
        both = np.bitwise_count(b & bits).sum(axis=1, dtype=np.int64)
        most, chance = np.minimum(ones_b, ones), ones_b * ones / FILTER_BITS
        floor = chance + CHANCE * (most - chance)
        total += ones * max(0.0, float(((both - floor) / (most - floor)).max()))
    return total / float(ones_a.sum())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1; 1 for equal ones, NULL counting as empty."""
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([chain_likeness(x or b"", y or b"") for x, y in pairs], pa.float64())
