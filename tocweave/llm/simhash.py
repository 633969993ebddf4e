"""Near-duplicate documents by SimHash fingerprints, found through Golay-coded keys.

A 64-bit fingerprint is cut into three segments. When two fingerprints differ in
at most four bits, some two segments differ in at most two bits together. The
(23, 12) Golay code puts every 23-bit word within three bits of exactly one
codeword. A segment gets the codewords nearest to itself and to its one-bit
neighbours, one or six in all, and two segments at most two bits apart always
share one. Fingerprints that share codewords in two segments are compared.

Equal fingerprints are collapsed first. Within a set of fingerprints that share
a key only a spanning set of links is kept, never all pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocweave.llm.ragged import slices, text_bytes
from tocweave.llm.storage import saved
from tocweave.operators.graph import component_labels

MOST_BITS = 4
HASH_SEED = 42
GOLAY_GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
SMALL_BUCKET = 16
# Lower-cased byte at each byte, with 0x20 for all separators.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256)], np.uint8)


def _shingle_spans(column: pa.Array, words: int):
    """(normalized bytes, start and end of every shingle, offsets of each text's shingles)."""
    data, offsets = text_bytes(column)
    data = _FOLDED[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 32
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] |= data[edges] != 32
    last[edges - 1] |= data[edges - 1] != 32
    keep = inside[1:-1] | inside[:-2]  # the words and one blank behind each
    place = np.cumsum(keep) - 1
    starts, ends = place[np.flatnonzero(first)], place[np.flatnonzero(last)] + 1
    word_offsets = np.searchsorted(np.flatnonzero(first), offsets)
    sizes = np.diff(word_offsets)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    shingle_offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(shingle_offsets[-1]) + np.repeat(word_offsets[:-1] - shingle_offsets[:-1], counts)
    final = np.minimum(at + words, np.repeat(word_offsets[1:], counts)) - 1
    return data[keep].tobytes(), starts[at], ends[final], shingle_offsets


def fingerprints(column: pa.Array, words: int) -> np.ndarray:
    """Fingerprint of each text as an unsigned 64-bit integer; 0 for a text without words."""
    text, starts, ends, offsets = _shingle_spans(column, words)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)),
        np.dtype("<u8"),
        len(starts),
    )
    found = np.zeros(len(column), np.dtype("<u8"))
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        ones = np.zeros(64, np.int64)
        for k in range(a, b, 1 << 16):
            part = hashes[k : min(b, k + (1 << 16))].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        found[row] = np.packbits(2 * ones > b - a, bitorder="little").view(np.dtype("<u8"))[0]
    return found


@functools.cache
def _corrections() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each of the 23 bits, and the error pattern behind each remainder."""
    bits = np.zeros(23, np.int64)
    for k in range(23):
        value = 1 << k
        for high in range(k, 10, -1):
            if value >> high & 1:
                value ^= GOLAY_GENERATOR << (high - 11)
        bits[k] = value
    patterns = np.zeros(2048, np.int64)
    for size in (1, 2, 3):
        for chosen in combinations(range(23), size):
            patterns[np.bitwise_xor.reduce(bits[list(chosen)])] = sum(1 << k for k in chosen)
    return bits, patterns


def codeword_keys(segments: np.ndarray) -> np.ndarray:
    """Six 12-bit codeword indices for each segment of at most 23 bits; all six are equal for some segments."""
    bits, patterns = _corrections()
    remainder = np.zeros(len(segments), np.int64)
    for k in range(23):
        remainder ^= np.where(segments >> k & 1, bits[k], 0)
    near = np.stack([segments, *(segments ^ (1 << k) for k in range(23))], axis=1)
    remainders = np.stack([remainder, *(remainder ^ bits[k] for k in range(23))], axis=1)
    # Of the 24 words each of six codewords is nearest to four, or one codeword to all.
    return np.sort((near ^ patterns[remainders]) >> 11, axis=1)[:, ::4]


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every key of each fingerprint."""
    keys, used = [], []
    for first, width in SEGMENTS:
        found = codeword_keys((prints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1))
        keys.append(found)
        used.append(np.concatenate([np.ones((len(found), 1), bool), np.diff(found, axis=1) != 0], axis=1))
    rows, values = [], []
    for number, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        both = used[a][:, :, None] & used[b][:, None, :]
        pairs = (number << 24) + (keys[a][:, :, None] << 12) + keys[b][:, None, :]
        rows.append(np.nonzero(both)[0])
        values.append(pairs[both])
    return np.concatenate(rows), np.concatenate(values)


def _link_bucket(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect every group of one bucket, one fewer than the group has members."""
    links, rest = [], np.arange(len(prints))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= most_bits
            links += [(at, other) for other in rest[near]]
            queue += rest[near].tolist()
            rest = rest[~near]
    return links


def link_sorted(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """Pairs of places linked within runs of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    size_at = np.repeat(sizes, sizes)
    found = []
    for step in range(1, SMALL_BUCKET):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & (size_at[step:] <= SMALL_BUCKET))
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= most_bits]
        found.append(np.stack([at, at + step], axis=1))
    for k in np.flatnonzero(sizes > SMALL_BUCKET).tolist():
        links = _link_bucket(prints[starts[k] : starts[k] + sizes[k]], most_bits)
        found.append(np.array(links, np.int64).reshape(-1, 2) + starts[k])
    return np.concatenate(found or [np.empty((0, 2), np.int64)])


def _links(groups: DataFrame, most_bits: int) -> DataFrame:
    """(a, b): smallest ids of two fingerprints that differ in at most most_bits bits."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, nodes = (batch.column(k).to_numpy() for k in (0, 1))
            rows, keys = fingerprint_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_pydict({"key": keys, "print": prints[rows], "node": nodes[rows]})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        last = pa.RecordBatch.from_pydict({c: pa.array([], pa.int64()) for c in ("key", "print", "node")})
        batches = (b for part in (batches, [last]) for b in part)
        for batch in batches:
            held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            # The last key's rows may go on in the next batch.
            end = np.searchsorted(held[0], held[0, -1]) if len(batch) else held.shape[1]
            keys, prints, nodes = held[:, :end]
            held = held[:, end:]
            if len(keys):
                pairs = nodes[link_sorted(keys, prints.view(np.uint64), most_bits)]
                pairs = np.unique(np.sort(pairs, axis=1), axis=0)
                yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (
        groups.mapInArrow(expand, "key long, print long, node long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(link, "a long, b long")
    )


def simhash_groups(
    docs: DataFrame, words: int = 4, most_bits: int = MOST_BITS, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    A fingerprint bit is 1 if it is set in over half of the XXH64 hashes of the
    text's word shingles, repeats included. Texts with fewer words than a shingle
    have one shingle; texts without words, NULL included, have fingerprint 0 and
    are linked like any other. Documents are linked at most_bits or fewer
    differing bits, at most 4, and component_id is the smallest id reachable by
    links. Rows with a NULL id are grouped too but never name a group; a group
    with no other id has a NULL component_id. Ids are integers. Repeated rows
    stay, and other columns are left out.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}, not {most_bits}")

    @F.arrow_udf("long")
    def fingerprint(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [fingerprints(part, words) for part in slices(column)]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *(p.view(np.int64) for p in parts)]))

    prints = saved(docs.select(F.col(id_col).cast("long").alias("node"), fingerprint(text).alias("print")), "simhash")
    groups = saved(prints.groupBy("print").agg(F.min("node").alias("node")).where("node IS NOT NULL"), "simhash")
    labels = component_labels(_links(groups.select("print", "node"), most_bits))
    labelled = saved(
        groups.join(labels, "node", "left").select("print", F.coalesce("label", "node").alias("component_id")),
        "simhash",
    )
    return prints.join(labelled, "print", "left").select(
        F.col("node").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
