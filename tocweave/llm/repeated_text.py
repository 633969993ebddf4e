"""Removes byte strings that occur more than once in a corpus, with a sparse suffix array.

Only some suffixes need sorting. Of the positions in each 200-byte window's
first half the one with the smallest local hash is its anchor. Equal windows have
equal anchors, so a window can only repeat if the suffix at its anchor repeats
for the window's second half at least.

1. Anchored suffixes become short token sequences, range-partitioned at sampled
   splitters by their leading tokens. Every bucket sorts its suffixes by multikey
   sorting and compares neighbours. The tokens are hashes of fixed byte spans:
   any fixed order that puts equal strings side by side serves.
2. Where a suffix repeats with all of its surroundings, its windows are settled.
   The others, at the edges of repeated passages, are sorted and compared in the
   same way again: first in pieces of a few neighbouring windows, then, where that
   still leaves a doubt, one by one.
3. Each text loses the bytes that repeated windows cover.

Equal token sequences always fall into one bucket. Suffixes that only share their
first token may lie on both sides of a bucket's boundary; the ones at a boundary
therefore always go on to the exact comparison. Copies within one batch are
settled before the shuffle, so a passage shared by a large part of the corpus
sends few rows to its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tocweave.llm.ragged import batch_slices, free_memory, hash_spans, ranges, text_bytes, words_at
from tocweave.llm.storage import saved

LENGTH = 200
CHUNK = 1 << 20
PIECE = 16
BATCH_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _packed(start: np.ndarray, to_anchor: np.ndarray | int, count: np.ndarray | int) -> np.ndarray:
    """A run of window starts as one integer: its first start, the anchor's distance from it, its length."""
    return start << 14 | to_anchor << 7 | count


def _unpacked(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return runs >> 14, runs >> 7 & 127, runs & 127


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Order of token sequences; later tokens are only looked at where all earlier ones tie."""
    order = np.argsort(tokens[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for depth in range(1, len(tokens)):
        before = tokens[depth - 1][order]
        new[1:] |= before[1:] != before[:-1]
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        held = order[at]
        order[at] = held[np.lexsort((tokens[depth][held], np.cumsum(new)[at]))]
    return order


def _next_to_equal(*sorted_tokens: np.ndarray) -> np.ndarray:
    """Whether a row of sorted sequences equals the one before or behind it."""
    same = np.ones(max(len(sorted_tokens[0]) - 1, 0), bool)
    for token in sorted_tokens:
        same &= token[1:] == token[:-1]
    equal = np.zeros(len(sorted_tokens[0]), bool)
    equal[1:] |= same
    equal[:-1] |= same
    return equal


def anchored_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window start, number of windows) of every run of windows with one anchor."""
    reach = length // 2 + 1
    found = []
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    for begin in range(0, len(text) - length + 1, CHUNK):
        count = min(CHUNK, len(text) - length + 1 - begin)
        at = np.arange(count + reach - 1, dtype=np.uint64)
        local = words_at(padded[begin : begin + len(at) + 7], slice(None)) * _MIX
        lowest, size = (local & np.uint64(0xFFFFFFFF00000000)) | at, 1
        while size < reach:
            step = min(size, reach - size)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            size += step
        anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        found.append((anchors[starts] + begin, starts + begin, np.diff(starts, append=count)))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def _settle_copies(first: np.ndarray, second: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Marks rows whose two tokens recur in the batch; all but one of them get a random first token."""
    order = multikey_order([first, second])
    a, b = first[order], second[order]
    equal = _next_to_equal(a, b)
    again = np.zeros(len(a), bool)
    again[1:] = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    first[order[again]] = (spread[order[again]].astype(np.uint64) * _MIX).view(np.int64)
    settled = np.empty(len(a), bool)
    settled[order] = equal
    return settled


def _suffixes(length: int):
    """Token sequences of the anchored suffixes of (doc, text) rows."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text", BATCH_BYTES):
            docs = batch.column("_doc").to_numpy()
            data, offsets = text_bytes(batch.column("text"))
            parts = [[], [], [], [], []]
            for doc, a, b in zip(docs, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                if b - a < length:
                    continue
                anchors, starts, counts = anchored_runs(data[a:b], length)
                left, right = np.maximum(anchors - length // 2, 0), np.minimum(anchors + length, b - a)
                row = (anchors + a, left + a, right + a, _packed(starts, anchors - starts, counts), np.full(len(anchors), doc))
                for part, values in zip(parts, row, strict=True):
                    part.append(values)
            if not parts[0]:
                continue
            anchors, left, right, runs, owners = map(np.concatenate, parts)
            gram = hash_spans(data, anchors, np.full(len(anchors), length - length // 2)).view(np.int64)
            around = hash_spans(data, left, right - left) ^ ((anchors - left).astype(np.uint64) * _MIX)
            around = around.view(np.int64)
            settled = _settle_copies(gram, around, runs ^ (owners << 20))
            yield pa.RecordBatch.from_pydict(
                {"first": gram, "second": around, "_doc": owners, "run": runs, "settled": settled}
            )

    return suffixes


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """A whole bucket's columns; its size is set by the number of shuffle partitions."""
    free_memory()
    held = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
    return [np.concatenate(c) for c in zip(*held, strict=True)]


def _repeated_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose anchored suffix repeats: settled with its surroundings, or to be compared window by window.

    Suffixes that share their first token but differ around it go on to the exact
    comparison, each kind of surroundings once.
    """
    columns = _columns(batches)
    if not columns:
        return
    first, second, docs, runs, settled = columns
    order = multikey_order([first, second])
    first, second = first[order], second[order]
    settled = settled[order] | _next_to_equal(first, second)
    new_first, new_kind = np.ones(len(first), bool), np.ones(len(first), bool)
    new_first[1:] = first[1:] != first[:-1]
    new_kind[1:] = new_first[1:] | (second[1:] != second[:-1])
    group = np.cumsum(new_first) - 1
    compare = new_kind & (np.bincount(group, new_kind) > 1)[group]
    compare[[0, -1]] = True  # the neighbour may lie in the next bucket
    keep = compare | settled
    yield pa.RecordBatch.from_pydict(
        {"_doc": docs[order][keep], "run": runs[order][keep], "settled": settled[keep], "compare": compare[keep]}
    )


def _pieces(runs: np.ndarray, length: int):
    """Each run cut at fixed distances from its anchor.

    Returns the piece's run, the bytes that all windows of the uncut piece share
    (start, length), all bytes of its windows, and its place in `runs`.
    """
    start, to_anchor, count = _unpacked(runs)
    anchor, last = start + to_anchor, start + count - 1
    first = (anchor - last) // PIECE
    pieces = to_anchor // PIECE - first + 1
    which = np.repeat(np.arange(len(runs)), pieces)
    top = anchor[which] - PIECE * ranges(first, pieces)
    begin, end = np.maximum(top - PIECE + 1, start[which]), np.minimum(top, last[which])
    shared = top, np.full(len(top), length - PIECE + 1)
    return _packed(begin, 0, end - begin + 1), shared, (begin, end - begin + length), which


def _windows(runs: np.ndarray, length: int):
    """Every window of each run, with its two halves as tokens."""
    start, _, count = _unpacked(runs)
    at, half = ranges(start, count), length // 2
    halves = (at, np.full(len(at), half)), (at + half, np.full(len(at), length - half))
    return _packed(at, 0, 1), *halves, np.repeat(np.arange(len(runs)), count)


def _finer(parts, length: int, text: str):
    """Token sequences of the parts into which a text's unsettled runs are cut."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, text, BATCH_BYTES):
            data, offsets = text_bytes(batch.column(text))
            lists = batch.column("_runs")
            runs = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            start, _, count = _unpacked(runs)
            inside = start + count - 1 + length <= np.diff(offsets)[row]  # not of another text with the same key
            runs, row = runs[inside], row[inside]
            runs, *spans, which = parts(runs, length)
            row = row[which]
            first, second = (hash_spans(data, at + offsets[row], size).view(np.int64) for at, size in spans)
            docs = batch.column("_doc").to_numpy()[row]
            settled = _settle_copies(first, second, runs ^ (docs << 20))
            yield pa.RecordBatch.from_pydict(
                {"first": first, "second": second, "_doc": docs, "run": runs, "settled": settled}
            )

    return tokens


def _covered(runs: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal byte runs that windows from the given starts cover."""
    starts, _, counts = _unpacked(np.sort(runs))
    ends = np.maximum.accumulate(starts + counts - 1 + length)
    new = np.ones(len(runs), bool)
    new[1:] = starts[1:] > ends[:-1]
    last = np.append(np.flatnonzero(new)[1:] - 1, len(runs) - 1) if len(runs) else np.empty(0, np.int64)
    return np.minimum(starts[new], size), np.minimum(ends[last], size)


def remove_repeated_text(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Adds removed (array of byte spans start to end) and kept (the other bytes) to every row.

    A byte is removed if it lies in a string of `length` bytes that also starts
    anywhere else in the corpus, in the same text or another. Strings are judged
    on the input, as UTF-8, and never cross texts. A NULL or short text loses
    nothing. Repeated rows count as copies of each other. Rows are told apart by id
    and text together, so texts that share an id are judged each on its own. Columns
    that already are named removed or kept are replaced. `docs` is read twice.
    """
    keyed = docs.withColumn("_doc", F.xxhash64(id_col, text))
    tokens = "first long, second long, _doc long, run long, settled boolean"

    def compared(suffixes: DataFrame) -> DataFrame:
        return suffixes.repartitionByRange("first", "second").mapInArrow(
            _repeated_suffixes, "_doc long, run long, settled boolean, compare boolean"
        )

    def refined(runs: DataFrame, parts) -> DataFrame:
        doubtful = runs.where("compare").groupBy("_doc").agg(F.collect_set("run").alias("_runs"))
        # All columns of the texts, so that every step reads the one shuffle of them.
        texts = keyed.join(doubtful.hint("shuffle_hash"), "_doc").select(*keyed.columns, "_runs")
        return compared(texts.mapInArrow(_finer(parts, length, text), tokens))

    runs = saved(
        compared(keyed.select("_doc", F.col(text).alias("text")).mapInArrow(_suffixes(length), tokens)),
        "repeated-text",
    )
    pieces = refined(runs, _pieces)
    found = reduce(
        DataFrame.unionByName,
        [r.where("settled").select("_doc", "run") for r in (runs, pieces, refined(pieces, _windows))],
    )
    found = found.groupBy("_doc").agg(F.collect_set("run").alias("_runs"))

    @F.arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for column, lists in columns:
            data, offsets = text_bytes(column)
            removed, kept = [], []
            for a, b, found_runs in zip(offsets[:-1].tolist(), offsets[1:].tolist(), lists, strict=True):
                values = found_runs.values
                runs = np.empty(0, np.int64) if values is None else values.to_numpy()
                starts, ends = (x.tolist() for x in _covered(runs, length, b - a))
                removed.append([{"start": s, "end": e} for s, e in zip(starts, ends, strict=True)])
                pairs = zip([0, *ends], [*starts, b - a], strict=True)
                kept.append(b"".join([data[a + s : a + e].tobytes() for s, e in pairs]))
            yield pa.StructArray.from_arrays(
                [pa.array(removed, kind), pa.array(kept, pa.binary())], ["removed", "kept"]
            )

    return (
        keyed.join(found.hint("shuffle_hash"), "_doc", "left")
        .withColumn("_cut", cut(F.col(text), F.col("_runs")))
        .withColumns({c: F.col(f"_cut.{c}") for c in ("removed", "kept")})
        .drop("_doc", "_runs", "_cut")
    )


@F.arrow_udf(StringType())
def decoded(column: pa.Array) -> pa.Array:
    """UTF-8 bytes as text, without characters of which only some bytes are left."""
    return pa.array([None if x is None else x.decode("utf-8", "ignore") for x in column.to_pylist()], pa.string())


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of 200-byte strings that recur in the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_text(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
