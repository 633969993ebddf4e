"""Packs tokenized documents into training sequences of a fixed length.

Every partition packs its own documents in one pass with a fixed number of open
windows. A document goes to the open window that it fills best. When it fits in
none, its head completes the fullest window, which is then emitted without
padding. At the end of the partition the windows still open are merged: full
sequences first, then sequences whose lengths are powers of two, which need no
padding either. No token leaves the task that produced it, so packing needs no
shuffle and its memory does not grow with the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tocweave.llm.ragged import slices
from tocweave.llm.token_counts import default_tokenizer, load_tokenizer

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WindowPacker:
    """Bounded-space online packing. A piece is (doc_id, start, ids, tokens of its document)."""

    def __init__(self, length: int, open_windows: int, first_sequence: int, with_ids: bool):
        self.length, self.most_open, self.with_ids = length, open_windows, with_ids
        self.next_sequence = first_sequence
        self.open: list[list] = []  # [free tokens, pieces]
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            row = (doc_id, start, len(ids), zlib.crc32(ids), total, self.next_sequence, offset)
            self.rows.append((*row, ids) if self.with_ids else row)
            offset += len(ids)
        self.next_sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.length:
            self._emit([(doc_id, start, ids[start : start + self.length], total)])
            start += self.length
        while start < total:
            left = total - start
            fitting = [w for w in self.open if w[0] >= left]
            if fitting:
                window = min(fitting, key=lambda w: w[0])
            elif len(self.open) < self.most_open:
                self.open.append(window := [self.length, []])
            else:
                window = min(self.open, key=lambda w: w[0])
            size = min(left, window[0])
            window[1].append((doc_id, start, ids[start : start + size].copy(), total))
            window[0] -= size
            start += size
            if not window[0]:
                self._emit(window[1])
                self.open.remove(window)

    def finish(self) -> None:
        pieces = [piece for _, held in self.open for piece in held]
        self.open = []
        left = sum(len(p[2]) for p in pieces)
        while left:
            size = room = min(self.length, 1 << (left.bit_length() - 1))
            taken = []
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, ids[room:], total))
                    ids = ids[:room]
                taken.append((doc_id, start, ids, total))
                room -= len(ids)
            self._emit(taken)
            left -= size


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    open_windows: int = 16,
    end_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset.

    A document's ids are those of the tokenizer file (a path that every executor
    can open) followed by `end_id`; a NULL or empty text has only `end_id`.
    `length` is a power of two. Each id lies in exactly one piece, the pieces of
    a sequence follow each other from offset 0, and every sequence is either
    `length` ids long or a smaller power of two. `with_ids` adds the ids
    themselves, so that ordering a sequence's pieces by offset gives its tokens.

    Rows with equal or NULL doc_id are packed each on its own; columns other than
    doc_id and text are ignored.
    """
    if length < 1 or length & (length - 1):
        raise ValueError(f"the sequence length must be a power of two, not {length}")
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")] + ["ids"] * with_ids
    types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_tokenizer(tokenizer)
        packer = WindowPacker(length, open_windows, TaskContext.get().partitionId() << 40, with_ids)

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [()] * len(names)
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names
            )

        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                ids, offsets = bpe.encode(part)
                doc_ids = batch.column("doc_id").slice(done, len(part)).to_pylist()
                done += len(part)
                for doc_id, a, b in zip(doc_ids, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    packer.add(doc_id, np.append(ids[a:b], np.int32(end_id)))
                yield packed()
        packer.finish()
        yield packed()

    schema = PIECE_SCHEMA + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, default_tokenizer(), with_ids=False)
