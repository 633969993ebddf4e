"""Finds benchmark passages inside training documents by winnowing.

Of every run of consecutive word k-grams only the one with the smallest hash is
kept. Two texts that share a span of `window` words therefore share at least one
kept k-gram, and only around those is a document compared word by word. An item
shorter than `window` words is looked up as a whole.

Documents and benchmark meet in a Spark join on hashes of word windows, so either may
be large. A bitmap of the benchmark's hashes, of fixed size, lets tasks leave out the
windows that no item has; few others are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tocweave.llm.bitmap import HashBitmap, bitmap_of
from tocweave.llm.ragged import hash_spans, slices, text_bytes
from tocweave.llm.storage import saved

WINDOW = 10
GRAM = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Lower-cased byte at each byte; 0 where the byte separates words.
_FOLDED = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)],
    np.uint8,
)


def word_hashes(column: pa.Array, most_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, offsets): text i has hashes[offsets[i]:offsets[i + 1]].

    With most_bytes only so many first bytes of each word count.
    """
    data, offsets = text_bytes(column)
    folded = _FOLDED[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded != 0
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # no word spans two texts
    first[edges] |= folded[edges] != 0
    last[edges - 1] |= folded[edges - 1] != 0
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    if most_bytes:
        lengths = np.minimum(lengths, most_bytes)
    return hash_spans(folded, starts, lengths), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each position; positions too close to the end are left out."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + n]
        total ^= total >> np.uint64(31)
    return total


def winnow(grams: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the smallest hash of some `span` consecutive grams, the first one on ties."""
    if len(grams) <= span:
        return np.argmin(grams, keepdims=True) if len(grams) else np.empty(0, np.int64)
    n = len(grams) - span + 1
    best, value = np.arange(n), grams[:n].copy()
    for k in range(1, span):
        later = grams[k : k + n] < value
        value[later] = grams[k : k + n][later]
        best[later] += k - (best[later] - np.flatnonzero(later))
    return np.unique(best)


def _item_hashes(window: int, gram: int):
    """Hashes of every item's windows, and of the k-grams that winnowing keeps of it (size 0)."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("item")
            words, offsets = word_hashes(batch.column("text"))
            for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                if not (size := min(window, b - a)):
                    continue
                found = [(size, gram_hashes(words[a:b], size))]
                if size == window:
                    grams = gram_hashes(words[a:b], gram)
                    found.append((0, grams[winnow(grams, window - gram + 1)]))
                for kind, values in found:
                    values = np.unique(values).view(np.int64)
                    item = names.take(pa.array(np.full(len(values), k)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), kind, np.int32)), pa.array(values), item], ["size", "hash", "item"]
                    )

    return hashes


def _places(words: np.ndarray, known: HashBitmap, size: int, window: int, gram: int) -> np.ndarray:
    """Where a window of `size` words may start that an item has too."""
    if size < window:
        return np.arange(max(len(words) - size + 1, 0))
    grams = gram_hashes(words, gram)
    kept = winnow(grams, window - gram + 1)
    hits = kept[known.holds(grams[kept])]
    around = np.unique((hits[:, None] - np.arange(window - gram + 1)).ravel())
    return around[(around >= 0) & (around + size <= len(words))]


def _shared_windows(known: HashBitmap, sizes: list[int], window: int, gram: int):
    """The windows of (key, check, text) rows that the benchmark's bitmap holds."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for part in slices(batch.column("text")):
                words, offsets = word_hashes(part)
                for size in sizes:
                    at = _places(words, known, size, window, gram)
                    row = np.searchsorted(offsets, at, "right") - 1
                    inside = at + size <= offsets[row + 1]
                    at, row = at[inside], row[inside]
                    exact = np.zeros(len(at), np.uint64)
                    for k in range(size):
                        exact = exact * _BASE + words[at + k]
                        exact ^= exact >> np.uint64(31)
                    held = known.holds(exact)
                    at, row, exact = at[held], row[held], exact[held]
                    keys = batch.slice(begin).select(["key", "check"]).take(pa.array(row))
                    start = pa.array((at - offsets[row]).astype(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [*keys.columns, pa.array(np.full(len(at), size, np.int32)), pa.array(exact.view(np.int64)), start],
                        ["key", "check", "size", "hash", "start"],
                    )
                begin += len(part)

    return windows


@F.arrow_udf(ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())])))
def _merged(column: pa.Array) -> pa.Array:
    """Overlapping or touching spans of each row merged into one each."""
    merged = []
    for spans in column.to_pylist():
        runs: list[dict] = []
        for span in sorted(spans or (), key=lambda s: s["start"]):
            if runs and span["start"] <= runs[-1]["end"]:
                runs[-1]["end"] = max(runs[-1]["end"], span["end"])
            else:
                runs.append(span)
        merged.append(runs)
    return pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


@F.arrow_udf(LongType())
def count_words(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words of each text; none in a NULL text."""
    for column in columns:
        counts = [np.diff(word_hashes(part, most_bytes=1)[1]) for part in slices(column)]
        yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM, text: str = "text"
) -> DataFrame:
    """Adds n_words, hits (array of word spans start to end) and items (array of item ids) to every document.

    A document's word is hit if it lies in an occurrence of `window` consecutive
    words of a benchmark item, or of a whole item that has fewer. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    Items without words, and items with a NULL id among `items`, are left out; a
    NULL document text has no words. Columns that already have one of the three
    names are replaced. Word sequences are compared by 64-bit hashes, and documents
    with the same text are judged once. `docs` is read twice.
    """
    hashes = saved(
        benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
            _item_hashes(window, gram), "size int, hash long, item string"
        ),
        "benchmark",
    )
    sizes = [r[0] for r in hashes.where("size > 0").select("size").distinct().collect()]
    key = {"key": F.xxhash64(text), "check": F.hash(text)}
    shared = docs.select(*[c.alias(name) for name, c in key.items()], F.col(text).alias("text")).mapInArrow(
        _shared_windows(bitmap_of(hashes), sizes, window, gram), "key long, check int, size int, hash long, start long"
    )
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    found = saved(
        shared.join(hashes, ["size", "hash"])
        .groupBy(F.col("key").alias("_key"), F.col("check").alias("_check"))
        .agg(F.collect_set(span).alias("_spans"), F.sort_array(F.collect_set("item")).alias("_items"))
        .withColumn("_spans", _merged("_spans")),
        "benchmark",
    )
    keyed = docs.withColumns({f"_{name}": c for name, c in key.items()})
    none = F.array()
    return (
        keyed.join(found, ["_key", "_check"], "left")
        .withColumns(
            {
                "n_words": count_words(text),
                "hits": F.coalesce("_spans", none.cast(found.schema["_spans"].dataType)),
                "items": F.coalesce("_items", none.cast("array<string>")),
            }
        )
        .drop("_key", "_check", "_spans", "_items")
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
