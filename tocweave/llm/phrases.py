"""Phrase collocations: word sequences that occur far more often than their parts would suggest.

Phrases are counted length by length. In a task, words get ids by frequency, and
phrases of one more word are pairs of (phrase, next word). The plane of all pairs is
split into square tiles: a tile that many pairs fall into is counted by direct
address, all others together as sorted coordinates. The pairs found are ranked by
frequency in turn and so become the phrases of the next length.

A phrase can only be frequent if both phrases left by cutting off its first or last
word are. Tasks test this with a bitmap of hashes of the frequent phrases. Its size is
fixed: a collision lets a phrase through that the exact count over all tasks drops.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocweave.llm.bitmap import HashBitmap, bitmap_of
from tocweave.llm.ragged import batch_slices, hash_spans, text_bytes
from tocweave.llm.storage import saved

SLICE_BYTES = 4 << 20
TILE = 1 << 10
# A tile is counted by direct address from this many pairs on.
DENSE_TILE = TILE * TILE // 32
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BLANK = _BREAK | np.isin(np.arange(256), list(b" \t"))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = pa.scalar(" ", pa.large_string())


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words of all texts, whether each word goes on in the piece of the word before it)."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = ~_BLANK[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Words of one piece have equally many breaks and text ends before them.
    piece = np.searchsorted(np.flatnonzero(_BREAK[data]), starts) + np.searchsorted(offsets, starts, "right")
    joined = np.zeros(len(starts), bool)
    joined[1:] = piece[1:] == piece[:-1]
    word_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    values = pa.py_buffer(data[inside].tobytes())
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(word_offsets), values), joined


def ranked(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(rank of each code, code of each rank), the most frequent code first."""
    order = np.argsort(-np.bincount(codes, minlength=size), kind="stable")
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)
    return rank[codes], order


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left, right, count) of the distinct pairs of ids that are ranked by frequency."""
    across = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * across + right // TILE
    dense = np.flatnonzero(np.bincount(tile) >= DENSE_TILE)
    found = []
    for number in dense.tolist():
        here = tile == number
        counts = np.bincount(left[here] % TILE * TILE + right[here] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(counts)
        corner = number // across * TILE, number % across * TILE
        found.append((corner[0] + cell // TILE, corner[1] + cell % TILE, counts[cell]))
    sparse = ~np.isin(tile, dense) if len(dense) else slice(None)
    width = int(right.max(initial=0)) + 1
    codes = np.sort(left[sparse] * width + right[sparse])
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    codes, counts = codes[first], np.diff(np.append(first, len(codes)))
    found.append((codes // width, codes % width, counts))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def phrase_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each place on; shorter than the words by size - 1."""
    n = max(len(word_hashes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out ^ word_hashes[k : k + n]) * _MIX
        out ^= out >> np.uint64(31)
    return out


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(words)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def count_phrases(texts: pa.Array, size: int, frequent: HashBitmap | None) -> tuple[pa.Array, np.ndarray]:
    """(phrase, count) of the phrases of `size` words whose two shorter parts may be frequent."""
    words, joined = words_of(texts)
    encoded = words.dictionary_encode()
    ids, known = ranked(encoded.indices.to_numpy(), len(encoded.dictionary))
    names = encoded.dictionary.take(pa.array(known))
    if size == 1:
        return names, np.bincount(ids, minlength=len(names))
    places = np.ones(max(len(ids) - size + 1, 0), bool)
    for k in range(1, size):
        places &= joined[k : k + len(places)]
    may_be = frequent.holds(phrase_hashes(_word_hashes(names)[ids], size - 1))
    places &= may_be[: len(places)] & may_be[1 : len(places) + 1]
    places = np.flatnonzero(places)
    phrases, at = names, ids[places]
    for k in range(1, size):
        following = ids[places + k]
        left, right, counts = count_pairs(at, following)
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(left)), names.take(pa.array(right)), _SPACE)
        if k < size - 1:
            codes, width = left * len(names) + right, len(names)
            order = np.argsort(codes)
            number = order[np.searchsorted(codes[order], at * width + following)]
            at, known = ranked(number, len(codes))
            phrases = phrases.take(pa.array(known))
    return phrases, counts


def _frequent_bitmap(phrases: DataFrame, size: int) -> HashBitmap:
    """The bitmap of a table of phrases of one length."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = words_of(batch.column(0))
            yield pa.RecordBatch.from_pydict({"hash": phrase_hashes(_word_hashes(words), size)[::size].view(np.int64)})

    return bitmap_of(phrases.select("phrase").mapInArrow(hashes, "hash long"))


def _counted(texts: DataFrame, size: int, frequent: HashBitmap | None) -> DataFrame:
    """(lang, phrase, f) of phrases of one length over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text", SLICE_BYTES):
            for lang in pc.unique(batch.column("lang")):
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                phrases, counts = count_phrases(rows.column("text"), size, shared.value)
                for k in range(0, len(phrases), 1 << 16):
                    part = phrases[k : k + (1 << 16)].cast(pa.string())
                    langs = pa.array([lang.as_py()], pa.string()).take(pa.array(np.zeros(len(part), np.int64)))
                    yield pa.RecordBatch.from_arrays([langs, part, pa.array(counts[k : k + (1 << 16)])], ["lang", "phrase", "f"])

    found = texts.mapInArrow(count, "lang string, phrase string, f long")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def mine_phrases(
    docs: DataFrame,
    longest: int = 4,
    least: int = 30,
    top: int = 2000,
    covered_percent: int = 80,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The best collocations of every language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and split into pieces at . , ; : ! ? and line ends,
    pieces into words at blanks. a is how often a phrase of 2 to `longest` words
    occurs within pieces, at least `least` times. Cutting it in two parts that occur l
    and r times gives the score floor(2000000 a / (l + r)); the lowest-scoring cut
    counts, the first among equals. A phrase is left out if a longer one of at least
    `least` occurrences contains it and has covered_percent of its occurrences or
    more. The first `top` of a language are returned, by score, a and phrase. n is
    the language's number of words.

    A NULL text is empty, a NULL language is `und`. Repeated rows count again. Other
    columns are left out.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    words = saved(_counted(texts, 1, None), "phrases")
    by_size = [saved(words.where(F.col("f") >= least), "phrases")]
    for size in range(2, longest + 1):
        frequent = _frequent_bitmap(by_size[-1], size - 1)
        by_size.append(saved(_counted(texts, size, frequent).where(F.col("f") >= least), "phrases"))
    known = [t.withColumn("size", F.lit(k)) for k, t in enumerate(by_size, start=1)]
    phrases = reduce(DataFrame.unionByName, known)
    candidates = reduce(DataFrame.unionByName, known[1:]).withColumn("words", F.split("phrase", " "))

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k",
        part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"),
    )
    counts = phrases.select("lang", "phrase", "f")
    whole = "decimal(20)"
    score = F.expr(f"cast(2000000 * cast(a as {whole}) div (cast(l as {whole}) + r) as long)")
    scored = (
        cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    # Every shorter phrase inside a longer one, with the greatest count of such a longer one.
    inner = (
        candidates.where("size > 2")
        .withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
        .groupBy("lang", part(F.col("first"), F.col("inner")).alias("phrase"))
        .agg(F.max("f").alias("longer"))
    )
    covered = F.expr(f"100 * cast(longer as {whole}) >= {covered_percent} * cast(a as {whole})")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return (
        scored.join(inner, ["lang", "phrase"], "left")
        .where(~F.coalesce(covered, F.lit(False)))
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language of the documents."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
