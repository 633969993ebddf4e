"""Hard negatives of anchor vectors, found through score bounds along a spanning tree of the anchors.

An anchor's positives are its best other rows of the same label, and the hard
negatives of a positive are the best rows of other labels whose score lies in a
window below the positive's score. Scores are exact inner products of integers.

Neighbouring anchors have similar scores: a row's scores at two anchors differ by
at most the anchors' distance times the row's norm. So each block of anchors gets a
minimum spanning tree. A row is scored at the root, and every edge widens that score
to bounds for the next anchor; only where the bounds meet the anchor's window is the
row scored again, which also makes the bounds tight for the edges below.

Anchors go to the tasks in blocks of bounded size, one after the other, and rows are
never shuffled. A first look at a sixteenth of the rows gives each window a floor that
the best rows of the full pass cannot fall below, so that tasks return few rows
however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocweave.llm.storage import saved
from tocweave.session import new_run_dir

BLOCK_VALUES = 1 << 19
CHUNK_SCORES = 1 << 21
SCALE = 256
# Two vectors of smaller norm have a score that fits 64 bits.
NORM_LIMIT = 2.0**31
LOWEST, HIGHEST = -(2**62), 2**62
FOUND = "anchor long, slot int, id long, score long"


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(parent, length of the edge to it, anchors by depth) of a minimum spanning tree of the vectors."""
    n = len(vectors)
    norms = (vectors**2).sum(axis=1)
    parent, edge = np.zeros(n, np.int64), np.full(n, np.inf)
    depth, waiting, at = np.zeros(n, np.int64), np.ones(n, bool), 0
    edge[0] = 0.0
    for _ in range(n - 1):
        waiting[at] = False
        far = np.sqrt(np.maximum(norms + norms[at] - 2 * (vectors @ vectors[at]), 0))
        nearer = waiting & (far < edge)
        edge[nearer], parent[nearer] = far[nearer], at
        at = int(np.argmin(np.where(waiting, edge, np.inf)))
        depth[at] = depth[parent[at]] + 1
    return parent, edge, [np.flatnonzero(depth == d) for d in range(depth.max(initial=0) + 1)]


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors held as doubles; in 64-bit integers where doubles could round."""
    largest = np.sqrt((a**2).sum(axis=1).max(initial=0) * (b**2).sum(axis=1).max(initial=0))
    if largest < 2.0**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_per_slot(slot: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of each slot's first rows, highest score first and ties by smaller id."""
    order = np.lexsort((ids, -scores, slot))
    ordered = slot[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    rank = np.arange(len(ordered)) - np.repeat(first, np.diff(np.append(first, len(ordered))))
    return order[rank < count]


class AnchorBlock:
    """Anchors of one vector length with their spanning tree."""

    def __init__(self, anchors: pa.Table):
        self.keys = anchors.column("anchor").to_numpy()
        self.ids = anchors.column("id").to_numpy()
        self.vectors = _matrix(anchors.column("vector").combine_chunks())
        self.known_labels = pc.unique(anchors.column("label"))
        self.labels = self.label_numbers(anchors.column("label").combine_chunks())
        self.parent, self.edge, self.levels = spanning_tree(self.vectors)
        # Room for the rounding of doubles in distances and scores.
        self.edge += 1e-7 * np.sqrt((self.vectors**2).sum(axis=1).max())

    def label_numbers(self, labels: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(labels, self.known_labels), -1).to_numpy()

    def places(self, keys: pa.ChunkedArray) -> np.ndarray:
        """Places of anchors by their keys."""
        return pc.index_in(keys.combine_chunks(), pa.array(self.keys)).to_numpy()


class Windows:
    """For each anchor of a block the scores looked for, in one or more slots.

    A slot wants its `count` best rows with a score from low to high, among the
    rows of the anchor's own label (same_label) or of the others.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
        self.low, self.high, self.count, self.same_label = low, high, count, same_label

    def candidates(self, block: AnchorBlock, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        """(slot number, row, score) of every row in a window, found level by level down the tree."""
        norms, slots = np.sqrt((vectors**2).sum(axis=1)), self.low.shape[1]
        place = np.zeros(len(block.ids), np.int64)
        for depth, level in enumerate(block.levels):
            low, high = self.low[level], self.high[level]
            wanted = (block.labels[level][:, None] == labels) == self.same_label
            wanted &= block.ids[level][:, None] != ids
            if depth:
                above, slack = place[block.parent[level]], block.edge[level][:, None] * norms + 1
                least, most = least[above] - slack, most[above] + slack
                meets = (most >= low.min(axis=1)[:, None]) & (least <= high.max(axis=1)[:, None])
                again = np.flatnonzero((wanted & meets).any(axis=0))
            else:
                least, most = np.empty((2, len(level), len(ids)))
                again = np.arange(len(ids))
            scores = exact_scores(block.vectors[level], vectors[again])
            least[:, again] = most[:, again] = scores
            place[level] = np.arange(len(level))
            for slot in range(slots):
                inside = (scores >= low[:, slot][:, None]) & (scores <= high[:, slot][:, None])
                anchor, row = np.nonzero(inside & wanted[:, again])
                yield level[anchor] * slots + slot, again[row], scores[anchor, row]

    def search(self, block: AnchorBlock, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of every slot; a slot that is full raises its own lower end."""
        slots = self.low.shape[1]
        held = np.empty((3, 0), np.int64)
        step = max(1, CHUNK_SCORES // max(len(level) for level in block.levels))
        for batch in batches:
            labels = block.label_numbers(batch.column("label"))
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                ids, vectors = part.column("id").to_numpy(), _matrix(part.column("vector"))
                found = [
                    np.stack([slot, ids[row], score])
                    for slot, row, score in self.candidates(block, ids, labels[start : start + step], vectors)
                ]
                held = np.concatenate([held, *found], axis=1)
                held = held[:, best_per_slot(*held, self.count)]
                worst = np.full(self.low.size, HIGHEST)
                np.minimum.at(worst, held[0], held[2])
                full = np.bincount(held[0], minlength=self.low.size) == self.count
                self.low = np.maximum(self.low, np.where(full, worst, LOWEST).reshape(self.low.shape))
        yield pa.RecordBatch.from_pydict(
            {
                "anchor": block.keys[held[0] // slots],
                "slot": (held[0] % slots).astype(np.int32),
                "id": held[1],
                "score": held[2],
            }
        )


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(rows: DataFrame, block: Broadcast, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
    """The `count` best rows of every slot over all rows, as a DataFrame."""

    def search(rows: DataFrame, low: np.ndarray) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return Windows(low, high, count, same_label).search(block.value, batches)

        order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        ranked = rows.select("id", "label", "vector").mapInArrow(found, FOUND)
        return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    # A slot that a part of the rows fills cannot end up with a lower last score.
    floors = search(rows.where("part = 0"), low).where(F.col("rank") == count).toArrow()
    low = low.copy()
    low[block.value.places(floors.column("anchor")), floors.column("slot").to_numpy()] = floors.column("score")
    return search(rows, low)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """One row per anchor, positive and hard negative: anchor_id, positive_id, rank, negative_id and both scores.

    Vector components become floor(256 x), and a score is the inner product with the
    anchor. An anchor's positives are its first rows of the same label, highest score
    first and ties by smaller id. A positive's hard negatives are the first rows of
    other labels whose score lies between low_percent and high_percent of the
    positive's; a negative positive score leaves no such row. rank counts from 1.

    Rows with a NULL id or label, a NULL or empty vector, NULL or non-finite
    components, or a norm of 2^31 and more after scaling take no part. Vectors of
    different lengths are never compared. Repeated rows count as rows of their own,
    but no row is a partner of an anchor with its id. Other columns are left out.
    """
    spark = embeddings.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = (
        embeddings.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label).cast("string").alias("label"),
            F.col(vector).cast("array<double>").alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
        .where(norm < NORM_LIMIT)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(16)))
        .withColumn("size", F.size("vector"))
    )
    rows = saved(rows, "hard-negatives")
    asking = saved(rows.where("asks").withColumn("anchor", F.monotonically_increasing_id()), "hard-negatives")
    out = new_run_dir(spark, "hard-negatives")
    schema = (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    spark.createDataFrame([], schema).write.parquet(out)
    for size, count in asking.groupBy("size").count().collect():
        blocks = -(-count * size // BLOCK_VALUES)
        same_size = rows.where(F.col("size") == size)
        for number in range(blocks):
            chosen = (F.col("size") == size) & (F.pmod(F.xxhash64("anchor"), F.lit(blocks)) == number)
            anchors = asking.where(chosen).select("anchor", "id", "label", "vector").toArrow()
            if not anchors.num_rows:
                continue
            block = spark.sparkContext.broadcast(AnchorBlock(anchors))
            lowest, highest = (np.full((anchors.num_rows, 1), x) for x in (LOWEST, HIGHEST))
            near = saved(_best(same_size, block, lowest, highest, positives, True), "hard-negatives")
            scores = near.select("anchor", "rank", "score").toArrow()
            # A slot without a positive has an empty window.
            low = np.full((anchors.num_rows, positives), HIGHEST)
            high = np.full((anchors.num_rows, positives), LOWEST)
            at = block.value.places(scores.column("anchor")), scores.column("rank").to_numpy() - 1
            low[at] = [-(-low_percent * s // 100) for s in scores.column("score").to_pylist()]
            high[at] = [high_percent * s // 100 for s in scores.column("score").to_pylist()]
            hard = _best(same_size, block, low, high, negatives, False)
            names = spark.createDataFrame(anchors.select(["anchor", "id"])).withColumnRenamed("id", "anchor_id")
            positive = near.select(
                "anchor",
                (F.col("rank") - 1).alias("slot"),
                F.col("id").alias("positive_id"),
                F.col("score").alias("positive_score"),
            )
            hard.join(positive, ["anchor", "slot"]).join(names, "anchor").select(
                "anchor_id",
                "positive_id",
                "rank",
                F.col("id").alias("negative_id"),
                "positive_score",
                F.col("score").alias("negative_score"),
            ).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
