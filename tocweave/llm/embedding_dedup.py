"""Near-duplicate embeddings, found with a robust-pruned proximity graph.

Vectors are dealt to overlapping shards by their nearest centroids. Each shard
builds a graph whose nodes keep diverse near neighbours (robust pruning), and the
adjacency lists of a vector are united over its shards. Every vector then searches
the graph from the shard's medoid: greedily until its best candidates are
explored, and on through every vector found within the similarity threshold.
Links are confirmed by cosine in double precision.

Exact copies are collapsed first. A shard over its size limit is cut into slices,
and each slice is searched by all others in tasks of their own, so a task never
holds more than two slices. Tasks return link counts and spanning links, not
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocweave.llm.ragged import ranges
from tocweave.llm.storage import saved
from tocweave.operators.graph import component_labels

SHARD_ROWS = 2_000
SLICE_ROWS = 4_000
OVERLAP = 3
DEGREE = 24
BEAM = 64
ALPHA = 1.2
# The centroids are fitted on a sample of this many vectors per shard.
SAMPLE_PER_SHARD = 50
QUERY_BLOCK = 256


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # no overflow of the squares
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means."""
    rng = np.random.default_rng(0)
    centroids = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        size = np.sqrt((sums**2).sum(axis=1, keepdims=True))
        centroids = np.where(size > 0, sums / np.maximum(size, 1e-300), centroids)
    return centroids


def pruned_graph(vectors: np.ndarray, degree: int = DEGREE) -> tuple[np.ndarray, np.ndarray]:
    """(from, to) of a robust-pruned graph, with the nearest edges in the other direction too.

    No vector has more than twice `degree` edges, however many others point to it.
    """
    n = len(vectors)
    near, far = min(2 * degree, n - 1), min(degree, n - 1)
    rng = np.random.default_rng(0)
    sources, targets, lengths = [], [], []
    for begin in range(0, n, QUERY_BLOCK):
        block = np.arange(begin, min(begin + QUERY_BLOCK, n))
        cosines = vectors[block] @ vectors.T
        cosines[np.arange(len(block)), block] = -2
        found = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        found = np.concatenate([found, rng.integers(0, n, (len(block), far))], axis=1)
        own = np.take_along_axis(cosines, found, axis=1)
        order = np.argsort(-own, axis=1)
        found, own = np.take_along_axis(found, order, axis=1), np.take_along_axis(own, order, axis=1)
        held = vectors[found]
        between = held @ held.transpose(0, 2, 1)
        open_, kept = own > -2, np.zeros(own.shape, bool)
        for k in range(found.shape[1]):
            take = open_[:, k] & (kept.sum(axis=1) < degree)
            kept[take, k] = True
            # On the unit sphere the squared distance is 2 - 2 cos.
            covered = ALPHA**2 * (1 - between[:, k]) <= 1 - own
            open_ &= ~(covered & take[:, None])
        row, column = np.nonzero(kept)
        sources.append(block[row])
        targets.append(found[row, column])
        lengths.append(own[row, column])
    source, target, cosine = (np.concatenate(x) for x in (sources, targets, lengths))
    order = np.lexsort((-cosine, target))
    first = np.searchsorted(target[order], np.arange(n))
    nearest = order[np.arange(len(order)) - first[target[order]] < degree]
    return np.concatenate([source, target[nearest]]), np.concatenate([target, source[nearest]])


def range_search(
    queries: np.ndarray, vectors: np.ndarray, first: np.ndarray, neighbours: np.ndarray, least: float
) -> np.ndarray:
    """Cosine of each query to each vector that its search reached; -2 elsewhere.

    Vector i's neighbours are neighbours[first[i]:first[i + 1]].
    """
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    seen = np.full((len(queries), len(vectors)), -2.0)
    seen[:, medoid] = queries @ vectors[medoid]
    explored = np.zeros(seen.shape, bool)
    beam = min(BEAM, len(vectors))
    while True:
        worst = np.partition(seen, len(vectors) - beam, axis=1)[:, len(vectors) - beam]
        row, node = np.nonzero((seen > -2) & ~explored & (seen >= np.minimum(worst, least)[:, None]))
        if not len(row):
            return seen
        explored[row, node] = True
        counts = first[node + 1] - first[node]
        row, node = np.repeat(row, counts), neighbours[ranges(first[node], counts)]
        new = np.unique(row * len(vectors) + node)
        row, node = new // len(vectors), new % len(vectors)
        new = seen[row, node] == -2
        row, node = row[new], node[new]
        for k in range(0, len(row), 1 << 16):
            r, v = row[k : k + (1 << 16)], node[k : k + (1 << 16)]
            seen[r, v] = np.einsum("ik,ik->i", queries[r], vectors[v])


def _search_task(least: float):
    """Link counts and a spanning set of links of one pair of slices."""

    def search(table: pa.Table) -> pa.Table:
        ids, weights = (table.column(c).to_numpy() for c in ("node", "weight"))
        shards = np.array(table.column("shards").to_pylist())
        vectors = _matrix(table.column("vector").combine_chunks())
        indexed = np.flatnonzero(table.column("indexed").to_numpy())
        asking = np.flatnonzero(table.column("asking").to_numpy())
        shard = table.column("shard")[0].as_py()
        links, groups = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(indexed):
            place = {node: k for k, node in enumerate(ids[indexed].tolist())}
            lists = [
                [place[x] for x in near or () if x in place]
                for near in table.column("near").take(pa.array(indexed)).to_pylist()
            ]
            first = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
            neighbours = np.array([x for near in lists for x in near], np.int64)
            for k in range(0, len(asking), QUERY_BLOCK):
                block = asking[k : k + QUERY_BLOCK]
                found = range_search(vectors[block], vectors[indexed], first, neighbours, least) >= least
                for query, row in zip(block.tolist(), found, strict=True):
                    near = indexed[row]
                    near = near[ids[near] != ids[query]]
                    if not len(near):
                        continue
                    # A pair that shares several shards counts in the first of them.
                    both = np.where((shards[near][:, :, None] == shards[query]).any(axis=2), shards[near], 2**62)
                    links[query] += weights[near[both.min(axis=1) == shard]].sum()
                    joined = np.unique(np.append(groups[near], groups[query]))
                    if len(joined) > 1:
                        groups[np.isin(groups, joined)] = joined[0]
        keep = (links > 0) | (groups != np.arange(len(ids)))
        return pa.table({"node": ids[keep], "links": links[keep], "other": ids[groups[keep]]})

    return search


def _build_task(table: pa.Table) -> pa.Table:
    """Adjacency lists of one slice."""
    ids = table.column("node").to_numpy()
    if len(ids) < 2:
        return pa.table({"node": ids[:0], "near": pa.array([], pa.list_(pa.int64()))})
    source, target = pruned_graph(_matrix(table.column("vector").combine_chunks()))
    edges = np.unique(np.stack([source, target], axis=1), axis=0)
    first = np.searchsorted(edges[:, 0], np.arange(len(ids) + 1))
    near = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids[edges[:, 1]]))
    return pa.table({"node": ids, "near": near})


def _dealt_out(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """Each vector with the numbers of its nearest centroids. Every vector length has centroids of its own."""
    sized = vectors.withColumn("size", F.size("vector"))
    large = sized.groupBy("size").agg(F.count("*").alias("rows")).where(F.col("rows") > shard_rows).collect()
    shards = {r["size"]: -(-r["rows"] // shard_rows) for r in large}
    centroids = {}
    if shards:
        shares = {r["size"]: min(1.0, SAMPLE_PER_SHARD * shards[r["size"]] / r["rows"]) for r in large}
        sample = sized.sampleBy("size", shares, seed=0).select("vector").toArrow().column(0).combine_chunks()
        lengths = pc.list_value_length(sample).to_numpy()
        for size, count in shards.items():
            centroids[size] = fit_centroids(_matrix(sample.filter(pa.array(lengths == size))), count)

    @F.arrow_udf("array<long>")
    def nearest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [[0]] * len(column)
            lengths = pc.list_value_length(column).to_numpy()
            for size in centroids.keys() & set(lengths.tolist()):
                at = np.flatnonzero(lengths == size)
                order = np.argsort(-(_matrix(column.take(pa.array(at))) @ centroids[size].T), axis=1)[:, :OVERLAP]
                for row, near in zip(at.tolist(), order.tolist(), strict=True):
                    found[row] = near
            yield pa.array(found, pa.list_(pa.int64()))

    return vectors.withColumn("shards", nearest("vector"))


def link_embeddings(
    embeddings: DataFrame,
    least: float = 0.93,
    shard_rows: int = SHARD_ROWS,
    slice_rows: int = SLICE_ROWS,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """One row per vector: id, n_links (vectors linked directly) and component_id.

    Vectors are linked if their labels are equal and not NULL and their cosine is
    at least `least`. component_id is the smallest id reachable by links. Vectors
    that are NULL, empty or zero, or that hold NULL or non-finite components, link
    with nothing, nor do vectors of different lengths. Ids are integers; rows
    that repeat a vector count as copies of it, rows with a NULL id are counted as
    links but never name a component. Other columns are left out.
    """
    usable = (
        F.col("label").isNotNull()
        & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label")
    ).withColumn("usable", F.coalesce(usable, F.lit(False)))
    copies = saved(
        rows.where("usable")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("weight"))
        .where("node IS NOT NULL"),
        "embeddings",
    )
    dealt = saved(
        _dealt_out(copies, shard_rows).withColumn("shard", F.explode("shards")).withColumn("size", F.size("vector")),
        "embeddings",
    )
    key = ["label", "size", "shard"]
    sizes = saved(dealt.groupBy(key).agg(F.ceil(F.count("*") / slice_rows).alias("slices")), "embeddings")
    sliced = dealt.join(sizes, key).withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))

    built = sliced.groupBy(*key, "slice").applyInArrow(_build_task, "node long, near array<long>")
    united = built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    members = sliced.join(saved(united, "embeddings"), "node", "left").withColumn("other", other)
    same = F.col("slice") == F.col("other")
    columns = ["node", "weight", "vector", "shards", "near", *key]
    as_index = members.select(*columns, "slice", "other", F.lit(True).alias("indexed"), same.alias("asking"))
    as_query = members.where(~same).select(
        *columns, F.col("other").alias("slice"), F.col("slice").alias("other"),
        F.lit(False).alias("indexed"), F.lit(True).alias("asking"),
    )
    links = saved(
        as_index.unionByName(as_query)
        .groupBy(*key, "slice", "other")
        .applyInArrow(_search_task(least), "node long, links long, other long"),
        "embeddings",
    )
    components = component_labels(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = saved(
        copies.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components.withColumnRenamed("label", "component"), "node", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "embeddings",
    )
    linked = rows.where("usable").join(found, ["label", "vector"], "left").select("id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long"), F.col("id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id"
    )


def audit_recall(embeddings: DataFrame, found: DataFrame, least: float = 0.93, every: int = 20) -> float:
    """Share of links found, over the vectors whose id is divisible by `every`.

    Those vectors are compared with all others in full. `found` is the result of
    link_embeddings for the same table, with the default column names.
    """
    queries = embeddings.where(F.col("vec_id") % every == 0)
    cosine = F.zip_with("a.embedding", "b.embedding", lambda x, y: x.cast("double") * y.cast("double"))
    norm = lambda side: F.sqrt(F.aggregate(f"{side}.embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    dot = F.aggregate(cosine, F.lit(0.0), lambda s, x: s + x)
    true = (
        queries.alias("a")
        .join(embeddings.alias("b"), (F.col("a.label") == F.col("b.label")) & (F.col("a.vec_id") != F.col("b.vec_id")))
        .where(dot >= least * norm("a") * norm("b"))
        .count()
    )
    got = found.where(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0] or 0
    return got / true if true else 1.0


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and whether it is kept, for every embedding."""
    found = link_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
