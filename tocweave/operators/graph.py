"""Connected components of plans that share in-network files.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each round is two aggregations and two joins over the edge list, linear in
the number of edges, and the number of rounds grows with log^2 of the
component size rather than with its diameter. A hub file shared by many plans
only produces one edge per plan, never the pairs of plans behind it.

Between rounds the edge list is checkpointed to the shared checkpoint folder,
which cuts the lineage so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocweave.operators.edges import has_plans_and_files, with_scope
from tocweave.schema import SCOPE
from tocweave.session import cut_lineage


def _canonical(e: DataFrame) -> DataFrame:
    return (
        e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _smallest(d: DataFrame) -> DataFrame:
    """Smallest node among u and its neighbours, per u.

    Checkpointed before it is joined: Spark only splits the partition of a hub
    node when neither side of the join is an aggregate.
    """
    return cut_lineage(d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")))


def _large_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e)
    m = _smallest(d)
    return _canonical(
        d.join(m, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("a"), F.col("m").alias("b")
        )
    )


def _small_star(e: DataFrame) -> DataFrame:
    # Orient every edge from its larger to its smaller end.
    d = e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    m = _smallest(d)
    linked = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.unionByName(own))


def component_labels(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, label) for every node of an undirected edge list (a, b), label = the component's smallest node.

    Node values are any orderable type; the rounds run fastest on long ids.
    """
    e = cut_lineage(_canonical(edges))
    n = e.count()
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(e)))
        m = nxt.count()
        # Both are distinct edge sets: equal sizes and no new edge mean no change.
        same = m == n and nxt.join(e, ["a", "b"], "left_anti").isEmpty()
        e, n = nxt, m
        if same:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    d = _both_ways(e)
    return d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")).withColumnRenamed(
        "u", "node"
    )


def plan_network_groups(structures: DataFrame) -> DataFrame:
    """Groups of plans per scope joined by chains of shared non-NULL urls.

    group_id is the smallest plan_id of the group; a plan without any
    non-NULL url is a group of its own.

    All plans and files of a structure are connected, so one of its files, the hub,
    stands for it: each other file is linked to the hub, and so are the hubs of each
    plan to one another. Only files are nodes, as 64-bit hashes of scope and url, and
    no plan-to-file pair is formed.
    """
    listed = with_scope(
        has_plans_and_files(structures).select(
            "insurer",
            "toc_url",
            F.array_compact("reporting_plans.plan_id").alias("plan_ids"),
            F.array_compact("in_network_files.location").alias("urls"),
        )
    ).where(F.size("plan_ids") > 0)
    listed = listed.select(
        *SCOPE, "plan_ids", F.transform("urls", lambda u: F.xxhash64(*SCOPE, u)).alias("files")
    ).withColumn("hub", F.array_min("files"))
    files = listed.select("hub", F.explode("files").alias("file"))
    hubs = listed.select(*SCOPE, F.explode("plan_ids").alias("plan_id"), "hub")
    first = F.min("hub").over(Window.partitionBy(*SCOPE, "plan_id"))
    links = files.toDF("a", "b").unionByName(hubs.select(first.alias("a"), F.col("hub").alias("b")))
    # Checkpointed, so that Spark can split the partition of a group with many plans in the joins below.
    labels = cut_lineage(component_labels(links))

    def labelled(rows: DataFrame, node: str) -> DataFrame:
        # A file without links is not among the labels.
        return rows.join(labels.withColumnRenamed("node", node), node, "left").withColumn(
            "label", F.coalesce("label", node)
        )

    plans = labelled(hubs.groupBy(*SCOPE, "plan_id").agg(F.min("hub").alias("hub")), "hub")
    group_files = labelled(files.select("file").distinct(), "file").groupBy("label").agg(
        F.count(F.lit(1)).alias("group_files")
    )
    groups = cut_lineage(
        plans.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.min("plan_id").alias("group_id"), F.count(F.lit(1)).alias("group_plans"))
        .join(group_files, "label")
    )
    return plans.join(groups, "label", "left").select(
        *SCOPE,
        "plan_id",
        F.coalesce("group_id", "plan_id").alias("group_id"),
        F.coalesce("group_plans", F.lit(1)).cast("long").alias("group_plans"),
        F.coalesce("group_files", F.lit(0)).cast("long").alias("group_files"),
    )
