"""Stable file ids, approximate counts and quantiles, and heavy hitters.

The approximate operators aggregate mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind percentile_approx for
quantiles), so each task sends one small sketch per group across the shuffle
instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocweave.functions import names
from tocweave.operators.counts import plan_file_counts
from tocweave.schema import SCOPE


def file_ids(index: DataFrame) -> DataFrame:
    """Each index row with its stable file_id over (insurer, reporting_month, url)."""
    return index.select(
        *SCOPE,
        "url",
        "network_file_name",
        names.file_id("insurer", "reporting_month", "url").alias("file_id"),
    )


def plan_file_ids(edges: DataFrame) -> DataFrame:
    """Every edge with the file_id of its own scope and url: computed, not joined, so edges never multiply."""
    return edges.select(
        *SCOPE,
        "plan_id",
        "plan_id_type",
        "plan_name",
        "url",
        "network_file_name",
        names.file_id("insurer", "reporting_month", "url").alias("file_id"),
    )


def approx_distinct_files(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct non-NULL urls per scope (HyperLogLog++) and the exact edge count.

    rsd 0.005 makes 2% a four-standard-error bound.
    """
    return edges.groupBy(*SCOPE).agg(
        F.approx_count_distinct("url", rsd).cast("double").alias("approx_files"),
        F.count(F.lit(1)).alias("edges"),
    )


def approx_files_per_plan_quantiles(structures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct files per plan, per insurer."""
    per_plan = plan_file_counts(structures)
    q = F.percentile_approx("urls", [0.5, 0.9, 0.99], accuracy)
    return per_plan.groupBy("insurer").agg(
        F.count(F.lit(1)).alias("plans"), q.alias("q")
    ).select(
        "insurer",
        "plans",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_hitter_file_names(edges: DataFrame, k: int = 100) -> DataFrame:
    """The k file names with the most edges overall.

    Counts are exact: a partial aggregation per task reduces each name to one
    row before the shuffle, and the top-k is a per-partition top-k merged on
    the driver, so any name above 1% of all edges is always among them.
    """
    counts = (
        edges.where(F.col("network_file_name").isNotNull())
        .groupBy("network_file_name")
        .agg(F.count(F.lit(1)).alias("est_edges"))
    )
    return counts.orderBy(F.col("est_edges").desc(), F.col("network_file_name").asc()).limit(k)
