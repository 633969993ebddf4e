"""Editions of documents that insurers publish again under the same URL, and what changes between them.

A document is an (insurer, toc_url). Each of its successful fetches whose body is
complete and holds a reporting_structure array is an edition. All groupings here are
within one edition or one pair of them, so none is larger than two documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocweave.operators.scopes import nonneg_size

DOCUMENT = ["insurer", "toc_url"]


def editions(parsed: DataFrame) -> DataFrame:
    """(insurer, toc_url, fetched_at, fetch_id) of every edition, from the closing rows of parsed bodies."""
    return parsed.where("structure_no = 0 AND complete AND has_key").select(*DOCUMENT, "fetched_at", "fetch_id")


def last_editions(found: DataFrame) -> DataFrame:
    """(insurer, toc_url, fetch_id) of each document's latest edition, whatever order fetches arrive in."""
    latest = F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    return found.groupBy(*DOCUMENT).agg(latest)


def structure_changes(parsed: DataFrame) -> DataFrame:
    """One row per structure that an edition adds, drops or changes against the edition before.

    Structures equal in all fields match first, wherever they stand; list order and
    NULLs count. Of the rest, structures with the same non-empty set of plan ids pair
    up as changed. Among equals the lowest numbers pair first.
    """
    before = F.lag("fetch_id").over(Window.partitionBy(*DOCUMENT).orderBy("fetched_at", "fetch_id"))
    pairs = editions(parsed).withColumn("previous_fetch_id", before).where("previous_fetch_id IS NOT NULL")
    pairs = pairs.select(*DOCUMENT, "previous_fetch_id", "fetch_id")
    fields = ["allowed_amount_file", "in_network_files", "reporting_plans"]
    plan_ids = F.array_sort(F.array_distinct(F.filter("reporting_plans.plan_id", lambda x: x.isNotNull())))
    structures = parsed.where("structure_no > 0").select(
        "fetch_id",
        "structure_no",
        F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256).alias("content"),
        F.when(nonneg_size("reporting_plans") > 0, plan_ids).alias("plan_ids"),
    )
    earlier = structures.withColumnRenamed("fetch_id", "previous_fetch_id")
    sides = structures.join(pairs, "fetch_id").withColumn("later", F.lit(True)).unionByName(
        earlier.join(pairs, "previous_fetch_id").withColumn("later", F.lit(False))
    )

    def number(*keys):
        return F.row_number().over(Window.partitionBy("fetch_id", "later", *keys).orderBy("structure_no"))

    here, there = F.col("later"), ~F.col("later")
    whole = Window.partitionBy("fetch_id", "content")
    rest = (
        sides.withColumn("n", number("content"))
        .withColumn("of_later", F.count_if(here).over(whole))
        .withColumn("of_earlier", F.count_if(there).over(whole))
        .where(F.col("n") > F.least("of_later", "of_earlier"))
    )
    # A structure without plan ids pairs with nothing.
    alone = F.when(F.coalesce(F.size("plan_ids"), F.lit(0)) <= 0, F.struct("later", "structure_no"))
    matched = (
        rest.withColumn("alone", alone)
        .withColumn("n", number("plan_ids", "alone"))
        .groupBy(*DOCUMENT, "previous_fetch_id", "fetch_id", "plan_ids", "alone", "n")
        .agg(
            F.max(F.when(here, F.col("structure_no"))).alias("structure_no"),
            F.max(F.when(there, F.col("structure_no"))).alias("previous_structure_no"),
        )
    )
    change = (
        F.when(F.col("previous_structure_no").isNull(), "added")
        .when(F.col("structure_no").isNull(), "dropped")
        .otherwise("changed")
    )
    return matched.select(
        *DOCUMENT, "previous_fetch_id", "fetch_id", change.alias("change"), "structure_no", "previous_structure_no"
    )
