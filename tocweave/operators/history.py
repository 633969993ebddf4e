"""Month-to-month history of files and plans, and registries merged month by month.

Months are compared in calendar order through `month_number` (year*12+month),
never as MM-YYYY text; scopes whose month part is not 01..12 are left out.
Per-entity histories use windows partitioned by the entity (a file of an
insurer, a plan), whose size is the number of months it appears in, so no
window ever holds a whole scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tocweave.functions import names
from tocweave.operators.edges import deal_out, plan_listings


def with_month_number(df: DataFrame) -> DataFrame:
    """Adds m = year*12+month-1 and keeps rows whose month part is 01..12."""
    return df.withColumn("m", names.month_number("reporting_month")).where(F.col("m").isNotNull())


def month_over_month_files(index: DataFrame) -> DataFrame:
    """Files added, removed and kept per insurer between consecutive months present."""
    urls = (
        with_month_number(index.where(F.col("url").isNotNull()))
        .select("insurer", "url", "m")
        .distinct()
    )
    months = urls.select("insurer", "m").distinct()
    wm = Window.partitionBy("insurer").orderBy("m")
    months = months.withColumn("prev_m", F.lag("m").over(wm)).withColumn(
        "next_m", F.lead("m").over(wm)
    )
    wu = Window.partitionBy("insurer", "url").orderBy("m")
    u = (
        urls.withColumn("url_prev", F.lag("m").over(wu))
        .withColumn("url_next", F.lead("m").over(wu))
        .join(months, ["insurer", "m"])
    )
    in_prev = F.col("url_prev").isNotNull() & (F.col("url_prev") == F.col("prev_m"))
    in_next = F.col("url_next").isNotNull() & (F.col("url_next") == F.col("next_m"))
    here = u.groupBy("insurer", "m").agg(
        F.count(F.when(F.col("prev_m").isNotNull() & ~in_prev, 1)).alias("added"),
        F.count(F.when(F.col("prev_m").isNotNull() & in_prev, 1)).alias("kept"),
    )
    gone = (
        u.where(F.col("next_m").isNotNull() & ~in_next)
        .groupBy("insurer", F.col("next_m").alias("m"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    out = (
        months.where(F.col("prev_m").isNotNull())
        .join(here, ["insurer", "m"], "left")
        .join(gone, ["insurer", "m"], "left")
    )
    return out.select(
        "insurer",
        names.month_text("m").alias("reporting_month"),
        names.month_text("prev_m").alias("previous_month"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
    )


def plan_name_changes(edges: DataFrame) -> DataFrame:
    """Plan-months whose set of names differs from the plan's previous month present."""
    sets = (
        with_month_number(edges.where(F.col("plan_id").isNotNull()))
        .groupBy("insurer", "plan_id", "m")
        .agg(F.array_sort(F.collect_set("plan_name")).alias("new_names"))
    )
    w = Window.partitionBy("insurer", "plan_id").orderBy("m")
    s = sets.withColumn("prev_m", F.lag("m").over(w)).withColumn(
        "old_names", F.lag("new_names").over(w)
    )
    return s.where(
        F.col("prev_m").isNotNull() & ~F.col("old_names").eqNullSafe(F.col("new_names"))
    ).select(
        "insurer",
        "plan_id",
        names.month_text("m").alias("reporting_month"),
        names.month_text("prev_m").alias("previous_month"),
        "old_names",
        "new_names",
    )


def plan_file_validity(structures: DataFrame) -> DataFrame:
    """Runs of calendar-consecutive months in which a plan lists a file (gaps and islands).

    Rows are dealt out by plan once, before each is paired with its files.
    """
    listed = with_month_number(plan_listings(structures, url=lambda u: u).where(F.col("plan_id").isNotNull()))
    pm = (
        deal_out(listed.select("insurer", "plan_id", "m", "files"), structures, ["insurer", "plan_id"])
        .select("insurer", "plan_id", "m", F.inline("files"))
        .where(F.col("url").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("insurer", "plan_id", "url").orderBy("m")
    runs = pm.withColumn("run", F.col("m") - F.row_number().over(w))
    return (
        runs.groupBy("insurer", "plan_id", "url", "run")
        .agg(F.min("m").alias("a"), F.max("m").alias("b"), F.count(F.lit(1)).alias("n"))
        .select(
            "insurer",
            "plan_id",
            "url",
            names.month_text("a").alias("from_month"),
            names.month_text("b").alias("to_month"),
            F.col("n").cast("int").alias("months"),
        )
    )


# Stored registries keep the set of month numbers seen, so merging a month
# again is a no-op and months may arrive in any order.
FILE_REGISTRY = StructType(
    [
        StructField("insurer", StringType(), True),
        StructField("url", StringType(), True),
        StructField("network_file_name", StringType(), True),
        StructField("months", ArrayType(IntegerType(), True), True),
    ]
)

PLAN_REGISTRY = StructType(
    [
        StructField("insurer", StringType(), True),
        StructField("plan_id", StringType(), True),
        StructField("plan_id_type", StringType(), True),
        StructField("months", ArrayType(IntegerType(), True), True),
        StructField("last_m", IntegerType(), True),
        StructField("latest_name", StringType(), True),
        StructField("latest_market_type", StringType(), True),
    ]
)


def file_registry_rows(index: DataFrame) -> DataFrame:
    """One registry delta row per (insurer, url) of an index batch: the months listing it."""
    return (
        with_month_number(index.where(F.col("url").isNotNull()))
        .groupBy("insurer", "url")
        .agg(
            F.first("network_file_name").alias("network_file_name"),
            F.array_sort(F.collect_set(F.col("m").cast("int"))).alias("months"),
        )
    )


def merge_file_registry(registry: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert keyed by (insurer, url): new keys are inserted, existing ones take the union of months."""
    r = registry.select(
        F.col("insurer").alias("r_insurer"),
        F.col("url").alias("r_url"),
        F.col("network_file_name").alias("r_name"),
        F.col("months").alias("r_months"),
    )
    cond = (r["r_insurer"] == delta["insurer"]) & (r["r_url"] == delta["url"])
    j = r.join(delta, cond, "full_outer")
    no_months = F.array().cast("array<int>")
    return j.select(
        F.coalesce("r_insurer", "insurer").alias("insurer"),
        F.coalesce("r_url", "url").alias("url"),
        F.coalesce("r_name", "network_file_name").alias("network_file_name"),
        F.array_sort(
            F.array_union(F.coalesce("r_months", no_months), F.coalesce("months", no_months))
        ).alias("months"),
    )


def plan_registry_rows(edges: DataFrame) -> DataFrame:
    """One delta row per (insurer, plan_id, plan_id_type) of an edge batch, per month seen."""
    per_month = (
        with_month_number(edges.where(F.col("plan_id").isNotNull()))
        .groupBy("insurer", "plan_id", "plan_id_type", "m")
        .agg(
            F.min("plan_name").alias("name"),
            F.min("plan_market_type").alias("market"),
        )
    )
    return per_month.groupBy("insurer", "plan_id", "plan_id_type").agg(
        F.array_sort(F.collect_set(F.col("m").cast("int"))).alias("months"),
        F.max(F.struct(F.col("m").cast("int").alias("m"), F.struct("name", "market").alias("v")))
        .alias("last"),
    ).select(
        "insurer",
        "plan_id",
        "plan_id_type",
        "months",
        F.col("last.m").alias("last_m"),
        F.col("last.v.name").alias("latest_name"),
        F.col("last.v.market").alias("latest_market_type"),
    )


def _latest(a_m, a_v, b_m, b_v):
    """Value of the later month; the smaller non-NULL value when both name the same month."""
    return (
        F.when(b_m.isNull(), a_v)
        .when(a_m.isNull(), b_v)
        .when(a_m > b_m, a_v)
        .when(b_m > a_m, b_v)
        .otherwise(F.least(a_v, b_v))
    )


def merge_plan_registry(registry: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert keyed by (insurer, plan_id, plan_id_type), NULL type being a value."""
    d = delta.select(
        "insurer",
        "plan_id",
        "plan_id_type",
        F.col("months").alias("d_months"),
        F.col("last_m").alias("d_last_m"),
        F.col("latest_name").alias("d_name"),
        F.col("latest_market_type").alias("d_market"),
    )
    r = registry.withColumnRenamed("insurer", "r_insurer").withColumnRenamed(
        "plan_id", "r_plan_id"
    ).withColumnRenamed("plan_id_type", "r_plan_id_type")
    cond = (
        (r["r_insurer"] == d["insurer"])
        & (r["r_plan_id"] == d["plan_id"])
        & r["r_plan_id_type"].eqNullSafe(d["plan_id_type"])
    )
    j = r.join(d, cond, "full_outer")
    rm, dm = F.col("last_m"), F.col("d_last_m")
    return j.select(
        F.coalesce("r_insurer", "insurer").alias("insurer"),
        F.coalesce("r_plan_id", "plan_id").alias("plan_id"),
        F.when(F.col("r_plan_id").isNotNull(), F.col("r_plan_id_type"))
        .otherwise(F.col("plan_id_type"))
        .alias("plan_id_type"),
        F.array_sort(
            F.array_union(
                F.coalesce("months", F.array().cast("array<int>")),
                F.coalesce("d_months", F.array().cast("array<int>")),
            )
        ).alias("months"),
        F.greatest(rm, dm).alias("last_m"),
        _latest(rm, F.col("latest_name"), dm, F.col("d_name")).alias("latest_name"),
        _latest(rm, F.col("latest_market_type"), dm, F.col("d_market")).alias(
            "latest_market_type"
        ),
    )


def file_registry_view(registry: DataFrame) -> DataFrame:
    """The registry as reported: first and last month as MM-YYYY and the months listed."""
    return registry.select(
        "insurer",
        "url",
        "network_file_name",
        names.month_text(F.array_min("months")).alias("first_month"),
        names.month_text(F.array_max("months")).alias("last_month"),
        F.size("months").cast("long").alias("months_listed"),
    )


def plan_registry_view(registry: DataFrame) -> DataFrame:
    return registry.select(
        "insurer",
        "plan_id",
        "plan_id_type",
        names.month_text(F.array_min("months")).alias("first_month"),
        names.month_text(F.array_max("months")).alias("last_month"),
        F.size("months").cast("long").alias("months_listed"),
        "latest_name",
        "latest_market_type",
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


__all__ = [
    "FILE_REGISTRY",
    "PLAN_REGISTRY",
    "empty",
    "file_registry_rows",
    "file_registry_view",
    "merge_file_registry",
    "merge_plan_registry",
    "month_over_month_files",
    "plan_file_validity",
    "plan_name_changes",
    "plan_registry_rows",
    "plan_registry_view",
]
