"""Runnable history jobs: month-over-month files, plan name changes, validity intervals and registries.

The registry jobs keep a stored table per registry and merge each month into
it in calendar order. Every merge writes a new version of the table under the
run folder and reads it back, so no job reads and overwrites the same files,
and each version's lineage starts at the previous version's files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocweave.operators import edges as E
from tocweave.operators import history as H
from tocweave.plans.reference_sql import with_ctes
from tocweave.session import new_run_dir, run_processed_at
from tocweave.sources import inputs


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.file_index(inputs.structures(spark, tables_dir), run_processed_at(spark))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.plan_file_edges(inputs.structures(spark, tables_dir))


def month_over_month_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files added, removed and kept per insurer between consecutive reporting months."""
    return H.month_over_month_files(_index(spark, tables_dir))


def plan_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans whose set of names changes between consecutive months they appear in."""
    return H.plan_name_changes(_edges(spark, tables_dir))


def plan_file_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of consecutive months for each plan-to-file listing."""
    return H.plan_file_validity(inputs.structures(spark, tables_dir))


def merge_months(
    spark: SparkSession,
    root: str,
    deltas: DataFrame,
    registry_schema,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    months: list[int] | None = None,
    start: str | None = None,
) -> str:
    """Merges per-month deltas into a stored registry, one month at a time.

    deltas carries a month-number column `m`; it is written once, partitioned
    by m, so each month's merge reads only its own partition. Returns the path
    of the final registry version. `start` names an existing registry version
    to merge into; without it the registry starts empty.
    """
    delta_path = f"{root}/deltas"
    deltas.write.mode("overwrite").partitionBy("m").parquet(delta_path)
    stored = spark.read.parquet(delta_path)
    if months is None:
        months = sorted(r[0] for r in stored.select("m").distinct().collect())
    current = start
    for i, m in enumerate(months):
        registry = (
            spark.read.schema(registry_schema).parquet(current)
            if current
            else spark.createDataFrame([], registry_schema)
        )
        delta = stored.where(F.col("m") == F.lit(m)).drop("m")
        nxt = f"{root}/registry/v{i + 1:05d}"
        merge(registry, delta).write.mode("overwrite").parquet(nxt)
        current = nxt
    return current or ""


def _file_deltas(index: DataFrame) -> DataFrame:
    rows = H.with_month_number(index.where(F.col("url").isNotNull()))
    return rows.select(
        "insurer",
        "url",
        "network_file_name",
        F.array(F.col("m").cast("int")).alias("months"),
        F.col("m").cast("int").alias("m"),
    ).distinct()


def file_registry_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges each month's file index into a stored per-insurer file registry, in calendar order."""
    root = new_run_dir(spark, "file-registry")
    final = merge_months(
        spark, root, _file_deltas(_index(spark, tables_dir)), H.FILE_REGISTRY, H.merge_file_registry
    )
    return H.file_registry_view(spark.read.schema(H.FILE_REGISTRY).parquet(final))


def _plan_deltas(plans: DataFrame) -> DataFrame:
    # Repeats go first: they are dropped by hash, while the smallest of texts is found by sorting.
    # The count is always positive; without a use for it, Spark would leave this step out.
    rows = (
        H.with_month_number(plans.where(F.col("plan_id").isNotNull()))
        .groupBy("insurer", "plan_id", "plan_id_type", "m", "plan_name", "plan_market_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
    )
    return rows.groupBy("insurer", "plan_id", "plan_id_type", "m").agg(
        F.min("plan_name").alias("latest_name"),
        F.min("plan_market_type").alias("latest_market_type"),
    ).select(
        "insurer",
        "plan_id",
        "plan_id_type",
        F.array(F.col("m").cast("int")).alias("months"),
        F.col("m").cast("int").alias("last_m"),
        "latest_name",
        "latest_market_type",
        F.col("m").cast("int").alias("m"),
    )


def plan_registry_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges each month's plans into a stored per-insurer plan registry, in calendar order."""
    root = new_run_dir(spark, "plan-registry")
    plans = E.listed_plans(inputs.structures(spark, tables_dir))
    final = merge_months(spark, root, _plan_deltas(plans), H.PLAN_REGISTRY, H.merge_plan_registry)
    return H.plan_registry_view(spark.read.schema(H.PLAN_REGISTRY).parquet(final))


def _mtext(x: str) -> str:
    return f"(lpad(((({x}) % 12) + 1)::VARCHAR, 2, '0') || '-' || (({x}) // 12)::VARCHAR)"


MONTH_OVER_MONTH_FILES_SQL = with_ctes(
    f""",
u AS (SELECT DISTINCT i.insurer, i.url, g.m FROM idx i JOIN good_months g USING (reporting_month)
      WHERE i.url IS NOT NULL),
mo AS (SELECT DISTINCT insurer, m FROM u),
mp AS (SELECT insurer, m, lag(m) OVER (PARTITION BY insurer ORDER BY m) AS prev FROM mo)
SELECT mp.insurer, {_mtext('mp.m')} AS reporting_month, {_mtext('mp.prev')} AS previous_month,
  (SELECT count(*) FROM u a WHERE a.insurer = mp.insurer AND a.m = mp.m AND NOT EXISTS
     (SELECT 1 FROM u b WHERE b.insurer = a.insurer AND b.url = a.url AND b.m = mp.prev)) AS added,
  (SELECT count(*) FROM u a WHERE a.insurer = mp.insurer AND a.m = mp.prev AND NOT EXISTS
     (SELECT 1 FROM u b WHERE b.insurer = a.insurer AND b.url = a.url AND b.m = mp.m)) AS removed,
  (SELECT count(*) FROM u a WHERE a.insurer = mp.insurer AND a.m = mp.m AND EXISTS
     (SELECT 1 FROM u b WHERE b.insurer = a.insurer AND b.url = a.url AND b.m = mp.prev)) AS kept
FROM mp WHERE mp.prev IS NOT NULL
"""
)

_PE = """,
pe AS (SELECT e.*, g.m FROM edges e JOIN good_months g USING (reporting_month)
       WHERE e.plan_id IS NOT NULL)"""

PLAN_NAME_CHANGES_SQL = with_ctes(
    _PE
    + f""",
ns AS (SELECT insurer, plan_id, m, list_sort(list_distinct(list(plan_name))) AS names
       FROM pe GROUP BY insurer, plan_id, m),
w AS (SELECT *, lag(m) OVER (PARTITION BY insurer, plan_id ORDER BY m) AS pm,
             lag(names) OVER (PARTITION BY insurer, plan_id ORDER BY m) AS pn FROM ns)
SELECT insurer, plan_id, {_mtext('m')} AS reporting_month, {_mtext('pm')} AS previous_month,
       pn AS old_names, names AS new_names
FROM w WHERE pm IS NOT NULL AND pn <> names
"""
)

PLAN_FILE_VALIDITY_SQL = with_ctes(
    _PE
    + f""",
d AS (SELECT DISTINCT insurer, plan_id, url, m FROM pe WHERE url IS NOT NULL),
r AS (SELECT *, m - row_number() OVER (PARTITION BY insurer, plan_id, url ORDER BY m) AS grp FROM d)
SELECT insurer, plan_id, url, {_mtext('min(m)')} AS from_month, {_mtext('max(m)')} AS to_month,
       count(*)::INT AS months
FROM r GROUP BY insurer, plan_id, url, grp
"""
)

FILE_REGISTRY_UPSERT_SQL = with_ctes(
    f""",
u AS (SELECT i.insurer, i.url, i.network_file_name, g.m FROM idx i JOIN good_months g USING (reporting_month)
      WHERE i.url IS NOT NULL)
SELECT insurer, url, any_value(network_file_name) AS network_file_name,
       {_mtext('min(m)')} AS first_month, {_mtext('max(m)')} AS last_month,
       count(DISTINCT m) AS months_listed
FROM u GROUP BY insurer, url
"""
)

PLAN_REGISTRY_UPSERT_SQL = with_ctes(
    _PE
    + f""",
k AS (SELECT insurer, plan_id, plan_id_type, min(m) AS a, max(m) AS b, count(DISTINCT m) AS n
      FROM pe GROUP BY insurer, plan_id, plan_id_type)
SELECT k.insurer, k.plan_id, k.plan_id_type, {_mtext('k.a')} AS first_month,
       {_mtext('k.b')} AS last_month, k.n AS months_listed,
       (SELECT min(plan_name) FROM pe WHERE pe.insurer = k.insurer AND pe.plan_id = k.plan_id
          AND pe.plan_id_type IS NOT DISTINCT FROM k.plan_id_type AND pe.m = k.b) AS latest_name,
       (SELECT min(plan_market_type) FROM pe WHERE pe.insurer = k.insurer AND pe.plan_id = k.plan_id
          AND pe.plan_id_type IS NOT DISTINCT FROM k.plan_id_type AND pe.m = k.b) AS latest_market_type
FROM k
"""
)
