"""The individual steps of the core flow, each runnable on its own over the staged structures.

These expose every stage between the staged structures and the result table
(projection, filters, the two explodes, name functions, provenance, the
deduplication, the join and the sinks), so each can be inspected, tested
and timed separately. All read toc_structures from the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tocweave.functions import names
from tocweave.operators import edges as E
from tocweave.plans.core import PLAN_SCHEMA, RESULT_SCHEMA
from tocweave.plans.reference_sql import with_ctes
from tocweave.schema import INDEX, SCOPE
from tocweave.session import new_run_dir, run_processed_at
from tocweave.sources import inputs
from tocweave.sources.tables import read_table, write_table


def _s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.structures(spark, tables_dir)


def structure_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each structure's plan and file lists, the only fields the tables use, with its scope."""
    return E.with_scope(_s(spark, tables_dir)).select(
        *SCOPE, "toc_url", "structure_no", "reporting_plans", "in_network_files"
    )


def has_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structures whose file list is non-NULL and non-empty."""
    s = E.with_scope(_s(spark, tables_dir))
    return s.where(F.size("in_network_files") > 0).select(
        *SCOPE, "toc_url", "structure_no", "reporting_plans", "in_network_files"
    )


def explode_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per plan element of structures with files, carrying the file list."""
    s = E.with_scope(_s(spark, tables_dir)).where(F.size("in_network_files") > 0)
    return s.select(
        *SCOPE, "toc_url", "structure_no", F.explode("reporting_plans").alias("p"), "in_network_files"
    ).select(
        *SCOPE, "toc_url", "structure_no",
        "p.plan_id", "p.plan_id_type", "p.plan_market_type", "p.plan_name",
        F.size("in_network_files").alias("files"),
    )


def explode_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (plan element, file element) pair, before the struct fields are flattened."""
    return E.plan_file_edges(_s(spark, tables_dir)).select(
        *SCOPE, "toc_url", "structure_no", "plan_id", "url"
    )


def network_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file location with its name: the text after its last '/'."""
    s = E.with_scope(_s(spark, tables_dir))
    return s.select(*SCOPE, F.explode("in_network_files.location").alias("url")).select(
        *SCOPE, "url", names.network_file_name("url").alias("network_file_name")
    )


def state_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indexed file name with its first and third '_'-tokens."""
    index = E.file_index(_s(spark, tables_dir), run_processed_at(spark))
    return index.select(*SCOPE, "network_file_name", "state1", "state2")


def index_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged document with its name: the last URL segment cut before its first '.'."""
    return (
        _s(spark, tables_dir)
        .select("insurer", "toc_url")
        .distinct()
        .select("insurer", "toc_url", names.index_file_name("toc_url").alias("index_file_name"))
    )


def reporting_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged document with its reporting month (MM-YYYY, NULL without a date)."""
    return index_file_name(spark, tables_dir).withColumn(
        "reporting_month", names.reporting_month("index_file_name")
    )


def processed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's processing time, one value for the whole run, stamped on every scope."""
    return (
        E.with_scope(_s(spark, tables_dir))
        .select(*SCOPE)
        .distinct()
        .withColumn("date_index_processed", E.processed_at_literal(run_processed_at(spark)))
    )


def index_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct file with the document name that lists it and the run time."""
    return E.file_index(_s(spark, tables_dir), run_processed_at(spark)).select(
        *SCOPE, "index_file_name", "date_index_processed", "url", "network_file_name"
    )


def distinct_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (scope, url) of the edges, with the file name."""
    return E.file_index(_s(spark, tables_dir), run_processed_at(spark)).select(
        *SCOPE, "url", "network_file_name"
    )


def filter_state(spark: SparkSession, tables_dir: str, state: str = "NY") -> DataFrame:
    """Index rows of one state code (NY), matching either state token exactly."""
    return E.filter_state(E.file_index(_s(spark, tables_dir), run_processed_at(spark)), state)


def filter_plan_name(spark: SparkSession, tables_dir: str, text: str = "PPO") -> DataFrame:
    """Plan rows whose name contains a text (PPO), case-sensitively."""
    return E.filter_plan_name(E.plan_table(E.plan_file_edges(_s(spark, tables_dir))), text)


def file_plan_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NY index rows joined to PPO plan rows on scope and file name, before projection."""
    s = _s(spark, tables_dir)
    idx = E.filter_state(E.file_index(s, run_processed_at(spark)), "NY").alias("i")
    pl = E.filter_plan_name(E.plan_table(E.plan_file_edges(s)), "PPO").alias("p")
    j = idx.join(pl, E.scope_join_condition(idx, pl, "network_file_name"), "inner")
    return j.select(
        F.col("i.insurer").alias("insurer"),
        F.col("i.reporting_month").alias("reporting_month"),
        F.col("i.network_file_name").alias("network_file_name"),
        F.col("i.url").alias("url"),
        F.col("i.state1").alias("state1"),
        F.col("i.state2").alias("state2"),
        F.col("p.plan_id").alias("plan_id"),
        F.col("p.plan_id_type").alias("plan_id_type"),
        F.col("p.plan_name").alias("plan_name"),
    )


def result_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined rows projected to the result columns."""
    return file_plan_join(spark, tables_dir).select(
        *SCOPE,
        F.col("network_file_name").alias("file_name"),
        F.col("url").alias("file_url"),
        "plan_name",
        "plan_id",
    )


def index_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the index table (clustered by file name) and reads it back."""
    root = new_run_dir(spark, "index-sink")
    write_table(E.file_index(_s(spark, tables_dir), run_processed_at(spark)), f"{root}/index",
                "network_file_name")
    return read_table(spark, f"{root}/index", INDEX)


def plan_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the plan table (clustered by plan name) and reads it back."""
    root = new_run_dir(spark, "plan-sink")
    write_table(E.plan_table(E.plan_file_edges(_s(spark, tables_dir))), f"{root}/plan", "plan_name")
    return read_table(spark, f"{root}/plan", PLAN_SCHEMA)


def result_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the NY-PPO result table with no clustering and reads it back."""
    root = new_run_dir(spark, "result-sink")
    write_table(result_project(spark, tables_dir), f"{root}/result")
    return read_table(spark, f"{root}/result", RESULT_SCHEMA)


LAYOUT = StructType(
    [StructField(c, StringType(), True) for c in ["kind", "insurer", "reporting_month", "folder"]]
)


def scoped_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folders the index and plan tables occupy: one per kind, insurer and month."""
    root = new_run_dir(spark, "layout")
    s = _s(spark, tables_dir)
    write_table(E.file_index(s, run_processed_at(spark)), f"{root}/index", "network_file_name")
    write_table(E.plan_table(E.plan_file_edges(s)), f"{root}/plan", "plan_name")
    parts = []
    for kind, schema in [("index", INDEX), ("plan", PLAN_SCHEMA)]:
        t = read_table(spark, f"{root}/{kind}", schema)
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+/[^/]+)/[^/]+$", 1)
        parts.append(
            t.select(F.lit(kind).alias("kind"), *SCOPE, folder.alias("folder")).distinct()
        )
    return parts[0].unionByName(parts[1])


STRUCTURE_PROJECT_SQL = with_ctes(
    "SELECT insurer, reporting_month, toc_url, structure_no, reporting_plans, in_network_files FROM s"
)
HAS_FILES_SQL = with_ctes(
    "SELECT insurer, reporting_month, toc_url, structure_no, reporting_plans, in_network_files "
    "FROM s WHERE len(in_network_files) > 0"
)
EXPLODE_PLANS_SQL = with_ctes(
    """SELECT s.insurer, s.reporting_month, s.toc_url, s.structure_no, p.plan_id, p.plan_id_type,
              p.plan_market_type, p.plan_name, len(s.in_network_files) AS files
       FROM s, unnest(s.reporting_plans) AS t(p) WHERE len(s.in_network_files) > 0"""
)
EXPLODE_FILES_SQL = with_ctes(
    "SELECT insurer, reporting_month, toc_url, structure_no, plan_id, url FROM edges"
)
NETWORK_FILE_NAME_SQL = with_ctes(
    """SELECT s.insurer, s.reporting_month, f.location AS url,
              regexp_extract(f.location, '[^/]*$') AS network_file_name
       FROM s, unnest(s.in_network_files) AS t(f)"""
)
STATE_TOKENS_SQL = with_ctes(
    "SELECT insurer, reporting_month, network_file_name, state1, state2 FROM idx"
)
INDEX_FILE_NAME_SQL = """
SELECT DISTINCT insurer, toc_url, split_part(regexp_extract(toc_url, '[^/]*$'), '.', 1) AS index_file_name
FROM toc_structures
"""
REPORTING_MONTH_SQL = with_ctes(
    "SELECT DISTINCT insurer, toc_url, index_file_name, reporting_month FROM s"
)
PROCESSED_AT_SQL = with_ctes(
    "SELECT DISTINCT insurer, reporting_month, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS date_index_processed FROM s"
)
INDEX_PROVENANCE_SQL = with_ctes(
    "SELECT insurer, reporting_month, index_file_name, date_index_processed, url, network_file_name FROM idx"
)
DISTINCT_FILES_SQL = with_ctes("SELECT insurer, reporting_month, url, network_file_name FROM idx")
FILTER_STATE_SQL = with_ctes("SELECT * FROM idx WHERE 'NY' IN (state1, state2)")
FILTER_PLAN_NAME_SQL = with_ctes("SELECT * FROM plans WHERE contains(plan_name, 'PPO')")
FILE_PLAN_JOIN_SQL = with_ctes(
    """SELECT i.insurer, i.reporting_month, i.network_file_name, i.url, i.state1, i.state2,
              p.plan_id, p.plan_id_type, p.plan_name
       FROM idx i JOIN plans p ON i.insurer = p.insurer
        AND i.reporting_month IS NOT DISTINCT FROM p.reporting_month
        AND i.network_file_name = p.network_file_name
       WHERE 'NY' IN (i.state1, i.state2) AND contains(p.plan_name, 'PPO')"""
)
RESULT_PROJECT_SQL = with_ctes("SELECT * FROM ny_ppo")
INDEX_SINK_SQL = with_ctes(
    "SELECT insurer, reporting_month, index_file_name, date_index_processed, url, "
    "network_file_name, state1, state2 FROM idx"
)
PLAN_SINK_SQL = with_ctes("SELECT * FROM plans")
RESULT_SINK_SQL = with_ctes("SELECT * FROM ny_ppo")
