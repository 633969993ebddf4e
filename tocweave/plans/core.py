"""Runnable batch jobs for the core tables: edges, plan table, file index and the state-and-plan lookup.

Each job takes the session and the folder holding the input tables, does its
work on the cluster and returns a DataFrame. Jobs that persist a table write
it under a fresh run folder in the shared checkpoint folder and return the
table as read back, so the caller sees exactly what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tocweave.operators import edges as E
from tocweave.plans.reference_sql import with_ctes
from tocweave.schema import INDEX, RESULT_COLUMNS
from tocweave.session import new_run_dir, run_processed_at
from tocweave.sources import inputs
from tocweave.sources.tables import read_table, write_table

NY = "NY"
PPO = "PPO"

PLAN_SCHEMA = StructType(
    [
        StructField(c, StringType(), True)
        for c in ["insurer", "reporting_month", "plan_id", "plan_id_type", "plan_name", "network_file_name"]
    ]
)
RESULT_SCHEMA = StructType([StructField(c, StringType(), True) for c in RESULT_COLUMNS])


def plan_file_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan of each staged structure paired with every in-network file of it."""
    return E.plan_file_edges(inputs.structures(spark, tables_dir))


def plan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the plan table (partitioned by scope, clustered by plan_name) and returns it."""
    root = new_run_dir(spark, "plan")
    plans = E.plan_table(E.plan_file_edges(inputs.structures(spark, tables_dir)))
    write_table(plans, f"{root}/plan", cluster_by="plan_name")
    return read_table(spark, f"{root}/plan", PLAN_SCHEMA)


def file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the deduplicated file index (clustered by file name) and returns it."""
    root = new_run_dir(spark, "index")
    index = E.file_index(inputs.structures(spark, tables_dir), run_processed_at(spark))
    write_table(index, f"{root}/index", cluster_by="network_file_name")
    return read_table(spark, f"{root}/index", INDEX)


def files_for_state_and_plan(
    spark: SparkSession, tables_dir: str, state: str = NY, plan_text: str = PPO
) -> DataFrame:
    """Files of a state (NY) that serve plans whose name holds a kind (PPO), per scope.

    Writes the result table partitioned by scope and returns it.
    """
    s = inputs.structures(spark, tables_dir)
    index = E.file_index(s, run_processed_at(spark))
    plans = E.plan_table(E.plan_file_edges(s))
    result = E.files_for_state_and_plan(index, plans, state, plan_text)
    root = new_run_dir(spark, "result")
    write_table(result, f"{root}/result", cluster_by="file_name")
    return read_table(spark, f"{root}/result", RESULT_SCHEMA)


# DuckDB reference SQL: what each job returns, over the input tables as views.
PLAN_FILE_EDGES_SQL = with_ctes("SELECT * FROM edges")
PLAN_TABLE_SQL = with_ctes("SELECT * FROM plans")
FILE_INDEX_SQL = with_ctes(
    "SELECT insurer, reporting_month, index_file_name, date_index_processed, url, "
    "network_file_name, state1, state2 FROM idx"
)
FILES_FOR_STATE_AND_PLAN_SQL = with_ctes("SELECT * FROM ny_ppo")
