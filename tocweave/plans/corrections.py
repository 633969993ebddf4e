"""Documents that insurers publish again: what each edition changes, and keeping the tables at the last one.

Every fetched body is parsed once. Its rows go to a folder of their own per run,
partitioned by insurer and month, which readers see only when it is complete.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType
from pyspark.sql.utils import AnalysisException

from tocweave.functions import names
from tocweave.operators.editions import DOCUMENT, editions, last_editions, structure_changes
from tocweave.operators.scopes import join_on
from tocweave.plans.loading import backfill_scopes
from tocweave.schema import SCOPE, STAGED_FIELDS
from tocweave.session import cut_lineage, new_run_dir
from tocweave.sources import documents as D
from tocweave.sources import inputs
from tocweave.sources.staging import publish
from tocweave.sources.tables import is_missing_path

PARSED = StructType(
    [
        *D.PARSED.fields,
        StructField("fetched_at", TimestampType(), True),
        *[StructField(c, StringType(), True) for c in SCOPE],
    ]
)
LOADED = "insurer string, toc_url string, fetch_id long"


def _stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of all complete runs under a folder; none before the first run."""
    try:
        return spark.read.schema(schema).parquet(path).drop("run")
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def _store(df: DataFrame, path: str, *partition_by: str) -> None:
    run = uuid.uuid4().hex
    df.write.partitionBy(*partition_by).parquet(f"{path}/_unfinished-{run}")
    publish(df.sparkSession, f"{path}/_unfinished-{run}", f"{path}/run={run}")


def parse_new_fetches(spark: SparkSession, fetches: DataFrame, path: str) -> DataFrame:
    """Parses the successful fetches that no earlier run has parsed, and returns the rows of all runs."""
    known = _stored(spark, path, PARSED).where("structure_no = 0").select("fetch_id")
    new = D.successful_fetches(fetches).join(known, "fetch_id", "left_anti")
    month = names.reporting_month(names.index_file_name("toc_url")).alias("reporting_month")
    listed = new.select("fetch_id", "fetched_at", "insurer", month)
    _store(D.parsed_bodies(new).join(listed, "fetch_id").select(*PARSED.names), path, *SCOPE)
    return _stored(spark, path, PARSED)


def load_corrections(
    spark: SparkSession,
    fetches: DataFrame,
    root: str,
    processed_at: datetime,
    state: str = "NY",
    plan_text: str = "PPO",
) -> None:
    """One run of the correcting load: brings the tables under root to the last edition of every document.

    fetches is the fetch log so far, or what came since the last run. Only scopes in
    which a document has a new edition are rewritten, from the last editions of all
    their documents; so a url leaves the index when no last edition lists it any more.
    Which editions the tables hold is recorded last: a run that dies is repeated in
    full by the next one, and fetches that are loaded already change nothing.

    Documents without a date in their name are listed in the folder `rejected`, unusable
    bodies with their fetch_id and fault in `unusable`.
    """
    parsed = parse_new_fetches(spark, fetches, f"{root}/parsed")
    closing = parsed.where("structure_no = 0")
    dated = F.col("reporting_month").isNotNull()
    closing.where(~dated).select(*DOCUMENT).distinct().write.mode("overwrite").parquet(f"{root}/rejected")
    fault = F.coalesce("error", F.lit("no reporting_structure array")).alias("error")
    unusable = closing.where("NOT complete OR NOT has_key").select("fetch_id", *DOCUMENT, fault)
    unusable.write.mode("overwrite").parquet(f"{root}/unusable")

    last = last_editions(editions(parsed.where(dated)))
    loaded = _stored(spark, f"{root}/loaded", LOADED)
    month = names.reporting_month(names.index_file_name("toc_url"))
    new = cut_lineage(last.join(loaded, [*DOCUMENT, "fetch_id"], "left_anti").withColumn("reporting_month", month))
    if new.isEmpty():
        return
    scopes = new.select(*SCOPE).distinct()
    touched = join_on(parsed.where("structure_no > 0"), scopes, SCOPE, "left_semi")
    structures = touched.join(last.select("fetch_id"), "fetch_id", "left_semi").withColumn("staged_at", F.col("fetched_at"))
    backfill_scopes(spark, structures.select(*STAGED_FIELDS), scopes, f"{root}/tables", processed_at, state, plan_text)
    _store(new.select(*DOCUMENT, "fetch_id"), f"{root}/loaded")


def document_structure_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structures that each newly fetched edition of a document adds, drops or changes."""
    path = new_run_dir(spark, "editions")
    return structure_changes(parse_new_fetches(spark, inputs.refetches(spark, tables_dir), path))
