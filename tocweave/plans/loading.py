"""Loading manifest documents end to end, and the maintenance jobs: export, backfill and retire scopes.

`run_etl` takes a manifest of (insurer, toc_url) entries and the fetch log,
ingests every usable document once, stages its structures as small JSON
files per insurer-month, and maintains the plan, index and state-and-plan
result tables from the staging area with Structured Streaming (one query and
checkpoint per table), or in batch. Running it again on the same folder
resumes: documents already staged are skipped and the streams continue from
their checkpoints, so nothing is lost or written twice.
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tocweave.functions import names
from tocweave.operators import edges as E
from tocweave.operators.scopes import join_on
from tocweave.plans.core import PLAN_SCHEMA, RESULT_SCHEMA
from tocweave.schema import INDEX, SCOPE, STAGED_FIELDS
from tocweave.session import cut_lineage, new_run_dir, run_processed_at
from tocweave.sources import documents as D
from tocweave.sources import inputs
from tocweave.sources import staging as S
from tocweave.sources.tables import empty_scope, is_missing_path, read_table, write_table
from tocweave.streaming import jobs as J

REPORT = StructType(
    [
        StructField("insurer", StringType(), True),
        StructField("toc_url", StringType(), True),
        StructField("index_file_name", StringType(), True),
        StructField("reporting_month", StringType(), True),
        StructField("status", StringType(), True),
        StructField("structures", LongType(), True),
    ]
)


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Distinct (insurer, toc_url) entries with their document name and month."""
    return (
        manifest.select("insurer", "toc_url")
        .distinct()
        .withColumn("index_file_name", names.index_file_name("toc_url"))
        .withColumn("reporting_month", names.reporting_month("index_file_name"))
    )


def run_etl(
    spark: SparkSession,
    manifest: DataFrame,
    documents: DataFrame,
    already_staged: DataFrame,
    root: str,
    processed_at: datetime,
    state: str = "NY",
    plan_text: str = "PPO",
    records_per_file: int = 10,
    streaming: bool = True,
) -> DataFrame:
    """Loads manifest documents into plan, index and result tables under root; returns the entry report.

    status, first that applies: 'no_date' (the document name holds no date),
    'already_staged' (already_staged holds that insurer and URL), 'retired' (the
    insurer-month was closed before), 'missing' (no successful fetch), 'unreadable'
    (the latest successful body is cut short or invalid), else 'loaded' with its
    structure count. Only bodies that the last three need are read, each once.
    """
    staged_pairs = already_staged.select("insurer", "toc_url").distinct().withColumn("_staged", F.lit(True))
    retired = _rows_or_none(spark, f"{root}/retired", RETIRED).distinct().withColumn("_retired", F.lit(True))
    entries = join_on(manifest_entries(manifest), staged_pairs, ["insurer", "toc_url"], "left", null_safe=())
    entries = cut_lineage(join_on(entries, retired, SCOPE, "left"))
    early = (
        F.when(F.col("reporting_month").isNull(), "no_date")
        .when(F.col("_staged"), "already_staged")
        .when(F.col("_retired"), "retired")
    )
    wanted = entries.where(early.isNull()).select("toc_url").distinct()
    chosen = D.latest_successful_fetch(documents.join(wanted, "toc_url", "left_semi"))
    # All rows of a body are in one file, so a run that dies leaves no body half saved.
    parsed_path = f"{root}/parsed"
    known = cut_lineage(_rows_or_none(spark, parsed_path, D.PARSED).where("structure_no = 0").select("fetch_id"))
    D.parsed_bodies(chosen.join(known, "fetch_id", "left_anti")).write.mode("append").parquet(parsed_path)
    parsed = spark.read.schema(D.PARSED).parquet(parsed_path).join(
        chosen.select("fetch_id"), "fetch_id", "left_semi"
    )
    checked = parsed.groupBy("toc_url").agg(
        F.bool_and("complete").alias("complete"), F.count_if(F.col("structure_no") > 0).alias("n")
    )

    status = F.coalesce(
        early,
        F.when(F.col("complete").isNull() & F.col("n").isNull(), "missing")
        .when(~F.col("complete"), "unreadable")
        .otherwise("loaded"),
    )
    report = entries.join(checked, "toc_url", "left").select(
        "insurer",
        "toc_url",
        "index_file_name",
        "reporting_month",
        status.alias("status"),
        F.when(status == "loaded", F.col("n")).otherwise(0).cast("long").alias("structures"),
    )
    report_path = f"{root}/report"
    report.write.mode("overwrite").parquet(report_path)
    report = spark.read.schema(REPORT).parquet(report_path)

    loaded = report.where(F.col("status") == "loaded").select("insurer", "toc_url")
    structures = _staged_rows(loaded.join(D.complete_structures(parsed), "toc_url"), processed_at)
    S.stage(spark, structures, f"{root}/staging", records_per_file)
    if streaming:
        _stream_tables(spark, root, processed_at, state, plan_text)
    else:
        tables = f"{_load_dir(spark, root)}/tables"
        staged = S.read_columns(spark, f"{root}/staging")
        index = E.file_index(staged, processed_at)
        plans = E.plan_table(E.plan_file_edges(staged))
        write_table(index, f"{tables}/index", "network_file_name", "replace_scopes")
        write_table(plans, f"{tables}/plan", "plan_name", "replace_scopes")
        write_table(
            E.files_for_state_and_plan(index, plans, state, plan_text),
            f"{tables}/result",
            "file_name",
            "replace_scopes",
        )
    return report


RETIRED = StructType([StructField(c, StringType(), True) for c in SCOPE])
CLOSED = StructType([StructField("load", LongType(), True)])


def _rows_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table, or no rows where it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def _open_load(spark: SparkSession, root: str) -> int:
    """Number of the load that new documents go to.

    Stream checkpoints and the logs of the tables they feed belong together. Once
    a load's checkpoints are retired, its tables stay as they are and the next load
    writes its own.
    """
    last = _rows_or_none(spark, f"{root}/closed", CLOSED).agg(F.max("load")).first()[0]
    return 0 if last is None else last + 1


def _load_dir(spark: SparkSession, root: str) -> str:
    return f"{root}/loads/{_open_load(spark, root)}"


def _staged_rows(rows: DataFrame, processed_at: datetime) -> DataFrame:
    return rows.withColumn("staged_at", E.processed_at_literal(processed_at)).select(*STAGED_FIELDS)


def _finish(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _stream_tables(spark: SparkSession, root: str, processed_at: datetime, state: str, plan_text: str) -> None:
    """Brings the tables up to date with the staging area, with one query and checkpoint per table."""
    load = _load_dir(spark, root)
    stream = S.read_columns(spark, f"{root}/staging", streaming=True)
    queries = J.incremental_load(stream, f"{load}/tables", f"{load}/checkpoints", processed_at)
    queries.append(
        J.file_plan_join(stream, f"{load}/tables/result", f"{load}/checkpoints/result", state, plan_text)
    )
    _finish(queries)


def load_arrivals(
    spark: SparkSession,
    manifest: DataFrame,
    documents: DataFrame,
    root: str,
    processed_at: datetime,
    state: str = "NY",
    plan_text: str = "PPO",
    records_per_file: int = 10,
) -> None:
    """One run of the continuous load: everything listed and fetched since the last run goes into the tables.

    documents is the fetch log as a stream, manifest all entries so far. A document
    is loaded once for each insurer that lists it, from its first complete fetch,
    whichever of listing and fetch comes first. Entries without a date in the document
    name are left out and reported in the folder `rejected`.
    """
    ingest = f"{root}/ingest"
    _finish([J.ingest_documents(documents, ingest, f"{root}/checkpoints/ingest", records_per_file=None)])
    entries = manifest_entries(manifest)
    dated = F.col("reporting_month").isNotNull()
    entries.where(~dated).write.mode("overwrite").parquet(f"{root}/rejected")
    # Filtered before the join, so that documents of earlier runs are not read again.
    new = entries.where(dated).select("insurer", "toc_url").join(
        S.staged_documents(spark, f"{root}/staging"), ["insurer", "toc_url"], "left_anti"
    )
    structures = _staged_rows(new.join(J.ingested_structures(spark, ingest), "toc_url"), processed_at)
    S.stage(spark, structures, f"{root}/staging", records_per_file)
    _stream_tables(spark, root, processed_at, state, plan_text)


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The index, plan and result tables that the loads under root maintain."""
    def table(kind: str, schema: StructType) -> DataFrame:
        out = spark.createDataFrame([], schema)
        for load in range(_open_load(spark, root) + 1):
            try:
                out = out.unionByName(read_table(spark, f"{root}/loads/{load}/tables/{kind}", schema))
            except AnalysisException as err:  # a load without such rows has no folder
                if not is_missing_path(err):
                    raise
        return out

    return {"index": table("index", INDEX), "plan": table("plan", PLAN_SCHEMA), "result": table("result", RESULT_SCHEMA)}


def toc_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every manifest document into per-insurer, per-month tables and reports each entry's outcome."""
    root = new_run_dir(spark, "toc-etl")
    return run_etl(
        spark,
        inputs.manifest(spark, tables_dir),
        inputs.documents(spark, tables_dir),
        inputs.structures(spark, tables_dir),
        root,
        run_processed_at(spark),
    )


FILTERED = StructType(
    [
        StructField(c, StringType(), True)
        for c in ["kind", "insurer", "reporting_month", "name", "url", "plan_id", "plan_name"]
    ]
)


def export_filtered(
    spark: SparkSession,
    structures: DataFrame,
    root: str,
    processed_at: datetime,
    state: str = "NY",
    plan_text: str = "PPO",
) -> DataFrame:
    """Writes the state-filtered index and the name-filtered plan table, and reads both back tagged."""
    index = E.file_index(structures, processed_at)
    plans = E.plan_table(E.plan_file_edges(structures))
    write_table(E.filter_state(index, state), f"{root}/index_{state}", "network_file_name")
    write_table(E.filter_plan_name(plans, plan_text), f"{root}/plan_{plan_text}", "plan_name")
    i = read_table(spark, f"{root}/index_{state}", INDEX)
    p = read_table(spark, f"{root}/plan_{plan_text}", PLAN_SCHEMA)
    none = F.lit(None).cast("string")
    return i.select(
        F.lit("index").alias("kind"), *SCOPE, F.col("network_file_name").alias("name"),
        "url", none.alias("plan_id"), none.alias("plan_name"),
    ).unionByName(
        p.select(
            F.lit("plan").alias("kind"), *SCOPE, F.col("network_file_name").alias("name"),
            none.alias("url"), "plan_id", "plan_name",
        )
    )


def filtered_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the NY-filtered index and the PPO-filtered plans as tables of their own."""
    return export_filtered(
        spark, inputs.structures(spark, tables_dir), new_run_dir(spark, "exports"),
        run_processed_at(spark),
    )


def backfill_scopes(
    spark: SparkSession,
    structures: DataFrame,
    scopes: DataFrame,
    root: str,
    processed_at: datetime,
    state: str = "NY",
    plan_text: str = "PPO",
) -> None:
    """Recomputes the index, plan and result tables of the given scopes and replaces only their partitions."""
    s = join_on(E.with_scope(structures), scopes.select(*SCOPE).distinct(), SCOPE, "left_semi")
    s = s.select(*STAGED_FIELDS)
    index = E.file_index(s, processed_at)
    plans = E.plan_table(E.plan_file_edges(s))
    result = E.files_for_state_and_plan(index, plans, state, plan_text)
    for table, kind, schema, cluster_by in (
        (index, "index", INDEX, "network_file_name"),
        (plans, "plan", PLAN_SCHEMA, "plan_name"),
        (result, "result", RESULT_SCHEMA, "file_name"),
    ):
        write_table(table, f"{root}/{kind}", cluster_by, "replace_scopes")
        # The write above leaves scopes alone that have no rows any more.
        now = table.select(*SCOPE).distinct()
        for scope in join_on(scopes.select(*SCOPE).distinct(), now, SCOPE, "left_anti").collect():
            empty_scope(s.sparkSession, f"{root}/{kind}", schema, scope["insurer"], scope["reporting_month"])


def table_counts(spark: SparkSession, root: str, scopes: DataFrame | None = None) -> DataFrame:
    """Rows per kind and scope of the index, plan and result tables under root."""
    parts = []
    for kind, schema in [("index", INDEX), ("plan", PLAN_SCHEMA), ("result", RESULT_SCHEMA)]:
        try:
            t = read_table(spark, f"{root}/{kind}", schema)
        except AnalysisException as err:  # a kind with no rows yet has no folder
            if not is_missing_path(err):
                raise
            continue
        parts.append(
            t.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit(kind))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if scopes is not None:
        out = join_on(out, scopes.select(*SCOPE).distinct(), SCOPE, "left_semi")
    return out.select("kind", *SCOPE, "rows")


def scope_backfill(spark: SparkSession, tables_dir: str, insurer: str = "ardenvale") -> DataFrame:
    """Rebuilds every scope of one insurer and counts its rows."""
    structures = inputs.structures(spark, tables_dir)
    scopes = (
        E.with_scope(structures).where(F.col("insurer") == F.lit(insurer)).select(*SCOPE).distinct()
    )
    root = new_run_dir(spark, "backfill")
    backfill_scopes(spark, structures, scopes, root, run_processed_at(spark))
    return table_counts(spark, root, scopes)


class _Files:
    """Listing and removal through the cluster's Hadoop file system, for any storage scheme."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.conf)

    def children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]

    def remove(self, path: str) -> None:
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)


def _partition_value(folder: str) -> str | None:
    value = unquote(folder.split("=", 1)[1])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def _retire_completed(spark: SparkSession, root: str) -> DataFrame:
    """Retires the complete scopes of a load that this same run wrote under root.

    A scope is complete when its index and plan tables hold exactly the rows
    its staged structures give. It is listed as retired, so that later loads leave it
    alone, and its staging folder is removed. Once no staged scope is left, the
    load is closed and its stream checkpoints go too. The tables stay readable,
    and later months can be loaded under the same root. Only folders of the run
    that called this are touched.
    """
    staging = f"{root}/staging"
    staged = S.read_columns(spark, staging)
    want_index = E.file_index(staged, datetime(1970, 1, 1)).groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("want_index")
    )
    want_plan = E.plan_file_edges(staged).groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("want_plan"))
    have = read_tables(spark, root)
    have_index = have["index"].groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("index_rows"))
    have_plan = have["plan"].groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("plan_rows"))
    s = E.with_scope(staged).select(*SCOPE).distinct()
    for t in (want_index, want_plan, have_index, have_plan):
        s = join_on(s, t, SCOPE, "left")
    status = s.select(
        *SCOPE,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ["want_index", "index_rows", "want_plan", "plan_rows"]],
    ).withColumn(
        "complete",
        (F.col("want_index") == F.col("index_rows")) & (F.col("want_plan") == F.col("plan_rows")),
    )
    rows = status.collect()
    complete = {(r["insurer"], r["reporting_month"]) for r in rows if r["complete"]}
    spark.createDataFrame(list(complete), RETIRED).write.mode("append").parquet(f"{root}/retired")
    files = _Files(spark)
    left = 0
    removed = set()
    runs = [f"{staging}/{run}" for run in files.children(staging)]
    insurers = [
        f"{area}/{i}" for run in runs for area in (run, f"{run}/_columns") for i in files.children(area) if "=" in i
    ]
    for ins_dir in insurers:
        for month_dir in files.children(ins_dir):
            key = (_partition_value(ins_dir.rsplit("/", 1)[1]), _partition_value(month_dir))
            if key in complete:
                files.remove(f"{ins_dir}/{month_dir}")
                removed.add(key)
            else:
                left += 1
    if left == 0:
        load = _open_load(spark, root)
        spark.createDataFrame([(load,)], CLOSED).write.mode("append").parquet(f"{root}/closed")
        files.remove(f"{root}/loads/{load}/checkpoints")
    return spark.createDataFrame(
        [
            (r["insurer"], r["reporting_month"], r["index_rows"], r["plan_rows"],
             bool(r["complete"]), (r["insurer"], r["reporting_month"]) in removed)
            for r in rows
        ],
        "insurer string, reporting_month string, index_rows long, plan_rows long, "
        "complete boolean, retired boolean",
    )


def retire_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the manifest documents, then closes every insurer-month whose tables are complete.

    Closing removes the scope's staging files and, with the last scope, the
    stream checkpoints. Returns one row per loaded scope.
    """
    root = new_run_dir(spark, "retire")
    run_etl(
        spark,
        inputs.manifest(spark, tables_dir),
        inputs.documents(spark, tables_dir),
        inputs.structures(spark, tables_dir),
        root,
        run_processed_at(spark),
    )
    return _retire_completed(spark, root)
