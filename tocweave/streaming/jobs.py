"""Structured Streaming jobs over the staging area and the fetch log.

Every job takes a streaming DataFrame, where it writes, and its own checkpoint
folder, starts one query per output table and returns the handles without
blocking, so several sinks of one source all run. Callers wait with
`awaitTermination()` or `processAllAvailable()`.

State is never expired: a url may reappear months later and must still be
recognized, so deduplication and the stream-stream join keep all keys (use
the RocksDB state store provider for large runs). Sinks are either Spark's
exactly-once file sink or idempotent `foreachBatch` writers (see batchlog).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tocweave.functions import names
from tocweave.operators import edges as E
from tocweave.operators import history as H
from tocweave.operators.edges import finish_index, indexed_files, with_scope
from tocweave.schema import PLAN_COLUMNS, SCOPE, STAGED_STRUCTURE
from tocweave.streaming.batchlog import BatchLog, KeyedTable

PROCESSING_TIME = "5 seconds"
# Up to so many tasks write the rows that a micro-batch brings to an insurer-month, each a file of its own.
TASKS_PER_SCOPE = 16


def structure_stream(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Staged structures under a folder as an unbounded table ('parquet' or staged 'json')."""
    if fmt == "json":
        from tocweave.sources.staging import read_staged, valid_structures

        return valid_structures(read_staged(spark, path, streaming=True))
    return spark.readStream.schema(STAGED_STRUCTURE).parquet(path)


def _trigger(writer, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=PROCESSING_TIME)


def _file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> StreamingQuery:
    """Appends rows to a partitioned table; `finish` makes the table's rows once df is dealt out to tasks."""
    share = F.pmod(F.xxhash64(*df.columns), F.lit(TASKS_PER_SCOPE))
    w = (
        finish(df.repartition(*SCOPE, share))
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*SCOPE)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(w, available_now).start()


def distinct_index_rows(stream: DataFrame) -> DataFrame:
    """(scope, index_file_name, url), each scope and url once across all micro-batches.

    index_file_name is that of the document that first brought the url.
    """
    return indexed_files(stream).dropDuplicates([*SCOPE, "url"])


def distinct_files(
    stream: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Emits each (insurer, reporting_month, url) once, with its file name."""
    rows = distinct_index_rows(stream).select(
        *SCOPE, "url", names.network_file_name("url").alias("network_file_name")
    )
    return _file_sink(rows, out, checkpoint, available_now)


def _paired(listings: DataFrame) -> DataFrame:
    """Plan table rows from plans with their files."""
    return listings.select("*", F.inline("files")).select(*PLAN_COLUMNS)


def incremental_load(
    stream: DataFrame,
    root: str,
    checkpoints: str,
    processed_at: datetime,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Appends the index and plan tables under root, one query and checkpoint per table.

    Plans are dealt out with their lists of files and paired with them afterwards, so no pair is moved.
    """
    index = finish_index(distinct_index_rows(stream), processed_at)
    plans = E.plan_listings(stream, network_file_name=names.network_file_name).select(
        *[c for c in PLAN_COLUMNS if c != "network_file_name"], "files"
    )
    return [
        _file_sink(index, f"{root}/index", f"{checkpoints}/index", available_now),
        _file_sink(plans, f"{root}/plan", f"{checkpoints}/plan", available_now, _paired),
    ]


def file_plan_join(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    state: str = "NY",
    plan_text: str = "PPO",
    available_now: bool = True,
) -> StreamingQuery:
    """The state-and-plan result, maintained by a stream-stream inner join.

    Both sides keep all their rows in state, so a file indexed in a later
    micro-batch still pairs with plan rows of earlier ones, and the reverse.
    """
    # Filtered first, so that only the state's urls are kept in the deduplication state.
    named = indexed_files(stream).withColumn("network_file_name", names.network_file_name("url"))
    idx = E.filter_state(E.add_state_tokens(named), state).dropDuplicates([*SCOPE, "url"]).select(
        F.col("insurer").alias("i_insurer"),
        F.col("reporting_month").alias("i_month"),
        F.col("network_file_name").alias("file_name"),
        F.col("url").alias("file_url"),
    )
    plans = E.filter_plan_name(E.plan_table(E.plan_file_edges(stream)), plan_text)
    cond = (
        (idx["i_insurer"] == plans["insurer"])
        & idx["i_month"].eqNullSafe(plans["reporting_month"])
        & (idx["file_name"] == plans["network_file_name"])
    )
    result = idx.join(plans, cond, "inner").select(
        F.col("i_insurer").alias("insurer"),
        F.col("i_month").alias("reporting_month"),
        "file_name",
        "file_url",
        "plan_name",
        "plan_id",
    )
    return _file_sink(result, out, checkpoint, available_now)


def _foreach(
    df: DataFrame, fn, checkpoint: str, available_now: bool
) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


FIRST_DELIVERY = StructType(
    [
        StructField("insurer", StringType(), True),
        StructField("toc_url", StringType(), True),
        StructField("structure_no", LongType(), True),
        StructField("first_staged_at", TimestampType(), True),
    ]
)


STRUCTURE_KEY = ["insurer", "toc_url", "structure_no"]


def structure_dedup_table(path: str) -> KeyedTable:
    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*STRUCTURE_KEY).agg(F.min("first_staged_at").alias("first_staged_at"))

    return KeyedTable(path, FIRST_DELIVERY, earliest)


def structure_dedup(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps one row per (insurer, toc_url, structure_no) with its earliest staged_at.

    The stored table is the state: the micro-batches are merged by key with
    min(), so a re-delivery adds no row, an earlier delivery arriving
    late lowers first_staged_at, and a replayed batch changes nothing.
    """
    table = structure_dedup_table(path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(table.merge(batch.withColumnRenamed("staged_at", "first_staged_at")), batch_id)

    return _foreach(stream.select(*STRUCTURE_KEY, "staged_at"), sink, checkpoint, available_now)


NEW_FILE = StructType(
    [
        StructField("insurer", StringType(), True),
        StructField("url", StringType(), True),
        StructField("first_seen_at", TimestampType(), True),
        StructField("reporting_month", StringType(), True),
    ]
)


def new_file_table(path: str) -> KeyedTable:
    def first(rows: DataFrame) -> DataFrame:
        return rows.groupBy("insurer", "url").agg(
            F.min(F.struct(F.col("first_seen_at"), F.col("reporting_month"))).alias("f")
        ).select("insurer", "url", "f.first_seen_at", "f.reporting_month")

    return KeyedTable(path, NEW_FILE, first)


def new_file_alerts(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """One row per (insurer, url) across all months: when its edges were first staged."""
    table = new_file_table(path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Every file element of a structure with plans is an edge url; the
        # plan multiplicity does not change the earliest staging time.
        files = E.has_plans_and_files(with_scope(batch)).select(
            "insurer",
            "reporting_month",
            F.col("staged_at").alias("first_seen_at"),
            F.explode(F.col("in_network_files.location")).alias("url"),
        )
        table.write(table.merge(files.where(F.col("url").isNotNull())), batch_id)

    return _foreach(stream, sink, checkpoint, available_now)


def file_registry_table(path: str) -> KeyedTable:
    def united(rows: DataFrame) -> DataFrame:
        return rows.groupBy("insurer", "url").agg(
            F.first("network_file_name").alias("network_file_name"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("months")))).alias("months"),
        )

    return KeyedTable(path, H.FILE_REGISTRY, united)


def file_registry(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merges each micro-batch's index rows into the per-insurer file registry."""
    table = file_registry_table(path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        files = indexed_files(batch).withColumn(
            "network_file_name", names.network_file_name("url")
        )
        table.write(H.file_registry_rows(files), batch_id)

    return _foreach(stream, sink, checkpoint, available_now)


SCOPE_DELTA = StructType(
    [
        StructField("insurer", StringType(), True),
        StructField("reporting_month", StringType(), True),
        StructField("kind", StringType(), True),
        StructField("key", StringType(), True),
        StructField("n", LongType(), True),
    ]
)


def _pairs():
    return F.when(
        (F.size("reporting_plans") > 0) & (F.size("in_network_files") > 0),
        F.size("reporting_plans").cast("long") * F.size("in_network_files"),
    ).otherwise(F.lit(0).cast("long"))


def scope_progress(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running totals per scope: each batch logs its counts and its distinct file and plan keys."""
    log = BatchLog(path, SCOPE_DELTA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = with_scope(batch)
        counts = s.groupBy(*SCOPE).agg(
            F.count(F.lit(1)).alias("structures"), F.sum(_pairs()).alias("edges")
        )
        totals = counts.select(
            *SCOPE,
            F.explode(
                F.array(
                    F.struct(F.lit("structures").alias("kind"), F.col("structures").alias("n")),
                    F.struct(F.lit("edges").alias("kind"), F.col("edges").alias("n")),
                )
            ).alias("c"),
        ).select(*SCOPE, "c.kind", F.lit(None).cast("string").alias("key"), "c.n")
        files = (
            indexed_files(batch)
            .select(*SCOPE, F.lit("file").alias("kind"), F.col("url").alias("key"))
            .distinct()
            .withColumn("n", F.lit(None).cast("long"))
        )
        plans = (
            E.has_plans_and_files(s)
            .select(*SCOPE, F.explode(F.col("reporting_plans.plan_id")).alias("key"))
            .where(F.col("key").isNotNull())
            .select(*SCOPE, F.lit("plan").alias("kind"), "key")
            .distinct()
            .withColumn("n", F.lit(None).cast("long"))
        )
        log.write(totals.unionByName(files).unionByName(plans), batch_id)

    return _foreach(stream, sink, checkpoint, available_now)


def scope_progress_view(spark: SparkSession, path: str) -> DataFrame:
    d = BatchLog(path, SCOPE_DELTA).read(spark)
    sums = d.groupBy(*SCOPE).agg(
        F.sum(F.when(F.col("kind") == "structures", F.col("n"))).alias("structures"),
        F.sum(F.when(F.col("kind") == "edges", F.col("n"))).alias("edges"),
    )
    files = (
        d.where(F.col("kind") == "file")
        .select(*SCOPE, "key")
        .distinct()
        .groupBy(*SCOPE)
        .agg(F.count(F.lit(1)).alias("files"))
    )
    plans = (
        d.where(F.col("kind") == "plan")
        .groupBy(*SCOPE)
        .agg(F.countDistinct("key").alias("plans"))
    )
    from tocweave.operators.scopes import join_scope

    out = join_scope(join_scope(sums, files, how="left"), plans, how="left")
    return out.select(
        *SCOPE,
        F.coalesce("structures", F.lit(0)).cast("long").alias("structures"),
        F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("plans", F.lit(0)).cast("long").alias("plans"),
    )


DAY_DELTA = StructType(
    [
        StructField("insurer", StringType(), True),
        StructField("day", DateType(), True),
        StructField("structures", LongType(), True),
        StructField("edges", LongType(), True),
        StructField("toc_urls", StringType(), True),
    ]
)


def daily_staging_counts(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per insurer and UTC day of staging: each batch logs counts and its distinct documents.

    Late rows for a day already reported simply add to that day.
    """
    log = BatchLog(path, DAY_DELTA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_micros("staged_at") / 86_400_000_000).cast("int"))
        b = batch.withColumn("day", day)
        counts = b.groupBy("insurer", "day").agg(
            F.count(F.lit(1)).alias("structures"), F.sum(_pairs()).alias("edges")
        ).withColumn("toc_urls", F.lit(None).cast("string"))
        docs = b.select("insurer", "day", F.col("toc_url").alias("toc_urls")).distinct().select(
            "insurer", "day", F.lit(None).cast("long").alias("structures"),
            F.lit(None).cast("long").alias("edges"), "toc_urls",
        )
        log.write(counts.unionByName(docs), batch_id)

    return _foreach(stream, sink, checkpoint, available_now)


def daily_staging_counts_view(spark: SparkSession, path: str) -> DataFrame:
    d = BatchLog(path, DAY_DELTA).read(spark)
    return d.groupBy("insurer", "day").agg(
        F.coalesce(F.sum("structures"), F.lit(0)).cast("long").alias("structures"),
        F.coalesce(F.sum("edges"), F.lit(0)).cast("long").alias("edges"),
        F.countDistinct("toc_urls").alias("documents"),
    )


INGESTED_URL = StructType(
    [
        StructField("toc_url", StringType(), True),
        StructField("fetch_id", LongType(), True),
    ]
)
UNREADABLE = StructType(
    [
        StructField("toc_url", StringType(), True),
        StructField("fetch_id", LongType(), True),
        StructField("error", StringType(), True),
    ]
)


def ingest_documents(
    documents: DataFrame,
    root: str,
    checkpoint: str,
    records_per_file: int | None = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingests each document once, from its first complete successful fetch, as fetches arrive.

    Per micro-batch: drop URLs ingested by earlier batches, read every other
    successful body once, keep the structures of each URL's earliest complete one,
    stage them as JSON files, and log unreadable bodies by URL. With
    records_per_file None no JSON is staged. Every output is keyed by batch id,
    so a replayed batch rewrites exactly what it wrote before.
    """
    from tocweave.sources import documents as D
    from tocweave.sources.staging import TIMESTAMP_FORMAT

    done = BatchLog(f"{root}/ingested", INGESTED_URL)
    read = BatchLog(f"{root}/parsed", D.PARSED)
    rows = BatchLog(f"{root}/structures", D.INGESTED)
    bad = BatchLog(f"{root}/unreadable", UNREADABLE)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = done.read(spark, before=batch_id).select("toc_url")
        read.write(D.parsed_bodies(D.successful_fetches(batch).join(earlier, "toc_url", "left_anti")), batch_id)
        parsed = read.read(spark).where(F.col("batch_id") == batch_id)
        bad.write(parsed.where(~F.col("complete")), batch_id)
        fetches = batch.select("fetch_id", "fetched_at")
        first = parsed.where("complete").join(fetches, "fetch_id").groupBy("toc_url").agg(
            F.min_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
        )
        rows.write(
            parsed.where(F.col("structure_no") > 0).join(first, ["toc_url", "fetch_id"], "left_semi"), batch_id
        )
        if records_per_file is not None:
            (
                spark.read.parquet(f"{rows.path}/batch_id={batch_id}")
                .write.mode("overwrite")
                .option("maxRecordsPerFile", records_per_file)
                .option("ignoreNullFields", "false")
                .option("timestampFormat", TIMESTAMP_FORMAT)
                .json(f"{root}/staging/batch_id={batch_id}")
            )
        done.write(first, batch_id)

    return _foreach(documents, sink, checkpoint, available_now)


def ingested_structures(spark: SparkSession, root: str) -> DataFrame:
    from tocweave.sources import documents as D

    return BatchLog(f"{root}/structures", D.INGESTED).read(spark).drop("batch_id")
