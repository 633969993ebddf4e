"""The staging area: structures landed as small JSON files per insurer and reporting month.

Layout: `<root>/run-<id>/scope_insurer=<i>/scope_month=<MM-YYYY>/part-*`.
The two folder columns are copies of insurer and reporting_month, so every JSON
record still holds all seven structure columns. A run writes to a folder that
readers skip and renames it once everything is in it, with a small table of the
run's documents (`_documents`) and a Parquet copy of its rows (`_columns`, in the
same scope folders). A run that dies halfway leaves nothing visible, and a rerun
stages its documents whole. The JSON files are for whoever reads documents; jobs of
this library that read a staging area they wrote take the Parquet copy, so that
nothing is parsed again and only the fields in use are read.

Staged files are read with the declared schema, never inferred. A line may be
one JSON record (JSON Lines) or a JSON array of records (the one-line array
form); an array yields one row per element and `[]` yields none. Records that
do not parse keep their text in `_corrupt_record` instead of becoming all-NULL
rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tocweave.functions import names
from tocweave.schema import STAGED_FIELDS, STAGED_STRUCTURE
from tocweave.sources.smallfiles import write_small_files
from tocweave.sources.tables import is_missing_path

CORRUPT = "_corrupt_record"
# So many neighbouring files of a document are written by one task.
BLOCK_FILES = 16
# Microsecond timestamps in UTC, so staged_at round-trips exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC"}
STAGED_WITH_CORRUPT = StructType(
    STAGED_STRUCTURE.fields + [StructField(CORRUPT, StringType(), True)]
)


def read_staged(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Staged structures as rows of the declared schema, plus `_corrupt_record`.

    With streaming=True this is an unbounded table over the folder: files
    added later are picked up by the next micro-batch.
    """
    opts = {
        "columnNameOfCorruptRecord": CORRUPT,
        "mode": "PERMISSIVE",
        "timestampFormat": TIMESTAMP_FORMAT,
    }
    if streaming:
        r = spark.readStream.schema(STAGED_WITH_CORRUPT).options(**opts)
        df = r.option("recursiveFileLookup", "true").json(path)
    else:
        df = (
            spark.read.schema(STAGED_WITH_CORRUPT)
            .options(**opts)
            .option("recursiveFileLookup", "true")
            .json(path)
        )
    return df.select(*STAGED_FIELDS, CORRUPT)


def read_columns(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """The rows that `stage` landed, from the Parquet copy of every finished run."""
    reader = (spark.readStream if streaming else spark.read).schema(STAGED_STRUCTURE)
    return reader.option("recursiveFileLookup", "true").parquet(f"{path}/run-*/_columns")


def valid_structures(staged: DataFrame) -> DataFrame:
    """Staged rows without the records that do not parse; `corrupt_records` shows those."""
    # Spark refuses a scan that needs only the text of corrupt records, as count() would;
    # the second condition always holds and makes it read toc_url too.
    reads_url = F.char_length(F.coalesce("toc_url", F.lit(""))) >= 0
    return staged.where(F.col(CORRUPT).isNull() & reads_url).drop(CORRUPT)


def corrupt_records(spark: SparkSession, path: str) -> DataFrame:
    """Every staged record that does not parse: its file, its text, and what could be read of its document."""
    return staged_files(spark, path).where(F.col(CORRUPT).isNotNull()).select(
        "staged_file", "insurer", "toc_url", CORRUPT
    )


def staged_documents(spark: SparkSession, path: str) -> DataFrame:
    """(insurer, toc_url) of every staged document, from the runs' own lists; empty before the first run."""
    schema = "insurer string, toc_url string"
    try:
        return spark.read.schema(schema).parquet(f"{path}/run-*/_documents").distinct()
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def publish(spark: SparkSession, hidden: str, shown: str) -> None:
    """Makes a finished folder visible to readers in one step."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(hidden).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.rename(path(hidden), path(shown)):
        raise OSError(f"could not rename {hidden} to {shown}")


def stage(
    spark: SparkSession,
    structures: DataFrame,
    path: str,
    records_per_file: int = 10,
) -> DataFrame:
    """Lands structures as JSON files of at most `records_per_file` records, per insurer-month.

    Documents that already have staged records under the same insurer are
    skipped, so running it again over the same input adds nothing. Returns
    the rows that were newly staged. Small files suit a trickle of documents;
    bulk loads should pass a much larger records_per_file.
    """
    new = structures.join(staged_documents(spark, path), ["insurer", "toc_url"], "left_anti")
    out = new.select(*STAGED_FIELDS).withColumn("scope_insurer", F.col("insurer")).withColumn(
        "scope_month", names.reporting_month(names.index_file_name("toc_url"))
    )
    scope = ["scope_insurer", "scope_month"]
    run = uuid.uuid4().hex
    hidden, shown = f"{path.rstrip('/')}/_run-{run}", f"{path.rstrip('/')}/run-{run}"
    out.hint("rebalance", *scope).write.partitionBy(*scope).parquet(f"{hidden}/_columns")
    types = StructType(STAGED_STRUCTURE.fields + [StructField(c, StringType(), True) for c in scope])
    landed = spark.read.schema(types).parquet(f"{hidden}/_columns")
    # Creating the many small files is the slow part, so it goes to all tasks however little data there is,
    # in blocks of a document's structures: a document with a large share of the rows has many.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    block = F.floor(F.col("structure_no") / (BLOCK_FILES * records_per_file))
    record = F.to_json(F.struct(*STAGED_FIELDS), JSON_OPTIONS)
    records = landed.repartition(tasks, "toc_url", block).select(*scope, record.alias("value"))
    write_small_files(records, hidden, scope, records_per_file)
    landed.select("insurer", "toc_url").distinct().write.parquet(f"{hidden}/_documents")
    publish(spark, hidden, shown)
    return spark.read.schema(types).parquet(f"{shown}/_columns").select(*STAGED_FIELDS)


def staged_files(spark: SparkSession, path: str) -> DataFrame:
    """Staged records read back with the file that holds each one."""
    return read_staged(spark, path).withColumn("staged_file", F.col("_metadata.file_path"))
