"""Parquet tables partitioned by insurer and reporting month.

Layout: `<root>/<kind>/insurer=<i>/reporting_month=<MM-YYYY>/part-*.parquet`.
Scope filters on read become partition filters, so reading one insurer-month
lists and opens only that scope's files.

Rows are clustered before writing: `rebalance` on (scope, cluster column)
groups equal names into the same files while letting adaptive execution split
a hot name (one plan can hold a large share of rows) and merge small
partitions, and a sort within each task keeps Parquet min/max statistics
tight on the cluster column, so point lookups by name skip row groups.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tocweave.schema import INDEX, SCOPE


def clustered(df: DataFrame, cluster_by: str | None) -> DataFrame:
    """Co-locates rows of a scope and cluster value, sorted within each task."""
    keys = [*SCOPE, cluster_by] if cluster_by else list(SCOPE)
    return df.hint("rebalance", *keys).sortWithinPartitions(*keys)


def write_table(
    df: DataFrame,
    path: str,
    cluster_by: str | None = None,
    mode: str = "append",
) -> None:
    """Writes a table partitioned by insurer and reporting_month.

    mode 'append' adds files; 'replace_scopes' overwrites only the partitions
    of the scopes present in df (dynamic partition overwrite) and leaves the
    others untouched.
    """
    w = clustered(df, cluster_by).write.partitionBy(*SCOPE)
    if mode == "replace_scopes":
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode(mode)
    w.parquet(path)


def empty_scope(
    spark: SparkSession, path: str, schema: StructType, insurer: str | None, reporting_month: str | None
) -> None:
    """Replaces one scope's rows with none."""
    folders = [
        f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else quote(value, safe=' -_.')}"
        for column, value in zip(SCOPE, (insurer, reporting_month), strict=True)
    ]
    fields = StructType([f for f in schema.fields if f.name not in SCOPE])
    spark.createDataFrame([], fields).write.mode("overwrite").parquet("/".join([path, *folders]))


def _with_scope_types(schema: StructType) -> StructType:
    fields = [f for f in schema.fields if f.name not in SCOPE]
    return StructType(
        fields + [StructField(c, StringType(), True) for c in SCOPE]
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a partitioned table with its declared schema, columns in schema order.

    Partition values are read as text, never type-inferred, so '06-2024'
    and an insurer such as '007' stay strings.
    """
    df = spark.read.schema(_with_scope_types(schema)).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def is_missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_scope(
    spark: SparkSession,
    path: str,
    schema: StructType,
    insurer: str | None,
    reporting_month: str | None,
) -> DataFrame:
    """One month of a table for one insurer, or for all when insurer is None.

    An empty typed frame when the table does not exist.
    """
    try:
        # Resolving the relation lists the folder, which raises on a missing path.
        df = read_table(spark, path, schema)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)
    month = (
        F.col("reporting_month").isNull()
        if reporting_month is None
        else F.col("reporting_month") == F.lit(reporting_month)
    )
    return df.where(month if insurer is None else (F.col("insurer") == F.lit(insurer)) & month)


def read_index(
    spark: SparkSession, root: str, insurer: str | None, reporting_month: str | None
) -> DataFrame:
    """The saved file index of one month, of one insurer or (None) all; empty when none was written."""
    return read_scope(spark, f"{root}/index", INDEX, insurer, reporting_month)
