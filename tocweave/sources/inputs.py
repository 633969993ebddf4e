"""Readers for the workload's input tables, each a Parquet table in one folder.

- `toc_structures`: structures landed in the staging area, with insurer,
  source document, position and staging time.
- `toc_documents`: the fetch log of TOC documents, with response bodies.
- `toc_manifest`: the (insurer, toc_url) list of documents to load.
- `toc_refetches`: the fetch log of documents that insurers publish again under the same URL.

Each reader projects the declared columns, so the scan reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocweave.schema import FETCH_LOG, MANIFEST, REFETCH_LOG, STAGED_STRUCTURE


def _typed(df: DataFrame, schema) -> DataFrame:
    """The declared columns in order, cast only where the stored type differs.

    Leaving matching columns uncast keeps nested schema pruning able to read
    single struct fields out of the Parquet files.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            F.col(f.name) if stored.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def structures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(tables_dir, "toc_structures")), STAGED_STRUCTURE)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(tables_dir, "toc_documents")), FETCH_LOG)


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(tables_dir, "toc_manifest")), MANIFEST)


def refetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(tables_dir, "toc_refetches")), REFETCH_LOG)
