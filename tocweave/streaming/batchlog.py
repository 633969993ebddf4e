"""Idempotent storage for `foreachBatch` sinks.

A micro-batch can be replayed after a failure (foreachBatch is at-least-once),
so every sink here keys what it writes by something the replay reproduces:

- `BatchLog` writes each micro-batch's output to its own `batch_id=<n>`
  folder and overwrites it on replay; readers aggregate over all batches.
- `KeyedTable` logs each micro-batch's rows in the same way and merges them by
  key on read. Every few batches the merged table is saved as a new version, so
  reads stay short. Nothing that was committed is ever overwritten by other data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tocweave.sources.tables import is_missing_path


class BatchLog:
    """Per-micro-batch outputs under `<path>/batch_id=<n>`, overwritten on replay."""

    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        full = StructType(self.schema.fields + [StructField("batch_id", LongType(), True)])
        try:
            df = spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return spark.createDataFrame([], full)
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(before))
        return df


VERSION = StructType([StructField("version", LongType(), True)])


class KeyedTable:
    """One row per key, merged from the rows of all micro-batches.

    `merge` turns rows of several batches into one row per key. It must be
    idempotent and order-free, so replays and reordering change nothing.
    """

    def __init__(
        self, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], batches_per_version: int = 50
    ):
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.batches_per_version = batches_per_version
        self.deltas = BatchLog(f"{self.path}/batches", schema)
        self.versions = BatchLog(f"{self.path}/versions", schema)
        self.finished = BatchLog(f"{self.path}/finished", VERSION)

    def _merged(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        version = self.finished.read(spark, before).agg(F.max("version")).first()[0]
        deltas = self.deltas.read(spark)
        if version is None:
            rows = deltas.drop("batch_id")
        else:
            stored = self.versions.read(spark).where(F.col("batch_id") == version)
            rows = stored.unionByName(deltas.where(F.col("batch_id") > version)).drop("batch_id")
        return self.merge(rows).select(*[f.name for f in self.schema.fields])

    def read(self, spark: SparkSession) -> DataFrame:
        return self._merged(spark)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Adds a micro-batch; a replay replaces what its first attempt left."""
        self.deltas.write(batch, batch_id)
        if (batch_id + 1) % self.batches_per_version == 0:
            spark = batch.sparkSession
            self.versions.write(self._merged(spark, before=batch_id), batch_id)
            # Only a version that is complete gets its mark.
            self.finished.write(spark.createDataFrame([(batch_id,)], VERSION), batch_id)
