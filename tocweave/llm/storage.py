"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tocweave.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes a DataFrame to a new folder under spark.checkpoint.dir and reads it back.

    This cuts the lineage, so a lost executor costs a read and not a
    recomputation, and it gives Spark the table's size, by which it decides
    whether a join can broadcast it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
