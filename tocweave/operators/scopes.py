"""Helpers for joining and ranking within an (insurer, reporting_month) scope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocweave.schema import SCOPE


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    null_safe: tuple[str, ...] = ("reporting_month",),
) -> DataFrame:
    """Joins on equal key columns, NULL-safe for the named keys, keeping the left's key columns.

    A NULL reporting_month is a scope of its own, so scope joins match NULL to NULL.
    """
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond: Column | None = None
    for k in keys:
        c = (
            left[k].eqNullSafe(r[f"__r_{k}"])
            if k in null_safe
            else left[k] == r[f"__r_{k}"]
        )
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def join_scope(
    left: DataFrame, right: DataFrame, extra: list[str] | None = None, how: str = "inner"
) -> DataFrame:
    return join_on(left, right, [*SCOPE, *(extra or [])], how)


def top_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group in the given order, numbered from 1.

    A row_number filter lets Spark insert a partial per-group limit before the
    shuffle, so each group ships at most k rows per input partition instead of
    all its rows to one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def list_size(c: str) -> Column:
    """Element count of a list column, NULL elements included; 0 for a NULL list."""
    return nonneg_size(c).cast("int").alias(c)


def nonneg_size(c: str) -> Column:
    """size() that gives 0 for a NULL list in both ANSI and legacy mode."""
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(F.col(c)))


def ascii_lower(c: Column) -> Column:
    """Lower-cases ASCII letters only, leaving other characters as they are."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
