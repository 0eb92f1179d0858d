"""Data tests. Each returns its violations; a test passes when none come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import bounded_broadcast


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, once per occurrence."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by two or more rows, with its number of rows."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_range(df: DataFrame, column: str, lo: float = 0, hi: float = 100,
                key: str | None = None) -> DataFrame:
    """Rows whose value lies outside ``[lo, hi]``; NULL passes."""
    out = df.filter(~F.col(column).between(lo, hi))
    return out.select(key, column) if key else out


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child keys (once per child row) that are non-NULL and absent from the parent."""
    parent_keys = parent.select(F.col(key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return (child.select(column).filter(F.col(column).isNotNull())
            .join(bounded_broadcast(parent_keys), column, "left_anti"))


def check_no_empty_state(by_state: DataFrame) -> DataFrame:
    """States of the by-state mart whose provider total is zero or missing."""
    total = F.col("total_providers")
    return by_state.filter(total.isNull() | (total == 0)).select("state", "total_providers")
