"""Grouped and global aggregates.

All of these plan as hash aggregates with a partial (map-side) step, so a hot
key is combined inside each task before the shuffle. Exact distinct counts
expand each row once per distinct column and shuffle on (key, value), which
spreads a hot key over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "row_count") -> DataFrame:
    """Rows per combination of keys; NULL is a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def conditional_count(df: DataFrame, keys: Sequence[str | Column],
                      conditions: Mapping[str, Column]) -> DataFrame:
    """Per group, rows meeting each condition; 0 (never NULL) when none do."""
    return df.groupBy(*_cols(keys)).agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()])


def distinct_count(df: DataFrame, keys: Sequence[str | Column],
                   columns: Mapping[str, str | Column]) -> DataFrame:
    """Per group, exact numbers of distinct non-NULL values of several columns."""
    return df.groupBy(*_cols(keys)).agg(
        *[F.count_distinct(F.col(c) if isinstance(c, str) else c).alias(name)
          for name, c in columns.items()])


def global_aggregate(df: DataFrame, measures: Sequence[Column]) -> DataFrame:
    """Aggregate without keys: exactly one row, also on empty input."""
    return df.agg(*measures)


def non_null_count(df: DataFrame, key: Column, column: str | Column, name: str = "non_null") -> DataFrame:
    """Non-NULL values of ``column`` per value of ``key`` (a column or an expression)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.groupBy(key).agg(F.count(c).alias(name))


def first_per_group(df: DataFrame, keys: Sequence[str], weight: str, tiebreak: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Per group, the row with the largest ``weight``; a NULL weight ranks above
    every number, and ties go to the smallest ``tiebreak`` (NULL last).

    Expressed as ``min`` over an ordering struct, so it is a partial
    aggregation rather than a per-group sort: a group holding a third of all
    rows is reduced inside each task before the shuffle.
    """
    keep = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order = F.struct(
        F.col(weight).isNotNull().alias("_w_present"),  # false (NULL weight) sorts first
        (-F.col(weight)).alias("_w_neg"),
        F.col(tiebreak).isNull().alias("_t_missing"),
        F.col(tiebreak).alias("_t"),
        *[F.col(c).alias(c) for c in keep],
    )
    best = df.groupBy(*keys).agg(F.min(order).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in keep])
