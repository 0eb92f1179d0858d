"""Projections and filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_ref(name: str) -> Column:
    """Reference a column by its exact name, even one with spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Keep the named columns in mapping order under their new names."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select([column_ref(src).alias(dst) for src, dst in items])


def all_present(columns: Iterable[str]) -> Column:
    """True when every named column is non-NULL (an empty string is present)."""
    return reduce(lambda a, b: a & b, [column_ref(c).isNotNull() for c in columns])


def drop_incomplete(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Keep rows whose required columns are all non-NULL.

    Unlike ``dropna`` this does not treat NaN as missing, and blanks pass.
    """
    return df.filter(all_present(list(required)))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows whose predicate is true; false and unknown (NULL) drop the row."""
    return df.filter(predicate)
