"""Which columns of some tables refer to each other, found from their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows ``(column, number, value)``: every value of every bigint and text
    column. Text of the digits 0 to 9 alone is told as the number it makes."""
    parts = []
    for table, df in tables.items():
        cells = []
        for name, kind in df.dtypes:
            column = F.struct(F.lit(table).alias("table"), F.lit(name).alias("name")).alias("column")
            text = F.col(f"`{name}`").cast("string")
            if kind == "bigint":
                cells.append(F.struct(column, F.lit(True).alias("number"), text.alias("value")))
            elif kind == "string":
                digits = text.rlike(r"\A[0-9]+\z")
                value = F.when(digits, F.regexp_replace(text, r"\A0+(?=[0-9])", "")).otherwise(text)
                cells.append(F.struct(column, digits.alias("number"), value.alias("value")))
        if cells:
            parts.append(df.select(F.inline(F.array(*cells))).where("value IS NOT NULL"))
    return reduce(DataFrame.unionAll, parts)


def discover_table_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Ordered pairs of columns that share a value: how many of the child's
    distinct values the parent holds, whether it holds all, and how many of the
    parent's values stand in more than one row (0 marks a possible key).

    Each value is grouped with the set of columns that hold it, and equal sets
    are counted before they are taken apart into pairs. So no two columns are
    joined, and a value costs one row for each column that holds it.
    """
    held = (_column_values(tables).groupBy("number", "value", "column").agg((F.count("*") > 1).alias("repeated"))
            .groupBy("number", "value").agg(F.sort_array(F.collect_list(F.struct("column", "repeated"))).alias("columns"))
            .groupBy("columns").agg(F.count("*").alias("values")))
    pairs = (held.select("columns", "values", F.explode("columns.column").alias("child"))
             .select("child", "values", F.inline("columns"))
             .groupBy("child", F.col("column").alias("parent"))
             .agg(F.sum("values").alias("found_values"),
                  F.sum(F.when(F.col("repeated"), F.col("values")).otherwise(0)).alias("repeated_values")))
    # A column's pair with itself tells of all its values.
    itself = F.col("child") == F.col("parent")
    of_child = F.max(F.when(itself, F.col("found_values"))).over(Window.partitionBy("child"))
    of_parent = F.max(F.when(itself, F.col("repeated_values"))).over(Window.partitionBy("parent"))
    return (pairs.withColumn("child_values", of_child).withColumn("parent_repeated_values", of_parent).where(~itself)
            .select(F.col("child.table").alias("child_table"), F.col("child.name").alias("child_column"),
                    F.col("parent.table").alias("parent_table"), F.col("parent.name").alias("parent_column"),
                    "child_values", "found_values", (F.col("found_values") == F.col("child_values")).alias("contained"),
                    "parent_repeated_values"))
