"""How the columns of a release differ from those of the release before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _values(release: DataFrame, later: int) -> DataFrame:
    """Rows ``(column_name, value, earlier, later)`` for every cell."""
    def text(name, kind):  # the same in every session time zone
        return F.unix_micros(F.col(f"`{name}`")).cast("string") if kind == "timestamp" else F.col(f"`{name}`").cast("string")

    cells = [F.struct(F.lit(name).alias("column_name"), text(name, kind).alias("value")) for name, kind in release.dtypes]
    return release.select(F.inline(F.array(*cells))).select("*", F.lit(1 - later).alias("earlier"), F.lit(later).alias("later"))


def release_drift_report(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row per column of two releases with the same columns: the share of
    NULLs in each, values that only one of them holds, and ``drift``, the share
    of rows that would have to change for equal distributions (0 to 1).

    All values count, NULL as one of them, and text is compared exactly. What
    has no meaning for an empty release is NULL. Values are counted by column
    and value at once, so a column with one common value is no hot group.
    """
    counts = (_values(earlier, 0).unionByName(_values(later, 1)).groupBy("column_name", "value")
              .agg(F.sum("earlier").alias("earlier"), F.sum("later").alias("later")))
    before, after = (release.select(F.count("*")).scalar() for release in (earlier, later))
    missing, held = F.col("value").isNull(), F.col("value").isNotNull()

    def null_pct(count, rows):
        return 100.0 * F.coalesce(F.sum(F.when(missing, F.col(count))), F.lit(0)) / F.nullif(F.max("rows." + rows), F.lit(0))

    apart = F.abs(F.col("earlier") / F.nullif(F.col("rows.before"), F.lit(0))
                  - F.col("later") / F.nullif(F.col("rows.after"), F.lit(0)))
    return (counts.withColumn("rows", F.struct(before.alias("before"), after.alias("after"))).groupBy("column_name")
            .agg(null_pct("earlier", "before").alias("earlier_null_pct"), null_pct("later", "after").alias("later_null_pct"),
                 F.count_if(held & (F.col("earlier") == 0)).alias("new_values"),
                 F.count_if(held & (F.col("later") == 0)).alias("gone_values"),
                 (F.sum(apart) / 2).alias("drift")))
