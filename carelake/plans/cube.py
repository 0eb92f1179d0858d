"""Distinct providers, ZIPs and specialty codes at every level of a dashboard."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import BROADCAST_MAX_ROWS, lookup_join

DIMENSIONS = ("state", "provider_type", "grouping")


def _level(names: tuple[str, ...]) -> Column:
    """The distinct combinations in ``found`` when only the named dimensions count."""
    return F.array_distinct(F.transform("found", lambda row: F.struct(
        F.lit(",".join(names)).alias("dimensions"),
        *[(row[name] if name in names else F.lit(None).cast("string")).alias(name) for name in DIMENSIONS])))


def provider_cube(providers: DataFrame, taxonomy_codes: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per combination of values for each subset of state, provider type
    and specialty grouping. ``dimensions`` names the subset (empty for the grand
    total); the other columns are NULL. ``taxonomy_codes`` is the raw code list.

    Distinct counts don't add up, so for each provider, ZIP and code the combinations
    that it is found in are gathered first. Most have the same few sets of them, so
    it is these sets, with how many share each, that are taken through the levels
    and added up. A code listed
    under several groupings counts in each; an unknown one has the grouping NULL.
    Without providers the grand total is still there, with zeros.
    """
    groupings = (taxonomy_codes.select(F.col("code").alias("taxonomy_code"), "grouping")
                 .where("taxonomy_code IS NOT NULL").distinct())
    counted = F.explode(F.array(*[F.struct(F.lit(name).alias("kind"), F.col(name).alias("value"))
                                  for name in ("provider_id", "zip_code", "taxonomy_code")])).alias("counted")
    values = (lookup_join(providers.select("provider_id", "state", "provider_type", "zip_code", "taxonomy_code"),
                          groupings, "taxonomy_code", max_rows)
              .select(*DIMENSIONS, counted).select(*DIMENSIONS, "counted.*").where("value IS NOT NULL"))
    sets = (values.groupBy("kind", "value").agg(F.sort_array(F.collect_set(F.struct(*DIMENSIONS))).alias("found"))
            .groupBy("kind", "found").agg(F.count("*").alias("n")))
    levels = [names for size in range(len(DIMENSIONS) + 1) for names in combinations(DIMENSIONS, size)]
    reduced = (sets.select("kind", "n", F.explode(F.flatten(F.array(*map(_level, levels)))).alias("at"))
               .select("at.*", "kind", "n"))
    no_rows = providers.sparkSession.range(1).select(
        F.lit("").alias("dimensions"), *[F.lit(None).cast("string").alias(name) for name in (*DIMENSIONS, "kind")],
        F.lit(0).cast("bigint").alias("n"))
    count = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    return (reduced.unionByName(no_rows).groupBy("dimensions", *DIMENSIONS)
            .agg(count("provider_id").alias("providers"), count("zip_code").alias("zip_codes"),
                 count("taxonomy_code").alias("specialties")))
