"""Ranked and filtered reports over the marts and the raw county list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import percentage
from carelake.operators.joins import bounded_broadcasts, lookup_join
from carelake.operators.ordering import top_k
from carelake.plans.marts import as_rollup


def top_states(by_state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the most providers; equal totals by state text."""
    return top_k(by_state.select("state", "total_providers"),
                 [F.desc("total_providers"), F.asc_nulls_last("state")], k)


def providers_in_state(directory: DataFrame, state: str = "CA", n: int = 20) -> DataFrame:
    """Up to ``n`` directory providers of one state (exact text), by name."""
    rows = directory.filter(F.col("state") == F.lit(state))
    ordered = top_k(rows, [F.asc_nulls_last(c) for c in
                           ("provider_name", "provider_id", "zip_code", "specialty_name",
                            "provider_type")], n)
    return ordered.select("provider_name", "provider_type", "state", "zip_code", "specialty_name")


def top_specialties(directory: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` classifications with the most directory rows across all states.

    ``directory`` is the provider directory, or its rollup from
    :func:`carelake.plans.marts.directory_rollup` (whose ``rows`` column
    weights each line).
    """
    weight = F.col("rows") if "rows" in directory.columns else F.lit(1)
    counts = (directory.filter(F.col("specialty_classification").isNotNull())
              .groupBy("specialty_classification")
              .agg(F.sum(weight).cast("long").alias("provider_count")))
    return top_k(counts, [F.desc("provider_count"), F.asc("specialty_classification")], k)


def county_counts(county_raw: DataFrame) -> DataFrame:
    """Listed counties (non-NULL codes, repeats included) per raw state value."""
    return county_raw.groupBy("state").agg(F.count("fipscounty").alias("county_count"))


def counties_per_state(county_raw: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` states listing the most counties in the raw county list; the
    NULL state is a group of its own."""
    return top_k(county_counts(county_raw),
                 [F.desc("county_count"), F.asc_nulls_last("state")], k)


def county_share(county_raw: DataFrame, k: int = 10) -> DataFrame:
    """Each top-``k`` state's share of the counties held by those ``k`` states,
    to one decimal. The window runs over the ``k`` rows only."""
    top = counties_per_state(county_raw, k)
    total = F.sum("county_count").over(Window.partitionBy())
    return top.select("state", "county_count",
                      percentage(F.col("county_count"), total, scale=1).alias("pct"))


def cbsa_coverage(county_raw: DataFrame) -> DataFrame:
    """Counties with and without a statistical-area code: always two rows."""
    listed = F.col("fipscounty").isNotNull()
    sides = county_raw.agg(
        F.count_if(listed & F.col("cbsa_code").isNotNull()).alias("with_code"),
        F.count_if(listed & F.col("cbsa_code").isNull()).alias("without_code"))
    return sides.select(F.inline(F.array(
        F.struct(F.lit(True).alias("has_cbsa"), F.col("with_code").alias("county_count")),
        F.struct(F.lit(False).alias("has_cbsa"), F.col("without_code").alias("county_count")))))


def top_specialties_per_state(distribution: DataFrame, k: int = 5) -> DataFrame:
    """For every state, its ``k`` largest specialty groups with their rank.

    ``row_number() <= k`` is planned with a group limit before the shuffle, so
    each task forwards at most ``k`` rows per state.
    """
    w = Window.partitionBy("state").orderBy(
        F.desc("provider_count"), F.asc_nulls_last("specialty_classification"),
        F.asc_nulls_last("specialty_name"))
    ranked = distribution.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "state", "rank", "specialty_classification", "specialty_name", "provider_count")


def unmapped_zip_report(providers: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Per state, staged providers whose ZIP has no primary county, the distinct
    unmatched ZIPs, and the state's total. Works on the provider rollup, so
    the crosswalk is probed once per (state, ZIP, code, type) combination."""
    keys = zip_county.select("zip_code", F.lit(True).alias("_mapped"))
    flagged = lookup_join(as_rollup(providers).select("state", "zip_code", "rows"), keys, "zip_code")
    unmapped = F.col("_mapped").isNull()
    report = flagged.groupBy("state").agg(
        F.sum(F.when(unmapped, F.col("rows")).otherwise(0)).alias("unmapped_providers"),
        F.count_distinct(F.when(unmapped, F.col("zip_code"))).alias("unmapped_zip_codes"),
        F.sum("rows").alias("total_providers"))
    return report.filter(F.col("unmapped_providers") > 0)


def cross_state_county_report(providers: DataFrame, zip_county: DataFrame,
                              census: DataFrame) -> DataFrame:
    """Provider-county pairs whose county (per the county list) lies in a
    different state than the provider's practice state, counted per state pair."""
    counties, states = bounded_broadcasts(zip_county.select("zip_code", "county_fips"),
                                          census.select("county_fips", "state_abbr"))
    located = as_rollup(providers).select("state", "zip_code", "rows").join(counties, "zip_code", "inner")
    paired = located.join(states, "county_fips", "inner")
    cross = paired.filter(F.col("state") != F.col("state_abbr"))
    return cross.groupBy("state", F.col("state_abbr").alias("county_state")).agg(
        F.sum("rows").alias("providers"))
