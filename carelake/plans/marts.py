"""The six reporting tables (marts) built from staged inputs.

Provider rows are the only input that grows; every lookup is joined through
:mod:`carelake.operators.joins`, which broadcasts it after checking its size.
Functions that join lookups take ``max_rows``; pass ``max_rows=0`` when the
lookups were already checked (and marked) by
:func:`carelake.operators.joins.bounded_broadcasts`.
The five aggregate marts start from :func:`provider_rollup`; counts are sums
of rolled-up rows (0, never NULL, for a type with no rows), and shares use
:func:`carelake.functions.percentage`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import load_timestamp, percentage
from carelake.functions.providers import INDIVIDUAL, ORGANIZATION
from carelake.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcasts, matched_lookup
from carelake.plans.staging import AsOf

MART_NAMES = (
    "mart_provider_summary", "mart_providers_by_state", "mart_providers_by_county",
    "mart_providers_by_geography", "mart_specialty_distribution", "mart_provider_directory",
)


ROLLUP_KEYS = ("state", "zip_code", "taxonomy_code", "provider_type")


def provider_rollup(providers: DataFrame) -> DataFrame:
    """Staged providers counted per (state, ZIP, specialty code, type).

    Every aggregate mart needs only these four columns, and exact distinct
    counts of ZIPs and codes survive the rollup because both are among its
    keys. Rolling up first is one hash aggregate with a map-side combine over
    the provider rows; the lookups are then joined to, and the marts computed
    from, a table whose size is bounded by the number of distinct
    combinations rather than by the number of providers.
    """
    return providers.groupBy(*ROLLUP_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def as_rollup(providers: DataFrame) -> DataFrame:
    """``providers`` as a rollup: returned as is when it already is one (it has
    the rollup keys and ``rows``), else rolled up by :func:`provider_rollup`.
    This lets a pipeline that stored the rollup once feed it to every mart."""
    if {*ROLLUP_KEYS, "rows"} <= set(providers.columns):
        return providers
    return provider_rollup(providers)


def _rows_of(kind: str | None = None) -> Column:
    """Provider rows in a rollup group, optionally only of one type (0 otherwise)."""
    if kind is None:
        return F.col("rows")
    return F.when(F.col("provider_type") == kind, F.col("rows")).otherwise(F.lit(0))


def _type_counts() -> list[Column]:
    return [F.sum(_rows_of()).alias("total_providers"),
            F.sum(_rows_of(INDIVIDUAL)).alias("individual_providers"),
            F.sum(_rows_of(ORGANIZATION)).alias("organization_providers")]


def provider_summary(providers: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One row: totals by type, distinct states, ZIPs and taxonomy codes (exact
    text), and the shares of individuals and organizations (NULL on no rows)."""
    totals = as_rollup(providers).agg(
        F.coalesce(F.sum(_rows_of()), F.lit(0)).alias("total_providers"),
        F.coalesce(F.sum(_rows_of(INDIVIDUAL)), F.lit(0)).alias("total_individuals"),
        F.coalesce(F.sum(_rows_of(ORGANIZATION)), F.lit(0)).alias("total_organizations"),
        F.count_distinct("state").alias("total_states"),
        F.count_distinct("zip_code").alias("total_zip_codes"),
        F.count_distinct("taxonomy_code").alias("total_specialties"),
    )
    return totals.select(
        "total_providers", "total_individuals", "total_organizations",
        "total_states", "total_zip_codes", "total_specialties",
        percentage("total_individuals", "total_providers").alias("pct_individuals"),
        percentage("total_organizations", "total_providers").alias("pct_organizations"),
        load_timestamp(as_of).alias("summary_date"),
    )


def providers_by_state(providers: DataFrame, sort: bool = True) -> DataFrame:
    """Per state text: totals by type, distinct ZIPs and taxonomy codes and the
    individual share; largest states first."""
    out = as_rollup(providers).groupBy("state").agg(
        *_type_counts(),
        F.count_distinct("zip_code").alias("unique_zip_codes"),
        F.count_distinct("taxonomy_code").alias("unique_specialties"),
    ).select(
        "state", "total_providers", "individual_providers", "organization_providers",
        "unique_zip_codes", "unique_specialties",
        percentage("individual_providers", "total_providers").alias("pct_individual"),
    )
    return out.orderBy(F.desc("total_providers"), F.asc_nulls_last("state")) if sort else out


def providers_by_county(providers: DataFrame, zip_county: DataFrame, sort: bool = True,
                        max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Per provider state and primary county of the provider's ZIP. Providers
    whose ZIP has no county are left out; the state is the provider's, so one
    county can appear under several states."""
    located = matched_lookup(as_rollup(providers),
                             zip_county.select("zip_code", "county_fips"), "zip_code", max_rows)
    out = located.groupBy("state", "county_fips").agg(
        *_type_counts(), F.count_distinct("zip_code").alias("unique_zip_codes"))
    return (out.orderBy(F.asc_nulls_last("state"), F.desc("total_providers"),
                        F.asc_nulls_last("county_fips")) if sort else out)


def providers_by_geography(providers: DataFrame, zip_county: DataFrame, census: DataFrame,
                           sort: bool = True, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """As :func:`providers_by_county`, with the county's name and state name from
    the county list. A county missing from the list keeps NULL names; a county
    code listed twice yields a row per listing."""
    counties, names = bounded_broadcasts(
        zip_county.select("zip_code", "county_fips"),
        census.select("county_fips", "county_name", "state_name"), max_rows=max_rows)
    located = as_rollup(providers).join(counties, "zip_code", "inner")
    named = located.join(names, "county_fips", "left")
    out = named.groupBy("state", "state_name", "county_fips", "county_name").agg(*_type_counts())
    return (out.orderBy(F.asc_nulls_last("state"), F.desc("total_providers"),
                        F.asc_nulls_last("county_fips"), F.asc_nulls_last("state_name"),
                        F.asc_nulls_last("county_name")) if sort else out)


def specialty_distribution(providers: DataFrame, taxonomy: DataFrame, sort: bool = True,
                           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Per state, specialty classification and display name: providers and the
    distinct ZIPs they cover. Unknown codes and NULL classifications drop out."""
    lookup = (taxonomy.filter(F.col("classification").isNotNull())
              .select("taxonomy_code",
                      F.col("classification").alias("specialty_classification"),
                      F.col("display_name").alias("specialty_name")))
    matched = matched_lookup(as_rollup(providers), lookup, "taxonomy_code", max_rows)
    out = matched.groupBy("state", "specialty_classification", "specialty_name").agg(
        F.sum("rows").alias("provider_count"),
        F.count_distinct("zip_code").alias("zip_codes_covered"))
    return (out.orderBy(F.asc_nulls_last("state"), F.desc("provider_count"),
                        F.asc_nulls_last("specialty_classification"),
                        F.asc_nulls_last("specialty_name")) if sort else out)


# Directory order: state, then name (NULL last); the provider id after them
# only breaks ties, so equal (state, name) keys can be range-split.
def directory_order() -> list[Column]:
    return [F.asc_nulls_last("state"), F.asc_nulls_last("provider_name"),
            F.asc_nulls_last("provider_id")]

DIRECTORY_COLUMNS = (
    "provider_id", "provider_type", "provider_name", "state", "zip_code",
    "specialty_classification", "specialty_name", "county_fips", "county_name", "state_name",
)


def provider_directory(providers: DataFrame, taxonomy: DataFrame, zip_county: DataFrame,
                       census: DataFrame, sort: bool = True,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every staged provider with specialty, primary county and county names
    where known; sorted by state, then name.

    The sort is the one shuffle of every provider row. It is a range sort on
    (state, name, id), so a state holding a large share of providers, or many
    rows with the same or a missing name, is split across many tasks.
    """
    specialty = taxonomy.select(
        "taxonomy_code",
        F.col("classification").alias("specialty_classification"),
        F.col("display_name").alias("specialty_name"))
    base = providers.select("provider_id", "provider_type", "provider_name", "state",
                            "zip_code", "taxonomy_code")
    specialty, counties, names = bounded_broadcasts(
        specialty, zip_county.select("zip_code", "county_fips"),
        census.select("county_fips", "county_name", "state_name"), max_rows=max_rows)
    with_specialty = base.join(specialty, "taxonomy_code", "left")
    with_county = with_specialty.join(counties, "zip_code", "left")
    named = with_county.join(names, "county_fips", "left")
    out = named.select(*DIRECTORY_COLUMNS)
    return out.orderBy(*directory_order()) if sort else out


def directory_rollup(providers: DataFrame, taxonomy: DataFrame, zip_county: DataFrame,
                     census: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The provider directory at rollup grain: the same lookup joins as
    :func:`provider_directory`, applied to (state, ZIP, code, type) combinations,
    with ``rows`` = the directory rows each combination stands for.

    Reports that only count directory rows per specialty, county or state can
    read this instead of joining every provider row: summing ``rows`` gives
    exactly the directory's row counts, repeated lookup keys included.
    """
    specialty = taxonomy.select(
        "taxonomy_code",
        F.col("classification").alias("specialty_classification"),
        F.col("display_name").alias("specialty_name"))
    specialty, counties, names = bounded_broadcasts(
        specialty, zip_county.select("zip_code", "county_fips"),
        census.select("county_fips", "county_name", "state_name"), max_rows=max_rows)
    rolled = as_rollup(providers)
    joined = (rolled.join(specialty, "taxonomy_code", "left")
              .join(counties, "zip_code", "left")
              .join(names, "county_fips", "left"))
    return joined.select("state", "zip_code", "provider_type", "specialty_classification",
                         "specialty_name", "county_fips", "county_name", "state_name", "rows")
