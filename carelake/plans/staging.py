"""Staging: typed, renamed views of the four raw inputs.

Staging keeps every row that has its required fields (repeats included) and
copies text unchanged; only the crosswalk is reduced, to one primary county
per ZIP.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import code_to_string, load_timestamp, pad_code, provider_name, provider_type, zip5
from carelake.operators.relational import drop_incomplete

AsOf = dt.datetime | str | None

STAGED_PROVIDER_COLUMNS = (
    "provider_id", "provider_type", "provider_name", "first_name", "last_name",
    "organization_name", "state", "zip_code", "taxonomy_code", "loaded_at",
)


def stage_providers(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Drop rows without npi, practice state or postal code; derive the id, the
    decoded type, the display name and the five-character ZIP; stamp ``as_of``.

    Names, state and taxonomy code are copied exactly (no trimming or case
    change); the first taxonomy column is the provider's specialty.
    """
    kept = drop_incomplete(raw, ["npi", "practice_state", "practice_postal_code"])
    return kept.select(
        code_to_string("npi").alias("provider_id"),
        provider_type("entity_type_code").alias("provider_type"),
        provider_name("entity_type_code", "provider_first_name", "provider_last_name",
                      "provider_organization_name").alias("provider_name"),
        F.col("provider_first_name").alias("first_name"),
        F.col("provider_last_name").alias("last_name"),
        F.col("provider_organization_name").alias("organization_name"),
        F.col("practice_state").alias("state"),
        zip5("practice_postal_code").alias("zip_code"),
        F.col("taxonomy_code_1").alias("taxonomy_code"),
        load_timestamp(as_of).alias("loaded_at"),
    )


def stage_taxonomy(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The specialty code list with four renamed text columns; rows without a
    code are dropped, repeated rows and codes stay."""
    return raw.filter(F.col("code").isNotNull()).select(
        F.col("code").alias("taxonomy_code"),
        "classification",
        "specialization",
        "display_name",
        load_timestamp(as_of).alias("loaded_at"),
    )


def primary_county_order(ratio: str = "res_ratio", county: str = "county_fips"):
    """Ordering struct for the staging rule: highest ratio first, NULL ratios
    after every number, ties to the lowest county code. ``min`` picks the winner."""
    return F.struct(
        F.col(ratio).isNull().alias("_ratio_missing"),
        (-F.col(ratio)).alias("_ratio_neg"),
        F.col(county).alias(county),
    )


def stage_zip_county(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One primary county per five-character ZIP.

    Codes are left-filled with zeros and cut to five characters, rows with a
    NULL code are removed, and then each ZIP keeps the county with the highest
    residential ratio (NULL ratios rank last, ties go to the lowest county
    code). Raw ZIPs that cut to the same five characters compete as one ZIP.
    The choice is a partial aggregation, so no ZIP's rows meet in one sort.
    """
    padded = raw.select(
        pad_code("zip").alias("zip_code"),
        pad_code("county").alias("county_fips"),
        F.col("res_ratio").cast("double").alias("res_ratio"),
    ).filter(F.col("zip_code").isNotNull() & F.col("county_fips").isNotNull())
    best = padded.groupBy("zip_code").agg(F.min(primary_county_order()).alias("_best"))
    return best.select(
        "zip_code",
        F.col("_best.county_fips").alias("county_fips"),
        load_timestamp(as_of).alias("loaded_at"),
    )


def stage_census(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """County and state names per county code; rows without code or state are
    dropped. Codes are not padded, so ``'6037'`` stays ``'6037'``."""
    return drop_incomplete(raw, ["fipscounty", "state"]).select(
        F.col("fipscounty").alias("county_fips"),
        F.col("countyname_fips").alias("county_name"),
        F.col("state").alias("state_abbr"),
        "state_name",
        load_timestamp(as_of).alias("loaded_at"),
    )


def stage_fips(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The rows of :func:`stage_census` in state-first column order."""
    return drop_incomplete(raw, ["fipscounty", "state"]).select(
        F.col("state").alias("state_code"),
        "state_name",
        F.col("fipscounty").alias("county_fips"),
        F.col("countyname_fips").alias("county_name"),
        load_timestamp(as_of).alias("loaded_at"),
    )


# Names under which the staged tables are exposed to SQL users.
STAGING_VIEW_NAMES = ("stg_providers", "stg_taxonomy", "stg_zip_county", "stg_census", "stg_fips")


def staged_tables(raw: dict[str, DataFrame], as_of: AsOf = None) -> dict[str, DataFrame]:
    """All five staged tables from the four raw inputs, keyed by view name."""
    return {
        "stg_providers": stage_providers(raw["npi_records"], as_of),
        "stg_taxonomy": stage_taxonomy(raw["taxonomy_codes"], as_of),
        "stg_zip_county": stage_zip_county(raw["zip_county_crosswalk"], as_of),
        "stg_census": stage_census(raw["county_reference"], as_of),
        "stg_fips": stage_fips(raw["county_reference"], as_of),
    }


def register_staging_views(spark, raw: dict[str, DataFrame], as_of: AsOf = None) -> DataFrame:
    """Register the five staged tables as temporary views and report, per view,
    the row count that a SQL ``count(*)`` over that name returns."""
    tables = staged_tables(raw, as_of)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
              for name in tables]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out
