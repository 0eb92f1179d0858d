"""Runnable jobs: each reads the raw registry tables from a folder and returns
one result DataFrame.

Every job takes ``(spark, input_dir)`` where ``input_dir`` holds the four raw
Parquet tables (``npi_records``, ``taxonomy_codes``, ``zip_county_crosswalk``,
``county_reference``). Jobs that stamp a load time use :data:`RELEASE_AS_OF`
unless given ``as_of``, so repeated runs produce identical tables. Jobs that
write (sinks, publishing, streams) write under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they read back.

Run one from the command line::

    python -m carelake.jobs providers_by_state /data/registry --show 20
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import (code_to_string, load_timestamp, pad_code, percentage, provider_name,
                                provider_type, zero_fill, zip5)
from carelake.operators import aggregates, checks, joins, ordering, relational
from carelake.plans import cleaning, cube, history, links, marts, profiling, publish, quality, reports, sharing, staging
from carelake.session import work_location
from carelake.sources import csv, parquet
from carelake.sources.release import load_release
from carelake.sources.tables import (COUNTIES, CROSSWALK, PROVIDERS, TAXONOMY,
                                     read_raw_table, read_raw_tables)

log = logging.getLogger(__name__)

# Load stamp used by the jobs: the cutoff date of the registry release, so a
# rerun of any job yields the same rows.
RELEASE_AS_OF = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)


def _staged_providers(spark, input_dir, as_of=RELEASE_AS_OF) -> DataFrame:
    return staging.stage_providers(read_raw_table(spark, input_dir, PROVIDERS), as_of)


def _staged_taxonomy(spark, input_dir, as_of=RELEASE_AS_OF) -> DataFrame:
    return staging.stage_taxonomy(read_raw_table(spark, input_dir, TAXONOMY), as_of)


def _staged_zip_county(spark, input_dir, as_of=RELEASE_AS_OF) -> DataFrame:
    return staging.stage_zip_county(read_raw_table(spark, input_dir, CROSSWALK), as_of)


def _staged_census(spark, input_dir, as_of=RELEASE_AS_OF) -> DataFrame:
    return staging.stage_census(read_raw_table(spark, input_dir, COUNTIES), as_of)


# ---------------------------------------------------------------- staging

def stage_providers_job(spark: SparkSession, input_dir: str, as_of=RELEASE_AS_OF) -> DataFrame:
    """Staged provider rows."""
    return _staged_providers(spark, input_dir, as_of)


def stage_taxonomy_job(spark: SparkSession, input_dir: str, as_of=RELEASE_AS_OF) -> DataFrame:
    """Staged specialty code list."""
    return _staged_taxonomy(spark, input_dir, as_of)


def stage_zip_county_job(spark: SparkSession, input_dir: str, as_of=RELEASE_AS_OF) -> DataFrame:
    """One primary county per five-character ZIP."""
    return _staged_zip_county(spark, input_dir, as_of)


def stage_census_job(spark: SparkSession, input_dir: str, as_of=RELEASE_AS_OF) -> DataFrame:
    """Staged county list with county and state names."""
    return _staged_census(spark, input_dir, as_of)


def stage_fips_job(spark: SparkSession, input_dir: str, as_of=RELEASE_AS_OF) -> DataFrame:
    """Staged county list in state-first column order."""
    return staging.stage_fips(read_raw_table(spark, input_dir, COUNTIES), as_of)


def register_staging_views_job(spark: SparkSession, input_dir: str, as_of=RELEASE_AS_OF) -> DataFrame:
    """Register stg_* views for SQL users and report each view's row count."""
    return staging.register_staging_views(spark, read_raw_tables(spark, input_dir), as_of)


# ---------------------------------------------------------------- marts

def provider_summary_job(spark: SparkSession, input_dir: str, as_of=RELEASE_AS_OF) -> DataFrame:
    """One-row registry summary."""
    return marts.provider_summary(_staged_providers(spark, input_dir, as_of), as_of)


def providers_by_state_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Providers by type, distinct ZIPs and codes per state, largest first."""
    return marts.providers_by_state(_staged_providers(spark, input_dir))


def providers_by_county_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Providers per state and primary county."""
    return marts.providers_by_county(_staged_providers(spark, input_dir),
                                     _staged_zip_county(spark, input_dir))


def providers_by_geography_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Providers per state and county, with county names."""
    return marts.providers_by_geography(_staged_providers(spark, input_dir),
                                        _staged_zip_county(spark, input_dir),
                                        _staged_census(spark, input_dir))


def specialty_distribution_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Providers and ZIPs covered per state and specialty."""
    return marts.specialty_distribution(_staged_providers(spark, input_dir),
                                        _staged_taxonomy(spark, input_dir))


def provider_directory_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every provider with specialty and county, sorted by state and name."""
    return marts.provider_directory(_staged_providers(spark, input_dir),
                                    _staged_taxonomy(spark, input_dir),
                                    _staged_zip_county(spark, input_dir),
                                    _staged_census(spark, input_dir))


# ---------------------------------------------------------------- expressions

def code_to_string_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Provider ids as plain decimal text."""
    raw = read_raw_table(spark, input_dir, PROVIDERS)
    return raw.select("npi", code_to_string("npi").alias("npi_text"))


def zip5_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Postal codes cut to five characters."""
    raw = read_raw_table(spark, input_dir, PROVIDERS)
    return raw.select("practice_postal_code", zip5("practice_postal_code").alias("zip_code"))


def pad_code_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Crosswalk codes padded and cut to exactly five characters."""
    raw = read_raw_table(spark, input_dir, CROSSWALK)
    return raw.select("zip", "county", pad_code("zip").alias("zip_code"),
                      pad_code("county").alias("county_fips"))


def zero_fill_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Crosswalk codes zero-filled to five characters, longer values kept."""
    raw = read_raw_table(spark, input_dir, CROSSWALK)
    return raw.select("zip", "county", zero_fill("zip").alias("zip_code"),
                      zero_fill("county").alias("county_fips"))


def provider_type_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Entity codes decoded to Individual, Organization or Unknown."""
    raw = read_raw_table(spark, input_dir, PROVIDERS)
    return raw.select("entity_type_code", provider_type("entity_type_code").alias("provider_type"))


def provider_name_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Display names of providers."""
    raw = read_raw_table(spark, input_dir, PROVIDERS)
    return raw.select("npi", "entity_type_code", provider_name(
        "entity_type_code", "provider_first_name", "provider_last_name",
        "provider_organization_name").alias("provider_name"))


def percentage_job(spark: SparkSession, input_dir: str, scale: int = 2) -> DataFrame:
    """Organization share per state, rounded to ``scale`` decimals."""
    by_state = marts.providers_by_state(_staged_providers(spark, input_dir), sort=False)
    return by_state.select("state", "organization_providers", "total_providers",
                           percentage("organization_providers", "total_providers", scale)
                           .alias("pct_organization"))


def load_timestamp_job(spark: SparkSession, input_dir: str, as_of=None) -> DataFrame:
    """Specialty codes stamped with the load time, by default the run's start."""
    raw = read_raw_table(spark, input_dir, TAXONOMY)
    return raw.select("code", load_timestamp(as_of).alias("loaded_at"))


# ---------------------------------------------------------------- projections and filters

def select_rename_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Eight provider columns kept in order under their cleaned names."""
    mapping = [("npi", "NPI"), ("entity_type_code", "entity_type"),
               ("provider_organization_name", "organization_name"),
               ("provider_last_name", "last_name"), ("provider_first_name", "first_name"),
               ("practice_state", "state"), ("practice_postal_code", "zip_code_raw"),
               ("taxonomy_code_1", "taxonomy_code")]
    return relational.select_rename(read_raw_table(spark, input_dir, PROVIDERS), mapping)


def drop_incomplete_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """County rows that have both a county code and a state."""
    return relational.drop_incomplete(read_raw_table(spark, input_dir, COUNTIES),
                                      ["fipscounty", "state"])


def filter_rows_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """County rows in California or without a statistical-area code."""
    counties = read_raw_table(spark, input_dir, COUNTIES)
    return relational.filter_rows(counties, (F.col("state") == "CA") | F.col("cbsa_code").isNull())


# ---------------------------------------------------------------- lookups

def lookup_join_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every staged provider with its specialty columns where the code is known."""
    specialty = _staged_taxonomy(spark, input_dir).select("taxonomy_code", "classification",
                                                          "display_name")
    fact = _staged_providers(spark, input_dir).select("provider_id", "taxonomy_code")
    return joins.lookup_join(fact, specialty, "taxonomy_code").select(
        "provider_id", "taxonomy_code", "classification", "display_name")


def chained_lookup_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every staged provider with its primary county and the county's names."""
    providers = _staged_providers(spark, input_dir).select("provider_id", "zip_code")
    out = joins.chained_lookup(providers, _staged_zip_county(spark, input_dir),
                               _staged_census(spark, input_dir))
    return out.select("provider_id", "zip_code", "county_fips", "county_name", "state_name")


def matched_lookup_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged providers whose ZIP has a primary county, with that county."""
    providers = _staged_providers(spark, input_dir).select("provider_id", "state", "zip_code")
    counties = _staged_zip_county(spark, input_dir).select("zip_code", "county_fips")
    return joins.matched_lookup(providers, counties, "zip_code").select(
        "provider_id", "state", "zip_code", "county_fips")


# ---------------------------------------------------------------- aggregates

def group_count_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw provider rows per (state text, entity code), NULL a group of its own."""
    return aggregates.group_count(read_raw_table(spark, input_dir, PROVIDERS),
                                  ["practice_state", "entity_type_code"])


def conditional_count_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged providers of each type per state."""
    kind = F.col("provider_type")
    return aggregates.conditional_count(_staged_providers(spark, input_dir), ["state"], {
        "individual_providers": kind == "Individual",
        "organization_providers": kind == "Organization",
        "unknown_providers": kind == "Unknown"})


def distinct_count_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct ZIPs, specialty codes and provider ids per state."""
    return aggregates.distinct_count(_staged_providers(spark, input_dir), ["state"], {
        "unique_zip_codes": "zip_code", "unique_specialties": "taxonomy_code",
        "unique_providers": "provider_id"})


def global_aggregate_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row over all staged providers."""
    return aggregates.global_aggregate(_staged_providers(spark, input_dir), [
        F.count(F.lit(1)).alias("row_count"),
        F.count("taxonomy_code").alias("with_taxonomy"),
        F.count_distinct("state").alias("distinct_states"),
        F.min("provider_id").alias("min_provider_id"),
        F.max("provider_id").alias("max_provider_id")])


def non_null_count_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listed county codes with and without a statistical-area code."""
    counties = read_raw_table(spark, input_dir, COUNTIES)
    return aggregates.non_null_count(counties, F.col("cbsa_code").isNotNull().alias("has_cbsa"),
                                     "fipscounty", "non_null")


def first_per_group_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per raw ZIP, the crosswalk row chosen by the cleaning rule."""
    raw = read_raw_table(spark, input_dir, CROSSWALK)
    return aggregates.first_per_group(raw, ["zip"], weight="res_ratio", tiebreak="county",
                                      columns=["county", "res_ratio"])


def top_row_per_key_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per raw ZIP, the crosswalk row ranked first by the staging rule."""
    raw = read_raw_table(spark, input_dir, CROSSWALK).select("zip", "county", "res_ratio")
    kept = raw.filter(F.col("zip").isNotNull() & F.col("county").isNotNull())
    return ordering.top_row_per_key(kept, ["zip"], [F.desc_nulls_last("res_ratio"),
                                                    F.asc_nulls_last("county")])


# ---------------------------------------------------------------- orderings

def sort_rows_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The by-county mart in state, total, county order with row positions."""
    by_county = providers_by_county_unsorted(spark, input_dir)
    out = ordering.sort_rows(by_county, [F.asc_nulls_last("state"), F.desc_nulls_last("total_providers"),
                                         F.asc_nulls_last("county_fips")], position="position")
    return out.select("position", "state", "county_fips", "total_providers",
                      "individual_providers", "organization_providers", "unique_zip_codes")


def top_k_job(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest (state, county) rows of the by-geography mart."""
    geo = marts.providers_by_geography(_staged_providers(spark, input_dir),
                                       _staged_zip_county(spark, input_dir),
                                       _staged_census(spark, input_dir), sort=False)
    return ordering.top_k(geo, [F.desc("total_providers")] + [
        F.asc_nulls_last(c) for c in ("state", "state_name", "county_fips", "county_name")], k)


def head_rows_job(spark: SparkSession, input_dir: str, n: int = 5) -> DataFrame:
    """A quick look at ``n`` raw provider rows."""
    raw = read_raw_table(spark, input_dir, PROVIDERS)
    return ordering.head_rows(raw.select(
        "npi", "entity_type_code", "provider_organization_name", "provider_last_name",
        "provider_first_name", "practice_state", "practice_postal_code", "taxonomy_code_1"), n)


def providers_by_county_unsorted(spark: SparkSession, input_dir: str) -> DataFrame:
    return marts.providers_by_county(_staged_providers(spark, input_dir),
                                     _staged_zip_county(spark, input_dir), sort=False)


def providers_by_state_unsorted(spark: SparkSession, input_dir: str) -> DataFrame:
    return marts.providers_by_state(_staged_providers(spark, input_dir), sort=False)


# ---------------------------------------------------------------- data tests

def check_not_null_job(spark: SparkSession, input_dir: str, column: str = "provider_name") -> DataFrame:
    """Staged providers whose ``column`` is NULL."""
    return checks.check_not_null(_staged_providers(spark, input_dir), column)


def check_unique_job(spark: SparkSession, input_dir: str, column: str = "provider_id") -> DataFrame:
    """Staged values of ``column`` held by more than one row."""
    return checks.check_unique(_staged_providers(spark, input_dir), column)


def check_range_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """States whose individual share lies outside 0..100."""
    return checks.check_range(providers_by_state_unsorted(spark, input_dir), "pct_individual",
                              0, 100, key="state")


def check_relationship_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """County codes of the by-county mart missing from the staged crosswalk."""
    return checks.check_relationship(providers_by_county_unsorted(spark, input_dir), "county_fips",
                                     _staged_zip_county(spark, input_dir), "county_fips")


def check_no_empty_state_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """States of the by-state mart with no providers."""
    return checks.check_no_empty_state(providers_by_state_unsorted(spark, input_dir))


def _all_marts(spark, input_dir, as_of=RELEASE_AS_OF) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    staged = {"stg_providers": _staged_providers(spark, input_dir, as_of),
              "stg_taxonomy": _staged_taxonomy(spark, input_dir, as_of),
              "stg_zip_county": _staged_zip_county(spark, input_dir, as_of),
              "stg_census": _staged_census(spark, input_dir, as_of)}
    # Stored once, so that the five aggregate marts don't scan the providers again.
    location = work_location(spark, "provider_rollup", fresh=True)
    marts.provider_rollup(staged["stg_providers"]).write.parquet(location)
    staged["provider_rollup"] = spark.read.parquet(location)
    return publish.build_marts(staged, as_of, staged["provider_rollup"]), staged


def quality_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 22 mart tests with failures per test."""
    built, staged = _all_marts(spark, input_dir)
    return quality.quality_report(built, staged["stg_zip_county"])


def mart_invariants_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-checks between marts and staging."""
    built, staged = _all_marts(spark, input_dir)
    return quality.mart_invariants(
        built["mart_provider_summary"], built["mart_providers_by_state"],
        built["mart_provider_directory"], staged["provider_rollup"],
        built["mart_providers_by_county"], built["mart_providers_by_geography"],
        staged["stg_zip_county"])


def primary_county_rule_diff_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """ZIPs where the cleaning and staging rules choose different counties."""
    raw = read_raw_table(spark, input_dir, CROSSWALK)
    return quality.primary_county_rule_diff(cleaning.clean_zip_county(raw),
                                            staging.stage_zip_county(raw))


def lookup_key_duplicates_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repeated keys in the specialty and county lookups."""
    return quality.lookup_key_duplicates(_staged_taxonomy(spark, input_dir),
                                         _staged_census(spark, input_dir))


def unknown_taxonomy_codes_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Provider specialty codes missing from the code list."""
    return quality.unknown_taxonomy_codes(_staged_providers(spark, input_dir),
                                          _staged_taxonomy(spark, input_dir))


def state_spelling_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Practice-state spellings with their rows and canonical codes."""
    return quality.state_spelling_report(read_raw_table(spark, input_dir, PROVIDERS),
                                         read_raw_table(spark, input_dir, COUNTIES))


def deactivated_providers_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deactivated provider ids per year and how many still have an active version."""
    return quality.deactivated_providers_report(read_raw_table(spark, input_dir, PROVIDERS))


def primary_taxonomy_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows by the specialty slot that carries the primary flag."""
    return quality.primary_taxonomy_report(read_raw_table(spark, input_dir, PROVIDERS))


def latest_provider_records_job(spark: SparkSession, input_dir: str, cutoff=None) -> DataFrame:
    """One row per npi: its latest version, of those updated before ``cutoff`` if given."""
    return cleaning.latest_provider_records(read_raw_table(spark, input_dir, PROVIDERS), cutoff)


def late_update_report_job(spark: SparkSession, input_dir: str,
                           cutoff: dt.date = RELEASE_AS_OF.date()) -> DataFrame:
    """Provider rows updated after the release cutoff, per state and day."""
    return history.late_update_report(read_raw_table(spark, input_dir, PROVIDERS), cutoff)


def provider_change_log_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Changes of type, name, state, ZIP and specialty between a provider's versions."""
    return history.provider_change_log(read_raw_table(spark, input_dir, PROVIDERS))


def quarantine_incomplete_rows_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the rows that staging drops and count them by what they lack."""
    return history.quarantine_incomplete_rows(read_raw_tables(spark, input_dir), _sink_location(spark, "quarantine"))


def specialty_by_primary_slot_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The specialty distribution by flagged primary code, beside that by slot 1."""
    return history.specialty_by_primary_slot(read_raw_table(spark, input_dir, PROVIDERS),
                                             _staged_taxonomy(spark, input_dir))


def specialty_access_gaps_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counties of each state without a provider of each specialty."""
    return history.specialty_access_gaps(_staged_providers(spark, input_dir), _staged_taxonomy(spark, input_dir),
                                         _staged_zip_county(spark, input_dir), _staged_census(spark, input_dir))


# ---------------------------------------------------------------- reports

def _directory_unsorted(spark, input_dir) -> DataFrame:
    return marts.provider_directory(_staged_providers(spark, input_dir),
                                    _staged_taxonomy(spark, input_dir),
                                    _staged_zip_county(spark, input_dir),
                                    _staged_census(spark, input_dir), sort=False)


def top_states_job(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` states with the most providers."""
    return reports.top_states(providers_by_state_unsorted(spark, input_dir), k)


def providers_in_state_job(spark: SparkSession, input_dir: str, state: str = "CA",
                           n: int = 20) -> DataFrame:
    """A short listing of one state's directory providers."""
    return reports.providers_in_state(_directory_unsorted(spark, input_dir), state, n)


def top_specialties_job(spark: SparkSession, input_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` specialty classifications with the most directory rows, counted
    on the directory at rollup grain rather than on every provider row."""
    directory = marts.directory_rollup(_staged_providers(spark, input_dir),
                                       _staged_taxonomy(spark, input_dir),
                                       _staged_zip_county(spark, input_dir),
                                       _staged_census(spark, input_dir))
    return reports.top_specialties(directory, k)


def counties_per_state_job(spark: SparkSession, input_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` states listing the most counties."""
    return reports.counties_per_state(read_raw_table(spark, input_dir, COUNTIES), k)


def county_share_job(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Shares of listed counties among the top ``k`` states."""
    return reports.county_share(read_raw_table(spark, input_dir, COUNTIES), k)


def cbsa_coverage_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counties with and without a statistical-area code."""
    return reports.cbsa_coverage(read_raw_table(spark, input_dir, COUNTIES))


def top_specialties_per_state_job(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Each state's ``k`` largest specialty groups."""
    dist = marts.specialty_distribution(_staged_providers(spark, input_dir),
                                        _staged_taxonomy(spark, input_dir), sort=False)
    return reports.top_specialties_per_state(dist, k)


def providers_shared_over_counties_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Providers per state and county, each ZIP's shared over all its counties."""
    return sharing.providers_shared_over_counties(_staged_providers(spark, input_dir),
                                                  read_raw_table(spark, input_dir, CROSSWALK))


def registry_growth_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """New providers per state and month, with running totals."""
    return history.registry_growth(read_raw_table(spark, input_dir, PROVIDERS))


def provider_cube_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct providers, ZIPs and specialty codes for every subset of state, type and grouping."""
    return cube.provider_cube(_staged_providers(spark, input_dir), read_raw_table(spark, input_dir, TAXONOMY))


def discover_table_links_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Columns of the raw tables that refer to each other, and possible keys."""
    return links.discover_table_links(read_raw_tables(spark, input_dir))


def unmapped_zip_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Providers per state whose ZIP has no primary county."""
    return reports.unmapped_zip_report(_staged_providers(spark, input_dir),
                                       _staged_zip_county(spark, input_dir))


def cross_state_county_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Provider-county pairs that cross a state line."""
    return reports.cross_state_county_report(_staged_providers(spark, input_dir),
                                             _staged_zip_county(spark, input_dir),
                                             _staged_census(spark, input_dir))


# ---------------------------------------------------------------- profiling

def column_profile_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Position, name, type and NULL count of every provider column."""
    return profiling.column_profile(read_raw_table(spark, input_dir, PROVIDERS))


CROSSWALK_NUMERIC = ("zip", "county", "res_ratio", "bus_ratio", "oth_ratio", "tot_ratio")


def describe_table_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact descriptive statistics of the crosswalk's numeric columns."""
    return profiling.describe_table(read_raw_table(spark, input_dir, CROSSWALK),
                                    CROSSWALK_NUMERIC, exact=True)


def describe_table_approx_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sketch-based statistics of the provider id and the three dates."""
    return profiling.describe_table(read_raw_table(spark, input_dir, PROVIDERS),
                                    ["npi", "enumeration_date", "last_update_date",
                                     "deactivation_date"], exact=False)


def summarize_table_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact column summary of the by-state mart."""
    return profiling.summarize_table(providers_by_state_unsorted(spark, input_dir), exact=True)


def summarize_table_approx_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sketch-based column summary of the raw provider table."""
    return profiling.summarize_table(read_raw_table(spark, input_dir, PROVIDERS), exact=False)


# ---------------------------------------------------------------- files and publishing

def _sink_location(spark, name: str) -> str:
    return work_location(spark, name)


def clean_provider_file_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the provider release into a Parquet dataset and read it back."""
    location = _sink_location(spark, "clean_provider_file")
    log.info("provider file: %s", cleaning.clean_provider_file(read_raw_table(spark, input_dir, PROVIDERS), location))
    return spark.read.parquet(location)


def clean_zip_county_file_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the crosswalk into one county per ZIP, stored as Parquet, read back."""
    location = _sink_location(spark, "clean_zip_county_file")
    log.info("crosswalk: %s", cleaning.clean_zip_county_file(read_raw_table(spark, input_dir, CROSSWALK), location))
    return spark.read.parquet(location)


def cleaning_audit_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and columns of the provider and crosswalk inputs before and after cleaning."""
    return cleaning.cleaning_audit(
        spark, read_raw_table(spark, input_dir, PROVIDERS),
        read_raw_table(spark, input_dir, CROSSWALK),
        _sink_location(spark, "cleaning_audit"))


def parquet_sink_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the specialty code list as Parquet; report location and rows read back."""
    uri = _sink_location(spark, "parquet_sink") + "//"
    location = parquet.parquet_sink(read_raw_table(spark, input_dir, TAXONOMY), uri)
    return spark.read.parquet(location).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(location).alias("location"), "row_count")


def csv_sink_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the provider table as CSV and report the rows written."""
    written = csv.csv_sink(read_raw_table(spark, input_dir, PROVIDERS),
                           _sink_location(spark, "csv_sink"))
    return spark.range(1).select(F.lit(written).cast("long").alias("rows_written"))


SAMPLE_ORDER = ("npi", "entity_type_code", "practice_state", "practice_postal_code",
                "taxonomy_code_1")


def sample_export_job(spark: SparkSession, input_dir: str, n: int = 100) -> DataFrame:
    """Export the first ``n`` provider rows in key order as CSV, read back as text."""
    raw = read_raw_table(spark, input_dir, PROVIDERS).select(*SAMPLE_ORDER)
    return csv.sample_export(raw, _sink_location(spark, "sample_export"), n,
                             [F.asc_nulls_last(c) for c in SAMPLE_ORDER])


def publish_marts_job(spark: SparkSession, input_dir: str, as_of=RELEASE_AS_OF,
                      location: str | None = None) -> DataFrame:
    """Rebuild the six marts and store them under ``location`` (by default a
    folder under the shared checkpoint folder), replacing the build that is
    there; report rows per stored mart."""
    return publish.publish_marts(spark, read_raw_tables(spark, input_dir),
                                 location or _sink_location(spark, "marts"), as_of)


def marts_from_release_files(spark: SparkSession, providers: str, taxonomy: str, counties: str, workbooks: str,
                             location: str, as_of=None) -> DataFrame:
    """From release files to marts: load three CSVs and the crosswalk workbooks,
    store the raw tables and the six marts under ``location``, and return the
    stored provider directory."""
    raw = load_release(spark, providers, taxonomy, counties, workbooks, f"{location.rstrip('/')}/raw")
    publish.publish_marts(spark, raw, location, as_of)
    return spark.table("mart_provider_directory").select(*marts.DIRECTORY_COLUMNS)


def catalog_inventory_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the staging views, publish the marts, and list all of them with
    their columns and rows."""
    staging.register_staging_views(spark, read_raw_tables(spark, input_dir), RELEASE_AS_OF)
    publish_marts_job(spark, input_dir)
    return publish.queryable_tables(spark)


def build_and_test_marts_job(spark: SparkSession, input_dir: str, as_of=RELEASE_AS_OF) -> DataFrame:
    """Rebuild the marts, then run the 22 data tests on the stored tables."""
    return publish.build_and_test_marts(spark, read_raw_tables(spark, input_dir),
                                        _sink_location(spark, "marts"), as_of)


def directory_export_by_state_job(spark: SparkSession, input_dir: str,
                                  state: str = "CA") -> DataFrame:
    """Write the directory partitioned by state and read one state back."""
    return publish.directory_export_by_state(spark, _directory_unsorted(spark, input_dir),
                                             _sink_location(spark, "directory_by_state"), state,
                                             read_raw_table(spark, input_dir, PROVIDERS).count())


def available_jobs() -> list[str]:
    """Names of all jobs runnable from the command line."""
    return sorted(n[: -len("_job")] for n, v in globals().items() if n.endswith("_job") and callable(v))


def main(argv: list[str] | None = None) -> None:
    import argparse

    from carelake.session import build_session

    parser = argparse.ArgumentParser(description="Run one carelake job and show or save its result.")
    parser.add_argument("job", help="job name, e.g. providers_by_state; 'list' prints every job")
    parser.add_argument("input_dir", nargs="?", help="folder holding the raw registry tables")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    parser.add_argument("--location", default=None, help="where publish_marts stores the marts")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in available_jobs():
            doc = (globals()[f"{name}_job"].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if not args.input_dir:
        parser.error("input_dir is required")
    logging.basicConfig(level=logging.WARNING)
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    func = globals().get(f"{args.job}_job")
    if func is None:
        raise SystemExit(f"unknown job {args.job!r}")
    options = {"location": args.location} if args.location else {}
    result = func(spark, args.input_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
