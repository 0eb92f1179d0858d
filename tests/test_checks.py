"""Each data test fails on damaged input and passes on good input."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import checks
from carelake.plans import publish, quality, staging
from tests.compare import normalized, spark_rows
from tests.fixtures import raw_tables

BY_STATE = "state string, total_providers bigint, pct_individual double"


def test_check_not_null(spark):
    df = spark.createDataFrame([(None, 4, 50.0), ("MA", 4, 75.0)], BY_STATE)
    assert checks.check_not_null(df, "state").count() == 1
    assert checks.check_not_null(df.filter("state IS NOT NULL"), "state").count() == 0


def test_check_unique_reports_value_and_count(spark):
    df = spark.createDataFrame([("CA", 4, 50.0), ("MA", 4, 75.0), ("MA", 4, 75.0), (None, 1, 0.0),
                                (None, 1, 0.0), ("ma", 1, 0.0)], BY_STATE)
    assert spark_rows(checks.check_unique(df, "state")) == [("MA", 2)]


def test_check_range_bounds_are_inclusive_and_null_passes(spark):
    df = spark.createDataFrame([("A", 1, -0.01), ("B", 1, 0.0), ("C", 1, 100.0), ("D", 1, 100.01),
                                ("E", 1, None)], BY_STATE)
    got = spark_rows(checks.check_range(df, "pct_individual", 0, 100, key="state"))
    assert got == normalized([("A", -0.01), ("D", 100.01)])


def test_check_relationship(spark):
    child = spark.createDataFrame([("25017",), ("00000",), (None,), ("00000",)], "county_fips string")
    parent = spark.createDataFrame([("25017",), ("06037",)], "county_fips string")
    assert spark_rows(checks.check_relationship(child, "county_fips", parent, "county_fips")) == [
        ("00000",), ("00000",)]


def test_check_no_empty_state(spark):
    df = spark.createDataFrame([("A", 0, None), ("B", None, None), ("C", 1, 100.0)], BY_STATE)
    assert spark_rows(checks.check_no_empty_state(df)) == normalized([("A", 0), ("B", None)])


def test_quality_report_passes_on_good_marts_and_fails_on_damaged_ones(spark):
    raw = raw_tables(spark)
    as_of = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)
    staged = staging.staged_tables(raw, as_of)
    built = publish.build_marts(staged, as_of)
    report = quality.quality_report(built, staged["stg_zip_county"]).collect()
    assert len(report) == 22
    assert all(r["passed"] for r in report)

    damaged = dict(built)
    by_state = built["mart_providers_by_state"]
    damaged["mart_providers_by_state"] = by_state.unionByName(
        by_state.filter("state = 'MA'")).withColumn(
        "pct_individual", F.when(F.col("state") == "CA", F.lit(101.0)).otherwise(F.col("pct_individual")))
    damaged["mart_providers_by_county"] = built["mart_providers_by_county"].withColumn(
        "county_fips", F.lit("00000"))
    failures = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
                for r in quality.quality_report(damaged, staged["stg_zip_county"]).collect()}
    assert failures[("mart_providers_by_state", "state", "unique")] == 1
    assert failures[("mart_providers_by_state", "pct_individual", "accepted_range")] == 1
    assert failures[("mart_providers_by_county", "county_fips", "relationships")] == 4
    assert failures[("mart_providers_by_state", "state", "not_null")] == 0


def test_mart_invariants_expose_repeated_lookup_keys(spark):
    raw = raw_tables(spark)
    staged = staging.staged_tables(raw)
    census = staged["stg_census"]
    staged["stg_census"] = census.unionByName(census.filter("county_fips = '25017'"))
    built = publish.build_marts(staged)
    holds = {r["invariant"]: r["holds"] for r in quality.mart_invariants(
        built["mart_provider_summary"], built["mart_providers_by_state"],
        built["mart_provider_directory"], staged["stg_providers"],
        built["mart_providers_by_county"], built["mart_providers_by_geography"],
        staged["stg_zip_county"]).collect()}
    assert holds == {"state_totals_match_summary": True, "directory_matches_staging": False,
                     "county_matches_geography": False, "zip_county_unique": True}
