"""Staging, marts and reports on hand-built rows whose results were worked out by hand."""

import datetime as dt

import pytest

from carelake.plans import cleaning, marts, reports, staging
from tests.compare import normalized, spark_rows
from tests.fixtures import raw_tables

AS_OF = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def staged(spark):
    raw = raw_tables(spark)
    return raw, {
        "p": staging.stage_providers(raw["npi_records"], AS_OF),
        "t": staging.stage_taxonomy(raw["taxonomy_codes"], AS_OF),
        "z": staging.stage_zip_county(raw["zip_county_crosswalk"], AS_OF),
        "c": staging.stage_census(raw["county_reference"], AS_OF),
    }


def rows(df, *cols):
    return spark_rows(df.select(*cols) if cols else df)


def test_stage_zip_county(staged):
    _, s = staged
    assert rows(s["z"], "zip_code", "county_fips") == normalized([
        ("02139", "25017"), ("02140", "25017"), ("89501", "32031"), ("90001", "06037"),
        ("90002", "06999")])


def test_clean_zip_county(staged):
    raw, _ = staged
    assert rows(cleaning.clean_zip_county(raw["zip_county_crosswalk"])) == normalized([
        ("02139", "25017"), ("02140", "25017"), ("89501", "32031"), ("90001", "06059"),
        ("90002", None), (None, "06037")])


def test_provider_summary(staged):
    _, s = staged
    got = rows(marts.provider_summary(s["p"], AS_OF).drop("summary_date"))
    assert got == normalized([(8, 5, 2, 2, 7, 4, 62.5, 25.0)])


def test_provider_summary_on_empty_input(staged):
    _, s = staged
    got = rows(marts.provider_summary(s["p"].limit(0), AS_OF).drop("summary_date"))
    assert got == normalized([(0, 0, 0, 0, 0, 0, None, None)])


def test_providers_by_state(staged):
    _, s = staged
    assert rows(marts.providers_by_state(s["p"])) == normalized([
        ("CA", 4, 2, 1, 4, 3, 50.0), ("MA", 4, 3, 1, 3, 2, 75.0)])


def test_providers_by_county(staged):
    _, s = staged
    assert rows(marts.providers_by_county(s["p"], s["z"])) == normalized([
        ("CA", "06037", 1, 0, 0, 1), ("CA", "06999", 1, 1, 0, 1), ("CA", "32031", 1, 0, 1, 1),
        ("MA", "25017", 3, 2, 1, 2)])


def test_providers_by_geography(staged):
    _, s = staged
    assert rows(marts.providers_by_geography(s["p"], s["z"], s["c"])) == normalized([
        ("CA", "CALIFORNIA", "06037", "LOS ANGELES", 1, 0, 0),
        ("CA", "NEVADA", "32031", "WASHOE", 1, 0, 1),
        ("CA", None, "06999", None, 1, 1, 0),
        ("MA", "MASSACHUSETTS", "25017", "MIDDLESEX", 3, 2, 1)])


def test_specialty_distribution(staged):
    _, s = staged
    assert rows(marts.specialty_distribution(s["p"], s["t"])) == normalized([
        ("CA", "Family Medicine", "Family Physician", 1, 1),
        ("MA", "Clinic", "Clinic, Urgent Care", 2, 2),
        ("MA", "Family Medicine", "Family Physician", 2, 2)])


def test_provider_directory(staged):
    _, s = staged
    got = marts.provider_directory(s["p"], s["t"], s["z"], s["c"]).collect()
    assert normalized([tuple(r) for r in got]) == normalized([
        ("1000000005", "Individual", "Lee Diaz", "CA", "99999", "Family Medicine", "Family Physician", None, None, None),
        ("1000000004", "Unknown", "Old Lab", "CA", "90001", None, None, "06037", "LOS ANGELES", "CALIFORNIA"),
        ("1000000007", "Individual", "Sam Fox", "CA", "90002", None, None, "06999", None, None),
        ("1000000006", "Organization", "West Care", "CA", "89501", None, "Unclassified", "32031", "WASHOE", "NEVADA"),
        ("1000000001", "Individual", "Ana Reed", "MA", "02139", "Family Medicine", "Family Physician", "25017", "MIDDLESEX", "MASSACHUSETTS"),
        ("1000000002", "Organization", "Bay Clinic", "MA", "02139", "Clinic", "Clinic, Urgent Care", "25017", "MIDDLESEX", "MASSACHUSETTS"),
        ("1000000008", "Individual", "Kim Gray", "MA", "2139", "Clinic", "Clinic, Urgent Care", None, None, None),
        ("1000000003", "Individual", None, "MA", "02140", "Family Medicine", "Family Physician", "25017", "MIDDLESEX", "MASSACHUSETTS")])
    # Ordered by state, then name with NULL names last.
    assert [(r["state"], r["provider_name"]) for r in got] == [
        ("CA", "Lee Diaz"), ("CA", "Old Lab"), ("CA", "Sam Fox"), ("CA", "West Care"),
        ("MA", "Ana Reed"), ("MA", "Bay Clinic"), ("MA", "Kim Gray"), ("MA", None)]


def test_repeated_taxonomy_code_multiplies_directory_rows(spark, staged):
    raw, s = staged
    doubled = s["t"].unionByName(s["t"].filter("taxonomy_code = 'X1'"))
    assert marts.provider_directory(s["p"], doubled, s["z"], s["c"]).count() == 11


def test_county_reports(staged):
    raw, _ = staged
    counties = raw["county_reference"]
    assert rows(reports.counties_per_state(counties)) == normalized([
        ("CA", 2), ("MA", 2), ("NV", 1), (None, 1)])
    assert rows(reports.cbsa_coverage(counties)) == normalized([(False, 3), (True, 3)])
    shares = {r["state"]: r["pct"] for r in reports.county_share(counties, k=3).collect()}
    assert shares == {"CA": 40.0, "MA": 40.0, "NV": 20.0}


def test_cbsa_coverage_keeps_an_empty_side(spark):
    counties = spark.createDataFrame([("1", "A", "CA", "X", "10")],
                                     "fipscounty string, countyname_fips string, state string, "
                                     "state_name string, cbsa_code string")
    assert rows(reports.cbsa_coverage(counties)) == normalized([(True, 1), (False, 0)])


def test_marts_do_not_depend_on_input_partitioning(spark, sf_small):
    from carelake.sources.tables import read_raw_table

    raw = read_raw_table(spark, sf_small, "npi_records")
    crosswalk = staging.stage_zip_county(read_raw_table(spark, sf_small, "zip_county_crosswalk"))
    results = []
    for parts in (1, 7):
        p = staging.stage_providers(raw.repartition(parts), AS_OF)
        results.append((rows(marts.providers_by_state(p)),
                        rows(marts.providers_by_county(p, crosswalk)),
                        rows(marts.provider_summary(p, AS_OF))))
    assert results[0] == results[1]


def test_directory_rollup_weights_match_directory_rows(spark, staged):
    _, s = staged
    doubled_census = s["c"].unionByName(s["c"].filter("county_fips = '25017'"))
    direct = marts.provider_directory(s["p"], s["t"], s["z"], doubled_census, sort=False)
    rolled = marts.directory_rollup(s["p"], s["t"], s["z"], doubled_census)
    assert rows(reports.top_specialties(direct)) == rows(reports.top_specialties(rolled))
    assert rolled.agg({"rows": "sum"}).first()[0] == direct.count()
