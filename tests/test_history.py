"""Reports on versions, late updates, incomplete rows and specialties, against
rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import history

COLUMNS = ("npi bigint, entity_type_code string, provider_organization_name string, provider_last_name string,"
           " provider_first_name string, practice_state string, practice_postal_code string, taxonomy_code_1 string,"
           " taxonomy_switch_1 string, taxonomy_code_2 string, taxonomy_switch_2 string, taxonomy_code_3 string,"
           " taxonomy_switch_3 string, last_update_date timestamp")


def row(npi, day, state="CA", code="A", postal="90001", **more):
    base = {"npi": npi, "entity_type_code": "2", "provider_organization_name": "Org", "practice_state": state,
            "practice_postal_code": postal, "taxonomy_code_1": code,
            "last_update_date": day and dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc)}
    return tuple((base | more).get(c.split()[0]) for c in COLUMNS.split(", "))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_late_updates(spark):
    raw = spark.createDataFrame([row(1, 9), row(1, 10), row(2, 10), row(2, 10), row(3, 11, None), row(None, 10),
                                 row(4, None), row(5, 10, "ca")], COLUMNS)
    day = dt.date(2025, 3, 10)
    assert rows_of(history.late_update_report(raw, dt.date(2025, 3, 9))) == sorted(
        [("CA", day, 4, 2, 1), ("ca", day, 1, 1, 1), (None, dt.date(2025, 3, 11), 1, 1, 1)], key=str)


def test_changes_between_versions(spark):
    raw = spark.createDataFrame([row(1, 1), row(1, 1), row(1, 3, "NY"), row(1, 5, "NY", None), row(2, 1), row(3, 2, code="B"),
                                 row(3, 2, code=None), row(1, None, "TX"), row(1, 9, None)], COLUMNS)
    got = [(r["provider_id"], r["attribute"], r["changed_at"].day, r["old_value"], r["new_value"])
           for r in history.provider_change_log(raw).collect()]
    assert sorted(got, key=str) == sorted([("1", "state", 3, "CA", "NY"), ("1", "taxonomy_code", 5, "A", None),
                                           ("3", "taxonomy_code", 2, None, "B")], key=str)


def test_primary_slot(spark):
    raw = spark.createDataFrame([
        row(1, 1, taxonomy_code_2="B", taxonomy_switch_2="Y"), row(2, 1, taxonomy_switch_1="Y", taxonomy_switch_2="Y", taxonomy_code_2="B"),
        row(3, 1, taxonomy_switch_2="Y"), row(4, 1, code="X", taxonomy_code_3="B", taxonomy_switch_3="Y", postal="90002")], COLUMNS)
    taxonomy = spark.createDataFrame([("A", "Ca", None), ("B", "Cb", "Name")], "taxonomy_code string, classification string, display_name string")
    assert rows_of(history.specialty_by_primary_slot(raw, taxonomy)) == [
        ("CA", "Ca", None, 2, 1, 3, 1, -1), ("CA", "Cb", "Name", 2, 2, 0, 0, 2)]


def test_access_gaps(spark):
    providers = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "B"), ("9", "A")], "zip_code string, taxonomy_code string")
    taxonomy = spark.createDataFrame([("A", "Ca"), ("B", "Cb"), ("C", "Cc"), ("D", None), ("A", "Ca")], "taxonomy_code string, classification string")
    zips = spark.createDataFrame([("1", "06037"), ("2", "06001")], "zip_code string, county_fips string")
    census = spark.createDataFrame([("6037", "CA"), ("06037", "CA"), ("06001", "CA"), ("36001", "NY")], "county_fips string, state_abbr string")
    assert rows_of(history.specialty_access_gaps(providers, taxonomy, zips, census)) == [
        ("CA", "Ca", 2, 1), ("CA", "Cb", 2, 1), ("CA", "Cc", 2, 2), ("NY", "Ca", 1, 1), ("NY", "Cb", 1, 1), ("NY", "Cc", 1, 1)]


def test_quarantine(spark, odd_dir):
    report = jobs.quarantine_incomplete_rows_job(spark, odd_dir)
    for name, required in history.REQUIRED_COLUMNS.items():
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        lacking = table.where(" OR ".join(f"{c} IS NULL" for c in required)).count()
        assert report.where(F.col("dataset") == name).agg(F.coalesce(F.sum("rejected_rows"), F.lit(0))).first()[0] == lacking


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_catalog_lists_views_and_marts(spark, request, folder):
    rows = jobs.catalog_inventory_job(spark, request.getfixturevalue(folder)).collect()
    assert len(rows) == 11 and {r["table_name"][:4] for r in rows} == {"stg_", "mart"}
    assert {r["column_count"] for r in rows if r["table_name"] == "mart_provider_directory"} == {10}
