"""Latest provider versions and state spellings on hand-built rows (made up for the tests)."""

import datetime as dt

from carelake.plans import cleaning, quality
from tests.compare import normalized, spark_rows

UTC = dt.timezone.utc
SCHEMA = "npi bigint, practice_state string, practice_postal_code string, last_update_date timestamp"


def test_latest_version_per_npi(spark):
    rows = [
        (1, "CA", "90001", dt.datetime(2020, 1, 1, tzinfo=UTC)),
        (1, "CA", "90002", dt.datetime(2024, 6, 1, tzinfo=UTC)),   # later address wins
        (1, "CA", "90002", dt.datetime(2024, 6, 1, tzinfo=UTC)),   # exact copy
        (1, "NV", "89501", dt.datetime(2025, 3, 20, tzinfo=UTC)),  # next release: left out
        (2, "NY", "10001", None),
        (2, "NY", "10002", dt.datetime(2019, 1, 1, tzinfo=UTC)),
        (None, "TX", "73301", dt.datetime(2024, 1, 1, tzinfo=UTC)),
    ]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = cleaning.latest_provider_records(df, dt.datetime(2025, 3, 10, tzinfo=UTC))
    assert got.columns == df.columns + ["versions"]
    assert spark_rows(got.drop("last_update_date")) == normalized([
        (1, "CA", "90002", 3), (2, "NY", "10002", 2)])
    everything = cleaning.latest_provider_records(df)
    assert spark_rows(everything.select("npi", "practice_state", "versions")) == normalized([
        (1, "NV", 4), (2, "NY", 2)])


def test_state_spellings(spark):
    providers = spark.createDataFrame(
        [("CA",), ("CA",), (" ca",), ("California ",), ("ZZ",), (None,)], "practice_state string")
    counties = spark.createDataFrame(
        [("CA", "CALIFORNIA"), ("NV", "NEVADA"), (None, "NOWHERE")], "state string, state_name string")
    got = spark_rows(quality.state_spelling_report(providers, counties))
    assert got == normalized([
        ("CA", 2, "CA", "ok"), (" ca", 1, "CA", "case_or_blanks"),
        ("California ", 1, "CA", "full_name"), ("ZZ", 1, None, "unknown"), (None, 1, None, "missing")])


def test_deactivated_ids_per_utc_year(spark):
    rows = [
        (1, None, dt.datetime(2020, 12, 31, 23, 30, tzinfo=UTC)),   # UTC year 2020 in any session zone
        (1, "CA", None),                                            # an active version of id 1
        (2, None, dt.datetime(2021, 1, 1, 0, 30, tzinfo=UTC)),
        (3, "NY", None),
        (None, None, dt.datetime(2021, 5, 1, tzinfo=UTC)),
    ]
    df = spark.createDataFrame(rows, "npi bigint, practice_state string, deactivation_date timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark_rows(quality.deactivated_providers_report(df))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == normalized([(2020, 1, 1), (2021, 1, 0)])


def test_primary_taxonomy_slots(spark):
    cols = ("npi bigint, taxonomy_code_1 string, taxonomy_switch_1 string, taxonomy_code_2 string, "
            "taxonomy_switch_2 string, taxonomy_code_3 string, taxonomy_switch_3 string")
    rows = [
        (1, "A", "Y", None, None, None, None),
        (1, "A", "Y", "B", "N", None, None),
        (2, "A", "N", "B", "Y", None, None),      # primary on slot 2, marts show A
        (3, "C", "N", "C", "Y", None, None),      # primary on slot 2, same code
        (4, None, None, "D", "N", "E", "Y"),
        (5, "F", None, None, None, None, None),   # nothing flagged
    ]
    got = spark_rows(quality.primary_taxonomy_report(spark.createDataFrame(rows, cols)))
    assert got == normalized([(1, 2, 1, 0), (2, 2, 2, 1), (3, 1, 1, 1), (None, 1, 1, 0)])
