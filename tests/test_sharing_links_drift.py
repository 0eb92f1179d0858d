"""Counties that share a ZIP, links between columns, drift between releases and
growth by month, against rows worked out by hand or by brute force."""

import datetime as dt
from collections import Counter

import pytest

from carelake.plans import drift, history, links, sharing
from carelake.sources.tables import read_raw_tables
from tests.compare import spark_rows


def test_providers_are_shared_in_whole_numbers(spark):
    providers = spark.createDataFrame(
        [("CA", "90001")] * 5 + [("CA", "90002")] * 2 + [("CA", "x"), ("CA", ""), ("NY", "90001"), ("NY", "90003")],
        "state string, zip_code string")
    crosswalk = spark.createDataFrame(
        [(90001, 6001, 0.5), (90001, 6002, 0.5), (90001, 6002, 0.1), (90002, 6001, 0.0), (90002, 6003, None),
         (90003, 6004, 1.0), (90003, 6005, 0.0), (None, 6001, 1.0), (90001, None, 1.0)],
        "zip bigint, county bigint, res_ratio double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in sharing.providers_shared_over_counties(providers, crosswalk).collect()}
    assert got == {("CA", "06001"): (3.5, 4), ("CA", "06002"): (2.5, 2), ("CA", "06003"): (1.0, 1), ("CA", None): (2.0, 2),
                   ("NY", "06001"): (0.5, 1), ("NY", "06002"): (0.5, 0), ("NY", "06004"): (1.0, 1)}
    assert sharing.providers_shared_over_counties(providers.limit(0), crosswalk).count() == 0


def _links_by_brute_force(tables):
    columns = {}
    for table, df in tables.items():
        for name in (n for n, kind in df.dtypes if kind in ("bigint", "string")):
            values = [r[0] for r in df.select(name).collect() if r[0] is not None]
            columns[table, name] = Counter(int(v) if isinstance(v, str) and v.isascii() and v.isdigit() else v for v in values)
    return sorted((*a, *b, len(x), len(x.keys() & y.keys()), x.keys() <= y.keys(), sum(n > 1 for n in y.values()))
                  for a, x in columns.items() for b, y in columns.items() if a != b and x.keys() & y.keys())


def test_links_between_columns(spark, odd_dir, sf_small):
    keys = spark.createDataFrame([(1, "a"), (2, "b"), (-5, ""), (None, "7\n")], "id bigint, `odd.name` string")
    uses = spark.createDataFrame([("01", 2.5), ("1", 1.0), ("-5", 1.0), ("", None), (None, None)], "ref string, other double")
    got = sorted(tuple(r) for r in links.discover_table_links({"keys": keys, "uses": uses}).collect())
    assert got == [("keys", "id", "uses", "ref", 3, 1, False, 1), ("keys", "odd.name", "uses", "ref", 4, 1, False, 1),
                   ("uses", "ref", "keys", "id", 3, 1, False, 0), ("uses", "ref", "keys", "odd.name", 3, 1, False, 0)]
    for folder in (odd_dir, sf_small):
        tables = read_raw_tables(spark, folder)
        assert sorted(tuple(r) for r in links.discover_table_links(tables).collect()) == _links_by_brute_force(tables)


def test_drift_between_releases(spark):
    day = dt.datetime(2025, 3, 1)
    earlier = spark.createDataFrame([("a", 1, day), ("a", 1, day), ("b", 1, None), (None, 1, None)], "x string, y int, z timestamp")
    later = spark.createDataFrame([("a", 1, day), ("A", 1, day)], "x string, y int, z timestamp")
    expected = [("x", 25.0, 0.0, 1, 1, 0.5), ("y", 0.0, 0.0, 0, 0, 0.0), ("z", 50.0, 0.0, 0, 0, 0.5)]
    assert spark_rows(drift.release_drift_report(earlier, later)) == expected
    assert [r["drift"] for r in drift.release_drift_report(later, earlier).orderBy("column_name").collect()] == [0.5, 0.0, 0.5]
    assert spark_rows(drift.release_drift_report(earlier, later.limit(0)))[0] == ("x", 25.0, None, 0, 2, None)
    assert {r["drift"] for r in drift.release_drift_report(earlier, earlier).collect()} == {0.0}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_growth_has_every_month(spark, zone):
    def at(year, month, day=1):
        return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw = spark.createDataFrame(
            [(1, "CA", at(2020, 1)), (1, "CA", at(2021, 5)), (1, "NY", at(2021, 2)), (2, "CA", at(2020, 3, 31)),
             (2, "CA", at(2020, 3, 31)), (3, "CA", at(2021, 1)), (None, "CA", at(2019, 1)), (4, None, at(2019, 1)), (5, "CA", None)],
            "npi bigint, practice_state string, enumeration_date timestamp")
        got = {(r[0], str(r[1])): tuple(r)[2:] for r in history.registry_growth(raw).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(got) == 15 and got["NY", "2021-02-01"] == (1, 1, 1)
    assert got["CA", "2020-01-01"] == (1, 1, 1) and got["CA", "2020-02-01"] == (0, 1, 1)
    assert got["CA", "2020-12-01"] == (0, 2, 2) and got["CA", "2021-01-01"] == (1, 2, 3) and got["CA", "2021-02-01"] == (0, 2, 3)
