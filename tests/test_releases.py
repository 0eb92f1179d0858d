"""Releases are whole or absent, and a refreshed one equals a full build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.plans import marts, publish, releases, staging
from tests.compare import spark_rows
from tests.fixtures import PROVIDER_SCHEMA, PROVIDERS, raw_tables

AS_OF = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)


def by_direct_build(raw):
    built = publish.build_marts(staging.staged_tables(raw, AS_OF), AS_OF)
    return {name: spark_rows(df) for name, df in built.items()}


def with_providers(spark, rows):
    return {**raw_tables(spark), "npi_records": spark.createDataFrame(rows, PROVIDER_SCHEMA)}


def test_readers_see_the_last_complete_release(spark, scratch, monkeypatch):
    assert releases.release_counts(spark, scratch).count() == 0
    with pytest.raises(LookupError):
        releases.open_release(spark, scratch)
    # States made up for the test: empty, and the text that stands for it in folders.
    first = with_providers(spark, PROVIDERS + [(n, "1", None, "A", "B", state, "02139", "X1") for n, state in ((21, ""), (22, "(empty)"))])
    second = raw_tables(spark)
    releases.publish_release(spark, first, scratch, "one", AS_OF)
    write = publish.write_mart
    seen = []

    def reading(name, *args):
        seen.append({n: df.count() for n, df in releases.open_release(spark.newSession(), scratch).marts.items()})
        if name == "mart_provider_directory":
            raise RuntimeError("stopped")
        write(name, *args)

    monkeypatch.setattr(publish, "write_mart", reading)
    with pytest.raises(RuntimeError):
        releases.publish_release(spark, second, scratch, "two", AS_OF)
    monkeypatch.undo()
    expected = by_direct_build(first)
    assert seen == [{n: len(rows) for n, rows in expected.items()}] * len(marts.MART_NAMES)
    other = spark.newSession()
    assert releases.open_release(other, scratch).name == "one"
    assert {n: spark_rows(other.table(n)) for n in marts.MART_NAMES} == expected

    releases.publish_release(spark, second, scratch, "two", AS_OF)
    releases.publish_release(spark, second, scratch, "one", AS_OF)
    found = {(r["release"], r["mart_name"]): (r["row_count"], r["is_current"]) for r in releases.release_counts(other, scratch).collect()}
    rows = {n: len(v) for n, v in by_direct_build(second).items()}
    assert found == {(r, n): (rows[n], r == "one") for r in ("one", "two") for n in rows}
    assert releases.open_release(other, scratch, "two").is_current is False


def test_refreshed_marts_equal_a_full_build(spark, scratch, monkeypatch):
    new = (31, "1", None, "New", "Ann", "TX", "90001", "X2")
    moved = [(r[0], r[1], r[2], r[3], r[4], "CA" if r[5] == "MA" else r[5], *r[6:]) for r in PROVIDERS[:2]]
    versions = [PROVIDERS + PROVIDERS[:1], PROVIDERS[2:] + [new], moved + PROVIDERS[3:] + [new, new], PROVIDERS[:-1], PROVIDERS[:-1]]
    releases.publish_release(spark, with_providers(spark, versions[0]), scratch, "0", AS_OF)
    for i, rows in enumerate(versions[1:], 1):
        raw = with_providers(spark, rows)
        if i == 2:
            monkeypatch.setattr(releases, "_complete", lambda *args: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                releases.refresh_release(spark, raw["npi_records"], scratch, "stopped", AS_OF)
            monkeypatch.undo()
        before = releases.open_release(spark, scratch)
        assert before.name == str(i - 1)
        after = releases.refresh_release(spark, raw["npi_records"], scratch, str(i), AS_OF)
        assert {n: spark_rows(df) for n, df in after.marts.items()} == by_direct_build(raw)
        changes = releases.total_changes(before.marts["mart_providers_by_state"], after.marts["mart_providers_by_state"])
        old = {r["state"]: r["total_providers"] for r in before.marts["mart_providers_by_state"].collect()}
        assert all(r["total_change"] == r["total_providers"] - old.get(r["state"], 0) for r in changes.collect())
    assert spark.read.parquet(f"{after.root}/staging/rollup_changes").count() == 0
    assert changes.agg(F.max(F.abs("total_change"))).first()[0] == 0
