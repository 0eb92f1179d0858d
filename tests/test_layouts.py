"""Datasets in odd layouts, empty states, empty tables and rows without a group."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake import jobs, session
from carelake.operators.ordering import rank_within_groups
from carelake.plans import profiling, publish
from carelake.plans.marts import DIRECTORY_COLUMNS
from carelake.sources.parquet import parquet_scan


def test_scan_reads_files_inside_and_outside_of_value_folders(spark, scratch):
    rows = [(i, s) for i, s in enumerate(["CA", "a b+c", "x%2Fy", "é/ü=1", None, "NY", "CA", None])]
    table = spark.createDataFrame(rows, "id int, state string")
    table.where("id < 5").write.partitionBy("state").parquet(f"{scratch}/mixed")
    table.where("id >= 5").write.mode("append").parquet(f"{scratch}/mixed")
    with open(f"{scratch}/mixed/NOTES.txt", "w") as fh:
        fh.write("not a part file\n")
    for schema in (table.schema, None):
        got = parquet_scan(spark, f"{scratch}/mixed/", schema=schema, columns=["id", "state"])
        assert sorted(map(tuple, got.collect())) == rows


def test_directory_keeps_empty_and_missing_states_apart(spark, scratch):
    rows = [tuple(s if c == "state" else f"{c}{i}" for c in DIRECTORY_COLUMNS) for i, s in enumerate(["CA", "", None, ""])]
    directory = spark.createDataFrame(rows, publish.DIRECTORY_SCHEMA)
    for state, n in (("", 2), ("CA", 1), ("NY", 0)):
        got = publish.directory_export_by_state(spark, directory, f"{scratch}/directory", state)
        assert [r["state"] for r in got.collect()] == [state] * n
    publish._store_table(spark, "mart_provider_directory", directory, f"{scratch}/table", "state")
    publish._store_table(spark, "mart_provider_directory", directory, f"{scratch}/table", "state")
    assert sorted(map(tuple, spark.table("mart_provider_directory").select(*DIRECTORY_COLUMNS).collect()), key=str) == \
        sorted(rows, key=str)


def test_profiles_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string, c timestamp")
    for exact in (True, False):
        rows = {r["column_name"]: r for r in profiling.describe_table(empty, exact=exact).collect()}
        assert {c: (r["count"], r["null_count"], r["mean"], r["q50"]) for c, r in rows.items()} == \
            {"a": (0, 0, None, None), "c": (0, 0, None, None)}
        rows = profiling.summarize_table(empty, exact=exact).collect()
        assert [(r["distinct_count"], r["count"], r["q50"]) for r in rows] == [(0, 0, None)] * 3


def test_ranks_of_rows_without_a_group(spark):
    table = spark.createDataFrame([("a", 2), (None, 5), (None, 3), ("a", 1)], "g string, v int")
    rows = sorted(map(tuple, rank_within_groups(table, "g", "v", partitions=3).select("g", "v", "rank").collect()), key=str)
    assert rows == sorted([("a", 1, 1), ("a", 2, 2), (None, 3, 1), (None, 5, 2)], key=str)


def test_snapshot_keeps_every_provider_without_a_cutoff(spark, sf_small):
    got = jobs.latest_provider_records_job(spark, sf_small)
    ids = spark.read.parquet(f"{sf_small}/npi_records.parquet").where("npi IS NOT NULL").select("npi").distinct()
    assert got.count() == ids.count()
    late = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    assert jobs.latest_provider_records_job(spark, sf_small, late).where(F.col("last_update_date") >= F.lit(late)).count() == 0


def test_only_local_sessions_may_leave_out_the_shared_folder(spark, monkeypatch):
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            @staticmethod
            def get(name, default):
                return default

    with pytest.raises(ValueError):
        session.checkpoint_root(Session())
    assert session.work_location(spark, "x") == session.work_location(spark, "x")
    assert session.checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
