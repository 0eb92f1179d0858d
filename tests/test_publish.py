"""Publishing stores the six marts as SQL tables, replaces them on rerun, and
the stored marts pass the data tests."""

import datetime as dt
import os

from carelake.plans import marts, publish, staging
from tests.compare import plan_text, spark_rows
from tests.fixtures import raw_tables

AS_OF = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)


def test_publish_twice_keeps_one_copy_and_tests_pass(spark, scratch):
    raw = raw_tables(spark)
    loc = os.path.join(scratch, "marts")
    first = dict(spark_rows(publish.publish_marts(spark, raw, loc, AS_OF)))
    second = dict(spark_rows(publish.publish_marts(spark, raw, loc, AS_OF)))
    assert first == second
    assert first == {"mart_provider_summary": 1, "mart_providers_by_state": 2,
                     "mart_providers_by_county": 4, "mart_providers_by_geography": 4,
                     "mart_specialty_distribution": 3, "mart_provider_directory": 8}
    stored = spark.sql("SELECT state, total_providers FROM mart_providers_by_state").collect()
    assert sorted(tuple(r) for r in stored) == [("CA", 4), ("MA", 4)]
    report = publish.build_and_test_marts(spark, raw, loc, AS_OF).collect()
    assert len(report) == 22 and all(r["passed"] for r in report)


def test_directory_export_reads_back_one_state(spark, scratch):
    raw = raw_tables(spark)
    staged = staging.staged_tables(raw, AS_OF)
    directory = marts.provider_directory(staged["stg_providers"], staged["stg_taxonomy"],
                                         staged["stg_zip_county"], staged["stg_census"], sort=False)
    loc = os.path.join(scratch, "dir")
    back = publish.directory_export_by_state(spark, directory, loc, "MA")
    assert spark_rows(back) == spark_rows(directory.filter("state = 'MA'"))
    assert sorted(n for n in os.listdir(loc) if n.startswith("state=")) == ["state=CA", "state=MA"]
    assert "PartitionFilters: [isnotnull(state" in plan_text(back)
    assert publish.directory_export_by_state(spark, directory, loc, "ZZ").count() == 0


def test_staging_views_are_queryable(spark):
    raw = raw_tables(spark)
    counts = dict(spark_rows(staging.register_staging_views(spark, raw, AS_OF)))
    assert counts == {"stg_providers": 8, "stg_taxonomy": 3, "stg_zip_county": 5,
                      "stg_census": 5, "stg_fips": 5}
    assert spark.sql("SELECT count(*) FROM stg_fips WHERE state_code = 'CA'").first()[0] == 2


def test_stored_marts_equal_direct_marts(spark, scratch):
    raw = raw_tables(spark)
    publish.publish_marts(spark, raw, os.path.join(scratch, "marts"), AS_OF).collect()
    staged = staging.staged_tables(raw, AS_OF)
    direct = publish.build_marts(staged, AS_OF)
    for name, df in direct.items():
        stored = spark.table(name).select(*df.columns)
        assert spark_rows(stored) == spark_rows(df), name


def test_catalog_inventory_lists_published_marts(spark, scratch):
    from carelake.plans.profiling import catalog_inventory

    publish.publish_marts(spark, raw_tables(spark), os.path.join(scratch, "marts"), AS_OF).collect()
    got = {r["dataset"].split(".")[-1]: r for r in catalog_inventory(spark).collect()}
    assert got["mart_provider_directory"]["row_count"] == 8
    assert got["mart_providers_by_state"]["status"] == "ok"


def test_rerun_after_an_interrupted_build_leaves_one_copy(spark, scratch):
    raw = raw_tables(spark)
    loc = os.path.join(scratch, "marts")
    expected = dict(spark_rows(publish.publish_marts(spark, raw, loc, AS_OF)))
    # Leftovers of a build that stopped midway: extra rows in two stored marts.
    by_state = os.path.join(loc, "marts", "mart_providers_by_state")
    spark.read.parquet(by_state).write.mode("append").parquet(by_state)
    directory = os.path.join(loc, "marts", "mart_provider_directory")
    spark.read.parquet(directory).limit(3).write.mode("append").partitionBy("state").parquet(directory)
    assert spark.read.parquet(by_state).count() == 2 * expected["mart_providers_by_state"]
    again = dict(spark_rows(publish.publish_marts(spark, raw, loc, AS_OF)))
    assert again == expected
    assert spark.read.parquet(directory).count() == expected["mart_provider_directory"]
