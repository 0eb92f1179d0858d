"""Full rebuild of the reporting tables and exports of the directory.

The provider table is staged once and written, so the six marts read the
staged rows instead of each re-reading and re-deriving the raw release; the
written table also cuts the lineage, so a lost executor recomputes from it
rather than from the raw files. Each mart replaces its previous build whole
(overwrite), so a rerun after a stop leaves exactly one copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.joins import bounded_broadcasts
from carelake.plans import marts
from carelake.plans.quality import quality_report
from carelake.plans.staging import AsOf, staged_tables

STAGED_FOR_MARTS = ("stg_providers", "stg_taxonomy", "stg_zip_county", "stg_census")
# Upper bound on rows per directory file, so a large state becomes several
# files of moderate size rather than one very large file per task.
DIRECTORY_ROWS_PER_FILE = 5_000_000
# Folder names cannot tell an empty state from a missing one, so the directory is
# stored with this mark in front of the empty text, and of texts that begin with it.
EMPTY_STATE = "(empty)"
# Rows that one task writes into the directory.
DIRECTORY_ROWS_PER_TASK = 1_000_000
DIRECTORY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in marts.DIRECTORY_COLUMNS])


def _folder_state(state: Column) -> Column:
    """The folder's name for a state."""
    return F.when((state == "") | state.startswith(EMPTY_STATE), F.concat(F.lit(EMPTY_STATE), state)).otherwise(state)


def _state_of_folder(state: Column) -> Column:
    return F.when(state.startswith(EMPTY_STATE), F.substring(state, len(EMPTY_STATE) + 1, 2 ** 31 - 1)).otherwise(state)


def write_directory(directory: DataFrame, location: str, rows: int | None = None) -> None:
    """Write the directory, of about ``rows`` rows, with one folder per state value.

    Rows are range-partitioned on (state, name, id) before the write: each task
    holds a contiguous slice, so a large state is spread over several tasks
    and each task writes to few state folders, already sorted by name.
    """
    order = marts.directory_order()
    # An explicit count keeps adaptive execution from merging the ranges into
    # a few tasks that would each have to write many state folders in turn.
    spark = directory.sparkSession
    parts = (int(spark.conf.get("spark.sql.shuffle.partitions", "200")) if rows is None
             else max(spark.sparkContext.defaultParallelism, -(-rows // DIRECTORY_ROWS_PER_TASK)))
    laid_out = directory.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    laid_out = laid_out.withColumn("state", _folder_state(F.col("state")))
    (laid_out.write.mode("overwrite").option("maxRecordsPerFile", DIRECTORY_ROWS_PER_FILE)
     .partitionBy("state").parquet(location))


def read_directory_state(spark: SparkSession, location: str, state: str) -> DataFrame:
    """Rows of one state from a directory written by :func:`write_directory`.

    The declared schema keeps state as text, and the equality on the partition
    column prunes every other state's folder before any file is opened.
    """
    df = spark.read.schema(DIRECTORY_SCHEMA).parquet(location).filter(F.col("state") == _folder_state(F.lit(state)))
    return df.withColumn("state", F.lit(state)).select(*marts.DIRECTORY_COLUMNS)


def read_directory(spark: SparkSession, location: str) -> DataFrame:
    """The whole directory as :func:`write_directory` was given it. Filters on the
    state skip folders only in :func:`read_directory_state`."""
    df = spark.read.schema(DIRECTORY_SCHEMA).parquet(location)
    return df.withColumn("state", _state_of_folder(F.col("state"))).select(*marts.DIRECTORY_COLUMNS)


def build_marts(staged: Mapping[str, DataFrame], as_of: AsOf = None,
                rollup: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six marts from staged providers, taxonomy, crosswalk and counties.

    ``rollup`` (from :func:`carelake.plans.marts.provider_rollup`) feeds the
    five aggregate marts when given; the directory always reads provider rows.
    """
    p = staged["stg_providers"]
    r = rollup if rollup is not None else p
    # The three lookups are size-checked once, in one job, for all six marts.
    t, z, c = bounded_broadcasts(*(staged[n] for n in STAGED_FOR_MARTS[1:]))
    return {
        "mart_provider_summary": marts.provider_summary(r, as_of),
        "mart_providers_by_state": marts.providers_by_state(r),
        "mart_providers_by_county": marts.providers_by_county(r, z, max_rows=0),
        "mart_providers_by_geography": marts.providers_by_geography(r, z, c, max_rows=0),
        "mart_specialty_distribution": marts.specialty_distribution(r, t, max_rows=0),
        "mart_provider_directory": marts.provider_directory(p, t, z, c, sort=False, max_rows=0),
    }


def write_mart(name: str, df: DataFrame, location: str, provider_rows: int) -> None:
    """Replace the mart at ``location``."""
    if name == "mart_provider_directory":
        write_directory(df, location, provider_rows)
    else:
        df.write.mode("overwrite").parquet(location)


def _register_table(spark: SparkSession, name: str, df: DataFrame, location: str,
                    partition_by: str | None = None) -> None:
    """Make the mart stored at ``location`` readable as table ``name``. The directory
    is a view over its stored table, which gives states as they were."""
    # A view that the session has under this name would hide the table, also from DROP.
    spark.catalog.dropTempView(name)
    view = name if partition_by else None
    if view:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        name = f"{name}_stored"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields
                       if f.name != partition_by)
    if partition_by:
        schema += f", `{partition_by}` string"
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet{parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        given = (f"CASE WHEN startswith(`{partition_by}`, '{EMPTY_STATE}') THEN substring(`{partition_by}`, {len(EMPTY_STATE) + 1}) "
                 f"ELSE `{partition_by}` END AS `{partition_by}`")
        columns = ", ".join(given if c == partition_by else f"`{c}`" for c in df.columns)
        spark.sql(f"CREATE VIEW {view} AS SELECT {columns} FROM {name}")


def _store_table(spark: SparkSession, name: str, df: DataFrame, location: str,
                 partition_by: str | None = None) -> None:
    """Replace the mart at ``location`` and make it readable as table ``name``."""
    write_mart(name, df, location, df.count())
    _register_table(spark, name, df, location, partition_by)


def stage_once(spark: SparkSession, raw: Mapping[str, DataFrame], location: str,
               as_of: AsOf = None) -> dict[str, DataFrame]:
    """Write the staged inputs the marts need under ``location`` and return
    them read back from storage."""
    staged = staged_tables(raw, as_of)
    stored = {}
    for name in STAGED_FOR_MARTS:
        path = f"{location}/staging/{name}"
        staged[name].write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)
    return stored


def store_marts(spark: SparkSession, raw: Mapping[str, DataFrame], root: str, as_of: AsOf = None,
                names: Sequence[str] = marts.MART_NAMES) -> dict[str, DataFrame]:
    """Write the staged inputs, the provider rollup and the named marts under
    ``root``, and return these marts as they were computed."""
    stored = stage_once(spark, raw, root, as_of)
    rollup_path = f"{root}/staging/provider_rollup"
    marts.provider_rollup(stored["stg_providers"]).write.mode("overwrite").parquet(rollup_path)
    built = build_marts(stored, as_of, spark.read.parquet(rollup_path))
    rows = stored["stg_providers"].count()
    for name in names:
        write_mart(name, built[name], f"{root}/marts/{name}", rows)
    return {name: built[name] for name in names}


def publish_marts(spark: SparkSession, raw: Mapping[str, DataFrame], location: str,
                  as_of: AsOf = None) -> DataFrame:
    """Stage once, build the six marts, store each as a SQL table under its
    name (the directory partitioned by state), and return each mart's name
    with the row count read back from the stored table.

    The provider rollup is also stored once, so the five aggregate marts read
    a table of distinct (state, ZIP, code, type) combinations instead of each
    re-reading the staged provider rows.
    """
    root = location.rstrip("/")
    for name, df in store_marts(spark, raw, root, as_of).items():
        _register_table(spark, name, df, f"{root}/marts/{name}",
                        "state" if name == "mart_provider_directory" else None)
    return stored_mart_counts(spark)


def stored_mart_counts(spark: SparkSession) -> DataFrame:
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("mart_name"), "row_count") for n in marts.MART_NAMES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


QUERYABLE = ("stg_providers", "stg_taxonomy", "stg_zip_county", "stg_census", "stg_fips", *marts.MART_NAMES)


def queryable_tables(spark: SparkSession) -> DataFrame:
    """The staging views and marts that SQL users can query after a build, with
    their columns and rows."""
    tables = [(name, spark.table(name)) for name in QUERYABLE]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("column_count"),
                      "row_count") for name, df in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def build_and_test_marts(spark: SparkSession, raw: Mapping[str, DataFrame], location: str,
                         as_of: AsOf = None) -> DataFrame:
    """Publish the marts, then run the 22 data tests on the stored tables."""
    root = location.rstrip("/")
    publish_marts(spark, raw, root, as_of).collect()
    stored = {n: spark.table(n) for n in marts.MART_NAMES}
    staged_zip_county = spark.read.parquet(f"{root}/staging/stg_zip_county")
    return quality_report(stored, staged_zip_county)


def directory_export_by_state(spark: SparkSession, directory: DataFrame, location: str,
                              state: str = "CA", rows: int | None = None) -> DataFrame:
    """Write the whole directory partitioned by state, then read back only the
    requested state's partition."""
    root = location.rstrip("/")
    write_directory(directory, root, rows)
    return read_directory_state(spark, root, state)
