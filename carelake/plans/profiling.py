"""Table profiles: per-column NULL counts, descriptive statistics and
summaries, exact or sketch-based, plus an inventory of stored datasets.

Statistics are computed from a long (column_name, value) form grouped by
column name, so each column's aggregates are partial aggregations and sketch
merges. Exact quantiles come from distributed ranks rather than from a
per-column sort in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import percentage
from carelake.operators.ordering import rank_within_groups
from carelake.operators.relational import column_ref

QUARTILES = (0.25, 0.5, 0.75)
# Sketch settings: percentile_approx accuracy (rank error about 1/accuracy of
# the count) and the relative standard deviation of the distinct-count sketch.
APPROX_ACCURACY = 10_000
APPROX_DISTINCT_RSD = 0.01

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES + (T.TimestampType, T.TimestampNTZType, T.DateType))


def as_number(c: Column, dtype: T.DataType) -> Column:
    """A numeric column as double; timestamps as microseconds since 1970."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    return c.cast("double")


def column_profile(df: DataFrame, n_rows: int | None = None, max_cols: int | None = None) -> DataFrame:
    """Per column: 1-based position, name, simple SQL type, NULL count and the
    table's row count, from one aggregate pass (an empty string is not NULL)."""
    fields = df.schema.fields[:max_cols] if max_cols else df.schema.fields
    src = df.limit(n_rows) if n_rows is not None else df
    agg = src.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(column_ref(f.name).isNull()).alias(f"_n{i}")
                    for i, f in enumerate(fields)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("null_count"), F.col("_rows").alias("row_count"))
        for i, f in enumerate(fields)])))


def _long_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows, one per input row and column, values as double."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_number(column_ref(c), types[c]).alias("value"))
        for c in columns])))


def _moments(df: DataFrame, columns: Sequence[str], approx_quartiles: bool) -> DataFrame:
    """One row per column, also for an empty table, from one pass without
    turning rows into several."""
    types = {f.name: f.dataType for f in df.schema.fields}
    measures = []
    for i, c in enumerate(columns):
        v = as_number(column_ref(c), types[c])
        measures += [F.count(v).alias(f"_n{i}"), F.count_if(v.isNull()).alias(f"_m{i}"), F.avg(v).alias(f"_a{i}"),
                     F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
        if approx_quartiles:
            measures.append(F.percentile_approx(v, list(QUARTILES), APPROX_ACCURACY).alias(f"_q{i}"))
    return df.agg(*measures).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"), F.col(f"_m{i}").alias("null_count"),
                 F.col(f"_a{i}").alias("mean"), F.col(f"_s{i}").alias("std"), F.col(f"_lo{i}").alias("min"),
                 F.col(f"_hi{i}").alias("max"),
                 *([F.col(f"_q{i}")[k].alias(f"q{int(p * 100)}") for k, p in enumerate(QUARTILES)]
                   if approx_quartiles else []))
        for i, c in enumerate(columns)])))


def _picked_ranks(long: DataFrame, targets: DataFrame) -> DataFrame:
    """Values at the target ranks: ``targets`` has (column_name, rank, ...)."""
    ranked = rank_within_groups(long.filter(F.col("value").isNotNull()), "column_name", "value")
    return ranked.join(F.broadcast(targets), ["column_name", "rank"])


def _pivot_quartiles(picked: DataFrame, value: Column) -> DataFrame:
    return picked.groupBy("column_name").agg(*[
        F.max(F.when(F.col("p") == p, value)).alias(f"q{int(p * 100)}") for p in QUARTILES])


DESCRIBE_COLUMNS = ("column_name", "count", "null_count", "mean", "std", "min", "q25", "q50",
                    "q75", "max")


def describe_table(df: DataFrame, columns: Sequence[str] | None = None,
                   exact: bool = False) -> DataFrame:
    """Per numeric column: count, NULL count, mean, sample deviation, min,
    quartiles and max, all as double.

    Exact quartiles take the sorted value at zero-based index
    ``floor((count - 1) * p + 0.5)``; otherwise they come from
    ``percentile_approx`` sketches.
    """
    cols = list(columns) if columns else [f.name for f in df.schema.fields if _is_numeric(f.dataType)]
    moments = _moments(df, cols, approx_quartiles=not exact)
    if exact:
        targets = moments.select("column_name", F.inline(F.array(*[
            F.struct(F.lit(p).alias("p"),
                     (F.floor((F.col("count") - 1) * F.lit(p) + F.lit(0.5)) + 1).alias("rank"))
            for p in QUARTILES]))).filter(F.col("rank") >= 1)
        quartiles = _pivot_quartiles(_picked_ranks(_long_numeric(df, cols), targets), F.col("value"))
        moments = moments.join(quartiles, "column_name", "left")
    return moments.select(*DESCRIBE_COLUMNS)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text; timestamps as their UTC wall clock whatever the session zone."""
    if isinstance(dtype, T.TimestampType):
        return F.to_utc_timestamp(c, F.current_timezone()).cast("string")
    return c.cast("string")


SUMMARY_COLUMNS = ("column_name", "column_type", "min", "max", "distinct_count", "avg", "std",
                   "q25", "q50", "q75", "count", "null_percentage")


def summarize_table(df: DataFrame, exact: bool = False) -> DataFrame:
    """Per column: type, min and max as text, distinct count, mean, sample
    deviation, quartiles, row count and NULL percentage.

    Text columns get NULL mean, deviation and quartiles. Exact mode counts
    distinct values exactly and interpolates quartiles linearly between ranks;
    otherwise distinct counts and quartiles come from sketches.

    Min, max, NULLs, moments and sketches share one pass over the wide table.
    Exact distinct counts and quartiles run on a long (column_name, value) form
    grouped by column, so that they shuffle on (column, value).
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if _is_numeric(f.dataType)]
    measures = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = column_ref(f.name)
        measures += [_as_text(F.min(c), f.dataType).alias(f"_min{i}"),
                     _as_text(F.max(c), f.dataType).alias(f"_max{i}"),
                     F.count_if(c.isNull()).alias(f"_n{i}")]
        if f.name in numeric:
            x = as_number(c, f.dataType)
            measures += [F.avg(x).alias(f"_a{i}"), F.stddev_samp(x).alias(f"_s{i}")]
            if not exact:
                measures.append(F.percentile_approx(x, list(QUARTILES), APPROX_ACCURACY).alias(f"_q{i}"))
        if not exact:
            measures.append(F.approx_count_distinct(c.cast("string"), APPROX_DISTINCT_RSD).alias(f"_d{i}"))
    agg = df.agg(*measures)
    base = agg.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("column_type"),
                 F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"),
                 (F.col(f"_a{i}") if f.name in numeric else F.lit(None)).cast("double").alias("avg"),
                 (F.col(f"_s{i}") if f.name in numeric else F.lit(None)).cast("double").alias("std"),
                 F.col("_rows").alias("count"),
                 percentage(F.col(f"_n{i}"), F.col("_rows")).alias("null_percentage"),
                 *([] if exact else [F.col(f"_d{i}").cast("long").alias("distinct_count")]),
                 *([] if exact else [(F.col(f"_q{i}")[k] if f.name in numeric else F.lit(None)).cast("double")
                                     .alias(f"q{int(p * 100)}") for k, p in enumerate(QUARTILES)]))
        for i, f in enumerate(fields)])))
    if not exact:
        return base.select(*SUMMARY_COLUMNS)
    texts = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), column_ref(f.name).cast("string").alias("text"))
        for f in fields])))
    distincts = texts.groupBy("column_name").agg(F.count_distinct("text").alias("distinct_count"))
    out = (base.join(F.broadcast(distincts), "column_name", "left")
           .withColumn("distinct_count", F.coalesce("distinct_count", F.lit(0).cast("long"))))
    if numeric:
        long = _long_numeric(df, numeric)
        counts = long.groupBy("column_name").agg(F.count("value").alias("_n"))
        pos = (F.col("_n") - 1) * F.col("p")
        targets = counts.select("column_name", "_n", F.explode(F.array(
            *[F.lit(p) for p in QUARTILES])).alias("p"))
        targets = targets.select(
            "column_name", "p", (pos - F.floor(pos)).alias("_frac"),
            F.inline(F.array(F.struct((F.floor(pos) + 1).alias("rank"), F.lit("lo").alias("_end")),
                             F.struct((F.ceil(pos) + 1).alias("rank"), F.lit("hi").alias("_end"))))
        ).filter(F.col("rank") >= 1)
        picked = _picked_ranks(long, targets)
        ends = picked.groupBy("column_name", "p").agg(
            F.max(F.when(F.col("_end") == "lo", F.col("value"))).alias("_lo"),
            F.max(F.when(F.col("_end") == "hi", F.col("value"))).alias("_hi"),
            F.max("_frac").alias("_frac"))
        interp = ends.select("column_name", "p",
                             (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("q"))
        quartiles = _pivot_quartiles(interp, F.col("q"))
        out = out.join(F.broadcast(quartiles), "column_name", "left")
    else:
        out = out.select(*out.columns, *[F.lit(None).cast("double").alias(f"q{int(p * 100)}")
                                         for p in QUARTILES])
    return out.select(*SUMMARY_COLUMNS)


INVENTORY_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
])


def _dataset_status(spark: SparkSession, path: str) -> tuple[str, int | None, int | None, int | None]:
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        size = files.agg(F.sum("length")).first()[0] or 0
    except Exception as error:  # reported, never raised
        missing = "PATH_NOT_FOUND" in str(error) or "FileNotFoundException" in str(error)
        return "missing" if missing else "unreadable", None, None, None
    try:
        # Damaged files are passed over here, so a dataset without a readable one is
        # known before a job fails on it. The count takes all files or none.
        schema = spark.read.option("ignoreCorruptFiles", "true").parquet(path).schema
        table = spark.read.schema(schema).parquet(path)
        rows = table.count()
        return ("ok" if rows else "empty"), rows, len(table.columns), int(size)
    except Exception:  # listed but not a readable Parquet dataset
        return "unreadable", None, None, int(size)


def table_inventory(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """Status ('ok', 'empty', 'missing', 'unreadable'), rows, columns and bytes
    of each named Parquet dataset. A bad dataset is reported, never raised.

    Each dataset is measured by its own Spark jobs (a file listing and a
    count); only the one summary row per dataset reaches the driver.
    """
    rows = [(name, *_dataset_status(spark, path)) for name, path in datasets.items()]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def catalog_inventory(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The inventory for tables and views registered in the session catalog
    (what ``SHOW TABLES`` lists), with rows and columns per table. A table
    that cannot be read is reported as 'unreadable'; byte sizes are NULL."""
    rows = []
    for table in spark.catalog.listTables(database):
        name = table.name if not table.namespace else f"{'.'.join(table.namespace)}.{table.name}"
        if table.isTemporary:
            name = table.name
        try:
            df = spark.table(name)
            n = df.count()
            rows.append((name, "ok" if n else "empty", n, len(df.columns), None))
        except Exception:  # a broken table is reported, never raised
            rows.append((name, "unreadable", None, None, None))
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)
