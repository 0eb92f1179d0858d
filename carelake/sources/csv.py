"""CSV reading and writing with a dialect that survives real release files.

Spark's defaults lose data on such files, so every read and write here sets:
``escape='"'`` (doubled quotes inside quoted values), no trimming of leading
or trailing blanks, and timestamps in ISO-8601 UTC. Columns are always
selected by header name, never bound by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def csv_scan(spark: SparkSession, path: str, n_rows: int | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read CSV with a header, every column as text, optionally only ``n_rows``.

    ``multi_line`` keeps values with line breaks whole; without it such a value
    ends its row. It is off by default because it stops Spark from splitting a
    large file; turn it on for datasets of many files.
    """
    df = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
          .option("multiLine", str(multi_line).lower()).csv(path))
    return df.limit(n_rows) if n_rows is not None else df


# Candidate types for lenient inference, narrowest first.
LENIENT_CANDIDATES = ("bigint", "double", "boolean", "timestamp")


def csv_scan_lenient(spark: SparkSession, path: str, infer_rows: int = 10_000) -> DataFrame:
    """Read CSV choosing each column's type from its first ``infer_rows`` rows;
    a later value that does not parse as that type becomes NULL.

    The types are chosen by one aggregate over the sample that counts, per
    column and candidate type, the values that fail ``try_cast``; the full scan
    then applies ``try_cast`` with the chosen types.
    """
    raw = csv_scan(spark, path)
    sample = raw.limit(infer_rows)
    checks = []
    for i, name in enumerate(raw.columns):
        c = F.col(f"`{name}`")
        for j, t in enumerate(LENIENT_CANDIDATES):
            failed = c.isNotNull() & F.expr(f"try_cast(`{name}` AS {t})").isNull()
            checks.append(F.count_if(failed).alias(f"_f{i}_{j}"))
        checks.append(F.count(c).alias(f"_v{i}"))
    counts = sample.agg(*checks).first()
    chosen = []
    for i, name in enumerate(raw.columns):
        kind = "string"
        if counts[f"_v{i}"]:
            for j, t in enumerate(LENIENT_CANDIDATES):
                if counts[f"_f{i}_{j}"] == 0:
                    kind = t
                    break
        chosen.append(F.expr(f"try_cast(`{name}` AS {kind})").alias(name) if kind != "string"
                      else F.col(f"`{name}`"))
    return raw.select(*chosen)


# Writes quote every value, so values with edge blanks, commas or
# quotes survive any reader. NULL and the empty string are both written as
# an empty quoted field and both read back as NULL.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "quoteAll": "true"}
# A file whose values may have line breaks is read by one task, so files stay moderate.
ROWS_PER_FILE = 200_000


def csv_sink(df: DataFrame, uri: str, partitions: int | None = None) -> int:
    """Write ``df`` as CSV with a header, replacing earlier output; return the
    number of rows written, observed during the write itself (no second pass).
    ``partitions`` is the largest number of files; without it, each file has at
    most :data:`ROWS_PER_FILE` rows."""
    observation = Observation("csv_sink")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if partitions:
        counted = counted.coalesce(partitions)
    (counted.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
     .option("maxRecordsPerFile", 0 if partitions else ROWS_PER_FILE).csv(uri.rstrip("/")))
    return int(observation.get["rows"])


def read_csv_text(spark: SparkSession, uri: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV dataset written by :func:`csv_sink` back as text columns, also
    values with line breaks. Its part files are read in parallel."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(uri.rstrip("/"))


def sample_export(df: DataFrame, uri: str, n: int = 100,
                  order_by: Sequence[Column] | None = None) -> DataFrame:
    """Export the first ``n`` rows in ``order_by`` order as one CSV file with a
    header, replacing earlier output, and return the file read back as text.

    The ``n`` rows are checkpointed once, so the top-n runs a single time;
    empty input writes nothing and gives no rows.
    """
    spark = df.sparkSession
    from carelake.session import checkpoint_root

    checkpoint_root(spark)
    picked = (df.orderBy(*order_by) if order_by else df).limit(n)
    text = picked.select([F.col(f"`{c}`").cast("string").alias(c) for c in picked.columns])
    rows = text.coalesce(1).checkpoint(eager=True)
    if rows.isEmpty():
        return spark.createDataFrame([], rows.schema)
    csv_sink(rows, uri, partitions=1)
    return read_csv_text(spark, uri, rows.columns)
