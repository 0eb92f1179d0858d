"""Parquet datasets: scan one file or a folder of part files, and replace a
dataset at a location."""

from __future__ import annotations

from collections.abc import Sequence

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _folder_value(key: str) -> Column:
    """The text that a file's ``key=value`` folder names; NULL without one.
    The file's path encodes what Spark has already escaped in the folder name."""
    encoded = F.regexp_extract("_metadata.file_path", f"/{re.escape(key)}=([^/]*)/", 1)
    plain = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    return plain(plain(F.nullif(encoded, F.lit(""))))


def parquet_scan(spark: SparkSession, uri: str, schema: T.StructType | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet dataset: a single file, or a folder of part files, all or
    some of which may sit in ``key=value`` sub-folders.

    Only ``*.parquet`` files are read, so markers and notes in the folder are
    ignored. Values that folders name are restored as columns (a ``schema``
    keeps their declared types instead of inferred ones); files outside such
    folders hold these columns themselves. ``columns`` reorders the result,
    e.g. to the original table's column order.
    """
    location = uri.rstrip("/") or "/"
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    every = reader.option("recursiveFileLookup", "true").parquet(location)
    # Which folders each file is in, from the file listing that Spark holds.
    keys = {tuple(re.findall(r"/([^/=]+)=[^/]*(?=/)", file)) for file in every.inputFiles()}
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if len(keys) < 2:  # one layout: Spark's partition discovery, which can skip folders
        df = (reader.schema(schema) if schema is not None else reader).parquet(location)
        return df.select(*columns) if columns else df
    named = sorted({key for found in keys for key in found})
    reader = reader.option("recursiveFileLookup", "true").option("mergeSchema", "true")
    df = (reader.schema(schema) if schema is not None else reader).parquet(location)
    for key in named:
        value = _folder_value(key)
        own = F.col(f"`{key}`") if key in df.columns else F.lit(None)
        kind = df.schema[key].dataType if key in df.columns else T.StringType()
        df = df.withColumn(key, F.when(value.isNull(), own).when(value != NULL_FOLDER, value.cast(kind)))
    return df.select(*columns) if columns else df


def parquet_sink(df: DataFrame, uri: str, partition_by: Sequence[str] | None = None) -> str:
    """Replace the dataset at ``uri`` with ``df`` and return the location
    without trailing slashes. An overwrite swaps the whole dataset, so writing
    twice leaves one copy."""
    location = uri.rstrip("/")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return location
