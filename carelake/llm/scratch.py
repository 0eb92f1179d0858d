"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import checkpoint_root, work_location


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and read from the shared checkpoint folder from then on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Writes tables under a folder of its own, so that later steps read them
    instead of computing them again, also after an executor was lost."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_location(spark, name, fresh=True)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet and read back."""
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables written earlier by :meth:`keep` that nothing reads any more."""
        jvm = self.spark._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def count_cutoff(counts: DataFrame, column: str, most: int) -> int:
    """A value that at most ``most`` rows of ``counts`` reach in ``column``
    (whole numbers from 1 on), and about as low as that allows."""
    level = F.floor(F.log2(column) * 8).cast("int")
    total = 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        total += row["count"]
        if total > most:
            return math.floor(2 ** ((row["level"] + 1) / 8)) + 1
    return 1
