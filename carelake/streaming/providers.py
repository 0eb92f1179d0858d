"""Structured Streaming over provider release files landing in a folder.

Both jobs read the landing folder with a declared schema (no inference on a
stream) and record progress in a checkpoint, so a restart resumes after the
last committed batch: no file is skipped and none is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.plans.marts import ROLLUP_KEYS, providers_by_state
from carelake.plans.staging import AsOf, stage_providers


def provider_stream(spark: SparkSession, landing: str, schema: T.StructType,
                    files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stage_provider_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          schema: T.StructType, as_of: AsOf = None,
                          files_per_batch: int | None = None) -> None:
    """Stage every file that has landed and append the staged rows to the
    Parquet table at ``table``; returns when the files present are processed.

    The file sink commits each batch in its own log together with the
    checkpoint, so a batch interrupted midway is rewritten on restart and
    readers of the table never see its partial files.
    """
    staged = stage_providers(provider_stream(spark, landing, schema, files_per_batch), as_of)
    query = (staged.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(table))
    query.awaitTermination()


def read_staged_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


# Versions of the running state and of the mart that are kept: the one being
# written, the one it builds on, and one for readers that are still at it.
VERSIONS = 3


def _state_values(providers: DataFrame) -> DataFrame:
    """What the per-state mart needs of staged providers, with the columns of a
    rollup: each state's ZIPs with their rows by type, and its specialty codes.
    These are far fewer than the combinations of ZIP and code."""
    none = F.lit(None).cast("string")
    zips = F.struct("zip_code", none.alias("taxonomy_code"), "provider_type", F.lit(1).cast("bigint").alias("rows"))
    codes = F.struct(none.alias("zip_code"), "taxonomy_code", none.alias("provider_type"), F.lit(0).cast("bigint").alias("rows"))
    return (providers.select("state", F.explode(F.array(zips, codes)).alias("value")).select("state", "value.*")
            .groupBy(*ROLLUP_KEYS).agg(F.sum("rows").alias("rows")))


def maintain_providers_by_state(spark: SparkSession, landing: str, state_dir: str,
                                checkpoint: str, schema: T.StructType,
                                files_per_batch: int | None = None) -> None:
    """Keep the per-state mart under ``state_dir`` current as files land.

    The running state is a rollup of everything processed so far: each state's
    ZIPs with their rows by type, and its specialty codes. Batch ``n`` merges its
    own rollup into version ``n - 1`` and writes version ``n``; batch ids are
    consecutive and a batch is replayed with the same files after a failure,
    so a replay rewrites the same version and nothing is counted twice. The
    state's size is bounded by the distinct ZIPs and codes, not by the rows
    seen. Versions take turns in ``VERSIONS`` folders, so storage stays bounded
    and a new mart never replaces the one that readers see.
    """
    def folder(kind: str, batch_id: int) -> str:
        return f"{state_dir}/{kind}/version={batch_id % VERSIONS}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = _state_values(stage_providers(batch))
        if batch_id > 0:
            previous = spark.read.parquet(folder("rollup", batch_id - 1))
            current = (current.unionByName(previous).groupBy(*ROLLUP_KEYS)
                       .agg(F.sum("rows").alias("rows")))
        current.write.mode("overwrite").parquet(folder("rollup", batch_id))
        mart = providers_by_state(spark.read.parquet(folder("rollup", batch_id)), sort=False)
        # A row per state is one small file, which appears as a whole or not at all.
        (mart.withColumn("batch_id", F.lit(batch_id)).coalesce(1)
         .write.mode("overwrite").parquet(folder("mart", batch_id)))

    query = (provider_stream(spark, landing, schema, files_per_batch).writeStream
             .foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_providers_by_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest complete per-state mart, largest states first."""
    versions = spark.read.option("ignoreMissingFiles", "true").parquet(f"{state_dir}/mart")
    newest = versions.agg(F.max("batch_id")).first()[0]
    return (versions.where(F.col("batch_id") == newest).drop("batch_id", "version")
            .orderBy(F.desc("total_providers"), F.asc_nulls_last("state")))
