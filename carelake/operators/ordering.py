"""Sorts, positions, top-k and quick looks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.joins import bounded_broadcast


def _shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, the size every other shuffle uses."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def top_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Number each key's rows in ``order_by`` order and keep row 1.

    Spark plans ``row_number() = 1`` with a group limit on both sides of the
    shuffle, so each task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def sort_rows(df: DataFrame, order_by: Sequence[Column], position: str | None = None,
              partitions: int | None = None) -> DataFrame:
    """Sort on several keys in mixed directions.

    With ``position`` set, also number the rows 1..n in that order without a
    single-partition window: rows are range-partitioned and sorted, the sorted
    result is checkpointed (so the numbering is stable if a task reruns), each
    partition's row count is taken, and a row's position is the count of rows
    in earlier partitions plus its place inside its own partition.
    """
    if position is None:
        return df.orderBy(*order_by)
    from carelake.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    n_parts = partitions or _shuffle_partitions(df)
    # A row id as the last key lets the range partitioner split runs of equal
    # keys, so a key shared by a large share of rows does not land in one task.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    full_order = [*order_by, F.col("_tie")]
    ranged = keyed.repartitionByRange(n_parts, *full_order).sortWithinPartitions(*full_order)
    ordered = ranged.checkpoint(eager=True).drop("_tie")
    tagged = ordered.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        *[F.col(c) for c in ordered.columns])
    # One row per partition: sizes and offsets are bounded by the partition count.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_offset"), F.lit(0))
         + (F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)) + 1).alias(position),
        *[F.col(c) for c in ordered.columns])
    # The join streams the range-ordered partitions in place, so rows already
    # come out in position order without another sort.
    return numbered


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (all rows when fewer).

    Planned as a per-partition top-k followed by one merge of k rows per task.
    Give a total order so the cut does not depend on the plan.
    """
    return df.orderBy(*order_by).limit(k)


def head_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, in no stated order; reads only as many rows as needed."""
    return df.limit(n)


def rank_within_groups(df: DataFrame, group: str, value: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``rank``: the 1-based position of each row inside its group in
    ascending ``value`` order (NULLs last; ties numbered in scan order).

    Nothing is gathered into one task, even when one group holds most rows:
    rows are range-partitioned on (group, value) and sorted, the sorted rows
    are checkpointed so the numbering is stable across task retries, and each
    row's rank is the number of rows of its group in earlier partitions plus
    its place within its partition. The helper tables hold one row per
    (partition, group) block, at most partitions + groups rows.
    """
    from carelake.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    n_parts = partitions or _shuffle_partitions(df)
    # The row id breaks ties so that a value repeated by many rows can still be
    # split across partitions.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    order = [F.asc_nulls_last(group), F.asc_nulls_last(value), F.col("_tie")]
    ordered = (keyed.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
               .checkpoint(eager=True).drop("_tie"))
    part = F.spark_partition_id()
    tagged = ordered.select(
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_local"),
        *[F.col(c) for c in ordered.columns])
    blocks = tagged.groupBy("_part", group).agg(F.min("_local").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_part", group, "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # Rows without a group are a group of their own.
    blocks = bounded_broadcast(blocks.withColumnsRenamed({"_part": "_block", group: "_group"}))
    ranked = tagged.join(blocks, (F.col("_part") == F.col("_block")) & F.col(group).eqNullSafe(F.col("_group")))
    return ranked.select(
        *[F.col(c) for c in ordered.columns],
        (F.col("_before") + F.col("_local") - F.col("_first") + 1).alias("rank"))
