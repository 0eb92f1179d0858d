"""Near-duplicate embeddings, by cosine similarity within a label.

Vectors are scaled to length one and quantised to 8-bit numbers. Vectors of a
label are dealt into blocks, and each pair of blocks is one tile, multiplied as
a whole. The length of what quantising took from each vector bounds how far a
product can be off, so only pairs that could reach the threshold are computed
again in double precision; no link is lost and none is made up.

A tile returns, for each of its vectors, its number of links and one link that
keeps the tile's groups together, so its output never grows with the number of
pairs. Equal vectors are compared once.

Defined results: vectors without a label, and those that are NULL, empty, zero
or hold NULL or non-finite numbers, have no links. Vectors of different lengths
are not compared. Repeated rows are vectors of their own that link each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.scratch import checkpointed

LEAST_COSINE = 0.98
BLOCK = 4096
_ROWS = 256  # rows of a tile multiplied at a time
_EXACT = 1024  # 8-bit products summed exactly in single precision
_PAIRS = 50_000  # pairs recomputed at a time


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit numbers, scales, and the length of the error of each row."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return codes, scale[:, 0], np.linalg.norm(unit - codes * scale, axis=1)


def possible_pairs(unit: np.ndarray, split: int, least: float):
    """Row pairs whose cosine may be ``least`` or more: each row before ``split``
    with each row from ``split`` on, or all pairs if ``split`` is 0."""
    codes, scale, error = quantise(unit)
    numbers = codes.astype(np.float32)
    for start in range(0, split or len(unit), _ROWS):
        stop = min(start + _ROWS, split or len(unit))
        first = split or start
        product = sum(numbers[start:stop, d:d + _EXACT].astype(np.float32) @ numbers[first:, d:d + _EXACT].T
                      .astype(np.float32) for d in range(0, unit.shape[1], _EXACT))
        bound = (product * (scale[start:stop, None] * scale[None, first:])
                 + error[start:stop, None] + (1 + error[start:stop, None]) * error[None, first:] + 1e-6)
        i, j = np.nonzero(bound >= least)
        i, j = i + start, j + first
        ahead = j > i
        for part in range(0, len(i), _PAIRS):
            chosen = ahead[part:part + _PAIRS]
            yield i[part:part + _PAIRS][chosen], j[part:part + _PAIRS][chosen]


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked rows; ``root`` holds each row's smallest member."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def _tile(least: float):
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("second")
        keys, copies = table.column("key").to_numpy(), table.column("copies").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(keys), -1).astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        second = table.column("second").to_numpy()
        alone = table.column("diagonal")[0].as_py()
        split = 0 if alone else int((~second).sum())
        found, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
        if alone or 0 < split < len(keys):
            for i, j in possible_pairs(vectors / norms[:, None], split, least):
                near = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j]) >= least
                i, j = i[near], j[near]
                np.add.at(found, i, copies[j])
                np.add.at(found, j, copies[i])
                join_groups(root, i, j)
        kept = found > 0
        return pa.table({"key": keys[kept], "n_links": found[kept], "linked": keys[root[kept]]})

    return links


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", least: float = LEAST_COSINE, block: int = BLOCK) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` (the smallest id
    that links lead to) and ``kept`` (whether that is its own)."""
    value = F.col("vector")
    usable = (F.col("label").isNotNull() & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("key", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")))
    distinct = checkpointed(rows.where("key IS NOT NULL").groupBy("key", "label", "vector")
                            .agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
                            .withColumn("length", F.size("vector")))
    sizes = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod("key", F.col("blocks")).cast("int")
    dealt = (distinct.join(F.broadcast(sizes), ["label", "length"]) if sizes.count() < 100_000
             else distinct.join(sizes, ["label", "length"]))
    dealt = (dealt.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "length", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "key", "vector", "copies", (F.col("own") > F.col("other")).alias("second"),
                     (F.col("own") == F.col("other")).alias("diagonal")))
    # The vectors of both blocks meet in the tile (i, j).
    links = checkpointed(dealt.groupBy("label", "length", "i", "j")
                         .applyInArrow(_tile(least), "key bigint, n_links bigint, linked bigint"))
    groups = connected_components(links.select(F.col("key").alias("a"), F.col("linked").alias("b")))
    counts = links.groupBy("key").agg(F.sum("n_links").alias("others"))
    classes = (distinct.select("key", "copies", "least_id").join(counts, "key", "left")
               .join(groups.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    least_ids = classes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = (classes.join(least_ids, "component")
               .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    known = rows.where("key IS NOT NULL").select("id", "key").join(classes, "key").select("id", "n_links", "component_id")
    other = rows.where("key IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (known.union(other).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
            .withColumnRenamed("id", id_col))
