"""Toxicity scores of documents from labelled examples.

The model is a linear classifier over character n-grams, present or absent in
the text, each scaled by its naive Bayes log-count ratio: how much more often
toxic examples contain it than others. A logistic regression then weights the
scaled features. Hash buckets only narrow down which n-grams to count; features
are told by their 64-bit hashes, so a long text has no more of them than it
contains. N-grams across word borders catch insults whatever surrounds
them, also with punctuation or letters attached.

Defined results: NULL and empty texts have no features and get the score of the
model's intercept. With examples of one class only, all scores are that class's
share (0 without examples). Every row is scored on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.grams import gram_hashes
from carelake.llm.linear import minimise, sigmoid
from carelake.llm.memory import frees_memory
from carelake.llm.scratch import Scratch
from carelake.operators.joins import bounded_broadcast

GRAM_SIZES = range(4, 9)
BITS = 20
# N-grams that tell the classes apart best; the others are left out. They are
# chosen among those in the buckets that do so best.
FEATURES = 8192
CANDIDATES = 2 * FEATURES
_HELD = 2_000_000  # n-grams counted at a time within a task
_BLOCK = 500_000  # features of examples that are weighed at a time
# Labelled documents that a model is fitted on, about; with more, an even
# sample by a hash of their ids is taken.
EXAMPLES = 20_000


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _buckets(text: str | None) -> np.ndarray:
    """Distinct n-gram buckets of a text."""
    met = np.zeros(1 << BITS, bool)
    for found in gram_hashes(text or "", GRAM_SIZES):
        met[_bucket(found)] = True
    return np.flatnonzero(met)


def _grams_in(text: str | None, wanted: np.ndarray) -> np.ndarray:
    """Distinct n-gram hashes of a text that are in wanted buckets."""
    return np.unique(np.concatenate([np.empty(0, np.uint64)] + [
        np.unique(found[wanted[_bucket(found)]]) for found in gram_hashes(text or "", GRAM_SIZES)]))


@dataclass
class ToxicityModel:
    """Features by hash, and what a present feature adds to a text's score."""

    hashes: np.ndarray  # sorted
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self.wanted = np.zeros(1 << BITS, bool)
        self.wanted[_bucket(self.hashes)] = True

    def features(self, text: str | None) -> np.ndarray:
        met = np.zeros(len(self.hashes), bool)
        for found in gram_hashes(text or "", GRAM_SIZES) if len(met) else ():
            found = found[self.wanted[_bucket(found)]]
            at = np.minimum(np.searchsorted(self.hashes, found), len(met) - 1)
            met[at[self.hashes[at] == found]] = True
        return np.flatnonzero(met)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        present = self.features(text)
        if not len(present):
            return float(sigmoid(self.intercept))
        ratios = self.ratios[present]
        return float(sigmoid(ratios @ self.weights[present] / np.sqrt(ratios @ ratios) + self.intercept))


def most_telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, most: int) -> np.ndarray:
    """Places of the counts that tell the classes apart best by their log-count
    ratios. The counts are of examples of each class."""
    ratios = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    best = np.argsort(-np.abs(ratios) * np.sqrt(toxic + clean), kind="stable")[:most]
    return best[(toxic + clean)[best] > 0]


def fit_weights(model: ToxicityModel, features: list[np.ndarray], labels: np.ndarray, penalty: float = 1e-4,
                steps: int = 150) -> ToxicityModel:
    """Logistic regression on the examples' present features, in which either
    class weighs as much as the other."""
    n, width = len(labels), len(model.ratios)
    shares = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, n - labels.sum()))
    ends = np.cumsum([0, *map(len, features)])
    # Blocks of examples, so that only a block's numbers are in memory beside the features.
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(0, ends[-1], _BLOCK)), n])
    blocks = [(slice(i, j), np.concatenate(features[i:j])) for i, j in zip(cuts[:-1], cuts[1:])]
    lengths = np.diff(ends)

    def sums(values: np.ndarray) -> np.ndarray:
        """Of each example, over its features."""
        total = np.zeros(n)
        for part, found in blocks:
            example = np.repeat(np.arange(len(lengths[part])), lengths[part])
            total[part] = np.bincount(example, values[found], len(lengths[part]))
        return total

    norms = np.sqrt(sums(model.ratios ** 2))
    norms[lengths == 0] = 1

    def slope(at: np.ndarray) -> np.ndarray:
        wrong = (sigmoid(sums(model.ratios * at[:-1]) / norms + at[-1]) - labels) * shares
        pull = np.zeros(width)
        for part, found in blocks:
            pull += np.bincount(found, np.repeat((wrong / norms)[part], lengths[part]), width)
        return np.append(model.ratios * pull, wrong.sum()) + penalty * np.append(at[:-1], 0)

    at = minimise(slope, np.zeros(width + 1), steps, 0.5)
    return ToxicityModel(model.hashes, model.ratios, at[:-1], float(at[-1]))


@frees_memory
def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[label][_buckets(text.as_py())] += 1
    met = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([met, counts[1][met], counts[0][met]], ["bucket", "toxic", "clean"])


@frees_memory
def _count_grams(wanted: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: tuple[list[np.ndarray], list[np.ndarray]]) -> pa.RecordBatch:
        clean, toxic = (np.concatenate([np.empty(0, np.uint64), *part]) for part in held)
        grams, at = np.unique(np.concatenate([clean, toxic]), return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [grams.view(np.int64), np.bincount(at[len(clean):], minlength=len(grams)),
             np.bincount(at[:len(clean)], minlength=len(grams))], ["gram", "toxic", "clean"])

    held, total = ([], []), 0
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            held[label].append(_grams_in(text.as_py(), wanted))
            total += len(held[label][-1])
            if total > _HELD:
                yield counted(held)
                held, total = ([], []), 0
    yield counted(held)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", examples: int = EXAMPLES) -> ToxicityModel:
    """A model learnt from the labelled documents: rows of ``labels`` whose
    label is 0 or 1, joined on the id. A document labelled twice counts twice.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, examples / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < round(share * 1_000_000))
    chosen = docs.select(id_col, F.col(text_col).alias("text")).join(bounded_broadcast(known), id_col)
    scratch = Scratch(spark, "toxicity-examples")
    chosen = scratch.keep(chosen.select("text", "label"), "chosen")
    sizes = {row["label"]: row["count"] for row in chosen.groupBy("label").count().collect()}
    if len(sizes) < 2:
        share = float(sum(sizes) if sizes else 0)
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), np.empty(0), (share - 0.5) * 2000)
    found = (chosen.mapInArrow(_count_buckets, "bucket bigint, toxic bigint, clean bigint")
             .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow())
    counts = np.zeros((2, 1 << BITS))
    for row, name in enumerate(("clean", "toxic")):
        counts[row][found.column("bucket").to_numpy()] = found.column(name).to_numpy()
    wanted = np.zeros(1 << BITS, bool)
    wanted[most_telling(counts[1], counts[0], sizes[1], sizes[0], CANDIDATES)] = True
    candidates = spark.sparkContext.broadcast(wanted)
    grams = scratch.keep(chosen.mapInArrow(lambda batches: _count_grams(candidates.value, batches),
                                           "gram bigint, toxic bigint, clean bigint")
                         .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "grams")
    # The order of most_telling, taken over a table.
    ratio = (F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("clean") + 1) / (sizes[0] + 2)))
    best = (grams.orderBy(F.desc(F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("clean"))), "gram").limit(FEATURES)
            .select("gram", ratio.alias("ratio")).toArrow())
    hashes = best.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicityModel(hashes[order], best.column("ratio").to_numpy()[order] + 1e-12, np.zeros(len(order)), 0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    @frees_memory
    def present(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((shared.value.features(t.as_py()).astype("<u2").tobytes() for t in texts), pa.binary())

    table = chosen.select("label", present(F.col("text")).alias("features")).toArrow()
    scratch.drop("chosen", "grams")
    features = [np.frombuffer(f.as_py(), "<u2") for f in table.column("features")]
    return fit_weights(model, features, table.column("label").to_numpy())


def toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """The score of a text column, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    @frees_memory
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((shared.value.score(t.as_py()) for t in texts), pa.float64())

    return score(F.col(text_col))
