"""Graded quality of documents, learnt from rated examples.

Ratings are ordered grades, so one set of text weights is shared by all grades
and only ordered thresholds tell them apart: the chance of a grade above ``k``
is ``sigmoid(weights . text - threshold[k])``, with rising thresholds. That
gives every text an expected grade and, for selection, the probability of each
grade or better.

A text's features are the frequencies of its hashed words, of words that repeat
the one before, and of short runs of character classes (letters by case,
digits, white space, other signs as they are), which tell prose from junk.

Defined results: NULL and empty texts have no features and are graded by the
thresholds alone. Without examples all chances are 0; grades without examples
are never expected. Every row is graded on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.linear import minimise, sigmoid
from carelake.llm.words import word_hashes
from carelake.operators.joins import bounded_broadcast

WORD_BITS = 15
CLASS_BITS = 12
FEATURES = (1 << WORD_BITS) + (1 << CLASS_BITS) + 1
# Rated documents that a model is fitted on, about; with more, an even sample
# by a hash of their ids is taken.
EXAMPLES = 10_000

_CLASS = np.arange(256, dtype=np.uint32)
_CLASS[[9, 10, 11, 12, 13]] = 32
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 48, 65, 97, 97


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their values, which have length one."""
    words = word_hashes(text)
    if not len(words):
        return np.empty(0, np.int64), np.empty(0)
    kinds = _CLASS[np.frombuffer(text.encode("utf-8"), np.uint8)]
    kinds = kinds[np.r_[True, (kinds[1:] != kinds[:-1]) | (kinds[1:] != 97)]]  # a run of small letters is one sign
    runs = np.zeros(max(0, len(kinds) - 2), np.uint32)
    for offset in range(3):
        runs = runs * np.uint32(0x01000193) + kinds[offset:offset + len(runs)]
    parts = [np.bincount((words >> np.uint64(64 - WORD_BITS)).astype(np.int64), minlength=1 << WORD_BITS),
             np.bincount((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - CLASS_BITS), minlength=1 << CLASS_BITS),
             [np.count_nonzero(words[1:] == words[:-1])]]
    values = np.concatenate([np.sqrt(np.asarray(p) / max(1, n)) for p, n in zip(parts, (len(words), len(runs), len(words)))])
    present = np.flatnonzero(values)
    return present, values[present] / np.linalg.norm(values[present])


@dataclass
class QualityModel:
    """Shared weights, and a threshold between each grade and the next."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, text: str | None) -> np.ndarray:
        """The probability of each grade from 1 on, or a better one."""
        features, values = text_features(text)
        return sigmoid(values @ self.weights[features] - self.thresholds)


def fit_grades(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, n_grades: int,
               penalty: float = 1e-5, steps: int = 200) -> QualityModel:
    """Maximum likelihood weights and thresholds. ``grades`` run from 0."""
    n = len(grades)
    doc = np.repeat(np.arange(n), [len(f) for f, _ in features])
    feature = np.concatenate([f for f, _ in features])
    values = np.concatenate([v for _, v in features])
    above = (grades[:, None] > np.arange(n_grades - 1)[None, :]).astype(float)
    start = np.zeros(FEATURES + n_grades - 1)
    start[FEATURES + 1:] = np.log(0.5)

    def thresholds(at: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(at[FEATURES], np.exp(at[FEATURES + 1:])))  # rising, whatever the parameters

    def slope(at: np.ndarray) -> np.ndarray:
        text = np.bincount(doc, values * at[feature], n)
        over = np.hstack([np.ones((n, 1)), sigmoid(text[:, None] - thresholds(at)), np.zeros((n, 1))])
        rows = np.arange(n)
        upper, lower = over[rows, grades], over[rows, grades + 1]
        share = np.maximum(upper - lower, 1e-12)
        by_text = -(upper * (1 - upper) - lower * (1 - lower)) / share / n
        by_threshold = np.zeros((n, n_grades + 1))
        by_threshold[rows, grades] += upper * (1 - upper) / share / n
        by_threshold[rows, grades + 1] -= lower * (1 - lower) / share / n
        steps_up = by_threshold.sum(axis=0)[1:-1][::-1].cumsum()[::-1]
        steps_up[1:] *= np.exp(at[FEATURES + 1:])
        return np.append(np.bincount(feature, values * by_text[doc], FEATURES) + penalty * at[:FEATURES], steps_up)

    at = minimise(slope, start, steps, 0.5)
    return QualityModel(at[:FEATURES], thresholds(at))


def fit(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text",
        grade_col: str = "grade", examples: int = EXAMPLES) -> QualityModel:
    """A model learnt from ``ratings``, joined on the id: whole numbers from 0 to
    ``n_grades - 1``; other ratings are left out. Each rating counts once."""
    spark = docs.sparkSession
    rated = (ratings.where(F.col(grade_col).isin(*range(n_grades)))
             .select(F.col(id_col), F.col(grade_col).cast("int").alias("grade")))
    share = min(1.0, examples / max(1, rated.count()))
    rated = rated.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < round(share * 1_000_000))

    @F.arrow_udf("features array<int>, counts array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [text_features(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                              pa.array([r[1] for r in rows], pa.list_(pa.float32()))],
                                             ["features", "counts"])

    table = (docs.select(id_col, F.col(text_col).alias("text")).join(bounded_broadcast(rated), id_col)
             .select("grade", features("text").alias("f")).select("grade", "f.*").toArrow())
    if not len(table):
        return QualityModel(np.zeros(FEATURES), np.full(n_grades - 1, np.inf))
    found = [(f.values.to_numpy().astype(np.int64), v.values.to_numpy().astype(float))
             for f, v in zip(table.column("features"), table.column("counts"))]
    return fit_grades(found, table.column("grade").to_numpy().astype(int), n_grades)


def grade_chances(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """An array of the probabilities of each grade from 1 on, or a better one;
    their sum is the expected grade."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def chances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.chances(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return chances(F.col(text_col))
