"""Language identification learnt from documents with a known language.

A multinomial naive Bayes model over hashed character n-grams: every known
document adds to its language's n-gram counts, whose smoothed logarithms form a
matrix of buckets by languages (128 KB for each language) that is broadcast. A text's
scores are the product of its sparse n-gram counts and that matrix.

How well a text fits its language is the mean log-probability of its n-grams.
Texts that fit worse than every known document of about their length or longer
are in none of the known languages (:func:`fit_bounds`).

Defined results: a NULL text, one without any letter, and every text when there
is nothing to learn from, is ``und`` with score 0. Ties go to the language that
is first in alphabetical order. Every row is scored on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.grams import gram_buckets
from carelake.llm.memory import frees_memory

UNDETERMINED = "und"
GRAM_SIZES = range(1, 4)
BITS = 15
LETTER = regex.compile(r"\p{L}")
# How much worse than all known documents text in a language may fit it.
MARGIN = 0.5
_HELD = 32  # languages counted at a time within a task


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets (rows) by language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability."""
        return self.describe(text)[:2]

    def describe(self, text: str | None) -> tuple[str, float, float, int]:
        """The most probable language, its probability, the mean log-probability
        of the text's n-grams in it, and their number."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0, 0
        total, n = self.log_priors.copy(), 0
        for buckets in gram_buckets(text, GRAM_SIZES, BITS):
            n += len(buckets)
            total += np.bincount(buckets, minlength=1 << BITS) @ self.log_probabilities if len(buckets) > 1 << BITS \
                else self.log_probabilities[buckets].sum(axis=0, dtype=float)
        best = int(total.argmax())
        return (self.languages[best], float(1 / np.exp(total - total[best]).sum()),
                float(total[best] - self.log_priors[best]) / n, n)


@frees_memory
def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for language, row in counts.items():
            met = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * (len(met) + 1)), pa.array(np.append(met, -1)),
                 pa.array(np.append(row[met], docs[language]))], ["language", "bucket", "n"])

    for batch in batches:
        for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
            if language not in counts and len(counts) == _HELD:
                yield from counted()
                counts.clear()
            if language not in counts:
                counts[language], docs[language] = np.zeros(1 << BITS, np.int64), 0
            docs[language] += 1
            for buckets in gram_buckets(text.as_py() or "", GRAM_SIZES, BITS):
                counts[language] += np.bincount(buckets, minlength=1 << BITS)
    yield from counted()


def fit(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """A model learnt from all rows of ``docs`` that name a language."""
    known = docs.where(F.col(language_col).isNotNull()).select(F.col(text_col), F.col(language_col).cast("string"))
    table = (known.mapInArrow(_count_grams, "language string, bucket bigint, n bigint")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(table.column("language").to_pylist()))
    column = np.array([languages.index(x) for x in table.column("language").to_pylist()], int)
    bucket, n = table.column("bucket").to_numpy(), table.column("n").to_numpy()
    counts = np.full((1 << BITS, len(languages)), 0.5)
    np.add.at(counts, (bucket[bucket >= 0], column[bucket >= 0]), n[bucket >= 0])
    sizes = np.zeros(len(languages))
    sizes[column[bucket < 0]] = n[bucket < 0]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32),
                         np.log(sizes / max(1, sizes.sum())))


def language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """Struct of a text column's ``lang_pred`` and its ``score``, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    @frees_memory
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [shared.value.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.float64())], ["lang_pred", "score"])

    return predict(F.col(text_col))


def _level(grams: int) -> int:
    """Texts of about the same length have the same level."""
    return grams.bit_length()


def fit_bounds(docs: DataFrame, model: LanguageModel, text_col: str = "text",
               language_col: str = "lang") -> dict[str, list[tuple[int, float]]]:
    """For each language how badly text in it may fit, by level of length from the
    longest on, learnt from all rows of ``docs`` that name a language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, level bigint, fit double")
    @frees_memory
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [shared.value.describe(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([_level(r[3]) for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.float64())], ["lang_pred", "level", "fit"])

    known = docs.where(F.col(language_col).isNotNull()).select(describe(F.col(text_col)).alias("d")).select("d.*")
    bounds: dict[str, list[tuple[int, float]]] = {}
    # Four times as far below the middle as one text in twenty: a few rows that name the
    # wrong language don't move it.
    middle, low = (F.percentile_approx("fit", share, 10_000) for share in (0.5, 0.05))
    least = known.where(F.col("level") > 0).groupBy("lang_pred", "level").agg((middle - 4 * (middle - low)).alias("fit")).collect()
    for row in sorted(least, key=lambda r: -r["level"]):
        found = bounds.setdefault(row["lang_pred"], [])
        found.append((row["level"], min([row["fit"] - MARGIN] + [bound for _, bound in found[-1:]])))
    return bounds


def in_known_language(docs: DataFrame, model: LanguageModel, bounds: dict[str, list[tuple[int, float]]],
                      text_col: str = "text") -> Column:
    """Whether a text column's texts fit their most probable language."""
    shared = docs.sparkSession.sparkContext.broadcast((model, bounds))

    def fits(text: str | None) -> bool:
        model, bounds = shared.value
        name, _, fit, grams = model.describe(text)
        if name == UNDETERMINED or name not in bounds:
            return name != UNDETERMINED
        # The nearest level that is no longer than the text, or else the shortest known one.
        return fit >= next((bound for level, bound in bounds[name] if level <= _level(grams)), bounds[name][-1][1])

    @F.arrow_udf("boolean")
    @frees_memory
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fits(t.as_py()) for t in texts], pa.bool_())

    return check(F.col(text_col))
