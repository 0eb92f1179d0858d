"""Prepare a training corpus from the ``documents`` table, stage by stage.

Each stage takes ``(spark, docs, input_dir)`` and works on all documents that the
one before it kept; ``input_dir`` holds the tables that stages learn from or
compare with (``labels`` and ``benchmark``). All but the last return the columns
of ``docs``. Missing texts are treated as empty ones.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/training")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, decontamination, jaccard, language, toxicity
from carelake.llm.jobs import tokenizer_path
from carelake.llm.scratch import Scratch
from carelake.sources.tables import read_raw_table


TOKEN_COLUMNS = ("n_tokens", "ids", "decoded")


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, judged from all labels."""
    model = toxicity.fit(docs, read_raw_table(spark, input_dir, "labels"))
    return docs.where(toxicity.toxicity(docs, model) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters and those
    that fit none of the languages go."""
    model = language.fit(docs)
    return docs.where(language.in_known_language(docs, model, language.fit_bounds(docs, model)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group that shares most five-word shingles."""
    return jaccard.without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    found = decontamination.benchmark_matches(docs.select(F.struct("*").alias("row"), "text"),
                                              read_raw_table(spark, input_dir, "benchmark"))
    return found.where("matches.n_hit = 0").select("row.*")


def add_tokens(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents with their packed token ``ids``, ``n_tokens``, and ``decoded``,
    the text as a model that reads the tokens gets it. Columns of these names are replaced."""
    codec = bpe.BytePairCodec(spark, tokenizer_path())
    coded = docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c not in TOKEN_COLUMNS]).alias("row"), codec.round_trip(F.col("text")).alias("coded"))
    return coded.select("row.*", bpe.token_count(F.col("coded.ids")).alias("n_tokens"), "coded.ids", "coded.decoded")


STAGES = [("toxicity", drop_toxic), ("language", drop_unknown_language), ("near copies", drop_near_copies),
          ("benchmark passages", drop_benchmark_passages), ("tokens", add_tokens)]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``input_dir``. Each stage's result
    is written under the session's checkpoint folder and read by the next one."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs, last = read_raw_table(spark, input_dir, "documents"), None
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        docs = scratch.keep(stage(spark, docs, input_dir), name)
        if last:
            scratch.drop(last)
        last = name
    return docs
