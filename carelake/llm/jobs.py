"""Runnable corpus jobs: each reads tables from a folder and returns a result.

Every job takes ``(spark, input_dir)``. The folder holds Parquet tables named
``<table>.parquet``: ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html). Jobs work on
whole tables and return one row per input row unless they say otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (bpe, decontamination, embeddings, html, jaccard, language, language_model, quality, secret_scan,
                          toxicity, vector_codes, warc)
from carelake.llm.scratch import Scratch
from carelake.sources.tables import read_raw_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def fold(folds: int, id_col: str = "doc_id"):
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def decontamination_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    docs = read_raw_table(spark, input_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(docs, read_raw_table(spark, input_dir, "benchmark"))
    items = F.col("matches.item_ids")
    return found.select("doc_id", "matches.n_words", "matches.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("matches.n_hit") > 0).alias("contaminated"), "matches.spans")


def token_digest_job(spark: SparkSession, input_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text
    they decode to, so that a stored encoding can be checked against its source."""
    codec = bpe.BytePairCodec(spark, tokenizer or tokenizer_path())
    docs = read_raw_table(spark, input_dir, "documents")
    return (docs.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
            .select("doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def similar_documents_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    docs = read_raw_table(spark, input_dir, "documents")
    return (jaccard.similar_documents(docs, size=4, percent=85)
            .select("doc_id", "n_shingles", "component_id"))


def language_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The predicted language of every document. A fifth of the documents is
    held out of what the model learns from."""
    docs = read_raw_table(spark, input_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(fold(5) != 0))
    return (docs.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"),
                        language.language(docs, model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def toxicity_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The toxicity score of every document. The labels of a fifth of the
    documents are held out of what the model learns from."""
    docs = read_raw_table(spark, input_dir, "documents").select("doc_id", "text")
    labels = read_raw_table(spark, input_dir, "labels")
    model = toxicity.fit(docs, labels.where(fold(5) != 0))
    return (docs.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"),
                        toxicity.toxicity(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def archive_pages_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store all pages as web archives with one gzip member per record, and
    return the index that is read from them. The files stay under the session's
    checkpoint folder."""
    scratch = Scratch(spark, "page-archives")
    root = scratch.root
    warc.write_archives(read_raw_table(spark, input_dir, "pages"), f"{root}/raw")
    warc.normalise_archives(spark, f"{root}/raw", f"{root}/archives")
    scratch.drop("raw")
    return warc.index_archives(spark, f"{root}/archives", f"{root}/index").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file", "offset", "length")


def page_text_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html.main_text(read_raw_table(spark, input_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_embeddings_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embeddings of equal labels that point almost the same way, in groups."""
    return embeddings.near_duplicates(read_raw_table(spark, input_dir, "embeddings"))


def quality_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The expected grade of every document and its chance of the best one.
    Documents are rated 0 for poor text, 1 for good but toxic text and 2 for good
    text; the ratings of a fifth of them are held out."""
    docs = read_raw_table(spark, input_dir, "documents").select("doc_id", "text")
    labels = read_raw_table(spark, input_dir, "labels")
    ratings = labels.select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    model = quality.fit(docs, ratings.where(fold(5) != 0), 3)
    return (docs.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"),
                        quality.grade_chances(docs, model).alias("chances"))
            .select("doc_id", "held_out", F.expr("chances[0] + chances[1]").alias("expected_grade"),
                    F.expr("chances[0]").alias("acceptable"), F.expr("chances[1]").alias("best")))


def language_model_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """How probable every document is to a language model and to a unigram
    baseline. A seventh of the documents is held out of what they learn from."""
    docs = read_raw_table(spark, input_dir, "documents").select("doc_id", "text")
    marked = docs.select("doc_id", F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out"), "text")
    return language_model.score_texts(marked, docs.where(fold(7) != 2))


def secret_spans_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document: how many have a known form,
    a digest of where these are, and the places of all."""
    found = secret_scan.find_secrets(read_raw_table(spark, input_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def vector_codes_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, what it loses, and a digest of
    the codebooks that the codes refer to."""
    found = vector_codes.compress(read_raw_table(spark, input_dir, "embeddings"))
    numbers = [] if found.codebooks is None else found.codebooks.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    return (vector_codes.with_label_error(found.codes)
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
