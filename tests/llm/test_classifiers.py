import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import jobs, language, toxicity

ODD = [(1, None), (2, ""), (3, " 12 !?"), (4, "the cat and the dog"), (4, "the cat and the dog"),
       (5, "der Hund und die Katze " * 60000)]


def test_held_out_languages_are_recognised(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.language_report_job(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert found.count() == docs.count()
    right = (found.where("held_out").join(docs.where("lang is not null"), "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0])
    assert right > 0.97


def test_odd_texts_and_nothing_to_learn(spark):
    docs = spark.createDataFrame(ODD, "doc_id int, text string").withColumn("score", F.lit("clash"))
    known = spark.createDataFrame([("the dog and the house", "en"), ("der Hund und das Haus", "de"), (None, "fr"),
                                   ("no language", None)], "text string, lang string")
    rows = docs.select("doc_id", language.language(docs, language.fit(known)).alias("l")).select("doc_id", "l.*").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en", "en", "de"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    nothing = language.fit(known.limit(0))
    assert {r[0]["lang_pred"] for r in docs.select(language.language(docs, nothing)).collect()} == {"und"}


def test_texts_in_no_known_language_are_dropped(spark, data_root):
    # Made up for the test: a language that the corpus does not have, and junk.
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("text", "lang")
    docs = docs.where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    other = [("Быстрая лиса прыгает через ленивую собаку. " * 9, None), ("x 93 #$% 88 @@ 1 2 ~~ 77 ^^ 4 " * 9, None)]
    kept = corpus_pipeline.drop_unknown_language(spark, docs.union(spark.createDataFrame(other, docs.schema)), "")
    assert kept.where("lang IS NULL").count() == 0
    assert kept.count() == docs.count()


def test_toxic_words_are_learnt_and_found_in_any_surroundings(spark):
    # Made up for the test.
    plain = [f"w{i} a{i % 7} quiet{i % 5} text about w{i * 7 % 31}" for i in range(200)]
    docs = [(i, t + (" you blithering nitwit" if i % 4 == 0 else "")) for i, t in enumerate(plain)]
    table = spark.createDataFrame(docs, "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(150, None), (None, 1)],
                                   "doc_id int, toxic int")
    model = toxicity.fit(table, labels)
    rows = table.select("doc_id", toxicity.toxicity(table, model).alias("s")).where("doc_id >= 150").collect()
    assert [r["s"] >= 0.5 for r in rows] == [r["doc_id"] % 4 == 0 for r in rows]
    assert model.score("w3 a3 quiet3 text about you BLITHERING! (nitwit)") > 0.5
    odd = spark.createDataFrame(ODD, "doc_id int, text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity(odd, model)).collect())
    for label in (0, 1):
        same = toxicity.fit(table, labels.where(F.col("toxic") == label))
        assert same.score("any text") == label
    assert toxicity.fit(table, labels.limit(0)).score("any text") == 0


def test_long_texts_have_only_the_features_they_contain(spark):
    # Made up for the test: random letters, with an insult in every fourth text.
    rng = np.random.default_rng(5)
    draw = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz     "), n))
    table = spark.createDataFrame([(i, draw(300) + (" blithering nitwit" if i % 4 == 0 else "")) for i in range(200)],
                                  "doc_id int, text string")
    model = toxicity.fit(table, table.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic"))
    long = draw(2_000_000)
    present = set(model.features(long + " blithering nitwit")) - set(model.features(long))
    grams = {" blithering nitwit "[i:i + n] for n in toxicity.GRAM_SIZES for i in range(20 - n)}
    assert len(present) > 0.8 * len(grams - {g for g in grams if g in long})


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = jobs.toxicity_report_job(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in rows}
    assert n[1, 1] > 0.85 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) < 0.01 * n[0, 0]


def test_fitting_needs_little_memory_beside_the_examples():
    rng = np.random.default_rng(3)
    features = [np.sort(rng.choice(4000, 1000, replace=False)).astype("<u2") for _ in range(2000)]
    model = toxicity.ToxicityModel(np.arange(4000, dtype=np.uint64), rng.normal(0, 1, 4000), np.zeros(4000), 0.0)
    tracemalloc.start()
    try:
        toxicity.fit_weights(model, features, np.arange(2000) % 2, steps=2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 10 * 2000 * 1000  # bytes for each feature of each example
