import os

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import jobs, quality


def test_grades_are_learnt_in_order(spark):
    # Made up for the test: better texts have more good words.
    rng = np.random.default_rng(1)
    docs = [(i, " ".join(["good"] * (i % 4) * 3 + ["bad"] * (3 - i % 4) * 3 + [f"w{rng.integers(50)}" for _ in range(9)]))
            for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id int, text string").withColumn("grade", F.lit("clash"))
    ratings = spark.createDataFrame([(i, i % 4) for i in range(300)] + [(301, 9), (302, None), (None, 1)],
                                    "doc_id int, grade int")
    model = quality.fit(table, ratings, 4)
    assert (np.diff(model.thresholds) > 0).all()
    rows = table.where("doc_id >= 300").select("doc_id", quality.grade_chances(table, model).alias("p")).collect()
    assert all(abs(sum(r["p"]) - r["doc_id"] % 4) < 0.5 and sorted(r["p"], reverse=True) == r["p"] for r in rows)


def test_odd_texts_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "a"), (4, "a"), (5, "É! " * 50000)], "doc_id int, text string")
    ratings = spark.createDataFrame([(4, 1)], "doc_id int, grade int")
    for known in (ratings, ratings.limit(0)):
        rows = docs.select(quality.grade_chances(docs, quality.fit(docs, known, 3)).alias("p")).collect()
        assert len(rows) == 6 and all(len(r["p"]) == 2 and 0 <= min(r["p"]) <= max(r["p"]) <= 1 for r in rows)


def test_held_out_junk_is_graded_low(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = (jobs.quality_report_job(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .select("quality", "expected_grade").collect())
    right = sum((r["expected_grade"] >= 1) == (r["quality"] == 1) for r in rows)
    assert right > 0.97 * len(rows)
