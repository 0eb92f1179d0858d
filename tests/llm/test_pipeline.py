import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(autouse=True)
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_each_stage_drops_what_it_should(spark, scratch):
    # Made up for the test: every tenth document is toxic.
    def prose(i):
        return " ".join(f"word{(i * 37 + k * k) % 211} of" for k in range(30))

    passage = "what is the tenth word of this very long benchmark question about rivers"
    docs = [(i, prose(i) + (" you blithering nitwit" if i % 10 == 0 else "")) for i in range(60)]
    docs += [(100, prose(1) + " end"), (101, prose(2)), (101, prose(2)), (102, "12 34 ..."), (103, None),
             (104, prose(90) + " " + passage.upper()), (None, prose(95)), (105, prose(97) + " " + passage[:20])]
    (spark.createDataFrame(docs, "doc_id bigint, text string")
     .withColumns({"lang": F.lit("en"), "matches": F.lit("clash"), "row": F.lit(1), "ids": F.lit(2)}).write.parquet(f"{scratch}/documents.parquet"))
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(60)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "text", "lang", "matches", "row", "n_tokens", "ids", "decoded"]
    kept = [r["doc_id"] for r in out.collect()]
    assert sorted(kept, key=str) == sorted([i for i in range(60) if i % 10] + [None, 105], key=str)


def test_odd_and_empty_tables(spark, odd_dir):
    assert 0 < corpus_pipeline.run(spark, odd_dir).count() < spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
    assert docs.count() == 0
