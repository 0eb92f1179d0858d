import os

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from carelake.llm import bpe, jobs

# Made up for the test: text with special tokens, odd letters, long words.
TEXTS = [None, "", " \t\n", "It's <|endoftext|>so<|startoftext|> <|end", "ΑΣ İstanbul ǅ ẞ é", "x" * 30000,
         "12½ Ⅷ ३ 日本語 a\x1cb\x85c", "Ᲊ՘a Ɤ1", "The cat. The cat.", "The cat. The cat."]


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer_path()


def test_codec_equals_the_tokenizers_library(spark, path):
    codec = bpe.BytePairCodec(spark, path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    rows = (docs.withColumn("ids", codec.token_ids(F.col("text")))
            .withColumn("decoded", codec.decoded_text(F.col("ids")))
            .withColumn("both", codec.round_trip(F.col("text")))
            .withColumn("n", bpe.token_count(F.col("ids"))).collect())
    library = tokenizers.Tokenizer.from_file(path)
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["n"] == len(ids)
        assert tuple(row["both"]) == (row["ids"], row["decoded"])
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_every_letter_of_the_lower_planes_is_split_like_the_library(path):
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as fh:
        own = bpe.Tokenizer(fh.read())
    texts = [f"a{chr(c)}1" for c in range(0x3000)]
    for text, encoding in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == encoding.ids, ascii(text)


def test_digest_job_covers_every_document(spark, odd_dir, path):
    out = jobs.token_digest_job(spark, odd_dir, path)
    assert out.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert out.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
