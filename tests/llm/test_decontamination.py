import re

from pyspark.sql import functions as F

from carelake.llm import decontamination, jobs

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def by_brute_force(text, items, window):
    words = WORD.findall(lowered(text))
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall(lowered(item))
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at:at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found - {"None"})


# Made up for the test.
ITEMS = [(1, "One two three four five six"), (10, "four FIVE six seven"), (2, "É-7 ok"), (3, None), (4, "..."),
         (None, "no id here"), (1, "One two three four five six")]
DOCS = [(1, "zero one, two three four! five six seven eight"), (2, None), (3, ""), (4, "?!"), (5, "É 7 OK; é 7 ok"),
        (6, "aa no id here bb"), (7, "one two three"), (7, "one two three"), (None, "x four five six y " * 3000)]


def test_matches_equal_brute_force_with_one_and_several_automata(spark):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string").withColumn("matches", F.lit("clash"))
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    for block_bytes in (1_000_000, 40):
        rows = decontamination.benchmark_matches(docs, items, window=3, block_bytes=block_bytes).collect()
        assert len(rows) == len(DOCS)
        for row in rows:
            got = row["matches"]
            assert (got["n_words"], got["n_hit"], got["item_ids"]) == by_brute_force(row["text"], ITEMS, 3)
            assert sum(s["n_words"] for s in got["spans"]) == got["n_hit"]
            for span in got["spans"]:
                part = row["text"][span["start"]:span["end"]]
                assert WORD.findall(lowered(part)) == \
                    WORD.findall(lowered(row["text"]))[span["first_word"]:span["first_word"] + span["n_words"]]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert decontamination.benchmark_matches(docs.limit(0), items).count() == 0
    rows = decontamination.benchmark_matches(docs, items.limit(0)).collect()
    assert {r["matches"]["n_hit"] for r in rows} == {0}


def test_report_on_odd_tables(spark, odd_dir):
    out = jobs.decontamination_report_job(spark, odd_dir)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").limit(15).collect()
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    rows = {(r["doc_id"], r["n_words"], r["n_hit"], r["n_items"]) for r in out.collect()}
    for doc in docs:
        n_words, n_hit, found = by_brute_force(doc["text"], items, decontamination.WINDOW)
        assert (doc["doc_id"], n_words, n_hit, len(found)) in rows
