import random
import re
import string

from pyspark.sql import functions as F

from carelake.llm import secret_scan

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known_forms(text):
    """Spans of the known forms, from Python's expressions."""
    text = text or ""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(out))


def made_up_texts():
    """Texts with invented credentials."""
    rng = random.Random(9)
    bits = ["password", "TOKEN", "Api_Key", "apikey", "secret", "=", ":", " = ", '" : "', "'", "\n", " ", "é😀", "AKIA", "word",
            "0f" * 12, "ABCDEFGHIJKLMNOP", "AKIA7", "deadbeef", "x=1", "_.-", "abcdef", "12345", "passwd:short"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(300)]
    return texts + [None, "", "secret: token: abcdefgh", "token=token=abcdef", "a" * 30, " ".join(["token=abcdefg"] * 3000),
                    "AKIA" * 20 + " " + "f" * 100_000]


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("spans", F.lit(1))
    found = secret_scan.find_secrets(docs)
    return {r["doc_id"]: r for r in found.select(
        "doc_id", "spans", secret_scan.listed(F.filter("spans", lambda s: s["kind"] != "random")).alias("known")).collect()}


def test_known_forms_equal_python_expressions(spark):
    texts = made_up_texts()
    found = scan(spark, texts)
    assert [found[i]["known"] for i in range(len(texts))] == [known_forms(t) for t in texts]


def test_random_strings_are_found_and_words_left_alone(spark):
    rng = random.Random(1)
    alphabets = [string.ascii_letters + string.digits + "+/", string.ascii_uppercase + "234567",
                 string.ascii_lowercase + string.digits, "0123456789ABCDEF"]
    syllables = "tion heit keit the ing er lich ou an re qu ment ver ab st".split()

    def word():
        return "".join(rng.choice(syllables) for _ in range(9))

    def key(i):  # made up for the test
        return "".join(rng.choice(alphabets[i % 4]) for _ in range(rng.choice([32, 40, 64])))

    texts, keys = [], []
    for i in range(400):
        keys.append(key(i))
        texts.append(f"{word()} see é {keys[-1]}, {word()} {'-' * 30} /usr/{word()}/{word()} {'0123456789' * 3}")
    found = scan(spark, texts)
    reported = [texts[i][s["start"]:s["end"]] for i in range(400) for s in found[i]["spans"] if s["kind"] == "random"]
    long = {k for k in keys if len(k) >= 40}
    assert len(long & set(reported)) >= 0.97 * len(long)
    assert len(set(reported) & set(keys)) >= 0.85 * len(keys)
    assert len(set(reported) - set(keys)) <= 0.05 * len(reported)


def test_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert secret_scan.find_secrets(docs).count() == docs.count()
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
