"""Passwords, keys and tokens in texts, with their places.

Known forms are found by their patterns: values assigned to a telling name, access
key ids, and long hexadecimal strings. Other keys show by being random. Each long
run of key characters is tested in the encoding that its characters suggest:

* Chi-squared: do all characters of the alphabet come equally often?
* Runs: do characters change between the alphabet's halves as often as by chance?
* Serial correlation: does a character say something about the next one?

The three deviations together must be no larger than random strings show. That
alone would let words through that are too short for any test. So the string is also
held against ordinary ones, which repeat characters more and change less often between
letters and digits; both together give the chance that an ordinary string looks this
random. Among strings of about the same length, as many are reported as keep the expected share of words among them below a limit
(Benjamini and Hochberg's procedure), so short strings need more evidence where
there are many words.

Everything is built from SQL functions; texts are read once. Besides the places, one
number of each length class leaves the tasks.

Defined results: a NULL text is an empty one and has no spans. Places count characters
from 0, ends are exclusive. Repeated rows are scanned like any other, and each counts
among the tested strings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.scratch import Scratch

# What is looked for, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
NAMED_VALUE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
PATTERNS = {"assign": NAMED_VALUE, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}",
            "random": "[A-Za-z0-9+/_-]{20,}={0,2}"}

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"
# Alphabets by the strings they are inferred from; the last one takes the rest. With
# each, how often two characters of ordinary strings in it are equal, and how much more
# often three are than two pairs would be. Ordinary strings of digits are numbers.
NUMBERS = (0.1, 0.0)
TEXT = (0.065, 0.0013)
ENCODINGS = (("^[0-9]+$", DIGITS, *NUMBERS), ("^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef", *NUMBERS),
             ("^[A-Z2-7]+$", LETTERS + "234567", *TEXT),
             ("^([0-9a-z]+|[0-9A-Z]+)$", DIGITS + LETTERS.lower(), *TEXT),
             ("", LETTERS + LETTERS.lower() + DIGITS + "+/", *TEXT))
# Words, capitalised or not, and numbers; ordinary strings start one every ten characters or more.
WORD = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
CHANGES = 0.1
RANDOM_LIMIT = 16.27  # chi-squared with three degrees of freedom: 999 of 1,000 random strings are below
FALSE_SHARE = 0.05
_STEPS = 8  # levels of evidence for each halving of the chance
_TOP = 1000


def _once(value: Column, function) -> Column:
    """``function`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), function)[0]


def running_sums(numbers: Column) -> Column:
    """Sums of an array's elements up to each. They are made in pieces as long as
    the root of the array's size, since appending copies what is there."""

    def onward(start: Column, piece: Column) -> Column:
        return F.slice(F.aggregate(piece, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))),
                       2, F.size(piece))

    def pieces(values: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(values))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.ceil(F.size(values) / size).cast("int") - 1),
                           lambda i: F.slice(values, i * size + 1, size))

    zero = F.lit(0).cast("bigint")
    return F.slice(F.flatten(F.aggregate(
        _once(numbers, pieces), F.array(F.array(zero)),
        lambda done, piece: F.concat(done, F.array(onward(F.element_at(F.element_at(done, -1), -1), piece))))), 2, F.size(numbers))


def _places(text: Column, found: Column, pattern: str) -> Column:
    """Start and end of each of the strings that ``pattern`` finds."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("bigint"))
    lengths = F.transform(found, lambda f: F.length(f).cast("bigint"))
    steps = F.zip_with(gaps, lengths, lambda gap, length: gap + F.coalesce(length, F.lit(0)))
    return F.zip_with(F.slice(_once(steps, running_sums), 1, F.size(found)), lengths,
                      lambda end, length: F.struct((end - length).alias("start"), end.alias("end")))


def _without(text: Column, *chars: str) -> Column:
    """Characters of ``text`` other than ``chars``, counted."""
    return F.length(F.translate(text, "".join(chars), ""))


def _encoding(token: Column) -> Column:
    """The token's characters, its alphabet and what is ordinary in it."""
    plain = F.translate(token, "-_=", "+/")
    chosen = None
    for pattern, alphabet, pairs, triples in reversed(ENCODINGS):
        folded = F.lower(plain) if alphabet == alphabet.lower() else plain
        row = F.struct(folded.alias("token"), F.lit(alphabet).alias("alphabet"),
                       # Each character's quarter of the alphabet.
                       F.translate(folded, alphabet, "".join(str(4 * i // len(alphabet)) for i in range(len(alphabet)))).alias("quarters"),
                       (F.regexp_count(F.translate(plain, "+/", ""), F.lit(WORD)) - 1).alias("changes"),
                       F.lit(float(pairs)).alias("pairs"), F.lit(float(triples)).alias("triples"))
        chosen = row if chosen is None else F.when(plain.rlike(pattern), row).otherwise(chosen)
    return chosen


def _deviations(code: Column) -> Column:
    """``n``; how far the token is from random in three ways and how much rarer its
    characters repeat than in ordinary text, in standard deviations; and the share of
    its characters that start another word or number."""
    token, quarters = code["token"], code["quarters"]
    n, k = F.length(token).cast("double"), F.length(code["alphabet"]).cast("double")
    squares = F.aggregate(F.split(code["alphabet"], ""), F.lit(0.0),
                          lambda acc, c: acc + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    low = _without(quarters, "2", "3").cast("double")
    expected = 2 * low * (n - low) / n
    runs = (F.regexp_count(quarters, F.lit("[01]+|[23]+")) - expected - 1) / F.sqrt(
        F.greatest(F.lit(1e-9), expected * (expected - 1) / (n - 1)))
    # Quarters stand for -1.5, -0.5, 0.5 and 1.5; neighbours with equal products count together.
    products = {2.25: ("00", "33"), 0.75: ("01", "10", "23", "32"), 0.25: ("11", "22"),
                -0.25: ("12", "21"), -0.75: ("02", "20", "13", "31"), -2.25: ("03", "30")}
    serial = sum(product * F.regexp_count(quarters, F.lit("|".join(f"{a}(?={b})" for a, b in pairs)))
                 for product, pairs in products.items()) / (1.25 * F.sqrt(n - 1))
    pairs, couples = code["pairs"], n * (n - 1) / 2
    spread = F.sqrt(couples * pairs * (1 - pairs) + 2 * couples * (n - 2) * code["triples"])
    rarer = (couples * pairs - (squares - n) / 2 - 0.5) / spread
    return F.struct(n.alias("n"), uneven.alias("uneven"), runs.alias("runs"), serial.alias("serial"), rarer.alias("rarer"),
                    F.greatest(F.lit(0.0), code["changes"] / (n - 1)).alias("changes"))


def _evidence(off: Column) -> Column:
    """Class of length, and level of evidence against an ordinary word: the chance of
    one this random is at most ``2 ** (-level / 8)``. Strings that are not random have level 0."""
    distance = (F.pow(F.greatest(F.lit(0.0), off["uneven"]), F.lit(2.0)) + F.pow(off["runs"], F.lit(2.0))
                + F.pow(off["serial"], F.lit(2.0)))
    # Both chances have bounds: exp(-x * x / 2) / 2 for a normal variable above x > 0, and
    # exp(-n * divergence) for a share above the expected one in n draws.
    few = F.when(off["rarer"] > 0, F.pow(off["rarer"], F.lit(2.0)) / 2 + math.log(2)).otherwise(F.lit(0.0))
    share = F.least(F.greatest(off["changes"], F.lit(CHANGES)), F.lit(1 - 1e-9))
    often = (off["n"] - 1) * (share * F.log(share / CHANGES) + (1 - share) * F.log((1 - share) / (1 - CHANGES)))
    # The chance of two independent ones with a product this small (Fisher's method).
    level = F.floor(_STEPS * (few + often - F.log(1 + few + often)) / math.log(2))
    level = F.when(distance <= RANDOM_LIMIT, F.least(level, F.lit(_TOP))).otherwise(F.lit(0))
    return F.struct(F.floor(2 * F.log2(off["n"])).cast("int").alias("size"), level.cast("int").alias("level"))


def _least_levels(tested: DataFrame, share: float) -> dict[int, int]:
    """For each class of length the least level at which at most ``share`` of the
    strings reported are expected to be words."""
    counts = tested.groupBy("size", "level").count()  # at most 1,001 levels in each of few classes
    of_size = Window.partitionBy("size")
    above = F.sum("count").over(of_size.orderBy(F.desc("level")))
    expected = F.sum("count").over(of_size) * F.pow(F.lit(2.0), -F.col("level") / _STEPS)
    kept = counts.select("size", "level", (expected <= share * above).alias("kept")).where("kept AND level > 0")
    return {r["size"]: r["level"] for r in kept.groupBy("size").agg(F.min("level").alias("level")).collect()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = FALSE_SHARE) -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``(start, kind, end)``
    ordered by start and then as in :data:`KINDS`. The result is stored under the
    session's checkpoint folder."""
    text = F.col("text")
    found = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .select("id", "text", *[F.regexp_extract_all(text, F.lit(PATTERNS[k]), F.lit(0)).alias(k) for k in KINDS]))
    spans = found.select("id", *[F.when(F.size(k) > 0, F.zip_with(
        _places(text, F.col(k), PATTERNS[k]), k,
        lambda place, token: F.struct(place["start"].alias("start"), place["end"].alias("end"), token.alias("token"))))
        .alias(k) for k in KINDS])

    def step(result: str, function, source: str) -> Column:
        return F.transform("random", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                        function(s[source]).alias(result)))

    spans = spans.withColumn("random", step("code", _encoding, "token"))
    spans = spans.withColumn("random", step("off", _deviations, "code"))
    spans = spans.withColumn("random", step("evidence", _evidence, "off"))
    value = lambda s: F.regexp_extract(s["token"], NAMED_VALUE, 1)
    spans = spans.withColumn("assign", F.filter("assign", lambda s: F.length(value(s)) >= LEAST_VALUE))
    spans = Scratch(docs.sparkSession, "secret-scan").keep(spans.select(
        "id", *[F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in KINDS[:-1]],
        "random"), "spans")

    least = _least_levels(spans.select(F.explode("random.evidence").alias("e")).select("e.*"), share)
    enough = F.create_map(*[F.lit(x) for pair in (least or {-1: 0}).items() for x in pair])
    spans = spans.withColumn("random", F.filter("random", lambda s: s["evidence"]["level"] >= F.element_at(enough, s["evidence"]["size"])))
    ranked = [F.transform(F.coalesce(k, F.array()), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))) for rank, k in enumerate(KINDS)]
    names = F.array(*[F.lit(k) for k in KINDS])
    return spans.select(F.col("id").alias(id_col), F.transform(F.array_sort(F.concat(*ranked)), lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["rank"]).alias("kind"), s["end"].alias("end"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
