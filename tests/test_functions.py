"""Column expressions on edge values."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import (code_to_string, load_timestamp, pad_code, percentage, provider_name,
                                provider_type, zero_fill, zip5)


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


def test_pad_and_zero_fill(spark):
    assert one(spark, pad_code("c"), 1234567, "c bigint") == "12345"
    assert one(spark, zero_fill("c"), 1234567, "c bigint") == "1234567"
    assert one(spark, pad_code("c"), 501, "c bigint") == "00501"
    assert one(spark, zero_fill("c"), 501, "c bigint") == "00501"
    assert one(spark, pad_code("c"), None, "c bigint") is None
    assert one(spark, zero_fill("c"), None, "c bigint") is None


def test_zip5_counts_characters_and_keeps_short_values(spark):
    assert one(spark, zip5("c"), "021391234", "c string") == "02139"
    assert one(spark, zip5("c"), "2139", "c string") == "2139"
    assert one(spark, zip5("c"), "", "c string") == ""
    assert one(spark, zip5("c"), "ÄÖÜabc", "c string") == "ÄÖÜab"
    assert one(spark, zip5("c"), None, "c string") is None


def test_code_to_string(spark):
    assert one(spark, code_to_string("c"), 1000000001, "c bigint") == "1000000001"


def test_provider_type_is_exact(spark):
    df = spark.createDataFrame([(c,) for c in ("1", "2", None, " 1", "1.0", "I", "9")], "e string")
    got = [r[0] for r in df.select(provider_type("e")).collect()]
    assert got == ["Individual", "Organization", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_provider_name_keeps_parts_whole(spark):
    df = spark.createDataFrame([("1", " Ana ", "Reed", None), ("1", None, "Cho", None),
                                ("2", "x", "y", "Bay, \"Clinic\""), (None, "A", "B", "Org")],
                               "e string, f string, l string, o string")
    got = [r[0] for r in df.select(provider_name("e", "f", "l", "o")).collect()]
    assert got == [" Ana  Reed", None, "Bay, \"Clinic\"", "Org"]


def test_percentage_rounds_in_doubles(spark):
    df = spark.createDataFrame([(23, 4000), (1, 3), (2, 3), (1, 0), (None, 5), (5, None)],
                               "p bigint, t bigint")
    got = [r[0] for r in df.select(percentage("p", "t")).collect()]
    assert got == [0.57, 33.33, 66.67, None, None, None]
    assert df.select(percentage("p", "t", 1)).first()[0] == 0.6


def test_load_timestamp(spark):
    stamp = dt.datetime(2025, 3, 9, 12, 30, tzinfo=dt.timezone.utc)
    got = spark.range(3).select(load_timestamp(stamp).alias("t"),
                                F.unix_micros(load_timestamp(stamp)).alias("us")).collect()
    assert {r["us"] for r in got} == {int(stamp.timestamp() * 1_000_000)}
    now = spark.range(50).repartition(4).select(load_timestamp().alias("t")).distinct().count()
    assert now == 1
