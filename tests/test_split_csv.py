"""Files read in splits give the rows that were written, line breaks included."""

import csv
import os
import random

import pytest

from carelake.sources.csv import csv_scan
from carelake.sources.release import PROVIDER_TYPES, load_providers
from carelake.sources.split_csv import csv_records, split_csv_scan
from tests.compare import spark_rows


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(path, header, rows, end="\n"):
    with open(path, "w", newline="") as out:
        csv.writer(out, lineterminator=end, quoting=csv.QUOTE_MINIMAL).writerows([header, *rows])


def made_up_rows(n, seed):
    rng = random.Random(seed)
    bits = ["\n", '"', ",", " ", "a", "é", "\n\n", '""', "word", "x" * 40]
    value = lambda: "".join(rng.choice(bits) for _ in range(rng.choice([0, 1, 3, 9, 60 if rng.random() < 0.1 else 2])))
    return [(str(i), value(), value()) for i in range(n)]


def test_rows_equal_those_written(spark, scratch, small_splits):
    for i, end in enumerate(("\n", "\r\n", "\n")):
        write(os.path.join(scratch, f"{i}.csv"), ["id", "a b", 'two\nlines, "c"'], made_up_rows(120, i), end)
    read = split_csv_scan(spark, scratch)
    assert csv_records(spark, scratch)[0].rdd.getNumPartitions() > 20
    assert read.columns == ["id", "a b", 'two\nlines, "c"']
    written = [tuple(v or None for v in row) for i in range(3) for row in made_up_rows(120, i)]
    assert sorted(map(tuple, read.collect()), key=repr) == sorted(written, key=repr)
    one = os.path.join(scratch, "0.csv")
    assert spark_rows(split_csv_scan(spark, one)) == spark_rows(csv_scan(spark, one, multi_line=True).toDF(*read.columns))


def test_columns_are_found_by_header(spark, scratch, small_splits):
    write(os.path.join(scratch, "1.csv"), ["a", "b"], [("1", "x\ny"), ("2", "")])
    write(os.path.join(scratch, "2.csv"), ["b", "c", "a"], [("z", "C", "3")])
    write(os.path.join(scratch, "3.csv"), ["a", "b"], [])
    assert sorted(map(tuple, split_csv_scan(spark, scratch).select("a", "b", "c").collect())) == [
        ("1", "x\ny", None), ("2", None, None), ("3", "z", "C")]


def test_provider_releases_are_loaded_with_all_columns(spark, scratch):
    # Rows made up for the test; some have an id or a date that is none.
    header = ["last_update_date", "NPI", "Provider First Name", "unknown", "taxonomy_switch_2"]
    rows = [("2025-03-09T01:02:03.000004Z", "0012", ' a "b",\nc ', "?", "Y"), ("", "", "", "", ""), ("", "", "x", "", ""),
            ("soon", "13", "late", "", ""), ("2025-03-09", "1.5", "half", "", ""), ("2025-02-30", "", "no day", "", "")]
    write(os.path.join(scratch, "p.csv"), header, rows)
    for _ in range(2):  # a second load replaces the first
        loaded, kept_back = load_providers(spark, scratch + "/p.csv", scratch + "/registry")
        assert loaded.dtypes == list(PROVIDER_TYPES.items())
        got = loaded.select("npi", "provider_first_name", "taxonomy_switch_2", "practice_state", loaded["last_update_date"].cast("string"))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted([
            (12, ' a "b",\nc ', "Y", None, "2025-03-09 01:02:03.000004"), (None, None, None, None, None),
            (None, "x", None, None, None)], key=repr)
        assert sorted((r["npi"] or "", r["last_update_date"]) for r in kept_back.collect()) == [
            ("", "2025-02-30"), ("1.5", "2025-03-09"), ("13", "soon")]
