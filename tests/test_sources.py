"""Round trips of every source and sink in fresh folders."""

import os

from pyspark.sql import functions as F

from carelake.plans.profiling import table_inventory
from carelake.sources import csv, parquet, workbooks
from tests.compare import normalized, spark_rows
from tests.xlsx import write_workbook

# Made-up provider-like rows with commas, doubled quotes, edge blanks and leading zeros.
TRICKY = [
    ("007", "Bay, \"North\" Clinic", "  padded  ", "x"),
    ("0100", "", None, "y"),
    ("42", "plain", "tail ", None),
]
TRICKY_SCHEMA = "code string, name string, note string, extra string"


def test_csv_sink_round_trip_keeps_text_whole(spark, scratch):
    df = spark.createDataFrame(TRICKY, TRICKY_SCHEMA)
    uri = os.path.join(scratch, "out") + "/"
    assert csv.csv_sink(df, uri) == 3
    assert csv.csv_sink(df, uri) == 3  # a rewrite replaces, never appends
    back = csv.read_csv_text(spark, uri, df.columns)
    assert spark_rows(back) == normalized([
        ("007", "Bay, \"North\" Clinic", "  padded  ", "x"),
        ("0100", None, None, "y"),
        ("42", "plain", "tail ", None)])


def test_csv_scan_selects_by_header_and_keeps_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w") as fh:
        fh.write('extra,NPI,Provider Name\n')
        fh.write('1,0012,"Smith, ""Jo"""\n')
        fh.write('2,0034,""\n')
    df = csv.csv_scan(spark, path)
    got = spark_rows(df.select(F.col("`Provider Name`"), "NPI"))
    assert got == normalized([('Smith, "Jo"', "0012"), (None, "0034")])
    assert csv.csv_scan(spark, path, n_rows=1).count() == 1


def test_csv_scan_lenient_nulls_late_values_that_do_not_parse(spark, scratch):
    path = os.path.join(scratch, "lenient.csv")
    with open(path, "w") as fh:
        fh.write("id,ratio,label\n")
        for i in range(20):
            fh.write(f"{i},{i / 4},row{i}\n")
        fh.write("oops,0.5,late\n")
    df = csv.csv_scan_lenient(spark, path, infer_rows=20)
    assert dict(df.dtypes) == {"id": "bigint", "ratio": "double", "label": "string"}
    rows = {r["label"]: r for r in df.collect()}
    assert len(rows) == 21 and rows["late"]["id"] is None and rows["late"]["ratio"] == 0.5


def test_sample_export_orders_and_round_trips(spark, scratch):
    df = spark.createDataFrame([(3, " a "), (1, 'q"uote'), (2, None), (None, "z")], "k bigint, v string")
    back = csv.sample_export(df, os.path.join(scratch, "sample"), n=3,
                             order_by=[F.asc_nulls_last("k")])
    assert [tuple(r) for r in back.collect()] == [("1", 'q"uote'), ("2", None), ("3", " a ")]
    assert csv.sample_export(df.limit(0), os.path.join(scratch, "empty"), n=3).count() == 0


def test_parquet_sink_replaces_and_scan_reads_partitioned_folder(spark, scratch):
    df = spark.createDataFrame([("1", "CA", "x"), ("2", " CA", "y"), ("3", None, "z"), ("4", "ca", "é")],
                               "id string, state string, note string")
    loc = parquet.parquet_sink(df, os.path.join(scratch, "ds") + "///")
    assert not loc.endswith("/")
    parquet.parquet_sink(df, loc)
    assert spark.read.parquet(loc).count() == 4
    folder = os.path.join(scratch, "parts")
    df.repartition(2).write.partitionBy("state").parquet(folder)
    with open(os.path.join(folder, "README.txt"), "w") as fh:
        fh.write("not parquet\n")
    back = parquet.parquet_scan(spark, folder + "/", schema=df.schema, columns=df.columns)
    assert back.columns == df.columns
    assert spark_rows(back) == spark_rows(df)


def test_workbooks_align_by_header(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    write_workbook(os.path.join(folder, "a.xlsx"),
                   [["ZIP", "COUNTY", "CITY", "RATIO"], [501, 36103, "HOLTSVILLE", 1.0],
                    [2139, 25017, None, 0.25]], inline_columns=(2,))
    write_workbook(os.path.join(folder, "b.xlsx"),
                   [["RATIO", "CITY", "ZIP", "COUNTY"], [0.5, "BOSTON, MA", 2140, None]])
    typed = workbooks.ingest_workbooks(spark, folder, {
        "ZIP": ("zip", "bigint"), "COUNTY": ("county", "bigint"),
        "CITY": ("city", "string"), "RATIO": ("ratio", "double")})
    assert spark_rows(typed) == normalized([
        (501, 36103, "HOLTSVILLE", 1.0), (2139, 25017, None, 0.25), (2140, None, "BOSTON, MA", 0.5)])
    tiny_batches = workbooks.read_workbook_cells(spark, folder, batch_rows=1)
    assert tiny_batches.filter("row_number > 0").count() == 3
    out = os.path.join(scratch, "books_csv")
    assert workbooks.workbooks_to_csv(spark, folder, out) == 3
    header = ["ZIP", "COUNTY", "CITY", "RATIO"]
    text = csv.read_csv_text(spark, out, header)
    assert spark_rows(text) == normalized([
        ("501", "36103", "HOLTSVILLE", "1"), ("2139", "25017", None, "0.25"),
        ("2140", None, "BOSTON, MA", "0.5")])


def test_table_inventory_reports_bad_datasets(spark, scratch):
    good = os.path.join(scratch, "good")
    empty = os.path.join(scratch, "empty")
    spark.range(5).write.parquet(good)
    spark.range(5).limit(0).write.parquet(empty)
    corrupt = os.path.join(scratch, "corrupt.parquet")
    # A deliberately corrupted file, made up for this test.
    with open(corrupt, "wb") as fh:
        fh.write(b"PAR1 this is not a parquet file")
    got = {r["dataset"]: r for r in table_inventory(spark, {
        "good": good, "empty": empty, "missing": os.path.join(scratch, "nothing"),
        "corrupt": corrupt}).collect()}
    assert (got["good"]["status"], got["good"]["row_count"], got["good"]["column_count"]) == ("ok", 5, 1)
    assert (got["empty"]["status"], got["empty"]["row_count"]) == ("empty", 0)
    assert (got["missing"]["status"], got["missing"]["size_bytes"]) == ("missing", None)
    assert got["corrupt"]["status"] == "unreadable" and got["corrupt"]["size_bytes"] > 0


def test_table_inventory_finds_damaged_datasets_without_failed_jobs(spark, scratch):
    spark.range(100).repartition(2).write.parquet(f"{scratch}/whole")
    os.makedirs(f"{scratch}/cut")
    for name in os.listdir(f"{scratch}/whole"):
        if name.endswith(".parquet"):  # damaged on purpose for this test
            with open(f"{scratch}/whole/{name}", "rb") as whole, open(f"{scratch}/cut/{name}", "wb") as cut:
                cut.write(whole.read()[:200])
    spark.sparkContext.setJobGroup("inventory", "inventory of a damaged dataset")
    try:
        got = table_inventory(spark, {"cut": f"{scratch}/cut", "whole": f"{scratch}/whole"}).collect()
        tracker = spark.sparkContext.statusTracker()
        states = {tracker.getJobInfo(job).status for job in tracker.getJobIdsForGroup("inventory")}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [(r["dataset"], r["status"], r["row_count"]) for r in got] == [("cut", "unreadable", None), ("whole", "ok", 100)]
    assert states == {"SUCCEEDED"}


def test_csv_files_stay_moderate(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    rows = spark.range(35).selectExpr("concat(id, '\\n') AS text").coalesce(1)
    assert csv.csv_sink(rows, f"{scratch}/many") == 35
    scanned = csv.csv_scan(spark, f"{scratch}/many", multi_line=True)
    assert len(scanned.inputFiles()) == 4 and scanned.exceptAll(rows).count() == 0 and scanned.count() == 35
    assert len(csv.sample_export(rows, f"{scratch}/one", n=30).inputFiles()) == 1
