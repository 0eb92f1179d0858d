"""Spreadsheet workbooks (.xlsx) as a Spark source.

Spark has no built-in workbook reader, so files are listed with the
``binaryFile`` source, spread over tasks (one workbook is the unit of work;
the format cannot be split inside a file), and decoded on executors by a
small reader of the first sheet. Each data row becomes a map from header text
to cell text, so workbooks whose columns come in different orders line up by
header name. Typing happens afterwards with ordinary Spark casts.
"""

from __future__ import annotations

import io
import math
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# XML namespaces of the spreadsheet format.
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"

CELLS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
])


def _tag(name: str) -> str:
    return f"{{{_MAIN}}}{name}"


def _first_sheet(z: zipfile.ZipFile) -> str:
    """Archive path of the workbook's first sheet, found through its relationships."""
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_tag('sheets')}/{_tag('sheet')}")
    rel_id = sheet.get(f"{{{_DOC_REL}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{_PKG_REL}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _text_of(node) -> str:
    """Text of a string item: plain ``<t>`` or rich-text runs, without phonetic hints."""
    direct = node.find(_tag("t"))
    if direct is not None:
        return direct.text or ""
    return "".join((r.findtext(_tag("t")) or "") for r in node.findall(_tag("r")))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall(_tag("si"))]


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``'AB12'``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def number_text(raw: str) -> str:
    """A numeric cell as text: whole numbers without a fraction, others in
    shortest round-trip form."""
    value = float(raw)
    if math.isfinite(value) and value.is_integer() and abs(value) < 2 ** 63:
        return str(int(value))
    return repr(value)


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of cell text (None for a skipped cell)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        with z.open(_first_sheet(z)) as sheet:
            cells: dict[int, str | None] = {}
            next_col = 0
            for _, el in ET.iterparse(sheet, events=("end",)):
                if el.tag == _tag("c"):
                    ref = el.get("r")
                    col = _column_index(ref) if ref else next_col
                    next_col = col + 1
                    kind = el.get("t", "n")
                    v = el.findtext(_tag("v"))
                    if kind == "s" and v is not None:
                        cells[col] = shared[int(v)]
                    elif kind == "inlineStr":
                        node = el.find(_tag("is"))
                        cells[col] = _text_of(node) if node is not None else None
                    elif kind == "b" and v is not None:
                        cells[col] = "true" if v.strip() == "1" else "false"
                    elif kind in ("str", "e"):
                        cells[col] = v
                    elif v is not None:
                        cells[col] = number_text(v)
                    el.clear()
                elif el.tag == _tag("row"):
                    width = max(cells) + 1 if cells else 0
                    yield [cells.get(i) for i in range(width)]
                    cells, next_col = {}, 0
                    el.clear()


# Rows decoded per output batch, so a large sheet never sits in memory whole.
DECODE_BATCH_ROWS = 50_000


def _decoder(batch_rows: int = DECODE_BATCH_ROWS):
    """Executor side: one output row per sheet row. Row 0 maps each header to
    its position, later rows map headers to cell text (skipped cells absent).
    Output comes in frames of at most ``batch_rows`` rows."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _decode(batches, batch_rows)
    return decode


def _unique(names: list[str]) -> list[str]:
    """Header names with a number after each one met before: A, A, B is A, A_2, B."""
    out: list[str] = []
    for name in names:
        n, unique = 1, name
        while unique in out:
            n += 1
            unique = f"{name}_{n}"
        out.append(unique)
    return out


def _decode(batches: Iterator[pd.DataFrame], batch_rows: int) -> Iterator[pd.DataFrame]:
    def frame(path, numbers, cells):
        return pd.DataFrame({"path": [path] * len(numbers), "row_number": numbers, "cells": cells})

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = sheet_rows(bytes(content))
            header = next(rows, None)
            if header is None:
                continue
            names = _unique([h if h is not None else f"_c{i}" for i, h in enumerate(header)])
            out_rows = [0]
            out_cells = [{name: str(i) for i, name in enumerate(names)}]
            for n, values in enumerate(rows, start=1):
                out_rows.append(n)
                out_cells.append({names[i]: v for i, v in enumerate(values)
                                  if v is not None and i < len(names)})
                if len(out_rows) >= batch_rows:
                    yield frame(path, out_rows, out_cells)
                    out_rows, out_cells = [], []
            if out_rows:
                yield frame(path, out_rows, out_cells)


def read_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx",
                        batch_rows: int = DECODE_BATCH_ROWS) -> DataFrame:
    """Decode every workbook under ``folder`` in parallel into (path,
    row_number, cells) rows; row 0 of each file holds header positions."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder.rstrip("/")))
    return files.select("path", "content").mapInPandas(_decoder(batch_rows), CELLS_SCHEMA)


def workbook_header(cells: DataFrame) -> list[str]:
    """Header names in first-seen order: by file path, then column position.
    Gathers one short row per header name, not data rows."""
    positions = (cells.filter(F.col("row_number") == 0)
                 .select("path", F.explode("cells").alias("name", "pos"))
                 .groupBy("name")
                 .agg(F.min(F.struct("path", F.col("pos").cast("int"))).alias("first")))
    ordered = positions.orderBy("first").select("name").collect()
    return [r["name"] for r in ordered]


def ingest_workbooks(spark: SparkSession, folder: str,
                     columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Read a folder of workbooks into one typed table.

    ``columns`` maps a header to ``(output name, Spark SQL type)``; values are
    matched by header, not position, and a skipped cell is NULL.
    """
    cells = read_workbook_cells(spark, folder).filter(F.col("row_number") > 0)
    return cells.select(*[F.col("cells")[header].cast(kind).alias(name)
                          for header, (name, kind) in columns.items()])


def workbooks_to_csv(spark: SparkSession, folder: str, uri: str,
                     header: Sequence[str] | None = None) -> int:
    """Convert workbooks to one CSV dataset with every column (in header order)
    and no index column; returns the number of rows written."""
    from carelake.sources.csv import csv_sink

    cells = read_workbook_cells(spark, folder)
    names = list(header) if header else workbook_header(cells)
    data = cells.filter(F.col("row_number") > 0).select(
        *[F.col("cells")[h].alias(h) for h in names])
    return csv_sink(data, uri)
