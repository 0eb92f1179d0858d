"""Large CSV files with line breaks inside quotes, read by many tasks.

Spark splits a file at line ends, but a line may end inside a quoted value, and only
what comes before tells. So the quotes of each split are counted first: with an odd
number of them before it, a split starts inside a value. Then each task joins its
lines into records. Records that cross splits are put together from their pieces, of
which a split has two at most. Files may list their columns in any order.

A quote that is never closed makes one record of the rest of its file, as it does for
any reader.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.csv import CSV_OPTIONS


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array, np.ndarray]]:
    """Lines of one split after the other, with their numbers of quotes."""
    for batch in batches:
        files, starts, lines = (batch.column(i) for i in range(3))
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        names = files.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        offsets = starts.to_numpy()
        cuts = np.flatnonzero(np.r_[True, (np.diff(names) != 0) | (np.diff(offsets) != 0)]) if len(lines) else []
        for a, b in zip(cuts, [*cuts[1:], len(lines)]):
            yield files[int(a)].as_py(), int(offsets[a]), lines.slice(a, b - a), quotes[a:b]


def _describe_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split its number of quotes, whether a line ends after an even and after
    an odd number of them, and the header if it starts a file."""
    found: dict[tuple[str, int], list] = {}
    for file, start, lines, quotes in _runs(batches):
        first = (file, start) not in found
        split = found.setdefault((file, start), [0, False, False, None])
        odd = (split[0] + np.cumsum(quotes)) % 2 == 1
        if start == 0 and first:
            split[3] = "\n".join(lines.slice(0, int((~odd).argmax()) + 1).to_pylist()).rstrip("\r")
        split[0] += int(quotes.sum())
        split[1] |= not odd.all()
        split[2] |= bool(odd.any())
    rows = [(*key, *split) for key, split in found.items()]
    types = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.string())
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                     ["file", "start", "quotes", "even", "odd", "header"])


def _join_lines(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    """The records that end with the lines ``ends``; most are a single line."""
    begins = np.r_[0, ends[:-1] + 1]
    several = begins < ends
    joined = ["\n".join(lines.slice(a, b - a + 1).to_pylist()) for a, b in zip(begins[several], ends[several])]
    return pc.replace_with_mask(lines.take(pa.array(ends)), pa.array(several), pa.array(joined, pa.string()))


def csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, list[list[str]]]:
    """Rows ``(header, record)`` of the CSV files at ``path``, and the column names
    that each number in ``header`` stands for. Headers and blank lines are left out."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    # One row for each split; a table of a terabyte has some thousands.
    splits = lines.mapInArrow(_describe_splits, "file string, start bigint, quotes bigint, even boolean, odd boolean, header string")
    splits = sorted(splits.collect(), key=lambda r: (r["file"], r["start"]))
    texts = sorted({r["header"] for r in splits if r["header"] is not None})
    # By split: its file's header, whether it starts inside a record, and where that started.
    places, header, inside, begun = {}, None, False, 0
    for r in splits:
        if r["header"] is not None:
            header, inside = texts.index(r["header"]), False
        places[r["file"], r["start"]] = (header, inside, begun if inside else r["start"])
        if not inside or r["odd"]:
            begun = r["start"]
        inside ^= r["quotes"] % 2 == 1

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(header: int, records: pa.Array, piece: tuple = (None, None, None)) -> pa.RecordBatch:
            n = len(records)
            types = (pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([header] * n, pa.int32()), records, *[pa.array([v] * n, t) for v, t in zip(piece, types)]],
                ["header", "record", "file", "begun", "start"])

        key, held = None, []

        def rest() -> Iterator[pa.RecordBatch]:
            if key and held:
                yield rows(header, pa.array(["\n".join(held)]), (key[0], begun, key[1]))

        for file, start, lines, quotes in _runs(batches):
            if (file, start) != key:
                yield from rest()
                if (file, start) not in places:
                    raise RuntimeError("Spark split the files differently than before; set spark.sql.files.minPartitionNum")
                key, held = (file, start), []
                (header, crossing, begun), first = places[key], start == 0
                odd = crossing
            after = (odd + np.cumsum(quotes)) % 2 == 1
            odd = bool(after[-1])
            ends = np.flatnonzero(~after)
            if not len(ends):
                held += lines.to_pylist()
                continue
            if held or crossing or first:
                stop = int(ends[0]) + 1
                record = pa.array(["\n".join(held + lines.slice(0, stop).to_pylist())])
                if crossing:
                    yield rows(header, record, (file, begun, start))
                elif not first:
                    yield rows(header, record)
                lines, ends = lines.slice(stop), ends[1:] - stop
                held, crossing, first = [], False, False
            begun = start
            if len(ends):
                yield rows(header, _join_lines(lines, ends))
            held = lines.slice(int(ends[-1]) + 1 if len(ends) else 0).to_pylist()
        yield from rest()

    found = lines.mapInArrow(join, "header int, record string, file string, begun bigint, start bigint")
    pieces = found.where("file IS NOT NULL").groupBy("file", "begun").agg(
        F.min("header").alias("header"), F.sort_array(F.collect_list(F.struct("start", "record")))["record"].alias("pieces"))
    records = found.where("file IS NULL").select("header", "record").union(pieces.select("header", F.array_join("pieces", "\n")))
    record = F.when(F.endswith("record", F.lit("\r")), F.substring("record", 1, F.length("record") - 1)).otherwise(F.col("record"))
    return records.select("header", record.alias("record")).where("record <> ''"), [
        next(csv.reader(io.StringIO(text, newline="")), []) for text in texts]


def split_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the CSV files at ``path`` as text, found by header in each file.
    A column that a file lacks is NULL in its rows."""
    records, headers = csv_records(spark, path)
    width = max(map(len, headers), default=0)
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"} | {"multiLine": "true"}
    parsed = records.select("header", F.from_csv("record", ", ".join(f"c{i} string" for i in range(width)) or "c0 string", options).alias("row"))
    columns = []
    for name in dict.fromkeys(name for names in headers for name in names):
        at = {names.index(name): [h for h, other in enumerate(headers) if name in other and other.index(name) == names.index(name)]
              for names in headers if name in names}
        value = F.lit(None).cast("string")
        for place, of in at.items():
            value = F.when(F.col("header").isin(of), F.col(f"row.c{place}")).otherwise(value)
        columns.append((F.col(f"row.c{next(iter(at))}") if list(at.values()) == [list(range(len(headers)))] else value).alias(name))
    return parsed.select(*columns)
