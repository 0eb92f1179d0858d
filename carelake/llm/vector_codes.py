"""Product-quantised codes of vectors: a few bytes that stand for each vector.

Vectors become whole numbers and are cut into equal parts, and each part
position has a codebook of entries. Rounds of Lloyd's method improve them: every
part goes to its nearest entry, and each entry moves to the mean of its parts.

Nearest entries are found with two trees of boxes, one over the parts that a
task holds and one over the entries. The distances between two boxes bound those
of all pairs in them, so most combinations are ruled out together. Where one
entry is left for a whole box of parts, the box's stored sum goes to it at once;
the parts in boxes that stay uncertain are compared one by one. All of it is
integer arithmetic, so results do not depend on how rows are dealt to tasks.

Only sums leave the tasks, as many numbers as the codebooks have.

Defined results: vectors that are NULL, empty or hold NULL or non-finite numbers
have no code and are left out. So are those of another length than the first
vector (by id) that can be cut into equal parts. Numbers too large for exact
arithmetic (5,792 and more for parts of 8) count as the largest possible. The
first codebooks come from the vectors with the smallest ids, missing ids last
and equal ids ordered by vector; with fewer vectors than entries, codebooks are
smaller. Repeated rows are vectors of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.scratch import Scratch
from carelake.operators.joins import bounded_broadcast

PARTS = 8
ENTRIES = 16
MOST_ENTRIES = 256  # so that a part's code is one byte
ROUNDS = 6
SCALE = 4096
_NUMBERS = 1 << 21  # numbers of the vectors that trees are built over at a time
_LEAF = 32


class BoxTree:
    """Points in a balanced tree of boxes. Each level halves every box along its
    longest side; ``order`` lists the points as the leaves hold them."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.height = max(0, math.ceil(math.log2(len(points) / leaf)))
        size = -(-len(points) >> self.height) << self.height
        order = np.arange(size)
        padded = points[np.minimum(order, len(points) - 1)]
        for level in range(self.height):
            boxes = padded[order].reshape(1 << level, -1, points.shape[1])
            side = (boxes.max(1) - boxes.min(1)).argmax(1)
            along = np.take_along_axis(boxes, side[:, None, None], 2)[:, :, 0]
            order = np.take_along_axis(order.reshape(1 << level, -1), along.argsort(1, kind="stable"), 1).ravel()
        self.order, self.real, self.points = order, order < len(points), padded[order]
        leaves = self.points.reshape(1 << self.height, -1, points.shape[1])
        counted = self.real.reshape(leaves.shape[:2])
        self.levels = [(leaves.min(1), leaves.max(1), (leaves * counted[:, :, None]).sum(1), counted.sum(1))]
        for _ in range(self.height):
            low, high, total, n = self.levels[0]
            self.levels.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]),
                                   total[::2] + total[1::2], n[::2] + n[1::2]))


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (of equally near ones the first), and the
    sum and number of the points of each entry."""
    distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
    parts, book = BoxTree(points, _LEAF), BoxTree(entries[distinct], 1)
    names = distinct[np.minimum(book.order, len(distinct) - 1)]
    codes = np.zeros(len(parts.order), np.int64)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    p = e = np.zeros(1, np.int64)
    for depth in range(max(parts.height, book.height) + 1):
        at, below = min(depth, parts.height), min(depth, book.height)
        low, high, total, n = parts.levels[at]
        entry_low, entry_high = book.levels[below][:2]
        if below == book.height:
            p, e = p[book.real[e]], e[book.real[e]]
        gap = np.maximum(0, np.maximum(entry_low[e] - high[p], low[p] - entry_high[e]))
        reach = np.maximum(entry_high[e] - low[p], high[p] - entry_low[e])
        best = np.full(len(low), np.iinfo(np.int64).max)
        np.minimum.at(best, p, (reach * reach).sum(1))
        possible = (gap * gap).sum(1) <= best[p]
        p, e = p[possible], e[possible]
        if below == book.height:
            settled = np.bincount(p, minlength=len(low))[p] == 1
            box, name = p[settled], names[e[settled]]
            np.add.at(sums, name, total[box])
            np.add.at(counts, name, n[box])
            codes.reshape(len(low), -1)[box] = name[:, None]
            p, e = p[~settled], e[~settled]
        if depth < parts.height:
            p, e = np.r_[2 * p, 2 * p + 1], np.r_[e, e]
        if depth < book.height:
            p, e = np.r_[p, p], np.r_[2 * e, 2 * e + 1]
    if len(p):
        order = np.argsort(p, kind="stable")
        p, name = p[order], names[e[order]]
        held = parts.points.reshape(1 << parts.height, -1, points.shape[1])[p] - entries[name][:, None]
        # The entry's number in the last digits lets the first of equally near ones win.
        far = (held * held).sum(2) * MOST_ENTRIES + name[:, None]
        starts = np.flatnonzero(np.r_[True, np.diff(p) > 0])
        codes.reshape(1 << parts.height, -1)[p[starts]] = np.minimum.reduceat(far, starts) % MOST_ENTRIES
        uncertain = np.zeros(1 << parts.height, bool)
        uncertain[p] = True
        chosen = np.repeat(uncertain, len(codes) >> parts.height) & parts.real
        np.add.at(sums, codes[chosen], parts.points[chosen])
        np.add.at(counts, codes[chosen], 1)
    out = np.empty(len(points), np.int64)
    out[parts.order[parts.real]] = codes[parts.real]
    return out, sums, counts


def _pieces(numbers: pa.Array, parts: int) -> Iterator[np.ndarray]:
    """Vectors as arrays ``(vector, part, position)``, some at a time."""
    if len(numbers):
        whole = numbers.flatten().to_numpy().astype(np.int64).reshape(len(numbers), parts, -1)
        rows = max(_LEAF, _NUMBERS // (whole.shape[1] * whole.shape[2] * 8))
        for start in range(0, len(whole), rows):
            yield whole[start:start + rows]


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean of the parts nearest to it."""
    shape = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            for piece in _pieces(batch.column("numbers"), shape[0]):
                for part, book in enumerate(books):
                    _, total, n = nearest_entries(piece[:, part], book)
                    sums[part] += total
                    counts[part] += n
        used = np.flatnonzero(np.broadcast_to(counts[:, :, None], shape))
        yield pa.RecordBatch.from_arrays([used, sums.ravel()[used], np.broadcast_to(counts[:, :, None], shape).ravel()[used]],
                                         ["place", "total", "n"])

    found = (vectors.select("numbers").mapInArrow(totals, "place bigint, total bigint, n bigint")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
    place, total, n = (found.column(c).to_numpy() for c in ("place", "total", "n"))
    moved = books.copy().ravel()
    moved[place] = total // n
    return moved.reshape(shape)


def whole_numbers(vector: Column, width: int, parts: int = PARTS, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down, within what distances can hold."""
    most = math.isqrt(2 ** 54 // max(1, width // parts)) // 2
    return F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * scale)))
                       .cast("int"))


@dataclass
class VectorCodes:
    """``codes``: rows ``(id, label, code, error)``, the code as hexadecimal digits,
    two for each part, and the squared distance to what it stands for.
    ``codebooks``: array ``(part, entry, position)``, or None without vectors."""

    codes: DataFrame
    codebooks: np.ndarray | None


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes:
    """Learn codebooks from all ``vectors`` and encode them. The integer vectors
    and the result are stored under the session's checkpoint folder."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(usable, F.lit(False)))
    order = [F.asc_nulls_last("id"), "vector"]
    first = rows.where(F.size("vector") % parts == 0).orderBy(*order).select(F.size("vector").alias("width")).first()
    ids, labels = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    schema = f"id {ids}, label {labels}, code string, error bigint"
    if first is None:
        return VectorCodes(vectors.sparkSession.createDataFrame([], schema), None)
    width = first["width"]
    rows = rows.where(F.size("vector") == width)
    start = [r["numbers"] for r in rows.orderBy(*order).limit(entries)
             .select(whole_numbers(F.col("vector"), width, parts).alias("numbers")).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    stored = scratch.keep(rows.select("id", "label", whole_numbers(F.col("vector"), width, parts).alias("numbers")), "numbers")
    for _ in range(rounds):
        books = _moved(stored, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for piece in _pieces(batch.column("numbers"), parts):
                found = np.stack([nearest_entries(piece[:, part], book)[0] for part, book in enumerate(books)], 1)
                rest = piece - books[np.arange(parts), found]
                errors.append((rest * rest).sum((1, 2)))
                codes += [row.tobytes().hex() for row in found.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(codes, pa.string()),
                                              np.concatenate(errors or [np.empty(0, np.int64)])],
                                             ["id", "label", "code", "error"])

    coded = scratch.keep(stored.mapInArrow(encode, schema), "codes")
    scratch.drop("numbers")
    return VectorCodes(coded, books)


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the summed error of all vectors that have
    the same label; those without one count together."""
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded_broadcast(totals), F.col("label").eqNullSafe(F.col("of"))).drop("of")
