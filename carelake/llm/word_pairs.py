"""Exact counts of all word pairs of a corpus, met by the texts that use them.

Words are numbers: the rank of a frequent one, the hash of any other, with
its highest bit set. Tasks deal the pairs of their texts to buckets, in which the
pairs of training texts are counted and those of scored texts are weighed. The sums
of a text's pairs in all buckets are then added up. Buckets grow in number with
the corpus, not in size. A pair of the most common words would make
its bucket large, so these are counted in a table instead.

Pairs travel as packed columns of a few thousand, not as rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from carelake.llm.memory import frees_memory
from carelake.llm.words import mix

COMMON = 1024  # words, the text's start among them, whose pairs are counted in a table
RARE = np.uint64(1 << 63)
PIECE = 2_000_000  # pairs dealt at a time within a task
BUCKET = 3_000_000  # pairs in a bucket, about
TRAINING, TABLE = -1, -2  # instead of a piece's number
DEALT = "bucket int, piece bigint, a binary, b binary, c binary"
WEIGHED = "piece bigint, a binary, b binary, c binary, d binary"


def pack(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes, compressed: first the first byte of all, then the second."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if len(values) else b"")


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], n * 8, "zstd", asbytes=True) if n else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).reshape(-1).view(kind)


def _joined(column: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *[unpack(x.as_py(), kind) for x in column]])


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left) + right)


def _deal(buckets: np.ndarray, n: int, piece: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """A row for each bucket that has any of the columns' values."""
    buckets = buckets.astype(np.min_scalar_type(n))
    order = np.argsort(buckets, kind="stable")
    columns = [c[order] for c in columns]
    ends = np.cumsum(np.bincount(buckets, minlength=n))
    met = [(b, slice(start, end)) for b, (start, end) in enumerate(zip([0, *ends[:-1]], ends)) if start < end]
    packed = [pa.array([pack(c[part]) for _, part in met], pa.binary()) for c in columns]
    packed += [pa.nulls(len(met), pa.binary())] * (3 - len(packed))
    return pa.RecordBatch.from_arrays([pa.array([b for b, _ in met], pa.int32()), pa.array([piece] * len(met), pa.int64()),
                                       *packed], ["bucket", "piece", "a", "b", "c"])


def deal_pairs(numbered: Callable[[str | None], np.ndarray], n: int, scored: bool,
               tally: Callable[[np.ndarray], tuple[np.ndarray, ...]] | None = None, cells: int = 0):
    """A task that deals texts' word pairs to ``n`` buckets. Scored texts have an id
    beside them. Of training texts it also counts the cells that ``tally`` names."""

    @frees_memory
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(cells, np.int64)
        held, ids, total, piece = [], [], 0, TaskContext.get().partitionId() << 32

        def dealt() -> Iterator[pa.RecordBatch]:
            right = np.concatenate(held)
            lengths = np.array([len(h) for h in held])
            left = np.r_[np.uint64(0), right[:-1]]
            left[np.cumsum(lengths)[:-1]] = 0
            away = (left >= COMMON) | (right >= COMMON)
            columns = [left[away], right[away]]
            if scored:
                columns.append(np.repeat(np.arange(len(held), dtype=np.uint64), lengths)[away])
            # All pairs that end in one rare word meet, so it is counted there too.
            keys = np.where(columns[1] >= RARE, mix(columns[1]), pair_keys(*columns[:2]))
            yield _deal(keys % np.uint64(n), n, piece if scored else TRAINING, columns)
            if scored:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([piece % n], pa.int32()), pa.array([piece], pa.int64()), pa.nulls(1, pa.binary()),
                     pa.nulls(1, pa.binary()), pa.array([pack(np.array(ids, np.int64))])], ["bucket", "piece", "a", "b", "c"])

        for batch in batches:
            for i, text in enumerate(batch.column(0)):
                held.append(numbered(text.as_py()))
                total += len(held[-1])
                if scored:
                    ids.append(batch.column(1)[i].as_py())
                else:
                    for met in tally(held[-1]):
                        np.add.at(table, met, 1)
                if total > PIECE:
                    yield from dealt()
                    held, ids, total, piece = [], [], 0, piece + 1
        if held:
            yield from dealt()
        met = np.flatnonzero(table)
        if len(met):
            yield _deal(met % n, n, TABLE, [met, table[met]])

    return deal


def weigh_pairs(frequent: Callable[[], np.ndarray], weight: Callable[[np.ndarray, np.ndarray], np.ndarray],
                alone: Callable[[np.ndarray], np.ndarray]):
    """A group function over one bucket. For each piece: its texts, how many of their words are
    rare but known, the sums of log10(count + 1) of rare words, and the sums of the pairs' weights, to
    which rare words add what ``alone`` gives. ``frequent`` has the counts by rank."""

    @frees_memory
    def rows(table: pa.Table) -> Iterator[tuple]:
        kinds = table.column("piece").to_numpy()
        part = table.filter(pa.array(kinds == TABLE))
        if part.num_rows:
            cells, at = np.unique(_joined(part.column("a"), np.int64), return_inverse=True)
            counts = np.zeros(len(cells), np.int64)
            np.add.at(counts, at, _joined(part.column("b"), np.int64))
            yield TABLE, pack(cells), pack(counts), None, None
        part = table.filter(pa.array(kinds == TRAINING))
        left, right = _joined(part.column("a")), _joined(part.column("b"))
        words, word_counts = np.unique(right[right >= RARE], return_counts=True)
        pairs, pair_counts = np.unique(pair_keys(left, right), return_counts=True)
        del left, right

        def count(sought: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
            if not len(known):
                return np.zeros(len(sought), np.int64)
            at = np.minimum(np.searchsorted(known, sought), len(known) - 1)
            return np.where(known[at] == sought, counts[at], 0)

        for row in table.filter(pa.array(kinds >= 0)).to_pylist():
            if row["a"] is None:  # the ids of the piece's texts
                yield row["piece"], row["c"], None, None, None
                continue
            left, right, text = unpack(row["a"]), unpack(row["b"]), unpack(row["c"]).astype(np.int64)
            rare = right >= RARE
            n = np.zeros(len(right), np.int64)
            n[rare] = count(right[rare], words, word_counts)
            n[~rare] = frequent()[right[~rare].astype(np.int64)]
            weights = weight(count(pair_keys(left, right), pairs, pair_counts), n) + np.where(rare, alone(n), 0)
            # Texts are in order, so each one's pairs are a run.
            starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            yield (row["piece"], pack(text[starts]), pack(np.add.reduceat((rare & (n > 0)).astype(np.int64), starts)),
                   pack(np.add.reduceat(np.where(rare, np.log10(n + 1.0), 0), starts)),
                   pack(np.add.reduceat(weights, starts).astype(np.float32).astype(np.float64)))

    def weigh(table: pa.Table) -> pa.Table:
        found = list(zip(*rows(table))) or [()] * 5
        return pa.table([pa.array(found[0], pa.int64()), *[pa.array(c, pa.binary()) for c in found[1:]]],
                        ["piece", "a", "b", "c", "d"])

    return weigh


def add_up(table: pa.Table) -> pa.Table:
    """A group function over one piece: rows ``(id, known, logs, found)`` of its texts."""
    is_ids = table.column("b").is_null()
    ids = unpack(table.filter(is_ids).column("a")[0].as_py(), np.int64)
    sums = [np.zeros(len(ids), kind) for kind in (np.int64, float, float)]
    for row in table.filter(table.column("b").is_valid()).to_pylist():
        text = unpack(row["a"], np.int64)
        for total, name in zip(sums, "bcd"):
            total[text] += unpack(row[name], total.dtype.type)
    return pa.table([ids, *sums], ["id", "known", "logs", "found"])
