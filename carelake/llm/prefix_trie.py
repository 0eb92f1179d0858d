"""The trie of turns that conversations share from their start.

A node is a sequence of first turns; its members are the conversations that start
with it. The trie shows what a prefix cache saves and where dialogues part.

Each turn stands for its whole prefix by a 16-byte digest, and a conversation's
digests in a row make a key that sorts conversations with a common prefix next to
each other. The sorted rows are cut into blocks. In a block, a sparse table holds
the least number of turns that neighbours share in every run of 1, 2, 4, ... rows,
and each prefix finds its first and last member by halving steps in it, on its own.
All figures of a node then come from running totals between those two rows.

Blocks know how many turns they share with their neighbours, so figures of a node
that reaches over several blocks are plain sums of the blocks' shares. A prefix or
a whole conversation that a large part of all rows repeats is spread over blocks
like any other.

Defined results: a conversation without turns, or whose turns are NULL, belongs to
the root alone. Missing roles and texts are empty ones. Rows without a conversation
id are left out; so is nothing else. Without conversations there is no root. One
conversation's digests (16 bytes a turn) must fit a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.scratch import Scratch, checkpointed
from carelake.operators.joins import bounded_broadcast

_BYTES = 16  # of a digest
_BLOCK = 1 << 17  # turns and conversations of a block, about
_PIECE = 1000  # ids that are joined and digested at a time
_FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PART = ("node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, open boolean, parent_open boolean, ends array<bigint>")


def gather_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per conversation from one per turn: ``keys`` and ``turns``, ordered by
    ``turn``, missing ones first, and then by role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy(*keys).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))


def _path(turns: Column) -> Column:
    """The digests of all prefixes of a conversation, one after the other."""

    @F.arrow_udf("binary")
    def chained(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            paths = []
            for digests in conversations.to_pylist():
                path, last = [], b""
                for digest in digests:
                    last = hashlib.md5(last + digest, usedforsecurity=False).digest()
                    path.append(last)
                paths.append(b"".join(path))
            yield pa.array(paths, pa.binary())

    def digest(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))

    return chained(F.transform(turns, digest))


def _common(a: bytes, b: bytes) -> int:
    """Turns that two conversations share from their start."""
    size = min(len(a), len(b)) // _BYTES
    x, y = (np.frombuffer(path[:size * _BYTES], np.uint64).reshape(-1, 2) for path in (a, b))
    return int((x == y).all(1).sum())


def least_in_runs(values: np.ndarray) -> np.ndarray:
    """Sparse table: entry ``[k, i]`` is the least of the ``2**k`` values from ``i`` on."""
    table = [values]
    for k in range(max(1, len(values)).bit_length() - 1):
        step, last = 1 << k, table[-1]
        table.append(np.r_[np.minimum(last[:-step], last[step:]), last[len(last) - step:]])
    return np.stack(table)


def extents(table: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depth`` turns with ``row``, for many at once;
    ``table`` is over the turns shared by each row with the next."""
    first, last, n = row.copy(), row.copy(), table.shape[1]
    for k in range(len(table) - 1, -1, -1):
        step = 1 << k
        start = first - step
        first = np.where((start >= 0) & (table[k, np.maximum(start, 0)] >= depth), start, first) if n else first
        reach = last + step <= n
        last = np.where(reach & (table[k, np.where(reach, last, 0)] >= depth), last + step, last) if n else last
    return first, last


def _block_nodes(ids: np.ndarray, paths: list[bytes], chars: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """The nodes of a block of sorted conversations with the block's share of their
    figures; ``before`` and ``after`` are the turns shared with its neighbours."""
    n = len(ids)
    length = np.array([len(path) // _BYTES for path in paths])
    # The last row of both stands for the root.
    turns = np.frombuffer(b"".join(paths) + bytes(_BYTES), np.uint64).reshape(-1, 2)
    chars = np.r_[chars, 0]
    start = np.r_[0, np.cumsum(length)[:-1]]
    both = np.minimum(length[:-1], length[1:])
    pair = np.repeat(np.arange(n - 1), both)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(both) - both, both)
    equal = (turns[start[pair] + place] == turns[start[pair + 1] + place]).all(1)
    shared = np.bincount(pair[equal], minlength=n - 1)[:n - 1].astype(np.int64)

    # Every prefix of every conversation, the empty one included.
    at = np.cumsum(length + 1) - length - 1
    row = np.repeat(np.arange(n), length + 1)
    depth = np.arange(len(row)) - at[row]
    first, last = extents(least_in_runs(shared), row, depth)
    own = first == row
    number = np.cumsum(own) - 1  # of the node, or of the last one before
    chosen = np.flatnonzero(own)
    row, depth, last = row[own], depth[own], last[own]
    begun = (row > 0) | (depth > before)
    opened = ~begun | ((last == n - 1) & (depth <= after))
    above = np.where(depth > 0, chosen - 1, chosen)
    parent = number[at[first[above]] + np.maximum(depth - 1, 0)]

    members = last - row + 1
    turn = np.where(depth > 0, start[row] + depth - 1, -1)
    text = chars[turn]
    saved = members * text - np.where(begun, text, 0)
    saved_upto = np.cumsum(saved)
    leaf = length > np.r_[shared, after]
    leaves_upto = np.cumsum(leaf)
    children = np.bincount(parent[begun & (depth > 0)], minlength=len(row))
    lowest = least_in_runs(ids)
    k = np.log2(members).astype(np.int64)
    least = np.minimum(lowest[k, row], lowest[k, last - (1 << k) + 1])

    # Equal conversations are neighbours, and the first of them has their node.
    ends = depth == length[row]
    runs = np.zeros(len(row), np.int64)
    runs[ends] = np.diff(np.r_[row[ends], n])
    names = turns[turn]
    root = depth == 0

    def binary(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
        fixed = pa.Array.from_buffers(pa.binary(_BYTES), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())
        return fixed if missing is None else pa.compute.if_else(pa.array(missing), None, fixed)

    columns = [binary(names), binary(names[parent], root), depth, least, pa.array(least[parent], mask=root), members, children,
               leaves_upto[last] - leaves_upto[row] + leaf[row],
               saved_upto[number[at[last] + length[last]]] - saved_upto + saved,
               opened, opened[parent] & ~root,
               pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(runs)], pa.int32()), pa.array(ids))]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      [field.split()[0] for field in _PART.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Ids, paths and text lengths of the rows, a bounded number of turns at a time."""
    for batch in batches:
        sizes = np.cumsum(batch.column("chars").value_lengths().to_numpy() + 1)
        start = 0
        while start < len(sizes):
            stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + _BLOCK, "right")))
            part = batch.slice(start, stop - start)
            yield part.column("id").to_numpy(), part.column("path").to_pylist(), part.column("chars").flatten().to_numpy()
            start = stop


@dataclass
class PrefixTrie:
    """``nodes``: one row per node with its ``depth`` in turns, ``conv_id`` (the
    smallest member), ``parent_conv_id`` (the parent's), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below or at it), ``saved_tokens`` (characters that
    need no second reading if every node's last text is read once) and ``ends``, the
    ids of the conversations that end there. Where these are too many for one row,
    ``ends`` is NULL and ``long_ends`` has them in ascending pieces ``(node, ids)``."""

    nodes: DataFrame
    long_ends: DataFrame


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> PrefixTrie:
    """The trie of ``conversations``, one row each with an array of ``(role, text)``.
    It is stored under the session's checkpoint folder."""
    turns = F.coalesce(turns_col, F.array().cast("array<struct<role:string,text:string>>"))
    rows = (conversations.select(F.col(id_col).cast("bigint").alias("id"), turns.alias("turns")).where("id IS NOT NULL")
            .select("id", _path(F.col("turns")).alias("path"),
                    F.transform("turns", lambda t: F.coalesce(F.length(t["text"]), F.lit(0)).cast("bigint")).alias("chars")))
    # Later passes rely on the order and the partitions, which a checkpoint keeps.
    ordered = checkpointed(rows.repartitionByRange("path", "id").sortWithinPartitions("path", "id"))

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch.column(0)[0].as_py() if first is None else first
                last = batch.column(0)[batch.num_rows - 1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([first]), pa.array([last])],
                                             ["part", "first", "last"])

    @F.arrow_udf("bigint")
    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([-1 if x is None else _common(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())

    # One row and then one number for each partition.
    edges = ordered.select("path").mapInArrow(borders, "part bigint, first binary, last binary")
    edges = edges.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("previous"))
    found = sorted((r["part"], r["shared"]) for r in edges.select("part", common("previous", "first").alias("shared")).collect())
    around = {part: (shared, after) for (part, shared), after in zip(found, [s for _, s in found[1:]] + [-1])}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = around.get(TaskContext.get().partitionId(), (-1, -1))
        held = None
        for block in _blocks(batches):
            if held:
                shared = _common(held[1][-1], block[1][0])
                yield _block_nodes(*held, before, shared)
                before = shared
            held = block
        if held:
            yield _block_nodes(*held, before, after)

    scratch = Scratch(conversations.sparkSession, "prefix-trie")
    parts = scratch.keep(ordered.mapInArrow(nodes, _PART), "parts")
    pieces = F.when(F.size("ends") > 0, F.col("ends"))
    spread = (parts.where("open").groupBy("node")
              .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                   *[F.sum(c).alias(c) for c in _FIGURES], F.count(pieces).alias("pieces"), F.max(pieces).alias("ends")))
    spread = scratch.keep(spread.withColumn("ends", F.when(F.col("pieces") < 2, F.coalesce("ends", F.array().cast("array<bigint>")))),
                          "spread")
    columns = ("node", "depth", "conv_id", "parent_conv_id", *_FIGURES, "ends")
    parents = bounded_broadcast(spread.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    below = parts.where("NOT open AND parent_open").drop("parent_conv_id").select("parent", *[c for c in columns if c != "parent_conv_id"])
    below = below.union(spread.select(*below.columns)).join(parents, "parent", "left")
    whole = parts.where("NOT open AND NOT parent_open").select(*columns).union(below.select(*columns))
    several = bounded_broadcast(spread.where("pieces > 1").select("node"))
    long_ends = (parts.where("open").join(several, "node")
                 .select("node", F.explode(F.transform(F.sequence(F.lit(0), F.floor((F.size("ends") - 1) / _PIECE)),
                                                       lambda i: F.slice("ends", (i * _PIECE + 1).cast("int"), _PIECE))).alias("ids"))
                 .where("size(ids) > 0"))
    return PrefixTrie(whole, long_ends)


def with_ends_digest(trie: PrefixTrie) -> DataFrame:
    """The trie's nodes with ``ends_sha256``, the SHA-256 digest of the ids in
    ``ends``, joined by commas. A digest is made in order, so the ids of a node
    with very many pass one task, a piece at a time."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key != node:
                    if node is not None:
                        yield row(node, state)
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if node is not None:
            yield row(node, state)

    def row(node: bytes, state) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "digest"])

    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    digested = bounded_broadcast(
        trie.long_ends.select("node", F.col("ids")[0].alias("first"), ids.alias("ids")).repartition("node")
        .sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digests, "node binary, digest string"))
    short = F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256)
    return (trie.nodes.join(digested, "node", "left")
            .withColumn("ends_sha256", F.coalesce(short, "digest")).drop("digest"))
