"""Documents whose sets of word shingles are alike, by Jaccard similarity.

The join is a sparse product of the document by shingle incidence matrix with
itself, taken in blocks of shingles (the partitions of a shuffle on them), in
which only entries that can reach the threshold are ever made:

* Documents with equal sets are one row of the matrix.
* Each row keeps its rarest shingles only. A set of ``n`` shingles must share
  at least ``ceil(t * n)`` of them with any similar set, so when one less than
  that, the most frequent ones, are left out, a shared one is still kept.
* Products add up to overlap counts per pair. What two sets share is at most
  that count and what either has left out; pairs for which this is too little
  for their sizes are discarded, and the whole sets decide the rest.
* All rows list their shingles in one order, so the first one that two sets share
  must stand early enough for their sizes. Each row also has a sketch of its whole
  set, one bit for the parity of each part of it. Each shingle that only one set has
  flips one bit, so sets whose sketches differ too much are never paired.
* Large groups of near copies would fill the product with pairs that say
  nothing new. So each row is first compared with one row of its columns that
  has most in common with others, and the full product leaves out pairs within
  what those links have joined. No link between different components is lost.

Defined results: a NULL, empty or blank text has an empty set and is alone in
its component. A text with fewer words than a shingle is one shingle. Repeated
rows have equal sets. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.memory import frees_memory
from carelake.llm.scratch import Scratch, checkpointed, count_cutoff
from carelake.llm.words import mix, shingle_hashes, word_hashes
from carelake.operators.joins import bounded_broadcast, bounded_broadcasts

SHINGLE_WORDS = 5
PERCENT = 80

# Most frequent shingles that are told apart from rare ones: 16 MB on each
# executor. The list only decides which shingles a row keeps first.
FREQUENT = 1_000_000
_COUNTED = 4_000_000  # shingles counted at a time within a task
_STARS = 2
_SKETCH = 8  # numbers of 64 bits


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for text in texts:
        yield shingle_hashes(word_hashes(text.as_py()), size)


def _set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)])).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles in each of 64 * _SKETCH parts of the set."""
    counts = np.bincount((mix(shingles) % np.uint64(64 * _SKETCH)).astype(np.int64), minlength=64 * _SKETCH)
    return np.packbits((counts % 2).astype(np.uint8), bitorder="little").view(np.int64)


def shingle_set(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Struct of ``n_shingles`` and ``set_id``; equal sets have equal ids."""

    @F.arrow_udf("n_shingles bigint, set_id bigint")
    @frees_memory
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [(len(s), _set_id(s)) for s in _sets(texts, size)]
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)],
                                             ["n_shingles", "set_id"])

    return describe(text)


def _repeated(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes that occur more than once in the arrays, and how often. The list
    is emptied and sorted in place, which takes less than half the memory of np.unique."""
    values = np.concatenate(held)
    held.clear()
    values.sort()
    same = np.zeros(len(values) + 1, bool)  # as the one before
    np.equal(values[1:], values[:-1], out=same[1:-1])
    first = np.flatnonzero(~same[:-1] & same[1:])
    return values[first], np.flatnonzero(same[:-1] & ~same[1:]) - first + 1


def _frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent shingles, and their counts. Shingles
    met only once among thousands of documents are not counted."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = _repeated(held)
            return pa.RecordBatch.from_arrays([values.view(np.int64), counts], ["shingle", "n"])

        for batch in batches:
            held, total = [np.empty(0, np.uint64)], 0
            for shingles in _sets(batch.column(0), size):
                held.append(shingles)
                total += len(shingles)
                if total > _COUNTED:
                    yield counted(held)
                    held, total = [np.empty(0, np.uint64)], 0
            yield counted(held)

    counts = checkpointed(texts.mapInArrow(count, "shingle bigint, n bigint")
                          .groupBy("shingle").agg(F.sum("n").alias("n")))
    table = counts.where(F.col("n") >= count_cutoff(counts, "n", FREQUENT)).toArrow()
    hashes = table.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table.column("n").to_numpy()[order]


def _left_out(n, percent: int):
    """Shingles of a set of ``n`` that the matrix does not keep."""
    return (percent * n + 99) // 100 - 1


def _rarest_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows ``(id, n_shingles, set_id, kept, sketch)``: the rows of the incidence matrix.
    Of equal sets that are met together only the first has its shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(docs.select("text"), size))

    @F.arrow_udf("n_shingles bigint, set_id bigint, kept array<bigint>, sketch array<bigint>")
    @frees_memory
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, known_counts = shared.value
        for texts in batches:
            sizes, ids, kept, sketches, seen = [], [], [], [], set()
            for shingles in _sets(texts, size):
                n, set_id = len(shingles), _set_id(shingles)
                sizes.append(n)
                ids.append(set_id)
                if set_id in seen or not n:
                    kept.append(None)
                    sketches.append(None)
                    continue
                seen.add(set_id)
                sketch = _sketch(shingles)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    counts = np.where(known[at] == shingles, known_counts[at], 0)
                    shingles = shingles[np.argsort(counts, kind="stable")]
                kept.append(shingles[:n - _left_out(n, percent)].view(np.int64))
                sketches.append(sketch)
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                              *[pa.array(lists, pa.list_(pa.int64())) for lists in (kept, sketches)]],
                                             ["n_shingles", "set_id", "kept", "sketch"])

    return docs.select("id", describe("text").alias("s")).select("id", "s.*")


def _similar(size: int, percent: int):
    """Whether two texts have the given sets and these are similar."""

    @F.arrow_udf("boolean")
    @frees_memory
    def compare(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for first, first_id, second, second_id in batches:
            found = []
            for a, a_id, b, b_id in zip(_sets(first, size), first_id.to_pylist(), _sets(second, size), second_id.to_pylist()):
                common = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * common >= percent * (len(a) + len(b) - common)
                             and _set_id(a) == a_id and _set_id(b) == b_id)
            yield pa.array(found, pa.bool_())

    return compare


class _Join:
    """One run of the join: the kept part of the matrix and the links so far."""

    def __init__(self, docs: DataFrame, size: int, percent: int):
        self.docs, self.size, self.percent = docs, size, percent
        self.scratch = Scratch(docs.sparkSession, "shingle-join")
        self.sets = self.scratch.keep(_rarest_shingles(docs, size, percent), "sets")
        cells = self.sets.select(F.posexplode("kept").alias("place", "shingle"), "set_id", F.col("n_shingles").alias("n"))
        shared = (cells.groupBy("shingle").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi"))
                  .where("lo < hi").select("shingle"))
        shared = bounded_broadcast(self.scratch.keep(shared, "shared"))
        matrix = self.scratch.keep(cells.join(shared, "shingle").distinct(), "cells")
        degrees = matrix.groupBy("set_id").agg(F.count("*").alias("degree"))
        self.matrix = self.scratch.keep(matrix.join(degrees, "set_id"), "matrix")
        self.scratch.drop("shared", "cells")
        self.links = None
        self.names = []

    def components(self) -> DataFrame | None:
        return None if self.links is None else connected_components(self.links)

    def labelled(self) -> DataFrame:
        """The matrix with each row's component so far, without columns that lie
        within one component."""
        found = self.components()
        if found is None:
            return self.matrix.withColumn("component", F.col("set_id"))
        rows = (self.matrix.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
        mixed = (rows.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
                 .where("lo < hi").select("shingle"))
        return rows.join(mixed, "shingle")

    def counted(self, products: DataFrame, a, b) -> DataFrame:
        """Pairs ``(a, b, common)`` whose overlap counts reach what their sizes ask for."""
        larger, needed = F.greatest("a.n", "b.n"), self.needed()
        return (products.where((100 * F.least("a.n", "b.n") >= self.percent * larger)
                               & (F.col("a.component") != F.col("b.component")))
                .groupBy(a.alias("a"), b.alias("b"))
                .agg(F.count("*").alias("common"),
                     F.min(needed - F.floor((self.percent * larger + 99) / 100) + 1).alias("least"))
                .where("common >= least"))

    def star(self, turn: int) -> DataFrame:
        """For each row, the chosen row of its columns that shares most with it.
        Rows with many shared shingles are chosen, others of them each turn."""
        rows = self.labelled()
        order = F.struct(F.floor(F.log2("degree") * 4), F.xxhash64("set_id", F.lit(turn)))
        chosen = (rows.groupBy("shingle").agg(F.max(F.struct(order.alias("order"), "set_id", "n", "component")).alias("m"))
                  .select("shingle", "m.*"))
        pairs = self.counted(chosen.alias("a").join(rows.alias("b"), "shingle"),
                             F.col("a.set_id"), F.col("b.set_id"))
        return pairs.groupBy("b").agg(F.max_by("a", F.struct("common", "a")).alias("a")).select("a", "b")

    def rest(self) -> DataFrame:
        """All pairs between different components. In each column, rows of its
        largest component are only paired with the others."""
        rows = self.labelled()
        largest = (rows.groupBy("shingle", "component").count()
                   .groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
        rows = rows.join(largest, "shingle").withColumn("outside", F.col("component") != F.col("largest"))
        sketches = (self.sets.where("sketch IS NOT NULL").join(self.matrix.select("set_id").distinct(), "set_id", "left_semi")
                    .groupBy("set_id").agg(F.first("sketch").alias("s")))
        sketches = self.scratch.keep(sketches.select("set_id", *[F.col("s")[i].alias(f"s{i}") for i in range(_SKETCH)]), "sketches")
        rows = rows.join(bounded_broadcast(sketches), "set_id")
        once = ~F.col("b.outside") | (F.col("a.set_id") < F.col("b.set_id"))
        # All rows list their shingles in one order. What two sets share begins with their
        # first common shingle, so there both must have as many left as they need to share.
        left = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
        differing = sum(F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(_SKETCH))
        pairs = (rows.where("outside").alias("a").join(rows.alias("b"), "shingle").where(once)
                 .where((F.col("a.component") != F.col("b.component")) & (left >= self.needed())
                        & (differing <= F.col("a.n") + F.col("b.n") - 2 * self.needed())))
        return pairs.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()

    def needed(self):
        """Shingles that sets of the sizes ``a.n`` and ``b.n`` must share."""
        return F.ceil(self.percent * (F.col("a.n") + F.col("b.n")) / (100 + self.percent) - 1e-9)

    def link(self, pairs: DataFrame, name: str) -> None:
        """Compare the whole sets of pairs and keep those that are similar."""
        pairs = self.scratch.keep(pairs.select("a", "b"), f"pairs-{name}")
        wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        # Copies of a set are reduced to one row before they meet those wanted.
        owners = self.scratch.keep(self.sets.groupBy("set_id").agg(F.min("id").alias("owner")).join(wanted, "set_id"), f"owners-{name}")
        ids, sets = bounded_broadcasts(owners.select("owner").distinct(), owners.select("set_id"))
        # An id may stand for several texts, so their sets are told by their own ids.
        # They are stored before the next join, which Spark would put first.
        texts = (self.docs.join(ids, F.col("id").eqNullSafe(F.col("owner")), "left_semi")
                 .select(shingle_set(F.col("text"), self.size)["set_id"].alias("set_id"), "text"))
        texts = self.scratch.keep(texts, f"texts-{name}").join(sets, "set_id", "left_semi").dropDuplicates(["set_id"])
        both = (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
                .where(_similar(self.size, self.percent)("text_a", "a", "text_b", "b")).select("a", "b"))
        found = self.scratch.keep(both, f"links-{name}")
        self.scratch.drop(f"pairs-{name}", f"texts-{name}", f"owners-{name}")
        self.names.append(f"links-{name}")
        self.links = found if self.links is None else self.links.union(found)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``set_id`` and
    ``component_id``, the smallest id that can be reached over links between
    texts whose shared shingles are ``percent`` of all their shingles or more.
    """
    return _grouped(docs, id_col, text_col, size, percent, "component_id").withColumnRenamed("id", id_col)


def _grouped(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int, group: str) -> DataFrame:
    """Rows ``(id, n_shingles, set_id)`` and either ``component_id`` or ``component``,
    which differs between components also where ids are missing or shared."""
    join = _Join(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), size, percent)
    for turn in range(_STARS):
        join.link(join.star(turn), f"star{turn}")
    join.link(join.rest(), "rest")
    sets = join.sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
    groups = (sets.join(join.components().withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("single", F.col("component").isNull() & (F.col("copies") == 1))
              .withColumn("component", F.coalesce("component", "set_id")).where("NOT single"))
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = groups.join(least, "component") if group == "component_id" else groups
    # Documents that are alone need no look-up, so few sets are left to find.
    ids = bounded_broadcast(join.scratch.keep(ids.select("set_id", F.lit(True).alias("grouped"), F.col(group).alias("found")), "ids"))
    own = F.col("id" if group == "component_id" else "set_id")
    full = (join.sets.where("n_shingles > 0").join(ids, "set_id", "left")
            .withColumn(group, F.when(F.col("grouped"), F.col("found")).otherwise(own)))
    columns = ("id", "n_shingles", "set_id", group)
    alone = join.sets.where("n_shingles = 0").withColumn(group, own)
    found = join.scratch.keep(full.select(*columns).union(alone.select(*columns)), "found")
    join.scratch.drop("sets", "matrix", "ids", "sketches", *join.names)
    return found


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of similar texts, that with the
    smallest id (missing ones last; of texts that share it, any one). Texts without words are no copies of each other and all stay.
    """
    found = _grouped(docs, id_col, text_col, size, percent, "component")
    worded = found.where("n_shingles > 0")
    place = F.struct(F.col("id").isNull().alias("missing"), "id", "set_id")
    first = (worded.groupBy("component").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first < last").select("component", "first"))
    gone = F.coalesce((F.col("n_shingles") > 0) & (place != F.col("first")), F.lit(False))
    marked = found.join(bounded_broadcast(first), "component", "left").withColumn("gone", gone)
    # Most ids tell alone whether their row stays. Texts are only hashed again where
    # some of an id's rows stay and others go, or where ids are missing.
    ids = (marked.groupBy("id").agg(F.count("*").alias("n"), F.count_if("gone").alias("n_gone"))
           .where("id IS NULL OR n > 1 OR n_gone > 0").select("id", F.expr("id IS NULL OR n_gone < n").alias("mixed")))
    ids = Scratch(docs.sparkSession, "near-copies").keep(ids, "ids")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.col(text_col).alias("row_text"))
    kept = (rows.where("row_id IS NOT NULL").join(bounded_broadcast(ids.select("id")), F.col("row_id") == F.col("id"), "left_anti")
            .select("row.*"))
    mixed = ids.where("mixed").select("id")
    if mixed.isEmpty():
        return kept
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_set") == F.col("set_id"))
    rest = (rows.where("row_id IS NULL").union(rows.join(bounded_broadcast(mixed), F.col("row_id") == F.col("id"), "left_semi"))
            .select("row", "row_id", shingle_set(F.col("row_text"), size)["set_id"].alias("row_set"))
            .join(bounded_broadcast(marked.where("gone").select("id", "set_id").distinct()), same, "left_anti"))
    repeated = worded.groupBy("id", "set_id").count().where("count > 1").select("id", "set_id")
    if not repeated.isEmpty():  # one of each set of repeated rows
        repeated = bounded_broadcast(repeated)
        rest = (rest.join(repeated, same, "left_anti")
                .union(rest.join(repeated, same, "left_semi").dropDuplicates(["row_id", "row_set"])))
    return kept.union(rest.select("row.*"))
