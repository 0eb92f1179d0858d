"""Find passages of benchmark questions and answers in a corpus.

All windows of the benchmark's normalised texts go into one Aho-Corasick
automaton whose alphabet is words, so each document is scanned once whatever
the number of windows, and a match always starts and ends at word borders.
Matches are mapped back to character offsets of the original text.

A word is a run of letters and digits: A-Z are lower-cased, and every
character outside ASCII counts as part of a word. A window is ``window``
consecutive words of an item; an item with fewer words is one window.

Defined results: a NULL or wordless document has no words and no matches; a
wordless item matches nothing; items with equal ids are one item, and an item
without id marks words but is not listed. Every row is scanned on its own, so
repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from carelake.llm.memory import frees_memory
from carelake.llm.scratch import checkpointed

WINDOW = 10
# Benchmark text per automaton. An automaton takes about a hundred times the
# bytes of its text, so a larger benchmark is matched in several passes.
BLOCK_BYTES = 1_000_000

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPAN_TYPE = T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "n_words", "start", "end")])
MATCH_TYPE = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                           T.StructField("spans", T.ArrayType(SPAN_TYPE)),
                           T.StructField("item_ids", T.ArrayType(T.StringType()))])


class WindowMatcher:
    """The automaton over a list of (item id, text)."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = {}
        for item_id, text in items:
            words = WORD.findall((text or "").encode("utf-8").lower())
            ids = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words)
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(ids[at:at + window], set()).add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for ids, found in owners.items():
            self.automaton.add_word(ids, (len(ids), frozenset(found)))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: str | None, earlier: dict | None = None) -> dict:
        """Words, hit words, merged spans and item ids of one text; ``earlier``
        is what other automata found in the same text."""
        data = (text or "").encode("utf-8")
        lowered = data.lower()
        words = WORD.findall(lowered)
        hit = np.zeros(len(words) + 2, np.int8)
        items = set(earlier["item_ids"] if earlier else ())
        for span in earlier["spans"] if earlier else ():
            hit[span["first_word"] + 1:span["first_word"] + span["n_words"] + 1] = 1
        if words and not self.empty:
            find = self.vocabulary.get
            matched = set()
            for last, window in self.automaton.iter(tuple([find(w, 0) for w in words])):
                hit[last + 2 - window[0]:last + 2] = 1
                matched.add(window[1])
            items.update(*matched)
        spans = []
        if hit.any():
            edges = np.flatnonzero(np.diff(hit))
            borders = [m.span() for m in WORD.finditer(lowered)]
            done = chars = 0
            for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
                start, stop = borders[first][0], borders[end - 1][1]
                begin = chars + len(data[done:start].decode("utf-8"))
                done, chars = stop, begin + len(data[start:stop].decode("utf-8"))
                spans.append({"first_word": first, "n_words": end - first, "start": begin, "end": chars})
        return {"n_words": len(words), "n_hit": int(hit.sum()), "spans": spans,
                "item_ids": sorted(i for i in items if i is not None)}


def _scanner(items, window: int):
    """Column function (text, earlier matches) -> matches for broadcast items."""

    @F.arrow_udf(MATCH_TYPE)
    @frees_memory
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = WindowMatcher(items.value, window)
        for texts, earlier in batches:
            yield pa.array((matcher.scan(t.as_py(), e.as_py()) for t, e in zip(texts, earlier)),
                           to_arrow_type(MATCH_TYPE))

    return scan


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", output_col: str = "matches",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column: ``n_words``, ``n_hit`` (words inside a
    window's occurrence), ``spans`` (merged occurrences, as word positions and
    as character offsets ``[start, end)``) and ``item_ids`` (sorted text). An
    input column of that name is replaced.

    The benchmark is taken in blocks of about ``block_bytes``, and each block's
    items are broadcast. With several blocks the documents are checkpointed
    between passes, so a task holds one automaton at a time.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    found = F.lit(None).cast(MATCH_TYPE)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part.toLocalIterator()])
        docs = docs.withColumn(output_col, _scanner(shared, window)(F.col(text_col), found))
        found = F.col(output_col)
        if block < blocks - 1:
            docs = checkpointed(docs)
    return docs
