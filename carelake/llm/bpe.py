"""Byte-pair encoding and decoding with a published tokenizer vocabulary.

:func:`token_ids` turns a text column into packed token ids and
:func:`decoded_text` turns those back into text. Words are merged with a
priority queue of merge ranks over a doubly linked list of symbols: the best
ranked pair is popped, merged in place, and pairs with the new neighbours are
pushed; queue entries whose symbols have since changed are recognised as stale
and skipped. That is O(n log n) in the word's length, so a "word" of a million
letters is no problem.

Defined results: NULL and empty texts have no tokens. Texts are encoded whole,
each on its own, so repeated rows get equal results and an empty table an empty
result. Only the text column enters Python; other columns are left alone.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carelake.llm.memory import frees_memory

# Words remembered per Python worker, so that frequent words are merged once.
# When the store is full, words of more than two tokens, which are rare ones,
# are forgotten; that changes speed, never results.
CACHED_WORDS = 200_000
_ROWS = 1000  # texts whose tokens are held at a time

# How vocabularies with word ends split text, as their files state it, and the
# same rule for the standard library's faster engine. The two agree on all
# characters but the few kinds that `Tokenizer.is_plain` names.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PLAIN_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where it is printable, else the next free code point
    from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Tokenizer:
    """A byte-level BPE with word ends, read from a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None
        self.strings = {i: s for s, i in (vocabulary | self.special).items()}
        symbols = byte_symbols()
        self.inner = [vocabulary[s] for s in symbols]
        self.final = [vocabulary[s + self.suffix] for s in symbols]
        # Pair of ids -> rank and merged id. Both sides are packed into integers
        # of 32-bit fields, which compare and hash faster than tuples.
        self.merges: dict[int, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges.setdefault(vocabulary[left] << 32 | vocabulary[right], rank << 32 | vocabulary[left + right])
        self.words: dict[str, bytes] = {}
        self.plain: set[str] = set()
        self._definition = definition
        self._library = None

    def merge_word(self, word: str) -> list[int]:
        """Token ids of one word."""
        data = word.encode("utf-8", "surrogatepass")
        symbols = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        find, push, pop = self.merges.get, heapq.heappush, heapq.heappop
        queue = [found << 32 | at for at in range(n - 1)
                 if (found := find(symbols[at] << 32 | symbols[at + 1]))]
        heapq.heapify(queue)
        while queue:
            best = pop(queue)
            at, merge = best & 0xFFFFFFFF, best >> 32
            right = after[at]
            if symbols[at] < 0 or right < 0 or find(symbols[at] << 32 | symbols[right]) != merge:
                continue  # stale: one of the two symbols has been merged since
            symbols[at] = merged = merge & 0xFFFFFFFF
            symbols[right] = -1
            after[at] = following = after[right]
            if following >= 0:
                before[following] = at
                if found := find(merged << 32 | symbols[following]):
                    push(queue, found << 32 | at)
            if (previous := before[at]) >= 0 and (found := find(symbols[previous] << 32 | merged)):
                push(queue, found << 32 | previous)
        return [s for s in symbols if s >= 0]

    def is_plain(self, text: str) -> bool:
        """Whether both word patterns split the text alike: it has no numbers
        but decimal digits, no separator controls and no unassigned characters."""
        for char in set(text) - self.plain:
            if unicodedata.category(char) in ("Nl", "No", "Cn") or "\x1c" <= char <= "\x1f":
                return False
            self.plain.add(char)
        return True

    def split_words(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        plain = self.is_plain(text)
        if not text.isascii():
            if not plain and any(unicodedata.category(c) == "Cn" for c in set(text)):
                return self._split_by_library(text)
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no special final sigma
        return (PLAIN_PATTERN if plain else WORD_PATTERN).findall(text.lower())

    def _split_by_library(self, text: str) -> list[str]:
        # Characters newer than Python's Unicode tables are classed by the
        # tokenizers library, whose tables the vocabulary's users go by.
        if self._library is None:
            import tokenizers
            self._library = tokenizers.Tokenizer.from_str(self._definition)
        normal = self._library.normalizer.normalize_str(text)
        return [normal[start:end] for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        known, out = self.words, []
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        for part in parts:
            if part in self.special:
                out.append(np.uint32(self.special[part]).tobytes())
                continue
            words = self.split_words(part)
            for word in set(words).difference(known):
                known[word] = np.array(self.merge_word(word), "<u4").tobytes()
            out.extend(map(known.__getitem__, words))
            if len(known) > CACHED_WORDS:
                short = {w: ids for w, ids in known.items() if len(ids) <= 8}
                self.words = known = short if len(short) < CACHED_WORDS // 2 else {}
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """The tokens' vocabulary strings, joined by blanks as the vocabulary's
        own decoding does when it names no decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_loaded: dict[int, Tokenizer] = {}


def _tokenizer(shared) -> Tokenizer:
    """The tokenizer of a broadcast definition, built once per Python worker."""
    definition = shared.value
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizer(definition)
    return _loaded[key]


class BytePairCodec:
    """Column functions that encode and decode with one vocabulary file.

    The file (a few MB) is read where the session runs and broadcast, so
    executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as fh:
            shared = spark.sparkContext.broadcast(fh.read())

        @F.arrow_udf("binary")
        @frees_memory
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(shared)
            for texts in batches:
                yield pa.array((tokenizer.encode(t.as_py()) for t in texts), pa.binary())

        @F.arrow_udf("string")
        @frees_memory
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(shared)
            for ids in batches:
                yield pa.array((tokenizer.decode(i.as_py()) for i in ids), pa.string())

        @F.arrow_udf("ids binary, decoded string")
        @frees_memory
        def recode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(shared)
            for texts in batches:
                for start in range(0, len(texts), _ROWS):
                    ids = pa.array((tokenizer.encode(t.as_py()) for t in texts.slice(start, _ROWS)), pa.binary())
                    decoded = pa.array((tokenizer.decode(i.as_py()) for i in ids), pa.string())
                    yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        self._encode, self._decode, self._recode = encode, decode, recode

    def token_ids(self, text: Column) -> Column:
        """Packed ids (binary, four little-endian bytes each) of a text column."""
        return self._encode(text)

    def decoded_text(self, ids: Column) -> Column:
        """The text that packed ids stand for."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of the packed ``ids`` and the text ``decoded`` from them, made
        in one pass."""
        return self._recode(text)


def token_count(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
