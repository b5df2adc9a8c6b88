"""Byte-level byte-pair encoding and decoding with a published vocabulary file."""

from __future__ import annotations

import heapq
import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.llm.common import let_workers_import, table
from shoplens.llm.texts import pieces

#: How byte-level vocabularies of this family split a text into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WHITE = "\t-\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: White space with what follows it. No word of SPLIT spans two of these, so each is encoded on its own.
_CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: Words up to this length scan all their ranks for each merge; longer ones use a heap.
SHORT = 48
#: Encoded chunks that a worker remembers before it starts anew.
REMEMBERED = 400_000
_NONE = 1 << 60


def _printable() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself where it prints, else from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encode and decode with the vocabulary in ``path`` (the JSON format of the tokenizers library).

    With ``special`` the added tokens of the file are recognised in texts, as that library does by default;
    without it their strings are ordinary text.
    """

    _loaded: dict[tuple[str, bool], Codec] = {}

    @classmethod
    def of(cls, path: str, special: bool = True) -> Codec:
        """The codec of a file, loaded once in each worker."""
        if (path, special) not in cls._loaded:
            cls._loaded[path, special] = cls(path, special)
        return cls._loaded[path, special]

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        bytes_of = _printable()
        raw = lambda s: bytes(bytes_of[c] for c in s)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        #: Rank of the rule for two adjacent tokens, by their ids, and the token that each rule makes.
        self.rules: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(raw, pair.split(" ") if isinstance(pair, str) else pair)
            self.rules.setdefault(self.ids[left] << 32 | self.ids[right], rank)
            self.made.append(self.ids[left + right])
        self.single = [self.ids[bytes([b])] for b in range(256)]
        tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in added.items()}
        content = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in content])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.added = {t: np.array([i], "<i4").tobytes() for t, i in added.items()} if special else {}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.known: dict[str, bytes] = {}
        self.words: dict[str, list[int]] = {}

    def word(self, word: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until no pair has a rule."""
        parts = [self.single[b] for b in word]
        return self._scan(parts) if len(parts) <= SHORT else self._heap(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        """Hold the parts of a word and the rank at each boundary between them in two short lists."""
        rank_of, made = self.rules.get, self.made
        ranks = [rank_of(a << 32 | b, _NONE) for a, b in zip(parts, parts[1:])]
        while ranks:
            low = min(ranks)
            if low == _NONE:
                break
            i = ranks.index(low)
            parts[i] = own = made[low]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | own, _NONE)
            if i < len(ranks):
                ranks[i] = rank_of(own << 32 | parts[i + 1], _NONE)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        """The same merges for a long word: pairs wait in a heap, parts in a linked list."""
        n = len(parts)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            b = end[a]
            if b < n:
                rank = self.rules.get(parts[a] << 32 | parts[b])
                if rank is not None:
                    heapq.heappush(waiting, (rank, a, b, end[b]))

        for i in range(n - 1):
            offer(i)
        while waiting:
            rank, a, b, c = heapq.heappop(waiting)
            if end[a] != b or end[b] != c:
                continue
            parts[a], end[a], end[b] = self.made[rank], c, -1
            if c < n:
                before[c] = a
            offer(a)
            if before[a] >= 0:
                offer(before[a])
        out, a = [], 0
        while a < n:
            out.append(parts[a])
            a = end[a]
        return out

    def _chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for word in SPLIT.findall(chunk):
            own = self.words.get(word)
            if own is None:
                own = self.word(word.encode())
                if len(word) <= SHORT:
                    self.words[word] = own
            ids += own
        for held in (self.known, self.words):
            if len(held) >= REMEMBERED:
                held.clear()
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(chunk) <= SHORT:
            self.known[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        known, out = self.known.get, []
        for part in self.marks.split(text) if self.marks else (text,):
            if part in self.added:
                out.append(self.added[part])
            elif part:
                out += [known(c) or self._chunk(c) for c in _CHUNK.findall(part)]
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        n = self.lengths[ids]
        place = np.arange(n.sum()) + np.repeat(self.starts[ids] - np.cumsum(n) + n, n)
        return self.content[place].tobytes()


def vocabulary(folder: str | None = None) -> str:
    """Path of the 50k byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, path: str, special: bool = True) -> DataFrame:
    """Return doc_id and ids (array of int) for each row; a NULL text has no ids.

    Rows are handled one by one: repeated rows and rows without a doc_id give a row each.
    """
    let_workers_import(docs.sparkSession)

    def run(batches):
        codec = Codec.of(path, special)
        for batch in (p for b in batches for p in pieces(b)):
            found = [codec.encode(t) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``text``, the text that the column ``ids`` stands for, bad UTF-8 replaced; NULL ids give an empty text."""
    let_workers_import(encoded.sparkSession)
    schema = StructType([*encoded.select("doc_id", "ids").schema, StructField("text", StringType())])

    def run(batches):
        codec = Codec.of(path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [
                    codec.decode(np.asarray(ids.values)).decode("utf-8", "replace") if ids.is_valid else ""
                    for ids in part.column("ids")
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document, decode its ids again, and return digests of both."""
    path = vocabulary()
    both = decode(encode(table(spark, tables, "documents"), path), path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
