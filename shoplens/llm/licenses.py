"""Find short licence notices in documents, misspelt ones included."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import let_workers_import, one_row_per_document, table
from shoplens.llm.texts import pieces

#: A-Z become a-z, digits, letters and non-ASCII bytes stay, and every other byte separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A short notice as lower-case words, the licence it names, and the edits (characters) that it may differ by."""

    label: str
    words: str
    edits: int = 0

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """The notice cut into one more piece than it may have edits, each with its place: one piece is always intact."""
        n = self.edits + 1
        cuts = [len(self.words) * i // n for i in range(n + 1)]
        return [(a, self.words[a:b].encode()) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(self.words, literal_spaces=True)}){{e<={self.edits}}}(?![^ ])")


#: Names of licences, which must be exact, and longer phrases that name or open one, which may be misspelt.
NOTICES = (
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("gpl", "gnu general public license"),
    Notice("mit", "mit license"),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache", "licensed under the apache license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by", "licensed under cc by", 1),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "released under the mit license", 1),
    Notice("mpl", "mozilla public license", 2),
)

FOUND = "array<struct<label:string,edits:int,first_word:long,n_words:int,notice:string>>"
_FIELDS = {"label": pa.string(), "edits": pa.int32(), "first_word": pa.int64(), "n_words": pa.int32(), "notice": pa.string()}


def _exact(text: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, 0) of each place where the words of a notice stand in a folded text."""
    whole, out = b" " + notice.words.encode() + b" ", []
    at = text.find(whole)
    while at >= 0:
        out.append((at + 1, at + len(whole) - 1, 0))
        at = text.find(whole, at + 1)
    return out


def _near(text: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, edits) of the places where a notice stands with at most its number of edits, none overlapping."""
    size, slack = len(notice.words), 4 * notice.edits  # a character has up to four bytes
    windows = []
    for place, seed in notice.seeds:
        at = text.find(seed)
        while at >= 0:
            windows.append((max(0, at - place - slack), min(len(text), at - place + size + slack)))
            at = text.find(seed, at + 1)
    out, upto = [], 0
    for start, end in sorted(windows):
        start = max(text.rfind(b" ", 0, start + 1) + 1, upto)
        end = text.find(b" ", end)
        end = len(text) if end < 0 else end
        while start < end:
            part = text[start:end].decode(errors="replace")
            found = notice.pattern.search(part)
            if found is None:
                break
            a = start + len(part[: found.start()].encode())
            b = a + len(found[0].encode())
            out.append((a, b, sum(found.fuzzy_counts)))
            start = upto = b + 1
    return out


def notices_in(text: bytes, notices: Sequence[Notice]) -> tuple[int, list[tuple[str, int, int, int, str]]]:
    """Return the number of words of a UTF-8 text and the notices in it: label, edits, first word, words, text.

    Every place of a notice without edits counts. One that may have edits counts only where no earlier notice of its label stands.
    """
    own = text.translate(_FOLD).split()
    folded, taken = b" " + b" ".join(own) + b" ", {}
    for notice in sorted(notices, key=lambda n: n.edits > 0):
        places = taken.setdefault(notice.label, [])
        if not notice.edits:
            places += _exact(folded, notice)
        elif found := _near(folded, notice):
            places.sort()
            starts, ends = [x[0] for x in places], sorted(x[1] for x in places)
            # Nothing overlaps if as many places start before this one ends as end before it starts.
            places += [x for x in found if bisect_left(starts, x[1]) == bisect_right(ends, x[0])]
    out, word, upto = [], -1, 0
    for at, end, edits, label in sorted((*x, label) for label, places in taken.items() for x in places):
        word, upto = word + folded.count(b" ", upto, at), at
        out.append((label, edits, word, folded.count(b" ", at, end) + 1, folded[at:end].decode()))
    return len(own), out


def license_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find the ``notices`` in every whole text: doc_id, n_words and ``found``, one entry for each place.

    Texts are compared as lower-case words (A-Z alone are lower-cased) of letters, digits and non-ASCII characters, so line breaks
    and punctuation inside a notice don't matter. A notice that may have k edits is cut into k + 1 pieces, one of which must be
    intact; the places of the pieces are then checked for the whole notice with at most k characters inserted, deleted or
    replaced. Each entry holds the label, its edits, its first word (from 0), its number of words and its text.

    NULL and empty texts have no words and an empty list. Rows without doc_id take no part; of rows that share one, the greatest
    text counts. Other columns are ignored.
    """
    let_workers_import(docs.sparkSession)
    notices = tuple(notices)
    kind = pa.list_(pa.struct(list(_FIELDS.items())))

    def scan(batches):
        for batch in (p for b in batches for p in pieces(b)):
            total, found = [], []
            for text in batch.column("text"):
                n, own = notices_in(text.as_buffer().to_pybytes(), notices)
                total.append(n)
                found.append([dict(zip(_FIELDS, x)) for x in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "found"]
            )

    return one_row_per_document(docs).mapInArrow(scan, f"doc_id long, n_words long, found {FOUND}")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names, exactly (``base_labels``) or also in misspelt and longer notices (``labels``).

    ``score`` is the share of the closest notice's characters that need no edit; 0 without a notice.
    """
    found = license_notices(table(spark, tables, "documents"))
    names = [n.words for n in NOTICES if not n.edits]
    base = F.filter("found", lambda x: (x["edits"] == 0) & x["notice"].isin(names))

    def labels(of: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ",")

    alike = F.transform("found", lambda x: 1 - x["edits"] / F.greatest(F.char_length(x["notice"]), F.lit(1)))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda x: x["first_word"])).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("found").alias("labels"),
        F.greatest(F.lit(0.0), F.coalesce(F.array_max(alike), F.lit(0.0))).alias("score"),
        "found",
    )
