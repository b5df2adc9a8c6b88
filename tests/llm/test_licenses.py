"""Licence notices: exact phrases against a brute-force search, and misspelt ones."""

from __future__ import annotations

import re

import pytest

from shoplens.llm.licenses import NOTICES, Notice, document_licenses, license_notices, notices_in
from tests.llm.rows import COLUMNS, corpus

# Made up for the tests.
TEXTS = [
    "Licensed under the Apache License, Version 2.0. MIT\nlicense! cc  by cc by",
    "cc by-cc/by CC.BY é",
    "limit license, it license, acc by, gnu general public licenses",
    None,
    "",
]


def test_exact_phrases(spark, tmp_path):
    rows = [(i, t, i, None) for i, t in enumerate(TEXTS + [r[1] for r in corpus()])]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    named = {n.words: n.label for n in NOTICES if not n.edits}
    want = {}
    for doc_id, text, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        found = [(i, label) for p, label in named.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in found]
        want[doc_id] = (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))
    got = document_licenses(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == want
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("GNU Genral Public Licence v3", [("gpl", 2, 0, 4, "gnu genral public licence")]),
        ("by permision is herby granted,\nfree off charge é", [("mit", 3, 1, 7, "permision is herby granted free off charge")]),
        ("Mozilla Püblic License", [("mpl", 1, 0, 3, "mozilla püblic license")]),
        ("gnu general license of the public", []),
    ],
)
def test_misspelt_notices(text, found):
    assert notices_in(text.encode(), NOTICES)[1] == found


def test_many_notices_in_a_long_text():
    n, found = notices_in(b"mozila public license and " * 20_000, [Notice("mpl", "mozilla public license", 2)])
    assert n == 80_000 and [x[2] for x in found] == list(range(0, 80_000, 4))


def test_no_rows_and_repeated_rows(spark):
    assert license_notices(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(1, "mit license", 1, ""), (1, "mit license", 1, ""), (None, "cc by", 1, "")]
    assert [(r.doc_id, len(r.found)) for r in license_notices(spark.createDataFrame(rows, COLUMNS)).collect()] == [(1, 1)]
