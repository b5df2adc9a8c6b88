"""Removal of repeated word windows against a brute-force version."""

from __future__ import annotations

import re

import pytest

from shoplens.llm.substring import substring_dedup
from tests.llm.rows import COLUMNS, corpus


def expected(rows, window):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            own = tuple(words[i : i + window])
            if own in seen:
                gone.update(range(i, i + window))
            seen.add(own)
        out[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


@pytest.mark.parametrize(("window", "gram"), [(20, 8), (5, 2)])
def test_matches_brute_force(spark, window, gram):
    rows = corpus()
    got = substring_dedup(spark.createDataFrame(rows, COLUMNS).repartition(3), window, gram).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected(rows, window)


def test_empty_and_repeated_rows(spark):
    assert substring_dedup(spark.createDataFrame([], COLUMNS)).count() == 0
    text = " ".join(map(str, range(30)))
    rows = [(1, text, 1, ""), (1, text, 1, ""), (1, None, 1, ""), (None, text, 1, ""), (2, text, 1, "")]
    got = substring_dedup(spark.createDataFrame(rows, COLUMNS)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.n_removed, r.n_spans) for r in got] == [(1, 30, 0, 0), (2, 30, 30, 1)]
