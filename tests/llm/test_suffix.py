"""Suffix arrays and removal of repeated byte strings against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplens.llm import suffix
from shoplens.llm.suffix import repeated_bytes, suffix_arrays
from tests.llm.rows import COLUMNS, corpus


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_suffix_arrays(letters):
    texts = np.random.default_rng(letters).integers(0, letters, (300, 37)).astype(np.int16)
    for text, got in zip(texts.tolist(), suffix_arrays(texts)):
        assert got.tolist() == sorted(range(37), key=lambda i: text[i:])


def expected(rows, window):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - window + 1):
            own = data[i : i + window]
            if own in seen:
                gone[i : i + window] = True
            seen.add(own)
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (left, len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()))
    return out


@pytest.mark.parametrize(("window", "gram", "lane"), [(100, 32, 1200), (20, 8, 1200), (20, 8, 90)])
def test_matches_brute_force(spark, monkeypatch, window, gram, lane):
    monkeypatch.setattr(suffix, "LANE", lane)
    rows = corpus()
    pick, text = random.Random(3), "x" * 20 + corpus()[3][1]
    for i in range(40):  # near copies that all share some strings
        at = pick.randrange(len(text))
        rows.append((1000 + i, text[:at] + str(i) + text[at:], 0, ""))
    got = repeated_bytes(spark.createDataFrame(rows, COLUMNS).repartition(3), window, gram).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected(rows, window)


def test_whole_characters_and_odd_rows(spark):
    assert repeated_bytes(spark.createDataFrame([], COLUMNS)).count() == 0
    text = "é" * 100
    rows = [(1, text, 0, ""), (1, text, 0, ""), (1, None, 0, ""), (None, text, 0, ""), (2, "a" + text + "ü", 0, "")]
    got = repeated_bytes(spark.createDataFrame(rows, COLUMNS), 21, 8, whole_characters=True).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == [1, 2]
    assert got[1].kept.decode() == "aü"
