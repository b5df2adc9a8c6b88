"""Exact and near copies against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import exact, neardup
from shoplens.llm.exact import exact_dedup
from shoplens.llm.groups import components, probably_among
from shoplens.llm.neardup import least_matches, near_duplicates
from tests.llm.rows import COLUMNS, corpus

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_equal_texts(spark, monkeypatch):
    monkeypatch.setattr(exact, "BLOCK", 16)
    rows = corpus() + [(901, "ÀB cd" * 30, 0, ""), (902, "Àb CD" * 30, 0, ""), (903, "àb CD" * 30, 0, "")]
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {
        d: (max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for d in ids
    }


def reachable(links, ids):
    label = {d: d for d in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text, size):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if len(own) >= size else {tuple(own)} - {()}


def expected(rows, size):
    sets = {d: shingles(t, size) for d, t, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = reachable(links, sets)
    return {d: (len(s), label[d], label[d] == d) for d, s in sets.items()}


def test_near_copies(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 7)
    pick, rows = random.Random(8), corpus()
    text = [str(pick.random()) for _ in range(120)]
    for i in range(60):  # a chain: each copy changes a word of the one before
        text = list(text)
        text[pick.randrange(120)] = f"changed{i}"
        rows.append((1000 + pick.randrange(10**9), " ".join(text), 0, ""))
    got = near_duplicates(spark.createDataFrame(rows, COLUMNS).repartition(3), shingle=4).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows, 4)


def test_no_task_needs_two_python_workers(spark, monkeypatch):
    """Workers are kept for later tasks, so a task that needs two doubles what an executor's Python holds from then on."""
    plans = []

    def planned(links, whole=neardup.components):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return whole(links)

    monkeypatch.setattr(neardup, "components", planned)
    near_duplicates(spark.createDataFrame(corpus(), COLUMNS))
    between = [re.split("MapInArrow", plan)[1:-1] for plan in plans]
    assert [len(x) for x in between] == [0, 1]
    assert "Exchange hashpartitioning(doc_id" in between[1][0]


def test_pruning_keeps_similar_pairs():
    for n in (40, 240):
        low = least_matches(n, 0.8, 1e-6)
        assert 0.4 * n < low < 0.75 * n
        assert np.mean(np.random.default_rng(1).binomial(n, 0.8, 100_000) < low) < 1e-4


def test_components(spark):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(pick.randrange(100, 200), pick.randrange(100, 200)) for _ in range(60)] + [(300, i) for i in range(301, 340)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = reachable(links, {x for p in links for x in p if p[0] != p[1]})
    assert {r.doc_id: r.component_id for r in got} == want


def test_no_rows_and_odd_rows(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert exact_dedup(none).count() == 0
    assert near_duplicates(none).count() == 0
    odd = spark.createDataFrame([(1, None, 0, ""), (1, "a b", 0, ""), (None, "a b", 0, ""), (2, "A B", 0, "")], COLUMNS)
    assert [(r.doc_id, r.keep_id) for r in exact_dedup(odd).orderBy("doc_id").collect()] == [(1, 2), (2, 2)]
    assert [(r.doc_id, r.component_id) for r in near_duplicates(odd).orderBy("doc_id").collect()] == [(1, 1), (2, 1)]


def test_filter_of_a_few_documents(spark):
    docs = spark.range(-5000, 5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    few = docs.where("doc_id % 100 = 0")
    left = {r.doc_id for r in probably_among(docs, few).collect()}
    assert left >= set(range(-5000, 5000, 100)) and len(left) < 1000
    assert probably_among(docs, few.limit(0)).count() == 0
