"""Line removal, vector search and token files against brute-force versions."""

from __future__ import annotations

import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import neighbours
from shoplens.llm.lines import PerfectHash, line_dedup
from shoplens.llm.neighbours import dealt, nearest
from shoplens.llm.token_files import token_counts
from tests.llm.rows import COLUMNS, corpus

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    index = PerfectHash(PerfectHash.levels(keys)).index(keys)
    assert sorted(index) == list(range(len(keys)))


def test_lines(spark):
    rows = corpus() + [(900 + i, f"same line here\nx\n\n own line {i}\nSAME line here \r\nä  common line", 0, "") for i in range(30)]
    first = {}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    for doc_id, text, *_ in sorted(rows):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    want = {}
    for doc_id, text, *_ in rows:
        own = (text or "").split("\n")
        left = [x for x in own if len(key(x)) < 10 or first[key(x)] == doc_id]
        want[doc_id] = ("\n".join(left), len(own), len(own) - len(left))
    got = line_dedup(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert line_dedup(spark.createDataFrame([], COLUMNS)).count() == 0


def brute(rows, k):
    ids = np.array([i for i, v in rows])
    x = np.array([v for i, v in rows], float)
    out = {}
    for i, v in zip(ids, x):
        if i % 10 == 0:
            apart = np.sqrt(((x - v) ** 2).sum(axis=1))
            order = [j for j in np.lexsort((ids, apart)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), float(apart[j])) for j in order]
    return out


def test_vectors(spark):
    draw = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3000, 16)))]
    rows += [(3000 + i, rows[0][1]) for i in range(100)]
    odd = [(9990, None), (9980, [0.0] * 16), (9970, [1.0] * 15 + [None]), (9960, [float("nan")] * 16), (9950, [1.0]), (None, rows[1][1]), (9940, [float("inf")] * 16)]
    got = {}
    for r in nearest(spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>"), "vec_id % 10 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    rows = [(i, np.array(v, np.float32).tolist()) for i, v in rows]
    want = brute(rows, 10)
    assert got.keys() == want.keys()
    found = np.mean([len({a for a, _ in got[q]} & {a for a, _ in want[q]}) / 10 for q in want])
    assert found >= 0.9
    assert [a for a, _ in got[3050]] == [a for a, _ in want[3050]] and got[3050][0] == (0, 0.0)


def test_vectors_beside_tight_groups(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    grouped = centres[draw.integers(0, 40, 4200)] + 0.45 * draw.normal(size=(4200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([grouped, draw.normal(size=(1800, 16))]))]
    got = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 10 = 0").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    found = {q: len(got[q] & {a for a, _ in own}) / 10 for q, own in brute(rows, 10).items()}
    assert np.mean([x for q, x in found.items() if q < 4200]) >= 0.9
    assert np.mean([x for q, x in found.items() if q >= 4200]) >= 0.9


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [50.0, 1.0]), (2, [-90.0, 4.0])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 100 = 0").orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 2)]
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id % 100 = 0").count() == 0


def test_groups_of_vectors_and_queries_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    cell = F.array(F.lit(3).cast("long"))
    members = spark.range(400).select(F.lit(0).alias("t"), cell.alias("cell"), F.col("id").alias("vec_id"))
    visits = spark.range(300).select(F.lit(0).alias("t"), cell.alias("cell"), F.col("id").alias("q"))
    own, asked = dealt(members, visits)
    group = ["t", "cell", "part", "share"]
    for side in (own, asked):
        assert max(r["count"] for r in side.groupBy(*group).count().collect()) <= 100
    met = own.join(asked, group).select("vec_id", "q")
    assert met.count() == met.distinct().count() == 400 * 300


def test_vectors_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(8).normal(size=(600, 8)))]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 10 = 0", recall=0.999999).collect()
    got = {(r.query_id, r["rank"]): r.vec_id for r in found}
    want = {(q, i + 1): x for q, own in brute(rows, 10).items() for i, (x, _) in enumerate(own)}
    assert got.keys() == want.keys()
    assert np.mean([got[x] == want[x] for x in want]) > 0.99


@pytest.mark.parametrize("block", [3, 7, 1000])
def test_token_files(spark, tmp_path, block):
    files = {"a": [1, 2, 9, 9, 3, 3, 3, 3, 3, 3, 3, 3, 9, 4], "b": [9], "c": [5] * 20, "d": [], "e": [5, 5, 9, 1, 9, 2, 2, 2, 9]}
    want = set()
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
        at = 0
        for i, end in enumerate([j for j, x in enumerate(ids) if x == 9]):
            want.add((name, i, end - at, True))
            at = end + 1
        if at < len(ids):
            want.add((name, ids.count(9), len(ids) - at, False))
    got = token_counts(spark, str(tmp_path), 9, block=block).collect()
    assert len(got) == len(want)
    assert {(r.file.rsplit("/", 1)[1], *tuple(r)[1:]) for r in got} == want
