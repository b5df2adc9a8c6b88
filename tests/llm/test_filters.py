"""The filter audit and its document-term matrix against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from shoplens.llm import terms
from shoplens.llm.filters import filter_audit
from tests.llm.rows import COLUMNS, corpus


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_matrix_holds_every_word(spark, monkeypatch):
    monkeypatch.setattr(terms, "SHARD", 3000)  # many shards
    rows = corpus()
    dictionary, shards = terms.term_shards(spark.createDataFrame(rows, COLUMNS).repartition(2))
    words = {r.code: r.word for r in dictionary.collect()}
    assert len(words) == dictionary.count() == len({w for r in rows for w in _words(r[1])})
    got = {}
    for s in shards.collect():
        ids, ends, codes = (np.frombuffer(s[k], "<i8").tolist() for k in ("doc_ids", "ends", "codes"))
        counts = np.frombuffer(s["counts"], "<i4").tolist()
        for doc_id, a, b in zip(ids, [0, *ends], ends):
            got[doc_id] = {words[c]: n for c, n in zip(codes[a:b], counts[a:b])}
    assert got == {r[0]: dict(Counter(_words(r[1]))) for r in rows}


def _expected(rows, labels):
    seen, found = set(), {}
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        text, words = text or "", _words(text)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * (text in seen)
        seen.add(text)
        found.setdefault(lang or "", []).append((fails, *labels.get(doc_id, (0, 0))))
    out = {}
    for part, docs in found.items():
        runs = {}
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, own in enumerate(order, 1):
                gone = [d for d in left if own in d[0]]
                left = [d for d in left if own not in d[0]]
                runs[order, step] = (
                    len(left), len(gone), sum(own in d[0] for d in docs) - len(gone), sum(d[0] == own for d in docs),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone),
                )
        for (order, step), row in runs.items():
            own = order[step - 1]
            out[part, order, step] = (*row, sum(runs[o, o.index(own) + 1][1] for o, s in runs if s == 1))
    return out


def test_matches_brute_force(spark):
    texts = [r[1] for r in corpus()] + ["SHOUT " * 250, "a|b", " ".join(map(str, range(220))), " ".join(map(str, range(220)))]
    rows = [(i, t, ("en", "fr", None, "")[i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 3 % 2, i % 5 % 2) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit(docs, marks).collect()}
    assert got == _expected(rows, labels)


def test_no_rows_and_odd_labels(spark):
    kinds = "doc_id long, text string, lang string", "doc_id long, quality int, toxic int"
    none, marks = (spark.createDataFrame([], k) for k in kinds)
    assert filter_audit(none, marks).count() == 0
    docs = spark.createDataFrame([(1, "#", None), (None, "#", None)], kinds[0])
    marks = spark.createDataFrame([(1, None, None), (1, 1, 0), (None, 1, 1)], kinds[1])
    first = filter_audit(docs, marks).where("filter_order = 'DABCE' and step = 1").collect()
    assert [tuple(r)[3:] for r in first] == [(0, 1, 0, 0, 1, 0, 60)]
