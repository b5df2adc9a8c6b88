"""The prefix trie against a brute-force version, in one shard and in many."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shoplens.llm.parentheses import Parentheses, smallest
from shoplens.llm.prefixes import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, depth int"


@pytest.mark.parametrize("n", [1, 2, 40, 3000])
def test_subtrees_of_random_trees(n):
    pick = np.random.default_rng(n)
    for drop in (1, 3, 1000):
        depths = [0]
        while len(depths) < n:
            depths.append(int(pick.integers(max(1, depths[-1] - drop), depths[-1] + 2)))
        ends = Parentheses(np.array(depths)).subtrees()
        assert ends.tolist() == [next((j for j in range(i + 1, n) if depths[j] <= depths[i]), n) for i in range(n)]
        values = pick.integers(0, 99, n)
        assert smallest(values, np.arange(n), ends).tolist() == [values[i:j].min() for i, j in enumerate(ends)]


def _expected(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(own) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        up = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), up, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda x: x[:2])


@pytest.mark.parametrize("shard", [50_000, 60, 7])
def test_matches_brute_force(spark, shard):
    # Made-up turns: few distinct ones, so that conversations share openings, with one long and many equal conversations.
    pick = random.Random(3)
    turns = [("user", "a b c"), ("bot", "a"), ("user", ""), ("", "a  b\n"), ("user", "x y z w")]
    conversations = {i: tuple(pick.choice(turns) for _ in range(pick.randint(1, 5))) for i in range(40)}
    conversations |= {i: (turns[0], turns[1]) for i in range(90, 130)} | {200: (turns[0],) * 40, 300: ()}
    rows = [(c, t, role or None, text or None, c) for c, own in conversations.items() for t, (role, text) in enumerate(own)]
    pick.shuffle(rows)
    everyone = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, text string")
    got = prefix_trie(spark.createDataFrame(rows, COLUMNS), everyone, shard).collect()
    assert sorted(map(tuple, got), key=lambda x: x[:2]) == _expected(conversations)


def test_no_rows_and_odd_rows(spark):
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(5, 1, "a", "x", 0), (5, None, "b", "y", 0), (5, 1, "a", "x", 0), (None, 1, "a", "x", 0)]
    got = prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, got), key=lambda x: x[:2]) == _expected({5: (("b", "y"), ("a", "x"), ("a", "x"))})
