"""A trie of the turns that conversations begin with, built in shards, and what sharing each prefix would save."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import kept, let_workers_import
from shoplens.llm.parentheses import Parentheses, before, smallest

#: Turns that one shard holds.
SHARD = 50_000
#: Parts that the children of a shared node are dealt to when they look up their parent.
SPREAD = 64
#: Bytes of the hash that stands for a turn.
WIDTH = 16
NO_ENDS = hashlib.sha256().hexdigest()

_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
#: What a path says about each of its nodes (the root first): conversations, the smallest of them, leaves, children and saved
#: tokens that lie outside the paths.
_SIDE = ("convs", "least", "leaves", "children", "saved")
_PATH = {"key": "binary", "path_id": "long", "tokens": "array<long>"} | dict.fromkeys(_SIDE, "array<long>")
_NODE = {
    "conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long",
    "saved_tokens": "long", "ends_sha256": "string", "id": "binary", "parent": "binary",
}
_ENDS = {"met": "binary", "first": "long", "ends": "string"}
_ROW = _NODE | _PATH | _ENDS


def _batch(**columns) -> pa.RecordBatch:
    """Rows with the given columns; the others are NULL."""
    n = len(next(iter(columns.values())))
    arrays = [pa.array(columns[k], _KINDS[t]) if k in columns else pa.nulls(n, _KINDS[t]) for k, t in _ROW.items()]
    return pa.RecordBatch.from_arrays(arrays, list(_ROW))


class Shard:
    """The trie of sorted paths as balanced parentheses, with its nodes in preorder."""

    def __init__(self, rows: list[dict]):
        """``rows`` have a key (turn hashes end to end), path_id, tokens of each turn, and the columns of _SIDE or None."""
        depth, parent, tokens, names, ends = [0], [-1], [0], [b""], []
        path, last = [0], b""
        self.first = None
        for row in rows:
            key, same = row["key"], 0
            size = len(key) // WIDTH
            if last[: len(key)] == key:
                same = size
            while same < size and key[same * WIDTH : (same + 1) * WIDTH] == last[same * WIDTH : (same + 1) * WIDTH]:
                same += 1
            del path[same + 1 :]
            for d in range(same + 1, size + 1):
                turn = key[(d - 1) * WIDTH : d * WIDTH]
                names.append(hashlib.blake2b(names[path[-1]] + turn, digest_size=WIDTH).digest())
                parent.append(path[-1])
                path.append(len(depth))
                depth.append(d)
                tokens.append(row["tokens"][d - 1])
            ends.append(path[-1] if row["convs"] is None else np.array(path))
            self.first = np.array(path) if self.first is None else self.first
            last = key
        self.last = np.array(path)
        self.depth, self.parent, self.names, n = np.array(depth), np.array(parent), names, len(depth)
        self.ends: dict[int, list[int]] = {}
        side = {name: np.zeros(n, np.int64) for name in _SIDE}
        side["least"] += np.iinfo(np.int64).max
        for at, row in zip(ends, rows):
            if row["convs"] is None:
                self.ends.setdefault(at, []).append(row["path_id"])
                side["convs"][at] += 1
                side["least"][at] = min(side["least"][at], row["path_id"])
            else:
                for name in _SIDE:
                    add = np.minimum if name == "least" else np.add
                    side[name][at] = add(side[name][at], row[name])
        tree = Parentheses(self.depth)
        self.stop = tree.subtrees()
        self.leaf = tree.leaves() & (side["children"] == 0)
        self.children = side["children"] + np.bincount(self.parent[1:], minlength=n)
        self.convs = self._subtree(side["convs"])
        self.leaves = self._subtree(side["leaves"] + self.leaf)
        self.own = (self.convs - 1) * np.array(tokens)
        self.saved = self._subtree(side["saved"] + self.own)
        self.least = smallest(side["least"], np.arange(n), self.stop)

    def _subtree(self, values: np.ndarray) -> np.ndarray:
        total = before(values)
        return total[self.stop] - total[:-1]

    def sides(self, shared: np.ndarray) -> dict[str, np.ndarray]:
        """The columns of _SIDE for every node: what its subtree holds without the ``shared`` nodes and their subtrees."""
        inner = np.flatnonzero(shared & (self.parent >= 0))
        out = {"least": self.least}
        for name, own, gone in (
            ("convs", self.convs, self.convs),
            ("leaves", self.leaves - self.leaf, self.leaves),
            ("children", self.children, np.ones_like(self.children)),
            ("saved", self.saved - self.own, self.saved),
        ):
            out[name] = own.copy()
            np.subtract.at(out[name], self.parent[inner], gone[inner])
        return out


def _encode(alone: bool):
    """Turn the sorted paths of a shard into rows: its nodes, the paths it may share with other shards, and the ends on them.

    Other shards hold what sorts before and after, so only nodes on the first and last path can go on there. A shard that is
    ``alone`` shares none.
    """

    def run(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        trie = Shard(rows)
        shared = np.zeros(len(trie.depth), bool)
        if not alone:
            shared[trie.first] = shared[trie.last] = True
        own = np.flatnonzero(~shared)
        up = trie.parent[own]
        away = (up >= 0) & shared[up]
        below = rows[0]["convs"] is not None
        yield _batch(
            conv_id=trie.least[own], depth=trie.depth[own],
            parent_conv_id=[None if p < 0 or a else int(trie.least[p]) for p, a in zip(up, away)],
            n_convs=trie.convs[own], n_children=trie.children[own], n_leaves=trie.leaves[own], saved_tokens=trie.saved[own],
            ends_sha256=[None if below else hashlib.sha256(",".join(map(str, trie.ends.get(i, ()))).encode()).hexdigest() for i in own.tolist()],
            id=[trie.names[i] if below else None for i in own],
            parent=[trie.names[p] if a else None for p, a in zip(up, away)],
        )
        if alone:
            return
        side = trie.sides(shared)
        for path, row in ((trie.first, rows[0]), (trie.last, rows[-1])):
            values = {name: [side[name][path]] for name in _SIDE}
            yield _batch(key=[row["key"]], path_id=[row["path_id"]], tokens=[row["tokens"]], **values)
            for name in ("convs", "leaves", "children", "saved"):
                side[name][path] = 0  # the second path must not count them again
        met = [i for i in np.flatnonzero(shared).tolist() if i in trie.ends]
        if met:
            ends = [trie.ends[i] for i in met]
            yield _batch(met=[trie.names[i] for i in met], first=[x[0] for x in ends], ends=[",".join(map(str, x)) for x in ends])

    return run


def _hash_ends(batches):
    """Hash the lists of ids that each node has in several shards, one list after another."""
    now, sha = None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([sha.hexdigest()])], ["id", "sha"])

    for batch in batches:
        for name, ends in zip(batch["met"].to_pylist(), batch["ends"].to_pylist()):
            if name != now:
                if now is not None:
                    yield done()
                now, sha = name, hashlib.sha256(ends.encode())
            else:
                sha.update(b"," + ends.encode())
    if now is not None:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """Return a row for each distinct sequence of turns (role, text) that conversations begin with, the empty one included.

    ``turns`` has conv_id, turn, role, text; ``conversations`` (conv_id) may add some without turns. A node is named by conv_id, the smallest
    conversation that begins with it, and depth, its number of turns. parent_conv_id names the node without the last turn (NULL at the root). n_convs
    counts the conversations that begin with it, n_children the nodes one turn longer, n_leaves the nodes without children in its subtree.
    saved_tokens sums (n_convs - 1) x words of the last turn over its subtree: the words that need no second pass if prefixes are
    shared. ends_sha256 is the SHA-256 of the ids, joined by commas, of the conversations that are no longer than it.

    Turns go by ``turn``, NULL first, then by role and a hash of the text. A NULL role or text counts as empty, repeated rows as turns of their own, and
    rows without conv_id take no part. Without conversations there are no rows, not even the root.

    Conversations are sorted by their turns and cut into shards of about ``shard`` turns, wherever that falls, so a very common conversation or
    first turn fills several. Nodes on the first and last path of a shard are merged with those of its neighbours by the same
    steps, in far fewer shards, until one is left. Of a conversation only 24 bytes a turn are ever gathered, not its texts.
    """
    let_workers_import(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").alias("turn"), role.alias("role"),
        F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
    )
    rows = turns.select(F.col("conv_id").cast("long").alias("path_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    paths = rows.where("path_id is not null").groupBy("path_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    none = [F.lit(None).cast("array<long>").alias(name) for name in _SIDE]
    paths = kept(paths.select(F.unhex(F.array_join("turns.hash", "")).alias("key"), "path_id", F.col("turns.tokens").alias("tokens"), *none), "conversations")

    schema, nodes, ends, shards = ", ".join(f"{k} {t}" for k, t in _ROW.items()), None, None, None
    while shards != 1:
        size = math.ceil((paths.agg(F.sum(F.size("tokens") + 1)).first()[0] or 0) / shard)
        shards = max(1, size if shards is None else min(size, shards // 2))
        dealt = paths.coalesce(1) if shards == 1 else paths.repartitionByRange(shards, "key", "path_id")
        found = kept(dealt.sortWithinPartitions("key", "path_id").mapInArrow(_encode(shards == 1), schema), "trie")
        level = found.where("depth is not null").select(*_NODE)
        nodes = level if nodes is None else nodes.unionByName(level)
        ends = found.where("met is not null").select(*_ENDS) if ends is None else ends
        paths = found.where("key is not null").select(*_PATH)

    known = nodes.where("id is not null").select(F.col("id").alias("parent"), F.col("conv_id").alias("up"))
    # The root is the parent of a node for each distinct first turn; these are dealt to several tasks.
    known = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    hashed = ends.repartition("met").sortWithinPartitions("met", "first").mapInArrow(_hash_ends, "id binary, sha string")
    return (
        nodes.withColumn("part", F.pmod("conv_id", F.lit(SPREAD)).cast("int")).join(known, ["parent", "part"], "left").join(hashed, "id", "left")
        .select(
            "conv_id", "depth", F.coalesce("parent_conv_id", "up").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", "sha", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )
