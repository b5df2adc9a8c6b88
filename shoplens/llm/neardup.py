"""Find near copies of documents by MinHash, with sequential Bayesian pruning and exact confirmation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import kept, let_workers_import, one_row_per_document, table
from shoplens.llm.groups import components, probably_among
from shoplens.llm.repeats import Prefixes, mix
from shoplens.llm.texts import flat, pieces, word_hashes, words

#: Bands of the signature and hashes in each. A pair with similarity 0.8 shares no band once in 190,000 times.
BANDS, ROWS = 40, 6
#: Hashes compared before each decision whether a pair can still be similar enough.
BATCH = 40
#: Documents on either side of one comparison task.
BLOCK = 1500
#: Bytes of text that are hashed at once, which takes many times their memory.
PIECE = 1 << 20
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_MULTIPLY, _SHIFT = np.random.default_rng(41).integers(0, 1 << 32, (2, BANDS * ROWS), dtype=np.uint64).astype(np.uint32)
_MULTIPLY |= np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words, A-Z lower-cased.

    A text with fewer words has one, of all its words; a text without words has none.
    """
    data, ends = flat(texts)
    data = _LOWER[data]
    start, stop, upto = words(data, ends)
    hashes = Prefixes(word_hashes(data, start, stop))
    every, out, first = hashes.every(size), [], 0
    for last in upto.tolist():
        if last - first >= size:
            own = np.sort(every[first : last - size + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            out.append(hashes.of(np.array([first]), np.array([last])) if last > first else every[:0])
        first = last
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets, a row each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for i, (by, other) in enumerate(zip(_MULTIPLY, _SHIFT)):
        out[:, i] = np.minimum.reduceat((values ^ other) * by, starts)
    return out


def band_hashes(signs: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    bands = Prefixes((signs.ravel().astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
    at = np.arange(0, signs.size, ROWS)
    return mix(bands.of(at, at + ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(signs))).reshape(-1, BANDS)


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest equal hashes out of ``compared`` at which a pair stays in.

    With fewer, the posterior chance (from a uniform prior) that its similarity reaches the threshold is under ``miss``.
    """
    chance, n = 0.0, compared + 1
    for m in range(n):
        chance += math.comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
        if chance >= miss:
            return m
    return compared


def linked(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int, miss: float) -> list[tuple[int, int]]:
    """Confirmed links that connect the sets as all their similar pairs do (a spanning forest).

    ``right`` None compares ``left`` with itself; otherwise positions continue after those of ``left``.
    Pairs that share a band are compared by one batch of hashes after another; the survivors are confirmed on the full
    sets, best estimate first, and pairs that earlier links connect already need no confirmation.
    """
    sets = left + (right or [])
    one = signatures(left)
    two = one if right is None else signatures(right)
    shared = np.zeros((len(one), len(two)), bool)
    for left_band, right_band in zip(band_hashes(one).T, band_hashes(two).T):
        shared |= left_band[:, None] == right_band[None, :]
    a, b = np.nonzero(shared)
    if right is None:
        a, b = a[a < b], b[a < b]
    matches = np.zeros(len(a), np.int64)
    for k in range(0, BANDS * ROWS, BATCH):
        for at in range(0, len(a), 1 << 16):
            part = slice(at, at + (1 << 16))
            matches[part] += (one[a[part], k : k + BATCH] == two[b[part], k : k + BATCH]).sum(axis=1)
        stay = matches >= least_matches(k + BATCH, percent / 100, miss)
        a, b, matches = a[stay], b[stay], matches[stay]
    order = np.argsort(-matches, kind="stable")
    parent = list(range(len(sets)))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    out = []
    for i, j in zip(a[order].tolist(), (b[order] + (0 if right is None else len(left))).tolist()):
        p, q = top(i), top(j)
        if p == q:
            continue
        n, m = len(sets[i]), len(sets[j])
        if 100 * min(n, m) < percent * max(n, m):
            continue
        both = np.sort(np.concatenate([sets[i], sets[j]]))
        shared = int((both[1:] == both[:-1]).sum())
        if 100 * shared >= percent * (n + m - shared):
            parent[q] = p
            out.append((i, j))
    return out


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Group documents that links of at least ``percent`` Jaccard similarity connect.

    Sets hold the distinct runs of ``shingle`` words, A-Z lower-cased. Returns doc_id, n_shingles (set size),
    component_id (smallest doc_id reachable) and kept (whether that is the document itself). Equal sets
    are merged first. Sets that share a signature band form families; each family is compared within
    tasks of bounded size that return confirmed links alone, never all pairs.

    Texts that are NULL, empty or without words have no shingles and stand alone. Rows without doc_id take no part;
    of rows that share one, the greatest text counts. Other columns are ignored.
    """
    let_workers_import(docs.sparkSession)
    rows = one_row_per_document(docs)

    def sign(batches):
        for batch in (p for b in batches for p in pieces(b, size=PIECE)):
            sets = shingle_sets(batch.column("text"), shingle)
            full = np.array([len(s) > 0 for s in sets])
            signs = signatures([s for s in sets if len(s)]) if full.any() else np.zeros((0, BANDS * ROWS), np.uint32)
            ends = np.cumsum(np.append(0, full * BANDS)).astype(np.int32)
            whole = [(int(s.sum()), int(mix(s ^ np.uint64(99)).sum())) if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([w[0] for w in whole], np.uint64).view(np.int64)),
                    pa.array(np.array([w[1] for w in whole], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(band_hashes(signs).ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "s1", "s2", "bands"],
            )

    signed = kept(rows.mapInArrow(sign, "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>"), "signatures")
    same = Window.partitionBy("n_shingles", "s1", "s2").orderBy("doc_id")
    named = signed.where("n_shingles > 0").select("doc_id", F.first("doc_id").over(same).alias("first"))
    copies = kept(named.where("doc_id <> first"), "equal-sets")
    single = signed.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("bands").alias("band"))
    lead = single.select("doc_id", F.first("doc_id").over(Window.partitionBy("band").orderBy("doc_id")).alias("b"))
    # A document links to its smallest lead, and so do its other leads: many share these, so few links are left.
    leads = lead.groupBy("doc_id").agg(F.min("b").alias("b"), F.collect_set("b").alias("leads"))
    family = components(leads.select(F.explode(F.array_append("leads", F.col("doc_id"))).alias("a"), "b"))

    sizes = family.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    placed = family.join(sizes, "component_id").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = placed.select("doc_id", "component_id", "own", other.alias("other")).select(
        "doc_id", "component_id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )

    def gather(batches):
        for batch in (p for b in batches for p in pieces(b, size=PIECE)):
            sets = shingle_sets(batch.column("text"), shingle)
            blobs = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tasks"), blobs], ["doc_id", "tasks", "shingles"])

    def compare(key, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["own", "doc_id"])
        sets = [np.frombuffer(b, np.uint64) for b in part["shingles"]]
        left = int((part["own"] == key[1]).sum())
        found = linked(sets[:left], None if key[1] == key[2] else sets[left:], percent, miss) if 0 < left and (key[1] == key[2] or left < len(sets)) else []
        ids = part["doc_id"].to_numpy()
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    tasks = dealt.groupBy("doc_id").agg(F.collect_list(F.struct("component_id", "own", "i", "j")).alias("tasks"))
    kind = "array<struct<component_id:long,own:int,i:int,j:int>>"
    tasks = kept(tasks, "comparisons")
    # The merge join deals texts anew, so that no task filters and hashes them at once, with a Python worker for each.
    sets = probably_among(rows, tasks).join(tasks.hint("merge"), "doc_id").mapInArrow(gather, f"doc_id long, tasks {kind}, shingles binary")
    links = sets.select("doc_id", "shingles", F.inline("tasks")).groupBy("component_id", "i", "j").applyInPandas(compare, "a long, b long")
    groups = components(links.union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))
    found = signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(table(spark, tables, "documents"), shingle=4)
