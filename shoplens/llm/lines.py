"""Remove lines that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import kept, let_workers_import, one_row_per_document, table
from shoplens.llm.exact import lower_ascii
from shoplens.llm.repeats import mix

#: Lines that one shard of the index holds.
SHARD = 500_000
#: Tasks that the probes of each shard are dealt to, so that a very common line is not left to one.
SPREAD = 16


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys, about three bits a key.

    Each level gives a bit to every slot that exactly one remaining key takes; keys that share a slot go on
    to the next level. A key's index is the number of set bits before its own.
    """

    def __init__(self, levels: list[bytes]):
        self.bits = [np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in levels]
        self.before, total = [], 0
        for bits in self.bits:
            self.before.append(total + np.cumsum(bits, dtype=np.int64) - bits)
            total += int(bits.sum())

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def levels(cls, keys: np.ndarray) -> list[bytes]:
        out = []
        while len(keys):
            slots = cls._slots(keys, len(out), size := 8 * (len(keys) // 6 + 1))
            alone = np.bincount(slots, minlength=size) == 1
            out.append(np.packbits(alone).tobytes())
            keys = keys[~alone[slots]]
        return out

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; for a key that was not built in, that of any other key or -1."""
        out, live = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.bits):
            slots = self._slots(keys[live], level, len(bits))
            hit = bits[slots]
            out[live[hit]] = self.before[level][slots[hit]]
            live = live[~hit]
        return out


def line_dedup(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """Drop the lines that also occur in a document of smaller doc_id.

    Lines are split at line feeds and compared without ASCII white space at either end and with A-Z lower-cased. Lines
    under ``shortest`` characters then stay, as do repeats within the first document that has the line. The distinct hashes of shared lines go into
    sharded minimal perfect hashes that index arrays of fingerprints, counts and first documents. Documents probe the
    arrays, so lines are never joined with lines.

    Returns doc_id, text (remaining lines), n_lines, n_dropped. A NULL or empty text is one empty line. Rows without doc_id take no
    part; of rows that share one, the greatest text counts. Other columns are ignored.
    """
    let_workers_import(docs.sparkSession)
    rows = one_row_per_document(docs)
    split = rows.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("i", "line"))
    key = lower_ascii(F.btrim("line", F.lit(" \t\n\x0b\f\r")))
    hashes = split.select("doc_id", "i", key.alias("key")).where(F.char_length("key") >= shortest)
    hashes = hashes.select("doc_id", "i", F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("f"))
    shared = hashes.groupBy("h").agg(
        F.min("f").alias("f"), F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared = kept(shared.where("first < last").drop("last"), "shared-lines")
    shards = shared.count() // SHARD + 1
    shard = F.pmod("h", F.lit(shards)).cast("int").alias("shard")

    def build(part: pd.DataFrame) -> pd.DataFrame:
        keys = part["h"].to_numpy().view(np.uint64)
        levels = PerfectHash.levels(keys)
        at = PerfectHash(levels).index(keys)
        arrays = [np.empty(len(part), np.int64) for _ in range(3)]
        for array, name in zip(arrays, ("f", "n", "first")):
            array[at] = part[name]
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "levels": [levels], **{k: [a.tobytes()] for k, a in zip(("prints", "counts", "firsts"), arrays)}})

    index = shared.select(shard, "*").groupBy("shard").applyInPandas(
        build, "shard int, levels array<binary>, prints binary, counts binary, firsts binary"
    )

    def probe(batches):
        held = None
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            loads = np.flatnonzero(np.asarray(column["prints"].is_valid()))
            for a, b in zip([0, *loads], [*loads, len(batch)]):
                if a in loads:
                    prints, firsts = (np.frombuffer(column[k][a].as_py(), np.int64) for k in ("prints", "firsts"))
                    held, a = (PerfectHash(column["levels"][a].as_py()), prints, firsts), a + 1
                if a >= b or held is None:
                    continue
                doc, i, h, f = (np.asarray(column[k].slice(a, b - a)) for k in ("doc_id", "i", "h", "f"))
                at = held[0].index(h.astype(np.int64).view(np.uint64))
                drop = (at >= 0) & (held[1][at] == f) & (held[2][at] != doc)
                yield pa.RecordBatch.from_arrays([pa.array(doc[drop].astype(np.int64)), pa.array(i[drop].astype(np.int32))], ["doc_id", "i"])

    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    asked = hashes.select("*", shard, F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("part"))
    both = index.unionByName(asked, allowMissingColumns=True).repartition("shard", "part")
    # A shard's index sorts before its probes, which have none, so that a task holds one index at a time.
    both = both.sortWithinPartitions("shard", "part", F.col("prints").isNull())
    dropped = both.mapInArrow(probe, "doc_id long, i int").groupBy("doc_id").agg(F.collect_list("i").alias("gone"))

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text, gone in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("gone")):
                text = text.as_py()
                total, n = text.count("\n") + 1, 0
                if gone.is_valid:
                    drop = set(gone.as_py())
                    n, text = len(drop), "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)
                out.append((doc_id, text, total, n))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], ["doc_id", "text", "n_lines", "n_dropped"])

    return rows.join(dropped, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_lines long, n_dropped long")


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What removal of lines that earlier documents have leaves of each document."""
    left = line_dedup(table(spark, tables, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
