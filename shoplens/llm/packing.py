"""Pack documents into training sequences of bounded length, document count and attention cost."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.llm.bpe import vocabulary
from shoplens.llm.common import kept, let_workers_import, one_row_per_document, table
from shoplens.llm.texts import pieces
from shoplens.llm.tokens import encoder

#: Pieces that one task packs together. The waste at its end, a few sequences, is small against their number.
BLOCK = 25_000


def token_pieces(docs: DataFrame, path: str, longest: int = 2048, end: int = 0) -> DataFrame:
    """Cut each document's ids, followed by the id ``end``, into pieces of at most ``longest`` tokens.

    Only the first piece of a longer document may be shorter than that. Returns doc_id, piece (from 0),
    start (the document's tokens before it), length and ids_crc32 (of little-endian unsigned 32-bit ids).
    """
    let_workers_import(docs.sparkSession)
    last = np.array([end], "<i4").tobytes()

    def run(batches):
        codec = encoder(path)
        for batch in (p for b in batches for p in pieces(b)):
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = memoryview(codec.encode(text) + last)
                total = len(ids) // 4
                ends = range(total % longest or longest, total + 1, longest) if total > longest else (total,)
                start = 0
                for i, stop in enumerate(ends):
                    out.append((doc_id, i, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return one_row_per_document(docs).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(demand: np.ndarray, capacity: np.ndarray, weight: np.ndarray, by: str = "norm") -> np.ndarray:
    """Give each item a bin so that no bin exceeds ``capacity`` in any dimension.

    ``demand`` has a row for each item. Items come largest first. Among the bins with room in every dimension, "norm" takes
    the one whose weighted residual is smallest after the item, "dot" the one whose residual points least
    away from the item, by weighted dot product. An item that fits no open bin opens one.
    """
    share, bins = demand / capacity, np.empty(len(demand), np.int64)
    order = np.lexsort((np.arange(len(demand)), -(share * weight).sum(axis=1)))
    left = np.empty((1024, len(capacity)))
    ids, n_open, made = np.empty(1024, np.int64), 0, 0
    smallest = share.min(axis=0) if len(share) else None
    for item in order:
        own = share[item]
        room = left[:n_open]
        fits = np.flatnonzero((room >= own - 1e-12).all(axis=1))
        if len(fits):
            rest = room[fits] - own
            score = (rest * rest * weight).sum(axis=1) if by == "norm" else (room[fits] * own * weight).sum(axis=1)
            at = fits[score.argmin()]
        else:
            if n_open == len(left):
                left, ids = np.concatenate([left, np.empty_like(left)]), np.concatenate([ids, np.empty_like(ids)])
            at, n_open = n_open, n_open + 1
            left[at], ids[at], made = 1, made, made + 1
        bins[item] = ids[at]
        left[at] -= own
        if (left[at] < smallest - 1e-12).any():  # nothing fits any more
            n_open -= 1
            left[at], ids[at] = left[n_open], ids[n_open]
    return bins


def pack(
    items: DataFrame,
    tokens: int = 2048,
    documents: int | None = None,
    attention: int | None = None,
    weight: tuple[float, float, float] = (1.0, 0.0, 0.0),
    by: str = "norm",
) -> DataFrame:
    """Add sequence_id and offset (gapless from 0) to pieces with doc_id, piece and length.

    No sequence holds more than ``tokens`` tokens, ``documents`` pieces, or an ``attention`` cost (sum of squared
    lengths); None sets no limit of its own. Pieces are dealt by hash into blocks of bounded size, each packed in a task of its
    own. A piece longer than ``tokens`` is an error; no pieces give no rows.
    """
    let_workers_import(items.sparkSession)
    items = kept(items, "pieces")
    blocks = max(1, round(items.count() / BLOCK))
    capacity = np.array([tokens, documents or tokens, attention or tokens**2], float)
    weight = np.array(weight)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        length = rows["length"].to_numpy(float)
        demand = np.stack([length, np.ones(len(rows)), length**2], axis=1)
        if (demand > capacity).any():
            raise ValueError("a piece exceeds the capacity of an empty sequence")
        bins = best_fit(demand, capacity, weight, by)
        rows["sequence_id"] = bins * blocks + rows["block"]
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="block")

    schema = StructType([*items.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).alias("block")
    return items.select("*", block).groupBy("block").applyInPandas(run, schema)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(token_pieces(table(spark, tables, "documents"), vocabulary()))
