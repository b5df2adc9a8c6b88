"""Connected components of links between documents, and a filter for a few documents out of many."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import kept, let_workers_import
from shoplens.llm.repeats import mix

#: Most bits of a filter: 16 MB, whatever the number of documents.
MOST_BITS = 1 << 27


def components(links: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for each document in ``links`` (a, b), the id being the smallest one reachable.

    In each round a document takes the smallest label among its neighbours, then the label of its label,
    so labels travel twice as far each time. No component is gathered in one place.
    """
    both = kept(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = kept(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("near"))
        onward = labels.select(F.col("a").alias("near"), F.col("label").alias("onward"))
        moved = kept(
            closer.join(onward, "near", "left").select("a", F.least("near", "onward").alias("label"), F.col("label").alias("was")),
            "labels",
        )
        if moved.where("label <> was").isEmpty():
            return moved.select(F.col("a").alias("doc_id"), F.col("label").alias("component_id"))
        labels = moved.select("a", "label")


def probably_among(docs: DataFrame, few: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose doc_id is in ``few``, and some others, before a join shuffles them all.

    A Bloom filter of the ids in ``few`` is sent to each task. It has 16 bits an id, of which a wrong row must hit two, up to
    ``MOST_BITS`` in all; with far more ids than that it keeps most rows, and the join does the work alone.
    """
    spark = docs.sparkSession
    let_workers_import(spark)
    size = min(MOST_BITS, 1 << (16 * few.count() + 64).bit_length())

    def places(ids: pa.Array) -> np.ndarray:
        hashes = mix(np.asarray(ids).astype(np.uint64))
        return np.stack([hashes % np.uint64(size), (hashes >> np.uint64(32)) % np.uint64(size)]).astype(np.int64)

    def mark(batches):
        bits = np.zeros(size // 8, np.uint8)
        for batch in batches:
            at = places(batch.column("doc_id"))
            np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
        words = bits.view("<i8")
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used])], ["word", "bits"])

    marked = few.select("doc_id").mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    words = np.zeros(size // 64, "<i8")
    words[marked["word"]] = marked["bits"]
    sent = spark.sparkContext.broadcast(words.tobytes())

    def keep(batches):
        bits = np.frombuffer(sent.value, np.uint8)
        for batch in batches:
            at = places(batch.column("doc_id"))
            yield batch.filter(pa.array((bits[at >> 3] >> (at & 7) & 1).all(axis=0)))

    return docs.mapInArrow(keep, docs.schema)
