"""Show how quality filters interact: what each removes alone, after others, and in every order."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import kept, let_workers_import, table
from shoplens.llm.terms import term_shards

#: The filters: few words, few distinct words, many capitals, symbols, copies of an earlier text.
FILTERS = "ABCDE"


def filter_failures(docs: DataFrame, fewest_words: int = 200, distinct_percent: int = 50, capital_percent: int = 3) -> DataFrame:
    """Return doc_id, ``fails`` (letters of the filters A to D that the text fails) and ``print`` (a 128-bit hash of the text).

    A: under ``fewest_words`` words. B: distinct words are under ``distinct_percent`` of all. C: capitals A-Z are over
    ``capital_percent`` of all characters. D: holds one of ``#$%&*|``. Words and distinct words are the row sums and the numbers
    of entries of the document-term matrix. A NULL or empty text fails A alone. Rows without doc_id take no part; of rows that
    share one, the greatest text counts.
    """
    let_workers_import(docs.sparkSession)
    _, shards = term_shards(docs)

    def judge(batches):
        for batch in batches:
            for i in range(len(batch)):
                part = {name: batch.column(name)[i].as_buffer() for name in batch.schema.names}
                ids, ends, chars, capitals = (np.frombuffer(part[k], "<i8") for k in ("doc_ids", "ends", "n_chars", "n_capitals"))
                total = np.append(0, np.cumsum(np.frombuffer(part["counts"], "<i4"), dtype=np.int64))[np.append(0, ends)]
                words, distinct = np.diff(total), np.diff(np.append(0, ends))
                failed = (
                    words < fewest_words,
                    100 * distinct < distinct_percent * words,
                    100 * capitals > capital_percent * chars,
                    np.frombuffer(part["symbols"], bool),
                )
                letters = np.full(len(ids), "", object)
                for letter, fails in zip(FILTERS, failed):
                    letters[fails] += letter
                prints = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(ids), [None, part["prints"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(letters, pa.string()), prints.cast(pa.binary())], ["doc_id", "fails", "print"]
                )

    used = shards.select("doc_ids", "ends", "counts", "n_chars", "n_capitals", "symbols", "prints")
    return used.mapInArrow(judge, "doc_id long, fails string, print binary")


def filter_audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Count what each filter does at each step of all 120 orders of the filters, for each value of the column ``part``.

    Returns part (NULL counts as ''), filter_order, step (1 to 5; its filter is the letter there), and these numbers of documents: kept after the
    step; removed by it; redundant, which fail its filter but were removed before; unique_fails, which fail no other filter; good_lost and
    toxic_lost, the removed ones labelled so; shapley, those its filter removes over all orders, whatever its step.

    Filter E fails texts equal to that of a smaller doc_id. Of each text one document, the first, passes it; all numbers are sums, so
    a very common text or part is combined within tasks before it is shuffled. ``labels`` (doc_id, quality, toxic) may lack documents and may repeat
    them, where a 1 counts. Without documents there are no rows.
    """
    about = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col(part).cast("string"), F.lit(""))).alias("part")
    )
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    judged = filter_failures(docs).join(about, "doc_id").join(marks, "doc_id", "left").select(
        "doc_id", "print", "part", "fails", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")
    )
    judged = kept(judged, "filter-failures")
    kind = ["part", "fails", "good", "toxic"]
    # Every document counts as a copy at first; then the first one of each text moves to those that aren't.
    first = judged.groupBy("print").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    counted = (
        judged.groupBy(*kind).agg(F.count("*").alias("n")).withColumn("fails", F.concat("fails", F.lit("E")))
        .union(first.groupBy(*kind).agg(F.count("*").alias("n")))
        .union(first.withColumn("fails", F.concat("fails", F.lit("E"))).groupBy(*kind).agg((-F.count("*")).alias("n")))
        .groupBy(*kind).agg(F.sum("n").alias("n"))
    )
    orders = F.explode(F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])).alias("filter_order")
    steps = counted.select("*", orders).select("*", F.posexplode(F.split("filter_order", "")).alias("at", "own")).where("own <> ''")
    n, fails = F.col("n"), F.contains("fails", "own")
    before = F.expr("translate(fails, substring(filter_order, 1, at), '') <> fails")
    removed = fails & ~before

    def total(which):
        return F.sum(F.when(which, n).otherwise(0))

    return steps.groupBy("part", "filter_order", (F.col("at") + 1).alias("step")).agg(
        total(~fails & ~before).alias("kept"),
        total(removed).alias("removed"),
        total(fails & before).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        # A document's removal falls to each of its failed filters in an equal share of all orders.
        F.sum(F.when(fails, (n * 120 / F.char_length("fails")).cast("long")).otherwise(0)).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, for every order of the filters."""
    return filter_audit(table(spark, tables, "documents"), table(spark, tables, "labels"))
