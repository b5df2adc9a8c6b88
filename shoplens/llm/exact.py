"""Find documents with equal texts by naming blocks, without trusting a hash."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import kept, one_row_per_document, table

#: Bytes in a block.
BLOCK = 4096


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _named(parts: DataFrame) -> DataFrame:
    """Give equal values of ``key`` the same integer, by their sorted order: (doc_id, i, n, name)."""
    names = parts.select("key").distinct().orderBy("key").withColumn("name", F.monotonically_increasing_id())
    return kept(parts.join(names, "key").select("doc_id", "i", "n", "name"), "names")


def exact_dedup(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest doc_id of a group stays.

    Texts are cut into blocks of fixed size. Sorting names each distinct block with an integer; then
    adjacent names are paired and the pairs named in turn, until one name is left for each document. Equal
    names mean equal texts: no collision can join two different ones. A text whose fingerprint occurs once has no equal
    and needs no names.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the lower-cased text). NULL and empty texts are equal. Rows
    without doc_id take no part; of rows that share one, the greatest text counts. Other columns are ignored.
    """
    rows = one_row_per_document(docs).withColumn("text", lower_ascii(F.col("text")))
    prints = kept(rows.select("doc_id", F.xxhash64("text").alias("print"), F.sha2("text", 256).alias("text_sha256")), "fingerprints")
    repeated = prints.groupBy("print").count().where("count > 1").select("print")
    suspects = rows.join(prints.join(repeated, "print").select("doc_id"), "doc_id")

    data = suspects.select("doc_id", F.col("text").cast("binary").alias("data"))
    count = F.greatest(F.lit(1), F.ceil(F.length("data") / BLOCK)).cast("int")
    cut = data.select("doc_id", "data", count.alias("n"), F.explode(F.sequence(F.lit(0), count - 1)).alias("i"))
    parts = _named(cut.select("doc_id", "i", "n", F.expr(f"substring(data, i * {BLOCK} + 1, {BLOCK})").alias("key")))
    level, done = 0, []
    while True:
        done.append(parts.where("n = 1").select("doc_id", F.lit(level).alias("level"), "name"))
        longer = parts.where("n > 1")
        if longer.isEmpty():
            break
        side = lambda odd: F.max(F.when(F.col("i") % 2 == odd, F.col("name")))
        pairs = longer.groupBy("doc_id", F.expr("i div 2").cast("int").alias("half"), F.ceil(F.col("n") / 2).cast("int").alias("halves"))
        pairs = pairs.agg(F.struct(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right")).alias("key"))
        parts = _named(pairs.select("doc_id", F.col("half").alias("i"), F.col("halves").alias("n"), "key"))
        level += 1

    identity = done[0]
    for more in done[1:]:
        identity = identity.union(more)
    groups = identity.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = identity.join(groups, ["level", "name"]).select("doc_id", "keep_id", "group_size")
    keep = F.coalesce("keep_id", "doc_id")
    return prints.join(found, "doc_id", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def equal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return exact_dedup(table(spark, tables, "documents"))
