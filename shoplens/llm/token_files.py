"""Write documents as flat token files without an index, and count the tokens of each document in such files."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.bpe import vocabulary
from shoplens.llm.common import kept, let_workers_import, one_row_per_document, table
from shoplens.llm.texts import pieces
from shoplens.llm.tokens import encoder
from shoplens.session import new_job_dir

#: Id that ends each document in the files written here; no text encodes to it.
END = 50256


def write_token_files(docs: DataFrame, folder: str, path: str) -> DataFrame:
    """Encode the documents by the vocabulary file ``path`` into token files in ``folder``; return what is where.

    Each task writes one file of 16-bit ids, with ``END`` after each document. Returns (name, document, doc_id): the file, the place of
    the document in it from 0, and its id. A lost task may leave a file behind that isn't listed. A NULL or empty text has no ids of its
    own. Rows without doc_id take no part; of rows that share one, the greatest text counts.
    """
    let_workers_import(docs.sparkSession)

    def write(batches):
        codec, name, at = encoder(path, special=False), uuid.uuid4().hex, 0
        store, where = fs.FileSystem.from_uri(folder)
        store.create_dir(where)
        end = np.array([END], "<u2").tobytes()
        with store.open_output_stream(f"{where}/{name}") as out:
            for batch in (p for b in batches for p in pieces(b)):
                for text in batch.column("text").to_pylist():
                    out.write(np.frombuffer(codec.encode(text), "<i4").astype("<u2").tobytes() + end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(batch)), pa.array(np.arange(at, at + len(batch))), batch.column("doc_id")],
                    ["name", "document", "doc_id"],
                )
                at += len(batch)

    return kept(one_row_per_document(docs).mapInArrow(write, "name string, document long, doc_id long"), "token-documents")


def token_counts(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block: int = 4 << 20) -> DataFrame:
    """Return (file, document, n_tokens, closed) for the documents in the token files under ``path``.

    A file is nothing but ids of type ``dtype``, each document ending with ``separator``, which is not
    counted. Documents are numbered from 0 in each file. Tokens after a file's last separator form a last document that is not
    ``closed``. An empty file has no documents, and two separators in a row enclose one with 0 tokens.

    Blocks of ``block`` tokens are searched in parallel, whatever the file's size. A running sum over
    the few numbers that each block returns then joins the documents that cross blocks. Files must be in storage that
    the tasks can open by the path that Spark lists.
    """
    let_workers_import(spark)
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    last = F.floor((F.col("length") / width - 1) / block)
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    blocks = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "file", "block")

    def search(batches):
        for batch in batches:
            for file, at in zip(batch["file"], batch["block"]):
                store, name = fs.FileSystem.from_uri(file)
                with store.open_input_file(name) as f:
                    f.seek(at * block * width)
                    ids = np.frombuffer(f.read(block * width), dtype)
                ends = np.flatnonzero(ids == separator)
                n = np.diff(np.append(-1, ends)) - 1
                # The tail goes on in the next block; a last row holds it.
                tail = len(ids) - (ends[-1] + 1 if len(ends) else 0)
                yield pd.DataFrame({"file": file, "block": at, "i": np.arange(len(n) + 1), "n": np.append(n, tail), "tail": np.append(np.zeros(len(n), bool), True)})

    found = kept(blocks.mapInPandas(search, "file string, block long, i long, n long, tail boolean"), "separators")
    tails = found.where("tail").select("file", "block", F.col("i").alias("ends"), F.col("n").alias("rest"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # A document that crosses several blocks has its tokens in all tails since the last block with a separator.
    scanned = tails.withColumn("document", F.coalesce(F.sum("ends").over(before), F.lit(0)))
    scanned = scanned.withColumn("reset", F.coalesce(F.max(F.when(F.col("ends") > 0, F.col("block"))).over(before), F.lit(-1)))
    since = Window.partitionBy("file", "reset").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    own = F.lag("rest").over(Window.partitionBy("file").orderBy("block"))
    scanned = scanned.withColumn("last", own)
    first = F.first("last").over(Window.partitionBy("file", "reset").orderBy("block"))
    scanned = scanned.withColumn("carry", F.coalesce(first, F.lit(0)) + F.coalesce(F.sum("rest").over(since), F.lit(0)))
    final = F.col("block") == F.max("block").over(Window.partitionBy("file"))
    scanned = scanned.withColumn("final", final).select("file", "block", "document", "carry", "final")
    number = F.col("document") + F.col("i")
    count = F.col("n") + F.when(F.col("i") == 0, F.col("carry")).otherwise(0)
    joined = found.join(scanned, ["file", "block"]).where("not tail or final")
    joined = joined.select("file", number.alias("document"), count.alias("n_tokens"), (~F.col("tail")).alias("closed"))
    return joined.where("closed or n_tokens > 0")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The number of tokens of each document, found by searching token files of all documents for the id that ends them."""
    folder = new_job_dir(spark, "token-files")
    listed = write_token_files(table(spark, tables, "documents"), folder, vocabulary())
    if listed.isEmpty():
        return listed.select("doc_id", F.lit(0).cast("long").alias("n_tokens"))
    found = token_counts(spark, folder, END).withColumn("name", F.element_at(F.split("file", "/"), -1))
    return listed.join(found, ["name", "document"]).select("doc_id", "n_tokens")
