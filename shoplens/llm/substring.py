"""Remove stretches of words that repeat an earlier stretch of the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import kept, let_workers_import, one_row_per_document, table
from shoplens.llm.repeats import RUN_SCHEMA, Prefixes, merged, repeated_runs, runs, spans
from shoplens.llm.texts import flat, pieces, word_hashes, words


def substring_dedup(docs: DataFrame, window: int = 20, gram: int = 8) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start. Words are stretches without
    ASCII white space. Windows are judged on the input, not on what is left. Each window has a rolling
    Rabin-Karp hash; windows that share their smallest gram hash are counted as runs, and only runs that
    agree in part are counted window by window. Overlapping repeats merge into maximal removed intervals.

    Returns doc_id, text (kept words joined by one space), n_words, n_removed, n_spans. A NULL, empty or
    blank text has no words and gives an empty text; texts under ``window`` words stay whole. Rows without
    doc_id take no part, and of rows that share one the greatest text counts. Other columns are ignored.
    """
    let_workers_import(docs.sparkSession)
    rows = one_row_per_document(docs)

    def find(batches):
        for batch in (p for b in batches for p in pieces(b)):
            data, ends = flat(batch.column("text"))
            start, stop, upto = words(data, ends)
            ids, first = np.asarray(batch.column("doc_id")), np.append(0, upto[:-1])
            for h, s, doc, place, n, twice in runs(word_hashes(data, start, stop), upto, window, gram):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (h.view(np.int64), s.view(np.int64), ids[doc], place - first[doc], n.astype(np.int32), twice)],
                    ["h", "s", "doc_id", "start", "n", "twice"],
                )

    def each_window(batches):
        for batch in (p for b in batches for p in pieces(b)):
            data, ends = flat(batch.column("text"))
            start, stop, upto = words(data, ends)
            hashes, first = Prefixes(word_hashes(data, start, stop)).every(window), np.append(0, upto[:-1])
            held = batch.column("open")
            doc = np.repeat(np.arange(len(ends)), np.asarray(held.value_lengths()))
            run = held.flatten()
            n = np.asarray(run.field("n")).astype(np.int64)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            place = np.repeat(np.asarray(run.field("start")), n) + step
            doc = np.repeat(doc, n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.asarray(run.field("h")), n)),
                    pa.array(hashes[place + first[doc]].view(np.int64)),
                    pa.array(np.asarray(batch.column("doc_id"))[doc]),
                    pa.array(place),
                ],
                ["h", "w", "doc_id", "start"],
            )

    def cut(batches):
        for batch in (p for b in batches for p in pieces(b)):
            out = []
            gone = batch.column("gone")
            for doc_id, text, cuts in zip(batch.column("doc_id").to_pylist(), batch.column("text"), gone):
                own = text.as_buffer().to_pybytes().split()
                total, removed, start = len(own), 0, ()
                if cuts.is_valid:
                    start, end = merged(np.asarray(cuts.values.field("start")), np.asarray(cuts.values.field("end")))
                    removed = int((end - start).sum())
                    own = [w for a, b in zip(np.append(0, end), np.append(start, total)) for w in own[a:b]]
                out.append((doc_id, b" ".join(own).decode(), total, removed, len(start)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "text", "n_words", "n_removed", "n_spans"],
            )

    found = kept(repeated_runs(rows.mapInArrow(find, RUN_SCHEMA)), "word-runs")
    part = found.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("h", "start", "n")).alias("open"))
    single = rows.join(part, "doc_id").mapInArrow(each_window, "h long, w long, doc_id long, start long")
    order = Window.partitionBy("h", "w").orderBy("doc_id", "start")
    later = single.withColumn("place", F.row_number().over(order)).where("place > 1")
    gone = (
        found.where("again").select("doc_id", spans(F.col("start"), F.col("start") + F.col("n") + window - 1).alias("x"))
        .union(later.select("doc_id", spans(F.col("start"), F.col("start") + window).alias("x")))
        .groupBy("doc_id").agg(F.collect_list("x").alias("gone"))
    )
    return rows.join(gone, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long, n_spans long"
    )


def repeated_word_windows(spark: SparkSession, tables: str) -> DataFrame:
    """What removal of repeated 20-word windows leaves of each document."""
    left = substring_dedup(table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "n_spans")
