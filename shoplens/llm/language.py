"""Identify the languages of documents, mixed ones included."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from shoplens.llm.common import let_workers_import, table
from shoplens.llm.texts import flat, pieces

#: Hashed classes of byte trigrams.
FEATURES = 4096
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
#: Lower-cased letters and all non-ASCII bytes stay, everything else counts as a gap.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Count the trigram classes of each text, a row each."""
    data, ends = flat(texts)
    out = np.zeros((len(ends), FEATURES), np.float32)
    start = 0
    for i, end in enumerate(ends):
        for at in range(start, end - 2, 1 << 20):
            b = _FOLD[data[at : min(end, at + (1 << 20) + 2)]]
            gram = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)
            gram >>= np.uint32(32 - FEATURES.bit_length() + 1)
            out[i] += np.bincount(gram, minlength=FEATURES)
        start = end
    return out


class Mixture:
    """Trigram distributions of languages, from which documents draw in unknown proportions."""

    def __init__(self, languages: list[str], counts: np.ndarray, penalty: float = 3.0, steps: int = 12):
        self.languages, self.penalty, self.steps = languages, penalty, steps
        smooth = counts + 0.5
        self.chances = (smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def _fit(self, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expectation-maximisation of each document's proportions among its allowed languages."""
        share = allowed / allowed.sum(axis=1, keepdims=True)
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for _ in range(self.steps):
            share = share * ((counts / (share @ self.chances)) @ self.chances.T) / total
            share /= share.sum(axis=1, keepdims=True)
        return share, (counts * np.log(share @ self.chances)).sum(axis=1)

    def infer(self, counts: np.ndarray) -> np.ndarray:
        """Return each document's proportions over the language set of best penalised likelihood.

        Sets grow from the best single language by the one with the largest share left; a larger set must
        raise the log likelihood by ``penalty`` times the logarithm of the document's trigrams per language.
        """
        n = len(self.languages)
        single = counts @ np.log(self.chances).T
        best = single.argmax(axis=1)
        share = np.eye(n, dtype=np.float32)[best]
        if n == 1 or not len(counts):
            return share
        score = single.max(axis=1)
        cost = self.penalty * np.log(counts.sum(axis=1) + 2)
        full, _ = self._fit(counts, np.ones((len(counts), n), np.float32))
        order = np.argsort(-(full + np.eye(n)[best]), axis=1, kind="stable")
        live = np.arange(len(counts))
        for size in range(2, n + 1):
            allowed = np.zeros((len(live), n), np.float32)
            np.put_along_axis(allowed, order[live, :size], 1, axis=1)
            found, likelihood = self._fit(counts[live], allowed)
            worth = likelihood - cost[live] * (size - 1)
            better = worth > score[live]
            live = live[better]
            share[live], score[live] = found[better], worth[better]
            if not len(live):
                break
        return share


def learn(docs: DataFrame, label: str = "lang") -> Mixture:
    """Sum the trigrams of all rows with a text and a ``label`` by label; the driver gets the sums alone."""
    let_workers_import(docs.sparkSession)

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in (p for b in batches for p in pieces(b, size=1 << 20)):
            counts = trigram_counts(batch.column("text"))
            names = np.array(batch.column("label").to_pylist(), object)
            for name in set(names):
                sums[name] = sums.get(name, 0) + counts[names == name].sum(axis=0, dtype=np.float64)
        for name, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["label", "feature", "n"])

    rows = docs.where(F.col("text").isNotNull() & F.col(label).isNotNull()).select("text", F.col(label).alias("label"))
    sums = rows.mapInArrow(run, "label string, feature long, n double").groupBy("label", "feature").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    names = sorted(found["label"].unique())
    counts = np.zeros((len(names), FEATURES))
    counts[np.searchsorted(names, found["label"]), found["feature"]] = found["n"]
    return Mixture(names, counts)


def identify(docs: DataFrame, model: Mixture) -> DataFrame:
    """Return the columns of ``docs`` with lang_pred, score and languages.

    ``languages`` lists the set found, largest share first; lang_pred is its first and score (0 to 1) that share. A NULL text, or one
    without a letter, gets ``und``, 0 and an empty list, as does every row of a model that has learned nothing. Each row is judged
    by its text alone, so repeated rows get equal results. Columns of ``docs`` with these three names are replaced.
    """
    let_workers_import(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "languages")
    names = np.array(model.languages, object)
    kind = pa.list_(pa.string())

    def run(batches):
        for batch in (p for b in batches for p in pieces(b, size=1 << 20)):
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                texts = part.column("text")
                spoken = np.array([t is not None and _LETTER.search(t) is not None for t in texts.to_pylist()]) & (len(names) > 0)
                pred, score, found = np.full(len(part), UNDETERMINED, object), np.zeros(len(part)), np.empty(len(part), object)
                found[:] = [[]] * len(part)
                if spoken.any():
                    share = model.infer(trigram_counts(texts.filter(pa.array(spoken))))
                    order = np.argsort(-share, axis=1, kind="stable")
                    pred[spoken] = names[order[:, 0]]
                    score[spoken] = np.clip(share.max(axis=1), 0, 1)
                    lists = [list(names[o[s[o] > 0]]) for o, s in zip(order, share)]
                    for i, x in zip(np.flatnonzero(spoken), lists):
                        found[i] = x
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(pred, pa.string()), pa.array(score), pa.array(list(found), kind)],
                    [*part.schema.names, "lang_pred", "score", "languages"],
                )

    added = (("lang_pred", StringType()), ("score", DoubleType()), ("languages", ArrayType(StringType())))
    schema = StructType([*docs.schema, *(StructField(*x) for x in added)])
    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document by a model of the documents that are not held out."""
    docs = table(spark, tables, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")
