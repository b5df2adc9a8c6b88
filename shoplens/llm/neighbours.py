"""Approximate nearest neighbours by multiprobe hashing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import kept, let_workers_import, table

#: Vectors that the cell width is fitted on, those of smallest hashed id.
SAMPLE = 1000
#: Cells of a projection; the outermost two have no outer edge.
CELLS = 8
#: Vectors of a cell, and queries that visit it, that are compared together.
BLOCK = 20_000
_NORMAL = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))), otypes=[float])


class Hashes:
    """Tables of p-stable hashes: random projections, shifted and cut into cells of one width."""

    def __init__(self, sample: np.ndarray, tables: int, projections: int):
        draw = np.random.default_rng(17)
        self.centre = sample.mean(axis=0)
        # The spread of all vectors, which does not shrink where many have a near copy.
        self.width = 1.5 * float(np.sqrt(((sample - self.centre) ** 2).sum(axis=1).mean())) or 1.0
        self.lines = draw.normal(size=(tables, sample.shape[1], projections))
        self.shift = draw.uniform((CELLS - 1) / 2, (CELLS + 1) / 2, (tables, 1, projections))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors fall in each table, in cells: (table, vector, projection)."""
        return (vectors - self.centre) @ self.lines / self.width + self.shift

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        return np.clip(np.floor(self.places(vectors)), 0, CELLS - 1).astype(np.int64)

    def probes(
        self, vectors: np.ndarray, table: int, cells: np.ndarray, distance: np.ndarray, enough: float, members: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """For each vector the rows of ``cells`` to visit, likeliest first for a neighbour at its ``distance``.

        They end when the chances that they hold such a neighbour, or their numbers of ``members`` if given, add up to ``enough``.
        """
        at, chance = self.places(vectors)[table], np.ones((len(vectors), len(cells)))
        edge = np.array([-np.inf, *range(1, CELLS), np.inf])
        spread = np.maximum(distance / self.width, 1e-9)[:, None]
        for k in range(at.shape[1]):
            chance *= np.diff(_NORMAL((edge - at[:, k : k + 1]) / spread), axis=1)[:, cells[:, k]]
        order = np.argsort(-chance, axis=1, kind="stable")
        total = np.cumsum(np.take_along_axis(chance, order, 1) if members is None else members[order], axis=1)
        return [o[: int(np.searchsorted(t, enough)) + 1] for o, t in zip(order, total)]


def dealt(members: DataFrame, visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``part`` and ``share`` to members (t, cell, vec_id) and visits (t, cell, q) of cells.

    Each member meets each visitor of its cell in one group of t, cell, part and share. Both sides of a group have about BLOCK rows at
    most, however many rows or visitors a cell has: members are dealt to parts and repeated for each share, visitors the other way round.
    """
    pieces = (F.floor(F.count("*") / BLOCK) + 1).cast("int")
    sizes = members.groupBy("t", "cell").agg(pieces.alias("parts")).join(visits.groupBy("t", "cell").agg(pieces.alias("shares")), ["t", "cell"])
    # A row for each cell, of which there are few.
    sizes = F.broadcast(members.sparkSession.createDataFrame(sizes.collect(), sizes.schema))
    one = lambda key, n: F.pmod(F.xxhash64(key), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    return (
        members.join(sizes, ["t", "cell"]).withColumn("part", one("vec_id", "parts")).withColumn("share", each("shares")).drop("parts", "shares"),
        visits.join(sizes, ["t", "cell"]).withColumn("share", one("q", "shares")).withColumn("part", each("parts")).drop("parts", "shares"),
    )


def nearest(
    vectors: DataFrame, wanted: str, k: int = 10, tables: int = 2, projections: int = 4, recall: float = 0.93
) -> DataFrame:
    """Find the ``k`` nearest rows by Euclidean distance for each row of ``vectors`` that meets the SQL condition ``wanted``.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id, score (distance); ties go to the smaller vec_id and a row is
    no neighbour of its own. Every row is indexed. A query first visits the cells around its own until they hold ``k`` other rows, so that it
    gets ``k`` unless fewer exist. It then goes on, in order of the estimated chance that a cell holds a row as near as the ``k``-th it has
    found, until the tables together reach ``recall``. What it finds is ranked by exact distance.

    NULL and zero vectors, vectors with NULL or non-finite components, rows without vec_id and vectors of another length than most
    take no part. Of rows that share a vec_id the greatest vector counts. Equal vectors are compared once.
    """
    let_workers_import(vectors.sparkSession)
    x = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("v")).where("vec_id is not null")
    clean = clean.groupBy("vec_id").agg(F.max("v").alias("v")).where(finite & F.exists("v", lambda c: c != 0))
    clean = kept(clean, "vectors")
    length = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    clean = clean.where(F.size("v") == (length.n if length else 0))
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toPandas()["v"]
    hashes = Hashes(np.stack(sample) if len(sample) else np.ones((1, 1)), tables, projections)

    equal = Window.partitionBy("v").orderBy("vec_id")
    # Of equal vectors only the k + 1 smallest ids can be among the nearest.
    members = clean.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).select("vec_id", "v")
    queries = kept(clean.where(wanted).select("vec_id", "v", F.first("vec_id").over(equal).alias("q")), "queries")

    def place(batches):
        for part in batches:
            at = hashes.cells(np.stack(part["v"])) if len(part) else np.zeros((tables, 0, 1))
            for t in range(tables if len(part) else 0):
                yield pd.DataFrame({"t": t, "cell": list(at[t]), "vec_id": part["vec_id"], "v": part["v"]})

    placed = kept(members.mapInPandas(place, "t int, cell array<long>, vec_id long, v array<double>"), "cells")
    # At most CELLS ** projections for each table, whatever the number of rows.
    sizes = placed.groupBy("t", "cell").count().toPandas()
    sizes = sizes.assign(key=sizes["cell"].map(tuple)).sort_values(["t", "key"], ignore_index=True)
    each = 1 - (1 - recall) ** (1 / tables)

    def visit(batches):
        for part in (b.iloc[i : i + 256] for b in batches for i in range(0, len(b), 256)):
            vectors, reach = np.stack(part["v"]), part["reach"].to_numpy(float)
            for t in range(tables):
                own = sizes[sizes["t"] == t]
                cells = np.stack(own["cell"])
                found = hashes.probes(vectors, t, cells, np.full(len(part), hashes.width), k + 1, own["count"].to_numpy())
                if not np.isnan(reach).any():
                    found = [np.setdiff1d(new, old) for new, old in zip(hashes.probes(vectors, t, cells, reach, each), found)]
                yield pd.DataFrame({"q": part["q"], "v": part["v"], "t": t, "cells": [list(own["cell"].to_numpy()[f]) for f in found]})

    def compare(members: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("vec_id")
        own, ids, found = np.stack(members["v"]) if len(asked) and len(members) else None, members["vec_id"].to_numpy(), []
        for v in asked["v"] if own is not None else ():
            apart = np.sqrt(((own - v) ** 2).sum(axis=1))
            best = np.argsort(apart, kind="stable")[: k + 1]
            found.append((ids[best], apart[best]))
        if not found:
            return pd.DataFrame({"q": [], "vec_id": [], "score": []})
        near, score = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"q": np.repeat(asked["q"].to_numpy(), len(found[0][0])), "vec_id": near, "score": score})

    def search(asked: DataFrame) -> DataFrame:
        """Compare queries (q, v, reach) with the rows of the first cells they visit, or with those of the further ones if reach is known."""
        visits = kept(asked.mapInPandas(visit, "q long, v array<double>, t int, cells array<array<long>>"), "visits")
        group = ["t", "cell", "part", "share"]
        own, probes = dealt(placed, visits.select("q", "v", "t", F.explode("cells").alias("cell")))
        found = own.groupBy(*group).cogroup(probes.groupBy(*group))
        return found.applyInPandas(compare, "q long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("q").orderBy("score", "vec_id")
        return found.dropDuplicates(["q", "vec_id"]).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)

    distinct = queries.groupBy("q").agg(F.first("v").alias("v"))
    first = kept(best(search(distinct.withColumn("reach", F.lit(None).cast("double")))), "first")
    # A query without a k-th candidate has seen every row.
    reach = first.where(F.col("place") == k + 1).select("q", F.col("score").alias("reach"))
    found = best(first.drop("place").union(search(distinct.join(reach, "q").select("q", "v", "reach"))))
    rank = Window.partitionBy("query_id").orderBy("score", "vec_id")
    pairs = queries.select(F.col("vec_id").alias("query_id"), "q").join(found, "q").where("query_id <> vec_id")
    return pairs.select("query_id", F.row_number().over(rank).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of each hundredth one."""
    return nearest(table(spark, tables, "embeddings"), "vec_id % 100 = 0")
