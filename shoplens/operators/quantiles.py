"""Exact interpolated quantiles computed without a single-task gather.

The values are first reduced to a histogram of distinct values (a distributed
aggregate). Distinct values are grouped into buckets by a fixed function of
the value, so the bucket totals form a small table whose running sums say
which buckets hold the wanted ranks. Only those buckets are split once more,
evenly between their own smallest and largest value, so that closely packed
values part too; the few parts left are sorted, each in its own task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of |value|; more buckets mean smaller sorted groups.
BUCKETS_PER_OCTAVE = 64
# Parts into which a bucket that holds a wanted rank is split again.
PARTS_PER_BUCKET = 1024


def _bucket(v: Column) -> Column:
    finite = F.abs(v) < F.lit(1e300)
    b = F.floor(F.signum(v) * F.log2(F.abs(v) + F.lit(1.0)) * F.lit(float(BUCKETS_PER_OCTAVE)))
    return (
        F.when(finite, b)
        .when(v > 0, F.lit(1 << 40))
        .otherwise(F.lit(-(1 << 40)))
        .cast("long")
    )


def values_at_ranks(values: DataFrame, ranks: Callable[[Column], Sequence[Column]]) -> DataFrame:
    """For each ``name`` of a table (name, v), its number of rows ``n`` and the array ``at`` of the sorted values at some ranks.

    ``ranks`` makes the wanted ranks, which count from 0, from the number of rows. ``v`` is a double and not NULL; NaN sorts last.
    """
    wanted = ranks(F.col("total"))
    hist = values.groupBy("name", "v").agg(F.count(F.lit(1)).alias("n"))
    width = F.nullif(F.col("high") - F.col("low"), F.lit(0.0))
    even = F.coalesce(F.floor((F.col("v") - F.col("low")) / width * F.lit(float(PARTS_PER_BUCKET))), F.lit(0))
    # Rows of one group have the same number of smaller values, ``below``, before the group.
    rows = hist.withColumn("below", F.lit(0).cast("long"))
    # Nothing below is NULL; saying so spares the joins a filter, and lets them reuse the histogram.
    known = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    for part in (known(_bucket(F.col("v"))), even):
        rows = rows.withColumn("part", part).select("name", "v", "n", "below", "part", *(["total"] if "total" in rows.columns else []))
        keys = [c for c in rows.columns if c not in ("v", "n")]
        parts = rows.groupBy(*keys).agg(F.sum("n").alias("held"), F.min("v").alias("low"), F.max("v").alias("high"))
        if "total" not in keys:
            parts = parts.withColumn("total", known(F.sum("held").over(Window.partitionBy("name"))))
        running = Window.partitionBy("name", "below").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        parts = parts.withColumn("start", known(F.col("below") + F.sum("held").over(running) - F.col("held")))
        holds = [(F.col("start") <= r) & (r < F.col("start") + F.col("held")) for r in wanted]
        needed = parts.filter(F.array_contains(F.array(*holds), True)).drop("held")
        # At most one row for each name and wanted rank, so it is broadcast.
        rows = rows.join(F.broadcast(needed), keys).drop("below").withColumnRenamed("start", "below")
    within = Window.partitionBy("name", "below").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("upto", F.col("below") + F.sum("n").over(within))
    at = [F.max(F.when((F.col("upto") - F.col("n") <= r) & (r < F.col("upto")), F.col("v"))) for r in wanted]
    return rows.groupBy("name").agg(F.max("total").alias("n"), F.array(*at).alias("at"))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """One row with ``n`` and ``q0..q{k-1}``: linear-interpolated quantiles of a numeric column.

    NULL and NaN values are ignored; quantile p lies at position p(n-1) of the
    sorted values. All quantiles are NULL when no value remains.
    """

    def position(p: float, n: Column) -> Column:
        return F.lit(float(p)) * (n - F.lit(1))

    values = df.select(F.lit(column).alias("name"), F.col(column).cast("double").alias("v")).filter("v is not null and not isnan(v)")
    found = values_at_ranks(values, lambda n: [f(position(p, n)) for p in probs for f in (F.floor, F.ceil)])
    # The aggregate gives a row even if there is no value.
    r = found.agg(F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n"), F.max("at").alias("at"))
    out = [F.col("n")]
    for i, p in enumerate(probs):
        low, high, pos = F.col("at")[2 * i], F.col("at")[2 * i + 1], position(p, F.col("n"))
        out.append(F.when(high == low, low).otherwise(low + (high - low) * (pos - F.floor(pos))).alias(f"q{i}"))
    return r.select(*out)
