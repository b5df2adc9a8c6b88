"""Expected sales per product category, from past sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.schema import PURCHASE

_DAY = 86400
WEEK = 7
#: Days after which a day's sales count half as much.
HALF_LIFE = 14
#: Sales that a weekday's factor is drawn towards 1 by, so that a shop with few sales has flat weeks.
WEEKDAY_PRIOR = 100.0

_KEEP = 0.5 ** (1 / HALF_LIFE)


def _weights(days: Column, step: int = 1) -> Column:
    """Sum of the weights of ``days`` days that lie ``step`` days apart, the newest of age 0."""
    return (1 - F.pow(F.lit(_KEEP**step), days)) / (1 - _KEEP**step)


def demand_forecast(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Sales and expected sales per category and day: for the last week from the sales before it, for the week after from all.

    A category's level is its mean sales a day, in which recent days weigh more; days without a sale count. It is multiplied by a factor for
    the weekday, which all categories share, since one alone has too few sales to show its week. Sales without category or time are left out.

    Sales shrink to one row per category and day, then to one per category. What concerns the whole shop is one row.
    """
    bought = ev.where((F.col("event_type") == PURCHASE) & F.col("category_id").isNotNull() & F.col(time_col).isNotNull())
    daily = bought.groupBy("category_id", F.floor(F.unix_seconds(time_col) / _DAY).cast("int").alias("day")).agg(F.count("*").alias("sold"))
    span = daily.select(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    daily = daily.withColumn("span", span)
    last = F.col("span.last")

    def weighted(until: Column, only: Column = F.lit(True)) -> Column:
        """Weighted sum of the sales up to a day."""
        age = until - F.col("day")
        return F.coalesce(F.sum(F.when((age >= 0) & only, F.col("sold") * F.pow(F.lit(_KEEP), age))), F.lit(0.0))

    # The forecast starts after the day before the test week, or after the last day.
    starts = (last - WEEK, last)
    factors = []
    for until in starts:
        history = F.max(until - F.col("span.first") + 1)
        mean = weighted(until) / _weights(F.greatest(history, F.lit(1)))
        for ahead in range(1, WEEK + 1):
            newest = WEEK - ahead  # age of the latest day with the same weekday
            same = weighted(until, (until - F.col("day")) % WEEK == newest)
            weeks = F.greatest(F.ceil((history - newest) / WEEK), F.lit(0))
            expected = mean * _weights(weeks, WEEK) * _KEEP**newest
            factors.append((same + WEEKDAY_PRIOR) / (expected + WEEKDAY_PRIOR))
    shop = daily.select(F.array(*factors)).scalar()

    days = range(2 * WEEK)
    sold = [F.coalesce(F.sum(F.when(F.col("day") == last - WEEK + 1 + i, F.col("sold"))), F.lit(0)) for i in days[:WEEK]]
    levels = [weighted(until) / _weights(F.greatest(F.max(until - F.col("span.first") + 1), F.lit(1))) for until in starts]
    categories = daily.groupBy("category_id").agg(F.max(last).alias("last"), F.array(*sold).alias("sold"), F.array(*levels).alias("levels"))
    rows = categories.withColumn("factors", shop).select("*", F.explode(F.array(*map(F.lit, days))).alias("i"))
    return rows.select(
        "category_id",
        F.date_from_unix_date(F.col("last") - WEEK + 1 + F.col("i")).alias("day"),
        F.get("sold", F.col("i")).alias("sold"),
        (F.get("levels", F.floor(F.col("i") / WEEK).cast("int")) * F.get("factors", F.col("i"))).alias("forecast"),
    )
