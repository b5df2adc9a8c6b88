"""Which customers are worth a campaign: segments of buyers, and users who are about to stay away."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money_sum
from shoplens.operators.quantiles import values_at_ranks
from shoplens.schema import PURCHASE

_DAY = 86400
#: Scores run from 1 to this number.
SCORES = 5
#: Days without an event after which a user counts as lost.
ABSENCE = 14
#: What the churn model knows of a user; each is used as log(1 + x).
FEATURES = ("active_days", "events", "days_since")


def customer_segments(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Buyers with scores from 1 to 5 for how recently, how often and for how much they bought; 5 is best.

    A score is 1 plus the fifths of all buyers that have a lower value, rounded down, so equal values have equal scores. It follows from
    the four values at which it rises, which are found without sorting all buyers. Purchases without user or time are left out.
    """
    bought = ev.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull() & F.col(time_col).isNotNull())
    users = bought.groupBy("user_id").agg(
        F.max(time_col).alias("last_purchase"),
        F.count("*").alias("purchases"),
        F.coalesce(F.round(money_sum("price"), 2), F.lit(0.0)).alias("revenue"),
    )
    measures = {
        "recency_score": F.unix_micros("last_purchase").cast("double"),
        "frequency_score": F.col("purchases").cast("double"),
        "revenue_score": F.col("revenue"),
    }
    values = users.select(F.inline(F.array(*(F.struct(F.lit(name).alias("name"), v.alias("v")) for name, v in measures.items()))))
    # The smallest number of lower values that gives score k + 1 is k * n / 5, rounded up.
    rises = values_at_ranks(values, lambda n: [F.floor((n * k + SCORES - 1) / SCORES) - 1 for k in range(1, SCORES)])
    steps = rises.select(F.map_from_entries(F.collect_list(F.struct("name", "at")))).scalar()
    users = users.withColumn("steps", steps)

    def score(name: str, v: Column) -> Column:
        return (F.size(F.filter(F.col("steps")[name], lambda step: v > step)) + 1).alias(name)

    return users.select("user_id", "last_purchase", "purchases", "revenue", *(score(name, v) for name, v in measures.items()))


def user_activity(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """What is known of each user now and what was known ``ABSENCE`` days before the latest event, with the outcome since.

    ``now`` and ``before`` hold the ``FEATURES``; ``before`` and ``churned`` are NULL for users without an event by then. Events shrink to one
    row per user and day first, so a user with many events costs no more than others. Rows without user or time are left out.
    """
    rows = ev.where(F.col("user_id").isNotNull() & F.col(time_col).isNotNull()).select("user_id", F.unix_seconds(time_col).alias("t"))
    rows = rows.withColumn("age", rows.select(F.max("t")).scalar() - F.col("t"))
    # Days count back from the latest event, so the cutoff falls between two of them.
    daily = rows.groupBy("user_id", F.floor(F.col("age") / _DAY).alias("day")).agg(F.count("*").alias("events"), F.min("age").alias("age"))

    def known(since: int) -> Column:
        inside = F.col("day") >= since
        parts = F.count_if(inside), F.sum(F.when(inside, F.col("events"))), F.min(F.when(inside, F.col("age"))) / _DAY - since
        features = F.struct(*(F.log1p(part.cast("double")).alias(name) for name, part in zip(FEATURES, parts)))
        return F.when(F.count_if(inside) > 0, features)

    users = daily.groupBy("user_id").agg(known(0).alias("now"), known(ABSENCE).alias("before"), F.min("day").alias("last_day"))
    return users.select("user_id", "now", "before", F.when(F.col("before").isNotNull(), F.col("last_day") >= ABSENCE).alias("churned"))


def churn_scores(users: DataFrame) -> DataFrame:
    """Probability that each user of ``user_activity`` stays away for ``ABSENCE`` days, and a test of that on the last ``ABSENCE`` days.

    Two logistic models learn from half of the users each. ``test_score`` comes from the model of the other half, so no user is judged by
    a model that saw their own outcome; ``churn_score`` is the mean of both. Every user with an outcome is learned from.
    """
    half = F.pmod(F.xxhash64("user_id"), F.lit(2))
    seen = users.where("before is not null").select(half.alias("half"), "before.*", F.col("churned").cast("double").alias("label"))
    # One user of each outcome without any activity keeps the models defined where a half has no users or one outcome only.
    prior = users.sparkSession.range(4).select(
        (F.col("id") % 2).alias("half"), *(F.lit(0.0).alias(name) for name in FEATURES), F.floor(F.col("id") / 2).cast("double").alias("label")
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learned = vectors.transform(seen.union(prior))
    models = [LogisticRegression(regParam=1e-4).fit(learned.where(F.col("half") == i)) for i in (0, 1)]

    def probability(model, known: str) -> Column:
        terms = [F.col(known)[name] * float(w) for name, w in zip(FEATURES, model.coefficients)]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(float(model.intercept)))))

    first, second = models
    return users.select(
        "user_id",
        ((probability(first, "now") + probability(second, "now")) / 2).alias("churn_score"),
        "churned",
        F.when(half == 0, probability(second, "before")).otherwise(probability(first, "before")).alias("test_score"),
    )


CUSTOMER_SEGMENTS_SQL = """
WITH bought AS (
  SELECT user_id, make_timestamp(epoch_us(try_strptime(event_time, '%Y-%m-%d %H:%M:%S %Z'))) AS bought_at, CASE WHEN NOT isnan(price) THEN price END AS price
  FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL
), users AS (
  SELECT user_id, max(bought_at) AS last_purchase, count(*) AS purchases, coalesce(round(sum(price::DECIMAL(18,2)), 2), 0)::DOUBLE AS revenue
  FROM bought WHERE bought_at IS NOT NULL GROUP BY user_id
)
SELECT user_id, last_purchase, purchases, revenue,
       1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ()
FROM users
"""
