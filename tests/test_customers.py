"""Customer segments, churn scores and demand forecasts: against plain versions, on odd rows, and by their quality on stored events."""

from __future__ import annotations

import datetime
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.operators import customers, forecast
from shoplens.operators.quantiles import exact_quantiles, values_at_ranks
from shoplens.plans import batch
from tests.conftest import rows_equal

LATEST = datetime.datetime(2025, 6, 30, 12)


def events(spark, rows):
    """Events of (user, days before the latest, event type, category, price)."""
    data = [(u, None if d is None else LATEST - datetime.timedelta(days=d), kind, c, p) for u, d, kind, c, p in rows]
    schema = "user_id string, event_timestamp timestamp, event_type string, category_id string, price double"
    return spark.createDataFrame(data, schema)


def test_segments_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    with duckdb.connect() as con:
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW shop_events AS SELECT * FROM '{folder}/shop_events.parquet'")
        want = con.execute(customers.CUSTOMER_SEGMENTS_SQL).fetchall()
    same, why = rows_equal(batch.customer_segments(spark, folder).collect(), want, ordered=False)
    assert same, why


def test_segments_of_ties_and_missing_values(spark):
    nan = float("nan")
    rows = [("a", 1, "purchase", "c", 5.0), ("a", 1, "purchase", "c", 5.0), ("b", 1, "purchase", "c", None), ("c", 9, "purchase", "c", nan),
            ("d", 9, "purchase", None, 0.005), ("", 0, "purchase", "c", 10.0), (None, 0, "purchase", "c", 1.0), ("e", None, "purchase", "c", 1.0),
            ("f", 0, "view", "c", 1.0)]
    got = {r[0]: r[2:] for r in customers.customer_segments(events(spark, rows)).collect()}
    assert got == {"a": (2, 10.0, 3, 5, 4), "b": (1, 0.0, 3, 1, 1), "c": (1, 0.0, 1, 1, 1), "d": (1, 0.01, 1, 1, 3), "": (1, 10.0, 5, 1, 4)}
    assert customers.customer_segments(events(spark, rows[-1:])).count() == 0


def test_closely_packed_values_keep_exact_ranks(spark):
    pick = random.Random(1)
    packed = [1e9 + pick.randrange(5000) / 1024 for _ in range(3000)]
    odd = packed[:50] + [float("inf"), -float("inf"), 1e301, -0.0, 0.0, -3.5, 1e-300]
    values = spark.createDataFrame([("packed", v) for v in packed] + [("odd", v) for v in odd], "name string, v double")
    ranks = lambda n: [F.lit(0), F.floor(n / 3), n - 1]
    got = {r["name"]: (r["n"], r["at"]) for r in values_at_ranks(values, ranks).collect()}
    for name, given in (("packed", packed), ("odd", odd)):
        assert got[name] == (len(given), [sorted(given)[i] for i in (0, len(given) // 3, len(given) - 1)])
    median = exact_quantiles(values.where("name = 'packed'"), "v", [0.5]).first()["q0"]
    assert median == pytest.approx(sum(sorted(packed)[1499:1501]) / 2, abs=1e-6)


def test_forecast_matches_a_plain_version(spark):
    pick = random.Random(2)
    rows = [("u", pick.randrange(50), "purchase", pick.choice("xxy"), 1.0) for _ in range(900)] + [("u", 0, "purchase", "x", 1.0)]
    rows += [("u", 3, "purchase", "new", 1.0), ("u", 3, "purchase", None, 1.0), ("u", None, "purchase", "x", 1.0), ("u", 3, "view", "x", 1.0)]
    got = {(r["category_id"], r["day"]): (r["sold"], r["forecast"]) for r in forecast.demand_forecast(events(spark, rows)).collect()}
    sales = [(c, d) for _, d, kind, c, _ in rows if kind == "purchase" and c and d is not None]
    oldest = max(d for _, d in sales)
    assert len(got) == 3 * 14
    for (category, day), (sold, expected) in got.items():
        ahead = (day - LATEST.date()).days
        start = 0 if ahead > 0 else 7  # days before the latest that the forecast's last known day lies
        assert sold == (None if ahead > 0 else sum(s == (category, -ahead) for s in sales))
        weight = {d: 0.5 ** ((d - start) / 14) for d in range(start, oldest + 1)}
        level = sum(weight.get(d, 0) for c, d in sales if c == category) / sum(weight.values())
        mean = sum(weight.get(d, 0) for _, d in sales) / sum(weight.values())
        like = {d: w for d, w in weight.items() if (d + ahead) % 7 == 0}
        factor = (sum(like.get(d, 0) for _, d in sales) + 100) / (mean * sum(like.values()) + 100)
        assert expected == pytest.approx(level * factor)
        assert category != "new" or ahead > 0 or expected == 0


def test_forecast_without_history(spark):
    first_day = forecast.demand_forecast(events(spark, [("u", 0, "purchase", "x", 1.0)])).collect()
    assert [r["forecast"] > 0 for r in sorted(first_day, key=lambda r: r["day"])] == [False] * 7 + [True] * 7
    assert forecast.demand_forecast(events(spark, [("u", 0, "view", "x", 1.0)])).count() == 0


def test_forecast_is_as_good_as_recent_means(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = batch.demand_forecast(spark, folder).where("sold is not null").toPandas()
    start = rows["day"].min()
    sales = batch._timed(spark, folder).where("event_type = 'purchase' and category_id is not null").withColumn("day", F.to_date("event_timestamp"))
    before = sales.where((F.col("day") < F.lit(start)) & (F.col("day") >= F.date_sub(F.lit(start), 28)))
    means = before.groupBy("category_id").count().toPandas().set_index("category_id")["count"] / 28
    plain = rows["category_id"].map(means).fillna(0)
    assert ((rows["sold"] - rows["forecast"]) ** 2).sum() <= 1.05 * ((rows["sold"] - plain) ** 2).sum()


def area(scores, churned) -> float:
    """How often a churned user scores above another; ties count half."""
    ranks, lost = scores.rank(), churned.sum()
    return (ranks[churned].sum() - lost * (lost + 1) / 2) / (lost * (len(churned) - lost))


def test_churn_scores_beat_the_last_visit(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = batch.churn_scores(spark, folder)
    last = customers.user_activity(batch._timed(spark, folder)).select("user_id", F.col("before.days_since").alias("away"))
    rows = scores.join(last, "user_id").toPandas()
    assert rows["churn_score"].between(0, 1).all() and rows["user_id"].is_unique
    assert (rows["churned"].isna() == rows["away"].isna()).all() and (rows["churned"].isna() == rows["test_score"].isna()).all()
    tested = rows.dropna()
    lost = tested["churned"].astype(bool)
    assert area(tested["test_score"], lost) > area(tested["away"], lost) + 0.03
    assert abs(tested["test_score"].mean() - lost.mean()) < 0.03


def test_activity_by_hand(spark):
    rows = [("a", 0, "view", "c", 1.0), ("a", 14, "view", "c", 1.0), ("a", 14.2, "view", "c", 1.0), ("b", 20, "view", "c", 1.0), ("c", 13.9, "view", "c", 1.0),
            (None, 1, "view", "c", 1.0), ("d", None, "view", "c", 1.0)]
    users = customers.user_activity(events(spark, rows))
    unlog = lambda s: s and tuple(round(x, 6) for x in s)
    plain = users.select("user_id", *(F.when(F.col(k).isNotNull(), F.array(*(F.expm1(f"{k}.{n}") for n in customers.FEATURES))) for k in ("now", "before")), "churned")
    got = {r[0]: (unlog(r[1]), unlog(r[2]), r[3]) for r in plain.collect()}
    assert got == {"a": ((2, 3, 0), (1, 2, 0), False), "b": ((1, 1, 20), (1, 1, 6), True), "c": ((1, 1, 13.9), None, None)}
    scored = customers.churn_scores(users).collect()
    assert {r["user_id"] for r in scored} == {"a", "b", "c"} and all(0 <= r["churn_score"] <= 1 for r in scored)
    assert customers.churn_scores(users.where("false")).count() == 0
