"""Reports and profile statistics on a handful of hand-written rows with known answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shoplens.operators import profiling as P
from shoplens.operators import reports as R
from shoplens.operators import transforms
from shoplens.operators import windows as W
from shoplens.operators.transforms import equal_rows_together, with_event_time


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_missing_cells_and_quality(edge_events):
    nulls = dict(_rows(P.null_counts(edge_events)))
    assert nulls == {
        "event_time": 0, "event_type": 0, "product_id": 0, "category_id": 0,
        "category_code": 2, "brand": 1, "price": 1, "user_id": 1, "user_session": 0,
    }
    assert _rows(P.quality_score(edge_events)) == [(90, 5, 94.44)]


def test_cardinality(edge_events):
    got = [r[1] for r in _rows(P.cardinality(edge_events))]
    assert got == [9, 4, 7, 4, 4, 3, 6, 4, 6]
    approx = [r[1] for r in _rows(P.cardinality_approx(edge_events))]
    assert approx == got


def test_price_statistics(edge_events):
    (count, mean, std, mn, q1, med, q3, mx), = _rows(P.price_stats_exact(edge_events))
    assert count == 9 and math.isclose(mean, 227.7744, abs_tol=1e-4) and math.isclose(std, 325.1089, abs_tol=1e-4)
    assert (mn, q1, med, q3, mx) == (49.99, 49.99, 50.0, 200.0, 1000.0)
    approx = _rows(P.price_stats_approx(edge_events))[0]
    assert approx[0] == 9 and approx[4:7] == (49.99, 50.0, 200.0)


def test_price_histogram(edge_events):
    assert _rows(P.price_histogram(edge_events)) == [
        ("0-50", 3), ("50-100", 2), ("100-200", 1), ("200-500", 1), ("500-1000", 1), ("1000+", 1), ("unknown", 1),
    ]


def test_brand_report(edge_events):
    assert _rows(R.brand_report(edge_events)) == [
        ("cora", 0, 0, 1, 500.0, None, None),
        ("acme", 3, 1, 1, 50.0, 33.33, 33.33),
        ("bolt", 3, 0, 0, 0.0, 0.0, 0.0),
        (None, 0, 0, 0, 0.0, None, None),
    ]


def test_category_report_and_conversion(edge_events):
    assert _rows(R.category_report(edge_events)) == [("home", 5, 3, 1, 1), ("garden", 3, 2, 0, 0)]
    assert _rows(R.category_report(edge_events, k=1)) == [("home", 5, 3, 1, 1)]
    assert _rows(R.conversion_rates(edge_events)) == [(6, 1, 2, 16.67, 33.33, 200.0)]


def test_sessions_and_duplicates(edge_events):
    assert _rows(R.session_metrics(edge_events)) == [(4, 6, 1.5, 1.67, 33.33)]
    dups = _rows(P.duplicate_events(edge_events))
    assert len(dups) == 1 and dups[0][-1] == 2 and dups[0][0] == "2024-03-01 10:00:01 UTC"


def test_event_type_windows(edge_events):
    got = W.window_event_counts(with_event_time(edge_events), "2 seconds")
    got = got.select(F.second("window_start").alias("s"), "event_type", "event_count").orderBy("s", "event_type")
    assert _rows(got) == [
        (0, "view", 3), (2, "cart", 1), (2, "purchase", 1), (4, "view", 2), (6, "purchase", 1), (6, "wishlist", 1),
    ]


def test_empty_input(spark, edge_events):
    empty = edge_events.limit(0)
    assert _rows(R.conversion_rates(empty)) == [(0, 0, 0, None, None, None)]
    assert _rows(P.quality_score(empty)) == [(0, 0, None)]
    assert _rows(P.price_stats_exact(empty)) == [(0, None, None, None, None, None, None, None)]
    assert _rows(P.null_percentages(empty))[0] == ("event_time", None)
    assert R.brand_report(empty).count() == 0


def test_rates_round_half_up(spark):
    from shoplens.functions import safe_rate

    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (201, 200)], "n long, d long")
    got = [r[0] for r in df.select(safe_rate("n", "d")).collect()]
    # 12.5 -> 12.5, 33.333.. -> 33.33, 66.666.. -> 66.67, zero denominator -> NULL, 100.5 exactly
    assert got == [12.5, 33.33, 66.67, None, 100.5]


def test_text_with_empty_and_nan(spark):
    from shoplens.schema import EVENT_SCHEMA

    rows = [("t", "view", "", "1", "", "b", float("nan"), "u", "s"), ("t", "view", "1", "1", "a.b", "", 1.0, "u", "s")]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert dict(_rows(P.null_counts(df)))["price"] == 1
    assert dict(_rows(P.empty_string_counts(df)))["product_id"] == 1
    assert dict((r[0], r[1]) for r in _rows(P.column_completeness(df)))["price"] == 100.0
    assert _rows(R.category_report(df)) == [("a", 1, 1, 0, 0)]


def test_whole_rows_are_grouped_in_tasks_of_bounded_size(spark):
    """Equal rows meet in one task, however many tasks there are, and are grouped there without another shuffle."""
    rows = spark.range(6000).selectExpr("cast(id % 5000 as string) as k", "case when id < 5000 then 0.0D else -0.0D end as price")
    dealt = equal_rows_together(rows, rows_per_task=500)
    sizes = [len(part) for part in dealt.rdd.glom().collect()]
    assert len(sizes) == 12 and sum(sizes) == 6000 and max(sizes) < 1000
    assert dealt.groupBy("k", "price").count().where("count = 2").count() == 1000
    plan = dealt.groupBy("k", "price").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert P.duplicate_events(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(k#") == 1


def test_distinct_events_are_found_in_tasks_of_bounded_size(edge_events, monkeypatch):
    """The number of tasks follows the number of events."""
    monkeypatch.setattr(transforms, "equal_rows_together", lambda ev: equal_rows_together(ev, rows_per_task=1))
    got = transforms.distinct_events(edge_events)
    assert got.count() == 9 and ", 10)" in got._jdf.queryExecution().optimizedPlan().toString() + got._jdf.queryExecution().executedPlan().toString()
