"""Profile and window queries against DuckDB statements, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

from shoplens.operators import profiling as P
from shoplens.operators import windows as W
from shoplens.plans import batch
from tests.conftest import rows_equal
from tests.oracle import duckdb_rows

ORDERED = [
    (batch.null_counts, P.NULL_COUNTS_SQL),
    (batch.null_percentages, P.NULL_PERCENTAGES_SQL),
    (batch.empty_string_counts, P.EMPTY_STRING_COUNTS_SQL),
    (batch.column_completeness, P.COLUMN_COMPLETENESS_SQL),
    (batch.cardinality, P.CARDINALITY_SQL),
    (batch.key_uniqueness, P.KEY_UNIQUENESS_SQL),
    (batch.quality_score, P.QUALITY_SCORE_SQL),
    (batch.event_type_distribution, P.EVENT_TYPE_DISTRIBUTION_SQL),
    (batch.brand_distribution, P.BRAND_DISTRIBUTION_SQL),
    (batch.top_category_distribution, P.TOP_CATEGORY_DISTRIBUTION_SQL),
    (batch.price_histogram, P.PRICE_HISTOGRAM_SQL),
    (batch.price_stats_exact, P.PRICE_STATS_EXACT_SQL),
    (batch.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    (batch.dataset_overview, P.DATASET_OVERVIEW_SQL),
    (batch.describe_columns, P.DESCRIBE_COLUMNS_SQL),
]
UNORDERED = [
    (batch.duplicate_events, P.DUPLICATE_EVENTS_SQL),
    (batch.window_event_counts, W.WINDOW_EVENT_COUNTS_SQL),
    (batch.hourly_event_counts, W.HOURLY_EVENT_COUNTS_SQL),
    (batch.window_brand_metrics, W.WINDOW_BRAND_METRICS_SQL),
    (batch.window_category_metrics, W.WINDOW_CATEGORY_METRICS_SQL),
    (batch.event_counts_table, W.EVENT_COUNTS_TABLE_SQL),
    (batch.hourly_brand_funnel, W.HOURLY_BRAND_FUNNEL_SQL),
]


def _check(spark, tables, job, sql, ordered):
    got = [tuple(r) for r in job(spark, tables).collect()]
    want = duckdb_rows(tables, sql)
    if got and isinstance(got[0][-1], list):
        got = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in got]
        want = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in want]
    ok, why = rows_equal(got, want, ordered=ordered, rel=1e-9)
    assert ok, why


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_profile_matches_duckdb(spark, data_dir, scale, job, sql):
    _check(spark, os.path.join(data_dir, scale), job, sql, True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", UNORDERED, ids=[c[0].__name__ for c in UNORDERED])
def test_grouped_matches_duckdb(spark, data_dir, scale, job, sql):
    _check(spark, os.path.join(data_dir, scale), job, sql, False)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_event_preview_times(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    got = sorted(r[0] for r in batch.event_preview(spark, tables).select("event_time").collect())
    want = sorted(r[0] for r in duckdb_rows(tables, P.EVENT_PREVIEW_TIMES_SQL))
    assert len(got) == len(want) == 5
    # Only the set of instants is fixed; equal texts here mean equal instants.
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approximate_quartiles_within_rank_bound(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    row = batch.price_stats_approx(spark, tables).first()
    prices = sorted(
        r[0] for r in duckdb_rows(tables, "SELECT price FROM shop_events WHERE price IS NOT NULL AND NOT isnan(price)")
    )
    n = len(prices)
    assert row["count"] == n
    import math

    for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        exact_rank = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(prices) if v == q]
        assert ranks, f"{q} is not a price of the table"
        assert min(abs(r - exact_rank) for r in ranks) <= n / 10000 + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cardinality_approx_within_bound(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    exact = {r[0]: r[1] for r in batch.cardinality(spark, tables).collect()}
    approx = {r[0]: r[1] for r in batch.cardinality_approx(spark, tables).collect()}
    for c, e in exact.items():
        if e < 100:
            assert approx[c] == e
        else:
            assert abs(approx[c] - e) <= 0.1 * e


def test_event_profile_holds_each_report(spark, data_dir):
    import json
    import tempfile

    tables = os.path.join(data_dir, "sf0.001")
    flat = batch.event_profile_report(spark, tables, job_dir=tempfile.mkdtemp(prefix="profile-"))
    reports = {}
    for r in flat.collect():
        reports.setdefault(r["report"], []).append(json.loads(r["row"]))
    nulls = {d["column_name"]: d["null_count"] for d in reports["null_counts"]}
    assert nulls == {r[0]: r[1] for r in batch.null_counts(spark, tables).collect()}
    assert reports["quality_score"][0]["total_cells"] == 9 * reports["dataset_overview"][0]["total_rows"]
    assert len(reports["head_rows"]) == 5 and len(reports["sample_rows"]) <= 5
    assert sorted(d["count"] for d in reports["price_histogram"]) == sorted(
        r[1] for r in batch.price_histogram(spark, tables).collect()
    )
