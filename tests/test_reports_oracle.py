"""Reports against DuckDB statements of what they return, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

from shoplens.operators import reports as R
from shoplens.plans import batch
from tests.conftest import rows_equal
from tests.oracle import duckdb_rows

CASES = [
    (batch.views_per_brand, R.VIEWS_PER_BRAND_SQL),
    (batch.cart_per_brand, R.CART_PER_BRAND_SQL),
    (batch.purchase_per_brand, R.PURCHASE_PER_BRAND_SQL),
    (batch.brand_report, R.BRAND_REPORT_SQL),
    (batch.category_report, R.CATEGORY_REPORT_SQL),
    (batch.brand_stats, R.BRAND_STATS_SQL),
    (batch.type_brand_counts, R.TYPE_BRAND_COUNTS_SQL),
    (batch.funnel_stages, R.FUNNEL_STAGES_SQL),
    (batch.conversion_rates, R.CONVERSION_RATES_SQL),
    (batch.brand_series, R.BRAND_SERIES_SQL),
    (batch.session_metrics, R.SESSION_METRICS_SQL),
    (batch.category_conversion, R.CATEGORY_CONVERSION_SQL),
    (batch.price_band_conversion, R.PRICE_BAND_CONVERSION_SQL),
    (batch.brand_leaderboard, R.BRAND_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb(spark, data_dir, scale, job, sql):
    tables = os.path.join(data_dir, scale)
    got = [tuple(r) for r in job(spark, tables).collect()]
    want = duckdb_rows(tables, sql)
    ok, why = rows_equal(got, want, ordered=True)
    assert ok, why
