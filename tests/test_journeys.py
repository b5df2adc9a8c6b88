"""User journeys, the unified brand view and the validated load, on rows made up for the tests."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from shoplens.operators import journeys
from shoplens.operators.transforms import with_event_time
from shoplens.plans import batch, exports
from shoplens.schema import CSV_LINE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA, TOPIC_SCHEMA
from shoplens.sources.csv import check_export_lines
from shoplens.sources.tables import newest_report, read_csv_lines
from tests.conftest import EDGE_ROWS, rows_equal
from tests.oracle import duckdb_rows
from tests.small_tables import write_tables


def event(time, kind, product="1", brand="b", user="u", session="s"):
    return (time, kind, product, "10", None, brand, 1.0, user, session)


def at(second: int) -> str:
    return f"2025-10-01 10:00:{second:02d} UTC"


def test_view_to_purchase_time(spark):
    rows = [event(at(1), "view"), event(at(4), "view"), event(at(4), "purchase"), event(at(9), "purchase"), event(at(20), "view")]
    rows += [event(at(3), "purchase", "2"), event(at(9), "purchase", session=None), event("?", "purchase"), event(at(5), "purchase", "3", None)]
    got = journeys.view_to_purchase_time(with_event_time(spark.createDataFrame(rows, EVENT_SCHEMA), strict=True))
    assert {tuple(r) for r in got.collect()} == {("b", 5, 2, 2.5, 2.5), (None, 1, 0, None, None)}


def test_cohort_retention(spark):
    rows = [event("2025-10-05 23:59:59 UTC", "view"), event("2025-10-06 00:00:00 UTC", "view"), event("2025-10-06 00:00:00 UTC", "view")]
    rows += [event("2025-09-29 00:00:00 UTC", "cart", user="v"), event("2025-10-20 08:00:00 UTC", "view", user="w")]
    rows += [event("2025-09-01 00:00:00 UTC", "view", user=None), event("?", "view", user="x")]
    got = journeys.cohort_retention(with_event_time(spark.createDataFrame(rows, EVENT_SCHEMA), strict=True))
    first, last = datetime.date(2025, 9, 29), datetime.date(2025, 10, 20)
    assert {tuple(r) for r in got.collect()} == {(first, 0, 2, 2, 100.0), (first, 1, 2, 1, 50.0), (last, 0, 1, 1, 100.0)}


@pytest.mark.parametrize(
    "job,sql", [(journeys.view_to_purchase_time, journeys.VIEW_TO_PURCHASE_TIME_SQL), (journeys.cohort_retention, journeys.COHORT_RETENTION_SQL)]
)
def test_journeys_match_duckdb(spark, data_dir, job, sql):
    tables = os.path.join(data_dir, "sf0.001")
    # The statements read times in UTC alone, so both sides leave out the few rows that name another zone.
    utc = "(event_time IS NULL OR event_time NOT LIKE '____-__-__ __:__:__ %' OR event_time LIKE '% UTC')"
    ev = with_event_time(spark.read.parquet(os.path.join(tables, "shop_events.parquet")), strict=True).where(utc)
    sql = sql.replace("FROM shop_events", f"FROM (FROM shop_events WHERE {utc})")
    ok, why = rows_equal(job(ev).collect(), duckdb_rows(tables, sql), ordered=False)
    assert ok, why


def test_brand_windows_hourly(spark):
    folder = tempfile.mkdtemp(prefix="hourly-")
    write_tables(spark, folder)
    got = {(r.brand, r.event_type): tuple(r)[4:] for r in batch.brand_windows_hourly(spark, folder).collect()}
    assert got[("acme", "view")] == (3, 149.97, pytest.approx(49.99), 3, 1)
    assert len(got) == 6


def test_unified_brand_view_switches_when_the_topic_starts(spark):
    folder, out = tempfile.mkdtemp(prefix="unified-"), tempfile.mkdtemp(prefix="reports-")
    stored = [event(at(1), "view"), event(at(5), "view"), event(at(6), "purchase"), event("?", "view"), event(at(2), "cart", brand="")]
    spark.createDataFrame(stored, EVENT_SCHEMA).write.parquet(f"{folder}/shop_events.parquet")
    start = datetime.datetime(2025, 10, 1, 10, 0, 5, tzinfo=datetime.timezone.utc)
    values = [f'{{"event_time": "{at(s)}", "event_type": "purchase", "brand": "b", "price": 2.5}}' for s in (4, 5, 7)]
    messages = [(None, v.encode(), "t", 0, i, start, 0) for i, v in enumerate(values)]
    spark.createDataFrame(messages, TOPIC_SCHEMA).write.parquet(f"{folder}/event_messages.parquet")
    want = {("b", 1, 0, 2, 5.0, 0.0, 200.0), (None, 0, 1, 0, 0.0, None, None)}
    assert {tuple(r) for r in batch.unified_brand_view(spark, folder, out).collect()} == want
    assert {tuple(r) for r in newest_report(spark, out, "unified_brand_view").collect()} == want


def test_unified_brand_view_without_messages(spark):
    folder = tempfile.mkdtemp(prefix="unified-")
    spark.createDataFrame(EDGE_ROWS, EVENT_SCHEMA).write.parquet(f"{folder}/shop_events.parquet")
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{folder}/event_messages.parquet")
    got = batch.unified_brand_view(spark, folder, tempfile.mkdtemp(prefix="reports-"))
    assert {r.brand: r.views for r in got.collect()} == {"acme": 3, "bolt": 2, "cora": 0, None: 0}


def test_lines_that_break_the_schema(spark):
    row = lambda time="2025-10-01 10:00:00 UTC", brand="b", price="1.5": f"{time},view,1,10,a.b,{brand},{price},u,s"
    texts = {
        ",".join(EVENT_COLUMNS): "header",
        row(): None,
        row(brand='"a, ""b"""') + "\r": None,
        row(time="", price=""): None,
        row() + ",more": "fields",
        "2025-10-01 10:00:00 UTC,view": "fields",
        row(brand='"open'): "fields",
        row(time="soon", price="n/a"): "event_time",
        row(price="n/a"): "price",
        row(price="nan"): "price",
        row(price="-3.50"): "price",
        " ": "blank",
    }
    lines = spark.createDataFrame([(i, "f", i + 1, t) for i, t in enumerate(texts)], CSV_LINE_SCHEMA)
    got = {r.line: r.problem for r in check_export_lines(lines).collect()}
    assert got == {t: p for t, p in texts.items() if p not in ("header", "blank")}


def test_each_line_is_loaded_or_set_aside(spark, data_dir):
    tables, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="load-")
    bad = exports.csv_validated_load(spark, tables, out)
    good = spark.read.parquet(os.path.join(out, "events"))
    every = check_export_lines(read_csv_lines(spark, tables)).select("line_id")
    both = bad.select("line_id").union(good.select("line_id"))
    assert bad.count() > 0 and every.exceptAll(both).isEmpty() and both.exceptAll(every).isEmpty()
