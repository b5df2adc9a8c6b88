"""Jobs over the hand-written events, against results worked out by hand."""

from __future__ import annotations

import datetime
import json
import tempfile

import pytest

from shoplens.operators import reports
from shoplens.plans import batch, exports, stream
from shoplens.schema import EVENT_COLUMNS
from shoplens.sources.csv import csv_scan, csv_scan_inferred
from shoplens.sources.tables import newest_report
from tests.conftest import EDGE_ROWS, rows_equal
from tests.small_tables import write_tables

BRAND_FUNNEL = [
    ("cora", 0, 0, 1, 500.0, None, None),
    ("acme", 3, 1, 1, 50.0, 33.33, 33.33),
    ("bolt", 3, 0, 0, 0.0, 0.0, 0.0),
    (None, 0, 0, 0, 0.0, None, None),
]


@pytest.fixture(scope="module")
def tables(spark) -> str:
    folder = tempfile.mkdtemp(prefix="small-tables-")
    write_tables(spark, folder)
    return folder


def at(second: int) -> datetime.datetime:
    return datetime.datetime(2024, 3, 1, 10, 0, second)


def check(got, want, ordered=False):
    ok, why = rows_equal(got.collect() if hasattr(got, "collect") else got, want, ordered)
    assert ok, why


def test_clean_events(spark, tables):
    got = batch.clean_events(spark, tables).select("product_id", "event_timestamp", "top_category")
    want = [("1", at(0), "home"), ("1", at(1), "home"), ("2", at(2), "home"), ("2", at(3), "home"), ("3", at(4), "garden")]
    want += [("4", at(5), "uncategorized"), ("5", at(6), "uncategorized"), ("6", at(7), "garden"), ("7", None, "garden")]
    check(got, want)


def test_event_times(spark, tables):
    want = [(f"2024-03-01 10:00:0{s} UTC", at(s)) for s in range(8)] + [("not a time", None)]
    check(batch.parse_event_times(spark, tables), want)


def test_schema_and_prices(spark, tables):
    names = [(r.position, r.column_name, r.data_type) for r in batch.schema_report(spark, tables).collect()]
    assert names == [(i + 1, c, "double" if c == "price" else "string") for i, c in enumerate(EVENT_COLUMNS)]
    got = {r.summary: r.value for r in batch.price_summary(spark, tables).collect()}
    assert (got["count"], got["min"], got["50%"], got["max"]) == (9, 49.99, 50, 1000)
    assert got["mean"] == pytest.approx(2049.97 / 9)


def test_hourly_users(spark, tables):
    got = batch.hourly_brand_users_approx(spark, tables).select("window_start", "brand", "event_count", "approx_users")
    check(got, [(at(0), "acme", 5, 1), (at(0), "bolt", 2, 1), (at(0), "cora", 1, 1), (at(0), None, 1, 1)])


def test_newest_reports_are_found(spark, tables):
    where = tempfile.mkdtemp(prefix="reports-")
    for _ in range(2):
        check(exports.csv_batch_reports(spark, tables, reports_dir=where), BRAND_FUNNEL, ordered=True)
    check(newest_report(spark, where, "brand_report"), BRAND_FUNNEL)
    check(newest_report(spark, where, "purchase_per_brand"), reports.purchase_per_brand(batch.read_events(spark, tables)).collect())


def test_inferred_types(spark, tables):
    got = exports.csv_inferred_scan(spark, tables)
    assert [t for _, t in got.dtypes] == ["string", "string", "int", "int", "string", "string", "double", "string", "string"]
    check(got, [(t, e, int(p), int(c), *rest) for t, e, p, c, *rest in EDGE_ROWS])


def test_profile_keeps_report_order(spark, tables):
    found: dict[str, list] = {}
    for r in exports.csv_profile_report(spark, tables).collect():
        found.setdefault(r.report, []).append((r.position, json.loads(r.row)))
    assert [row["summary"] for _, row in found["price_summary"]] == ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
    assert [p for p, _ in found["null_counts"]] == list(range(9))
    assert [row["null_count"] for _, row in found["null_counts"]] == [0, 0, 0, 0, 2, 1, 1, 1, 0]
    assert [row["count"] for _, row in found["event_type_distribution"]] == [6, 2, 1, 1]
    assert found["quality_score"][0][1] == {"total_cells": 90, "null_cells": 5, "completeness_score": 94.44}
    assert {row["column_name"]: row["distinct_count"] for _, row in found["key_uniqueness"]} == {"user_session": 6, "user_id": 4}


def test_stream_windows(spark, tables):
    got = stream.stream_brand_windows(spark, tables).select("window_start", "brand", "event_type", "event_count", "revenue")
    want = [(at(0), "acme", "view", 3, 149.97), (at(2), "acme", "cart", 1, 50.0), (at(2), "acme", "purchase", 1, 50.0)]
    want += [(at(4), "bolt", "view", 2, 300.0), (at(6), "cora", "purchase", 1, 500.0), (at(6), None, "wishlist", 1, 1000.0)]
    check(got, want)
    got = stream.stream_category_windows(spark, tables).select("window_start", "top_category", "event_count", "views", "purchase_count")
    check(got, [(at(0), "home", 3, 3, 0), (at(2), "home", 2, 0, 1), (at(4), "garden", 1, 1, 0), (at(6), "garden", 1, 0, 0)])


def test_event_counts_serving(spark, tables):
    want = [("20240301_100000", 3, 0, 0, 149.97), ("20240301_100002", 0, 1, 1, 100.0)]
    want += [("20240301_100004", 2, 0, 0, 300.0), ("20240301_100006", 0, 0, 1, 1500.0)]
    check(stream.stream_event_counts_serving(spark, tables), want)


def test_published_windows(spark, tables):
    got = [(r.key, json.loads(r.value)) for r in stream.publish_window_aggregates(spark, tables).collect()]
    assert all(key == row["event_type"] for key, row in got)
    starts = [row["window_start"] for _, row in got]
    assert starts == sorted(starts)
    last = {(row["window_start"][-3:-1], key): (row["event_count"], row["total_value"]) for key, row in got}
    assert last == {
        ("00", "view"): (3, 149.97), ("02", "cart"): (1, 50.0), ("02", "purchase"): (1, 50.0),
        ("04", "view"): (2, 300.0), ("06", "purchase"): (1, 500.0), ("06", "wishlist"): (1, 1000.0),
    }


def test_feed_serves_its_newest_buckets(spark, tables):
    root = tempfile.mkdtemp(prefix="feed-")
    feed = stream.live_dashboard_feed(spark, tables, job_dir=root).collect()
    assert tuple(feed[-1])[1:] == ("10:00:09", 1, 0, 0, 6, 1, 2)
    served = newest_report(spark, root, "recent_series").collect()
    assert [r.label for r in served] == [f"10:00:0{s}" for s in range(10)]


def test_csv_files_are_read_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/new.csv", "w", encoding="utf-8") as f:
        f.write("﻿" + ",".join(EVENT_COLUMNS) + '\r\n2024-03-01 10:00:00 UTC,view,1,2,a.b,"x, y",3.5,4,s\r\n')
    with open(f"{folder}/old.csv", "w", encoding="utf-8") as f:
        header = ",".join(c for c in EVENT_COLUMNS if c != "category_code")
        f.write(f"{header}\n2024-03-01 10:00:01 UTC,cart,5,6,z,n/a,7,t\n{header}\n")
    new = ("2024-03-01 10:00:00 UTC", "view", "1", "2", "a.b", "x, y", 3.5, "4", "s")
    old = ("2024-03-01 10:00:01 UTC", "cart", "5", "6", None, "z", None, "7", "t")
    check(csv_scan(spark, folder), [new, old])
    assert dict(csv_scan_inferred(spark, folder).dtypes)["product_id"] == "int"


def test_stopped_replay_resumes(spark, tables, monkeypatch):
    root, publish, sent = tempfile.mkdtemp(prefix="replay-"), stream.publish, []

    def fail_once(messages, topic, epoch_id):
        sent.append(epoch_id)
        if len(sent) == 2:
            raise OSError("storage is away")
        publish(messages, topic, epoch_id)

    monkeypatch.setattr(stream, "publish", fail_once)
    with pytest.raises(Exception, match="storage is away"):
        stream.event_replay_publish(spark, tables, job_dir=root, batches=3)
    rows = stream.event_replay_publish(spark, tables, job_dir=root, batches=3).collect()
    times = [json.loads(r.value)["event_time"] for r in rows]
    assert times == sorted(row[0] for row in EDGE_ROWS)
