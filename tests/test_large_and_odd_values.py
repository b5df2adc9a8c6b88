"""Prices that money can't hold, wide exports, empty text in sketches, seeded samples and topic order."""

from __future__ import annotations

import datetime
import json
import math
import os
import tempfile

from shoplens.functions import parse_time_multi
from shoplens.operators import profiling, reports
from shoplens.operators.transforms import with_event_time
from shoplens.plans import batch, stream
from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.csv import split_export_lines
from shoplens.sources.messages import decode_messages


def _events(spark, rows):
    """Rows of (event_type, brand, price, session, time)."""
    return spark.createDataFrame([(t, kind, "1", "2", "a.b", brand, price, "u", s) for kind, brand, price, s, t in rows], EVENT_SCHEMA)


def test_large_prices_stay_in_every_report(spark):
    prices = {"a": [1e17, 10.0], "b": [1e15], "c": [math.inf, 1.0], "d": [0.001, 0.001], "e": [1.1, 2.2]}
    ev = _events(spark, [(kind, b, p, "s", None) for kind in ("view", "purchase") for b, ps in prices.items() for p in ps])
    views = {r.brand: (r.total_value, r.avg_price) for r in reports.views_per_brand(ev).collect()}
    assert views == {"a": (1e17 + 10, (1e17 + 10) / 2), "b": (1e15, 1e15), "c": (math.inf, math.inf), "d": (0.002, 0.001), "e": (3.3, 1.65)}
    stats = {r.brand: (r.total_value, r.avg_price) for r in reports.brand_stats(ev).collect()}
    assert stats["b"] == (2e15, 1e15) and stats["a"][0] == 2e17 + 20 and stats["e"] == (6.6, 1.65)
    assert reports.price_band_conversion(ev).count() == 2
    assert reports.brand_leaderboard(ev).count() > 0


def test_wide_header_keeps_every_field(spark):
    names = [f"x{i}" for i in range(12)] + [f.name for f in EVENT_SCHEMA]
    lines = [("f", 1, ",".join(names)), ("f", 2, ",".join(str(i) for i in range(21)))]
    row = split_export_lines(spark.createDataFrame(lines, "file_name string, line_number int, line string")).first()
    assert [row[f.name] for f in EVENT_SCHEMA] == [str(i) for i in range(12, 21)]


def test_sketches_count_empty_text(spark):
    rows = spark.createDataFrame([("b",), ("",), (None,), ("b",)], "x string")
    assert profiling.cardinality_approx(rows).first().distinct_count == 2


def test_one_seed_gives_one_sample(spark, data_dir):
    tables, key, samples = os.path.join(data_dir, "sf0.01"), "spark.sql.files.maxPartitionBytes", set()
    before = spark.conf.get(key)
    try:
        for size in ("100k", "300k", "128m"):
            spark.conf.set(key, size)
            samples.add(tuple(sorted(map(str, batch.sample_events(spark, tables).collect()))))
    finally:
        spark.conf.set(key, before)
    assert len(samples) == 1 and len(samples.pop()) == 5


def test_price_text_with_an_exponent_is_no_price(spark):
    values = ['{"price": "1e3"}', '{"price": 1e3}', '{"price": "12.5"}', '{"price": 12.5}', '{"price": NaN}']
    rows = [(0, i, datetime.datetime(2025, 1, 1), v.encode()) for i, v in enumerate(values)]
    got = decode_messages(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")).orderBy("offset")
    prices = [r.price for r in got.collect()]
    assert prices[:4] == [None, 1000.0, 12.5, 12.5] and math.isnan(prices[4])


def test_published_topic_is_in_time_order(spark, data_dir):
    root = tempfile.mkdtemp(prefix="publish-")
    got = [json.loads(r.value.replace(":NaN", ":null")) for r in stream.event_replay_publish(spark, os.path.join(data_dir, "sf0.001"), job_dir=root, batches=3).collect()]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(root, "topic"))
    assert stored.select("partition", "offset").distinct().count() == len(got)
    times = spark.createDataFrame([(i, m["event_time"]) for i, m in enumerate(got)], "i int, event_time string")
    times = times.withColumn("t", parse_time_multi("event_time"))
    order = [r.t for r in times.orderBy("i").collect()]
    known = [t for t in order if t is not None]
    assert known == sorted(known) and order[len(known):] == [None] * (len(order) - len(known))


def test_session_funnel(spark):
    at = lambda s: f"2025-10-01 10:00:{s:02d} UTC"
    rows = [("view", "b", 1.0, "all", at(1)), ("cart", "b", 1.0, "all", at(1)), ("purchase", "b", 1.0, "all", at(2))]
    rows += [("purchase", "b", 1.0, "early", at(1)), ("view", "b", 1.0, "early", at(2)), ("cart", "b", 1.0, "early", at(3))]
    rows += [("cart", "b", 1.0, "first", at(1)), ("view", "b", 1.0, "first", at(2)), ("view", "b", 1.0, "untimed", "?"), (None, "b", 1.0, None, at(1))]
    ev = _events(spark, rows)
    got = {r.user_session: tuple(r)[1:] for r in reports.session_funnel(with_event_time(ev)).collect()}
    shares = (75.0, 50.0, 25.0)
    assert got == {"all": (True, True, True, *shares), "early": (True, True, False, *shares), "first": (True, False, False, *shares), "untimed": (False, False, False, *shares)}


def test_session_funnel_of_a_cart_between_others(spark):
    at = lambda s: f"2025-10-01 10:00:{s:02d} UTC"
    outer = lambda session: [("cart", "b", 1.0, session, at(1)), ("view", "b", 1.0, session, at(3)), ("purchase", "b", 1.0, session, at(6)), ("cart", "b", 1.0, session, at(9))]
    ev = _events(spark, [*outer("bought"), ("cart", "b", 1.0, "bought", at(5)), ("cart", "b", 1.0, "bought", at(6)), *outer("not"), ("cart", "b", 1.0, "not", at(2))])
    got = {r.user_session: r.purchased for r in reports.session_funnel(with_event_time(ev)).collect()}
    assert got == {"bought": True, "not": False}


def test_totals_are_rounded_and_zero_counts_once(spark):
    ev = _events(spark, [("view", "a", p, "s", None) for p in (0.125, 0.1, 0.2)] + [("view", "b", p, "s", None) for p in (0.0, -0.0)])
    assert {r.brand: r.total_value for r in reports.brand_stats(ev).collect()} == {"a": 0.43, "b": 0.0}
    assert {r.value for r in reports.brand_leaderboard(ev).where("metric = 'total_value' and brand = 'a'").collect()} == {0.43}
    assert {r.column_name: r.distinct_count for r in profiling.cardinality_approx(ev).collect()}["price"] == 4
