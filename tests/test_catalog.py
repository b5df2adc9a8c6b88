"""Price history, drill-down figures and category influence against brute-force versions."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shoplens.operators import catalog
from shoplens.plans import batch
from shoplens.schema import EVENT_SCHEMA

START = datetime.datetime(2025, 10, 1, 23, 58)


def made_up_events(seed: int) -> list[tuple]:
    pick, rows = random.Random(seed), []
    for _ in range(600):
        at = START + datetime.timedelta(seconds=pick.randrange(200))
        rows.append((
            pick.choice([at.strftime("%Y-%m-%d %H:%M:%S UTC")] * 20 + ["junk", None]), pick.choice(["view", "view", "cart", "purchase", "View"]),
            pick.choice(["p1", "p2", "p3", None]), None, pick.choice(["a.b", "a", "b.c", "sale", "exit.x", "", None]), pick.choice(["x", "y", "", None]),
            pick.choice([1.1, 2.2, 2.2, 3.35, None, float("nan")]), pick.choice(["u1", "u2", "", None]), pick.choice([f"s{i}" for i in range(90)] + [None]),
        ))
    return rows + rows[:30]


def timed(rows):
    for time, kind, product, _, category, brand, price, user, session in rows:
        at = None if time in ("junk", None) else datetime.datetime.strptime(time, "%Y-%m-%d %H:%M:%S UTC")
        yield at, kind, product, category, brand, None if price is None or math.isnan(price) else price, user, session


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return made_up_events(request.param)


@pytest.fixture
def tables(spark, rows, tmp_path):
    spark.createDataFrame(rows, EVENT_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/shop_events.parquet")
    return str(tmp_path)


def test_price_history(spark, tables, rows):
    views, sold, want = defaultdict(dict), defaultdict(list), []
    for at, kind, product, _, _, price, *_ in timed(rows):
        if at and product and kind == "view" and price is not None:
            views[product][at] = max(price, views[product].get(at, 0))
        if at and product and kind == "purchase":
            sold[product].append((at, price))
    for product, prices in views.items():
        periods = []
        for at in sorted(prices):
            if not periods or periods[-1][1] != prices[at]:
                periods.append((at, prices[at]))
        for (start, price), end in zip(periods, [p[0] for p in periods[1:]] + [None]):
            own = [p for at, p in sold[product] if start <= at and (end is None or at < end)]
            paid = [p for p in own if p is not None]
            want.append((product, start, end, price, len(own), sum(p < price for p in paid), round(sum(paid), 2)))
    assert sorted(map(tuple, batch.product_price_history(spark, tables).collect())) == sorted(want)


def test_drilldown_cube(spark, tables, rows):
    groups = defaultdict(list)
    names = ("event_date", "top_category", "brand")
    for at, kind, _, category, brand, price, user, _ in timed(rows):
        values = dict(zip(names, (at and at.date(), (category or "uncategorized").split(".")[0], brand)))
        for n in range(4):
            for used in combinations(names, n):
                groups[(",".join(used), *[values[c] if c in used else None for c in names])].append((kind, price, user))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in batch.drilldown_cube(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for key, own in groups.items():
        events, revenue, users, median = got[key]
        prices = sorted(p for _, p, _ in own if p is not None)
        assert events == len(own) and users == len({u for *_, u in own if u is not None})
        assert revenue == round(sum(p or 0 for k, p, _ in own if k == "purchase"), 2)
        rank, slack = math.ceil(len(prices) / 2), max(1, len(prices) / 100)
        assert median is None if not prices else median in {p for i, p in enumerate(prices, 1) if abs(i - rank) <= slack}


def test_category_influence(spark, tables, rows):
    sessions = defaultdict(lambda: (defaultdict(list), []))
    for at, kind, _, category, _, _, _, session in timed(rows):
        if at and category and session:
            sessions[session][0][category.split(".")[0]].append(at)
            sessions[session][1].append(kind == "purchase")
    moves, within = Counter(), Counter()
    for first, bought in sessions.values():
        path = sorted(first, key=lambda c: (min(first[c]), c))
        within.update(path)
        places = [0, *path, 1 if any(bought) else 2]  # start, sale and exit
        moves.update(zip(places, places[1:]))
    total = Counter()
    for (a, _), n in moves.items():
        total[a] += n

    def chance(without=None):
        now = Counter({0: 1.0})
        sale = 0.0
        for _ in range(3000):
            after = Counter()
            for (a, b), n in moves.items():
                if b == 1:
                    sale += now[a] * n / total[a]
                elif b not in (2, without):
                    after[b] += now[a] * n / total[a]
            now = after
            if sum(now.values()) < 1e-13:
                break
        return sale

    sales = sum(any(b) for _, b in sessions.values())
    got = {r.top_category: r for r in batch.category_influence(spark, tables).collect()}
    assert {c: r.sessions for c, r in got.items()} == within
    for category, r in got.items():
        assert r.influence == pytest.approx(1 - chance(category) / chance(), abs=1e-6)
        assert r.lost_sales == pytest.approx(r.influence * sales)


def test_no_sales_and_no_rows(spark):
    rows = [("2025-01-01 00:00:00 UTC", "view", "p", None, "a.b", None, 1.0, "u", "s")]
    at = "to_timestamp(substr(event_time, 1, 19)) AS event_timestamp"
    ev = spark.createDataFrame(rows, EVENT_SCHEMA).selectExpr("*", at)
    assert [tuple(r) for r in catalog.category_influence(ev).collect()] == [("a", 1, None, None)]
    none = ev.where("false")
    assert catalog.category_influence(none).count() == catalog.price_history(none).count() == 0
