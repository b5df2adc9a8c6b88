"""What is known of carts, visits and late messages while events keep coming, whatever order they come in."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money_sum
from shoplens.functions.numeric import usable_price
from shoplens.schema import CART, PURCHASE, VIEW

REMOVE = "remove_from_cart"
#: Seconds without an event after which a user's next event starts a new visit.
INACTIVITY = 1800


def cart_states(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """For each session and product, the latest time it was put in the cart, and whether it is still there (``open``).

    A purchase or removal at the same time or later closes it. The price is the highest among the cart events of that time.
    Only maxima are kept, so neither the order of events nor repeated ones matter. Rows without session, product or time are left out.
    """
    known = (F.col("user_session") != "") & (F.col("product_id") != "") & F.col(time_col).isNotNull()
    carted = F.when(F.col("event_type") == CART, F.struct(F.col(time_col).alias("at"), usable_price().alias("price"), "user_id"))
    g = ev.where(known & F.col("event_type").isin(CART, PURCHASE, REMOVE)).groupBy("user_session", "product_id").agg(
        F.max(carted).alias("cart"), F.max(F.when(F.col("event_type") != CART, F.col(time_col))).alias("closed")
    )
    still = F.col("cart").isNotNull() & (F.col("closed").isNull() | (F.col("cart.at") > F.col("closed")))
    return g.select("user_session", "product_id", "cart.user_id", F.col("cart.at").alias("cart_time"), "cart.price", F.coalesce(still, F.lit(False)).alias("open"))


def window_sums(messages: DataFrame, size: str = "2 seconds", delay: str = "10 seconds") -> DataFrame:
    """Messages and their value per window of event time and event type, and how many of them came late.

    A message is late if it arrives ``delay`` or more after its window's end. Rows of several calls can be added up with ``added_sums``.
    """
    rows = messages.where("event_timestamp is not null").withColumn("window", F.window("event_timestamp", size))
    late = F.col("arrival_timestamp") >= F.col("window.end") + F.expr(f"interval {delay}")
    return rows.groupBy(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "event_type").agg(
        F.count("*").alias("event_count"), money_sum("price").alias("total_value"),
        F.count_if(late).alias("late_count"), money_sum(F.when(late, F.col("price"))).alias("late_value"),
    )


def added_sums(parts: DataFrame) -> DataFrame:
    """Add up rows of ``window_sums``."""
    return parts.groupBy("window_start", "window_end", "event_type").agg(
        F.sum("event_count").alias("event_count"), money_sum("total_value").alias("total_value"),
        F.sum("late_count").alias("late_count"), money_sum("late_value").alias("late_value"),
    )


_COUNTS = ("event_count", "views", "carts", "purchases", "revenue")
_STATE = "starts array<long>, ends array<long>, " + ", ".join(f"{c} array<{'double' if c == 'revenue' else 'long'}>" for c in _COUNTS)
_VISIT = "user_id string, visit_start long, visit_end long, event_count long, views long, carts long, purchases long, revenue double, open boolean"
_VISIT_COLUMNS = [field.split()[0] for field in _VISIT.split(", ")]


def _merged(visits: list[tuple]) -> list[tuple]:
    """Join visits (start, end and counts) that less than ``INACTIVITY`` parts."""
    out: list[tuple] = []
    for visit in sorted(visits):
        if out and visit[0] - out[-1][1] < INACTIVITY:
            last = out[-1]
            out[-1] = (last[0], max(last[1], visit[1]), *[x + y for x, y in zip(last[2:], visit[2:])])
        else:
            out.append(visit)
    return out


def _follow(key, batches, state):
    """Merge a user's new events into the visits known so far; yield the visits that changed, and those that others took in.

    Most users have a few events, so their visits are plain tuples: making data frames for each user would take most of the time.
    """
    old = list(zip(*state.get)) if state.exists else []
    new = old
    for rows in batches:
        events = zip(rows["t"].tolist(), rows["event_type"].tolist(), rows["price"].tolist())
        new = _merged(new + [
            (t, t, 1, int(kind == VIEW), int(kind == CART), int(kind == PURCHASE), price if kind == PURCHASE and price == price else 0.0)
            for t, kind, price in events
        ])
    new = [(*visit[:-1], round(visit[-1], 6)) for visit in new]
    state.update(tuple(map(list, zip(*new))))
    known, starts = set(old), {visit[0] for visit in new}
    out = [(key[0], *visit, False) for visit in old if visit[0] not in starts] + [(key[0], *visit, True) for visit in new if visit not in known]
    if out:
        yield pd.DataFrame(out, columns=_VISIT_COLUMNS)


def followed_visits(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Changed visits of a stream of events: a user's events with less than 30 minutes between neighbours.

    Each user's visits are kept as state, a few numbers a visit, and nothing is dropped as late: an event may extend a visit or join two.
    A visit that became part of another comes out once more with ``open`` false. Rows without user or time are left out.
    """
    rows = ev.where((F.col("user_id") != "") & F.col(time_col).isNotNull())
    rows = rows.select("user_id", F.unix_seconds(time_col).alias("t"), "event_type", usable_price().alias("price"))
    found = rows.groupBy("user_id").applyInPandasWithState(_follow, _VISIT, _STATE, "update", "NoTimeout")
    start, end = F.col("visit_start"), F.col("visit_end")
    return found.select(
        "user_id", F.timestamp_seconds(start).alias("visit_start"), F.timestamp_seconds(end).alias("visit_end"), (end - start).alias("duration_seconds"), *_COUNTS, "open"
    )


#: A minute has a spike if its messages exceed the expected number by this many times its square root, the spread of random arrivals.
SPIKE_SPREAD = 5
#: Minutes before a minute from which its messages are expected, and how many of them must be known.
BASELINE, WARM_UP = 60, 15


def traffic_alerts(messages: DataFrame, time_col: str = "arrival_timestamp") -> DataFrame:
    """Minutes in which far more messages of an event type arrived than expected: their mean number in the hour before.

    A stream needs a watermark on ``time_col``; a minute is judged once the watermark has passed it. Messages are counted per minute first, and
    only these counts enter the hours that slide over them, so the state does not grow with the traffic. An hour counts from its first message.
    """
    minutes = messages.groupBy(F.window(time_col, "1 minute").alias("minute"), "event_type").agg(F.count("*").alias("n"))
    hours = minutes.select("minute", F.col("minute.end").alias("ends"), "event_type", "n").groupBy(
        F.window("minute", f"{BASELINE + 1} minutes", "1 minute").alias("hour"), "event_type"
    ).agg(F.max_by("n", "ends").alias("messages"), F.sum("n").alias("total"), F.min("ends").alias("first"), F.max("ends").alias("last"))
    end = F.col("hour.end")
    known = F.round((F.unix_seconds(end) - F.unix_seconds("first")) / 60)
    expected = (F.col("total") - F.col("messages")) / F.nullif(known, F.lit(0.0))
    judged = hours.where(F.col("last") == end).select(
        (end - F.expr("interval 1 minute")).alias("alert_minute"), "event_type", "messages", expected.alias("expected"), known.alias("known")
    )
    spike = F.col("messages") > F.col("expected") + SPIKE_SPREAD * F.sqrt(F.greatest("expected", F.lit(1.0)))
    return judged.where((F.col("known") >= WARM_UP) & spike).drop("known")
