"""Jobs whose tables change as messages come in: out of order, sent twice, and with a restart, against brute-force versions."""

from __future__ import annotations

import datetime
import json
import random
import time

import pandas as pd
import pytest

from shoplens.operators import live as operator_live
from shoplens.schema import EVENT_COLUMNS, TOPIC_SCHEMA
from shoplens.sources.messages import TopicSpec

UTC = datetime.timezone.utc
START = datetime.datetime(2025, 3, 1, 23, tzinfo=UTC)


def made_up_messages() -> list[tuple]:
    """Messages of a few users and products within three hours, some late, sent twice or unreadable; made up for the test."""
    pick, rows = random.Random(4), []
    for i in range(700):
        second = pick.choice([0, 1, 2, 3]) + 60 * pick.randrange(180)
        at = START + datetime.timedelta(seconds=second)
        kind = pick.choice(["view", "view", "view", "cart", "cart", "purchase", "remove_from_cart", "View", ""])
        price = pick.choice([1.1, 2.25, 3.0, None, float("nan")])
        event = dict(zip(EVENT_COLUMNS, (
            at.strftime("%Y-%m-%d %H:%M:%S UTC") if pick.random() < 0.97 else "junk", kind, pick.choice(["p1", "p2", ""]), "c", "a.b", "acme",
            price, pick.choice(["u1", "u2", "u3", "", None]), pick.choice(["s1", "s2", "s3", "s4", None]),
        )))
        value = json.dumps(event).encode()
        value = pick.choice([value] * 30 + [value[:-9], None, b"[1, 2]", b"7"])
        late = datetime.timedelta(seconds=pick.choice([0.5, 1, 7, 13, 4000]))
        rows.append((value, at + late))
        if pick.random() < 0.1:
            rows.append((value, at + late + datetime.timedelta(minutes=pick.randrange(200))))
    rows.sort(key=lambda r: r[1])
    return [(b"k", value, "shop-events", i % 3, i // 3, arrived, 0) for i, (value, arrived) in enumerate(rows)]


MESSAGES = made_up_messages()


def decoded() -> list[dict]:
    out = []
    for _, value, _, partition, offset, arrived, _ in MESSAGES:
        try:
            event = json.loads(value) if value else None
        except ValueError:
            event = None
        if isinstance(event, dict):
            at = None if event["event_time"] == "junk" else datetime.datetime.strptime(event["event_time"][:19], "%Y-%m-%d %H:%M:%S")
            price = event["price"] if event["price"] == event["price"] else None
            out.append(event | {"price": price, "at": at, "partition": partition, "offset": offset, "arrived": arrived.replace(tzinfo=None), "value": value})
    return out


@pytest.fixture
def run(spark, tmp_path):
    """Run a job over two thirds of the topic, stop, and run it on once the rest has come; its parts are out of order."""

    def both(job, ordered=False):
        folder, rows = str(tmp_path / "topic"), list(MESSAGES)
        if not ordered:
            random.Random(1).shuffle(rows)
        third = len(rows) // 3
        for start in (0, third):
            spark.createDataFrame(rows[start : start + third], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        topic = TopicSpec.folder(folder, "shop-events")
        job(spark, "", str(tmp_path / "job"), topic, 1)
        spark.createDataFrame(rows[2 * third :], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        got = [tuple(r) for r in job(spark, "", str(tmp_path / "job"), topic, 1).collect()]
        assert sorted(map(repr, got)) == sorted(repr(tuple(r)) for r in job(spark, "", str(tmp_path / "job"), topic, 1).collect())
        return got

    return both


def test_visits_of_many_users_take_little_time():
    """Five thousand made-up users, whose third event joins their two visits into one."""

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    first = pd.DataFrame({"t": [4000, 1000], "event_type": ["purchase", "view"], "price": [2.5, float("nan")]})
    later = pd.DataFrame({"t": [2500], "event_type": [None], "price": [1.0]})
    began = time.process_time()
    for user in range(5000):
        state = State()
        apart = pd.concat(operator_live._follow((f"u{user}",), [first], state))
        joined = pd.concat(operator_live._follow((f"u{user}",), [later], state))
    assert time.process_time() - began < 15
    assert [tuple(r)[1:] for r in apart.itertuples(index=False)] == [(1000, 1000, 1, 1, 0, 0, 0.0, True), (4000, 4000, 1, 0, 0, 1, 2.5, True)]
    assert sorted(tuple(r)[1:] for r in joined.itertuples(index=False)) == [(1000, 4000, 3, 1, 0, 1, 2.5, True), (4000, 4000, 1, 0, 0, 1, 2.5, False)]
