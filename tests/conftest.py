"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shoplens-test-")
    session = build_session(
        "shoplens-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b, rel=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_equal(got, want, ordered: bool = True, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two lists of tuples, floats within a relative tolerance."""
    got = [tuple(r) for r in got]
    want = [tuple(r) for r in want]
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(_norm(x))) for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_same(x, y, rel) for x, y in zip(g, w)):
            return False, f"row {i}: {g} != {w}"
    return True, ""


# Hand-written events covering duplicates, blank and quoted-empty categories,
# an unknown event type, a missing brand, price and user, and an unreadable time.
EDGE_ROWS = [
    ("2024-03-01 10:00:00 UTC", "view", "1", "10", "home.kitchen.kettle", "acme", 49.99, "u1", "s1"),
    ("2024-03-01 10:00:01 UTC", "view", "1", "10", "home.kitchen.kettle", "acme", 49.99, "u1", "s1"),
    ("2024-03-01 10:00:01 UTC", "view", "1", "10", "home.kitchen.kettle", "acme", 49.99, "u1", "s1"),
    ("2024-03-01 10:00:02 UTC", "cart", "2", "10", "home.kitchen.oven", "acme", 50.00, "u1", "s1"),
    ("2024-03-01 10:00:03 UTC", "purchase", "2", "10", "home.kitchen.oven", "acme", 50.00, "u1", "s1"),
    ("2024-03-01 10:00:04 UTC", "view", "3", "20", "garden", "bolt", 100.00, "u2", "s2"),
    ("2024-03-01 10:00:05 UTC", "view", "4", "30", None, "bolt", 200.00, "u2", "s3"),
    ("2024-03-01 10:00:06 UTC", "purchase", "5", "40", None, "cora", 500.00, "u3", "s4"),
    ("2024-03-01 10:00:07 UTC", "wishlist", "6", "20", "garden.tools", None, 1000.00, "u4", "s5"),
    ("not a time", "view", "7", "20", "garden.tools", "bolt", None, None, "s6"),
]


@pytest.fixture(scope="session")
def edge_events(spark):
    from shoplens.schema import EVENT_SCHEMA

    return spark.createDataFrame(EDGE_ROWS, EVENT_SCHEMA)
