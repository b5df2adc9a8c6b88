"""Filters, orderings, previews, samples and de-duplication of events."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import fill_category, has_category, parse_event_time, parse_time_multi
from shoplens.schema import EVENT_COLUMNS

#: Distinct rows that one task compares as a whole: some 150 MB of events.
ROWS_PER_TASK = 500_000


def filter_event_type(ev: DataFrame, kind: str) -> DataFrame:
    """Rows of one event type; exact, case-sensitive equality."""
    return ev.filter(F.col("event_type") == F.lit(kind))


def filter_has_category(ev: DataFrame, column: str = "category_code") -> DataFrame:
    """Rows whose category is neither NULL nor empty."""
    return ev.filter(has_category(column))


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def report_order(by: str | Sequence[str], descending: bool = True, tie_keys=None) -> list[Column]:
    """Sort columns: the measures, then tie keys ascending with NULLs last."""
    measures = _keys(by)
    order = [F.col(m).desc_nulls_last() if descending else F.col(m).asc_nulls_last() for m in measures]
    order += [F.col(k).asc_nulls_last() for k in _keys(tie_keys) if k not in measures]
    return order


def sort_report(df: DataFrame, by, descending: bool = True, tie_keys=None) -> DataFrame:
    """Order a report by a measure or a label; ties by the group keys ascending, NULLs last."""
    return df.orderBy(*report_order(by, descending, tie_keys))


def top_k(df: DataFrame, by, k: int = 10, tie_keys=None) -> DataFrame:
    """The k largest rows by a measure; the limit directly follows the sort, so it plans as a top-k."""
    return sort_report(df, by, True, tie_keys).limit(k)


def head_rows(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """First n rows, by ``order_by`` when given (then as a top-k)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in _keys(order_by)]).limit(n)


def sample_rows(df: DataFrame, fraction: float = 0.01, n: int = 5, seed: int | None = None, keys=None) -> DataFrame:
    """Bernoulli sample without replacement, capped at n rows; the same seed gives the same rows.

    A hash of the seed and ``keys`` decides on each row. Without keys all columns count, and equal rows are taken or left together.
    """
    draw = F.xxhash64(F.lit(seed or 0), *[F.col(c) for c in keys or df.columns])
    drawn = df.withColumn("_draw", draw).where(F.col("_draw") < F.lit(int(-(2**63) + fraction * 2**64)))
    return drawn.orderBy("_draw").limit(n).drop("_draw")


def event_preview(ev: DataFrame, n: int = 5) -> DataFrame:
    """The n events with the earliest readable event time, ascending."""
    ts = parse_event_time("event_time")
    return (
        ev.withColumn("_ts", ts)
        .filter(F.col("_ts").isNotNull())
        .orderBy("_ts")
        .limit(n)
        .select(*EVENT_COLUMNS)
    )


def with_event_time(ev: DataFrame, strict: bool = True, name: str = "event_timestamp") -> DataFrame:
    """Add the event-time instant: the shop's own spelling only, or every known spelling."""
    ts = parse_event_time("event_time") if strict else parse_time_multi("event_time")
    return ev.withColumn(name, ts)


def equal_rows_together(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal rows out so that equal ones meet in one task, each task getting about ``rows_per_task`` distinct ones at most.

    Grouping by whole rows keeps all of a task's rows in memory, as few are equal. So the number of tasks grows with the table (one
    count of it), not the rows of a task. Numbers with a fraction don't take part in the dealing: 0.0 and -0.0 are equal but differ in their bits.
    """
    columns = [F.col(f"`{name}`") for name, kind in df.dtypes if not re.search("float|double", kind)]
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))
    return df.repartition(tasks, *columns) if columns else df


def distinct_events(ev: DataFrame) -> DataFrame:
    """One row per distinct event; NULL matches NULL and NaN matches NaN."""
    return equal_rows_together(ev).dropDuplicates(list(EVENT_COLUMNS))


def clean_events(ev: DataFrame, default_category: str = "uncategorized") -> DataFrame:
    """Distinct events with the event time read in any known spelling and the top category filled."""
    return distinct_events(ev).select(
        *EVENT_COLUMNS,
        parse_time_multi("event_time").alias("event_timestamp"),
        fill_category("category_code", default_category).alias("top_category"),
    )
