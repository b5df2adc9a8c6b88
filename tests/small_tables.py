"""The three input tables made from the hand-written events, for jobs that read a folder of tables."""

from __future__ import annotations

import datetime
import json

from shoplens.schema import CSV_LINE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA, TOPIC_SCHEMA
from tests.conftest import EDGE_ROWS


def write_tables(spark, folder: str) -> None:
    """Write the events as stored rows, as topic messages a second apart, and as lines of one export file."""
    spark.createDataFrame(EDGE_ROWS, EVENT_SCHEMA).write.parquet(f"{folder}/shop_events.parquet")
    start = datetime.datetime(2024, 3, 1, 10, tzinfo=datetime.timezone.utc)
    messages = [
        (row[1].encode(), json.dumps(dict(zip(EVENT_COLUMNS, row))).encode(), "shop-events", 0, i,
         start + datetime.timedelta(seconds=i), 0)
        for i, row in enumerate(EDGE_ROWS)
    ]
    spark.createDataFrame(messages, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/event_messages.parquet")
    texts = [",".join(EVENT_COLUMNS)] + [",".join("" if v is None else str(v) for v in row) for row in EDGE_ROWS]
    lines = [(i, "export.csv", i + 1, text) for i, text in enumerate(texts)]
    spark.createDataFrame(lines, CSV_LINE_SCHEMA).write.parquet(f"{folder}/event_csv_lines.parquet")
