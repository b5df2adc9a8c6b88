"""Schemas of the event table, the event topic and derived columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a shop event, in table order.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

TEXT_COLUMNS = tuple(c for c in EVENT_COLUMNS if c != "price")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c == "price" else T.StringType(), True)
        for c in EVENT_COLUMNS
    ]
)

# Fields of a JSON event message: the nine event columns plus the publish stamp.
MESSAGE_FIELDS = EVENT_COLUMNS + ("produced_at",)

# Decoding schema: every field is read as text so that numbers keep their
# digits; price is turned into a double afterwards.
MESSAGE_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in MESSAGE_FIELDS]
)

# Columns of a topic record as a Kafka source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# One text line of a CSV export.
CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The event types the funnel counts.
VIEW, CART, PURCHASE = "view", "cart", "purchase"
FUNNEL_TYPES = (VIEW, CART, PURCHASE)
