"""Message decoding rules and the encode-then-decode round trip."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA, TOPIC_SCHEMA
from shoplens.sources.messages import TopicSpec, decode_messages, encode_events, kafka_reader_options, kafka_writer_options, messages_in_order, publish
from shoplens.sources.tables import read_events, read_messages


def _topic(spark, values):
    rows = [(None, v if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_decode_rules(spark):
    values = [
        '{"event_time":"2024-03-01 10:00:00 UTC","product_id":2144000000000000001,"price":1.5}',
        '{"event_type":"view","price":"12.50","brand":""}',
        '{"event_type":"view","price":"x"}',
        '{"price": NaN}',
        '{"price": "NaN"}',
        '{oops',
        '[1, 2]',
        None,
        '{"event_type":"cart","debug":"' + "z" * 2000 + '","price":null}',
    ]
    got = decode_messages(_topic(spark, values)).orderBy("offset").collect()
    assert got[0]["product_id"] == "2144000000000000001" and got[0]["price"] == 1.5
    assert got[0]["event_timestamp"] is not None
    assert got[1]["price"] == 12.5 and got[1]["brand"] == ""
    assert got[2]["event_type"] == "view" and got[2]["price"] is None
    assert math.isnan(got[3]["price"])
    assert got[4]["price"] is None
    for r in got[5:8]:
        assert all(r[c] is None for c in EVENT_COLUMNS)
    assert got[8]["event_type"] == "cart" and got[8]["price"] is None


def test_encode_then_decode_gives_back_the_rows(spark, data_dir):
    ev = read_events(spark, os.path.join(data_dir, "odd"))
    msgs = encode_events(ev, produced_at=F.lit("2024-03-01T10:00:00.000000")).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    back = decode_messages(msgs).select(*EVENT_COLUMNS)
    assert back.exceptAll(ev).count() == 0
    assert ev.exceptAll(back).count() == 0
    keys = encode_events(ev).select(F.col("key").cast("string").alias("k")).filter("k = ''").count()
    assert keys == 0


def test_stored_topic_decodes_every_message(spark, data_dir):
    m = read_messages(spark, os.path.join(data_dir, "sf0.001"))
    d = decode_messages(m)
    assert d.count() == m.count()
    assert d.filter(F.col("event_timestamp").isNotNull()).count() > 0.9 * m.count()


def test_infinite_prices_survive(spark):
    rows = [(None, "view", None, None, None, None, price, None, None) for price in (math.inf, -math.inf, math.nan, 1.5, None)]
    sent = encode_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    kafka = {"partition": F.lit(0), "offset": F.lit(0).cast("long"), "timestamp": F.current_timestamp()}
    assert [str(r.price) for r in decode_messages(sent.withColumns(kafka)).collect()] == ["inf", "-inf", "nan", "1.5", "None"]


def test_kafka_options():
    topic = TopicSpec.kafka("a:9092,b:9092", "events", startingOffsets="latest")
    read = kafka_reader_options(topic)
    assert (read["kafka.bootstrap.servers"], read["subscribe"], read["failOnDataLoss"], read["startingOffsets"]) == ("a:9092,b:9092", "events", "false", "latest")
    write = kafka_writer_options(TopicSpec.kafka("a:9092", "events"))
    assert write == {
        "kafka.bootstrap.servers": "a:9092", "topic": "events", "kafka.acks": "all", "kafka.retries": "3",
        "kafka.max.in.flight.requests.per.connection": "1",
    }


def test_stored_messages_are_read_in_order_without_a_shuffle(spark, tmp_path):
    topic = TopicSpec.output_folder(str(tmp_path / "topic"), "numbers")
    for epoch in range(3):
        rows = spark.range(epoch * 100, epoch * 100 + 100, numPartitions=4).selectExpr("binary('k') as key", "cast(cast(id as string) as binary) as value")
        publish(rows, topic, epoch)
    got = messages_in_order(spark, topic)
    assert [int(r.value) for r in got.collect()] == list(range(300))
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString() and got.rdd.getNumPartitions() == 3
