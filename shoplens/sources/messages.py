"""Event messages: JSON decoding and encoding, topic sources and sinks.

A topic is read and written as the frame a Kafka source delivers (``key`` and
``value`` as binary, plus ``topic``, ``partition``, ``offset`` and
``timestamp``). ``TopicSpec`` names where the topic lives: a Kafka cluster, or
a folder of Parquet files with the same columns, which lets the same jobs run
where no broker is reachable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import format_utc, parse_event_time
from shoplens.schema import EVENT_COLUMNS, MESSAGE_FIELDS, MESSAGE_TEXT_SCHEMA, TOPIC_SCHEMA

# The text of a JSON number as the decoder renders it, or a plain decimal string.
JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Bare tokens for numbers that JSON lacks; the text decoder renders them as quoted words.
BARE_NUMBERS = ("NaN", "Infinity", "-Infinity")

#: Column of rows that are published in a known order: a task's number times 2^33, plus the row's number in the task.
PLACE = "place"

PRODUCED_AT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Producer settings for a safe, ordered publish: acknowledgement by all
# replicas, retries, and one request in flight per connection.
SAFE_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}


@dataclass(frozen=True)
class TopicSpec:
    """Where a topic lives: ``kafka`` (servers and topic) or ``parquet`` (a folder).

    A folder topic is either ``plain`` (Parquet files of topic records, e.g. a
    stored topic) or ``epochs`` (written by ``publish``, one attempt folder per
    micro-batch write, read back as the newest committed attempt per batch).
    """

    name: str
    format: str = "parquet"
    path: str | None = None
    servers: str | None = None
    options: dict = field(default_factory=dict)
    layout: str = "plain"

    @staticmethod
    def kafka(servers: str, topic: str, **options) -> "TopicSpec":
        return TopicSpec(name=topic, format="kafka", servers=servers, options=dict(options))

    @staticmethod
    def folder(path: str, topic: str) -> "TopicSpec":
        return TopicSpec(name=topic, format="parquet", path=path)

    @staticmethod
    def output_folder(path: str, topic: str) -> "TopicSpec":
        return TopicSpec(name=topic, format="parquet", path=path, layout="epochs")


def decode_price(text: Column, value: Column | None = None) -> Column:
    """Price from its JSON text: a number, a string holding a plain decimal, or bare NaN, Infinity or -Infinity; else NULL.

    A number and a string have the same text. One with an exponent counts only as a number, which
    ``value``, the whole JSON object, tells.
    """
    number = text.try_cast("double")
    if value is not None:
        number = F.when(text.rlike("[eE]"), F.from_json(value, "price double")["price"]).otherwise(number)
    return (
        F.when(text.rlike(JSON_NUMBER), number)
        .when(text.isin([f'"{token}"' for token in BARE_NUMBERS]), F.btrim(text, F.lit('"')).try_cast("double"))
    )


def is_object(c: str = "value") -> Column:
    """Whether a message's value is a whole JSON object; never NULL. The bare token NaN may stand for a number."""
    text = F.trim(F.col(c).cast("string"))
    schema = "price string, broken string"
    read = F.from_json(text, schema, {"columnNameOfCorruptRecord": "broken"})
    return F.coalesce(text.startswith("{") & text.endswith("}") & read["broken"].isNull(), F.lit(False))


def decode_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Decode each message's JSON value into the ten event fields and the event-time instant.

    The columns in ``keep`` stay as they are. Fields are matched by name and extra fields are ignored. Text fields keep
    their text (a JSON number keeps its digits). A NULL, truncated or
    non-object value gives NULL fields. Works on batch and streaming frames.
    """
    d = F.from_json(F.col("value").cast("string"), MESSAGE_TEXT_SCHEMA)
    fields = [
        (decode_price(d[c], F.col("value").cast("string")) if c == "price" else d[c]).alias(c) for c in MESSAGE_FIELDS
    ]
    return messages.select(
        *keep,
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("arrival_timestamp"),
        *fields,
    ).withColumn("event_timestamp", parse_event_time("event_time"))


def encode_events(ev: DataFrame, key: str = "event_type", produced_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serialise events as keyed JSON messages (``key``, ``value`` binary); the columns in ``keep`` stay as they are.

    Every field is present, NULL as JSON null; price is a JSON number, and NaN and
    infinities are the bare tokens NaN, Infinity and -Infinity. ``produced_at`` is the publish time as ISO-8601 UTC
    text, ``current_timestamp()`` unless given. An empty key becomes NULL.
    """
    stamp = produced_at if produced_at is not None else format_utc(F.current_timestamp(), PRODUCED_AT_PATTERN)
    body = F.to_json(
        F.struct(*[F.col(c) for c in EVENT_COLUMNS], stamp.alias("produced_at")),
        {"ignoreNullFields": "false"},
    )
    # The JSON writer quotes these; a bare token is what the topic carries.
    body = F.regexp_replace(body, rf',"price":"({"|".join(BARE_NUMBERS)})",', ',"price":$1,')
    return ev.select(
        F.nullif(F.col(key), F.lit("")).cast("binary").alias("key"),
        body.cast("binary").alias("value"),
        *keep,
    )


def encode_rows(df: DataFrame, key: str | None, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> DataFrame:
    """Serialise any rows as keyed JSON messages, timestamps in UTC ISO-8601, NULL as null."""
    body = F.to_json(
        F.struct(*[F.col(c) for c in df.columns]),
        {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": timestamp_format},
    )
    k = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), body.cast("binary").alias("value"))


def message_text(messages: DataFrame) -> DataFrame:
    """Keys and values of messages as UTF-8 text."""
    return messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def kafka_reader_options(spec: TopicSpec, starting: str = "earliest") -> dict:
    """Options of a Kafka subscription from ``starting`` that tolerates lost offsets."""
    return {
        "kafka.bootstrap.servers": spec.servers,
        "subscribe": spec.name,
        "startingOffsets": starting,
        "failOnDataLoss": "false",
        **spec.options,
    }


def kafka_writer_options(spec: TopicSpec) -> dict:
    """Options of a Kafka publish with the safe producer settings.

    Tasks send at the same time, so Kafka keeps the order of each task's messages only. To keep the order of a whole key, give all its
    messages to one task, as ``repartition`` by the key does, and sort them there.
    """
    return {"kafka.bootstrap.servers": spec.servers, "topic": spec.name, **SAFE_PRODUCER_OPTIONS, **spec.options}


def topic_stream(spark: SparkSession, spec: TopicSpec, starting: str = "earliest", files_per_batch: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of topic records.

    A backlog is taken in micro-batches of bounded size (ten million Kafka records, or a gigabyte of files, unless the
    topic's options say otherwise), so that watermarks advance and state stays small.
    """
    if spec.format == "kafka":
        options = {"maxOffsetsPerTrigger": "10000000"} | kafka_reader_options(spec, starting)
        return spark.readStream.format("kafka").options(**options).load()
    limit = {} if files_per_batch else {"maxBytesPerTrigger": str(1 << 30)}
    reader = spark.readStream.schema(TOPIC_SCHEMA).options(**(limit | spec.options))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(spec.path)


def topic_batch(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """Read every record of a topic once, as a batch."""
    if spec.format == "kafka":
        opts = kafka_reader_options(spec, "earliest")
        opts["endingOffsets"] = "latest"
        return spark.read.format("kafka").options(**opts).load()
    if spec.layout == "epochs":
        from shoplens.streaming.epochs import read_epochs

        df = read_epochs(spark, spec.path)
        if df is None:
            return spark.createDataFrame([], TOPIC_SCHEMA)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields])
    return spark.read.schema(TOPIC_SCHEMA).options(**spec.options).parquet(spec.path)


def messages_in_order(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """Every record of a topic, ordered by partition and offset.

    A folder topic made by ``publish`` has one partition, whose offsets rise with the micro-batch. So its micro-batches, which are of bounded
    size, are read one after another and each is sorted by one task; the messages are not shuffled.
    """
    from shoplens.streaming.epochs import committed_epochs

    order = ["partition", "offset"]
    stored = sorted(committed_epochs(spark, spec.path).items()) if spec.format != "kafka" and spec.layout == "epochs" else []
    if not stored:
        return topic_batch(spark, spec).orderBy(*order)
    # A union of frames with a single partition puts all of them into one task; after unpivot, which changes no row here, it keeps them apart.
    others = [name for name in TOPIC_SCHEMA.names if name != "value"]
    parts = [
        spark.read.schema(TOPIC_SCHEMA).parquet(path).coalesce(1).sortWithinPartitions(*order).unpivot(others, ["value"], "column", "value").drop("column")
        for _, path in stored
    ]
    while len(parts) > 1:
        parts = [a.union(b) if b is not None else a for a, b in zip(parts[::2], [*parts[1::2], None])]
    return parts[0]


def publish(messages: DataFrame, spec: TopicSpec, epoch_id: int | None = None) -> None:
    """Publish keyed messages (``key``, ``value``) to a topic.

    To a folder topic, each call writes a new attempt folder of its epoch; a
    reader takes the newest committed attempt per epoch, so a replayed
    micro-batch is not read twice and nothing is deleted. Offsets follow the column ``PLACE`` if
    there is one, else the order of the rows.
    """
    if spec.format == "kafka":
        messages.select("key", "value").write.format("kafka").options(**kafka_writer_options(spec)).save()
        return
    epoch = 0 if epoch_id is None else epoch_id
    # Offsets rise with the micro-batch, the task and the row: up to 512 tasks of a billion rows in each batch.
    row = F.col(PLACE) if PLACE in messages.columns else F.monotonically_increasing_id()
    offset = F.lit(epoch * (1 << 39)) + F.shiftright(row, 33) * F.lit(1 << 30) + row % F.lit(1 << 33)
    stamped = messages.coalesce(512).select(
        "key",
        "value",
        F.lit(spec.name).alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        offset.alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).cast("int").alias("timestampType"),
    )
    if spec.layout != "epochs":
        raise ValueError("publish to a folder topic made with TopicSpec.output_folder")
    from shoplens.streaming.epochs import write_epoch

    write_epoch(stamped, spec.path, epoch // 1000, epoch, compression="zstd")


__all__ = [
    "SAFE_PRODUCER_OPTIONS",
    "TopicSpec",
    "decode_messages",
    "decode_price",
    "encode_events",
    "encode_rows",
    "message_text",
    "messages_in_order",
    "publish",
    "topic_batch",
    "topic_stream",
]
