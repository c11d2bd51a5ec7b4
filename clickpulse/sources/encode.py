"""JSON encoders for the event topic and the three output topics.

Event messages are written as the producer sends them: NULL fields left out and
event times as ``yyyy-MM-dd'T'HH:mm:ss.SSSSSS``.  Output-topic records carry a
JSON key and a JSON value with ``yyyy-MM-dd HH:mm:ss.SSS`` times and explicit
NULLs.  Writers publish to a folder of text files, or to Kafka when its
connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse import schemas
from clickpulse.functions.time import format_event_time, format_sink_time

KEEP_NULLS = {"ignoreNullFields": "false"}


def event_message(df: DataFrame) -> Column:
    """One JSON object of the 19 event fields, NULL fields left out."""
    fields = [format_event_time("event_timestamp").alias("event_timestamp") if n == "event_timestamp"
              else F.col(n) for n in schemas.EVENT_FIELD_NAMES]
    return F.to_json(F.struct(*fields))


def encode_events(events: DataFrame) -> DataFrame:
    """(seq, message) for every event row."""
    return events.select("seq", event_message(events).alias("message"))


def _record_fields(df: DataFrame, columns: list[str]) -> list[Column]:
    out = []
    for name in columns:
        if isinstance(df.schema[name].dataType, T.TimestampType):
            out.append(format_sink_time(name).alias(name))
        else:
            out.append(F.col(name))
    return out


def encode_records(rows: DataFrame, key_columns: list[str], value_columns: list[str]) -> DataFrame:
    """The key, and record_key and record_value as JSON for an upsert topic; ``seq`` stays where there is one."""
    key = F.to_json(F.struct(*_record_fields(rows, key_columns)), KEEP_NULLS)
    value = F.to_json(F.struct(*_record_fields(rows, value_columns)), KEEP_NULLS)
    position = [name for name in ("seq",) if name in rows.columns]
    return rows.select(*position, *key_columns[:1], key.alias("record_key"), value.alias("record_value"))


def active_user_records(windows: DataFrame) -> DataFrame:
    return encode_records(windows, ["window_start", "window_end"], ["window_start", "window_end", "active_users"])


def product_records(products: DataFrame) -> DataFrame:
    return encode_records(products, ["product_id"], schemas.PRODUCT_COLUMNS)


def session_records(sessions: DataFrame) -> DataFrame:
    return encode_records(sessions, ["session_id"], schemas.SESSION_COLUMNS)


def publish_text(messages: DataFrame, path: str, column: str = "message") -> None:
    """Publish messages without a key as a folder of text files, one message per line."""
    messages.select(F.col(column).alias("value")).write.mode("append").text(path)


def publish_records_text(records: DataFrame, path: str) -> None:
    """Publish key/value records to a folder, one JSON line {"key": ..., "value": ...} per record."""
    line = F.to_json(F.struct(F.col("record_key").alias("key"), F.col("record_value").alias("value")), KEEP_NULLS)
    records.select(line.alias("value")).write.mode("append").text(path)


def publish_kafka(records: DataFrame, servers: str, topic: str,
                  key: str | None = "record_key", value: str = "record_value") -> None:
    """Publish records to a Kafka topic; needs the Spark Kafka connector on the classpath."""
    key_col = F.col(key) if key else F.lit(None).cast("string")
    (records.select(key_col.alias("key"), F.col(value).alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save())
