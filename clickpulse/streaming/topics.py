"""The three rollups published continuously to their topics, as keyed JSON records.

Messages are decoded once, into the typed event table; each rollup then follows that
table as a stream of its own.  Every micro-batch publishes the totals it changed, so
the last record of a key is always its current total.  A topic is a folder of
versions named by the micro-batch (``sources.store``): a batch that runs again after a
failure replaces its own records and counts nothing twice.  Records have the columns
of any other topic record, so the record readers and keyed tables work on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse import schemas
from clickpulse.functions.time import parse_sink_time
from clickpulse.operators import rollups
from clickpulse.operators.latest import latest_by_key
from clickpulse.sources import encode, event_log, store
from clickpulse.streaming import queries

Publish = Callable[[DataFrame, int], None]

#: For each topic: its totals as a stream, how to encode them, and the output mode that publishes what changed.
PUBLISHED = {
    schemas.TOPIC_PRODUCTS: (queries.product_rollup_stream, encode.product_records, "update"),
    schemas.TOPIC_SESSIONS: (lambda events: queries.session_rollup_stream(events.where(F.col("session_id").isNotNull())),
                             encode.session_records, "update"),
    # closed windows have no arrival position; they are published in the order of their ends
    schemas.TOPIC_ACTIVE_USERS: (lambda events: queries.active_users_stream(events).withColumn("seq", F.unix_millis("window_end")),
                                 encode.active_user_records, "append"),
}


def topic_folder(root: str) -> Publish:
    """Publishes to a folder that :func:`read_topic` reads; a repeated batch replaces its records."""
    return lambda records, batch_id: store.write_version(records, root, batch_id) and None


def start_publishing(events: DataFrame, topic: str, publish: Publish, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the rollup of one ``topic`` from a stream of typed events, in arrival order.

    ``publish`` gets the records of each micro-batch and its number.  It may be called
    again for a batch that failed, with the same records; a broker that keeps
    the last record of each key needs nothing more.
    """
    totals, encoded, mode = PUBLISHED[topic]

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(encoded(batch).select("seq", F.lit(topic).alias("topic"), "record_key", "record_value",
                                      F.current_timestamp().alias("published_at")), batch_id)

    return queries._writer(totals(events), checkpoint, trigger).outputMode(mode).foreachBatch(write).start()


def follow_events(spark: SparkSession, table: str) -> DataFrame:
    """The decoded event table as a stream.

    A micro-batch takes whatever the decoder has committed, never part of one of its
    batches, so that later micro-batches hold later events.
    """
    return spark.readStream.schema(schemas.RAW_EVENTS).parquet(table)


def read_topic(spark: SparkSession, root: str) -> DataFrame:
    """All records published to a topic folder."""
    return queries.read_versions(spark, root, schemas.SINK_RECORDS)


def last_totals(records: DataFrame) -> DataFrame:
    """The last record of each product and session, with the totals they have in common.

    Returns ``topic``, ``record_id`` (the product or session), ``product_views``,
    ``cart_adds``, ``purchases``, ``amount`` and ``last_event``; NULLs stay NULL.
    """
    value = F.from_json("record_value", """product_id string, session_id string, view_count long, product_views long, cart_adds long,
                        purchases long, revenue double, total_spent double, update_time string, session_end string""")
    last = latest_by_key(records.where(F.col("topic").isin(schemas.TOPIC_PRODUCTS, schemas.TOPIC_SESSIONS)), ["topic", "record_key"])
    return last.select("topic", value.alias("v")).select(
        "topic", F.coalesce("v.product_id", "v.session_id").alias("record_id"),
        F.coalesce("v.view_count", "v.product_views").alias("product_views"), "v.cart_adds", "v.purchases",
        F.coalesce("v.revenue", "v.total_spent").alias("amount"),
        parse_sink_time(F.coalesce("v.update_time", "v.session_end")).alias("last_event"))


# The same totals from all messages at once.
LAST_TOTALS_SQL = f"""
WITH raw_events AS ({event_log.DECODE_EVENT_LOG_SQL})
SELECT 'product-analytics' AS topic, product_id AS record_id, view_count AS product_views, cart_adds, purchases,
       revenue AS amount, update_time AS last_event
FROM ({rollups.PRODUCT_ANALYTICS_SQL})
UNION ALL
SELECT 'user-session-analytics', session_id, product_views, cart_adds, purchases, total_spent, session_end
FROM ({rollups.USER_SESSIONS_LATEST_SQL})
"""
