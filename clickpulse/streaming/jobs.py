"""Streaming jobs over a folder of stored tables, run until the stored data is consumed.

Each function reads a stored table as a stream (oldest file first), runs the
continuous job with ``availableNow`` -- every record available at start, in
as many micro-batches as the source limits allow, then stop -- under ``root``,
or a new folder of the session's shared folder, and returns what the job wrote.
Called again with the same ``root``, the job resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import quality, reports
from clickpulse.session import job_dir
from clickpulse.sources import event_log, records, store, tables
from clickpulse.streaming import queries as q
from clickpulse.streaming import late_rows, topics


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_active_users(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER, root: str | None = None) -> DataFrame:
    """Closed windows of distinct users from the event stream, each published once."""
    root = root or job_dir(spark, "stream_active_users")
    events = tables.read_stream(spark, data_dir, "raw_events", max_files_per_trigger)
    with q.LateRows(spark) as late:
        query = q.start_active_users(events, f"{root}/table", f"{root}/checkpoint")
        _await(query)
        q.record_late_rows(spark, query, late, f"{root}/late_rows")
    return spark.read.schema(schemas.ACTIVE_USERS_ROW).parquet(f"{root}/table")


def late_rows_dropped(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER, root: str | None = None) -> DataFrame:
    """Per closed window: rows the active-user job dropped as late in all its runs under ``root``, and those a replay finds."""
    root = root or job_dir(spark, "late_rows")
    events = tables.read_stream(spark, data_dir, "raw_events", max_files_per_trigger)
    with q.LateRows(spark) as late:
        query = late_rows.start_noted_active_users(events, f"{root}/windows", f"{root}/checkpoint")
        _await(query)
        q.record_late_rows(spark, query, late, f"{root}/late_rows")
    return late_rows.late_rows_by_window(tables.raw_events(spark, data_dir), late_rows.read_batch_windows(spark, f"{root}/windows"))


def stream_product_analytics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER, root: str | None = None) -> DataFrame:
    """The product table kept current from the event stream (upserted by product_id)."""
    root = root or job_dir(spark, "stream_products")
    events = tables.read_stream(spark, data_dir, "raw_events", max_files_per_trigger)
    _await(q.start_product_analytics(events, f"{root}/table", f"{root}/history", f"{root}/checkpoint"))
    return q.read_table(spark, f"{root}/table", f"{root}/history", ["product_id"], q.PRODUCT_TABLE,
                        schemas.PRODUCT_COLUMNS)


def stream_session_analytics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER, root: str | None = None) -> DataFrame:
    """The session table kept current from the event stream (upserted by session_id)."""
    root = root or job_dir(spark, "stream_sessions")
    events = tables.read_stream(spark, data_dir, "raw_events", max_files_per_trigger)
    _await(q.start_session_analytics(events, f"{root}/table", f"{root}/history", f"{root}/checkpoint"))
    return q.read_table(spark, f"{root}/table", f"{root}/history", ["session_id"], q.SESSION_TABLE,
                        schemas.SESSION_COLUMNS)


def stream_product_changelog(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER, root: str | None = None) -> DataFrame:
    """Per-event product versions streamed into the history table."""
    root = root or job_dir(spark, "stream_product_history")
    events = tables.read_stream(spark, data_dir, "raw_events", max_files_per_trigger)
    _await(q.start_product_changelog(events, f"{root}/history", f"{root}/state", f"{root}/checkpoint"))
    return q.read_versions(spark, f"{root}/history", schemas.PRODUCT_UPDATES)


def stream_session_changelog(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER, root: str | None = None) -> DataFrame:
    """Per-event session versions streamed into the session history table."""
    root = root or job_dir(spark, "stream_session_history")
    events = tables.read_stream(spark, data_dir, "raw_events", max_files_per_trigger)
    _await(q.start_session_changelog(events, f"{root}/history", f"{root}/state", f"{root}/checkpoint"))
    return q.read_versions(spark, f"{root}/history", schemas.SESSION_UPDATES)


def stream_decode_event_log(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER, root: str | None = None) -> DataFrame:
    """The typed event table decoded continuously from the message stream."""
    root = root or job_dir(spark, "stream_events")
    log = tables.read_stream(spark, data_dir, "event_log", max_files_per_trigger)
    _await(q.start_decode_event_log(log, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(schemas.RAW_EVENTS).parquet(f"{root}/table")


def decode_partitioned_topic(spark: SparkSession, topic: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER,
                             root: str | None = None) -> DataFrame:
    """The typed event table decoded from a stored topic of several partitions.

    A record is known by its partition and its offset there (``seq``): equal offsets
    of different partitions are different records, and one delivered again is not.
    """
    root = root or job_dir(spark, "stream_partitioned_events")
    log = tables.read_partitioned_topic(spark, topic, max_files_per_trigger=max_files_per_trigger)
    _await(q.start_decode_event_log(log, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(schemas.PARTITIONED_EVENTS).parquet(f"{root}/table")


def stream_validate_events(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER, root: str | None = None) -> DataFrame:
    """Contract check as events stream in: (seq, event_type, valid, violations) over clean and quarantine."""
    root = root or job_dir(spark, "stream_validated")
    events = tables.read_stream(spark, data_dir, "raw_events", max_files_per_trigger)
    _await(q.start_validate_events(events, f"{root}/table", f"{root}/checkpoint"))
    validated = q.read_versions(spark, f"{root}/table", quality.validated_schema(schemas.RAW_EVENTS))
    return validated.select("seq", "event_type", "valid", "violations")


def rollup_job(spark: SparkSession, data_dir: str, source: str = "raw_events",
               max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER, root: str | None = None) -> DataFrame:
    """The three continuous rollups from one event source, each with its own checkpoint.

    ``source`` is ``raw_events``, the typed event table (which the decoding
    stream keeps filled from the message log, so messages are decoded once),
    or ``event_log``, the JSON messages decoded inside each of the three
    queries.  Returns one row per output table with its row count.
    """
    root = root or job_dir(spark, "rollups")

    def events() -> DataFrame:
        if source == "event_log":
            log = tables.read_stream(spark, data_dir, "event_log", max_files_per_trigger)
            return event_log.decode_messages(event_log.one_per_position(log))
        return tables.read_stream(spark, data_dir, "raw_events", max_files_per_trigger)

    started = [
        q.start_active_users(events(), f"{root}/active_users", f"{root}/checkpoints/active_users"),
        q.start_product_analytics(events(), f"{root}/products", f"{root}/product_history",
                                  f"{root}/checkpoints/products"),
        q.start_session_analytics(events(), f"{root}/sessions", f"{root}/session_history",
                                  f"{root}/checkpoints/sessions"),
    ]
    for query in started:
        _await(query)
    outputs = [
        ("active_users", spark.read.schema(schemas.ACTIVE_USERS_ROW).parquet(f"{root}/active_users")),
        ("products", q.read_table(spark, f"{root}/products", f"{root}/product_history", ["product_id"],
                                  q.PRODUCT_TABLE, schemas.PRODUCT_COLUMNS)),
        ("sessions", q.read_table(spark, f"{root}/sessions", f"{root}/session_history", ["session_id"],
                                  q.SESSION_TABLE, schemas.SESSION_COLUMNS)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in outputs]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def stream_rollups_to_topics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = tables.MAX_FILES_PER_TRIGGER,
                             root: str | None = None) -> DataFrame:
    """From JSON messages to the three topics: decode once, keep the rollups current, publish what changes.

    Returns the last record of each product and session as totals.  All records,
    closed active-user windows included, are in ``root``, in a folder for each topic.
    """
    root = root or job_dir(spark, "rollup_topics")
    log = tables.read_stream(spark, data_dir, "event_log", max_files_per_trigger)
    _await(q.start_decode_event_log(log, f"{root}/events", f"{root}/checkpoints/events"))
    started = [topics.start_publishing(topics.follow_events(spark, f"{root}/events"), topic, topics.topic_folder(f"{root}/{topic}"),
                                       f"{root}/checkpoints/{topic}") for topic in topics.PUBLISHED]
    for query in started:
        _await(query)
    return topics.last_totals(topics.read_topic(spark, f"{root}/{schemas.TOPIC_PRODUCTS}")
                              .union(topics.read_topic(spark, f"{root}/{schemas.TOPIC_SESSIONS}")))


def _newest(spark: SparkSession, root: str, schema) -> DataFrame:
    """Newest committed version of a table written by a foreachBatch job (empty if none)."""
    df = store.read_version(spark, root, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def _ingest(spark: SparkSession, data_dir: str, kind: str, columns: list[str], root: str | None = None) -> DataFrame:
    root = root or job_dir(spark, f"serving_{kind}")
    stream = tables.read_stream(spark, data_dir, "sink_records")
    _await(q.start_ingest_records(stream, kind, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(*columns)


def ingest_active_user_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append active-user records to their serving table (partitioned by date) from the topic stream."""
    return _ingest(spark, data_dir, "active_users", ["seq", "window_start", "window_end", "active_users"], root)


def ingest_product_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append every product record to the serving history table from the topic stream."""
    return _ingest(spark, data_dir, "products", ["seq", *schemas.PRODUCT_COLUMNS], root)


def ingest_session_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append every session record to the serving session table from the topic stream."""
    return _ingest(spark, data_dir, "sessions", ["seq", *schemas.SESSION_COLUMNS], root)


def latest_products_from_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keyed product table upserted from the topic as records arrive, deletions applied."""
    root = root or job_dir(spark, "keyed_products")
    stream = tables.read_stream(spark, data_dir, "sink_records")
    _await(q.start_keyed_records(stream, schemas.TOPIC_PRODUCTS, f"{root}/table", f"{root}/checkpoint"))
    return records.latest_products_from_records(q.read_keyed_records(spark, f"{root}/table", schemas.TOPIC_PRODUCTS))


def latest_sessions_from_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keyed session table upserted from the topic as records arrive, deletions applied."""
    root = root or job_dir(spark, "keyed_sessions")
    stream = tables.read_stream(spark, data_dir, "sink_records")
    _await(q.start_keyed_records(stream, schemas.TOPIC_SESSIONS, f"{root}/table", f"{root}/checkpoint"))
    return records.latest_sessions_from_records(q.read_keyed_records(spark, f"{root}/table", schemas.TOPIC_SESSIONS))


def latest_active_user_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keyed active-users table upserted from the topic as records arrive, deletions applied."""
    root = root or job_dir(spark, "keyed_active_users")
    stream = tables.read_stream(spark, data_dir, "sink_records")
    _await(q.start_keyed_records(stream, schemas.TOPIC_ACTIVE_USERS, f"{root}/table", f"{root}/checkpoint"))
    return records.latest_active_user_windows(q.read_keyed_records(spark, f"{root}/table", schemas.TOPIC_ACTIVE_USERS))


REFRESHED_KEY_METRICS = "range_start timestamp, range_end timestamp, total_views bigint, " \
    "total_cart_adds bigint, total_purchases bigint, total_revenue double"


def dashboard_refresh(spark: SparkSession, data_dir: str, interval_seconds: int = q.DEFAULT_REFRESH_SECONDS,
                      preset: str = "last_24_hours", now: dt.datetime | None = reports.DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Refresh the four dashboard reports from the product update stream.

    With stored data the clock is pinned to ``now`` (the end of the stored
    month by default); pass ``now=None`` to follow the wall clock.  Returns the
    key metrics of the last refresh with its range.
    """
    root = root or job_dir(spark, "dashboard")
    stream = tables.read_stream(spark, data_dir, "product_updates")
    clock = (lambda: now) if now is not None else None
    query = q.start_dashboard_refresh(stream, lambda: tables.product_updates(spark, data_dir), f"{root}/reports",
                                      f"{root}/checkpoint", interval_seconds, preset, clock,
                                      trigger={"availableNow": True})
    _await(query)
    return _newest(spark, f"{root}/reports/key_metrics", REFRESHED_KEY_METRICS)
