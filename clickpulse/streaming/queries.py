"""Continuous jobs over an event stream.

Each ``start_*`` function takes a streaming DataFrame and the folders it owns
(output tables and a checkpoint) and returns the started ``StreamingQuery``.
Progress and state live in the checkpoint, so a stopped query restarts where
it left off.  Sinks are exactly-once: either Spark's file sink (which records
committed files in its own log) or ``foreachBatch`` writers keyed by the
micro-batch id, whose re-run after a failure writes the same version again
(``sources.store``), so readers never see a batch twice.

Upserted tables (products, sessions, keyed topic records) are kept as their
append-only history plus periodic snapshots (``sources.keyed``): a batch writes
only its own versions, and readers take the newest version per key.  The
per-event histories continue each key's running totals from the newest
version the history already holds for it.

Streams are expected in arrival (``seq``) order across micro-batches, as a log
or a folder of files written in order delivers them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from clickpulse import schemas
from clickpulse.functions.events import (ADD_TO_CART, PRODUCT_VIEW, PURCHASE, is_type,
                                         names_product, purchase_amount)
from clickpulse.functions.time import to_millis
from clickpulse.operators import changelog, quality, reports, rollups
from clickpulse.sources import event_log, keyed, records, store

WATERMARK = "5 seconds"
WINDOW = "1 minute"
DEFAULT_REFRESH_SECONDS = 30
MIN_REFRESH_SECONDS, MAX_REFRESH_SECONDS = 5, 300


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None = None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True}))


class LateRows(StreamingQueryListener):
    """Counts the rows that streaming queries drop as late, from every progress report as it comes.

    A query itself keeps only its last reports.  Use as a context around the
    start and the end of the queries to count.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.dropped: dict[str, int] = defaultdict(int)
        self.ended: dict[str, Event] = defaultdict(Event)

    def __enter__(self) -> LateRows:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.runId)] += sum(
            operator.numRowsDroppedByWatermark for operator in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def of(self, query: StreamingQuery) -> int:
        """Late rows of a query that has ended, after its last report has come in."""
        if not self.ended[str(query.runId)].wait(timeout=60):
            raise TimeoutError("the query's last progress report has not come")
        return self.dropped[str(query.runId)]


def record_late_rows(spark: SparkSession, query: StreamingQuery, late: LateRows, path: str) -> int:
    """Append the number of rows an ended query dropped as late to a small table."""
    dropped = late.of(query)
    (spark.createDataFrame([(str(query.id), str(query.runId), dropped)],
                           "query_id string, run_id string, rows_dropped_by_watermark long")
          .write.mode("append").parquet(path))
    return dropped


# --- active users ---------------------------------------------------------------------------

def active_users_stream(events: DataFrame) -> DataFrame:
    """Closed one-minute windows of distinct users under a 5-second event-time watermark.

    Users are deduplicated per window first, then counted, because Spark has no
    exact distinct count on a stream; both states are cleared by the watermark.
    Each window is emitted once, when the watermark passes its end; rows for a
    window that has already closed are dropped (and counted as dropped).
    """
    timed = (events.select("user_id", to_millis("event_timestamp").alias("t"))
                   .where(F.col("t").isNotNull())
                   .withWatermark("t", WATERMARK))
    per_user = (timed.select(F.window("t", WINDOW).alias("w"), "user_id", "t")
                     .dropDuplicates(["w", "user_id"]))
    return (per_user.groupBy("w").agg(F.count("user_id").alias("active_users"))
                    .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "active_users"))


def start_active_users(events: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Publish each closed window once to the active-users table (append, exactly-once file sink)."""
    return (_writer(active_users_stream(events), checkpoint, trigger)
            .outputMode("append").format("parquet").start(out_dir))


# --- upserted rollups -------------------------------------------------------------------------

def product_rollup_stream(events: DataFrame) -> DataFrame:
    """Per-product running rollup in update mode; state never expires and late rows count.

    Distinct counts come from a deduplicated branch (first sighting of each
    product, type and event id); revenue and maxima from every row, so a
    re-sent purchase adds revenue again.  The two branches are aggregated
    together once.
    """
    src = events.where(names_product())
    firsts = (src.where(changelog.countable())
                 .select("product_id", "event_type", "event_id", "seq")
                 .dropDuplicates(changelog.FIRST_COPY_KEYS)
                 .select("product_id",
                         is_type(PRODUCT_VIEW).cast("long").alias("_v"),
                         is_type(ADD_TO_CART).cast("long").alias("_c"),
                         is_type(PURCHASE).cast("long").alias("_p"),
                         F.lit(None).cast("string").alias("product_name"),
                         F.lit(None).cast("string").alias("product_category"),
                         F.lit(None).cast("double").alias("_amount"),
                         F.lit(None).cast("timestamp").alias("_t"),
                         "seq"))
    every = src.select("product_id", F.lit(0).cast("long").alias("_v"), F.lit(0).cast("long").alias("_c"),
                       F.lit(0).cast("long").alias("_p"), "product_name", "product_category",
                       purchase_amount().alias("_amount"), to_millis("event_timestamp").alias("_t"), "seq")
    return (every.unionByName(firsts)
            .groupBy("product_id")
            .agg(F.max("product_name").alias("product_name"),
                 F.max("product_category").alias("product_category"),
                 F.sum("_v").alias("view_count"), F.sum("_c").alias("cart_adds"), F.sum("_p").alias("purchases"),
                 F.sum("_amount").alias("revenue"), F.max("_t").alias("update_time"),
                 F.max("seq").alias("seq")))


def session_rollup_stream(events: DataFrame) -> DataFrame:
    """Per (session_id, user_id) running rollup in update mode; sessions never close."""
    return rollups.session_groups(events).withColumnRenamed("last_seq", "seq")


COMPACT_EVERY = 20


def _upsert_batch(history_root: str, table_root: str, keys: list[str], schema, where=None,
                  compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: append the batch's versions to the history; compact the keyed table now and then.

    The keyed table is read as the newest version per key over its latest
    snapshot and the history after it (``sources.keyed``), so a batch costs
    only its own versions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[f.name for f in schema.fields])
        if where is not None:
            rows = rows.where(where)
        store.write_version(rows, history_root, batch_id)
        if (batch_id + 1) % compact_every == 0:
            keyed.compact(batch.sparkSession, history_root, table_root, keys, schema, batch_id)
    return write


PRODUCT_TABLE = schemas.PRODUCT_UPDATES
SESSION_TABLE = schemas.SESSION_UPDATES


def start_product_analytics(events: DataFrame, table_root: str, history_root: str, checkpoint: str,
                            trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the product table current: append changed products to the history, upserted by product_id."""
    return (_writer(product_rollup_stream(events), checkpoint, trigger).outputMode("update")
            .foreachBatch(_upsert_batch(history_root, table_root, ["product_id"], PRODUCT_TABLE,
                                        compact_every=compact_every)).start())


def start_session_analytics(events: DataFrame, table_root: str, history_root: str, checkpoint: str,
                            trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the session table current, keyed by session_id alone: the group updated last wins."""
    return (_writer(session_rollup_stream(events), checkpoint, trigger).outputMode("update")
            .foreachBatch(_upsert_batch(history_root, table_root, ["session_id"], SESSION_TABLE,
                                        where=F.col("session_id").isNotNull(),
                                        compact_every=compact_every)).start())


def read_table(spark, table_root: str, history_root: str, keys: list[str], schema, columns: list[str],
               drop_null_keys: bool = True) -> DataFrame:
    """The keyed table of a stream: newest version per key over snapshot and history."""
    df = keyed.read_latest(spark, history_root, table_root, keys, schema, drop_null_keys=drop_null_keys)
    if df is None:
        df = spark.createDataFrame([], schema)
    return df.select(*columns)


def read_versions(spark, root: str, schema) -> DataFrame:
    """Every committed version folder of an append-only table, together."""
    df = store.read_all_versions(spark, root, schema)
    return df if df is not None else spark.createDataFrame([], schema)


# --- per-event product versions -----------------------------------------------------------

def _changelog_batch(history_root: str, state_root: str,
                     compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of per-event product versions.

    A product's running totals after earlier batches are its newest version in
    the history (unchanged rows emit nothing, so the newest version is the
    current state), read over the latest snapshot and the history after it.
    """
    schema = schemas.PRODUCT_UPDATES

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            rows = batch.where(~F.col("_new")).drop("_new")
            new_keys = batch.where(F.col("_new")).select(*changelog.FIRST_COPY_KEYS)
            state = keyed.read_latest(spark, history_root, state_root, ["product_id"], schema, before=batch_id)
            initial = state.select(*schemas.PRODUCT_COLUMNS) if state is not None else None
            versions = changelog.product_versions(rows, new_keys=new_keys, initial=initial)
            store.write_version(versions.where("_changed").select("seq", *schemas.PRODUCT_COLUMNS),
                                history_root, batch_id)
            if (batch_id + 1) % compact_every == 0:
                keyed.compact(spark, history_root, state_root, ["product_id"], schema, batch_id)
        finally:
            batch.unpersist()
    return write


def changelog_stream(events: DataFrame) -> DataFrame:
    """Every product row, plus one marker row per first-seen (product, type, event id).

    The marker rows come from streaming deduplication, whose state remembers
    every id already counted, so a micro-batch knows which copies can count.
    """
    src = events.where(names_product())
    cols = ["seq", "event_id", "event_timestamp", "event_type", "product_id", "product_name",
            "product_category", "total_amount"]
    every = src.select(*cols, F.lit(False).alias("_new"))
    new = (src.where(changelog.countable()).select(*cols).dropDuplicates(changelog.FIRST_COPY_KEYS)
              .withColumn("_new", F.lit(True)))
    return every.unionByName(new)


def start_product_changelog(events: DataFrame, history_root: str, state_root: str, checkpoint: str,
                            trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Append one version per event that changes a product's running totals to the history table."""
    return (_writer(changelog_stream(events), checkpoint, trigger).outputMode("append")
            .foreachBatch(_changelog_batch(history_root, state_root, compact_every)).start())


def _session_changelog_batch(history_root: str, state_root: str,
                             compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of per-event session versions; state is the newest version per group."""
    schema = schemas.SESSION_UPDATES
    group = ["session_id", "user_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            state = keyed.read_latest(spark, history_root, state_root, group, schema, before=batch_id,
                                      drop_null_keys=False)
            initial = state.select(*schemas.SESSION_COLUMNS) if state is not None else None
            versions = changelog.session_versions(batch, initial=initial)
            store.write_version(versions.where("_changed").select("seq", *schemas.SESSION_COLUMNS),
                                history_root, batch_id)
            if (batch_id + 1) % compact_every == 0:
                keyed.compact(spark, history_root, state_root, group, schema, batch_id, drop_null_keys=False)
        finally:
            batch.unpersist()
    return write


def start_session_changelog(events: DataFrame, history_root: str, state_root: str, checkpoint: str,
                            trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Append one version per event that changes its (session, user) group's running totals.

    Each micro-batch continues from the groups' running totals after the
    previous batch: the newest version per (session_id, user_id) in the
    history, NULL users being a group of their own.
    """
    src = events.where(F.col("session_id").isNotNull()).select(
        "seq", "session_id", "user_id", "event_type", "event_timestamp", "total_amount")
    return (_writer(src, checkpoint, trigger).outputMode("append")
            .foreachBatch(_session_changelog_batch(history_root, state_root, compact_every)).start())


# --- decoding and validation ------------------------------------------------------------------

def start_decode_event_log(log: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Decode the message stream into the typed event table; each record is written once.

    A record is known by its log position (``event_log.POSITION``); messages
    without one are all kept.  A copy of a record is dropped by streaming deduplication, also
    when it arrives in a later micro-batch; the file sink commits each batch
    exactly once, so a restart neither loses nor repeats a record.
    """
    decoded = event_log.decode_messages(event_log.one_per_position(log))
    return _writer(decoded, checkpoint, trigger).outputMode("append").format("parquet").start(out_dir)


def _validate_batch(root: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_version(quality.validate(batch), root, batch_id, partition_by=["valid"])
    return write


def start_validate_events(events: DataFrame, root: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Pass valid events on and quarantine the others, each micro-batch in one partitioned write.

    ``valid=true`` under each batch version is the clean stream and
    ``valid=false`` the quarantine with violations; a re-run batch writes the
    same version again, so every event lands exactly once.
    """
    return _writer(events, checkpoint, trigger).foreachBatch(_validate_batch(root)).start()


# --- output-topic ingestion -----------------------------------------------------------------

INGEST = {
    "active_users": (records.active_user_records, "window_start"),
    "products": (records.product_records, "update_time"),
    "sessions": (records.session_records, "session_start"),
}


def start_ingest_records(topic_records: DataFrame, kind: str, table_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append every decodable record of one topic to its serving table, partitioned by UTC date."""
    decode, time_column = INGEST[kind]
    rows = records.with_date_partition(decode(topic_records), time_column)
    return (_writer(rows, checkpoint, trigger).outputMode("append").format("parquet")
            .partitionBy("date").start(table_dir))


# --- dashboard refresh ------------------------------------------------------------------------

def refresh_reports(updates: DataFrame, out_root: str, version: int, preset: str = "last_24_hours",
                    now=None) -> None:
    """Recompute the four dashboard reports for a preset range ending ``now`` and write them.

    The newest version of each product is chosen once, and the versions in
    range are cached for the four reports of one refresh.
    """
    start, end = reports.preset_range(preset, now if now is not None else reports.utc_now())
    kept = reports.latest_in_range(updates, start, end).persist()
    try:
        outputs = {
            "key_metrics": reports.key_totals(kept),
            "product_performance": reports.performance(kept),
            "revenue_trend": reports.trend(kept),
            "revenue_by_category": reports.by_category(kept),
        }
        stamp = [F.lit(start).alias("range_start"), F.lit(end).alias("range_end")]
        for name, df in outputs.items():
            store.write_version(df.select(*stamp, "*"), f"{out_root}/{name}", version)
    finally:
        kept.unpersist()


def clock_ticks(spark: SparkSession) -> DataFrame:
    """A stream with a row for each second, so that triggers fire whether or not data arrives."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load()


def start_dashboard_refresh(updates_stream: DataFrame, updates_table: Callable[[], DataFrame], out_root: str,
                            checkpoint: str, interval_seconds: int = DEFAULT_REFRESH_SECONDS,
                            preset: str = "last_24_hours", clock: Callable[[], object] | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Recompute the reports every ``interval_seconds`` (5-300), also while no new versions arrive.

    Each trigger re-reads the whole product table through ``updates_table`` and
    moves the preset range forward to ``clock()``.  Spark fires a trigger only
    for new rows; pass :func:`clock_ticks` as the stream to follow the clock, or
    a stream of product versions to refresh only for those.
    """
    if not MIN_REFRESH_SECONDS <= interval_seconds <= MAX_REFRESH_SECONDS:
        raise ValueError(f"refresh interval must be {MIN_REFRESH_SECONDS}-{MAX_REFRESH_SECONDS} seconds")

    def write(_batch: DataFrame, batch_id: int) -> None:
        refresh_reports(updates_table(), out_root, batch_id, preset, clock() if clock else None)

    trig = trigger or {"processingTime": f"{interval_seconds} seconds"}
    return (updates_stream.writeStream.option("checkpointLocation", checkpoint).trigger(**trig)
            .foreachBatch(write).start())


# --- keyed tables from topic records ------------------------------------------------------------

KEYED_RECORD_KEYS = {
    schemas.TOPIC_PRODUCTS: [("product_id", "string", "$.product_id")],
    schemas.TOPIC_SESSIONS: [("session_id", "string", "$.session_id")],
    schemas.TOPIC_ACTIVE_USERS: [("_window_start", "timestamp", "$.window_start"),
                                 ("_window_end", "timestamp", "$.window_end")],
}


KEY_TYPES = {"string": T.StringType(), "timestamp": T.TimestampType()}


def keyed_record_schema(topic: str) -> T.StructType:
    """Schema of a keyed topic table: the parsed key columns, then the record columns."""
    keys = [T.StructField(name, KEY_TYPES[kind]) for name, kind, _ in KEYED_RECORD_KEYS[topic]]
    return T.StructType(keys + schemas.SINK_RECORDS.fields)


def _record_key_columns(topic: str):
    cols = []
    for name, kind, path in KEYED_RECORD_KEYS[topic]:
        raw = F.get_json_object("record_key", path)
        cols.append((records.parse_sink_time(raw) if kind == "timestamp" else raw).alias(name))
    return cols


def _keyed_records_batch(topic: str, log_root: str, snapshot_root: str,
                         compact_every: int) -> Callable[[DataFrame, int], None]:
    key_names = [name for name, _, _ in KEYED_RECORD_KEYS[topic]]
    schema = keyed_record_schema(topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col("record_value").isNull() | event_log.is_json_object(F.col("record_value")))
                     .select(*_record_key_columns(topic), *schemas.SINK_RECORDS.fieldNames()))
        for k in key_names:
            rows = rows.where(F.col(k).isNotNull())
        store.write_version(rows.select(*schema.fieldNames()), log_root, batch_id)
        if (batch_id + 1) % compact_every == 0:
            keyed.compact(batch.sparkSession, log_root, snapshot_root, key_names, schema, batch_id)
    return write


def start_keyed_records(topic_records: DataFrame, topic: str, table_root: str, checkpoint: str,
                        trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Upsert a topic's records by key as they arrive; a NULL value (deletion) is kept as a marker.

    Each batch appends its candidate records (deletions and JSON-object
    values) to the table's log; ``read_keyed_records`` returns the newest
    record per key, and the ``records.latest_*`` readers decode it with
    deletions applied.
    """
    stream = topic_records.where(F.col("topic") == topic)
    return (_writer(stream, checkpoint, trigger)
            .foreachBatch(_keyed_records_batch(topic, f"{table_root}/log", f"{table_root}/snapshot",
                                               compact_every)).start())


def read_keyed_records(spark, table_root: str, topic: str) -> DataFrame:
    """The newest record per key of a keyed topic table, with the topic's record columns."""
    key_names = [name for name, _, _ in KEYED_RECORD_KEYS[topic]]
    df = keyed.read_latest(spark, f"{table_root}/log", f"{table_root}/snapshot", key_names,
                           keyed_record_schema(topic))
    if df is None:
        return spark.createDataFrame([], schemas.SINK_RECORDS)
    return df.select(*schemas.SINK_RECORDS.fieldNames())
