"""Streaming jobs: a restart from the checkpoint half-way gives the batch result.

Input tables are staged as several files in arrival order; the first run
sees half of them, the second run (same checkpoint) the rest.
"""

import os

import pyarrow.parquet as pq
import pytest

from clickpulse import schemas
from clickpulse.operators import changelog, lateness, quality, rollups
from clickpulse.session import job_dir
from clickpulse.sources import event_log, records, tables
from clickpulse.streaming import queries as q
from tests.conftest import duck_for
from tests.helpers import assert_same, rows_of

PARTS = 4


def stage(src_dir: str, name: str, dest: str, parts: range, repeat_tail: int = 0) -> None:
    """Copy row ranges of a stored table (in seq order) into ``dest`` as numbered files.

    ``repeat_tail`` also copies the last rows of each part into the next one,
    as a log that re-delivers records would.
    """
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by("seq")
    size = -(-table.num_rows // PARTS)
    for i in parts:
        lo = max(0, i * size - (repeat_tail if i else 0))
        chunk = table.slice(lo, size + (i * size - lo))
        os.makedirs(f"{dest}/{name}.parquet", exist_ok=True)
        path = f"{dest}/{name}.parquet/part-{i:05d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


@pytest.fixture()
def staged(spark, sf001):
    root = job_dir(spark, "stream-test")
    os.makedirs(f"{root}/in", exist_ok=True)
    return root


def two_runs(spark, sf001, root, name, start, repeat_tail=0):
    """Run ``start(stream)`` over the first half of the parts, then again over all of them."""
    for parts in (range(0, PARTS // 2), range(PARTS // 2, PARTS)):
        stage(sf001, name, f"{root}/in", parts, repeat_tail)
        run(start(tables.read_stream(spark, f"{root}/in", name, max_files_per_trigger=1)))


def test_a_stream_reads_the_named_table_alone(spark, sf001, staged):
    stage(sf001, "raw_events", f"{staged}/in", range(1))
    neighbour = f"{staged}/in/raw_events.parquet_old"
    spark.read.parquet(f"{staged}/in/raw_events.parquet").write.parquet(neighbour)
    for folder in (f"{staged}/in", sf001):  # a folder of files, and a single file
        events = tables.read_stream(spark, folder, "raw_events").select("seq")
        out = f"{staged}/{os.path.basename(folder)}-out"
        run(events.writeStream.option("checkpointLocation", f"{out}-ck").trigger(availableNow=True).format("parquet").start(out))
        assert spark.read.parquet(out).count() == tables.raw_events(spark, folder).count()


def test_product_and_session_tables_survive_restart(spark, sf001, staged):
    def start_products(stream):
        return q.start_product_analytics(stream, f"{staged}/products", f"{staged}/history", f"{staged}/ck1",
                                         compact_every=2)
    two_runs(spark, sf001, staged, "raw_events", start_products)
    con = duck_for(sf001)
    got = q.read_table(spark, f"{staged}/products", f"{staged}/history", ["product_id"], q.PRODUCT_TABLE,
                       schemas.PRODUCT_COLUMNS)
    assert_same(got, con.execute(rollups.PRODUCT_ANALYTICS_SQL).df())
    history = q.read_versions(spark, f"{staged}/history", q.PRODUCT_TABLE)
    assert history.select("seq").distinct().count() > got.count()

    def start_sessions(stream):
        return q.start_session_analytics(stream, f"{staged}/sessions", f"{staged}/shistory", f"{staged}/ck2",
                                         compact_every=3)
    for parts in (range(0, PARTS // 2), range(PARTS // 2, PARTS)):
        run(start_sessions(tables.read_stream(spark, f"{staged}/in", "raw_events", max_files_per_trigger=1)))
    got = q.read_table(spark, f"{staged}/sessions", f"{staged}/shistory", ["session_id"], q.SESSION_TABLE,
                       schemas.SESSION_COLUMNS)
    assert_same(got, con.execute(rollups.USER_SESSIONS_LATEST_SQL).df())


def test_product_changelog_stream_equals_batch(spark, sf001, staged):
    def start(stream):
        return q.start_product_changelog(stream, f"{staged}/history", f"{staged}/state", f"{staged}/ck",
                                         compact_every=2)
    two_runs(spark, sf001, staged, "raw_events", start)
    got = q.read_versions(spark, f"{staged}/history", schemas.PRODUCT_UPDATES)
    assert_same(got, duck_for(sf001).execute(changelog.PRODUCT_CHANGELOG_SQL).df())


def test_session_changelog_stream_equals_batch(spark, sf001, staged):
    def start(stream):
        return q.start_session_changelog(stream, f"{staged}/history", f"{staged}/state", f"{staged}/ck",
                                         compact_every=3)
    two_runs(spark, sf001, staged, "raw_events", start)
    got = q.read_versions(spark, f"{staged}/history", schemas.SESSION_UPDATES)
    assert_same(got, duck_for(sf001).execute(changelog.SESSION_CHANGELOG_SQL).df())


def test_changelog_batch_rerun_is_idempotent(spark, sf001, staged):
    stage(sf001, "raw_events", f"{staged}/in", range(PARTS))
    events = spark.read.schema(schemas.RAW_EVENTS).parquet(f"{staged}/in/raw_events.parquet")
    batch = changelog_stream_batch(events)
    writer = q._changelog_batch(f"{staged}/history", f"{staged}/state")
    writer(batch, 0)
    first = q.read_versions(spark, f"{staged}/history", schemas.PRODUCT_UPDATES).count()
    writer(batch, 0)
    assert q.read_versions(spark, f"{staged}/history", schemas.PRODUCT_UPDATES).count() == first


def changelog_stream_batch(events):
    """What one micro-batch of the changelog stream holds when it sees ``events`` first."""
    from pyspark.sql import functions as F
    src = events.where(F.col("product_id").isNotNull())
    cols = ["seq", "event_id", "event_timestamp", "event_type", "product_id", "product_name",
            "product_category", "total_amount"]
    new = (src.where(changelog.countable()).select(*cols).dropDuplicates(changelog.FIRST_COPY_KEYS)
           .withColumn("_new", F.lit(True)))
    return src.select(*cols, F.lit(False).alias("_new")).unionByName(new)


def test_active_users_stream_emits_closed_windows_once(spark, sf001, staged):
    def start(stream):
        return q.start_active_users(stream, f"{staged}/out", f"{staged}/ck")
    two_runs(spark, sf001, staged, "raw_events", start)
    got = rows_of(spark.read.parquet(f"{staged}/out"), "window_start")
    assert got.window_start.is_unique
    events = tables.raw_events(spark, sf001)
    exact = rows_of(rollups.active_users_per_minute(events)).set_index("window_start").active_users
    dropped = rows_of(lateness.active_users_late_drop(events)).set_index("window_start").active_users
    for r in got.itertuples():
        assert dropped.get(r.window_start, 0) <= r.active_users <= exact[r.window_start]
    newest = events.agg({"event_timestamp": "max"}).first()[0].replace(tzinfo=None)
    import pandas as pd
    closed = [w for w in dropped.index if w + pd.Timedelta(minutes=1) <= pd.Timestamp(newest) - pd.Timedelta(seconds=5)]
    assert set(closed) <= set(got.window_start)


def test_decode_stream_drops_redelivered_records(spark, sf001, staged):
    def start(stream):
        return q.start_decode_event_log(stream, f"{staged}/events", f"{staged}/ck")
    two_runs(spark, sf001, staged, "event_log", start, repeat_tail=25)
    got = spark.read.schema(schemas.RAW_EVENTS).parquet(f"{staged}/events")
    expected = event_log.decode_event_log(tables.event_log(spark, sf001))
    assert got.count() == got.select("seq").distinct().count()
    assert_same(got, expected.toPandas())


def test_validate_stream_outputs_each_row_once(spark, sf001, staged):
    def start(stream):
        return q.start_validate_events(stream, f"{staged}/validated", f"{staged}/ck")
    two_runs(spark, sf001, staged, "raw_events", start)
    validated = q.read_versions(spark, f"{staged}/validated", quality.validated_schema(schemas.RAW_EVENTS))
    expected = quality.validate_events(tables.raw_events(spark, sf001))
    assert_same(validated.select("seq", "event_type", "valid", "violations"), expected.toPandas())
    assert validated.select("seq").distinct().count() == validated.count()


def test_keyed_records_and_ingest_streams(spark, sf001, staged):
    def keyed(stream):
        return q.start_keyed_records(stream, schemas.TOPIC_PRODUCTS, f"{staged}/keyed", f"{staged}/ck1",
                                     compact_every=2)
    two_runs(spark, sf001, staged, "sink_records", keyed)
    got = records.latest_products_from_records(q.read_keyed_records(spark, f"{staged}/keyed",
                                                                    schemas.TOPIC_PRODUCTS))
    expected = records.latest_products_from_records(tables.sink_records(spark, sf001))
    assert_same(got, expected.toPandas())

    for parts in (range(0, PARTS // 2), range(PARTS // 2, PARTS)):
        run(q.start_ingest_records(tables.read_stream(spark, f"{staged}/in", "sink_records", 1), "products",
                                   f"{staged}/served", f"{staged}/ck2"))
    served = spark.read.parquet(f"{staged}/served").drop("date")
    assert_same(served, records.product_records(tables.sink_records(spark, sf001)).toPandas())


def test_dashboard_refresh_interval_is_checked(spark, sf001):
    stream = tables.read_stream(spark, sf001, "product_updates")
    with pytest.raises(ValueError):
        q.start_dashboard_refresh(stream, lambda: None, "/unused", "/unused", interval_seconds=1)


def test_message_folder_stream_decodes(spark, sf001, staged):
    from clickpulse.sources import encode
    events = tables.raw_events(spark, sf001).limit(50)
    encode.publish_text(encode.encode_events(events), f"{staged}/topic")
    stream = tables.read_message_stream(spark, f"{staged}/topic")
    query = (event_log.decode_messages(stream).writeStream.format("parquet")
             .option("checkpointLocation", f"{staged}/ck").trigger(availableNow=True).start(f"{staged}/decoded"))
    run(query)
    decoded = spark.read.schema(schemas.RAW_EVENTS).parquet(f"{staged}/decoded")
    assert decoded.count() == 50
    assert decoded.select("event_id").distinct().count() == events.select("event_id").distinct().count()


def test_late_rows_are_recorded(spark, sf001, staged):
    stage(sf001, "raw_events", f"{staged}/in", range(PARTS))
    with q.LateRows(spark) as late:
        query = run(q.start_active_users(tables.read_stream(spark, f"{staged}/in", "raw_events", 1),
                                         f"{staged}/out", f"{staged}/ck"))
        dropped = q.record_late_rows(spark, query, late, f"{staged}/late")
    assert spark.read.parquet(f"{staged}/late").first().rows_dropped_by_watermark == dropped


def test_every_late_row_is_counted_however_many_batches_run(spark, staged):
    """One on-time row an hour, and one row of the first minute in each file.

    Spark judges lateness by the batches before the previous one, so the first
    minute is closed from the fourth file on.
    """
    import datetime as dt
    from clickpulse import schemas
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    columns = schemas.RAW_EVENTS.fieldNames()
    for hour in range(7):
        rows = [{"seq": hour * 2 + k, "user_id": f"u{hour}", "event_timestamp": at}
                for k, at in enumerate([start + dt.timedelta(hours=hour), start])]
        (spark.createDataFrame([tuple(row.get(name) for name in columns) for row in rows], schemas.RAW_EVENTS)
         .coalesce(1).write.mode("append").parquet(f"{staged}/in/raw_events.parquet"))
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 1)
    try:
        with q.LateRows(spark) as late:
            query = run(q.start_active_users(tables.read_stream(spark, f"{staged}/in", "raw_events", 1),
                                             f"{staged}/out", f"{staged}/ck"))
            assert late.of(query) == 4
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_decoding_keeps_every_message(spark, staged):
    """Text lines have no position; equal offsets in two partitions are different records."""
    import os
    from pyspark.sql import functions as F
    os.makedirs(f"{staged}/topic")
    with open(f"{staged}/topic/a.txt", "w") as out:
        out.write('{"event_id":"a"}\n{"event_id":"b"}\n{"event_id":"b"}\n')
    run(q.start_decode_event_log(tables.read_message_stream(spark, f"{staged}/topic"), f"{staged}/o1", f"{staged}/c1"))
    assert spark.read.parquet(f"{staged}/o1").count() == 3
    log = spark.createDataFrame([(p, s, f'{{"event_id":"{p}{s}"}}') for p in (0, 1) for s in (0, 1, 1)],
                                "partition int, seq long, payload string")
    log.write.parquet(f"{staged}/log")
    stream = spark.readStream.schema(log.schema).parquet(f"{staged}/log")
    run(q.start_decode_event_log(stream, f"{staged}/o2", f"{staged}/c2"))
    assert sorted(r.event_id for r in spark.read.parquet(f"{staged}/o2").select(F.col("event_id")).collect()) == ["00", "01", "10", "11"]


def test_rollup_job_resumes_in_its_folder(spark, sf001, staged):
    from clickpulse.streaming import jobs
    stage(sf001, "raw_events", f"{staged}/in", range(PARTS // 2))
    jobs.rollup_job(spark, f"{staged}/in", root=f"{staged}/job")
    stage(sf001, "raw_events", f"{staged}/in", range(PARTS // 2, PARTS))
    got = {r.table: r.rows for r in jobs.rollup_job(spark, f"{staged}/in", root=f"{staged}/job").collect()}
    events = tables.raw_events(spark, sf001)
    from clickpulse.operators import rollups
    assert got["products"] == rollups.product_analytics(events).count()
    assert got["sessions"] == rollups.user_sessions_latest(events).count()


def test_reports_follow_the_clock_without_new_versions(spark, sf001, staged):
    import datetime as dt
    import time
    from clickpulse.sources import store
    now = [dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)]

    def clock():
        now[0] += dt.timedelta(minutes=1)
        return now[0]

    query = q.start_dashboard_refresh(q.clock_ticks(spark), lambda: tables.product_updates(spark, sf001), f"{staged}/reports",
                                      f"{staged}/ck", clock=clock, trigger={"processingTime": "1 second"})
    try:
        deadline = time.time() + 60
        while len(store.committed_versions(spark, f"{staged}/reports/revenue_by_category")) < 2 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert len(store.committed_versions(spark, f"{staged}/reports/revenue_by_category")) >= 2


def test_dashboard_refresh_writes_four_reports(spark, sf001, staged):
    import datetime as dt
    from clickpulse.operators import reports
    from clickpulse.sources import store
    now = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)
    stream = tables.read_stream(spark, sf001, "product_updates")
    run(q.start_dashboard_refresh(stream, lambda: tables.product_updates(spark, sf001), f"{staged}/reports",
                                  f"{staged}/ck", preset="last_7_days", clock=lambda: now,
                                  trigger={"availableNow": True}))
    updates = tables.product_updates(spark, sf001)
    start, end = reports.preset_range("last_7_days", now)
    for name, expected in [("key_metrics", reports.key_metrics(updates, start, end)),
                           ("product_performance", reports.product_performance(updates, start, end)),
                           ("revenue_trend", reports.revenue_trend(updates, start, end)),
                           ("revenue_by_category", reports.revenue_by_category(updates, start, end))]:
        root = f"{staged}/reports/{name}"
        got = store.read_version(spark, root, spark.read.parquet(store.committed_path(spark, root, 0)).schema)
        assert_same(got.drop("range_start", "range_end"), expected.toPandas())


def test_product_changelog_stream_on_odd_rows(spark, odd_dir, staged):
    def start(stream):
        return q.start_product_changelog(stream, f"{staged}/history", f"{staged}/state", f"{staged}/ck",
                                         compact_every=3)
    two_runs(spark, odd_dir, staged, "raw_events", start)
    got = q.read_versions(spark, f"{staged}/history", schemas.PRODUCT_UPDATES)
    assert_same(got, duck_for(odd_dir).execute(changelog.PRODUCT_CHANGELOG_SQL).df())


def test_session_changelog_stream_on_odd_rows(spark, odd_dir, staged):
    def start(stream):
        return q.start_session_changelog(stream, f"{staged}/history", f"{staged}/state", f"{staged}/ck",
                                         compact_every=2)
    two_runs(spark, odd_dir, staged, "raw_events", start)
    got = q.read_versions(spark, f"{staged}/history", schemas.SESSION_UPDATES)
    assert_same(got, duck_for(odd_dir).execute(changelog.SESSION_CHANGELOG_SQL).df())


def test_product_table_stream_on_odd_rows(spark, odd_dir, staged):
    def start(stream):
        return q.start_product_analytics(stream, f"{staged}/products", f"{staged}/history", f"{staged}/ck",
                                         compact_every=2)
    two_runs(spark, odd_dir, staged, "raw_events", start)
    got = q.read_table(spark, f"{staged}/products", f"{staged}/history", ["product_id"], q.PRODUCT_TABLE,
                       schemas.PRODUCT_COLUMNS)
    assert_same(got, duck_for(odd_dir).execute(rollups.PRODUCT_ANALYTICS_SQL).df())
