"""Jobs that write tables: publishing, backfill, upserts in batches, validation and serving SQL."""

import pytest
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import latest, lateness, quality, reports, rollups
from clickpulse.plans import batch, jobs, serving
from clickpulse.session import job_dir
from clickpulse.sources import encode, records, store, tables
from clickpulse.streaming import jobs as streams
from tests.helpers import assert_same


def test_published_records_decode_back_to_rows(spark, sf001):
    events = tables.raw_events(spark, sf001)
    products = rollups.product_analytics(events)
    encoded = encode.product_records(products).withColumn("topic", F.lit(schemas.TOPIC_PRODUCTS))
    keys = encoded.select("product_id", F.from_json("record_key", "product_id string").product_id.alias("key_id"))
    assert keys.where(~F.col("key_id").eqNullSafe(F.col("product_id"))).count() == 0
    # read the records back the way the keyed product table does (NULL names become 'null')
    topic = encoded.select(F.monotonically_increasing_id().alias("seq"), "topic", "record_key", "record_value",
                           F.current_timestamp().alias("published_at"))
    served = records.latest_products_from_records(topic)
    expected = products.fillna({"product_name": "null", "product_category": "null", "revenue": 0.0})
    assert_same(served.drop("seq"), expected.toPandas())


def test_session_and_window_records_round_trip(spark, sf001):
    events = tables.raw_events(spark, sf001)
    sessions = rollups.user_sessions_latest(events)
    encoded = encode.session_records(sessions)
    value_keys = encoded.select(F.json_object_keys("record_value").alias("k")).first().k
    assert sorted(value_keys) == sorted(schemas.SESSION_COLUMNS)
    assert encoded.where(F.col("record_value").contains('"user_id":null')).count() == sessions.where(
        F.col("user_id").isNull()).count()
    windows = lateness.active_users_late_drop(events)
    enc = encode.active_user_records(windows).withColumn("topic", F.lit(schemas.TOPIC_ACTIVE_USERS))
    rows = enc.select(F.monotonically_increasing_id().alias("seq"), "topic", "record_key", "record_value",
                      F.current_timestamp().alias("published_at"))
    assert_same(records.latest_active_user_windows(rows).drop("seq"), windows.toPandas())


def test_backfill_is_idempotent_and_whole(spark, sf001):
    root = job_dir(spark, "backfill-test")
    events = tables.raw_events(spark, sf001)
    first = jobs.backfill_product_table(spark, events, root).toPandas()
    second = jobs.backfill_product_table(spark, events, root)
    assert_same(second, first)
    assert store.committed_versions(spark, root) == [1, 2]
    assert_same(jobs.read_current(spark, root, schemas.PRODUCT_ROW), first)


def test_upserting_a_log_in_batches_equals_latest(spark, sf001):
    updates = tables.product_updates(spark, sf001)
    root = job_dir(spark, "upsert-test")
    schema = latest.latest_product_versions(updates).schema
    cuts = [int(q) for q in updates.approxQuantile("seq", [0.3, 0.7], 0.0)]
    parts = [updates.where(F.col("seq") <= cuts[0]),
             updates.where((F.col("seq") > cuts[0]) & (F.col("seq") <= cuts[1])),
             updates.where(F.col("seq") > cuts[1])]
    for version, part in enumerate(parts, start=1):
        result = jobs.upsert_versions(spark, part, root, ["product_id"], version, schema)
    again = jobs.upsert_versions(spark, parts[-1], root, ["product_id"], 3, schema)
    expected = latest.latest_product_versions(updates).toPandas()
    assert_same(result, expected)
    assert_same(again, expected)


def test_validate_job_splits_clean_and_quarantine(spark, sf001):
    root = job_dir(spark, "validate-test")
    events = tables.raw_events(spark, sf001)
    out = jobs.validate_job(spark, events, root)
    assert_same(out, quality.validate_events(events).toPandas())
    clean = jobs.clean_events(spark, root, events.schema)
    assert clean.columns == events.columns
    assert clean.count() == quality.validate_events(events).where("valid").count()
    bad = jobs.quarantined_events(spark, root, events.schema)
    assert bad.where(F.size("violations") == 0).count() == 0
    assert "PartitionFilters: [isnotnull(valid" in bad._jdf.queryExecution().executedPlan().toString()


def test_serving_sql_binds_named_parameters(spark, sf001):
    serving.register_from_folder(spark, sf001)
    got = serving.answer(spark, "SELECT COUNT(*) AS n FROM user_sessions WHERE page_views >= :least",
                         {"least": 2}).first().n
    expected = tables.session_updates(spark, sf001).where(F.coalesce("page_views", F.lit(0)) >= 2).count()
    assert got == expected
    days = serving.serving_sql(spark, sf001).collect()
    starts = tables.session_updates(spark, sf001).where(F.col("session_start").between(reports.DEFAULT_START, reports.DEFAULT_END))
    by_day = dict(starts.groupBy(F.to_date("session_start")).agg(F.count_distinct(F.coalesce("session_id", F.lit("null")))).collect())
    assert {row.day: row.sessions_started for row in days if row.sessions_started} == by_day
    assert sum(row.products_updated for row in days) > 0 and max(row.busiest_minute or 0 for row in days) > 0
    assert serving.answer(spark, "SELECT COUNT(*) AS n FROM active_users").first().n == \
        records.active_user_records(tables.sink_records(spark, sf001)).count()


def test_rollup_job_fills_three_tables(spark, sf001):
    counts = {r.table: r.rows for r in streams.rollup_job(spark, sf001).collect()}
    events = tables.raw_events(spark, sf001)
    assert counts["products"] == rollups.product_analytics(events).count()
    assert counts["sessions"] == rollups.user_sessions_latest(events).count()
    exact = rollups.active_users_per_minute(events).count()
    assert exact - 1 <= counts["active_users"] <= exact
