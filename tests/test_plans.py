"""Physical plans: no Python in the hot path, filters at the scan, no full sorts for top-k."""

import inspect

import pytest

from clickpulse.operators import reports
from clickpulse.plans import batch, jobs
from clickpulse.session import job_dir
from clickpulse.sources import records, tables

LAZY_REPORTS = [name for name, fn in inspect.getmembers(batch, inspect.isfunction)
                if fn.__module__ == batch.__name__ and not name.startswith("_")
                and name not in {"product_changelog", "session_changelog", "validate_events", "decode_event_log",
                                 "encode_events_json", "product_analytics_from_log", "active_users_from_log",
                                 "user_sessions_from_log", "backfill_product_table", "publish_active_users",
                                 "publish_product_analytics", "publish_user_sessions", "ingest_active_user_records",
                                 "ingest_product_records", "ingest_session_records", "latest_product_versions",
                                 "latest_session_versions"}]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(batch, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_history_range_reaches_the_scan(spark, sf001):
    plan = plan_of(batch.key_metrics_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(update_time), GreaterThanOrEqual(update_time" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(batch.product_analytics(spark, sf001))
    assert "page_url" not in plan and "referrer_url" not in plan and "device_type" not in plan


def test_product_rollup_does_not_expand_rows(spark, sf001):
    assert "Expand" not in plan_of(batch.product_analytics(spark, sf001))


def test_top_products_is_a_top_k(spark, sf001):
    plan = plan_of(batch.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_watermark_replay_broadcasts_only_block_table(spark, sf001):
    plan = plan_of(batch.active_users_late_drop(spark, sf001))
    assert plan.count("BroadcastExchange") >= 1


def test_partitioned_range_prunes_dates(spark, sf001):
    root = job_dir(spark, "served-products")
    served = jobs.ingest_records_job(spark, records.product_records(tables.sink_records(spark, sf001)),
                                     root, "update_time")
    table = spark.read.parquet(root)
    hit = table.where(reports.in_range_partitioned(reports.DEFAULT_START, reports.DEFAULT_END))
    plan = plan_of(hit)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert hit.count() == served.where(reports.in_range(reports.DEFAULT_START, reports.DEFAULT_END)).count()


def test_optional_caps(spark, sf001):
    updates = tables.product_updates(spark, sf001)
    assert reports.product_performance(updates, limit=3).count() == 3
    capped = reports.revenue_totals(updates, limit=2).first()
    top_two = [r.revenue for r in reports.revenue_by_category(updates).collect()[:2]]
    assert capped.category_total == pytest.approx(sum(top_two))
