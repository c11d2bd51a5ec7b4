"""Batch reports and jobs over a folder of stored tables.

Every function takes a Spark session and the folder that holds the tables
(``raw_events``, ``event_log``, ``product_updates``, ``session_updates``,
``sink_records``) and returns a DataFrame.  Reports are lazy; jobs that
maintain a table write it first (under the session's shared folder, see
``clickpulse.session.job_dir``) and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import (audience, behaviour, catalog, clock, diagnostics, lateness, latest, quality, reports,
                                  rollups, sales)
from clickpulse.plans import jobs
from clickpulse.session import job_dir
from clickpulse.sources import encode, event_log, records, tables

# --- rollups of the event table -----------------------------------------------------------

def active_users_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per one-minute window of event time."""
    return rollups.active_users_per_minute(tables.raw_events(spark, data_dir))


def approx_active_users_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of active users per minute, for very large volumes."""
    return rollups.approx_active_users_per_minute(tables.raw_events(spark, data_dir))


def active_users_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per minute after dropping what the 5-second watermark rejects."""
    return lateness.active_users_late_drop(tables.raw_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, late events and the largest lateness per minute of event time."""
    return lateness.late_event_report(tables.raw_events(spark, data_dir))


def product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-product rollup over all events."""
    return rollups.product_analytics(tables.raw_events(spark, data_dir))


def user_session_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-(session, user) rollup over all events."""
    return rollups.user_session_analytics(tables.raw_events(spark, data_dir))


def user_sessions_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table keyed by session id alone."""
    return rollups.user_sessions_latest(tables.raw_events(spark, data_dir))


def product_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event product versions, appended to a product history table."""
    events = tables.raw_events(spark, data_dir)
    return jobs.changelog_job(spark, events, job_dir(spark, "product_history"), "product")


def session_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event session versions, appended to a session history table."""
    events = tables.raw_events(spark, data_dir)
    return jobs.changelog_job(spark, events, job_dir(spark, "session_history"), "session")


# --- event quality ------------------------------------------------------------------------

def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract check of every event; writes the validated table (clean and quarantine parts)."""
    events = tables.raw_events(spark, data_dir)
    return jobs.validate_job(spark, events, job_dir(spark, "validated"))


def project_basic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.project_basic_events(tables.raw_events(spark, data_dir))


def purchase_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.purchase_amount_audit(tables.raw_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_report(tables.raw_events(spark, data_dir))


def session_user_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.session_user_conflicts(tables.raw_events(spark, data_dir))


def event_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_mix_by_day(tables.raw_events(spark, data_dir))


def product_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.product_name_collisions(tables.raw_events(spark, data_dir))


# --- the event log ------------------------------------------------------------------------

def decode_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON event log and write the typed event table."""
    return jobs.decode_event_log_job(spark, tables.event_log(spark, data_dir), job_dir(spark, "events"))


def encode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode typed events as producer JSON, publish them to a folder of text files, return (seq, message)."""
    messages = encode.encode_events(tables.raw_events(spark, data_dir))
    encode.publish_text(messages, job_dir(spark, "event_topic"))
    return messages


def _decoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_log.decode_event_log(tables.event_log(spark, data_dir))


def product_analytics_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the event log and write the product table from it."""
    return jobs.product_table_job(spark, _decoded_log(spark, data_dir), job_dir(spark, "products"))


def active_users_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the event log and write active users per minute."""
    return jobs.active_users_job(spark, _decoded_log(spark, data_dir), job_dir(spark, "active_users"))


def user_sessions_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the event log and write the session table keyed by session id."""
    return jobs.session_table_job(spark, _decoded_log(spark, data_dir), job_dir(spark, "sessions"))


def backfill_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the served product table from all stored events and swap it in whole."""
    return jobs.backfill_product_table(spark, tables.raw_events(spark, data_dir), job_dir(spark, "product_table"))


# --- sales and behaviour ------------------------------------------------------------------

def daily_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the events into the table of sales per day and category; the same ``root`` goes on with its table."""
    return sales.load_daily_sales(spark, tables.raw_events(spark, data_dir), root or job_dir(spark, "daily_sales"))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product visits that went from view to cart to purchase, per category."""
    return behaviour.conversion_funnel(tables.raw_events(spark, data_dir))


def revenue_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and revenue by the outside site that brought the visitor."""
    return behaviour.revenue_by_referrer(tables.raw_events(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first day come back on each later day."""
    return behaviour.user_retention(tables.raw_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same session, with their lift."""
    return behaviour.products_bought_together(tables.raw_events(spark, data_dir))


def purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order table: buyer, lines and total of every order."""
    return jobs.write_table(sales.purchase_orders(tables.raw_events(spark, data_dir)), job_dir(spark, "orders"), spark)


def product_catalog_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the events into the dated product catalogue; the same ``root`` goes on with its catalogue."""
    return catalog.load_catalog(spark, tables.raw_events(spark, data_dir), root or job_dir(spark, "catalog"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day, and over the 7 and 30 days that end with it."""
    return audience.rolling_active_users(tables.raw_events(spark, data_dir))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, buyers and revenue by device, system, browser and place, with all subtotals."""
    return audience.audience_breakdown(tables.raw_events(spark, data_dir))


# --- publishing the rollups ---------------------------------------------------------------

def _publish(spark: SparkSession, encoded: DataFrame, name: str) -> DataFrame:
    """Publish key/value records to a topic folder (one committed write) and return them as published."""
    return jobs.write_table(encoded, job_dir(spark, name), spark)


def publish_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode closed active-user windows as key/value records and publish them."""
    windows = lateness.active_users_late_drop(tables.raw_events(spark, data_dir))
    return _publish(spark, encode.active_user_records(windows), "active_users_topic")


def publish_product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode product rollup rows as key/value records keyed by product id and publish them."""
    products = rollups.product_analytics(tables.raw_events(spark, data_dir))
    return _publish(spark, encode.product_records(products), "product_topic")


def publish_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode session rows as key/value records keyed by session id and publish them."""
    sessions = rollups.user_sessions_latest(tables.raw_events(spark, data_dir))
    return _publish(spark, encode.session_records(sessions), "session_topic")


# --- output-topic records -----------------------------------------------------------------

def key_metrics_from_records(spark: SparkSession, data_dir: str, start=reports.DEFAULT_START,
                             end=reports.DEFAULT_END) -> DataFrame:
    rows = records.product_records(tables.sink_records(spark, data_dir))
    return reports.key_totals(rows.where(reports.in_range(start, end)))


def product_performance_from_records(spark: SparkSession, data_dir: str, start=reports.DEFAULT_START,
                                     end=reports.DEFAULT_END) -> DataFrame:
    rows = records.product_records(tables.sink_records(spark, data_dir))
    return reports.performance(rows.where(reports.in_range(start, end)))


def key_metrics_by_clock(spark: SparkSession, data_dir: str, first=clock.MONTH_START, last=clock.MONTH_END,
                         interval_seconds: int = clock.DEFAULT_INTERVAL) -> DataFrame:
    """The last 24 hours' totals as every refresh of the dashboard saw them, quiet periods included."""
    versions = records.published_product_totals(tables.sink_records(spark, data_dir))
    return clock.key_metrics_by_clock(versions, first, last, interval_seconds)


# --- upsert logs --------------------------------------------------------------------------

def latest_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored product versions into a keyed latest table and return it."""
    updates = tables.product_updates(spark, data_dir)
    schema = latest.latest_product_versions(updates).schema
    return jobs.upsert_versions(spark, updates, job_dir(spark, "latest_products"), ["product_id"], 1, schema)


def latest_session_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored session versions into a table keyed by session id and return it."""
    updates = tables.session_updates(spark, data_dir).where(F.col("session_id").isNotNull())
    schema = latest.latest_session_versions(updates).schema
    return jobs.upsert_versions(spark, updates, job_dir(spark, "latest_sessions"), ["session_id"], 1, schema)


def serving_conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conform_products(tables.product_updates(spark, data_dir))


def history_inflation_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.history_inflation_by_product(tables.product_updates(spark, data_dir))


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.out_of_order_versions(tables.product_updates(spark, data_dir))


def reconcile_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.reconcile_product_updates(tables.raw_events(spark, data_dir),
                                                 tables.product_updates(spark, data_dir))


# --- dashboard reports --------------------------------------------------------------------

def _updates(spark, data_dir):
    return tables.product_updates(spark, data_dir)


def key_metrics(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.key_metrics(_updates(spark, data_dir), start, end)


def key_metrics_history(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.key_metrics_history(_updates(spark, data_dir), start, end)


def key_metrics_presets(spark, data_dir, now=reports.DEFAULT_NOW):
    return reports.key_metrics_presets(_updates(spark, data_dir), now)


def key_metrics_custom_dates(spark, data_dir, first_date="2024-01-10", last_date="2024-01-12"):
    return reports.key_metrics_custom_dates(_updates(spark, data_dir), first_date, last_date)


def format_key_metrics(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.format_key_metrics(_updates(spark, data_dir), start, end)


def product_performance(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.product_performance(_updates(spark, data_dir), start, end)


def product_performance_history(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.product_performance_history(_updates(spark, data_dir), start, end)


def top_products(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.top_products(_updates(spark, data_dir), start, end)


def top_products_last_30_days(spark, data_dir, now=reports.DEFAULT_NOW):
    return reports.top_products_last_30_days(_updates(spark, data_dir), now)


def revenue_trend(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.revenue_trend(_updates(spark, data_dir), start, end)


def revenue_trend_history(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.revenue_trend_history(_updates(spark, data_dir), start, end)


def revenue_trend_capped(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.revenue_trend_capped(_updates(spark, data_dir), start, end)


def revenue_by_category(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.revenue_by_category(_updates(spark, data_dir), start, end)


def revenue_by_category_history(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.revenue_by_category_history(_updates(spark, data_dir), start, end)


def revenue_totals(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.revenue_totals(_updates(spark, data_dir), start, end)


def category_revenue_share(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.category_revenue_share(_updates(spark, data_dir), start, end)


def trend_time_labels(spark, data_dir, start=reports.DEFAULT_START, end=reports.DEFAULT_END):
    return reports.trend_time_labels(_updates(spark, data_dir), start, end)


# Equivalent SQL of the jobs that read the message log or the topic records.
def _over_decoded_log(sql: str) -> str:
    return f"WITH raw_events AS ({event_log.DECODE_EVENT_LOG_SQL}) SELECT * FROM ({sql})"


PRODUCT_ANALYTICS_FROM_LOG_SQL = _over_decoded_log(rollups.PRODUCT_ANALYTICS_SQL)
ACTIVE_USERS_FROM_LOG_SQL = _over_decoded_log(rollups.ACTIVE_USERS_PER_MINUTE_SQL)
USER_SESSIONS_FROM_LOG_SQL = _over_decoded_log(rollups.USER_SESSIONS_LATEST_SQL)
_SERVED_RANGE = "update_time BETWEEN TIMESTAMPTZ '2024-01-08 00:00:00+00' AND TIMESTAMPTZ '2024-01-14 23:59:59.999+00'"
KEY_METRICS_FROM_RECORDS_SQL = f"""
SELECT CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(cart_adds), 0) AS BIGINT) AS total_cart_adds,
       CAST(coalesce(sum(purchases), 0) AS BIGINT) AS total_purchases,
       coalesce(sum(revenue), 0.0) AS total_revenue
FROM ({records.PRODUCT_RECORDS_SQL}) WHERE {_SERVED_RANGE}
"""
PRODUCT_PERFORMANCE_FROM_RECORDS_SQL = reports._PERFORMANCE.format(
    source=f"({records.PRODUCT_RECORDS_SQL})", range=_SERVED_RANGE)
