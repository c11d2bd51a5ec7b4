"""Decoders, log-based rollups, served records and report variants against their equivalent SQL."""

import pytest

from clickpulse.operators import audience, behaviour, catalog, reports, rollups, sales
from clickpulse.plans import batch
from clickpulse.sources import event_log, records, tables
from tests.conftest import duck_for
from tests.helpers import assert_same

FOLDERS = ["sf001", "odd_dir"]


def decoded(spark, path):
    return event_log.decode_event_log(tables.event_log(spark, path))


CASES = [
    (event_log.DECODE_EVENT_LOG_SQL, lambda spark, path: decoded(spark, path)),
    (batch.PRODUCT_ANALYTICS_FROM_LOG_SQL, lambda spark, path: rollups.product_analytics(decoded(spark, path))),
    (batch.ACTIVE_USERS_FROM_LOG_SQL, lambda spark, path: rollups.active_users_per_minute(decoded(spark, path))),
    (batch.USER_SESSIONS_FROM_LOG_SQL, lambda spark, path: rollups.user_sessions_latest(decoded(spark, path))),
    (records.PRODUCT_RECORDS_SQL, lambda spark, path: records.product_records(tables.sink_records(spark, path))),
    (records.SESSION_RECORDS_SQL, lambda spark, path: records.session_records(tables.sink_records(spark, path))),
    (records.ACTIVE_USER_RECORDS_SQL,
     lambda spark, path: records.active_user_records(tables.sink_records(spark, path))),
    (records.LATEST_PRODUCTS_FROM_RECORDS_SQL,
     lambda spark, path: records.latest_products_from_records(tables.sink_records(spark, path))),
    (records.LATEST_SESSIONS_FROM_RECORDS_SQL,
     lambda spark, path: records.latest_sessions_from_records(tables.sink_records(spark, path))),
    (records.LATEST_ACTIVE_USER_WINDOWS_SQL,
     lambda spark, path: records.latest_active_user_windows(tables.sink_records(spark, path))),
    (batch.KEY_METRICS_FROM_RECORDS_SQL, batch.key_metrics_from_records),
    (batch.PRODUCT_PERFORMANCE_FROM_RECORDS_SQL, batch.product_performance_from_records),
    (reports.KEY_METRICS_PRESETS_SQL, batch.key_metrics_presets),
    (reports.KEY_METRICS_CUSTOM_DATES_SQL, batch.key_metrics_custom_dates),
    (reports.TOP_PRODUCTS_SQL, batch.top_products),
    (reports.TOP_PRODUCTS_LAST_30_DAYS_SQL, batch.top_products_last_30_days),
    (reports.REVENUE_TREND_CAPPED_SQL, batch.revenue_trend_capped),
    (reports.REVENUE_TOTALS_SQL, batch.revenue_totals),
    (reports.CATEGORY_REVENUE_SHARE_SQL, batch.category_revenue_share),
    (reports.TREND_TIME_LABELS_SQL, batch.trend_time_labels),
    (reports.FORMAT_KEY_METRICS_SQL, batch.format_key_metrics),
    (sales.DAILY_SALES_SQL, batch.daily_sales),
    (behaviour.CONVERSION_FUNNEL_SQL, batch.conversion_funnel),
    (behaviour.REVENUE_BY_REFERRER_SQL, batch.revenue_by_referrer),
    (behaviour.USER_RETENTION_SQL, batch.user_retention),
    (behaviour.PRODUCTS_BOUGHT_TOGETHER_SQL, batch.products_bought_together),
    (sales.PURCHASE_ORDERS_SQL, batch.purchase_orders),
    (catalog.PRODUCT_CATALOG_HISTORY_SQL, batch.product_catalog_history),
    (audience.ROLLING_ACTIVE_USERS_SQL, batch.rolling_active_users),
    (audience.AUDIENCE_BREAKDOWN_SQL, batch.audience_breakdown),
]


@pytest.mark.parametrize("sql,query", CASES, ids=[f"case{i}" for i in range(len(CASES))])
@pytest.mark.parametrize("folder", FOLDERS)
def test_query_matches_equivalent_sql(spark, request, folder, sql, query):
    path = request.getfixturevalue(folder)
    expected = duck_for(path).execute(sql).df()
    got = query(spark, path)
    assert_same(got, expected[list(got.columns)])
