"""Dashboard reports: hand-built latest and history tables, range edges, and equivalent SQL."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickpulse.operators import changelog, reports, rollups
from clickpulse.sources import tables
from tests.conftest import duck_for
from tests.helpers import assert_same, events_frame, rows_of, ts

DAY_START, DAY_END = ts("00:00:00"), ts("23:59:59.999")


@pytest.fixture(scope="module")
def latest_table(spark):
    """The golden rollup as a product table with one version per product."""
    products = rollups.product_analytics(events_frame(spark))
    return products.withColumn("seq", F.monotonically_increasing_id()).select("seq", *products.columns)


@pytest.fixture(scope="module")
def history_table(spark):
    """Every per-event version of the golden events, as an unkeyed serving table stores them."""
    return changelog.product_changelog(events_frame(spark))


def test_key_metrics_golden(latest_table, history_table):
    got = rows_of(reports.key_metrics(latest_table, DAY_START, DAY_END)).iloc[0]
    assert tuple(got) == (3, 1, 3, 45.5)
    got = rows_of(reports.key_metrics_history(history_table, DAY_START, DAY_END)).iloc[0]
    assert tuple(got) == (8, 4, 5, 105.5)


def test_key_metrics_empty_range_gives_zeros(latest_table):
    got = rows_of(reports.key_metrics(latest_table, ts("2030-01-01T00:00:00"), ts("2030-01-02T00:00:00")))
    assert len(got) == 1 and tuple(got.iloc[0]) == (0, 0, 0, 0.0)


def test_range_is_inclusive_at_both_ends(latest_table):
    # p1 was last updated at exactly 00:01:00.000
    edge = ts("00:01:00")
    assert rows_of(reports.key_metrics(latest_table, edge, edge)).iloc[0].total_views == 2
    assert rows_of(reports.key_metrics(latest_table, edge + dt.timedelta(milliseconds=1), DAY_END)).iloc[0].total_views == 1


def test_product_performance_golden(latest_table, history_table):
    got = rows_of(reports.product_performance(latest_table, DAY_START, DAY_END))
    assert list(got.product_name) == ["Lamp XL", "Atlas", "Ball"]
    rates = [(None if pd.isna(a) else a, None if pd.isna(b) else b) for a, b in zip(got.view_to_cart, got.cart_to_purchase)]
    assert rates == [(50.0, 100.0), (0.0, None), (None, None)]
    hist = rows_of(reports.product_performance_history(history_table, DAY_START, DAY_END))
    lamp = hist[hist.product_name == "Lamp"].iloc[0]
    assert (lamp.views, lamp.cart_adds, lamp.purchases, lamp.revenue, lamp.view_to_cart, lamp.cart_to_purchase) == (
        4, 3, 2, 60.0, 75.0, 66.7)


def test_revenue_trend_golden(latest_table, history_table):
    got = rows_of(reports.revenue_trend(latest_table, DAY_START, DAY_END))
    assert [(r.time_bucket.strftime("%H:%M"), r.revenue, r.record_count) for r in got.itertuples()] == [
        ("00:01", 40.0, 1), ("00:03", 5.5, 2)]
    got = rows_of(reports.revenue_trend_history(history_table, DAY_START, DAY_END))
    assert [(r.time_bucket.strftime("%H:%M"), r.revenue, r.record_count) for r in got.itertuples()] == [
        ("00:00", 0.0, 2), ("00:01", 100.0, 4), ("00:03", 5.5, 2)]


def test_revenue_by_category_golden(latest_table, history_table):
    got = rows_of(reports.revenue_by_category(latest_table, DAY_START, DAY_END))
    assert [tuple(r) for r in got.itertuples(index=False)] == [("Home", 40.0, 1), ("Books", 5.5, 1), ("Sports", 0.0, 1)]
    got = rows_of(reports.revenue_by_category_history(history_table, DAY_START, DAY_END))
    assert [tuple(r) for r in got.itertuples(index=False)] == [("Home", 100.0, 3), ("Books", 5.5, 1), ("Sports", 0.0, 1)]


def test_totals_shares_and_labels(latest_table):
    totals = rows_of(reports.revenue_totals(latest_table, DAY_START, DAY_END)).iloc[0]
    assert totals.trend_total == pytest.approx(45.5) and totals.category_total == pytest.approx(45.5)
    shares = rows_of(reports.category_revenue_share(latest_table, DAY_START, DAY_END))
    assert shares.share_pct.sum() == pytest.approx(100.0)
    labels = rows_of(reports.trend_time_labels(latest_table, DAY_START, DAY_END))
    assert list(labels.minute_label) == ["2024-01-01 00:01", "2024-01-01 00:03"]
    assert list(labels.second_label) == ["2024-01-01 00:01:00", "2024-01-01 00:03:00"]


def test_share_is_null_when_total_is_zero(spark):
    zero = spark.createDataFrame([(1, "a", "n", "c", 1, 1, 1, 0.0, ts("00:00:01"))],
                                 "seq long, product_id string, product_name string, product_category string, "
                                 "view_count long, cart_adds long, purchases long, revenue double, update_time timestamp")
    assert rows_of(reports.category_revenue_share(zero, DAY_START, DAY_END)).share_pct.isna().all()


def test_format_key_metrics(spark):
    versions = spark.createDataFrame(
        [(1, "a", "n", "c", 1234567, 0, 1000, 1234.5, ts("00:00:01")),
         (2, "b", "n", "c", 0, 0, 0, -2000.0, ts("00:00:02"))],
        "seq long, product_id string, product_name string, product_category string, view_count long, "
        "cart_adds long, purchases long, revenue double, update_time timestamp")
    got = rows_of(reports.format_key_metrics(versions, DAY_START, DAY_END)).iloc[0]
    assert tuple(got) == ("1,234,567", "0", "1,000", "$-765.50")


def test_latest_version_is_chosen_before_the_filter(spark):
    # made-up log: the newest version of p1 is outside the range, an older one inside
    versions = spark.createDataFrame(
        [(1, "p1", "n", "c", 5, 0, 0, 1.0, ts("00:00:01")), (2, "p1", "n", "c", 9, 0, 0, 2.0, ts("2024-02-01T00:00:00"))],
        "seq long, product_id string, product_name string, product_category string, view_count long, "
        "cart_adds long, purchases long, revenue double, update_time timestamp")
    assert rows_of(reports.key_metrics(versions, DAY_START, DAY_END)).iloc[0].total_views == 0


def test_presets_custom_dates_and_top(spark, sf001):
    updates = tables.product_updates(spark, sf001)
    presets = rows_of(reports.key_metrics_presets(updates))
    assert list(presets.preset) == ["last_24_hours", "last_7_days", "last_30_days"]
    for name in ("last_24_hours", "last_7_days", "last_30_days"):
        start, end = reports.preset_range(name)
        single = rows_of(reports.key_metrics(updates, start, end)).iloc[0]
        row = presets[presets.preset == name].iloc[0]
        assert (row.total_views, row.total_cart_adds, row.total_purchases) == (
            single.total_views, single.total_cart_adds, single.total_purchases)
        assert row.total_revenue == pytest.approx(single.total_revenue)
    custom = rows_of(reports.key_metrics_custom_dates(updates, "2024-01-10", "2024-01-12")).iloc[0]
    direct = rows_of(reports.key_metrics(updates, *reports.day_range("2024-01-10", "2024-01-12"))).iloc[0]
    assert custom.total_views == direct.total_views
    empty = rows_of(reports.key_metrics_custom_dates(updates, "2024-01-12", "2024-01-10")).iloc[0]
    assert empty.total_views == 0
    top = rows_of(reports.top_products_last_30_days(updates))
    perf = rows_of(reports.product_performance(updates, *reports.preset_range("last_30_days")))
    perf = perf.sort_values(["revenue", "product_name", "product_category"], ascending=[False, True, True])
    assert list(top["rank"]) == list(range(1, len(top) + 1)) and len(top) == min(10, len(perf))
    assert list(top.product_name) == list(perf.product_name[:10])


def test_capped_trend_keeps_ten_earliest(spark, sf001):
    updates = tables.product_updates(spark, sf001)
    full = rows_of(reports.revenue_trend_history(updates))
    capped = rows_of(reports.revenue_trend_capped(updates))
    assert list(capped.time_bucket) == list(full.time_bucket[:10])


@pytest.mark.parametrize("name,fn", [
    ("KEY_METRICS_SQL", reports.key_metrics),
    ("KEY_METRICS_HISTORY_SQL", reports.key_metrics_history),
    ("PRODUCT_PERFORMANCE_SQL", reports.product_performance),
    ("PRODUCT_PERFORMANCE_HISTORY_SQL", reports.product_performance_history),
    ("REVENUE_TREND_SQL", reports.revenue_trend),
    ("REVENUE_TREND_HISTORY_SQL", reports.revenue_trend_history),
    ("REVENUE_BY_CATEGORY_SQL", reports.revenue_by_category),
    ("REVENUE_BY_CATEGORY_HISTORY_SQL", reports.revenue_by_category_history),
    ("SERVING_CONFORM_PRODUCTS_SQL", reports.conform_products),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reports_match_equivalent_sql(spark, request, folder, name, fn):
    path = request.getfixturevalue(folder)
    expected = duck_for(path).execute(getattr(reports, name)).df()
    assert_same(fn(tables.product_updates(spark, path)), expected)


def test_performance_labels(latest_table):
    labels = rows_of(reports.performance_labels(reports.product_performance(latest_table, DAY_START, DAY_END)))
    lamp = labels[labels.product_name == "Lamp XL"].iloc[0]
    assert (lamp.views_text, lamp.revenue_text, lamp.view_to_cart_text, lamp.cart_to_purchase_text) == (
        "2", "$40.00", "50.0%", "100.0%")
    ball = labels[labels.product_name == "Ball"].iloc[0]
    assert ball.view_to_cart_text == ""
