"""Dashboard reports over the product table.

Every report takes product versions (the ``product_updates`` schema) and an
inclusive time range on ``update_time`` -- the product's last-update time, not
event time, so matching rows carry lifetime totals.  On the *latest* reading
each product counts once, with its newest version chosen before the time
filter; on the *history* reading every stored version counts, as an unkeyed
serving table would add them up.

Reports return lazy DataFrames; sorting is part of the plan and the ten-row
cap of the served dashboard is an explicit ``limit``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.numbers import percent_rate
from clickpulse.functions.text import dollars, grouped_count, percent_text
from clickpulse.functions.time import minute_floor, minute_label, second_label, ts_literal, utc
from clickpulse.operators.latest import latest_product_versions

DEFAULT_START = dt.datetime(2024, 1, 8, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_END = dt.datetime(2024, 1, 14, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
DEFAULT_NOW = dt.datetime(2024, 1, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
# The dashboard's preset ranges: name and length in days.
PRESETS = [("last_24_hours", 1), ("last_7_days", 7), ("last_30_days", 30)]
# Rows the served dashboard returns for a query without LIMIT.
SERVED_ROW_CAP = 10
TOP_N = 10
NULL_TEXT = "null"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def in_range(start, end, column: str = "update_time"):
    """update_time BETWEEN start AND end, both inclusive; compares the bare column so it reaches the scan."""
    return F.col(column).between(ts_literal(start), ts_literal(end))


def in_range_partitioned(start, end, column: str = "update_time", date_column: str = "date"):
    """The range filter plus a predicate on the table's UTC date partitions.

    On a serving table partitioned by the date of its time column, the date
    predicate lets Spark skip whole partition folders before the row filter.
    """
    first, last = utc(start).date(), utc(end).date()
    return in_range(start, end, column) & F.col(date_column).between(F.lit(first), F.lit(last))


def day_range(first_date: dt.date | str, last_date: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """Widen two calendar dates to 00:00:00.000 of the first and 23:59:59.999 of the last (UTC)."""
    if isinstance(first_date, str):
        first_date = dt.date.fromisoformat(first_date)
    if isinstance(last_date, str):
        last_date = dt.date.fromisoformat(last_date)
    start = dt.datetime.combine(first_date, dt.time(0, 0), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last_date, dt.time(23, 59, 59, 999000), tzinfo=dt.timezone.utc)
    return start, end


def preset_range(preset: str, now=DEFAULT_NOW) -> tuple[dt.datetime, dt.datetime]:
    days = dict(PRESETS)[preset]
    now = utc(now)
    return now - dt.timedelta(days=days), now


def latest_in_range(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Newest version of each product (chosen before the filter), kept if last updated in range."""
    return latest_product_versions(updates).where(in_range(start, end))


def history_in_range(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every stored version last updated in range; the filter is pushed to the Parquet scan."""
    return updates.where(in_range(start, end))


def _zero(col: str, kind: str = "bigint"):
    return F.coalesce(F.col(col), F.lit(0).cast(kind))


def key_totals(versions: DataFrame) -> DataFrame:
    """Exactly one row of the four grand totals; zeros when no version is given."""
    return versions.agg(
        F.coalesce(F.sum(_zero("view_count")), F.lit(0).cast("bigint")).alias("total_views"),
        F.coalesce(F.sum(_zero("cart_adds")), F.lit(0).cast("bigint")).alias("total_cart_adds"),
        F.coalesce(F.sum(_zero("purchases")), F.lit(0).cast("bigint")).alias("total_purchases"),
        F.coalesce(F.sum(_zero("revenue", "double")), F.lit(0.0)).alias("total_revenue"))


def key_metrics(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Views, cart adds, purchases and revenue of products last updated in range (latest versions).

    Only numbers are needed, so each is picked by itself: a hash aggregate that
    reads no names.
    """
    columns = ("view_count", "cart_adds", "purchases", "revenue", "update_time")
    newest = (updates.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(*[F.max_by(column, "seq").alias(column) for column in columns]))
    return key_totals(newest.where(in_range(start, end)))


def key_metrics_history(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The four totals over every stored version in range, as an unkeyed table adds them up."""
    return key_totals(history_in_range(updates, start, end))


def key_metrics_custom_dates(updates: DataFrame, first_date="2024-01-10", last_date="2024-01-12") -> DataFrame:
    """Key totals for two calendar dates widened to whole days; empty when first > last."""
    start, end = day_range(first_date, last_date)
    return key_metrics(updates, start, end).select(
        ts_literal(start).alias("range_start"), ts_literal(end).alias("range_end"), "*")


def key_metrics_presets(updates: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Key totals for the last 24 hours, 7 days and 30 days up to ``now``: three rows.

    The latest versions are read once and all three ranges are summed in the
    same pass with conditional sums, then unpivoted.
    """
    latest = latest_product_versions(updates)
    sums = []
    for name, _ in PRESETS:
        start, end = preset_range(name, now)
        hit = in_range(start, end)
        for col, kind in (("view_count", "bigint"), ("cart_adds", "bigint"),
                          ("purchases", "bigint"), ("revenue", "double")):
            sums.append(F.coalesce(F.sum(F.when(hit, _zero(col, kind))), F.lit(0).cast(kind))
                        .alias(f"{name}__{col}"))
    wide = latest.agg(*sums)
    rows = []
    for name, _ in PRESETS:
        start, end = preset_range(name, now)
        rows.append(F.struct(F.lit(name).alias("preset"), ts_literal(start).alias("range_start"),
                             ts_literal(end).alias("range_end"),
                             F.col(f"{name}__view_count").alias("total_views"),
                             F.col(f"{name}__cart_adds").alias("total_cart_adds"),
                             F.col(f"{name}__purchases").alias("total_purchases"),
                             F.col(f"{name}__revenue").alias("total_revenue")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def performance(versions: DataFrame) -> DataFrame:
    """Totals and conversion rates per (product_name, product_category), best revenue first.

    NULL names become the text 'null' and different ids with the same name
    and category merge.  Rates are NULL on a zero divisor and may exceed 100.
    """
    grouped = (versions
               .select(F.coalesce("product_name", F.lit(NULL_TEXT)).alias("product_name"),
                       F.coalesce("product_category", F.lit(NULL_TEXT)).alias("product_category"),
                       _zero("view_count").alias("views"), _zero("cart_adds").alias("cart_adds"),
                       _zero("purchases").alias("purchases"), _zero("revenue", "double").alias("revenue"))
               .groupBy("product_name", "product_category")
               .agg(F.sum("views").alias("views"), F.sum("cart_adds").alias("cart_adds"),
                    F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")))
    return (grouped
            .withColumn("view_to_cart", percent_rate("cart_adds", "views"))
            .withColumn("cart_to_purchase", percent_rate("purchases", "cart_adds"))
            .orderBy(F.desc("revenue"), "product_name", "product_category"))


def _cap(df: DataFrame, limit: int | None) -> DataFrame:
    """An optional row cap after the sort, as a server applying a default LIMIT would."""
    return df if limit is None else df.limit(limit)


def product_performance(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                        limit: int | None = None) -> DataFrame:
    return _cap(performance(latest_in_range(updates, start, end)), limit)


def product_performance_history(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return performance(history_in_range(updates, start, end))


def top(performance_rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` groups by revenue (ties by name, then category) with rank 1..n.

    The ordered limit runs as a top-k per task (TakeOrderedAndProject), so no
    full sort happens; the rank is numbered on the at most ``n`` rows left.
    """
    order = [F.desc("revenue"), F.asc("product_name"), F.asc("product_category")]
    best = performance_rows.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_products(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = TOP_N) -> DataFrame:
    return top(product_performance(updates, start, end), n)


def top_products_last_30_days(updates: DataFrame, now=DEFAULT_NOW, n: int = TOP_N) -> DataFrame:
    start, end = preset_range("last_30_days", now)
    return top_products(updates, start, end, n)


def trend(versions: DataFrame) -> DataFrame:
    """Revenue and version count per minute of update_time, oldest minute first."""
    return (versions.select(minute_floor("update_time").alias("time_bucket"),
                            _zero("revenue", "double").alias("revenue"))
            .groupBy("time_bucket")
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("record_count"))
            .orderBy("time_bucket"))


def revenue_trend(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END, limit: int | None = None) -> DataFrame:
    return _cap(trend(latest_in_range(updates, start, end)), limit)


def revenue_trend_history(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return trend(history_in_range(updates, start, end))


def revenue_trend_capped(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                         cap: int = SERVED_ROW_CAP) -> DataFrame:
    """The trend as the dashboard serves it: history reading, ten earliest minutes only."""
    return revenue_trend_history(updates, start, end).limit(cap)


def by_category(versions: DataFrame) -> DataFrame:
    """Revenue and purchases per category (NULL as 'null'), best revenue first."""
    return (versions.select(F.coalesce("product_category", F.lit(NULL_TEXT)).alias("product_category"),
                            _zero("revenue", "double").alias("revenue"), _zero("purchases").alias("purchases"))
            .groupBy("product_category")
            .agg(F.sum("revenue").alias("revenue"), F.sum("purchases").alias("purchases"))
            .orderBy(F.desc("revenue"), "product_category"))


def revenue_by_category(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                        limit: int | None = None) -> DataFrame:
    return _cap(by_category(latest_in_range(updates, start, end)), limit)


def revenue_by_category_history(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return by_category(history_in_range(updates, start, end))


def revenue_totals(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END, limit: int | None = None) -> DataFrame:
    """Totals shown in the chart titles: the sums of the trend rows and of the category rows.

    The two small results are tagged and summed in one aggregate (no join).
    With ``limit`` the totals cover only the capped rows, as the served charts do.
    """
    trend_rows = revenue_trend(updates, start, end, limit).select(F.lit("trend").alias("chart"), "revenue")
    category_rows = revenue_by_category(updates, start, end, limit).select(F.lit("category").alias("chart"), "revenue")
    both = trend_rows.unionByName(category_rows)
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("chart") == "trend", F.col("revenue"))), F.lit(0.0)).alias("trend_total"),
        F.coalesce(F.sum(F.when(F.col("chart") == "category", F.col("revenue"))), F.lit(0.0)).alias("category_total"))


def category_revenue_share(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                           limit: int | None = None) -> DataFrame:
    """Each category's percentage of revenue in range; NULL shares when the total is 0.

    The window runs over the per-category result only (one row per category).
    """
    cats = revenue_by_category(updates, start, end, limit)
    total = F.sum("revenue").over(Window.partitionBy())
    return (cats.withColumn("share_pct", F.try_divide(F.col("revenue"), F.when(total != 0, total)) * F.lit(100.0))
                .orderBy(F.desc("revenue"), "product_category"))


def format_key_metrics(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The key totals as report strings: '1,234' counts and a '$1,234.50' revenue."""
    return key_metrics(updates, start, end).select(
        grouped_count("total_views").alias("views_text"),
        grouped_count("total_cart_adds").alias("cart_adds_text"),
        grouped_count("total_purchases").alias("purchases_text"),
        dollars("total_revenue").alias("revenue_text"))


def performance_labels(performance_rows: DataFrame) -> DataFrame:
    """Product performance as the table shown to users: grouped counts, dollars and '12.3%' rates.

    A rate without a divisor is shown as an empty text.
    """
    return performance_rows.select(
        "product_name", "product_category",
        grouped_count("views").alias("views_text"), grouped_count("cart_adds").alias("cart_adds_text"),
        grouped_count("purchases").alias("purchases_text"), dollars("revenue").alias("revenue_text"),
        F.coalesce(percent_text("view_to_cart"), F.lit("")).alias("view_to_cart_text"),
        F.coalesce(percent_text("cart_to_purchase"), F.lit("")).alias("cart_to_purchase_text"))


def trend_time_labels(updates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Minute and second labels of every revenue-trend minute."""
    return revenue_trend(updates, start, end).select(
        "time_bucket", minute_label("time_bucket").alias("minute_label"),
        second_label("time_bucket").alias("second_label"))


def conform_products(versions: DataFrame) -> DataFrame:
    """Cast product versions to the serving schema: NULL metrics 0, NULL texts 'null'."""
    return versions.select(
        "seq",
        *[F.coalesce(c, F.lit(NULL_TEXT)).alias(c) for c in ("product_id", "product_name", "product_category")],
        *[_zero(c).alias(c) for c in ("view_count", "cart_adds", "purchases")],
        _zero("revenue", "double").alias("revenue"), "update_time")


def conform_sessions(versions: DataFrame) -> DataFrame:
    """Cast session versions to the serving schema: NULL metrics 0, NULL ids 'null'."""
    return versions.select(
        "seq",
        *[F.coalesce(c, F.lit(NULL_TEXT)).alias(c) for c in ("session_id", "user_id")],
        "session_start", "session_end",
        *[_zero(c).alias(c) for c in ("page_views", "product_views", "cart_adds", "purchases")],
        _zero("total_spent", "double").alias("total_spent"))


# Equivalent SQL over the product_updates view for the default range.
_RANGE = "update_time BETWEEN TIMESTAMPTZ '2024-01-08 00:00:00.000+00' AND TIMESTAMPTZ '2024-01-14 23:59:59.999+00'"
_LATEST = "(SELECT * FROM product_updates QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)"

KEY_METRICS_SQL = f"""
SELECT CAST(coalesce(sum(coalesce(view_count, 0)), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(coalesce(cart_adds, 0)), 0) AS BIGINT) AS total_cart_adds,
       CAST(coalesce(sum(coalesce(purchases, 0)), 0) AS BIGINT) AS total_purchases,
       coalesce(sum(coalesce(revenue, 0.0)), 0.0) AS total_revenue
FROM {_LATEST} WHERE {_RANGE}
"""

KEY_METRICS_HISTORY_SQL = f"""
SELECT CAST(coalesce(sum(coalesce(view_count, 0)), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(coalesce(cart_adds, 0)), 0) AS BIGINT) AS total_cart_adds,
       CAST(coalesce(sum(coalesce(purchases, 0)), 0) AS BIGINT) AS total_purchases,
       coalesce(sum(coalesce(revenue, 0.0)), 0.0) AS total_revenue
FROM product_updates WHERE {_RANGE}
"""

_PERFORMANCE = """
SELECT coalesce(product_name, 'null') AS product_name, coalesce(product_category, 'null') AS product_category,
       CAST(sum(coalesce(view_count, 0)) AS BIGINT) AS views,
       CAST(sum(coalesce(cart_adds, 0)) AS BIGINT) AS cart_adds,
       CAST(sum(coalesce(purchases, 0)) AS BIGINT) AS purchases,
       sum(coalesce(revenue, 0.0)) AS revenue,
       CASE WHEN sum(coalesce(view_count, 0)) = 0 THEN NULL
            ELSE round_even(sum(coalesce(cart_adds, 0)) / sum(coalesce(view_count, 0)) * 100, 1) END AS view_to_cart,
       CASE WHEN sum(coalesce(cart_adds, 0)) = 0 THEN NULL
            ELSE round_even(sum(coalesce(purchases, 0)) / sum(coalesce(cart_adds, 0)) * 100, 1) END AS cart_to_purchase
FROM {source} WHERE {range}
GROUP BY 1, 2
"""
PRODUCT_PERFORMANCE_SQL = _PERFORMANCE.format(source=_LATEST, range=_RANGE)
PRODUCT_PERFORMANCE_HISTORY_SQL = _PERFORMANCE.format(source="product_updates", range=_RANGE)

_TREND = """
SELECT to_timestamp(floor(epoch_ms(update_time) / 60000) * 60) AS time_bucket,
       sum(coalesce(revenue, 0.0)) AS revenue, count(*) AS record_count
FROM {source} WHERE {range}
GROUP BY 1
"""
REVENUE_TREND_SQL = _TREND.format(source=_LATEST, range=_RANGE)
REVENUE_TREND_HISTORY_SQL = _TREND.format(source="product_updates", range=_RANGE)

_CATEGORY = """
SELECT coalesce(product_category, 'null') AS product_category, sum(coalesce(revenue, 0.0)) AS revenue,
       CAST(sum(coalesce(purchases, 0)) AS BIGINT) AS purchases
FROM {source} WHERE {range}
GROUP BY 1
"""
REVENUE_BY_CATEGORY_SQL = _CATEGORY.format(source=_LATEST, range=_RANGE)
REVENUE_BY_CATEGORY_HISTORY_SQL = _CATEGORY.format(source="product_updates", range=_RANGE)

SERVING_CONFORM_PRODUCTS_SQL = """
SELECT seq, coalesce(product_id, 'null') AS product_id, coalesce(product_name, 'null') AS product_name,
       coalesce(product_category, 'null') AS product_category, coalesce(view_count, 0) AS view_count,
       coalesce(cart_adds, 0) AS cart_adds, coalesce(purchases, 0) AS purchases,
       coalesce(revenue, 0.0) AS revenue, update_time
FROM product_updates
"""

_TOTALS = """CAST(coalesce(sum(coalesce(view_count, 0)), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(coalesce(cart_adds, 0)), 0) AS BIGINT) AS total_cart_adds,
       CAST(coalesce(sum(coalesce(purchases, 0)), 0) AS BIGINT) AS total_purchases,
       coalesce(sum(coalesce(revenue, 0.0)), 0.0) AS total_revenue"""


def _between(start: str, end: str) -> str:
    return f"update_time BETWEEN TIMESTAMPTZ '{start}+00' AND TIMESTAMPTZ '{end}+00'"


KEY_METRICS_PRESETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS preset, TIMESTAMPTZ '{start}+00' AS range_start, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS range_end, "
    f"{_TOTALS} FROM {_LATEST} WHERE {_between(start, '2024-01-31 00:00:00')}"
    for name, start in [("last_24_hours", "2024-01-30 00:00:00"), ("last_7_days", "2024-01-24 00:00:00"),
                        ("last_30_days", "2024-01-01 00:00:00")])

KEY_METRICS_CUSTOM_DATES_SQL = f"""
SELECT TIMESTAMPTZ '2024-01-10 00:00:00+00' AS range_start, TIMESTAMPTZ '2024-01-12 23:59:59.999+00' AS range_end,
       {_TOTALS}
FROM {_LATEST} WHERE {_between('2024-01-10 00:00:00', '2024-01-12 23:59:59.999')}
"""

_TOP = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name, product_category) AS INTEGER) AS rank, *
FROM ({performance})
ORDER BY rank LIMIT 10
"""
TOP_PRODUCTS_SQL = _TOP.format(performance=PRODUCT_PERFORMANCE_SQL)
TOP_PRODUCTS_LAST_30_DAYS_SQL = _TOP.format(performance=_PERFORMANCE.format(
    source=_LATEST, range=_between("2024-01-01 00:00:00", "2024-01-31 00:00:00")))

REVENUE_TREND_CAPPED_SQL = f"SELECT * FROM ({REVENUE_TREND_HISTORY_SQL}) ORDER BY time_bucket LIMIT 10"

REVENUE_TOTALS_SQL = f"""
SELECT coalesce((SELECT sum(revenue) FROM ({REVENUE_TREND_SQL})), 0.0) AS trend_total,
       coalesce((SELECT sum(revenue) FROM ({REVENUE_BY_CATEGORY_SQL})), 0.0) AS category_total
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) * 100 AS share_pct FROM ({REVENUE_BY_CATEGORY_SQL})
"""

TREND_TIME_LABELS_SQL = f"""
SELECT time_bucket, strftime(time_bucket AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS minute_label,
       strftime(time_bucket AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS second_label
FROM ({REVENUE_TREND_SQL})
"""

FORMAT_KEY_METRICS_SQL = f"""
SELECT format('{{:,}}', total_views) AS views_text, format('{{:,}}', total_cart_adds) AS cart_adds_text,
       format('{{:,}}', total_purchases) AS purchases_text, '$' || format('{{:,.2f}}', total_revenue) AS revenue_text
FROM ({KEY_METRICS_SQL})
"""
