"""The three rollups of the event stream: active users, products and sessions.

Each function takes a DataFrame of typed events (the ``raw_events`` schema)
and returns the rollup, so the same code serves backfills and, with the
streaming wrappers, continuous updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.functions.events import (ADD_TO_CART, PAGE_VIEW, PRODUCT_VIEW, PURCHASE,
                                         is_type, names_product, purchase_amount)
from clickpulse.functions.time import minute_floor, plus_one_minute, to_millis

# Sketch size of the approximate distinct count: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14


def timed_events(events: DataFrame, *columns: str) -> DataFrame:
    """Events with a known time, as (window_start, window_end, t, columns...)."""
    t = to_millis("event_timestamp")
    return (events.select(t.alias("t"), *columns)
                  .where(F.col("t").isNotNull())
                  .withColumn("window_start", minute_floor("t"))
                  .withColumn("window_end", plus_one_minute("window_start")))


def active_users_per_minute(events: DataFrame) -> DataFrame:
    """Exact distinct users per one-minute window of event time, over all event types.

    Spark plans the single distinct count as two aggregations: first by
    (window, user) with map-side combine, then by window, so a busy minute is
    spread over many tasks by user before it is counted.
    """
    return (timed_events(events, "user_id")
            .groupBy("window_start", "window_end")
            .agg(F.count_distinct("user_id").alias("active_users")))


def approx_active_users_per_minute(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per minute from mergeable HLL sketches.

    Each task keeps one small sketch per minute (sparse while a minute has few
    users), and sketches merge across tasks, so the cost does not grow with the
    number of distinct users.  Sketches ignore empty text, so ids get a prefix.
    """
    return (timed_events(events, "user_id")
            .groupBy("window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)).alias("active_users")))


def product_analytics(events: DataFrame) -> DataFrame:
    """Per-product rollup of every event that names a product.

    Counts are distinct event ids per type (a re-sent event counts once);
    revenue adds every purchase row, re-sends included; name and category are
    independent maxima; update_time is the latest event time.

    Plan: one aggregation by (product, type, event_id) removes re-sends, a
    second by product finishes the rollup.  Both combine map-side, so a product
    holding a large share of the events is pre-aggregated in every task before
    it is shuffled, and no row is replicated (three COUNT DISTINCTs would
    otherwise expand each row four times).
    """
    per_event = (events.where(names_product())
                 .select("product_id", "event_type", "event_id", "product_name", "product_category",
                         purchase_amount().alias("amount"), to_millis("event_timestamp").alias("t"))
                 .groupBy("product_id", "event_type", "event_id")
                 .agg(F.max("product_name").alias("product_name"),
                      F.max("product_category").alias("product_category"),
                      F.sum("amount").alias("amount"),
                      F.max("t").alias("t")))
    counted = F.col("event_id").isNotNull()
    return (per_event.groupBy("product_id")
            .agg(F.max("product_name").alias("product_name"),
                 F.max("product_category").alias("product_category"),
                 F.count_if(counted & is_type(PRODUCT_VIEW)).alias("view_count"),
                 F.count_if(counted & is_type(ADD_TO_CART)).alias("cart_adds"),
                 F.count_if(counted & is_type(PURCHASE)).alias("purchases"),
                 F.sum("amount").alias("revenue"),
                 F.max("t").alias("update_time"))
            .select(*schemas.PRODUCT_COLUMNS))


def session_groups(events: DataFrame) -> DataFrame:
    """Per (session_id, user_id) rollup plus ``last_seq``, the arrival of its latest row."""
    t = to_millis("event_timestamp")
    return (events.groupBy("session_id", "user_id")
            .agg(F.min(t).alias("session_start"),
                 F.max(t).alias("session_end"),
                 F.count_if(is_type(PAGE_VIEW)).alias("page_views"),
                 F.count_if(is_type(PRODUCT_VIEW)).alias("product_views"),
                 F.count_if(is_type(ADD_TO_CART)).alias("cart_adds"),
                 F.count_if(is_type(PURCHASE)).alias("purchases"),
                 F.sum(purchase_amount()).alias("total_spent"),
                 F.max("seq").alias("last_seq")))


def user_session_analytics(events: DataFrame) -> DataFrame:
    """Per-session rollup grouped by (session_id, user_id); NULLs form groups of their own.

    A session is the supplied id, not an inactivity gap.  Counts include
    re-sent rows.  One aggregation with map-side combine.
    """
    return session_groups(events).select(*schemas.SESSION_COLUMNS)


def latest_session_per_id(groups: DataFrame) -> DataFrame:
    """Keep, per non-NULL session_id, the group whose latest row arrived last."""
    cols = [c for c in schemas.SESSION_COLUMNS if c != "session_id"]
    return (groups.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.max_by(F.struct(*cols), "last_seq").alias("g"))
            .select("session_id", *[F.col(f"g.{c}").alias(c) for c in cols]))


def user_sessions_latest(events: DataFrame) -> DataFrame:
    """The session table as a sink keyed by session_id alone keeps it: the last writer wins."""
    return latest_session_per_id(session_groups(events))


ACTIVE_USERS_PER_MINUTE_SQL = """
SELECT to_timestamp(floor(epoch_ms(date_trunc('millisecond', event_timestamp)) / 60000) * 60) AS window_start,
       to_timestamp(floor(epoch_ms(date_trunc('millisecond', event_timestamp)) / 60000) * 60 + 60) AS window_end,
       count(DISTINCT user_id) AS active_users
FROM raw_events
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_ANALYTICS_SQL = """
SELECT product_id,
       max(product_name) AS product_name,
       max(product_category) AS product_category,
       count(DISTINCT CASE WHEN event_type = 'product_view' THEN event_id END) AS view_count,
       count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN event_id END) AS cart_adds,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases,
       sum(CASE WHEN event_type = 'purchase' THEN total_amount ELSE 0.0 END) AS revenue,
       max(date_trunc('millisecond', event_timestamp)) AS update_time
FROM raw_events
WHERE product_id IS NOT NULL
GROUP BY product_id
"""

USER_SESSION_ANALYTICS_SQL = """
SELECT session_id, user_id,
       min(date_trunc('millisecond', event_timestamp)) AS session_start,
       max(date_trunc('millisecond', event_timestamp)) AS session_end,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       sum(CASE WHEN event_type = 'purchase' THEN total_amount ELSE 0.0 END) AS total_spent
FROM raw_events
GROUP BY session_id, user_id
"""

USER_SESSIONS_LATEST_SQL = """
WITH g AS (
  SELECT session_id, user_id,
         min(date_trunc('millisecond', event_timestamp)) AS session_start,
         max(date_trunc('millisecond', event_timestamp)) AS session_end,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
         count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         sum(CASE WHEN event_type = 'purchase' THEN total_amount ELSE 0.0 END) AS total_spent,
         max(seq) AS last_seq
  FROM raw_events
  WHERE session_id IS NOT NULL
  GROUP BY session_id, user_id)
SELECT session_id, user_id, session_start, session_end, page_views, product_views, cart_adds,
       purchases, total_spent
FROM g
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY last_seq DESC) = 1
"""
