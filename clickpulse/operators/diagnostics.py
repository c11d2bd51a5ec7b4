"""Diagnostics of the rollups and their upsert logs.

They explain the gaps between what the dashboard shows and what happened:
names shared by several products, totals inflated by adding every stored
version, replays that arrive after larger totals, and served versions that
disagree with a fresh rollup of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.arrival import Running, running_totals
from clickpulse.operators.latest import latest_product_versions
from clickpulse.operators.rollups import product_analytics

REVENUE_TOLERANCE = 0.005


def product_name_collisions(events: DataFrame) -> DataFrame:
    """(name, category) pairs held by two or more product ids in the product rollup."""
    return (product_analytics(events)
            .groupBy("product_name", "product_category")
            .agg(F.count(F.lit(1)).alias("product_ids"), F.sum("view_count").alias("views"),
                 F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue"))
            .where(F.col("product_ids") >= 2))


def history_inflation_by_product(updates: DataFrame) -> DataFrame:
    """Per product: versions stored, latest views and revenue, and their sums over every version."""
    revenue = F.coalesce("revenue", F.lit(0.0))
    return (updates.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.max_by("view_count", "seq").alias("latest_views"),
                 F.sum("view_count").alias("history_views"),
                 F.max_by(revenue, "seq").alias("latest_revenue"),
                 F.sum(revenue).alias("history_revenue")))


def out_of_order_versions(updates: DataFrame, **block_options) -> DataFrame:
    """Versions that arrived after an earlier version of the same product with a larger count.

    The greatest earlier counts come from the blocked arrival-order scan, so a
    product with a large share of the versions is not sorted in one task.
    """
    specs = [Running("views", "max", F.col("view_count")),
             Running("carts", "max", F.col("cart_adds")),
             Running("buys", "max", F.col("purchases"))]
    scanned = running_totals(updates.select("seq", "product_id", "view_count", "cart_adds", "purchases"),
                             ["product_id"], specs, carry=["view_count", "cart_adds", "purchases"], **block_options)
    out = scanned.select(
        "seq", "product_id", "view_count", "cart_adds", "purchases",
        F.col("views__before").alias("max_earlier_views"),
        F.col("carts__before").alias("max_earlier_cart_adds"),
        F.col("buys__before").alias("max_earlier_purchases"))
    return out.where((F.col("max_earlier_views") > F.col("view_count"))
                     | (F.col("max_earlier_cart_adds") > F.col("cart_adds"))
                     | (F.col("max_earlier_purchases") > F.col("purchases")))


def reconcile_product_updates(events: DataFrame, updates: DataFrame,
                              tolerance: float = REVENUE_TOLERANCE) -> DataFrame:
    """Products where a fresh rollup of the events and the served latest versions disagree.

    Both sides have one row per product and come out of aggregations keyed by
    product_id, so the full outer join reuses that partitioning.
    """
    left = product_analytics(events).select(
        "product_id", F.lit(True).alias("in_events"), F.col("view_count").alias("events_views"),
        F.col("cart_adds").alias("events_cart_adds"), F.col("purchases").alias("events_purchases"),
        F.col("revenue").alias("events_revenue"))
    right = latest_product_versions(updates).select(
        "product_id", F.lit(True).alias("in_updates"), F.col("view_count").alias("updates_views"),
        F.col("cart_adds").alias("updates_cart_adds"), F.col("purchases").alias("updates_purchases"),
        F.col("revenue").alias("updates_revenue"))
    both = left.join(right, on="product_id", how="full_outer")
    in_e = F.coalesce("in_events", F.lit(False))
    in_u = F.coalesce("in_updates", F.lit(False))

    def differs(a, b):
        return ~F.col(a).eqNullSafe(F.col(b))

    revenue_differs = (F.col("events_revenue").isNull() != F.col("updates_revenue").isNull()) | (
        F.abs(F.col("events_revenue") - F.col("updates_revenue")) > tolerance)
    mismatch = (~in_e | ~in_u | differs("events_views", "updates_views")
                | differs("events_cart_adds", "updates_cart_adds")
                | differs("events_purchases", "updates_purchases")
                | F.coalesce(revenue_differs, F.lit(False)))
    return both.where(mismatch).select(
        "product_id", in_e.alias("in_events"), in_u.alias("in_updates"),
        "events_views", "updates_views", "events_cart_adds", "updates_cart_adds",
        "events_purchases", "updates_purchases", "events_revenue", "updates_revenue")


HISTORY_INFLATION_BY_PRODUCT_SQL = """
SELECT product_id, count(*) AS versions, arg_max(view_count, seq) AS latest_views,
       CAST(sum(view_count) AS BIGINT) AS history_views,
       arg_max(coalesce(revenue, 0.0), seq) AS latest_revenue, sum(coalesce(revenue, 0.0)) AS history_revenue
FROM product_updates GROUP BY product_id
"""

OUT_OF_ORDER_VERSIONS_SQL = """
SELECT * FROM (
  SELECT seq, product_id, view_count, cart_adds, purchases,
         max(view_count) OVER w AS max_earlier_views,
         max(cart_adds) OVER w AS max_earlier_cart_adds,
         max(purchases) OVER w AS max_earlier_purchases
  FROM product_updates
  WINDOW w AS (PARTITION BY product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE max_earlier_views > view_count OR max_earlier_cart_adds > cart_adds OR max_earlier_purchases > purchases
"""
