"""Totals over a moving time range at every tick of a clock, as a sweep over time.

A product version adds its totals to every refresh from the one that first sees it
to the one before it is replaced or falls out of the range.  So it is added once and
taken off once, and a running sum over the refreshes gives all their totals: the
work grows with versions plus refreshes, not with their product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import utc
from clickpulse.sources.records import PUBLISHED_PRODUCT_TOTALS_SQL

MONTH_START, MONTH_END = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
MIN_INTERVAL, MAX_INTERVAL, DEFAULT_INTERVAL = 5, 300, 30
COUNTS = {"view_count": "total_views", "cart_adds": "total_cart_adds", "purchases": "total_purchases"}


def _micros(moment: dt.datetime | str) -> int:
    return (utc(moment) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def key_metrics_by_clock(versions: DataFrame, first: dt.datetime | str = MONTH_START, last: dt.datetime | str = MONTH_END,
                         interval_seconds: int = DEFAULT_INTERVAL, range_hours: int = 24) -> DataFrame:
    """The four key totals at ``first`` and every ``interval_seconds`` after it until ``last``.

    ``versions`` has ``product_id``, ``seq``, ``published_at``, the totals and
    ``update_time`` (null for a deletion).  A refresh sees the version with the
    greatest ``seq`` published by then, and counts it if its ``update_time`` lies in
    the ``range_hours`` before the refresh, both ends included.  Quiet periods have
    rows too.  Amounts are added as decimals, so nothing is left over when they are
    taken off; one beyond 10^31 counts 0.

    Plan: versions are first reduced to the newest per product and refresh, map-side,
    so a product has at most as many rows as there are refreshes, however often it
    was published.
    """
    if not MIN_INTERVAL <= interval_seconds <= MAX_INTERVAL:
        raise ValueError(f"refresh interval must be {MIN_INTERVAL}-{MAX_INTERVAL} seconds")
    start, step = _micros(first), interval_seconds * 1_000_000
    ticks = (_micros(last) - start) // step + 1
    if ticks < 1:
        raise ValueError("the last refresh must not be before the first")

    def at_or_before(moment: Column) -> Column:
        """The number of the last refresh at or before ``moment``; negative before the first."""
        passed = F.unix_micros(moment) - start
        return ((passed - F.pmod(passed, F.lit(step))) / step).cast("long")

    def at_or_after(moment: Column) -> Column:
        return at_or_before(moment - F.expr("INTERVAL 1 MICROSECOND")) + 1

    sums = [*COUNTS, "amount"]
    amount = F.expr("coalesce(try_cast(revenue AS DECIMAL(38, 6)), 0)").alias("amount")
    seen = (versions.withColumn("seen", F.greatest(at_or_after(F.col("published_at")), F.lit(0))).where(F.col("seen") < ticks)
            .groupBy("product_id", "seen").agg(F.max_by(F.struct("seq", *COUNTS, amount, "update_time"), "seq").alias("v"))
            .select("product_id", "seen", "v.*"))
    in_order = Window.partitionBy("product_id").orderBy("seen")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    active = (seen.withColumn("newest", F.max("seq").over(earlier)).where("newest IS NULL OR seq > newest")
              .withColumn("replaced", F.coalesce(F.lead("seen").over(in_order), F.lit(ticks)))
              .withColumn("from", F.greatest("seen", at_or_after(F.col("update_time"))))
              .withColumn("until", F.least("replaced", at_or_before(F.col("update_time") + F.expr(f"INTERVAL {int(range_hours)} HOURS")) + 1))
              .where(F.col("update_time").isNotNull() & (F.col("from") < F.col("until"))))
    changes = (active.select(F.explode(F.array(F.struct(F.col("from").alias("tick"), *sums),
                                               F.struct(F.col("until").alias("tick"), *[(-F.col(name)).alias(name) for name in sums]))).alias("c"))
               .select("c.*").groupBy("tick").agg(*[F.sum(name).alias(name) for name in sums]))
    so_far = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)  # a row for each refresh, whatever the input's size
    totals = changes.sparkSession.range(ticks).withColumnRenamed("id", "tick").join(changes, "tick", "left").select(
        F.timestamp_micros(F.col("tick") * step + start).alias("refresh_time"),
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in sums])
    return totals.select("refresh_time", *[F.col(name).cast("long").alias(total) for name, total in COUNTS.items()],
                         F.round("amount", 2).cast("double").alias("total_revenue"))


# The same by definition: each refresh joined with the versions that it sees.
KEY_METRICS_BY_CLOCK_SQL = f"""
WITH versions AS ({PUBLISHED_PRODUCT_TOTALS_SQL}),
seen AS (
  SELECT *, min(published_at) OVER (PARTITION BY product_id ORDER BY seq DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS replaced_at
  FROM versions),
clock AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-01-31 00:00:00+00',
                                INTERVAL 30 SECONDS)) AS refresh_time),
counted AS (
  SELECT refresh_time, sum(view_count) AS v, sum(cart_adds) AS c, sum(purchases) AS p, sum(revenue) AS r
  FROM clock JOIN seen ON published_at <= refresh_time AND coalesce(replaced_at, TIMESTAMPTZ '9999-01-01 00:00:00+00') > refresh_time
  WHERE update_time BETWEEN refresh_time - INTERVAL 24 HOURS AND refresh_time
  GROUP BY refresh_time)
SELECT refresh_time, CAST(coalesce(v, 0) AS BIGINT) AS total_views, CAST(coalesce(c, 0) AS BIGINT) AS total_cart_adds,
       CAST(coalesce(p, 0) AS BIGINT) AS total_purchases, round(coalesce(r, 0.0), 2) AS total_revenue
FROM clock LEFT JOIN counted USING (refresh_time)
"""
