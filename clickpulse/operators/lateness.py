"""Event-time lateness as the one-minute active-user window sees it.

The streaming job keeps a watermark of (greatest event time seen so far - 5 s)
and drops an event whose one-minute window has already closed.  Replayed in
batch over the stored log, the watermark before a row is the greatest time
among rows with a smaller seq; the running maximum over all rows comes from
``arrival.running_totals`` with no key, which cuts the seq axis into blocks
so the scan is spread over many tasks and only one value per block is
broadcast (at most ``MAX_BLOCKS`` rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.time import MINUTE_MS, plus_one_minute, to_millis
from clickpulse.operators.arrival import Running, running_totals

WATERMARK_DELAY_MS = 5_000


def late_flags(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, *columns: str, **block_options) -> DataFrame:
    """Timed rows with window_start, ``late`` and ``delay_ms`` (how far behind the newest earlier time).

    A row is late when its window's end minus 1 ms is at or before the
    watermark left by the rows that arrived before it.  Late rows still raise
    the watermark.  Rows without a time are left out.
    """
    rows = (events.select("seq", to_millis("event_timestamp").alias("t"), *columns)
                  .where(F.col("t").isNotNull())
                  .withColumn("_ms", F.unix_millis("t")))
    flagged = running_totals(rows, [], [Running("_max_ms", "max", F.col("_ms"))],
                             carry=["t", "_ms", *columns], **block_options)
    prev_max = F.col("_max_ms__before")
    window_ms = F.floor(F.col("_ms") / MINUTE_MS) * MINUTE_MS
    late = prev_max.isNotNull() & (window_ms + MINUTE_MS - 1 <= prev_max - delay_ms)
    return flagged.select(
        "seq", "t", *columns,
        F.timestamp_millis(window_ms).alias("window_start"),
        F.coalesce(late, F.lit(False)).alias("late"),
        (prev_max - F.col("_ms")).alias("delay_ms"))


def active_users_late_drop(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, **block_options) -> DataFrame:
    """Active users per minute after dropping the rows the watermark rejects."""
    kept = late_flags(events, delay_ms, "user_id", **block_options).where(~F.col("late"))
    return (kept.groupBy("window_start")
                .agg(F.count_distinct("user_id").alias("active_users"))
                .select("window_start", (plus_one_minute("window_start")).alias("window_end"), "active_users"))


def late_event_report(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, **block_options) -> DataFrame:
    """Per minute of event time: events, late events and the largest delay of a late one (ms)."""
    flagged = late_flags(events, delay_ms, **block_options)
    return (flagged.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if("late").alias("late_events"),
                 F.max(F.when(F.col("late"), F.col("delay_ms"))).alias("max_delay_ms")))


_LATE_ROWS = """
WITH r AS (
  SELECT seq, user_id, date_trunc('millisecond', event_timestamp) AS t,
         epoch_ms(date_trunc('millisecond', event_timestamp)) AS ms
  FROM raw_events WHERE event_timestamp IS NOT NULL),
f AS (
  SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
         floor(ms / 60000) * 60000 AS wms
  FROM r),
l AS (
  SELECT *, coalesce(prev_max IS NOT NULL AND wms + 59999 <= prev_max - 5000, false) AS late FROM f)
"""

ACTIVE_USERS_LATE_DROP_SQL = _LATE_ROWS + """
SELECT to_timestamp(wms / 1000) AS window_start, to_timestamp(wms / 1000 + 60) AS window_end,
       count(DISTINCT user_id) AS active_users
FROM l WHERE NOT late GROUP BY wms
"""

LATE_EVENT_REPORT_SQL = _LATE_ROWS + """
SELECT to_timestamp(wms / 1000) AS window_start, count(*) AS events, count(*) FILTER (WHERE late) AS late_events,
       CAST(max(CASE WHEN late THEN prev_max - ms END) AS BIGINT) AS max_delay_ms
FROM l GROUP BY wms
"""
