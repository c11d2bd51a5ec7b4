"""Who visits: active users over rolling days, and sessions and buyers by device, system, browser and place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import utc_date
from clickpulse.operators.sales import COUNTED_PURCHASES_SQL, first_purchases

#: Reported columns and the days, the reported one included, in which a user counts for them.
ROLLING_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
CLIENT = ["device_type", "os", "browser", "location"]


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Distinct users of each calendar day, of the 7 and of the 30 days that end with it.

    A user joins a count on an active day and leaves it when the days are over, or on the next
    active day, when they join again.  Sums of joins and leaves over the calendar are the
    distinct counts, so no row is repeated for every day that it counts in.
    """
    active = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    visits = (active.groupBy("user_id").agg(F.array_sort(F.collect_set(utc_date("event_timestamp"))).alias("day"))
              .select("day", F.slice("day", 2, F.greatest(F.size("day"), F.lit(1))).alias("next"))
              .select(F.explode(F.arrays_zip("day", "next")).alias("visit")).select("visit.*"))

    def change(day: Column, joined: dict[str, int]) -> Column:
        return F.struct(day.alias("activity_date"), *[F.lit(joined.get(name, 0)).alias(name) for name in ROLLING_DAYS])

    changes = [change(F.col("day"), dict.fromkeys(ROLLING_DAYS, 1))]
    changes += [change(F.least(F.date_add("day", days), "next"), {name: -1}) for name, days in ROLLING_DAYS.items()]
    by_day = (visits.select("day", F.explode(F.array(*changes)).alias("change")).groupBy("change.activity_date")
              .agg(*[F.sum(f"change.{name}").alias(name) for name in ROLLING_DAYS],
                   F.max("day").alias("last_day")))
    calendar = (by_day.agg(F.min("activity_date").alias("first"), F.max("last_day").alias("last")).where(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", "last")).alias("activity_date")))
    so_far = Window.orderBy("activity_date")  # one row for each day
    return (calendar.join(by_day, "activity_date", "left")
            .select("activity_date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in ROLLING_DAYS]))


def audience_breakdown(events: DataFrame) -> DataFrame:
    """Sessions, buying sessions and revenue for every combination of client facts, with all subtotals.

    Events are first added up for each session and its client facts.  Only those sums are then
    repeated for the sixteen groupings, in which a session counts once in each group.
    """
    client = [F.coalesce(F.nullif(F.lower(F.trim(name)), F.lit("")), F.lit("unknown")).alias(name) for name in CLIENT]
    seen = events.select("session_id", *client, F.lit(False).alias("bought"), F.lit(0.0).alias("amount"))
    sold = (first_purchases(events, ["session_id", *CLIENT, "total_amount"])
            .select("session_id", *client, F.lit(True).alias("bought"), F.coalesce("total_amount", F.lit(0.0)).alias("amount")))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("session_id", *CLIENT).agg(F.max("bought").alias("bought"), F.sum("amount").alias("amount"))

    groupings = [F.struct(*[F.when(F.lit(bool(chosen >> place & 1)), F.col(name)).alias(name) for place, name in enumerate(CLIENT)])
                 for chosen in range(1 << len(CLIENT))]
    repeated = (summed(seen.unionByName(sold)).select("session_id", "bought", "amount", F.explode(F.array(*groupings)).alias("group"))
                .select("session_id", "bought", "amount", "group.*"))
    in_session = F.col("session_id").isNotNull()
    return (summed(repeated).groupBy(*CLIENT)
            .agg(F.count("session_id").alias("sessions"), F.count_if(in_session & F.col("bought")).alias("buying_sessions"),
                 F.sum("amount").alias("revenue"))
            .withColumn("conversion_pct", F.try_divide("buying_sessions", "sessions") * 100))


ROLLING_ACTIVE_USERS_SQL = """
WITH visits AS (
  SELECT DISTINCT user_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day
  FROM raw_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM visits)
SELECT activity_date, count(DISTINCT user_id) FILTER (WHERE day = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (WHERE day > activity_date - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users
FROM calendar LEFT JOIN visits ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
"""

_CLIENT_SQL = ", ".join(f"coalesce(nullif(lower(trim({name}, ' ')), ''), 'unknown') AS {name}" for name in CLIENT)
AUDIENCE_BREAKDOWN_SQL = f"""
WITH facts AS (
  SELECT session_id, NULL AS buyer, 0.0 AS amount, {_CLIENT_SQL} FROM raw_events
  UNION ALL
  SELECT session_id, session_id, coalesce(total_amount, 0.0), {_CLIENT_SQL} FROM ({COUNTED_PURCHASES_SQL}))
SELECT device_type, os, browser, location, count(DISTINCT session_id) AS sessions, count(DISTINCT buyer) AS buying_sessions,
       sum(amount) AS revenue, count(DISTINCT buyer) / nullif(count(DISTINCT session_id), 0) * 100 AS conversion_pct
FROM facts GROUP BY CUBE (device_type, os, browser, location)
"""
