"""Event quality checks: the producer contract, line totals, re-sends and traffic mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse import schemas
from clickpulse.functions.events import (ADD_TO_CART, EVENT_TYPES, PAGE_VIEW, PRODUCT_VIEW, PURCHASE,
                                         is_type)
from clickpulse.functions.numbers import line_total
from clickpulse.functions.time import to_millis, utc_date

# Fields every event needs, and the extra fields each event type needs (presence only).
BASE_REQUIRED = ["event_id", "event_timestamp", "user_id", "session_id", "device_type", "os", "browser", "location"]
PRODUCT_FIELDS = ["product_id", "product_name", "product_category", "price"]
TYPE_REQUIRED = {
    PAGE_VIEW: ["page_url"],
    PRODUCT_VIEW: PRODUCT_FIELDS,
    ADD_TO_CART: PRODUCT_FIELDS + ["quantity"],
    PURCHASE: PRODUCT_FIELDS + ["quantity", "total_amount", "order_id"],
}
UNKNOWN_TYPE = "unknown_event_type"
AMOUNT_TOLERANCE = 0.005


def violations(events: DataFrame):
    """Sorted array of contract violations of each row: missing fields and an unknown type."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in BASE_REQUIRED]
    known = F.col("event_type").isin(*EVENT_TYPES)
    checks.append(F.when(~F.coalesce(known, F.lit(False)), F.lit(UNKNOWN_TYPE)))
    for event_type, fields in TYPE_REQUIRED.items():
        for c in fields:
            checks.append(F.when(is_type(event_type) & F.col(c).isNull(), F.lit(f"missing:{c}")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate(events: DataFrame) -> DataFrame:
    """Every event with ``valid`` and ``violations`` added."""
    v = violations(events)
    return events.withColumn("violations", v).withColumn("valid", F.size("violations") == 0)


def validate_events(events: DataFrame) -> DataFrame:
    """(seq, event_type, valid, violations) for every row; re-sent events are checked each time."""
    return validate(events).select("seq", "event_type", "valid", "violations")


def validated_schema(events_schema: T.StructType) -> T.StructType:
    """Events plus their violations and the ``valid`` flag the validated table is partitioned by."""
    return T.StructType(events_schema.fields + [T.StructField("violations", T.ArrayType(T.StringType())),
                                                T.StructField("valid", T.BooleanType())])


def split_valid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean events, quarantined events with their violations)."""
    checked = validate(events)
    clean = checked.where("valid").select(*events.columns)
    quarantine = checked.where(~F.col("valid")).select(*events.columns, "violations")
    return clean, quarantine


def project_basic_events(events: DataFrame) -> DataFrame:
    """seq and the nine common columns of every event, time cut to milliseconds."""
    cols = [to_millis("event_timestamp").alias("event_timestamp") if c == "event_timestamp" else F.col(c)
            for c in schemas.COMMON_FIELDS]
    return events.select("seq", *cols)


def purchase_amount_audit(events: DataFrame, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Purchases whose total_amount is missing or differs from price x quantity to cents."""
    expected = line_total("price", "quantity")
    return (events.where(is_type(PURCHASE))
            .select("seq", "event_id", "price", "quantity", "total_amount", expected.alias("expected_total"))
            .where(F.col("total_amount").isNull() | F.col("expected_total").isNull()
                   | (F.abs(F.col("total_amount") - F.col("expected_total")) > tolerance)))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids seen in two or more rows, with copies, first and last seq and the first row's type.

    Two aggregations with map-side combine (by id and type, then by id), so a
    heavily re-sent id is combined in every task rather than gathered whole.
    """
    per_type = (events.where(F.col("event_id").isNotNull())
                .groupBy("event_id", "event_type")
                .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")))
    return (per_type.groupBy("event_id")
            .agg(F.sum("n").alias("copies"), F.min("lo").alias("first_seq"), F.max("hi").alias("last_seq"),
                 F.min_by("event_type", "lo").alias("event_type"),
                 F.count("event_type").alias("distinct_types"))
            .where(F.col("copies") >= 2))


def session_user_conflicts(events: DataFrame) -> DataFrame:
    """Session ids carried by two or more distinct users."""
    t = to_millis("event_timestamp")
    return (events.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"),
                 F.min(t).alias("first_time"), F.max(t).alias("last_time"))
            .where(F.col("users") >= 2))


def event_mix_by_day(events: DataFrame) -> DataFrame:
    """Rows, distinct event ids and distinct users per UTC day and exact event type."""
    return (events.select(utc_date("event_timestamp").alias("event_date"), "event_type", "event_id", "user_id")
            .groupBy("event_date", "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("event_id").alias("distinct_events"),
                 F.count_distinct("user_id").alias("users")))


VALIDATE_EVENTS_SQL = """
SELECT seq, event_type, len(v) = 0 AS valid, v AS violations FROM (
  SELECT seq, event_type, list_sort(list_filter([
    CASE WHEN event_id IS NULL THEN 'missing:event_id' END,
    CASE WHEN event_timestamp IS NULL THEN 'missing:event_timestamp' END,
    CASE WHEN user_id IS NULL THEN 'missing:user_id' END,
    CASE WHEN session_id IS NULL THEN 'missing:session_id' END,
    CASE WHEN device_type IS NULL THEN 'missing:device_type' END,
    CASE WHEN os IS NULL THEN 'missing:os' END,
    CASE WHEN browser IS NULL THEN 'missing:browser' END,
    CASE WHEN location IS NULL THEN 'missing:location' END,
    CASE WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'product_view', 'add_to_cart', 'purchase')
         THEN 'unknown_event_type' END,
    CASE WHEN event_type = 'page_view' AND page_url IS NULL THEN 'missing:page_url' END,
    CASE WHEN event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NULL THEN 'missing:product_id' END,
    CASE WHEN event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_name IS NULL THEN 'missing:product_name' END,
    CASE WHEN event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_category IS NULL THEN 'missing:product_category' END,
    CASE WHEN event_type IN ('product_view', 'add_to_cart', 'purchase') AND price IS NULL THEN 'missing:price' END,
    CASE WHEN event_type IN ('add_to_cart', 'purchase') AND quantity IS NULL THEN 'missing:quantity' END,
    CASE WHEN event_type = 'purchase' AND total_amount IS NULL THEN 'missing:total_amount' END,
    CASE WHEN event_type = 'purchase' AND order_id IS NULL THEN 'missing:order_id' END
  ], lambda x: x IS NOT NULL)) AS v
  FROM raw_events)
"""

PROJECT_BASIC_EVENTS_SQL = """
SELECT seq, event_id, date_trunc('millisecond', event_timestamp) AS event_timestamp, event_type, user_id,
       session_id, device_type, os, browser, location
FROM raw_events
"""

PURCHASE_AMOUNT_AUDIT_SQL = """
SELECT seq, event_id, price, quantity, total_amount, round_even(price * quantity, 2) AS expected_total
FROM raw_events
WHERE event_type = 'purchase'
  AND (total_amount IS NULL OR price IS NULL OR quantity IS NULL
       OR abs(total_amount - round_even(price * quantity, 2)) > 0.005)
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min_null(event_type, seq) AS event_type, count(DISTINCT event_type) AS distinct_types
FROM raw_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2
"""

SESSION_USER_CONFLICTS_SQL = """
SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS events,
       min(date_trunc('millisecond', event_timestamp)) AS first_time,
       max(date_trunc('millisecond', event_timestamp)) AS last_time
FROM raw_events WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(DISTINCT user_id) >= 2
"""

EVENT_MIX_BY_DAY_SQL = """
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date,
       event_type, count(*) AS events, count(DISTINCT event_id) AS distinct_events, count(DISTINCT user_id) AS users
FROM raw_events GROUP BY 1, 2
"""
