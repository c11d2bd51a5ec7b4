"""Sales actually made: every purchase once, however often it was sent.

The daily table is loaded part by part.  Each part adds its purchases to a keyed table in
which the first arrival of a purchase wins, and the days are summed up from that.  So a
purchase that turns out to have arrived earlier, with other values, replaces the one
counted before, and a part that is loaded again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse import schemas
from clickpulse.functions.events import PURCHASE, is_type
from clickpulse.functions.time import to_millis, utc_date
from clickpulse.sources import keyed, store

#: What tells purchases apart: the event id, or the arrival position of one without.
KEYS = ["event_id", "unnamed_seq"]
_FIELDS = ["session_id", "event_timestamp", "product_category", "order_id", "quantity", "total_amount"]
COUNTED = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("unnamed_seq", T.LongType()),
                        T.StructField("seq", T.LongType()), T.StructField("newer", T.LongType()),
                        *[schemas.RAW_EVENTS[name] for name in _FIELDS]])
#: Loads after which the parts are put together.
COMPACT_EVERY = 20


def first_purchases(events: DataFrame, fields: list[str]) -> DataFrame:
    """Purchase rows that count: of those with one event id the first to arrive, and all without an id."""
    rows = events.where(is_type(PURCHASE)).withColumn("unnamed_seq", F.when(F.col("event_id").isNull(), F.col("seq")))
    return rows.groupBy(*KEYS).agg(F.min_by(F.struct("seq", *fields), "seq").alias("first")).select(*KEYS, "first.*")


def counted_purchases(events: DataFrame) -> DataFrame:
    """The purchases that count, as the sales table keeps them."""
    return first_purchases(events, _FIELDS).withColumn("newer", -F.col("seq")).select(*COUNTED.fieldNames())


def purchase_orders(events: DataFrame) -> DataFrame:
    """One row per order: its buyer and session, its lines as they arrived, units and total.

    Purchases without an order id belong to no order.  Buyer and session are those of the first line.
    """
    line = ["product_id", "quantity", "price", "total_amount"]
    bought = first_purchases(events.where(F.col("order_id").isNotNull() | F.col("event_id").isNotNull()),
                             ["order_id", "user_id", "session_id", "event_timestamp", *line])
    orders = bought.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min_by(F.struct("user_id", "session_id"), "seq").alias("buyer"),
        F.min(to_millis("event_timestamp")).alias("ordered_at"),
        F.array_sort(F.collect_list(F.struct("seq", *line))).alias("numbered"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("order_total"))
    lines = F.transform("numbered", lambda entry: F.struct(*[entry[name].alias(name) for name in line]))
    return orders.select("order_id", "buyer.user_id", "buyer.session_id", "ordered_at", lines.alias("lines"), "units", "order_total")


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Orders, units and revenue of counted purchases per UTC day and category."""
    return (purchases.groupBy(utc_date("event_timestamp").alias("sale_date"), "product_category")
            .agg(F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")))


def load_daily_sales(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Add a part of the event log to the sales table under ``root`` and return the whole table as written."""
    log, snapshots, table = f"{root}/purchases", f"{root}/purchases_snapshot", f"{root}/daily_sales"
    version = store.next_version(spark, log)
    store.write_version(counted_purchases(events), log, version)
    if version % COMPACT_EVERY == 0:
        keyed.compact(spark, log, snapshots, KEYS, COUNTED, version, order="newer", drop_null_keys=False)
    purchases = keyed.read_latest(spark, log, snapshots, KEYS, COUNTED, order="newer", drop_null_keys=False)
    sales = daily_sales(purchases)
    store.write_version(sales, table, version)
    return store.read_version(spark, table, sales.schema, version)


COUNTED_PURCHASES_SQL = """
SELECT * FROM raw_events WHERE event_type = 'purchase'
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
"""

DAILY_SALES_SQL = f"""
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date, product_category, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(total_amount), 0.0) AS revenue
FROM ({COUNTED_PURCHASES_SQL})
GROUP BY ALL
"""

PURCHASE_ORDERS_SQL = f"""
SELECT order_id, first(user_id ORDER BY seq) AS user_id, first(session_id ORDER BY seq) AS session_id,
       min(date_trunc('millisecond', event_timestamp)) AS ordered_at,
       list(struct_pack(product_id, quantity, price, total_amount) ORDER BY seq) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(total_amount), 0.0) AS order_total
FROM ({COUNTED_PURCHASES_SQL}) WHERE order_id IS NOT NULL
GROUP BY order_id
"""
