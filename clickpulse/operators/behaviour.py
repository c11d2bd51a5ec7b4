"""What visitors do within and across sessions: funnel, referrers, retention, products bought together.

All reports first reduce the events to one row per session, pair or user and day, with
aggregates that combine map-side, so neither a busy session nor a popular product
is ever sorted or held in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.events import ADD_TO_CART, PAGE_VIEW, PRODUCT_VIEW, PURCHASE, is_type, names_product
from clickpulse.functions.numbers import percent_rate
from clickpulse.functions.time import to_millis, utc_date
from clickpulse.operators.sales import COUNTED_PURCHASES_SQL, counted_purchases

#: Products of one session that meet in one task; larger sessions are cut into tiles.
TILE_PRODUCTS = 256


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per category: products viewed in a session, then put into the cart, then bought, in that order.

    A cart row counts at or after the first view, a purchase at or after the first such
    cart row.  A latest purchase after that row is enough to know that there is one,
    so only the cart rows are looked at twice.
    """
    pair = ["session_id", "product_id"]
    timed = (events.where(F.col("session_id").isNotNull() & names_product() & F.col("event_timestamp").isNotNull())
             .select(*pair, "event_type", to_millis("event_timestamp").alias("t")))
    viewed = (timed.groupBy(*pair).agg(F.min(F.when(is_type(PRODUCT_VIEW), F.col("t"))).alias("first_view"),
                                       F.max(F.when(is_type(PURCHASE), F.col("t"))).alias("last_purchase"))
              .where(F.col("first_view").isNotNull()))
    carted = (timed.where(is_type(ADD_TO_CART)).select(*pair, "t").distinct().join(viewed.select(*pair, "first_view"), pair)
              .where(F.col("t") >= F.col("first_view")).groupBy(*pair).agg(F.min("t").alias("first_cart")))
    per_product = (viewed.join(carted, pair, "left").groupBy("product_id")
                   .agg(F.count("*").alias("viewed"), F.count("first_cart").alias("carted"),
                        F.count_if(F.col("last_purchase") >= F.col("first_cart")).alias("purchased")))
    categories = events.where(names_product()).groupBy("product_id").agg(F.max("product_category").alias("product_category"))
    return (per_product.join(categories, "product_id").groupBy("product_category")
            .agg(*[F.sum(name).alias(name) for name in ("viewed", "carted", "purchased")])
            .select("*", percent_rate(F.col("carted"), F.col("viewed")).alias("view_to_cart"),
                    percent_rate(F.col("purchased"), F.col("carted")).alias("cart_to_purchase")))


def url_host(url: str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; NULL if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def revenue_by_referrer(events: DataFrame) -> DataFrame:
    """Sessions, buying sessions and revenue by the outside site that first brought each session's visitor."""
    referrer, page = url_host("referrer_url"), url_host("page_url")
    brought = (is_type(PAGE_VIEW) & F.col("event_timestamp").isNotNull() & referrer.isNotNull()
               & ~F.coalesce(referrer == page, F.lit(False)))
    sessions = (events.where(F.col("session_id").isNotNull()).groupBy("session_id")
                .agg(F.min(F.when(brought, F.struct("event_timestamp", "seq", referrer.alias("host")))).alias("first"))
                .select("session_id", F.col("first.host").alias("referrer_host")))
    bought = (counted_purchases(events).where(F.col("session_id").isNotNull()).groupBy("session_id")
              .agg(F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("amount")))
    return (sessions.join(bought, "session_id", "left").groupBy("referrer_host")
            .agg(F.count("*").alias("sessions"), F.count("amount").alias("buying_sessions"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")))


def user_retention(events: DataFrame) -> DataFrame:
    """How many users of each first day were active so many days later.

    A user's days are gathered in a set, at most one for each day of the history.
    """
    days = (events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .groupBy("user_id").agg(F.collect_set(utc_date("event_timestamp")).alias("days"))
            .select(F.array_min("days").alias("first_date"), F.explode("days").alias("day")))
    active = (days.groupBy("first_date", F.date_diff("day", "first_date").alias("day_number"))
              .agg(F.count("*").alias("active_users")))
    cohort = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("first_date"))
    return (active.withColumn("cohort_users", cohort)
            .select("first_date", "day_number", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users") * 100).alias("retention_pct")))


def products_bought_together(events: DataFrame, tile_products: int = TILE_PRODUCTS) -> DataFrame:
    """All pairs of products bought in one session, and how much more often than by chance (``lift``).

    A session's products are dealt into slices, and every two slices meet in a
    tile of their own, so a session with thousands of products is spread over many tasks.
    """
    bought = events.where(is_type(PURCHASE) & F.col("session_id").isNotNull() & names_product()).select("session_id", "product_id").distinct()
    slices = (bought.groupBy("session_id").agg(F.count("*").alias("n")).where("n > 1")
              .select("session_id", F.ceil(F.col("n") / tile_products).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("product_id"), F.col("slices")).cast("int")
    dealt = (bought.join(slices, "session_id")
             .select("session_id", "product_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")))
    first = dealt.select("session_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("product_a"))
    second = dealt.select("session_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    pairs = (first.join(second, ["session_id", "i", "j"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("sessions")))
    alone = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    everything = bought.agg(F.count_distinct("session_id").alias("all_sessions"))  # one row
    return (pairs.join(alone.select(F.col("product_id").alias("product_a"), F.col("n").alias("sessions_a")), "product_a")
            .join(alone.select(F.col("product_id").alias("product_b"), F.col("n").alias("sessions_b")), "product_b")
            .join(F.broadcast(everything))
            .select("product_a", "product_b", "sessions", "sessions_a", "sessions_b",
                    (F.col("sessions") * F.col("all_sessions") / (F.col("sessions_a") * F.col("sessions_b"))).alias("lift")))


CONVERSION_FUNNEL_SQL = """
WITH e AS (
  SELECT session_id, product_id, event_type, date_trunc('millisecond', event_timestamp) AS t FROM raw_events
  WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL),
v AS (SELECT session_id, product_id, min(t) AS t FROM e WHERE event_type = 'product_view' GROUP BY ALL),
c AS (
  SELECT e.session_id, e.product_id, min(e.t) AS t FROM e JOIN v USING (session_id, product_id)
  WHERE event_type = 'add_to_cart' AND e.t >= v.t GROUP BY ALL),
p AS (
  SELECT DISTINCT e.session_id, e.product_id FROM e JOIN c USING (session_id, product_id)
  WHERE event_type = 'purchase' AND e.t >= c.t),
k AS (SELECT product_id, max(product_category) AS product_category FROM raw_events GROUP BY product_id),
n AS (
  SELECT product_category, count(*) AS viewed, count(c.product_id) AS carted, count(p.product_id) AS purchased
  FROM v JOIN k USING (product_id) LEFT JOIN c USING (session_id, product_id) LEFT JOIN p USING (session_id, product_id)
  GROUP BY product_category)
SELECT *, round_even(carted / viewed * 100, 1) AS view_to_cart,
       round_even(purchased / nullif(carted, 0) * 100, 1) AS cart_to_purchase
FROM n
"""

_HOST = "nullif(lower(regexp_extract({}, '^.*?://([^/?#]*)', 1, 's')), '')"
REVENUE_BY_REFERRER_SQL = f"""
WITH purchases AS ({COUNTED_PURCHASES_SQL}),
views AS (
  SELECT session_id, event_timestamp, seq, {_HOST.format('referrer_url')} AS host, {_HOST.format('page_url')} AS page
  FROM raw_events WHERE event_type = 'page_view' AND event_timestamp IS NOT NULL AND session_id IS NOT NULL),
brought AS (
  SELECT session_id, host FROM views WHERE host IS NOT NULL AND host IS DISTINCT FROM page
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, seq) = 1),
bought AS (SELECT session_id, sum(coalesce(total_amount, 0)) AS amount FROM purchases GROUP BY session_id)
SELECT host AS referrer_host, count(*) AS sessions, count(amount) AS buying_sessions, coalesce(sum(amount), 0.0) AS revenue
FROM (SELECT DISTINCT session_id FROM raw_events WHERE session_id IS NOT NULL)
LEFT JOIN brought USING (session_id) LEFT JOIN bought USING (session_id)
GROUP BY host
"""

USER_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM raw_events
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_date FROM days GROUP BY user_id),
cohorts AS (SELECT first_date, count(*) AS cohort_users FROM firsts GROUP BY first_date)
SELECT first_date, CAST(day - first_date AS INTEGER) AS day_number, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) * 100 AS retention_pct
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_date)
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT session_id, product_id FROM raw_events
  WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sessions,
       any_value(nx.n) AS sessions_a, any_value(ny.n) AS sessions_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.session_id = y.session_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""
