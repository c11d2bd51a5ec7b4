"""Per-event versions of the product and session rollups (the history tables).

After every event the rollup of its key is recomputed over the key's events
so far in arrival order; a version is emitted when any value changed.  The
last version of a key equals its rollup.  Running values come from
``arrival.running_totals``, so a hot product is spread over seq blocks.

Distinct counts need to know whether an event id was seen before for the
same product and type: the first copy (smallest seq) counts.  The smallest
seq per (product, type, event_id) is an aggregate with map-side combine, and
it is joined back to the rows (AQE splits a skewed join partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.functions.events import (ADD_TO_CART, PAGE_VIEW, PRODUCT_VIEW, PURCHASE,
                                         is_type, names_product, purchase_amount)
from clickpulse.functions.time import to_millis
from clickpulse.operators.arrival import Running, running_totals

COUNTED_TYPES = [PRODUCT_VIEW, ADD_TO_CART, PURCHASE]


FIRST_COPY_KEYS = ["product_id", "event_type", "event_id"]


def countable() -> "F.Column":
    """Rows whose event id can count towards a distinct per-type count."""
    return F.col("event_id").isNotNull() & F.col("event_type").isin(*COUNTED_TYPES)


def first_copies(rows: DataFrame, new_keys: DataFrame | None = None) -> DataFrame:
    """Add ``_first``: the row is the earliest copy of its (product_id, event_type, event_id).

    Only rows of the three counted types with an event id can count.  An id
    that occurs once is its own first copy, so only repeated ids (a few
    percent of events) are looked up: their smallest seq, an aggregate with
    map-side combine, is joined back.  The joined side is small enough for AQE
    to broadcast it at run time when it fits, and a hot repeated id is split
    by AQE's skew-join handling otherwise.

    When ``new_keys`` is given (a micro-batch of a stream, with the keys that
    stream deduplication saw for the first time), only those keys can count
    here; copies of ids counted in earlier batches never count again.
    """
    keys = FIRST_COPY_KEYS
    if new_keys is None:
        repeated = (rows.where(countable()).groupBy(*keys)
                        .agg(F.min("seq").alias("_first_seq"), F.count(F.lit(1)).alias("_copies"))
                        .where(F.col("_copies") > 1).drop("_copies"))
        flagged = rows.join(repeated, on=keys, how="left")
        first = countable() & F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(True))
        return flagged.withColumn("_first", F.coalesce(first, F.lit(False))).drop("_first_seq")
    firsts = rows.where(countable()).groupBy(*keys).agg(F.min("seq").alias("_first_seq"))
    firsts = firsts.join(new_keys.select(*keys), on=keys, how="left_semi")
    flagged = rows.join(firsts, on=keys, how="left")
    return flagged.withColumn("_first", F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(False))).drop("_first_seq")


def product_specs() -> list[Running]:
    return [
        Running("product_name", "max", F.col("product_name")),
        Running("product_category", "max", F.col("product_category")),
        Running("view_count", "count", (F.col("_first") & is_type(PRODUCT_VIEW)).cast("long")),
        Running("cart_adds", "count", (F.col("_first") & is_type(ADD_TO_CART)).cast("long")),
        Running("purchases", "count", (F.col("_first") & is_type(PURCHASE)).cast("long")),
        Running("revenue", "sum", F.col("_amount")),
        Running("update_time", "max", F.col("_t")),
    ]


def product_versions(events: DataFrame, new_keys: DataFrame | None = None,
                     initial: DataFrame | None = None, **block_options) -> DataFrame:
    """Every row of a product-naming event with the product's running rollup after it, plus ``_changed``.

    ``new_keys`` and ``initial`` continue a stream: first-seen id keys of this
    micro-batch and each product's running values after earlier batches.
    """
    rows = (events.where(names_product())
            .select("seq", "product_id", "event_type", "event_id", "product_name", "product_category",
                    purchase_amount().alias("_amount"), to_millis("event_timestamp").alias("_t")))
    rows = first_copies(rows, new_keys)
    return running_totals(rows, ["product_id"], product_specs(), initial=initial, **block_options)


def product_changelog(events: DataFrame, **block_options) -> DataFrame:
    """One version per event that changes its product's running totals."""
    versions = product_versions(events, **block_options)
    return versions.where("_changed").select("seq", *schemas.PRODUCT_COLUMNS)


def session_specs() -> list[Running]:
    return [
        Running("session_start", "min", F.col("_t")),
        Running("session_end", "max", F.col("_t")),
        Running("page_views", "count", is_type(PAGE_VIEW).cast("long")),
        Running("product_views", "count", is_type(PRODUCT_VIEW).cast("long")),
        Running("cart_adds", "count", is_type(ADD_TO_CART).cast("long")),
        Running("purchases", "count", is_type(PURCHASE).cast("long")),
        Running("total_spent", "sum", F.col("_amount")),
    ]


def session_versions(events: DataFrame, initial: DataFrame | None = None, **block_options) -> DataFrame:
    """Every row with a session id and its (session_id, user_id) group's running rollup after it."""
    rows = (events.where(F.col("session_id").isNotNull())
            .select("seq", "session_id", "user_id", "event_type",
                    purchase_amount().alias("_amount"), to_millis("event_timestamp").alias("_t")))
    return running_totals(rows, ["session_id", "user_id"], session_specs(), initial=initial, **block_options)


def session_changelog(events: DataFrame, **block_options) -> DataFrame:
    """One version per event that changes its session group's running totals."""
    versions = session_versions(events, **block_options)
    return versions.where("_changed").select("seq", *schemas.SESSION_COLUMNS)


# Running sums in SQL windows may be added in a different order from row to row, so
# money is compared rounded to 1e-6 when deciding whether a version changed.
PRODUCT_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, product_id, event_type, event_id, product_name, product_category,
         CASE WHEN event_type = 'purchase' THEN total_amount ELSE 0.0 END AS amount,
         date_trunc('millisecond', event_timestamp) AS t,
         CASE WHEN event_id IS NOT NULL AND event_type IN ('product_view', 'add_to_cart', 'purchase')
              AND row_number() OVER (PARTITION BY product_id, event_type, event_id ORDER BY seq) = 1
              THEN 1 ELSE 0 END AS first_copy
  FROM raw_events WHERE product_id IS NOT NULL),
v AS (
  SELECT seq, product_id,
         max(product_name) OVER w AS product_name,
         max(product_category) OVER w AS product_category,
         sum(CASE WHEN event_type = 'product_view' THEN first_copy ELSE 0 END) OVER w AS view_count,
         sum(CASE WHEN event_type = 'add_to_cart' THEN first_copy ELSE 0 END) OVER w AS cart_adds,
         sum(CASE WHEN event_type = 'purchase' THEN first_copy ELSE 0 END) OVER w AS purchases,
         sum(amount) OVER w AS revenue,
         max(t) OVER w AS update_time
  FROM r WINDOW w AS (PARTITION BY product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (
  SELECT *, lag(struct_pack(product_name, product_category, view_count, cart_adds, purchases,
                             revenue := round(revenue, 6), update_time))
            OVER (PARTITION BY product_id ORDER BY seq) AS prev,
            row_number() OVER (PARTITION BY product_id ORDER BY seq) AS rn
  FROM v)
SELECT seq, product_id, product_name, product_category, CAST(view_count AS BIGINT) AS view_count,
       CAST(cart_adds AS BIGINT) AS cart_adds, CAST(purchases AS BIGINT) AS purchases, revenue, update_time
FROM c
WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(product_name, product_category, view_count, cart_adds,
                                                  purchases, revenue := round(revenue, 6), update_time)
"""

SESSION_CHANGELOG_SQL = """
WITH v AS (
  SELECT seq, session_id, user_id,
         min(date_trunc('millisecond', event_timestamp)) OVER w AS session_start,
         max(date_trunc('millisecond', event_timestamp)) OVER w AS session_end,
         count(*) FILTER (WHERE event_type = 'page_view') OVER w AS page_views,
         count(*) FILTER (WHERE event_type = 'product_view') OVER w AS product_views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') OVER w AS cart_adds,
         count(*) FILTER (WHERE event_type = 'purchase') OVER w AS purchases,
         sum(CASE WHEN event_type = 'purchase' THEN total_amount ELSE 0.0 END) OVER w AS total_spent
  FROM raw_events WHERE session_id IS NOT NULL
  WINDOW w AS (PARTITION BY session_id, user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (
  SELECT *, lag(struct_pack(session_start, session_end, page_views, product_views, cart_adds, purchases,
                             total_spent := round(total_spent, 6)))
            OVER (PARTITION BY session_id, user_id ORDER BY seq) AS prev,
            row_number() OVER (PARTITION BY session_id, user_id ORDER BY seq) AS rn
  FROM v)
SELECT seq, session_id, user_id, session_start, session_end, page_views, product_views, cart_adds, purchases,
       total_spent
FROM c
WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(session_start, session_end, page_views, product_views,
                                                  cart_adds, purchases, total_spent := round(total_spent, 6))
"""
