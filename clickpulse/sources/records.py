"""Decoding the key/value records of the three output topics.

Values are JSON objects written with ``yyyy-MM-dd HH:mm:ss.SSS`` times and
explicit NULLs; a NULL value is a deletion (tombstone) and a value cut short
is not a JSON object.  Two readings are offered: every record as the unkeyed
serving tables ingest it, and the keyed table an upsert topic stands for
(last record per key, deletions applied).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse import schemas
from clickpulse.functions.numbers import lenient_double, lenient_long
from clickpulse.functions.time import parse_sink_time, utc_date
from clickpulse.sources.event_log import is_json_object

NULL_TEXT = "null"


def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _topic_values(records: DataFrame, topic: str, names: list[str]) -> DataFrame:
    """Records of one topic whose value is a JSON object, with the value's fields as text."""
    return (records.where((F.col("topic") == topic) & is_json_object(F.col("record_value")))
                   .select("seq", F.from_json("record_value", _text_struct(names)).alias("v")))


def _conform_count(text: Column) -> Column:
    return F.coalesce(lenient_long(text), F.lit(0).cast("bigint"))


def _conform_amount(text: Column) -> Column:
    return F.coalesce(lenient_double(text), F.lit(0.0))


def _conform_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(NULL_TEXT))


# --- every record, conformed to the serving schema --------------------------------------

def active_user_records(records: DataFrame) -> DataFrame:
    """Active-user records as the serving table stores them: one row per record.

    A missing active_users becomes 0; a record without a parsable window_start is skipped.
    """
    v = F.col("v")
    return (_topic_values(records, schemas.TOPIC_ACTIVE_USERS, ["window_start", "window_end", "active_users"])
            .select("seq",
                    parse_sink_time(v.window_start).alias("window_start"),
                    parse_sink_time(v.window_end).alias("window_end"),
                    _conform_count(v.active_users).alias("active_users"))
            .where(F.col("window_start").isNotNull()))


def product_records(records: DataFrame) -> DataFrame:
    """Product records as the unkeyed history table stores them: every version, NULLs conformed."""
    v = F.col("v")
    return (_topic_values(records, schemas.TOPIC_PRODUCTS, schemas.PRODUCT_COLUMNS)
            .select("seq",
                    _conform_text(v.product_id).alias("product_id"),
                    _conform_text(v.product_name).alias("product_name"),
                    _conform_text(v.product_category).alias("product_category"),
                    _conform_count(v.view_count).alias("view_count"),
                    _conform_count(v.cart_adds).alias("cart_adds"),
                    _conform_count(v.purchases).alias("purchases"),
                    _conform_amount(v.revenue).alias("revenue"),
                    parse_sink_time(v.update_time).alias("update_time"))
            .where(F.col("update_time").isNotNull()))


def session_records(records: DataFrame) -> DataFrame:
    """Session records as the serving session table stores them, NULLs conformed."""
    v = F.col("v")
    return (_topic_values(records, schemas.TOPIC_SESSIONS, schemas.SESSION_COLUMNS)
            .select("seq",
                    _conform_text(v.session_id).alias("session_id"),
                    _conform_text(v.user_id).alias("user_id"),
                    parse_sink_time(v.session_start).alias("session_start"),
                    parse_sink_time(v.session_end).alias("session_end"),
                    _conform_count(v.page_views).alias("page_views"),
                    _conform_count(v.product_views).alias("product_views"),
                    _conform_count(v.cart_adds).alias("cart_adds"),
                    _conform_count(v.purchases).alias("purchases"),
                    _conform_amount(v.total_spent).alias("total_spent"))
            .where(F.col("session_start").isNotNull()))


def with_date_partition(df: DataFrame, time_column: str, name: str = "date") -> DataFrame:
    """Add the UTC date of the table's time column, the serving tables' partition column."""
    return df.withColumn(name, utc_date(time_column))


# --- keyed tables: last record per key, deletions applied -------------------------------

def _keyed_values(records: DataFrame, topic: str, key_columns: list[Column], key_names: list[str]) -> DataFrame:
    """Deletions and JSON-object values of one topic by their keys; records without a usable key are left out."""
    keyed = (records.where(F.col("topic") == topic)
                    .where(F.col("record_value").isNull() | is_json_object(F.col("record_value")))
                    .select(*[c.alias(n) for c, n in zip(key_columns, key_names)], "seq", "record_value", "published_at"))
    for n in key_names:
        keyed = keyed.where(F.col(n).isNotNull())
    return keyed


def _last_per_key(records: DataFrame, topic: str, key_columns: list[Column], key_names: list[str]) -> DataFrame:
    """The record with the greatest seq per key among deletions and JSON-object values.

    max_by is a partial aggregate, so a key holding a large share of the records
    is combined map-side before the shuffle.
    """
    last = (_keyed_values(records, topic, key_columns, key_names).groupBy(*key_names)
            .agg(F.max_by(F.struct("seq", "record_value"), "seq").alias("r")))
    return (last.where(F.col("r.record_value").isNotNull())
                .select(*key_names, F.col("r.seq").alias("seq"), F.col("r.record_value").alias("record_value")))


def published_product_totals(records: DataFrame) -> DataFrame:
    """Every version of each product's totals with the time it was published; a deletion has no ``update_time``."""
    key = F.from_json("record_key", _text_struct(["product_id"]))
    v = F.from_json("record_value", _text_struct(["view_count", "cart_adds", "purchases", "revenue", "update_time"]))
    return (_keyed_values(records, schemas.TOPIC_PRODUCTS, [key.product_id], ["product_id"])
            .select("product_id", "seq", "published_at", v.alias("v"))
            .select("product_id", "seq", "published_at", _conform_count(F.col("v.view_count")).alias("view_count"),
                    _conform_count(F.col("v.cart_adds")).alias("cart_adds"), _conform_count(F.col("v.purchases")).alias("purchases"),
                    _conform_amount(F.col("v.revenue")).alias("revenue"), parse_sink_time(F.col("v.update_time")).alias("update_time")))


def latest_active_user_windows(records: DataFrame) -> DataFrame:
    """Keyed active-users table: last value per (window_start, window_end) key; NULL counts stay NULL."""
    key = F.from_json("record_key", _text_struct(["window_start", "window_end"]))
    last = _last_per_key(records, schemas.TOPIC_ACTIVE_USERS,
                         [parse_sink_time(key.window_start), parse_sink_time(key.window_end)],
                         ["window_start", "window_end"])
    v = F.from_json("record_value", _text_struct(["active_users"]))
    return last.select("window_start", "window_end", lenient_long(v.active_users).alias("active_users"), "seq")


def latest_products_from_records(records: DataFrame) -> DataFrame:
    """Keyed product table from the raw topic: last record per product_id, deletions applied."""
    key = F.from_json("record_key", _text_struct(["product_id"]))
    last = _last_per_key(records, schemas.TOPIC_PRODUCTS, [key.product_id], ["product_id"])
    v = F.from_json("record_value", _text_struct(schemas.PRODUCT_COLUMNS)).alias("v")
    return (last.select("product_id", "seq", v)
                .select("product_id", "seq",
                        _conform_text(F.col("v.product_name")).alias("product_name"),
                        _conform_text(F.col("v.product_category")).alias("product_category"),
                        _conform_count(F.col("v.view_count")).alias("view_count"),
                        _conform_count(F.col("v.cart_adds")).alias("cart_adds"),
                        _conform_count(F.col("v.purchases")).alias("purchases"),
                        _conform_amount(F.col("v.revenue")).alias("revenue"),
                        parse_sink_time(F.col("v.update_time")).alias("update_time")))


def latest_sessions_from_records(records: DataFrame) -> DataFrame:
    """Keyed session table from the raw topic: last record per session_id, deletions applied."""
    key = F.from_json("record_key", _text_struct(["session_id"]))
    last = _last_per_key(records, schemas.TOPIC_SESSIONS, [key.session_id], ["session_id"])
    v = F.from_json("record_value", _text_struct(schemas.SESSION_COLUMNS)).alias("v")
    return (last.select("session_id", "seq", v)
                .select("session_id", "seq",
                        _conform_text(F.col("v.user_id")).alias("user_id"),
                        parse_sink_time(F.col("v.session_start")).alias("session_start"),
                        parse_sink_time(F.col("v.session_end")).alias("session_end"),
                        _conform_count(F.col("v.page_views")).alias("page_views"),
                        _conform_count(F.col("v.product_views")).alias("product_views"),
                        _conform_count(F.col("v.cart_adds")).alias("cart_adds"),
                        _conform_count(F.col("v.purchases")).alias("purchases"),
                        _conform_amount(F.col("v.total_spent")).alias("total_spent")))


# Equivalent SQL over the sink_records view (times read as UTC text).
_OBJECT = "try(json_valid(record_value)) AND json_type(record_value) = 'OBJECT'"


def _text(field: str, source: str = "record_value") -> str:
    return f"json_extract_string({source}, '$.{field}')"


def _count(field: str) -> str:
    return f"coalesce(TRY_CAST(trim({_text(field)}) AS BIGINT), 0)"


def _time(field: str, source: str = "record_value") -> str:
    return f"(try_strptime({_text(field, source)}, '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC')"


PRODUCT_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT seq,
         coalesce({_text('product_id')}, 'null') AS product_id,
         coalesce({_text('product_name')}, 'null') AS product_name,
         coalesce({_text('product_category')}, 'null') AS product_category,
         {_count('view_count')} AS view_count, {_count('cart_adds')} AS cart_adds,
         {_count('purchases')} AS purchases,
         coalesce(TRY_CAST({_text('revenue')} AS DOUBLE), 0.0) AS revenue,
         {_time('update_time')} AS update_time
  FROM sink_records WHERE topic = 'product-analytics' AND {_OBJECT})
WHERE update_time IS NOT NULL
"""

SESSION_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT seq,
         coalesce({_text('session_id')}, 'null') AS session_id,
         coalesce({_text('user_id')}, 'null') AS user_id,
         {_time('session_start')} AS session_start, {_time('session_end')} AS session_end,
         {_count('page_views')} AS page_views, {_count('product_views')} AS product_views,
         {_count('cart_adds')} AS cart_adds, {_count('purchases')} AS purchases,
         coalesce(TRY_CAST({_text('total_spent')} AS DOUBLE), 0.0) AS total_spent
  FROM sink_records WHERE topic = 'user-session-analytics' AND {_OBJECT})
WHERE session_start IS NOT NULL
"""

ACTIVE_USER_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT seq, {_time('window_start')} AS window_start, {_time('window_end')} AS window_end,
         {_count('active_users')} AS active_users
  FROM sink_records WHERE topic = 'active-users-per-minute' AND {_OBJECT})
WHERE window_start IS NOT NULL
"""

LATEST_PRODUCTS_FROM_RECORDS_SQL = f"""
WITH c AS (
  SELECT {_text('product_id', 'record_key')} AS key, seq, record_value
  FROM sink_records
  WHERE topic = 'product-analytics' AND (record_value IS NULL OR {_OBJECT})),
l AS (
  SELECT * FROM c WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT key AS product_id, seq,
       coalesce({_text('product_name')}, 'null') AS product_name,
       coalesce({_text('product_category')}, 'null') AS product_category,
       {_count('view_count')} AS view_count, {_count('cart_adds')} AS cart_adds,
       {_count('purchases')} AS purchases,
       coalesce(TRY_CAST({_text('revenue')} AS DOUBLE), 0.0) AS revenue,
       {_time('update_time')} AS update_time
FROM l WHERE record_value IS NOT NULL
"""

PUBLISHED_PRODUCT_TOTALS_SQL = f"""
SELECT {_text('product_id', 'record_key')} AS product_id, seq, published_at,
       {_count('view_count')} AS view_count, {_count('cart_adds')} AS cart_adds, {_count('purchases')} AS purchases,
       coalesce(TRY_CAST({_text('revenue')} AS DOUBLE), 0.0) AS revenue, {_time('update_time')} AS update_time
FROM sink_records
WHERE topic = 'product-analytics' AND (record_value IS NULL OR {_OBJECT}) AND {_text('product_id', 'record_key')} IS NOT NULL
"""

LATEST_SESSIONS_FROM_RECORDS_SQL = f"""
WITH c AS (
  SELECT {_text('session_id', 'record_key')} AS key, seq, record_value
  FROM sink_records
  WHERE topic = 'user-session-analytics' AND (record_value IS NULL OR {_OBJECT})),
l AS (
  SELECT * FROM c WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT key AS session_id, seq,
       coalesce({_text('user_id')}, 'null') AS user_id,
       {_time('session_start')} AS session_start, {_time('session_end')} AS session_end,
       {_count('page_views')} AS page_views, {_count('product_views')} AS product_views,
       {_count('cart_adds')} AS cart_adds, {_count('purchases')} AS purchases,
       coalesce(TRY_CAST({_text('total_spent')} AS DOUBLE), 0.0) AS total_spent
FROM l WHERE record_value IS NOT NULL
"""

LATEST_ACTIVE_USER_WINDOWS_SQL = f"""
WITH c AS (
  SELECT {_time('window_start', 'record_key')} AS window_start, {_time('window_end', 'record_key')} AS window_end,
         seq, record_value
  FROM sink_records
  WHERE topic = 'active-users-per-minute' AND (record_value IS NULL OR {_OBJECT})),
l AS (
  SELECT * FROM c WHERE window_start IS NOT NULL AND window_end IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY window_start, window_end ORDER BY seq DESC) = 1)
SELECT window_start, window_end, TRY_CAST(trim({_text('active_users')}) AS BIGINT) AS active_users, seq
FROM l WHERE record_value IS NOT NULL
"""
