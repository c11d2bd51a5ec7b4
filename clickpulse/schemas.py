"""Declared schemas of every table the jobs read or write.

Schemas are fixed and never inferred: the JSON decoder, the stream readers and
the writers all take them from here.
"""

from pyspark.sql import types as T

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()

# The nine fields every event carries, in declaration order.
COMMON_FIELDS = ["event_id", "event_timestamp", "event_type", "user_id", "session_id",
                 "device_type", "os", "browser", "location"]

# The 19 event fields in declaration order, with their types.
EVENT_FIELDS = [
    ("event_id", S), ("event_timestamp", TS), ("event_type", S), ("user_id", S),
    ("session_id", S), ("device_type", S), ("os", S), ("browser", S), ("location", S),
    ("page_url", S), ("referrer_url", S), ("time_spent", D), ("product_id", S),
    ("product_name", S), ("product_category", S), ("price", D), ("quantity", I),
    ("total_amount", D), ("order_id", S),
]
EVENT_FIELD_NAMES = [n for n, _ in EVENT_FIELDS]

# Decoded events: arrival position plus the 19 fields.
RAW_EVENTS = T.StructType([T.StructField("seq", L)] + [T.StructField(n, t) for n, t in EVENT_FIELDS])

# Decoded events of a topic with several partitions: seq is the offset in the partition.
PARTITIONED_EVENTS = T.StructType([T.StructField("partition", I)] + RAW_EVENTS.fields)

# Raw messages of the event topic.
EVENT_LOG = T.StructType([T.StructField("seq", L), T.StructField("logged_at", TS),
                          T.StructField("payload", S)])

PRODUCT_COLUMNS = ["product_id", "product_name", "product_category", "view_count",
                   "cart_adds", "purchases", "revenue", "update_time"]
PRODUCT_ROW = T.StructType([
    T.StructField("product_id", S), T.StructField("product_name", S),
    T.StructField("product_category", S), T.StructField("view_count", L),
    T.StructField("cart_adds", L), T.StructField("purchases", L),
    T.StructField("revenue", D), T.StructField("update_time", TS)])
# Upsert log of product versions.
PRODUCT_UPDATES = T.StructType([T.StructField("seq", L)] + PRODUCT_ROW.fields)

SESSION_COLUMNS = ["session_id", "user_id", "session_start", "session_end", "page_views",
                   "product_views", "cart_adds", "purchases", "total_spent"]
SESSION_ROW = T.StructType([
    T.StructField("session_id", S), T.StructField("user_id", S),
    T.StructField("session_start", TS), T.StructField("session_end", TS),
    T.StructField("page_views", L), T.StructField("product_views", L),
    T.StructField("cart_adds", L), T.StructField("purchases", L),
    T.StructField("total_spent", D)])
SESSION_UPDATES = T.StructType([T.StructField("seq", L)] + SESSION_ROW.fields)

ACTIVE_USERS_ROW = T.StructType([T.StructField("window_start", TS), T.StructField("window_end", TS),
                                 T.StructField("active_users", L)])

# Raw key/value records of the three output topics.
SINK_RECORDS = T.StructType([
    T.StructField("seq", L), T.StructField("topic", S), T.StructField("record_key", S),
    T.StructField("record_value", S), T.StructField("published_at", TS)])

# Names of the output topics.
TOPIC_ACTIVE_USERS = "active-users-per-minute"
TOPIC_PRODUCTS = "product-analytics"
TOPIC_SESSIONS = "user-session-analytics"

TABLE_SCHEMAS = {
    "raw_events": RAW_EVENTS,
    "event_log": EVENT_LOG,
    "product_updates": PRODUCT_UPDATES,
    "session_updates": SESSION_UPDATES,
    "sink_records": SINK_RECORDS,
}
