"""What each product was called and cost at any moment, read off the events that name it.

The catalogue is loaded part by part.  A part adds the product facts of its events to a keyed
table with one row for each product and millisecond, in which the last arrival wins; versions
are cut from that table.  So a late event may split a version or join two, and a part that is
loaded again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse import schemas
from clickpulse.functions.time import to_millis
from clickpulse.operators.latest import latest_by_key
from clickpulse.sources import keyed, store

KEYS = ["product_id", "valid_from"]
OFFER = ["product_name", "product_category", "price"]
SIGHTING = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("valid_from", T.TimestampType()),
                         T.StructField("seq", T.LongType()), *[schemas.RAW_EVENTS[name] for name in OFFER]])
#: Loads after which the parts are put together.
COMPACT_EVERY = 20


def sightings(events: DataFrame) -> DataFrame:
    """Name, category and price of each product at each moment that an event gives all of them."""
    rows = events.select("product_id", to_millis("event_timestamp").alias("valid_from"), "seq", *OFFER)
    complete = rows.where(" AND ".join(f"{name} IS NOT NULL" for name in OFFER))
    return latest_by_key(complete, KEYS).select(*SIGHTING.fieldNames())


def catalog_versions(seen: DataFrame) -> DataFrame:
    """Versions of each product: consecutive moments with one name, category and price.

    Neighbours are looked up within an hour of a product, which has at most 3.6 million
    moments, and across hours through one row for each; no product is sorted whole.
    """
    hour = F.date_trunc("hour", "valid_from")
    rows = seen.select(*KEYS, hour.alias("hour"), F.struct(*OFFER).alias("offer"))
    within, across = Window.partitionBy("product_id", "hour").orderBy("valid_from"), Window.partitionBy("product_id").orderBy("hour")
    last = (rows.groupBy("product_id", "hour").agg(F.max_by("offer", "valid_from").alias("offer"))
            .select("product_id", "hour", F.lag("offer").over(across).alias("offer_before")))
    starts = (rows.withColumn("previous", F.lag("offer").over(within)).join(last, ["product_id", "hour"])
              .where(~F.col("offer").eqNullSafe(F.coalesce("previous", "offer_before"))).select(*KEYS, "hour", "offer"))
    first = (starts.groupBy("product_id", "hour").agg(F.min("valid_from").alias("first"))
             .select("product_id", "hour", F.lead("first").over(across).alias("first_after")))
    return (starts.withColumn("next", F.lead("valid_from").over(within)).join(first, ["product_id", "hour"])
            .select(*KEYS, F.coalesce("next", "first_after").alias("valid_to"), "offer.*"))


def load_catalog(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Add a part of the event log to the catalogue under ``root`` and return the whole catalogue as written."""
    log, snapshots, table = f"{root}/sightings", f"{root}/sightings_snapshot", f"{root}/catalog"
    version = store.next_version(spark, log)
    store.write_version(sightings(events), log, version)
    if version % COMPACT_EVERY == 0:
        keyed.compact(spark, log, snapshots, KEYS, SIGHTING, version)
    versions = catalog_versions(keyed.read_latest(spark, log, snapshots, KEYS, SIGHTING))
    store.write_version(versions, table, version)
    return store.read_version(spark, table, versions.schema, version)


PRODUCT_CATALOG_HISTORY_SQL = """
WITH seen AS (
  SELECT product_id, date_trunc('millisecond', event_timestamp) AS valid_from, product_name, product_category, price
  FROM raw_events
  WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL AND product_name IS NOT NULL
    AND product_category IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, date_trunc('millisecond', event_timestamp) ORDER BY seq DESC) = 1),
starts AS (
  SELECT * FROM seen
  QUALIFY (product_name, product_category, price) IS DISTINCT FROM
          lag((product_name, product_category, price)) OVER (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       product_name, product_category, price
FROM starts
"""
