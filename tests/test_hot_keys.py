"""A product holding a third of all events is split into bounded seq blocks, with the same results."""

import datetime as dt
import random

import duckdb
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import changelog
from clickpulse.operators.arrival import seq_blocks
from clickpulse.session import job_dir
from tests.helpers import assert_same

TYPES = ["page_view", "product_view", "add_to_cart", "purchase", "Purchase", None]


def skewed_events(spark, n=3000, seed=7):
    """Made-up events: one third name the product 'hot', the rest spread over 50 products; ids repeat."""
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        product = "hot" if i % 3 == 0 else f"p{rng.randint(1, 50)}"
        event_id = f"e{rng.randint(1, n // 2)}"
        etype = rng.choice(TYPES)
        amount = rng.choice([None, 9.99, 20.0]) if etype == "purchase" else None
        rows.append((1000 + 7 * i, event_id, t0 + dt.timedelta(seconds=rng.randint(0, 86_400)), etype,
                     f"u{rng.randint(1, 100)}", f"s{rng.randint(1, 300)}", None, None, None, None, None, None, None,
                     product, rng.choice(["Lamp", "Lamp XL", None]), "Home", 9.99, 1, amount, None))
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def test_hot_product_is_cut_into_bounded_blocks(spark):
    events = skewed_events(spark)
    rows_per_block = 100
    block = seq_blocks(events, "seq", rows_per_block=rows_per_block)
    sizes = (events.where(F.col("product_id") == "hot").withColumn("b", block)
             .groupBy("b").count().agg(F.max("count").alias("largest"), F.count(F.lit(1)).alias("blocks")).first())
    hot_rows = events.where(F.col("product_id") == "hot").count()
    assert sizes.blocks >= hot_rows // rows_per_block
    assert sizes.largest <= rows_per_block


def test_changelog_with_hot_product_matches_sql(spark):
    path = job_dir(spark, "hot-events")
    skewed_events(spark).coalesce(1).write.parquet(f"{path}/raw_events")
    events = spark.read.schema(schemas.RAW_EVENTS).parquet(f"{path}/raw_events")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW raw_events AS SELECT * FROM '{path}/raw_events/*.parquet'")
    expected = con.execute(changelog.PRODUCT_CHANGELOG_SQL).df()
    assert_same(changelog.product_changelog(events, rows_per_block=100), expected)
