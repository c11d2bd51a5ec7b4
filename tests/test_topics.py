"""Rollups published to topics: stopped half-way, run again, and repeated batches."""

import os

import pytest
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import rollups
from clickpulse.session import job_dir
from clickpulse.sources import event_log, records, tables
from clickpulse.streaming import jobs, topics
from tests.conftest import duck_for
from tests.helpers import assert_same
from tests.test_streaming import PARTS, stage


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_last_records_equal_the_rollups_after_a_restart(spark, request, folder):
    source = request.getfixturevalue(folder)
    root = job_dir(spark, "topics-test")
    for parts in (range(0, PARTS // 2), range(PARTS // 2, PARTS)):
        os.makedirs(f"{root}/in", exist_ok=True)
        stage(source, "event_log", f"{root}/in", parts, repeat_tail=5)
        got = jobs.stream_rollups_to_topics(spark, f"{root}/in", max_files_per_trigger=1, root=f"{root}/job")
    expected = duck_for(source).execute(topics.LAST_TOTALS_SQL).df()
    assert_same(got, expected)

    published = topics.read_topic(spark, f"{root}/job/{schemas.TOPIC_PRODUCTS}")
    assert published.count() > got.where(F.col("topic") == schemas.TOPIC_PRODUCTS).count()  # totals published as they changed
    windows = topics.read_topic(spark, f"{root}/job/{schemas.TOPIC_ACTIVE_USERS}")
    assert windows.count() == windows.select("record_key").distinct().count() > 0
    # the records are those that other readers of a topic understand
    products = rollups.product_analytics(event_log.decode_event_log(tables.event_log(spark, source)))
    assert_same(records.latest_products_from_records(published).select("product_id", "view_count"),
                products.select("product_id", "view_count").toPandas())


def test_a_repeated_batch_publishes_its_records_once(spark):
    root = job_dir(spark, "topics-test")
    rows = spark.createDataFrame([(1, schemas.TOPIC_PRODUCTS, "{}", "{}", None)], schemas.SINK_RECORDS)
    publish = topics.topic_folder(root)
    for batch_id in (0, 1, 1):
        publish(rows, batch_id)
    assert topics.read_topic(spark, root).count() == 2
