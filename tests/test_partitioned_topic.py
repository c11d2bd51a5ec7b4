"""A topic of several partitions: equal offsets stay apart, and a restart neither loses nor repeats a record."""

import pytest

from clickpulse.session import job_dir
from clickpulse.sources import tables
from clickpulse.streaming import jobs


def message(partition: int, seq: int, text: str | None = None):
    return partition, seq, text if text is not None else f'{{"event_id":"{partition}-{seq}"}}'


def test_each_partition_keeps_its_own_progress(spark):
    root = job_dir(spark, "partitioned-test")
    parts = [
        [message(0, 0), message(0, 1, "junk"), message(1, 0), message(12, 0)],
        [message(0, 2), message(1, 1), message(1, 0)],  # a record delivered again
        [message(1, 2, '{"event_id":"1-1"}'), message(0, 2), message(12, 1)],  # an equal payload elsewhere, a copy after the restart
    ]
    for number, rows in enumerate(parts):
        (spark.createDataFrame(rows, "partition int, seq long, payload string").coalesce(1)
         .write.mode("append").partitionBy("partition").parquet(f"{root}/topic"))
        if number:  # the first run finds two files in some partitions, the second only the new ones
            table = jobs.decode_partitioned_topic(spark, f"{root}/topic", max_files_per_trigger=1, root=f"{root}/job")
    assert sorted((row.partition, row.seq, row.event_id) for row in table.collect()) == [
        (0, 0, "0-0"), (0, 2, "0-2"), (1, 0, "1-0"), (1, 1, "1-1"), (1, 2, "1-1"), (12, 0, "12-0"), (12, 1, "12-1")]


def test_partitions_can_be_named_and_must_exist(spark):
    root = job_dir(spark, "partitioned-test")
    rows = spark.createDataFrame([message(3, 0), message(5, 0)], "partition int, seq long, payload string")
    rows.write.partitionBy("partition").parquet(f"{root}/topic")
    assert tables.topic_partitions(spark, f"{root}/topic") == [3, 5]
    assert tables.read_partitioned_topic(spark, f"{root}/topic", [5]).isStreaming
    with pytest.raises(ValueError, match="no partitions"):
        tables.read_partitioned_topic(spark, root)
