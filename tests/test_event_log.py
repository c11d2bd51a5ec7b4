"""Lenient JSON decoding of event messages, and encoding back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import jobs
from clickpulse.session import job_dir
from clickpulse.sources import encode, event_log, tables
from tests.helpers import assert_same

# Made-up messages covering the lenient rules; the last four are not JSON objects.
MESSAGES = [
    (1, '{"event_id":"a","event_timestamp":"2024-01-01T00:00:01.123999"}'),
    (2, '{"event_id":"b","quantity":"x","price":2.5}'),
    (3, '{"event_id":"c","quantity":"3","price":"4.5"}'),
    (4, '{"event_id":7,"event_timestamp":"nope"}'),
    (5, '{"event_id":"d","event_timestamp":"2024-01-01T00:00:01+02:00"}'),
    (6, '{"event_id":"e","extra":1}'),
    (7, '{}'),
    (8, '{"event_id":"g","event_timestamp":"2024-01-01T00:00:01Z","time_spent":"1,5","total_amount":"n/a"}'),
    (9, '{"event_id":"h","event_timestamp":"2024-01-01 00:00:01","quantity":2.5,"product_name":"K\\u00e4se "}'),
    (10, '{"event_id":"i","event_timestamp":"2024-01-01T00:00:02","nested":{"a":[1,2]}}'),
    (11, '{"event_id":"f","quantity":1'),
    (12, 'junk'),
    (13, '[1]'),
    (14, 'null'),
    (15, ''),
    (16, '{"event_id":"j",}'),
]


@pytest.fixture(scope="module")
def decoded(spark):
    log = spark.createDataFrame([(s, dt.datetime(2024, 1, 1), p) for s, p in MESSAGES + [(3, MESSAGES[2][1])]],
                                "seq long, logged_at timestamp, payload string")
    return {r.seq: r for r in event_log.decode_event_log(log).collect()}


def test_only_json_objects_are_kept_once(decoded):
    assert sorted(decoded) == list(range(1, 11))


def test_field_rules(decoded):
    assert decoded[1].event_timestamp.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0, 1, 123000)
    assert decoded[2].quantity is None and decoded[2].price == 2.5
    assert decoded[3].quantity == 3 and decoded[3].price == 4.5
    assert decoded[4].event_id == "7" and decoded[4].event_timestamp is None
    assert decoded[5].event_timestamp is None
    assert decoded[6].event_id == "e"
    assert all(v is None for v in decoded[7].asDict().values() if v != 7)
    assert decoded[8].event_timestamp is None and decoded[8].time_spent is None and decoded[8].total_amount is None
    assert decoded[9].event_timestamp is None and decoded[9].quantity is None and decoded[9].product_name == "Käse "
    assert decoded[10].event_timestamp.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0, 2)


def test_encode_then_decode_round_trip(spark, sf001):
    events = tables.raw_events(spark, sf001)
    messages = encode.encode_events(events)
    back = event_log.decode_messages(messages.withColumnRenamed("message", "payload"))
    expected = events.withColumn("event_timestamp", F.date_trunc("millisecond", "event_timestamp"))
    assert_same(back, expected.toPandas())


def test_encoded_messages_leave_out_nulls(spark):
    row = spark.createDataFrame([(1, "a", None)], "seq long, event_id string, event_type string")
    full = row.select("seq", *[F.lit(None).cast(t).alias(n) if n not in ("event_id",) else F.col(n)
                               for n, t in [(f.name, f.dataType) for f in tables.schemas.RAW_EVENTS.fields[1:]]])
    message = encode.encode_events(full).first().message
    assert message == '{"event_id":"a"}'


def test_decode_job_writes_the_table(spark, sf001):
    root = job_dir(spark, "decode-test")
    written = jobs.decode_event_log_job(spark, tables.event_log(spark, sf001), root)
    again = jobs.decode_event_log_job(spark, tables.event_log(spark, sf001), root)
    assert written.count() == again.count() == event_log.decode_event_log(tables.event_log(spark, sf001)).count()
