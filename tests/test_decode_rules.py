"""Lenient decoding against a plain Python statement of the field rules, on random messages."""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from clickpulse.sources import encode, event_log, tables
from tests.helpers import assert_same

DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?$")


def expected_double(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and DECIMAL.match(value):
        return float(value)
    return None


def expected_int(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value if -2**31 <= value < 2**31 else None
    if isinstance(value, str) and INTEGER.match(value):
        v = int(value)
        return v if -2**31 <= v < 2**31 else None
    return None


def expected_time(value):
    if not isinstance(value, str):
        return None
    m = ISO.match(value)
    if not m:
        return None
    try:
        base = dt.datetime.fromisoformat(m.group(1))
    except ValueError:
        return None
    millis = int((m.group(3) or "0")[:3].ljust(3, "0"))
    return base + dt.timedelta(milliseconds=millis)


# Made-up field values, valid and broken, that a producer might send.
NUMBERS = [0, 7, -3, 12.5, 0.1, 1e3, "4.5", "3", " 8 ", "-2", "+1.5", "1,5", "x", "n/a", "", "1e2", ".5", "5.",
           True, None, "NaN", "3.0", 3.0, 99999999999, "99999999999"]
TIMES = ["2024-01-01T00:00:01.123999", "2024-01-01T00:00:01", "2024-01-01T00:00:01.1", "2024-01-01T00:00:01Z",
         "2024-01-01 00:00:01", "2024-01-01T00:00:01+02:00", "nope", 1704067201000, "2024-02-30T00:00:00",
         "2024-01-01T24:00:00", "2024-01-01T00:00:01.123456789", None, ""]


@pytest.mark.parametrize("seed", range(3))
def test_random_messages_follow_the_rules(spark, seed):
    rng = random.Random(seed)
    messages, expected = [], {}
    for seq in range(200):
        body = {"event_id": rng.choice(["a", 7, "b"])}
        for field in ("price", "time_spent", "total_amount", "quantity", "event_timestamp"):
            if rng.random() < 0.8:
                body[field] = rng.choice(TIMES if field == "event_timestamp" else NUMBERS)
        messages.append((seq, dt.datetime(2024, 1, 1), json.dumps(body)))
        expected[seq] = body
    log = spark.createDataFrame(messages, "seq long, logged_at timestamp, payload string")
    for row in event_log.decode_event_log(log).collect():
        body = expected[row.seq]
        assert row.event_id == str(body["event_id"])
        for field in ("price", "time_spent", "total_amount"):
            want = expected_double(body.get(field))
            assert (row[field] is None and want is None) or row[field] == pytest.approx(want), (field, body)
        assert row.quantity == expected_int(body.get("quantity")), body
        got = row.event_timestamp.replace(tzinfo=None) if row.event_timestamp else None
        assert got == expected_time(body.get("event_timestamp")), body


def test_round_trip_on_odd_rows(spark, odd_dir):
    events = tables.raw_events(spark, odd_dir)
    back = event_log.decode_messages(encode.encode_events(events).withColumnRenamed("message", "payload"))
    expected = events.withColumn("event_timestamp", F.date_trunc("millisecond", "event_timestamp"))
    assert_same(back, expected.toPandas())


def test_only_one_whole_object_is_a_message(spark):
    from clickpulse.sources.event_log import is_json_object
    cases = {'{"a":1}': True, '{}': True, ' {"a":1,"a":2} ': True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, "{'a':1}": False, "[1]": False, "null": False, "": False, '{"a":': False,
             '{"a":1}] x': False, '{"a":1}} x': False, '{"a":1}]': False, '{"a":1}}': False, '{"a":1},"b":2': False, '1},{"a":1': False,
             '{"a":1,}': False, '{"a":"it\'s [1]} {"}': True, '{"a":{"b":[1,{}]}}\n': True, '"a":1': False}
    rows = spark.createDataFrame([(text,) for text in cases], "text string").select("text", is_json_object(F.col("text")).alias("ok"))
    assert {row.text: row.ok for row in rows.collect()} == cases


def test_unusable_times_and_numbers_are_null(spark):
    from clickpulse.functions.numbers import lenient_double
    from clickpulse.functions.time import parse_event_time
    row = spark.range(1).select(parse_event_time(F.lit("2024-01-01T00:00:00\n")).alias("t"), lenient_double(F.lit("1e999")).alias("d"),
                                lenient_double(F.lit("1.5")).alias("ok")).first()
    assert row.t is None and row.d is None and row.ok == 1.5


def test_empty_user_id_counts_in_the_estimate(spark):
    import datetime as dt
    from clickpulse.operators.rollups import approx_active_users_per_minute
    events = spark.createDataFrame([(1, "", dt.datetime(2024, 1, 1))], "seq long, user_id string, event_timestamp timestamp")
    assert approx_active_users_per_minute(events).first().active_users == 1
