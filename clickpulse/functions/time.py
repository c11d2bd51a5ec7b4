"""Time handling: millisecond instants, minute buckets, UTC dates and labels.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation.  Text conversions assume the session time zone is UTC
(see ``clickpulse.session.use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
DAY_MS = 86_400_000

# Event time as the producer sends it: ISO-8601 date and time, optional fraction, no zone.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"
# Times written on the output topics.
SINK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Times written on the event topic: microseconds, no zone.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
MINUTE_LABEL_FORMAT = "yyyy-MM-dd HH:mm"
SECOND_LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def plus_one_minute(ts: Column | str) -> Column:
    """The end of a one-minute window starting at ``ts``."""
    return (F.col(ts) if isinstance(ts, str) else ts) + F.expr("INTERVAL 1 MINUTE")


def to_millis(ts: Column | str) -> Column:
    """Cut a timestamp to whole milliseconds (truncation, as a TIMESTAMP(3) column)."""
    return F.date_trunc("millisecond", F.col(ts) if isinstance(ts, str) else ts)


def parse_event_time(text: Column | str) -> Column:
    """Zone-less ISO text to a millisecond instant read as UTC; anything else is NULL.

    Offsets, 'Z', a space instead of 'T', numbers and other text give NULL.
    Fractions longer than milliseconds are cut, not rounded.
    """
    s = F.col(text) if isinstance(text, str) else text
    valid = s.rlike(ISO_LOCAL_PATTERN)
    head = F.regexp_extract(s, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)", 1)
    parsed = F.try_to_timestamp(head, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]"))
    return F.when(valid, parsed)


def parse_sink_time(text: Column | str) -> Column:
    """Parse the ``yyyy-MM-dd HH:mm:ss.SSS`` text of the output topics (UTC)."""
    s = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(s, F.lit(SINK_TIME_FORMAT))


def format_sink_time(ts: Column | str) -> Column:
    return F.date_format(ts, SINK_TIME_FORMAT)


def format_event_time(ts: Column | str) -> Column:
    return F.date_format(ts, EVENT_TIME_FORMAT)


def epoch_millis(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, truncating."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def from_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds back to a timestamp."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def minute_floor(ts: Column | str) -> Column:
    """Floor a timestamp to its minute: FLOOR(ms / 60000) * 60000, back as a timestamp."""
    ms = epoch_millis(ts)
    return from_epoch_millis(F.floor(ms / MINUTE_MS) * MINUTE_MS)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_millis(ts) / DAY_MS).cast("int"))


def minute_label(ts: Column | str) -> Column:
    return F.date_format(ts, MINUTE_LABEL_FORMAT)


def second_label(ts: Column | str) -> Column:
    return F.date_format(ts, SECOND_LABEL_FORMAT)


def utc(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a naive datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(utc(value))
