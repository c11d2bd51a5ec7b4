"""Lenient decoding of the JSON event messages into typed events.

Every field is first read as text with a declared schema (a JSON number read
into a text field keeps its digits), then converted column by column: numeric
text is accepted for numbers, event times must be zone-less ISO text, and an
unusable value becomes NULL instead of failing the job.  A message that is not
a JSON object is skipped; ``{}`` is kept as a row of NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse import schemas
from clickpulse.functions.numbers import lenient_double, lenient_int
from clickpulse.functions.time import parse_event_time

# Every event field read as text first.
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in schemas.EVENT_FIELD_NAMES])

# What tells one record of a log from another.
POSITION = ("partition", "seq")


def is_json_object(text: Column) -> Column:
    """True for text that is one JSON object, with nothing before or after it.

    Junk, arrays, null, cut-short text and single-quoted names are False; a
    repeated name is allowed.  Spark's functions stop reading where the outermost
    value ends, so the text is read as the member of an object and as the item of an
    array: no ending of its own closes both.
    """
    as_member = F.json_object_keys(F.concat(F.lit('{"m":'), text, F.lit("}"))).isNotNull()
    as_item = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = F.from_json(text, "found string, broken string",
                         {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"})
    well_quoted = ~text.contains("'") | strict["broken"].isNull()
    return F.coalesce(text.rlike(r"^\s*\{") & as_member & as_item & well_quoted, F.lit(False))


def typed_fields(parsed: Column) -> list[Column]:
    """Convert the text fields of a parsed message to the declared event types."""
    out = []
    for name, dtype in schemas.EVENT_FIELDS:
        raw = parsed.getField(name)
        if name == "event_timestamp":
            value = parse_event_time(raw)
        elif isinstance(dtype, T.DoubleType):
            value = lenient_double(raw)
        elif isinstance(dtype, T.IntegerType):
            value = lenient_int(raw)
        else:
            value = raw
        out.append(value.cast(dtype).alias(name))
    return out


def decode_messages(log: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode message rows into their log position and the 19 typed fields.

    A position is ``seq``, with ``partition`` where the log has several; ``seq``
    is NULL for messages without one.  Rows whose payload is not a JSON object
    are skipped.  Works on batch and streaming frames alike; repeated log rows
    are not removed here.
    """
    position = [name for name in POSITION if name in log.columns]
    if "seq" not in position:
        log, position = log.withColumn("seq", F.lit(None).cast("bigint")), [*position, "seq"]
    parsed = F.from_json(F.col(payload), TEXT_SCHEMA)
    return (log.where(is_json_object(F.col(payload)))
               .select(*position, parsed.alias("_m"))
               .select(*position, *typed_fields(F.col("_m"))))


def one_per_position(log: DataFrame) -> DataFrame:
    """Position and payload of each record once; messages without a position are all kept.

    Records with equal ``seq`` in different partitions are different records.
    """
    position = [name for name in POSITION if name in log.columns]
    rows = log.select(*position, "payload")
    return rows.dropDuplicates(position) if "seq" in position else rows


def decode_event_log(log: DataFrame) -> DataFrame:
    """The typed event table of a raw event log: one row per distinct seq.

    Log rows that share a seq are copies of one record, so one is kept before
    decoding (an aggregate with map-side combine on two columns, so a heavily
    copied record does not land whole on one task, and each message is parsed
    once).
    """
    return decode_messages(one_per_position(log))


def _field(name: str) -> str:
    return f"json_extract_string(payload, '$.{name}')"


def _decimal(name: str) -> str:
    text = _field(name)
    return (f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN TRY_CAST(trim({text}) AS DOUBLE) END")


def _integer(name: str) -> str:
    text = _field(name)
    return f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim({text}) AS INTEGER) END"


def _event_time() -> str:
    text = _field("event_timestamp")
    whole = f"try_strptime(substr({text}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
    millis = f"CAST(rpad(regexp_extract({text}, '\\.(\\d{{1,3}})', 1), 3, '0') AS INTEGER)"
    return (f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') "
            f"THEN ({whole} + to_milliseconds({millis})) AT TIME ZONE 'UTC' END")


_TEXT_FIELDS = ["event_id", "event_type", "user_id", "session_id", "device_type", "os", "browser", "location",
                "page_url", "referrer_url", "product_id", "product_name", "product_category"]

# Equivalent SQL over the event_log view: one row per seq whose payload is a JSON object
# (a trailing comma before the closing brace makes the text invalid JSON).
DECODE_EVENT_LOG_SQL = f"""
SELECT seq,
       {_field('event_id')} AS event_id, {_event_time()} AS event_timestamp,
       {', '.join(f"{_field(n)} AS {n}" for n in _TEXT_FIELDS[1:10])},
       {_decimal('time_spent')} AS time_spent,
       {', '.join(f"{_field(n)} AS {n}" for n in _TEXT_FIELDS[10:])},
       {_decimal('price')} AS price, {_integer('quantity')} AS quantity,
       {_decimal('total_amount')} AS total_amount, {_field('order_id')} AS order_id
FROM event_log
WHERE try(json_valid(payload)) AND json_type(payload) = 'OBJECT' AND NOT regexp_matches(payload, ',\\s*}}\\s*$')
QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""
