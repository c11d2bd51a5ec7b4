"""Small rows built by the tests, and frame comparison helpers."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from clickpulse import schemas


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'HH:MM:SS[.fff]' on 2024-01-01, or from a full ISO text."""
    if len(text) <= 12:
        text = "2024-01-01T" + text
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# Eleven made-up events: rows 3 and 6 repeat rows 2 and 5, rows 4 and 5 straddle a
# minute edge, row 8 arrives late and renames a product, row 10 shares a session with
# another user and has no amount, row 11 has an unknown type and no user.
GOLDEN = [
    (1, "e1", "00:00:10", "page_view", "u1", "s1", None, None, None, None, None, None),
    (2, "e2", "00:00:20", "product_view", "u1", "s1", "p1", "Lamp", "Home", 10.0, None, None),
    (3, "e2", "00:00:20", "product_view", "u1", "s1", "p1", "Lamp", "Home", 10.0, None, None),
    (4, "e3", "00:00:59.999", "add_to_cart", "u2", "s2", "p1", "Lamp", "Home", 10.0, 2, None),
    (5, "e4", "00:01:00", "purchase", "u2", "s2", "p1", "Lamp", "Home", 10.0, 2, 20.0),
    (6, "e4", "00:01:00", "purchase", "u2", "s2", "p1", "Lamp", "Home", 10.0, 2, 20.0),
    (7, "e5", "00:01:06", "product_view", "u3", "s3", "p2", "Atlas", "Books", 5.5, None, None),
    (8, "e6", "00:00:30", "product_view", "u4", "s4", "p1", "Lamp XL", "Home", 10.0, None, None),
    (9, "e7", "00:03:00", "purchase", "u3", "s3", "p2", "Atlas", "Books", 5.5, 1, 5.5),
    (10, "e8", "00:03:05", "purchase", "u5", "s3", "p3", "Ball", "Sports", 8.0, 1, None),
    (11, "e9", "00:03:10", "error", None, "s5", None, None, None, None, None, None),
]


def events_frame(spark, rows=GOLDEN):
    """Typed events from compact tuples; client fields are filled with fixed values."""
    out = []
    for (seq, eid, t, etype, user, session, pid, name, cat, price, qty, total) in rows:
        out.append((seq, eid, ts(t) if t else None, etype, user, session, "desktop", "Linux", "Firefox", "Oslo",
                    None, None, None, pid, name, cat, price, qty, total, None))
    return spark.createDataFrame(out, schemas.RAW_EVENTS)


def rows_of(df, order=None):
    pdf = df.toPandas()
    if order:
        pdf = pdf.sort_values(order).reset_index(drop=True)
    return pdf


def _plain(entry):
    """A struct inside an array as a tuple of its values."""
    return tuple(entry.values()) if isinstance(entry, dict) else tuple(entry) if isinstance(entry, tuple) else entry


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Comparable frames: UTC-naive microsecond times, tuples for arrays, rounded floats, sorted rows."""
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]")
        elif col.dtype == object and col.notna().any():
            first = col.dropna().iloc[0]
            if isinstance(first, dt.date) and not isinstance(first, dt.datetime):
                df[c] = pd.to_datetime(col).astype("datetime64[us]")
            elif hasattr(first, "__len__") and not isinstance(first, str):
                df[c] = col.map(lambda v: None if v is None else tuple(map(_plain, v)))
        elif pd.api.types.is_float_dtype(col):
            df[c] = col.round(6)
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame):
    got = normalise(spark_df.toPandas()[list(expected.columns)])
    exp = normalise(expected)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    pd.testing.assert_frame_equal(got, exp, check_dtype=False, check_exact=False, rtol=1e-9, atol=1e-6)
