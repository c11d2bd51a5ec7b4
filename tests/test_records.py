"""Output-topic records: every record as served, and the keyed tables with deletions."""

import datetime as dt

import pytest

from clickpulse.sources import records
from tests.helpers import rows_of

T = dt.datetime(2024, 1, 2)
# Made-up topic records: repeats, a deletion, a value cut short and NULL metrics.
RECORDS = [
    (1, "product-analytics", '{"product_id": "p1"}',
     '{"product_id": "p1", "product_name": "Lamp", "product_category": "Home", "view_count": 1, "cart_adds": 0, '
     '"purchases": 0, "revenue": 0.0, "update_time": "2024-01-05 13:02:07.123"}', T),
    (2, "product-analytics", '{"product_id": "p1"}',
     '{"product_id": "p1", "product_name": null, "product_category": "Home", "view_count": 3, "cart_adds": null, '
     '"purchases": 1, "revenue": null, "update_time": "2024-01-05 13:05:00.000"}', T),
    (3, "product-analytics", '{"product_id": "p2"}',
     '{"product_id": "p2", "product_name": "Atlas", "view_count": 2, "update_time": "2024-01-06 00:00:00.000"}', T),
    (4, "product-analytics", '{"product_id": "p2"}', None, T),
    (5, "product-analytics", '{"product_id": "p3"}', '{"product_id": "p3", "view_count": 4, "upd', T),
    (6, "product-analytics", '{"product_id": "p3"}',
     '{"product_id": "p3", "view_count": 4, "update_time": null}', T),
    (7, "user-session-analytics", '{"session_id": "s1"}',
     '{"session_id": "s1", "user_id": null, "session_start": "2024-01-05 10:00:00.000", "session_end": null, '
     '"page_views": 2, "product_views": 0, "cart_adds": 0, "purchases": 0, "total_spent": null}', T),
    (8, "active-users-per-minute", '{"window_start": "2024-01-05 10:00:00.000", "window_end": "2024-01-05 10:01:00.000"}',
     '{"window_start": "2024-01-05 10:00:00.000", "window_end": "2024-01-05 10:01:00.000", "active_users": 5}', T),
    (9, "active-users-per-minute", '{"window_start": "2024-01-05 10:00:00.000", "window_end": "2024-01-05 10:01:00.000"}',
     '{"window_start": "2024-01-05 10:00:00.000", "window_end": "2024-01-05 10:01:00.000", "active_users": null}', T),
    (10, "active-users-per-minute", '{"window_start": "2024-01-05 10:01:00.000", "window_end": "2024-01-05 10:02:00.000"}',
     None, T),
]


@pytest.fixture(scope="module")
def topic(spark):
    return spark.createDataFrame(RECORDS, "seq long, topic string, record_key string, record_value string, "
                                          "published_at timestamp")


def test_every_product_record_conformed(topic):
    out = rows_of(records.product_records(topic), "seq").set_index("seq")
    assert list(out.index) == [1, 2, 3]
    assert out.loc[2, "product_name"] == "null" and out.loc[2, "cart_adds"] == 0 and out.loc[2, "revenue"] == 0.0
    assert out.loc[3, "product_category"] == "null" and out.loc[3, "purchases"] == 0
    assert out.loc[1, "update_time"] == dt.datetime(2024, 1, 5, 13, 2, 7, 123000)


def test_latest_products_apply_deletions(topic):
    out = rows_of(records.latest_products_from_records(topic), "product_id").set_index("product_id")
    assert list(out.index) == ["p1", "p3"]
    assert out.loc["p1", "seq"] == 2 and out.loc["p1", "view_count"] == 3
    assert out.loc["p3", "seq"] == 6 and out.loc["p3", "update_time"] is None or str(out.loc["p3", "update_time"]) == "NaT"


def test_sessions_and_active_users(topic):
    sessions = rows_of(records.session_records(topic))
    assert list(sessions.user_id) == ["null"] and sessions.total_spent.iloc[0] == 0.0
    served = rows_of(records.active_user_records(topic), "seq")
    assert list(served.active_users) == [5, 0]
    keyed = rows_of(records.latest_active_user_windows(topic))
    assert len(keyed) == 1 and keyed.seq.iloc[0] == 9 and keyed.active_users.isna().all()
