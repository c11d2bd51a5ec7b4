"""Rollups: hand-built edge cases and agreement with equivalent SQL on the stored tables."""

import datetime as dt

import pytest

from clickpulse.operators import rollups
from clickpulse.sources import tables
from tests.conftest import duck_for
from tests.helpers import assert_same, events_frame, rows_of, ts


def test_active_users_per_minute_golden(spark):
    out = rows_of(rollups.active_users_per_minute(events_frame(spark)), "window_start")
    assert [(r.window_start.strftime("%H:%M"), r.active_users) for r in out.itertuples()] == [
        ("00:00", 3), ("00:01", 2), ("00:03", 2)]
    assert all(out.window_end - out.window_start == dt.timedelta(minutes=1))


def test_product_analytics_golden(spark):
    out = rows_of(rollups.product_analytics(events_frame(spark)), "product_id")
    got = [(r.product_id, r.product_name, r.product_category, r.view_count, r.cart_adds, r.purchases,
            None if r.revenue != r.revenue else r.revenue) for r in out.itertuples()]
    assert got == [("p1", "Lamp XL", "Home", 2, 1, 1, 40.0), ("p2", "Atlas", "Books", 1, 0, 1, 5.5),
                   ("p3", "Ball", "Sports", 0, 0, 1, None)]
    assert list(out.update_time.dt.strftime("%H:%M:%S")) == ["00:01:00", "00:03:00", "00:03:05"]


def test_user_session_analytics_golden(spark):
    out = rows_of(rollups.user_session_analytics(events_frame(spark)), ["session_id", "user_id"])
    got = {(r.session_id, r.user_id): (r.page_views, r.product_views, r.cart_adds, r.purchases, r.total_spent)
           for r in out.itertuples()}
    assert got[("s1", "u1")] == (1, 2, 0, 0, 0.0)
    assert got[("s2", "u2")] == (0, 0, 1, 2, 40.0)
    assert got[("s3", "u3")] == (0, 1, 0, 1, 5.5)
    assert got[("s3", "u5")][:4] == (0, 0, 0, 1) and got[("s3", "u5")][4] != got[("s3", "u5")][4]
    assert got[("s5", None)] == (0, 0, 0, 0, 0.0)
    s2 = out[out.session_id == "s2"].iloc[0]
    assert s2.session_start.to_pydatetime() == ts("00:00:59.999").replace(tzinfo=None)


def test_user_sessions_latest_keeps_last_writer(spark):
    out = rows_of(rollups.user_sessions_latest(events_frame(spark)), "session_id")
    assert list(out.session_id) == ["s1", "s2", "s3", "s4", "s5"]
    assert out[out.session_id == "s3"].iloc[0].user_id == "u5"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
def test_approx_active_users_within_bound(spark, request, folder):
    events = tables.raw_events(spark, request.getfixturevalue(folder))
    exact = rollups.active_users_per_minute(events).withColumnRenamed("active_users", "exact")
    approx = rollups.approx_active_users_per_minute(events)
    joined = rows_of(approx.join(exact, ["window_start", "window_end"], "full_outer"))
    assert joined.exact.notna().all() and joined.active_users.notna().all()
    err = (joined.active_users - joined.exact).abs()
    assert (err <= (0.05 * joined.exact).clip(lower=2)).all()
    assert ((joined.active_users == 0) == (joined.exact == 0)).all()


@pytest.mark.parametrize("name,fn", [
    ("ACTIVE_USERS_PER_MINUTE_SQL", rollups.active_users_per_minute),
    ("PRODUCT_ANALYTICS_SQL", rollups.product_analytics),
    ("USER_SESSION_ANALYTICS_SQL", rollups.user_session_analytics),
    ("USER_SESSIONS_LATEST_SQL", rollups.user_sessions_latest),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rollups_match_equivalent_sql(spark, request, folder, name, fn):
    path = request.getfixturevalue(folder)
    expected = duck_for(path).execute(getattr(rollups, name)).df()
    assert_same(fn(tables.raw_events(spark, path)), expected)
