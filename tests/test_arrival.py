"""Arrival-order scans: changelogs, lateness and out-of-order versions.

The blocked scan must give the same answer whatever the block size, and the
answer must equal a sequential replay.
"""

import pandas as pd
import pytest

from clickpulse.operators import changelog, diagnostics, lateness
from clickpulse.sources import tables
from tests.conftest import duck_for
from tests.helpers import assert_same, events_frame, rows_of


def test_product_changelog_golden(spark):
    out = rows_of(changelog.product_changelog(events_frame(spark)), "seq")
    assert list(out.seq) == [2, 4, 5, 6, 7, 8, 9, 10]
    last = out.groupby("product_id").tail(1).set_index("product_id")
    assert last.loc["p1", "product_name"] == "Lamp XL" and last.loc["p1", "revenue"] == 40.0


def test_session_changelog_golden(spark):
    out = rows_of(changelog.session_changelog(events_frame(spark)), "seq")
    # every golden row changes its group's counts or times, except none: all 11 emit
    assert list(out.seq) == list(range(1, 12))


@pytest.mark.parametrize("rows_per_block", [1, 7, 1 << 20])
def test_changelogs_do_not_depend_on_block_size(spark, sf001, rows_per_block):
    events = tables.raw_events(spark, sf001)
    con = duck_for(sf001)
    assert_same(changelog.product_changelog(events, rows_per_block=rows_per_block),
                con.execute(changelog.PRODUCT_CHANGELOG_SQL).df())
    assert_same(changelog.session_changelog(events, rows_per_block=rows_per_block),
                con.execute(changelog.SESSION_CHANGELOG_SQL).df())


@pytest.mark.parametrize("folder", ["odd_dir", "sf01"])
def test_changelogs_match_equivalent_sql_on_more_rows(spark, request, folder):
    path = request.getfixturevalue(folder)
    events = tables.raw_events(spark, path)
    con = duck_for(path)
    assert_same(changelog.product_changelog(events, rows_per_block=50), con.execute(changelog.PRODUCT_CHANGELOG_SQL).df())
    assert_same(changelog.session_changelog(events, rows_per_block=50), con.execute(changelog.SESSION_CHANGELOG_SQL).df())


def test_last_version_equals_rollup(spark, sf001):
    from clickpulse.operators import rollups
    events = tables.raw_events(spark, sf001)
    versions = rows_of(changelog.product_changelog(events), "seq")
    last = versions.groupby("product_id").tail(1).set_index("product_id").sort_index()
    rollup = rows_of(rollups.product_analytics(events)).set_index("product_id").sort_index()
    assert list(last.index) == list(rollup.index)
    for c in ("view_count", "cart_adds", "purchases", "product_name", "product_category", "update_time"):
        assert (last[c].fillna(-1) == rollup[c].fillna(-1)).all(), c
    assert ((last.revenue - rollup.revenue).abs().fillna(0) < 1e-6).all()


def sequential_late_flags(events: pd.DataFrame) -> pd.DataFrame:
    """Brute force: walk the rows in seq order keeping the greatest time seen."""
    rows = events[events.event_timestamp.notna()].sort_values("seq")
    seen = None
    out = []
    for r in rows.itertuples():
        t = r.event_timestamp.floor("ms")
        window = t.floor("min")
        late = seen is not None and window + pd.Timedelta(minutes=1) - pd.Timedelta(milliseconds=1) <= seen - pd.Timedelta(seconds=5)
        out.append((r.seq, r.user_id, window, late, (seen - t) if late else None))
        seen = t if seen is None else max(seen, t)
    return pd.DataFrame(out, columns=["seq", "user_id", "window_start", "late", "delay"])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
def test_late_drop_equals_sequential_replay(spark, request, folder):
    path = request.getfixturevalue(folder)
    events = tables.raw_events(spark, path)
    flags = sequential_late_flags(events.select("seq", "user_id", "event_timestamp").toPandas())
    expected = (flags[~flags.late].groupby("window_start").user_id.nunique().rename("active_users").reset_index())
    expected["window_start"] = expected.window_start.astype("datetime64[us]")
    for rows_per_block in (3, 1 << 20):
        got = rows_of(lateness.active_users_late_drop(events, rows_per_block=rows_per_block), "window_start")
        assert len(got) == len(expected)
        assert list(got.active_users) == list(expected.active_users)
    report = rows_of(lateness.late_event_report(events, rows_per_block=5), "window_start")
    assert report.late_events.sum() == flags.late.sum()
    assert report.events.sum() == len(flags)


def test_late_drop_golden(spark):
    out = rows_of(lateness.active_users_late_drop(events_frame(spark)), "window_start")
    assert [(r.window_start.strftime("%H:%M"), r.active_users) for r in out.itertuples()] == [
        ("00:00", 2), ("00:01", 2), ("00:03", 2)]
    report = rows_of(lateness.late_event_report(events_frame(spark)), "window_start")
    first = report.iloc[0]
    assert (first.events, first.late_events, first.max_delay_ms) == (5, 1, 36000)


@pytest.mark.parametrize("rows_per_block", [2, 1 << 20])
def test_out_of_order_versions_match_equivalent_sql(spark, sf001, rows_per_block):
    expected = duck_for(sf001).execute(diagnostics.OUT_OF_ORDER_VERSIONS_SQL).df()
    assert_same(diagnostics.out_of_order_versions(tables.product_updates(spark, sf001), rows_per_block=rows_per_block),
                expected)


def test_a_far_off_position_leaves_the_blocks_even(spark):
    from pyspark.sql import functions as F

    from clickpulse.operators.arrival import seq_blocks
    rows = spark.range(100_000).select(F.when(F.col("id") == 0, 10 ** 15).otherwise(F.col("id")).alias("seq"))
    sizes = [row["count"] for row in rows.groupBy(seq_blocks(rows, rows_per_block=1000).alias("block")).count().collect()]
    assert sum(sizes) == 100_000 and len(sizes) >= 90 and max(sizes) < 2000
    ordered = rows.select("seq", seq_blocks(rows, rows_per_block=1000).alias("block")).orderBy("seq").collect()
    assert all(a.block <= b.block for a, b in zip(ordered, ordered[1:]))
