"""Contract checks, audits and traffic reports."""

import pytest

from clickpulse.operators import diagnostics, quality
from clickpulse.sources import tables
from tests.conftest import duck_for
from tests.helpers import GOLDEN, assert_same, events_frame, rows_of


def test_validate_golden(spark):
    out = rows_of(quality.validate_events(events_frame(spark)), "seq").set_index("seq")
    # the client and page fields of the built rows: page views lack page_url
    assert list(out.loc[1, "violations"]) == ["missing:page_url"]
    assert list(out.loc[2, "violations"]) == [] and out.loc[2, "valid"]
    assert list(out.loc[4, "violations"]) == []
    assert list(out.loc[5, "violations"]) == ["missing:order_id"]
    assert list(out.loc[10, "violations"]) == ["missing:order_id", "missing:total_amount"]
    assert list(out.loc[11, "violations"]) == ["missing:user_id", "unknown_event_type"]


def test_odd_types_are_unknown(spark):
    rows = [(i, f"x{i}", "00:00:01", t, "u", "s", None, None, None, None, None, None)
            for i, t in enumerate(["Purchase", "page-view", "PRODUCT_VIEW ", "", None, "checkout_start"])]
    out = rows_of(quality.validate_events(events_frame(spark, rows)))
    assert all("unknown_event_type" in list(v) for v in out.violations)


def test_split_valid(spark):
    clean, bad = quality.split_valid(events_frame(spark))
    assert clean.count() + bad.count() == len(GOLDEN)
    assert "violations" in bad.columns and "violations" not in clean.columns


@pytest.mark.parametrize("name,fn", [
    ("VALIDATE_EVENTS_SQL", quality.validate_events),
    ("PROJECT_BASIC_EVENTS_SQL", quality.project_basic_events),
    ("PURCHASE_AMOUNT_AUDIT_SQL", quality.purchase_amount_audit),
    ("DUPLICATE_EVENT_REPORT_SQL", quality.duplicate_event_report),
    ("SESSION_USER_CONFLICTS_SQL", quality.session_user_conflicts),
    ("EVENT_MIX_BY_DAY_SQL", quality.event_mix_by_day),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quality_matches_equivalent_sql(spark, request, folder, name, fn):
    path = request.getfixturevalue(folder)
    expected = duck_for(path).execute(getattr(quality, name)).df()
    assert_same(fn(tables.raw_events(spark, path)), expected)


def test_duplicate_report_takes_type_of_first_copy(spark):
    rows = [(1, "e", "00:00:01", None, "u", "s", None, None, None, None, None, None),
            (2, "e", "00:00:01", "page_view", "u", "s", None, None, None, None, None, None),
            (3, "e", "00:00:01", "purchase", "u", "s", None, None, None, None, None, None)]
    out = rows_of(quality.duplicate_event_report(events_frame(spark, rows))).iloc[0]
    assert (out.copies, out.first_seq, out.last_seq, out.event_type, out.distinct_types) == (3, 1, 3, None, 2)


def test_history_inflation_and_reconcile(spark, sf001):
    expected = duck_for(sf001).execute(diagnostics.HISTORY_INFLATION_BY_PRODUCT_SQL).df()
    assert_same(diagnostics.history_inflation_by_product(tables.product_updates(spark, sf001)), expected)
    rec = rows_of(diagnostics.reconcile_product_updates(tables.raw_events(spark, sf001),
                                                         tables.product_updates(spark, sf001)))
    assert (rec.in_events | rec.in_updates).all()


def test_reconcile_agrees_with_itself(spark):
    from clickpulse.operators import rollups
    from pyspark.sql import functions as F
    events = events_frame(spark)
    served = rollups.product_analytics(events).withColumn("seq", F.lit(1))
    assert diagnostics.reconcile_product_updates(events, served).count() == 0


def test_name_collisions(spark):
    rows = [(1, "a", "00:00:01", "product_view", "u", "s", "p1", "Lamp", "Home", 1.0, None, None),
            (2, "b", "00:00:02", "product_view", "u", "s", "p2", "Lamp", "Home", 1.0, None, None),
            (3, "c", "00:00:03", "product_view", "u", "s", "p3", "Lamp", "home", 1.0, None, None)]
    out = rows_of(diagnostics.product_name_collisions(events_frame(spark, rows)))
    assert [tuple(r) for r in out.itertuples(index=False)] == [("Lamp", "Home", 2, 2, 0.0)]
