"""Totals by the clock against joining every refresh with the versions it sees."""

import datetime as dt
import random

import pytest

from clickpulse.operators import clock
from clickpulse.plans import batch
from tests.conftest import duck_for
from tests.helpers import assert_same

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_a_month_of_refreshes_equals_the_definition(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(batch.key_metrics_by_clock(spark, path), duck_for(path).execute(clock.KEY_METRICS_BY_CLOCK_SQL).df())


def test_versions_published_out_of_order_and_at_the_edges(spark):
    chosen = random.Random(4)
    rows = []
    for seq in range(400):  # made up for the test: arrival order and publishing time disagree, and many times fall on a refresh
        published = DAY + dt.timedelta(seconds=10 * chosen.randint(-50, 400), microseconds=chosen.choice([0, 0, 1]))
        updated = chosen.choice([None, published - dt.timedelta(seconds=10 * chosen.randint(-20, 800), microseconds=chosen.choice([0, 1]))])
        rows.append((f"p{chosen.randint(0, 12)}", seq, published, seq, 1, 2, seq / 100, updated))
    versions = spark.createDataFrame(rows, """product_id string, seq long, published_at timestamp, view_count long, cart_adds long,
                                     purchases long, revenue double, update_time timestamp""")
    last = DAY + dt.timedelta(seconds=3605)
    found = clock.key_metrics_by_clock(versions, DAY, last, interval_seconds=20, range_hours=1).collect()
    assert len(found) == 181
    for number, row in enumerate(sorted(found)):
        now = DAY + dt.timedelta(seconds=20 * number)
        newest: dict = {}
        for one in rows:
            if one[2] <= now:
                newest[one[0]] = max(newest.get(one[0], one), one, key=lambda version: version[1])
        kept = [one for one in newest.values() if one[7] and now - dt.timedelta(hours=1) <= one[7] <= now]
        assert row[1:] == (sum(one[3] for one in kept), len(kept), 2 * len(kept), pytest.approx(sum(one[6] for one in kept), abs=0.005))


def test_the_plan_has_no_cross_join_and_bad_limits_are_refused(spark, sf001):
    plan = batch.key_metrics_by_clock(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    for arguments in ({"interval_seconds": 4}, {"interval_seconds": 301}, {"last": "2023-12-31T00:00:00"}):
        with pytest.raises(ValueError, match="refresh"):
            batch.key_metrics_by_clock(spark, sf001, **arguments)
