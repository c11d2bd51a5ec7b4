"""The sales table loaded part by part, and very large sessions cut into tiles."""

import random

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import audience, behaviour, catalog, sales
from clickpulse.session import job_dir
from clickpulse.sources import tables
from tests.conftest import duck_for
from tests.helpers import assert_same, events_frame


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_any_split_of_the_log_gives_the_same_table(spark, request, monkeypatch, folder):
    monkeypatch.setattr(sales, "COMPACT_EVERY", 2)
    path = request.getfixturevalue(folder)
    events, expected = tables.raw_events(spark, path), duck_for(path).execute(sales.DAILY_SALES_SQL).df()
    first, second = events.approxQuantile("seq", [0.3, 0.6], 0.0)
    parts = [events.where(F.col("seq") <= first), events.where((F.col("seq") > first) & (F.col("seq") <= second)), events.where(F.col("seq") > second)]
    root = job_dir(spark, "sales-test")
    for part in (0, 1, 1, 2):  # one part twice
        table = sales.load_daily_sales(spark, parts[part], root)
    assert_same(table, expected)


def test_an_earlier_arrival_replaces_what_was_counted(spark):
    later = (9, "e1", "00:00:10", "purchase", "u", "s", "p", "Lamp", "Home", 1.0, 5, 50.0)
    earlier = (2, "e1", "00:00:10", "purchase", "u", "s", "p", "Lamp", "Garden", 1.0, 1, 10.0)
    root = job_dir(spark, "sales-test")
    assert [row.revenue for row in sales.load_daily_sales(spark, events_frame(spark, [later]), root).collect()] == [50.0]
    table = sales.load_daily_sales(spark, events_frame(spark, [earlier]), root)
    assert [(row.product_category, row.units, row.revenue) for row in table.collect()] == [("Garden", 1, 10.0)]


def test_tiles_find_every_pair_once(spark):
    chosen = random.Random(1)
    sessions = {f"s{number}": chosen.sample(range(40), size) for number, size in enumerate([40, 1, 2, 17, 0])}
    rows = [(number, None, None, "purchase", None, session, f"p{product:02}", None, None, None, None, None)
            for number, (session, product) in enumerate((s, p) for s, products in sessions.items() for p in products * 2)]
    found = {(row.product_a, row.product_b): row.sessions
             for row in behaviour.products_bought_together(events_frame(spark, rows), tile_products=7).collect()}
    expected = {(f"p{a:02}", f"p{b:02}"): sum(a in products and b in products for products in sessions.values())
                for a in range(40) for b in range(a + 1, 40)}
    assert found == expected


def test_the_catalogue_does_not_depend_on_how_the_log_was_cut(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(catalog, "COMPACT_EVERY", 2)
    events, expected = tables.raw_events(spark, odd_dir), duck_for(odd_dir).execute(catalog.PRODUCT_CATALOG_HISTORY_SQL).df()
    middle = events.approxQuantile("seq", [0.5], 0.0)[0]
    parts, root = [events.where(F.col("seq") <= middle), events.where(F.col("seq") > middle)], job_dir(spark, "catalog-test")
    for part in (0, 1, 0):
        table = catalog.load_catalog(spark, parts[part], root)
    assert_same(table, expected)


def test_a_late_event_splits_a_version_and_another_joins_two(spark):
    def offer(seq, time, price):
        return (seq, f"e{seq}", time, "product_view", "u", "s", "p", "Lamp", "Home", price, None, None)

    def versions(rows):
        return [(row.valid_from.strftime("%H"), row.valid_to and row.valid_to.strftime("%H"), row.price)
                for row in catalog.load_catalog(spark, events_frame(spark, rows), root).orderBy("valid_from").collect()]
    root = job_dir(spark, "catalog-test")
    assert versions([offer(1, "01:00:00", 5.0), offer(2, "09:00:00", 5.0)]) == [("01", None, 5.0)]
    assert versions([offer(3, "04:00:00", 7.0)]) == [("01", "04", 5.0), ("04", "09", 7.0), ("09", None, 5.0)]
    assert versions([offer(4, "04:00:00", 5.0)]) == [("01", None, 5.0)]


def test_rolling_users_join_and_leave_once(spark):
    days = {"a": [1, 3, 12], "b": [2], None: [1]}
    rows = [(number, None, f"2024-02-{day:02}T10:00:00", "page_view", user, "s", None, None, None, None, None, None)
            for number, (user, day) in enumerate((user, day) for user, on in days.items() for day in on * 2)]
    found = audience.rolling_active_users(events_frame(spark, rows)).orderBy("activity_date").collect()
    active = {user: set(on) for user, on in days.items() if user}
    expected = [tuple(sum(bool(on & set(range(day - width + 1, day + 1))) for on in active.values()) for width in (1, 7, 30))
                for day in range(1, 13)]
    assert [tuple(row)[1:] for row in found] == expected
    assert audience.rolling_active_users(events_frame(spark, rows).limit(0)).count() == 0
