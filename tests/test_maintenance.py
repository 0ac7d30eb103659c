"""Fleet results worked out by hand on ten orders, published changes and recorded rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from samovar.plans import fleet
from samovar.sources.tables import SCHEMAS

# Made up for the test: car class of each type, driver of each assignment, prices, and per order its
# assignment, tariff, estimated and actual distance.
CLASSES = ["Economy", "Comfort", "Business"]
TYPE_CLASS = [1, 2, 3, 2, 1, 3, 1, 2, 1]
DRIVERS = [4, 4, 2, 6, 6, 8, 5, 3, 8]
PRICES = [20, 45, 70, 110]
ORDERS = [
    (1, 1, "12.0", "12.5"), (2, 2, "6.4", "7.0"), (3, 4, "4.0", "3.5"), (3, 1, "20.0", "21.0"), (5, 3, "14.0", "14.5"),
    (4, 2, "3.3", "4.0"), (7, 3, "5.5", "5.0"), (5, 1, "31.0", "30.0"), (8, 2, "11.0", "12.0"), (1, 4, "7.7", "8.0"),
]


def small_fleet(spark, more_orders=(), more_cars=()):
    """Tables of nine cars, types, drivers and assignments and ten orders; assignment n drives car n of type n."""
    born, day = dt.date(1990, 1, 1), lambda n: dt.date(2024, 3, n)
    orders = [(*o, day(n)) for n, o in enumerate(ORDERS, 1)] + list(more_orders)
    rows = {
        "taxi_car_class": [(n, name) for n, name in enumerate(CLASSES, 1)],
        "taxi_car_type": [(n, n, f"brand {n}", c) for n, c in enumerate(TYPE_CLASS, 1)],
        "taxi_tariff": [(n, f"tariff {n}", Decimal(p), "День", "МКАД") for n, p in enumerate(PRICES, 1)],
        "taxi_driver": [(n, f"{n:012d}", f"name {n}", f"surname {n}", None, born, None, None) for n in range(1, 10)],
        "taxi_car": [(n, f"А{n:03d}АА77", "red", born, n) for n in range(1, 10)] + list(more_cars),
        "taxi_assignment": [(n, n, d) for n, d in enumerate(DRIVERS, 1)],
        "taxi_order": [(n, a, when, "from", "to", 1, t, Decimal(e), None) for n, (a, t, e, _, when) in enumerate(orders, 1)],
        "taxi_payment": [(n, n, Decimal(km), None) for n, (*_, km, _) in enumerate(orders, 1)],
    }
    return {name: spark.createDataFrame(table, SCHEMAS[name]) for name, table in rows.items()}


def drivers(rows) -> list[int]:
    return sorted(r.driver_id for r in rows.collect())


def test_reports_of_ten_orders(spark):
    t = small_fleet(spark)
    assert [(r.driver_id, r.top_cost) for r in fleet.top_earner_by_ride(t).collect()] == [(6, Decimal("1015.00"))]
    assert [(r.driver_id, r.total_cost) for r in fleet.top_earner_by_total(t).collect()] == [(6, Decimal("1795.00"))]
    totals = {r.driver_id: int(r.total_cost) for r in fleet.driver_earnings(t).collect()}
    assert totals == {2: 805, 3: 540, 4: 1445, 5: 350, 6: 1795}
    assert sorted(r.id for r in fleet.prune_unused_types(t)["deleted"].collect()) == [6, 9]
    for by, tariff, price in (("price_sum", 4, "121.00"), ("revenue", 3, "77.00")):
        assert {r.id: r.price for r in fleet.raise_top_tariff(t, by=by).collect()} == {n: Decimal(p) for n, p in enumerate(PRICES, 1)} | {tariff: Decimal(price)}


@pytest.mark.parametrize(("order", "by_ride", "by_total"), [
    ((9, 4, "9", "9.5"), [8], [6]), ((1, 3, "14", "14.5"), [4, 6], [4]), ((1, 1, "17", "17.5"), [6], [4, 6]),
])
def test_one_more_ride_moves_the_top(spark, order, by_ride, by_total):
    t = small_fleet(spark, [(*order, dt.date(2024, 3, 11))])
    assert drivers(fleet.top_earner_by_ride(t)) == by_ride
    assert drivers(fleet.top_earner_by_total(t)) == by_total


def test_latest_month_by_number_and_by_calendar(spark):
    t = small_fleet(spark, [(1, 1, "5", "5", dt.date(2023, 11, 5))])
    assert [fleet.latest_month_report(t, by=by).count() for by in ("month_number", "calendar")] == [1, 10]


def test_published_changes_are_found(spark, scratch_dir):
    t = small_fleet(spark, more_cars=[(10, "В010ВВ77", "blue", dt.date(2020, 1, 1), 1)])
    assert fleet.published_tables(spark, scratch_dir) == {}
    report = {r.table_name: r for r in fleet.publish_changes(spark, t, scratch_dir, "first").collect()}
    tables = fleet.published_tables(spark, scratch_dir)
    assert {name: table.count() for name, table in tables.items()} == {name: r.rows_after for name, r in report.items()}
    assert {name: (r.rows_before, r.rows_after, r.rows_updated) for name, r in report.items()} == {
        "taxi_car": (10, 7, 0), "taxi_car_type": (9, 7, 0), "taxi_assignment": (9, 7, 0), "taxi_tariff": (4, 4, 1), "taxi_order": (10, 10, 0),
    }
    assert tables["taxi_order"].where("prediction_cost is not null").isEmpty()
    fewer = t | {"taxi_order": t["taxi_order"].where("id <= 5")}
    fleet.publish_changes(spark, fewer, scratch_dir, "second")
    assert fleet.published_tables(spark, scratch_dir)["taxi_order"].count() == 5
    fleet.publish_changes(spark, t, scratch_dir, "first")  # the same input again: nothing to write, but current once more
    assert fleet.published_tables(spark, scratch_dir)["taxi_order"].count() == 10


def test_published_changes_are_found_without_a_folder(spark, sf_tiny):
    locations = {r.table_name: r.location for r in fleet.publish_changes_job(spark, sf_tiny).collect()}
    assert {name: table.inputFiles()[0].removeprefix("file:").lstrip("/").rsplit("/", 1)[0] for name, table in fleet.published_tables(spark).items()} == {
        name: place.removeprefix("file:").lstrip("/") for name, place in locations.items()
    }


def test_appends_obey_the_recorded_rule(spark, scratch_dir):
    order = small_fleet(spark, [(1, 1, km, "5", dt.date(2024, 3, 12)) for km in ("2.00", "2.01")])["taxi_order"]
    aside = fleet.enforce_min_distance(spark, order, scratch_dir)
    assert [r.id for r in aside.collect()] == [11]
    again = order.withColumnRenamed("id", "source_id").withColumn("estimated_route_length", F.expr("if(source_id = 1, null, estimated_route_length)"))
    added, refused = fleet.append_orders(spark, f"{scratch_dir}/taxi_order", [again], rules_dir=f"{scratch_dir}/rules")
    assert [(r.source_id, r.broken) for r in refused.collect()] == [(11, ["order_min_distance"])]
    assert sorted(r.id for r in added.collect()) == list(range(13, 24))
    assert spark.read.parquet(f"{scratch_dir}/taxi_order").count() == 22
