"""Venue density and register on small maps and records made up for the test."""

from __future__ import annotations

import json

import numpy as np
import pytest

from samovar.plans import venues
from samovar.sources.tables import SCHEMAS, read_table


def square(left, bottom, size):
    return [[left, bottom], [left + size, bottom], [left + size, bottom + size, 7.0], [left, bottom + size], [left, bottom]]


def venue_rows(spark, rows):
    names = SCHEMAS["venue"].names
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS["venue"])


def test_density_counts_what_lies_inside(spark):
    shapes = {
        "ring": {"type": "Polygon", "coordinates": [square(0, 0, 1), square(0.25, 0.25, 0.5)]},
        "two parts": {"type": "MultiPolygon", "coordinates": [[square(0.25, 0.25, 0.5)], [square(2, 0, 1)]]},
        "line": {"type": "LineString", "coordinates": [[0, 0], [1, 1]]},
        "far": {"type": "Polygon", "coordinates": [square(5, 5, 1)]},
    }
    polygons = spark.createDataFrame([*((k, json.dumps(v)) for k, v in shapes.items()), ("none", None)], SCHEMAS["district_polygon"])
    x, y = np.random.default_rng(1).uniform(-0.5, 3.5, (2, 400)).round(4)
    rows = [{"venue_id": str(i // 2), "dataset_id": i % 2, "longitude_wgs84": str(a), "latitude_wgs84": str(b)} for i, (a, b) in enumerate(zip(x, y))]
    got = {r.raw_district: r for r in venues.district_density(venue_rows(spark, [*rows, {"venue_id": "x", "dataset_id": 1, "longitude_wgs84": "н/д"}]), polygons).collect()}
    within = lambda left, bottom, size: (x > left) & (x < left + size) & (y > bottom) & (y < bottom + size)
    middle = within(0.25, 0.25, 0.5)
    count = lambda inside: len(set(np.flatnonzero(inside) // 2))
    assert got["ring"].venues == count(within(0, 0, 1) & ~middle)
    assert got["two parts"].venues == count(middle | within(2, 0, 1))
    assert (got["far"].venues, got["far"].per_km2) == (0, 0.0)
    for name in ("line", "none"):
        assert tuple(got[name])[1:] == (None, None, None)
    # At the equator a degree measures 111.32 km to the east and 110.57 km to the north.
    degree = 111.32 * 110.57
    assert got["ring"].area_km2 == pytest.approx(0.75 * degree, rel=1e-3)
    assert got["two parts"].area_km2 == pytest.approx(1.25 * degree, rel=1e-3)


def test_density_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMAS["district_polygon"])
    assert venues.district_density(venue_rows(spark, []), empty).count() == 0


def test_register_takes_the_first_listing(spark):
    area = spark.createDataFrame([("Лесное", "Лесной округ", "ЛО")], SCHEMAS["district_area"])
    rows = [
        {"venue_id": "1", "dataset_id": 2, "name": "later", "district": "Лесное"},
        {"venue_id": "1", "dataset_id": 1, "name": "Кофе-Точка", "district": "район Лесное", "longitude_wgs84": "37.62", "latitude_wgs84": "55.75"},
        {"venue_id": "1", "dataset_id": 1, "name": "Кофе-Точка", "district": "район Лесное", "longitude_wgs84": "37.62", "latitude_wgs84": "55.75"},
        {"venue_id": "2", "dataset_id": 1, "district": "elsewhere"},
    ]
    got = {r.venue_id: r for r in venues.build_register(venue_rows(spark, rows), area).collect()}
    assert (got["1"].name, got["1"].area, got["1"].district, got["1"].listings) == ("Кофе Точка", "Лесной округ", "Лесное", 2)
    assert (got["1"].easting, got["1"].northing) == pytest.approx((-2703416.07, 7639858.17), abs=0.01)
    assert (got["2"].area, got["2"].stated_district, got["2"].listings) == (None, "elsewhere", 1)


def test_register_has_every_mapped_venue_once(spark, sf_small):
    ids = [r.venue_id for r in venues.build_register_job(spark, sf_small).select("venue_id").collect()]
    mapped = venues.assign_area_job(spark, sf_small).where("area is not null").select("venue_id").distinct().count()
    assert len(ids) == len(set(ids)) and 0.95 * mapped < len(ids) <= mapped
    assert len(ids) < read_table(spark, sf_small, "venue").select("venue_id").distinct().count()
