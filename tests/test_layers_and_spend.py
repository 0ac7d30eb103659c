"""District polygons, map layers and monthly spending."""

from __future__ import annotations

import pytest

from samovar.plans import venues


def test_district_polygons_are_projected(spark):
    ring = "[[37.62, 55.75], [37.63, 55.75, 120], [37.62, 55.76], [37.62, 55.75]]"
    rows = [
        ("район Арбат ", f'{{"type": "Polygon", "coordinates": [{ring}]}}'),
        ("a", f'{{"type": "MultiPolygon", "coordinates": [[{ring}], [{ring}, {ring}]]}}'),
        ("b", None), ("c", '{"type": "Point", "coordinates": [1, 2]}'), ("d", "no json"), ("e", '{"type": "Polygon", "coordinates": [[["x", 2]]]}'),
    ]
    areas = spark.createDataFrame([("Арбат", "Центр", "Ц")], "district string, area string, area_short string")
    got = {r.raw_district: r for r in venues.district_polygons(spark.createDataFrame(rows, "district string, geometry string"), areas).collect()}
    first = got["район Арбат "]
    assert (first.district, first.area, first.area_short) == ("Арбат", "Центр", "Ц")
    assert first.polygons[0][0][0] == pytest.approx([-2703416.07, 7639858.17], abs=0.01)
    assert [len(p) for p in first.polygons[0][0]] == [2] * 4 and [len(p) for p in got["a"].polygons] == [1, 2]
    assert [got[k].polygons for k in "bcde"] == [None] * 4


def test_map_layers_hold_points_and_polygons(spark, sf_tiny):
    seen = {(r.layer, r.kind) for r in venues.map_layers_job(spark, sf_tiny).select("layer", "kind").distinct().collect()}
    assert seen == {("city", "point"), ("city", "polygon"), ("area", "point"), ("area", "polygon")}
