"""Sources: catalog lookup, page planning and record flattening."""

from __future__ import annotations

import json
import os
from samovar.sources import catalog as portal


def test_page_plan_counts():
    plan = lambda **limit: [(p.dataset_id, list(p.skips)) for p in portal.plan_pages({1: 0, 2: 1, 3: 1000, 4: 2001}, **limit)]
    assert plan() == [(2, [0]), (3, [0]), (4, [0]), (4, [1000]), (4, [2000])]
    assert plan(max_partitions=3) == [(2, [0]), (3, [0]), (4, [0, 1000]), (4, [2000])]


class FailingOnce(portal.SavedPages):
    """A portal, made up for the test, that refuses the first request for each page."""

    def page(self, dataset_id: int, skip: int, top: int) -> str:
        mark = f"{self.folder}/{dataset_id}/{skip}.asked"
        if not os.path.exists(mark):
            open(mark, "w").close()
            raise ConnectionError("too many requests")
        return super().page(dataset_id, skip, top)


def test_first_category_with_exact_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "catalog.json")
    # Made-up catalog for the test.
    doc = {"categories": [{"Name": "Food ", "Datasets": [9]}, {"Name": "Food", "Datasets": [1, 2]}, {"Name": "Food", "Datasets": [3]}]}
    with open(path, "w") as fh:
        fh.write(json.dumps(doc))
    got = [r.dataset_id for r in portal.catalog_datasets(portal.read_catalog(spark, path), "Food").collect()]
    assert got == [1, 2]


def test_flatten_missing_key_is_null(spark):
    # Made-up page for the test: the second record lacks Name and SeatsCount.
    body = json.dumps([
        {"Cells": {"ID": "1", "Name": "A", "SeatsCount": 5}},
        {"Cells": {"ID": "2", "District": "X"}},
    ])
    pages = spark.createDataFrame([(7, 0, body)], "dataset_id long, skip long, body string")
    rows = portal.flatten_records(pages).collect()
    assert [(r.venue_id, r.name, r.district, r.seats_count, r.dataset_id) for r in rows] == [
        ("1", "A", None, 5, 7), ("2", None, "X", None, 7)]


def test_saved_pages_transport_end_to_end(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "portal")
    os.makedirs(os.path.join(folder, "5"))
    records = [{"Cells": {"ID": str(i), "Name": f"n{i}"}} for i in range(3)]
    with open(os.path.join(folder, "5", "count"), "w") as fh:
        fh.write("3")
    for skip in (0, 2):
        with open(os.path.join(folder, "5", f"{skip}.json"), "w") as fh:
            json.dump(records[skip:skip + 2], fh)
    with open(os.path.join(folder, "catalog.json"), "w") as fh:
        fh.write(json.dumps({"categories": [{"Name": "c", "Datasets": [5]}]}))
    rows = portal.paged_scan(spark, os.path.join(folder, "catalog.json"), "c", FailingOnce(folder), page_size=2)
    assert sorted(r.venue_id for r in rows.collect()) == ["0", "1", "2"]
