"""Portal downloads against a plain reading of the same responses."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from samovar.plans import portal
from samovar.sources.tables import SCHEMAS, read_table


def read_body(body):
    try:
        records = json.loads(body or "")
    except ValueError:
        return None
    return records if isinstance(records, list) else None


def text(value):
    return value if value is None or isinstance(value, str) else str(value)


def plain_downloads(catalog, pages):
    """Per dataset and day: venues by id (the last record sent), and whether every page could be read."""
    first = min((r.category_id for r in catalog if r.category_name == portal.CATERING), default=None)
    wanted = {r.dataset_id for r in catalog if r.category_name == portal.CATERING and r.category_id == first}
    out = {}
    for page in sorted((p for p in pages if p.dataset_id in wanted), key=lambda p: p.page_id):
        venues, skips = out.setdefault(page.dataset_id, {}).setdefault(page.saved_on, ({}, {}))
        records = read_body(page.body)
        skips[page.skip] = skips.get(page.skip, False) or records is not None
        for record in records or []:
            cells = record.get("Cells") or {}
            if cells.get("ID") is not None:
                venues[text(cells["ID"])] = {k: v for k, v in cells.items() if v is not None}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_and_changes_equal_a_plain_reading(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    catalog, pages = (read_table(spark, base, name).collect() for name in ("portal_catalog", "portal_page"))
    loaded, changed = {}, {}
    for dataset, days in plain_downloads(catalog, pages).items():
        (later, later_skips), *before = [days[day] for day in sorted(days, reverse=True)]
        for id, cells in later.items():
            seats = text(cells.get("SeatsCount"))
            fixed = [int(seats) if f == "SeatsCount" and re.fullmatch("[0-9]+", seats or "") else None if f == "SeatsCount" else cells.get(f) for f in portal.KNOWN_FIELDS]
            loaded[dataset, id] = (*fixed, sorted(cells.keys() - {"ID", *portal.KNOWN_FIELDS}))
        if before:
            earlier, earlier_skips = before[0]
            for id in later.keys() | earlier.keys():
                fields = [f for f in portal.COMPARED_FIELDS if text(later.get(id, {}).get(f)) != text(earlier.get(id, {}).get(f))]
                if id not in earlier and all(earlier_skips.values()):
                    changed[dataset, id] = ("opened", [])
                elif id not in later and all(later_skips.values()):
                    changed[dataset, id] = ("closed", [])
                elif id in later and id in earlier and fields:
                    changed[dataset, id] = ("changed", fields)
    rows = portal.load_venues_job(spark, base).collect()
    assert len(rows) == len(loaded) and {(r[0], r[1]): tuple(r)[2:] for r in rows} == loaded
    rows = portal.venue_changes_job(spark, base).collect()
    assert len(rows) == len(changed) and {(r[0], r[1]): tuple(r)[2:] for r in rows} == changed
    assert {r.change for r in rows} == {"opened", "closed", "changed"}


def test_fields_of_later_pages_become_columns(spark, scratch_dir):
    # Made-up responses for the test.
    day, cells = dt.date(2024, 1, 1), lambda **c: {"Cells": c}
    bodies = [
        (0, [cells(ID=1, Name="a", Email="x@example"), cells(Name="no id")]),
        (1000, "cut short ["), (1000, [cells(ID=2, EMail="y@example", Terrace=True, Area=12, name="b"), cells(ID=3, Area=7.5, Hours=[{"from": 9}])]),
        (2000, None), (3000, [cells(ID=1, Name="a2"), cells(ID=4, Area="large")]),
    ]
    pages = [(n, 7, day, skip, body if body is None or isinstance(body, str) else json.dumps(body)) for n, (skip, body) in enumerate(bodies)]
    catalog = spark.createDataFrame([(1, 1, portal.CATERING, 7), (2, 1, portal.CATERING, None)], SCHEMAS["portal_catalog"])
    portal.load_venues(spark, catalog, spark.createDataFrame(pages, SCHEMAS["portal_page"]), scratch_dir)
    read = lambda name: spark.read.parquet(f"{scratch_dir}/{name}")
    venue = {r.venue_id: r.asDict() for r in read("venue").collect()}
    assert venue["2"]["EMail"] == "y@example" and venue["2"]["Terrace"] is True and venue["2"]["name_2"] == "b" and venue["2"]["name"] is None
    assert venue["3"]["Hours"] == '[{"from":9}]' and [venue[i]["Area"] for i in "1234"] == [None, "12", "7.5", "large"]
    assert venue["1"]["name"] == "a2" and "Email" not in venue["1"]  # the last record of venue 1 has no address
    assert {r.name: r.venues for r in read("fields").collect()} == {"EMail": 1, "Terrace": 1, "Area": 3, "name": 1, "Hours": 1}
    assert sorted((r.page_id, r.skip) for r in read("unreadable").collect()) == [(1, 1000), (3, 2000)]
    assert [json.loads(r.cells) for r in read("without_id").collect()] == [{"Name": "no id"}]
    assert [r.skip for r in read("missing").collect()] == [2000]


def test_columns_of_names_that_differ_in_case():
    assert portal.column_names(["Email", "EMail", "email_2", "District"], ["district"]) == {
        "District": "District_2", "EMail": "EMail", "Email": "Email_2", "email_2": "email_2_2",
    }


def test_no_pages(spark, scratch_dir):
    empty = [spark.createDataFrame([], SCHEMAS[name]) for name in ("portal_catalog", "portal_page")]
    assert portal.load_venues(spark, *empty, scratch_dir).count() == 0 and portal.venue_changes(*empty).count() == 0
