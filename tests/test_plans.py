"""Physical plans: filters reach the scan, scans read only needed columns,
Python runs Arrow-batched, fixed lookups are broadcast."""

from __future__ import annotations

import contextlib
import io

from samovar.plans import ads, fleet, venues


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_ads_period_and_level_reach_the_parquet_scan(spark, sf_small):
    plan = _plan(ads.geo_rows(ads.read_ads(spark, sf_small)))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(date,2021-01-01)" in p and "LessThanOrEqual(date,2021-01-14)" in p for p in pushed)
    assert any("EqualTo(breakdown_set,geo)" in p for p in pushed)


def test_priced_payments_do_not_read_the_stored_cost(spark, sf_small):
    t = fleet.read_fleet(spark, sf_small)
    plan = _plan(fleet.driver_earnings(t))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "actual_route_length" in line]
    assert schemas and all("cost" not in s for s in schemas)


def test_year_filter_is_a_date_range_on_the_scan(spark, sf_small):
    plan = _plan(fleet.class_counts(fleet.read_fleet(spark, sf_small), 2023))
    assert "GreaterThanOrEqual(date_order,2023-01-01)" in plan and "LessThan(date_order,2024-01-01)" in plan


def test_district_map_is_broadcast(spark, sf_small):
    plan = _plan(venues.assign_area(venues.read_venues(spark, sf_small), venues.read_district_map(spark, sf_small)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
