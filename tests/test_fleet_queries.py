"""Fleet jobs checked against their SQL statement on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from samovar.plans import fleet

JOBS = {
    "fleet_price_rides": fleet.price_rides_job,
    "fleet_load_validate": fleet.load_validate_job,
    "fleet_catalog": fleet.catalog_job,
    "fleet_top_earner_by_ride": fleet.top_earner_by_ride_job,
    "fleet_top_earner_by_total": fleet.top_earner_by_total_job,
    "fleet_latest_month_report": fleet.latest_month_report_job,
    "fleet_latest_calendar_month_report": fleet.latest_calendar_month_report_job,
    "fleet_class_counts_by_assignment": fleet.class_counts_by_assignment_job,
    "fleet_class_counts_by_order": fleet.class_counts_by_order_job,
    "fleet_prune_unused_types": fleet.prune_unused_types_job,
    "fleet_prune_unused_cars": fleet.prune_unused_cars_job,
    "fleet_raise_top_tariff": fleet.raise_top_tariff_job,
    "fleet_raise_top_tariff_by_revenue": fleet.raise_top_tariff_by_revenue_job,
    "fleet_min_distance_rule": fleet.min_distance_rule_job,
    "fleet_add_prediction_cost": fleet.add_prediction_cost_job,
    "fleet_fill_prediction_cost": fleet.fill_prediction_cost_job,
    "fleet_driver_earnings": fleet.driver_earnings_job,
    "fleet_revenue_by_tariff": fleet.revenue_by_tariff_job,
    "fleet_monthly_class_revenue": fleet.monthly_class_revenue_job,
    "fleet_orphan_references": fleet.orphan_references_job,
    "fleet_build_snapshot": fleet.build_snapshot_job,
}


def test_snapshot_rerun_returns_the_published_snapshot(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    t = fleet.read_fleet(spark, base)
    first = sorted(map(tuple, fleet.build_snapshot(spark, t, scratch_dir, "s1").collect()))
    manifest = os.path.join(scratch_dir, "manifests", "s1")
    stamp = sorted(os.path.getmtime(os.path.join(manifest, f)) for f in os.listdir(manifest))
    second = sorted(map(tuple, fleet.build_snapshot(spark, t, scratch_dir, "s1").collect()))
    assert first == second
    assert stamp == sorted(os.path.getmtime(os.path.join(manifest, f)) for f in os.listdir(manifest))
    assert all(r[1] == r[2] + r[3] for r in first)


def test_stopped_snapshot_is_not_published(spark, data_root, scratch_dir):
    from samovar.operators import changes

    base = os.path.join(data_root, "sf0.001")
    t = fleet.read_fleet(spark, base)
    # A run that wrote some tables and stopped before its manifest.
    changes.write_tables({"taxi_car": t["taxi_car"]}, os.path.join(scratch_dir, "snapshots", "s2"))
    assert changes.published_manifest(spark, scratch_dir, "s2") is None
    with pytest.raises(FileNotFoundError):
        changes.read_snapshot_table(spark, scratch_dir, "s2", "taxi_car")
    fleet.build_snapshot(spark, t, scratch_dir, "s2")
    assert changes.read_snapshot_table(spark, scratch_dir, "s2", "taxi_car").count() > 0
