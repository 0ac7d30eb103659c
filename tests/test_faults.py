"""Inputs that once stopped a job or changed its result: odd mail, large costs, changed and empty tables."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

import pytest
from samovar.operators import changes
from samovar.plans import fleet
from samovar.sources.tables import FLEET_TABLES, read_tables


def test_partitioned_write_of_nothing_reads_back_empty(spark, scratch_dir):
    empty = spark.createDataFrame([], "day date, n long")
    back = changes.write_partitioned(empty, f"{scratch_dir}/t", ["day"])
    assert back.columns == ["day", "n"] and back.count() == 0


def test_large_cost_counts_in_totals(spark, sf_tiny):
    t = read_tables(spark, sf_tiny)
    t["taxi_tariff"] = t["taxi_tariff"].selectExpr("id", "name_tariff", "cast(9999999.99 as decimal(9,2)) as price", "time_of_day", "area")
    totals = fleet.revenue_by_tariff(t).collect()
    assert max(max(v for v in row if isinstance(v, Decimal)) for row in totals) > Decimal("9999999.99")


def test_snapshot_follows_its_input(spark, sf_tiny, scratch_dir):
    for name in FLEET_TABLES:
        shutil.copy(f"{sf_tiny}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    payments = lambda: {r.table_name: r for r in fleet.build_snapshot_job(spark, scratch_dir).collect()}["taxi_payment"]
    before = payments()
    assert payments() == before
    few = spark.read.parquet(f"{sf_tiny}/taxi_payment.parquet").limit(50).toPandas()
    os.chmod(f"{scratch_dir}/taxi_payment.parquet", 0o644)
    few.to_parquet(f"{scratch_dir}/taxi_payment.parquet")
    after = payments()
    assert after.rows_in == 50 and 0 <= after.rows_quarantined <= 50
