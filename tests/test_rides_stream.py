"""Rides are priced alike, however payments and orders arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from samovar.plans import query_sql
from samovar.sources.tables import SCHEMAS, read_table
from samovar.streaming import rides
from tests.oracle import assert_matches_sql

SQL = query_sql("fleet_price_rides_stream")


def test_all_at_once(spark, sf_small):
    assert_matches_sql(rides.price_rides_stream_job(spark, sf_small), sf_small, SQL)


def test_payments_before_their_orders(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    payment, order, tariff = (read_table(spark, base, f"taxi_{name}") for name in ("payment", "order", "tariff"))
    where = [f"{scratch_dir}/{name}" for name in ("payments", "orders")]
    ends = [f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint"]
    part = lambda df, key, n: df.where(F.pmod(F.hash(key), F.lit(2)) == n)
    spark.createDataFrame([], order.schema).write.parquet(where[1])
    part(payment, "order_id", 0).write.parquet(where[0])
    rides.follow_rides(spark, *where, tariff, *ends)
    first = rides.ride_costs(spark, ends[0])
    assert {r.reason for r in first.select("reason").distinct().collect()} == {"missing_order"}
    assert rides.waiting_payments(spark, ends[0]).count() == first.count() == part(payment, "order_id", 0).count()
    part(order, "id", 1).write.mode("append").parquet(where[1])  # orders of payments still to come
    rides.follow_rides(spark, *where, tariff, *ends)
    part(order, "id", 0).write.mode("append").parquet(where[1])
    part(payment, "order_id", 1).write.mode("append").parquet(where[0])
    for _ in range(2):  # the second run finds nothing new
        rides.follow_rides(spark, *where, tariff, *ends)
        assert_matches_sql(rides.ride_costs(spark, ends[0]), base, SQL)
    with pytest.raises(ValueError, match="earlier batches"):
        rides.follow_rides(spark, *where, tariff, ends[0], f"{scratch_dir}/another")


@pytest.mark.parametrize("begun_with", ["3", "2"])
def test_join_keeps_the_state_format_it_began_with(spark, scratch_dir, begun_with):
    """New streams have one store for both sides of the join; one of an older format goes on with its four."""
    setting = "spark.sql.streaming.join.stateFormatVersion"
    assert spark.conf.get(setting) == "3"
    where = [f"{scratch_dir}/{name}" for name in ("payments", "orders")]
    tariff = spark.createDataFrame([(1, 10), (2, 20)], "id long, price int")
    payment, order = spark.range(100).select("id", F.col("id").alias("order_id"), F.lit(1.5).alias("actual_route_length")), spark.range(90).withColumn("tariff_id", F.col("id") % 2 + 1)
    as_table = lambda df, name: df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])
    payment, order = as_table(payment, "taxi_payment"), as_table(order, "taxi_order")

    def arrive(rest: int) -> None:
        payment.where(F.col("id") % 2 == rest).write.mode("append").parquet(where[0])
        order.where((F.col("id") % 3 == 0) == bool(rest)).write.mode("append").parquet(where[1])
        rides.follow_rides(spark, *where, tariff, f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint")

    spark.conf.set(setting, begun_with)
    try:
        arrive(0)
    finally:
        spark.conf.set(setting, "3")
    arrive(1)
    got = sorted((r.id, r.cost, r.reason) for r in rides.ride_costs(spark, f"{scratch_dir}/tables").collect())
    assert got == [(i, 15 * (i % 2 + 1), None) if i < 90 else (i, None, "missing_order") for i in range(100)]
    stores = {name for name in os.listdir(f"{scratch_dir}/checkpoint/priced/state/0/0") if name.startswith(("left-", "right-"))}
    assert len(stores) == (0 if begun_with == "3" else 4)
