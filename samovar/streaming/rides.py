"""Fares of ride payments, priced as payments and orders arrive in any order.

Two streams meet on the order's id.  Either side may be late by any time, so
both stay in the join's state, which lies on disk (RocksDB) and is saved with
the checkpoint: a batch reads neither earlier files nor earlier results.  A
payment is priced in the batch in which the second of the two arrives.

* ``payments/batch_id=N`` every payment as it arrived,
* ``priced/batch_id=N``   payments that have met their order, with cost or reason.

A batch replayed after a crash overwrites its own sub-folder with the same
rows.  Both tables can be read between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import changes
from samovar.operators.joins import bounded_broadcast
from samovar.plans.fleet import COST_TYPE
from samovar.session import work_dir
from samovar.sources.tables import SCHEMAS, read_table, table_path
from samovar.streaming.progress import read_batches, run_available

PAYMENT_SCHEMA = "id bigint, order_id bigint, actual_route_length decimal(5,1)"
PRICED_SCHEMA = f"{PAYMENT_SCHEMA}, cost {COST_TYPE}, reason string"


def _price(met: DataFrame, tariff: DataFrame) -> DataFrame:
    """Cost of payments that have their order's tariff id, or the first reason why there is none."""
    prices = bounded_broadcast(tariff.select(F.col("id").alias("_tariff"), "price"))
    exact = F.round(F.col("actual_route_length") * F.col("price"), 2)
    cost = exact.try_cast(COST_TYPE)
    reason = (
        F.when(F.col("tariff_id").isNull(), F.lit("null_tariff"))
        .when(F.col("price").isNull(), F.lit("unknown_tariff"))
        .when(exact.isNotNull() & cost.isNull(), F.lit("too_large"))
    )
    priced = met.join(prices, F.col("tariff_id") == F.col("_tariff"), "left")
    return priced.select("id", "order_id", "actual_route_length", cost.alias("cost"), reason.alias("reason"))


def follow_rides(
    spark: SparkSession, payments: str, orders: str, tariff: DataFrame, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Take in all new files of payments and orders and price what can be priced, then return.

    A payment costs its distance times the price that ``tariff`` states when
    it is priced, rounded half up to cents.
    """
    def arriving(name: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        return (reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader).parquet(path)

    columns = ("id", "order_id", "actual_route_length")
    keep = lambda table: lambda batch, batch_id: changes.write_table(batch, f"{out}/{table}/batch_id={batch_id}")
    run_available(arriving("taxi_payment", payments).select(*columns), keep("payments"), f"{out}/payments", f"{checkpoint}/payments")
    order = arriving("taxi_order", orders).select(F.col("id").alias("_order"), "tariff_id")
    met = arriving("taxi_payment", payments).select(*columns).join(order, F.col("order_id") == F.col("_order"))
    run_available(_price(met, tariff), keep("priced"), f"{out}/priced", f"{checkpoint}/priced")


def waiting_payments(spark: SparkSession, out: str) -> DataFrame:
    """Payments whose order hasn't arrived yet."""
    return read_batches(spark, f"{out}/payments", PAYMENT_SCHEMA).join(read_batches(spark, f"{out}/priced", PRICED_SCHEMA).select("id"), "id", "left_anti")


def ride_costs(spark: SparkSession, out: str) -> DataFrame:
    """Every payment so far, once: its cost, or the reason why it has none."""
    waiting = waiting_payments(spark, out).select("id", "order_id", "actual_route_length", F.lit(None).cast(COST_TYPE).alias("cost"), F.lit("missing_order").alias("reason"))
    return read_batches(spark, f"{out}/priced", PRICED_SCHEMA).unionByName(waiting)


def price_rides_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of every payment after payments and orders have arrived as streams."""
    out = work_dir(spark, "fleet_price_rides_stream")
    # Braces make the path a pattern: a stream takes a plain path for a folder, but the table may be one file.
    follow_rides(
        spark, table_path(base_dir, "{taxi_payment}"), table_path(base_dir, "{taxi_order}"), read_table(spark, base_dir, "taxi_tariff"),
        f"{out}/tables", f"{out}/checkpoint",
    )
    return ride_costs(spark, f"{out}/tables")
