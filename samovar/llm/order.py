"""Running totals over a whole ordered table, without bringing it to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samovar.session import cut_lineage


def running_total(rows: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` over all rows before each in ``order``.

    The table is range-partitioned and checkpointed, so that partitions stay
    as they are; then each needs the total of those before it (one row per
    partition) and its own running sum.
    """
    parts = cut_lineage(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    own = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.join(totals, "_part").withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(own), F.lit(0))).drop("_part", "_base")


def place_in_group(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``, each row's place (from 0) in its group, and ``<name>_of``, the group's size.

    Rows are range-partitioned by group and ``order``, so that a large group
    spans many partitions.  What each partition holds of each group is
    counted, and these few counts tell where its rows continue.  Null is a
    group of its own; groups and rows ascend, nulls first.
    """
    keys = [F.col(group), *order]
    parts = cut_lineage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys))
    number = F.monotonically_increasing_id()  # partition, then row in it
    parts = parts.withColumn("_row", number).withColumn("_part", F.shiftright("_row", 33))
    held = parts.groupBy("_part", F.col(group).alias("_group")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    own = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = held.select(F.col("_part").alias("_in"), "_group", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(own).alias(f"{name}_of"))
    placed = parts.join(held, (F.col("_part") == F.col("_in")) & parts[group].eqNullSafe(held["_group"]))
    return placed.withColumn(name, F.col("_row") + F.col("_shift")).drop("_row", "_part", "_in", "_group", "_shift")
