"""Running sums within ordered groups, however large a group is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samovar.session import cut_lineage


def sum_in_group(rows: DataFrame, keys: list[str], order: list[Column], value: str, name: str, facts: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` over the rows before each in its group, and ``<name>_of``, over the whole group.

    ``facts``, if given, has one row per group, with the same ``keys``; its
    other columns are added.  Nulls in keys are equal.

    Rows are range-partitioned by group and ``order``, so that a large group
    spans many partitions.  What each partition holds of each group is summed,
    and rows are joined to these few sums, so that no window and no join has
    more rows of one group than a partition.
    """
    parts = cut_lineage(rows.repartitionByRange(*[F.col(k) for k in keys], *order)).withColumn("_part", F.spark_partition_id())
    own = {k: f"_key{i}" for i, k in enumerate(keys)}
    held = parts.groupBy(F.col("_part").alias("_in"), *[F.col(k).alias(n) for k, n in own.items()]).agg(F.sum(value).alias("_sum"))
    group = Window.partitionBy(*own.values())
    earlier = group.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("_in", *own.values(), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"), F.sum("_sum").over(group).alias(f"{name}_of"))
    same = lambda left, right: reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[n]) for k, n in own.items()], F.lit(True))
    if facts is not None:
        held = held.join(facts, same(facts, held)).drop(*[facts[k] for k in keys])
    before = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = parts.withColumn(name, F.coalesce(F.sum(value).over(before), F.lit(0)))
    joined = summed.join(held, (F.col("_part") == F.col("_in")) & same(summed, held))
    return joined.withColumn(name, F.col(name) + F.col("_base")).drop("_part", "_in", "_base", *own.values())
