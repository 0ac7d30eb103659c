"""Catalog tables with defaults, frames of different columns, and checks of keys and digits."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from samovar.operators import quality
from samovar.plans import fleet
from samovar.sources.tables import add_table_column, create_table, insert_rows, read_tables


def test_defaults_and_a_new_column(spark, scratch_dir):
    name = f"orders_{uuid.uuid4().hex}"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("km", T.DecimalType(5, 2))])
    for _ in range(2):  # creating it again changes nothing
        create_table(spark, name, schema, f"{scratch_dir}/{name}", {"day": "DATE'2025-01-01'"})
    insert_rows(name, spark.createDataFrame([(1, None)], "id long, day date"))  # an explicit null stays
    insert_rows(name, spark.createDataFrame([(Decimal("3.50"), 2)], "km decimal(5,2), id long"))
    files = {f: os.path.getmtime(f"{scratch_dir}/{name}/{f}") for f in os.listdir(f"{scratch_dir}/{name}") if f.endswith(".parquet")}
    add_table_column(spark, name, "prediction_cost", "decimal(9,2)")
    add_table_column(spark, name, "checked", "boolean", "false")
    insert_rows(name, spark.createDataFrame([(3, Decimal("9.99"), True)], "id long, prediction_cost decimal(9,2), checked boolean"))
    rows = spark.table(name).orderBy("id").collect()
    assert [(r.id, r.day and str(r.day), r.km and str(r.km), r.prediction_cost and str(r.prediction_cost), r.checked) for r in rows] == [
        (1, None, None, None, False), (2, "2025-01-01", "3.50", None, False), (3, "2025-01-01", None, "9.99", True),
    ]
    assert all(os.path.getmtime(f"{scratch_dir}/{name}/{f}") == at for f, at in files.items())


def test_frames_of_different_columns(spark):
    frames = [spark.createDataFrame([(1, "x")], "id int, a string"), spark.createDataFrame([(2.5, 1)], "b double, id int"), spark.createDataFrame([(1, "x")], "id int, a string")]
    assert sorted(map(str, (tuple(r) for r in quality.union_all(frames, fill=True).collect()))) == ["(1, 'x', None)", "(1, 'x', None)", "(1, None, 2.5)"]
    with pytest.raises(Exception, match="(?i)column"):
        quality.union_all(frames).collect()


def test_keys_and_digits_are_checked_on_request(spark, sf_tiny):
    t = read_tables(spark, sf_tiny)
    order = t["taxi_order"].withColumn("estimated_route_length", F.col("estimated_route_length").cast("decimal(9,2)"))
    first = order.where("id <= 3")
    odd = first.withColumn("id", F.when(F.col("id") == 1, F.col("id"))).withColumn("estimated_route_length", F.when(F.col("id") == 1, F.lit(Decimal("1000.00"))))
    t["taxi_order"] = order.union(odd)  # id 1 again, with a distance of too many digits, and two rows without id
    usual, all_rules = fleet.load_validate(t), fleet.load_validate(t, keys_and_digits=True)
    more = all_rules.exceptAll(usual).collect()
    assert sorted((r.table_name, r.rule, str(r.row_id)) for r in more) == [("taxi_order", "digits", "1"), ("taxi_order", "primary_key", "1"), ("taxi_order", "primary_key", "None")]
