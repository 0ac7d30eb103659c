"""Drivers entered several times, brought together as one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import changes
from samovar.operators.components import connected
from samovar.plans.fleet import INN_PATTERN
from samovar.session import work_dir
from samovar.sources.tables import read_table


def same_person(driver: DataFrame) -> DataFrame:
    """(id, person_id) of every driver: the lowest id among all records linked to it.

    Records are linked by an equal tax id of twelve digits or an equal
    passport, and on through other records.  Each is linked to the lowest id
    with the same document, so a document entered very often adds no pairs.
    """
    inn = F.when(F.col("inn").rlike(INN_PATTERN), F.struct(F.lit("inn").alias("kind"), F.col("inn").alias("a"), F.lit("").alias("b")))
    passport = F.when(F.col("series").isNotNull() & F.col("passport_number").isNotNull(), F.struct(F.lit("passport").alias("kind"), F.col("series").alias("a"), F.col("passport_number").alias("b")))
    documents = driver.select("id", F.explode(F.array_compact(F.array(inn, passport))).alias("document"))
    first = documents.groupBy("document").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("document", "low")
    links = documents.join(first, "document").where("id != low").select("id", "low")
    roots = connected(links)
    return driver.join(roots, F.col("id") == F.col("node"), "left").select("id", F.coalesce("root", "id").alias("person_id"))


def merge_drivers(spark: SparkSession, driver: DataFrame, assignment: DataFrame, out: str) -> DataFrame:
    """Write drivers with one row per person and assignments that name it; return the person of each record.

    The record with the person's lowest id stays.  Assignments of unknown
    drivers stay as they are.
    """
    changes.write_table(same_person(driver), f"{out}/persons")
    persons = spark.read.parquet(f"{out}/persons")
    of = persons.select(F.col("id").alias("_id"), "person_id")
    known = assignment.join(of, F.col("driver_id") == F.col("_id"), "left")
    changes.write_tables({
        "taxi_driver": driver.join(persons.where("id = person_id").select("id"), "id", "left_semi").select(*driver.columns),
        "taxi_assignment": known.withColumn("driver_id", F.coalesce("person_id", "driver_id")).select(*assignment.columns),
    }, out)
    records = persons.groupBy("person_id").agg(F.count("*").alias("records"))
    used = spark.read.parquet(f"{out}/taxi_assignment").groupBy(F.col("driver_id").alias("_driver")).agg(F.count("*").alias("assignments"))
    totals = records.join(used, F.col("person_id") == F.col("_driver"), "left")
    return persons.join(totals, "person_id").select("id", "person_id", "records", F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"))


def merge_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind every driver record, with its records and assignments."""
    return merge_drivers(spark, read_table(spark, base_dir, "taxi_driver"), read_table(spark, base_dir, "taxi_assignment"), work_dir(spark, "fleet_merge_drivers"))
