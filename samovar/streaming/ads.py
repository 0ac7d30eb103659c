"""Daily campaign totals that follow the ad exports as they arrive.

Each micro-batch keeps the rows not seen before and writes, each in a
sub-folder of its own:

* ``rows/batch_id=N``    the new rows, by date,
* ``totals/batch_id=N``  what they add per date, campaign and breakdown level.

A row may repeat in any later batch, however late, so new rows are compared
with the stored ones of the same dates only; dates that no longer arrive are
not read again.  A batch replayed after a crash overwrites its own
sub-folders and compares with earlier batches alone, so nothing is lost or
counted twice.  A new checkpoint can't continue existing tables.
``campaign_totals`` can be read between runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import changes
from samovar.plans.ads import SPEND_TYPE
from samovar.session import cut_lineage, work_dir
from samovar.sources.tables import SCHEMAS, table_path
from samovar.streaming.progress import read_batches, run_available

KEYS = ("date", "campaign_id", "breakdown_set")
TOTALS_SCHEMA = f"date date, campaign_id bigint, breakdown_set string, spend {SPEND_TYPE}, impressions bigint, clicks bigint"


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(
        F.sum("spend").cast(SPEND_TYPE).alias("spend"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store the rows of one micro-batch that are new, and what they add to the totals."""
    spark, columns = batch.sparkSession, SCHEMAS["ad_daily"].names
    rows = batch.select(*columns, F.xxhash64(*columns).alias("row_hash")).distinct()
    stored = changes.read_if_present(spark, "parquet", f"{out}/rows", _stored_schema())
    if stored is not None:
        rows = cut_lineage(rows)
        days = [r.date for r in rows.select("date").distinct().collect()]  # one row per day
        same_days = F.col("date").isin([d for d in days if d is not None]) | F.col("date").isNull()
        earlier = stored.where((F.col("batch_id") < batch_id) & same_days).alias("earlier")
        equal = [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in columns]
        same = reduce(lambda a, b: a & b, equal, F.col("new.row_hash") == F.col("earlier.row_hash"))
        rows = rows.alias("new").join(earlier, same, "left_anti")
    fresh = cut_lineage(rows)
    changes.write_table(fresh.hint("rebalance", F.col("date")), f"{out}/rows/batch_id={batch_id}", ["date"])
    changes.write_table(_totals(fresh), f"{out}/totals/batch_id={batch_id}")


def _stored_schema() -> str:
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["ad_daily"].fields]
    return ", ".join([*fields, "row_hash bigint", "batch_id bigint"])


def follow_exports(spark: SparkSession, exports: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Take in every export file at ``exports`` that ``checkpoint`` doesn't know yet, then return."""
    reader = spark.readStream.schema(SCHEMAS["ad_daily"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    run_available(reader.parquet(exports), lambda batch, batch_id: ingest_batch(batch, batch_id, out), f"{out}/rows", checkpoint)


def campaign_totals(spark: SparkSession, out: str) -> DataFrame:
    """Spend, impressions and clicks per date, campaign and breakdown level of all rows so far."""
    return _totals(read_batches(spark, f"{out}/totals", TOTALS_SCHEMA))


def campaign_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily campaign totals after the whole table has arrived as a stream."""
    out = work_dir(spark, "ads_campaign_daily")
    # Braces make the path a pattern: a stream takes a plain path for a folder, but the table may be one file.
    follow_exports(spark, table_path(base_dir, "{ad_daily}"), f"{out}/tables", f"{out}/checkpoint")
    return campaign_totals(spark, f"{out}/tables")
