"""Shards that each hold the same mixture of sources.

Rows are shuffled within their source and ranked; the rank divided by the
source's size spreads every source evenly from 0 to 1.  Sorted by this
fraction, any stretch of the list holds the sources in the same proportions as
the whole, so shards are stretches of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.order import place_in_group


def interleave(docs: DataFrame, shards: int, *, id: str = "doc_id", source: str = "source", seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in it (from 0, without gaps).

    Numbers of rows differ by at most one between shards.  Each source's share
    of a shard is its share of the table, but for a row or two at each end.
    The shuffle depends on ``seed`` and the ids alone; rows equal in id and
    source may stand in any order.  Null sources are one source.  An empty
    table gives none, fewer rows than shards leave some empty.  Columns named
    like the new ones are replaced.

    All columns travel through two sorts: where texts are long, leave them out
    and join them to the result by id.
    """
    names = {f"c{i}": c for i, c in enumerate(docs.columns) if c not in ("shard", "slot")}
    rows = docs.select(F.col(source).alias("source"), F.xxhash64(F.col(id).cast("string"), F.lit(seed)).alias("turn"), F.col(id).alias("id"), *[F.col(c).alias(n) for n, c in names.items()])
    ranked = place_in_group(rows, "source", [F.col("turn"), F.col("id")], "rank")
    fraction = (2 * F.col("rank") + 1) / (2 * F.col("rank_of"))
    ranked = ranked.withColumn("fraction", fraction).withColumn("whole", F.lit(0))
    mixed = place_in_group(ranked, "whole", [F.col("fraction"), F.col("source"), F.col("turn"), F.col("id")], "place")
    shard = F.expr(f"place * {shards} div place_of")
    first = F.expr(f"(shard * place_of + {shards - 1}) div {shards}")  # the smallest place of this shard
    mixed = mixed.withColumn("shard", shard).withColumn("slot", F.col("place") - first)
    return mixed.select(*[F.col(n).alias(c) for n, c in names.items()], F.col("shard").cast("int").alias("shard"), "slot")


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of equal length and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleave(docs, 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
