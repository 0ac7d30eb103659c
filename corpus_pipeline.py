"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept and returns documents of the same columns, but for the last,
which returns pieces of training sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.mixing import in_mix_order, mix_sources
from samovar.llm.packing import default_tokenizer, pack_documents
from samovar.llm.simhash import simhash_groups
from samovar.llm.substrings import remove_repeats
from samovar.llm.toxicity import score_toxicity
from samovar.session import apply_job_conf, ship_package, work_dir


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def stage(step: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A step that returns all columns of its documents as they were, also those named like an operator's own."""

    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apply_job_conf(spark)
        ship_package(spark)
        inner = {c: c if c in COLUMNS else f"column_{i}" for i, c in enumerate(docs.columns)}
        kept = step(spark, docs.select(*[F.col(c).alias(n) for c, n in inner.items()]), sf_dir)
        return kept.select(*[F.col(n).alias(c) for c, n in inner.items()])

    return run_step


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below their language's threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    return score_toxicity(docs, labels).where(~F.col("rejected"))


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates one document, with the smallest id."""
    first = simhash_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["group_id"])


@stage
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 35 words or more that occur again."""
    kept = F.when(F.col("text").isNotNull(), F.col("kept"))
    cut = remove_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, kept).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


@stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources, in its order: a document that it takes several times comes as so many rows, far apart."""
    return in_mix_order(mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 4096 tokens, with their token ids."""
    apply_job_conf(spark)
    ship_package(spark)
    return pack_documents(docs.select("doc_id", "text"), default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is kept in the shared work folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, step) in enumerate(STAGES):
        path = f"{folder}/{number}"
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
