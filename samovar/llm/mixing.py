"""Mixing of sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated up to a
limit.  A document's virtual finish time is the source's words up to its end
divided by the source's weight.  Sorted by that time over all sources, every
beginning of the list holds the sources in proportion to their weights, so
the mix is the list up to the total budget.  The budget is reached at one
virtual time; the document of each source that stands across it is taken in
part, so that short sources of long documents reach their targets too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.order import running_total
from samovar.operators.ranges import sum_in_group
from samovar.session import cut_lineage

NEW_COLUMNS = ("size", "source_size", "target", "takes", "taken")
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text):
    """Column expression: number of words, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(items: DataFrame, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """Per source its ``source_size``, ``weight`` and ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn.  The
    targets share the sum of all sizes; none is above ``repeats`` times its
    source's size, and what that leaves is shared by the others.
    """
    sources = items.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn("one", F.lit(1))
    sources = running_total(sources, [F.asc_nulls_last("source")], "one", "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = cut_lineage(sources.select("source", "source_size", F.element_at(turn, (F.col("place") % len(weights) + 1).cast("int")).alias("weight")))
    total, level, before = None, 0.0, None
    while level != before:  # words per weight; it grows until no further source reaches its limit
        full = F.col("source_size") * repeats <= F.col("weight") * level
        every, limited, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("source_size") * repeats)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        total, before = every or 0, level
        if open_weight:
            level = max(level, (total - (limited or 0)) / open_weight)
    return sources.withColumn("target", F.least(F.col("weight") * level, F.col("source_size") * float(repeats)))


def mix_sources(
    docs: DataFrame, *, id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3, seed: int = 1,
) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    New columns: ``size`` (words), ``source_size``, ``target`` (of its
    source), ``takes`` and ``taken`` (words, repeats counted).  ``takes`` has
    an entry for each time the mix takes the document, at most ``repeats``:
    ``turn``, by which the mix is ordered, and how many ``words``, all but for
    a source's last document.  ``in_mix_order`` lays the mix out.

    Null sources are one source; null texts have size 0 and are never taken.
    Of rows equal in id, source and text the mix takes equally many words.
    The shuffle depends on ``seed`` and the rows alone, so reruns agree.
    Columns named like the new ones are replaced.
    """
    docs = docs.drop(*NEW_COLUMNS)
    names = {f"c{i}": c for i, c in enumerate(docs.columns)}
    keyed = docs.select(
        F.xxhash64(F.col(id).cast("string"), F.lit("id"), F.col(source)).alias("key_a"), F.xxhash64(F.col(text), F.lit("text")).alias("key_b"),
        *[F.col(c).alias(n) for n, c in names.items()],
    )
    inner = {c: F.col(n) for n, c in names.items()}
    items = cut_lineage(
        keyed.select("key_a", "key_b", inner[source].alias("source"), word_count(inner[text]).alias("size"))
        .groupBy("key_a", "key_b").agg(F.first("source").alias("source"), F.first("size").alias("size"), F.sum("size").alias("words"), F.count("*").alias("copies"))
    )
    targets = source_targets(items, weights, repeats)
    shuffled = [F.xxhash64("key_a", "key_b", F.lit(seed)), F.col("key_a"), F.col("key_b")]
    queue = sum_in_group(items, ["source"], shuffled, "words", "before", targets)

    def take(time: int):
        begin = F.lit(time) * F.col("source_size") + F.col("before")
        words = F.least(F.floor("target") - begin, F.col("words"))
        return F.struct(((begin + words) / F.col("weight")).alias("turn"), F.floor(words / F.col("copies")).alias("words"))

    takes = F.filter(F.array(*[take(time) for time in range(repeats)]), lambda t: t["words"] > 0)
    plan = queue.select("key_a", "key_b", "size", "source_size", "target", takes.alias("takes"))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, t: total + t["words"])
    mixed = keyed.join(plan, ["key_a", "key_b"])
    return mixed.select(*[F.col(n).alias(c) for n, c in names.items()], "size", "source_size", "target", "takes", taken.alias("taken"))


def in_mix_order(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: a row each time it takes a document, sorted over all partitions.

    A document that a source takes only in part has its first words, joined by one blank.
    """
    names = {f"c{i}": c for i, c in enumerate(c for c in mixed.columns if c not in NEW_COLUMNS)}
    rows = mixed.select(*[F.col(c).alias(n) for n, c in names.items()], "size", F.explode("takes").alias("take"))
    whole = F.col(next(n for n, c in names.items() if c == text))
    first = F.array_join(F.slice(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), F.lit(1), F.col("take.words").cast("int")), " ")
    cut = F.when(F.col("take.words") < F.col("size"), first).otherwise(whole)
    ordered = rows.repartitionByRange("take.turn").sortWithinPartitions("take.turn")
    return ordered.select(*[(cut if c == text else F.col(n)).alias(c) for n, c in names.items()])


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
