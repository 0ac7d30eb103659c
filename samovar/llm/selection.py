"""Selection of training text by cross-entropy difference of two language models.

A target model is counted on texts known to be good, a background model on
all texts.  Both are n-gram models of the same order, smoothed alike, over
the same vocabulary of byte values.  A text that is cheap for the target
model but dear for the background model resembles the target texts
(Moore and Lewis, 2010).

A model finds the texts it was counted on cheap, whatever they are.  So the
target texts are split into halves with a model each, and every text, good or
not, is scored by the model of the half that it isn't in.

The n-gram tables grow with the corpus and are never sent whole to a task.
Texts are dealt into blocks of bounded size; each block asks for the
n-grams it holds, and gets their losses back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.words import text_bytes
from samovar.session import cut_lineage

ORDER = 5  # bytes in an n-gram
VOCABULARY = 256
SMOOTHING = 0.05  # added to the count of every vocabulary entry in every context
BLOCK_BYTES = 16 << 20
STRETCH = 1 << 20  # n-grams handled at once


def half_of(key: Column) -> Column:
    """0 or 1: the half that a text with this id belongs to, whatever the table holds beside it."""
    return F.pmod(F.xxhash64(F.xxhash64(key.cast("string")), F.lit("half")), F.lit(2)).cast("int")


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, as a number, and the texts' n + 1 offsets; a text begins after zero bytes."""
    data, offsets = text_bytes(column)
    place = np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets)) * (ORDER - 1)
    padded = np.zeros(len(data) + len(column) * (ORDER - 1), np.uint8)
    padded[place] = data
    out = np.zeros(len(data), np.int64)
    for back in range(ORDER - 1, -1, -1):
        out = (out << 8) | padded[place - back]
    return out, offsets


def _count(key: tuple, texts: pa.Table, good: pa.Table) -> pa.Table:
    wanted = np.isin(texts["key"].to_numpy(), good["key"].to_numpy())
    counts = []
    for label in (False, True):
        column = texts["text"].filter(pa.array(wanted == label)).combine_chunks()
        numbers = grams(column)[0]
        parts = [np.unique(numbers[a : a + STRETCH], return_counts=True) for a in range(0, len(numbers), STRETCH)]
        counts += [pd.Series(n, g) for g, n in parts]
        split = len(counts) if not label else split
    total = lambda parts: pd.concat(parts).groupby(level=0).sum() if parts else pd.Series([], pd.Index([], dtype="int64"), dtype="int64")
    every, target = total(counts), total(counts[split:])
    return pa.table({
        "gram": every.index.to_numpy(np.int64), "block": pa.array(np.full(len(every), key[0].as_py()), pa.int32()),
        "background": every.to_numpy(np.int64), "target": target.reindex(every.index, fill_value=0).to_numpy(np.int64),
    })


def _score(key: tuple, texts: pa.Table, losses: pa.Table) -> pa.Table:
    index = pd.Index(losses["gram"].to_numpy())
    costs = np.stack([losses[c].to_numpy() for c in ("target", "background")], axis=1)
    rows, out = texts.combine_chunks().to_batches(max_chunksize=256), []
    for row in rows:
        numbers, offsets = grams(row["text"])
        sums = np.zeros((len(numbers) + 1, 2))
        for at in range(0, len(numbers), STRETCH):
            sums[at + 1 : at + 1 + STRETCH] = costs[index.get_indexer(numbers[at : at + STRETCH])]
        sums = np.cumsum(sums, axis=0)
        length = np.diff(offsets)
        mean = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(length, 1)[:, None]
        empty = length == 0
        out.append(pa.table({"id": row["id"], "n_tokens": length, "target_loss": pa.array(mean[:, 0], mask=empty), "background_loss": pa.array(mean[:, 1], mask=empty)}))
    return pa.concat_tables(out)


def cross_entropy_difference(docs: DataFrame, good: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Loss of each text under the target and the background model, in bits per byte.

    ``good`` has the ids of the target texts in a column ``id``.  Returns
    ``id``, ``n_tokens`` (bytes), ``target_loss``, ``background_loss`` and
    ``difference``, target minus background: the lower, the more a text
    resembles the target.  The target model of a text is counted on good texts
    of the other half only (see ``half_of``).  Null and empty texts have no tokens and null
    losses.  Repeated rows are counted and returned each.
    """
    key = lambda frame: F.xxhash64(frame[id].cast("string"))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    pairs = max(1, -(-total // (2 * BLOCK_BYTES)))
    # Texts of one block are of one half, the block's number modulo 2.
    block = lambda frame: (2 * F.pmod(F.xxhash64(key(frame), F.lit("block")), F.lit(pairs)) + half_of(frame[id])).cast("int").alias("block")
    texts = docs.select(key(docs).alias("key"), docs[id].alias("id"), F.col(text).alias("text"), block(docs))
    wanted = good.where(good[id].isNotNull()).select(key(good).alias("key"), block(good)).distinct()
    counted = cut_lineage(
        texts.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(_count, "gram long, block int, background long, target long")
    )
    other = lambda half: F.sum(F.when(F.col("block") % 2 != half, F.col("target")).otherwise(0)).alias(f"target_{half}")
    table = counted.groupBy("gram").agg(F.sum("background").alias("background"), other(0), other(1))
    kinds = ("background", "target_0", "target_1")
    context = table.groupBy(F.shiftright("gram", 8).alias("context")).agg(*[F.sum(kind).alias(f"all_{kind}") for kind in kinds])
    loss = lambda kind: (-F.log2((F.col(kind) + SMOOTHING) / (F.col(f"all_{kind}") + SMOOTHING * VOCABULARY))).alias(kind)
    losses = table.join(context, F.shiftright("gram", 8) == F.col("context")).select("gram", *map(loss, kinds))
    target = F.when(F.col("block") % 2 == 0, F.col("target_0")).otherwise(F.col("target_1")).alias("target")
    answers = counted.select("gram", "block").join(losses, "gram").select("gram", "block", target, "background")
    kind = texts.schema["id"].dataType.simpleString()
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score, f"id {kind}, n_tokens long, target_loss double, background_loss double"
    )
    return scored.withColumnRenamed("id", id).withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def selection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to those labelled as of good quality."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return cross_entropy_difference(docs, labels.where("quality = 1").select("doc_id"))
