"""The toxicity classifier against a plain convolution, and what it learns from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from samovar.llm import toxicity
from samovar.llm.toxicity import FILTERS, GAP, SAME_ANSWER, STRONGEST, VIEWS, WIDTHS, Model, find_thresholds, labelled_texts, places, score_toxicity, unpack_words


def test_scores_equal_a_plain_convolution():
    rng = np.random.default_rng(4)
    gap, depth = VIEWS << toxicity.BUCKET_BITS, 2 * VIEWS
    model = Model(np.append(rng.normal(size=gap), 0), np.append(rng.normal(size=gap), 0), [rng.normal(size=(w * depth, FILTERS)) for w in WIDTHS], rng.normal(size=len(WIDTHS) * STRONGEST * FILTERS + 1) / 9)
    texts = ["one two three two three", "", "Word", None, "a b c d e f g h i j k l m n o p " * 3, "!?", "ёж ÉTÉ"]
    want = []
    for text in texts:
        buckets, _ = places(pa.array([text or ""], pa.string()))
        words = [np.concatenate([model.fixed[b], model.learned[b]]) for b in buckets]  # the text's words, then the gap
        top = []
        for width, filters in zip(WIDTHS, model.filters):
            answers = [[sum(float(words[i + k] @ filters[k * depth : (k + 1) * depth, f]) for k in range(width)) for i in range(len(words) - GAP + 1)] for f in range(FILTERS)]
            for _ in range(STRONGEST):
                for f in range(FILTERS):
                    best = max(answers[f], default=-np.inf)
                    top.append(max(best, 0))
                    answers[f] = [a for a in answers[f] if a < best - SAME_ANSWER]
        want.append(1 / (1 + np.exp(-(np.dot(top, model.output[:-1]) + model.output[-1]))))
    assert np.allclose(model.scores(pa.array(texts, pa.string())), want)


def test_layout_of_files_does_not_change_scores(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    clash = docs.withColumn("toxic", F.lit("kept")).withColumn("of", F.col("doc_id")).withColumn("score", F.lit(-1))
    first = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    again = score_toxicity(clash.repartition(7, "text"), labels.repartition(5, "doc_id")).collect()
    assert {r.doc_id: r.score for r in again} == pytest.approx(first, abs=1e-6) and all(r.toxic == "kept" and r.of == r.doc_id for r in again)


def test_thresholds_need_enough_texts():
    toxic = np.array([1] * 30 + [0] * 30 + [1] * 5)
    score = np.array([0.62] * 30 + [0.55] * 30 + [0.9] * 5)
    found = find_thresholds(score, toxic, np.array(["en"] * 60 + ["fr"] * 5))
    assert found.keys() == {"en"} and 0.55 < found["en"] <= 0.62


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    """Also long ones, and those of every shard."""
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 30)
    monkeypatch.setattr(toxicity, "LEAST_TEXTS", 3000)
    # Made up: toxic texts hold one odd word, and all of them that have a label are long.
    plain = lambda i, n: " ".join(f"w{chr(97 + (i * 7 + k * k) % 23)}" for k in range(n))
    rows = [(i, plain(i, 14_000) + " grubblix" * 3 if i % 6 == 0 else plain(i, 40), "en") for i in range(120)]
    rows += [(1000 + i, plain(i, 30) + " grubblix grubblix" * (i % 2), "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(120)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert min(score[1001 + i] for i in range(0, 20, 2)) > max(score[1000 + i] for i in range(0, 20, 2))


def test_thresholds_from_counted_texts():
    score, toxic, names = np.array([0.62, 0.55, 0.9]), np.array([1, 0, 1]), np.array(["en", "en", "fr"])
    each = np.repeat(np.arange(3), [30, 40, 5])
    assert find_thresholds(score, toxic, names, np.array([30, 40, 5])) == find_thresholds(score[each], toxic[each], names[each])


def test_texts_reach_their_shards_in_one_shuffle(spark, monkeypatch):
    """And all of their words stay, in every shard and half."""
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 10)
    texts = {i: f"word{chr(97 + i % 26)} and others {'' if i % 3 else 'ёж '}" * (i % 4) for i in range(40)}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    packed, _ = labelled_texts(docs, labels, F.lit(True), id="doc_id", text="text", lang="lang")
    plan = packed._jdf.queryExecution().sparkPlan().toString() + packed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" not in plan and "shufflepartitionidpassthrough" in plan
    batches = packed.toArrow().to_batches()
    words = lambda buckets: buckets[(buckets >= 0).all(1) & (buckets < toxicity.NO_WORD).all(1)].tolist()
    found = [words(buckets[a:b]) for half in (0, 1) for _, buckets, first in unpack_words(batches, half) for a, b in zip(first[:-1], first[1:])]
    assert sorted(found) == sorted(words(places(pa.array([t]))[0]) for t in texts.values())


def test_texts_without_a_label_are_dropped_before_the_shuffle(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("en").alias("lang")).repartition(3)
    labels = spark.range(0, 3000, 10).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    packed, _ = labelled_texts(docs, labels, F.lit(True), id="doc_id", text="text", lang="lang")
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    dealt = plan[plan.index("RepartitionByExpression [direct_shuffle_partition_id(shard") :]
    assert dealt.index("bitmap_construct_agg") < dealt.index("direct_shuffle_partition_id(in")
    assert sum(texts.num_rows for half in (0, 1) for texts, *_ in unpack_words(packed.toArrow().to_batches(), half)) == 300
