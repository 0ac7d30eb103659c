"""Operators on texts against plain versions, with null, empty, long and repeated rows."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from samovar.llm.groups import connected
from samovar.llm.language import identify_language, labelled_samples, learn_languages
from samovar.llm.mixing import in_mix_order, mix_sources
from samovar.llm.packing import END_OF_TEXT, default_tokenizer, pack_block, pack_documents
from samovar.llm.selection import cross_entropy_difference, half_of
from samovar.llm.simhash import close_links, close_pairs, fingerprint, may_be_close, simhash_groups
from samovar.llm.substrings import remove_repeats
from samovar.llm.tokens import word_encoder
from samovar.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture()
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def variants():
    """Made up: one passage between differing words, cut short on either side, so that factors have many boundaries."""
    rng = np.random.default_rng(3)
    passage = [f"p{i}" for i in range(90)]
    other = lambda n: [f"o{i}" for i in rng.integers(0, 4, n)]  # few words, so that some stretches around it are shared too
    cuts = [sorted(rng.integers(0, 91, 2)) for _ in range(150)]
    rows = [(i, " ".join([*other(rng.integers(0, 30)), *passage[a:b], *other(rng.integers(0, 30))]), "s") for i, (a, b) in enumerate(cuts)]
    return [*rows, *rows[:3], (1000, " ".join([*passage, "x", *passage[20:], *passage[:50]]), "s")]


@pytest.mark.parametrize(("rows", "window"), [("texts", 35), ("variants", 35), ("variants", 12), ("variants", 5)])
def test_repeated_windows_go(spark, request, rows, window):
    texts = request.getfixturevalue(rows)
    docs = spark.createDataFrame(texts, SCHEMA).repartition(3)
    words = [WORD.findall(text or "") for _, text, _ in texts]
    seen = Counter(tuple(w[k : k + window]) for w in words for k in range(len(w) - window + 1))
    want = Counter()
    for (doc, text, _), w in zip(texts, words):
        gone = {i for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for i in range(k, k + window)}
        want[doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = remove_repeats(docs.withColumn("kept", F.lit(1)), window=window).select("doc_id", "n_words", "n_removed", "kept")
    assert Counter(map(tuple, got.collect())) == want
    assert sum(n * k[2] for k, n in want.items()) > 0


def test_close_fingerprints_are_grouped(docs, texts):
    prints = [fingerprint(text, 3) for _, text, _ in texts]
    near = [[(a ^ b).bit_count() <= 3 for b in prints] for a in prints]
    groups = list(range(len(prints)))
    while (after := [min(groups[j] for j in range(len(prints)) if row[j]) for row in near]) != groups:
        groups = after
    low = {g: min((texts[i][0] for i in range(len(texts)) if groups[i] == g and texts[i][0] is not None), default=None) for g in groups}
    want = Counter((doc, f"{p:016x}", low[g]) for (doc, _, _), p, g in zip(texts, prints, groups))
    got = simhash_groups(docs.withColumn("fingerprint", F.lit(1))).select("doc_id", "fingerprint", "component_id")
    assert Counter(map(tuple, got.collect())) == want


@pytest.mark.parametrize("distance", [0, 3, 64])
def test_tiles_compare_only_what_can_be_close(distance):
    rng = np.random.default_rng(8)
    left = np.append(rng.integers(0, 1 << 64, 300, np.uint64), [np.uint64(0), np.uint64((1 << 64) - 1)])
    right = np.append(left[100:] ^ (np.uint64(1) << rng.integers(0, 64, 202).astype(np.uint64)), left[:150])
    bits = [[(a ^ b).bit_count() for b in right.tolist()] for a in left.tolist()]
    positions = lambda pairs: sorted((a, b) for i, j in pairs for a, b in np.broadcast(i, j))
    assert positions(close_pairs(left, right, distance)) == [(a, b) for a, row in enumerate(bits) for b, n in enumerate(row) if n <= distance]
    low, high = (lambda n: (n & 0xFFFFFFFF).bit_count()), (lambda n: (n >> 32).bit_count())
    apart = lambda a, b: abs(low(a) - low(b)) + abs(high(a) - high(b))
    compared = positions((i[:, None], j) for i, j in may_be_close(left, right, distance))
    assert compared == [(a, b) for a, x in enumerate(left.tolist()) for b, y in enumerate(right.tolist()) if apart(x, y) <= distance]
    assert [*close_pairs(left[:0], right, distance)] == [*close_pairs(left, right[:0], distance)] == []


def test_one_near_copy_stays_where_ids_repeat(spark):
    words = [f"w{i * i % 977}" for i in range(600)]
    apart = lambda other: (fingerprint(" ".join(words), 3) ^ fingerprint(" ".join(other), 3)).bit_count()
    near = next(other for n in range(1, 99) if 0 < apart(other := [*words[:-n], "other"]) <= 3)
    rows = [(5, " ".join(words)), (5, " ".join(near)), (5, "another text altogether"), (9, " ".join(words)), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:2]) for r in kept) == [(0, ""), (5, "an"), (5, "w0")]


@pytest.mark.parametrize("text", [
    "Plain words, and more...", "don't 'tis l'eau", "Größe ÉTÉ naïve 12³ ½", "a\u0301 e\u0301", "ΣΑΣ İstanbul", "x<|endoftext|>y", "tab\tnull\0 \x1c end",
    "<<a>> !?* *! 2024-01-02", "日本語 テスト", "👍🏽 ok", "", "   ", "a_b__c", "١٢٣",
])
def test_fast_ids_equal_the_tokenizer(text):
    path = default_tokenizer()
    assert word_encoder(path).ids(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_ids_of_every_character():
    path = default_tokenizer()
    whole, fast = Tokenizer.from_file(path), word_encoder(path)
    chars = [chr(i) for i in range(0x110000) if unicodedata.category(chr(i)) not in ("Cn", "Co", "Cs")]
    for at in range(0, len(chars), 5000):
        part = [f"a{c}b {c} 1{c}" for c in chars[at : at + 5000]]
        for text, ids in zip(part, whole.encode_batch(part, add_special_tokens=False)):
            assert fast.ids(text).tolist() == ids.ids, text


def test_packing_keeps_every_id_once(docs, texts):
    encoder = Tokenizer.from_file(default_tokenizer())
    pieces = pack_documents(docs.withColumn("length", F.lit(1)), default_tokenizer(), size=256).collect()
    want = Counter()
    for doc, text, _ in texts:
        want.update((doc, i) for i in [*encoder.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT])
    assert Counter((p.doc_id, int(i)) for p in pieces for i in np.frombuffer(p.ids, "<u4")) == want
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in places.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts])
        assert [at for at, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 256 and (ends[-1] & (ends[-1] - 1)) == 0


def test_packed_sequences_cost_about_the_same():
    from samovar.llm.packing import piece_cost

    lengths = np.random.default_rng(1).integers(10, 2000, 400).tolist()
    cost = Counter()
    for _, _, n, sequence, _ in pack_block(lengths, 4096):
        cost[sequence] += piece_cost(n)
    full = sorted(cost.values())[-(sum(lengths) // 4096) :]
    assert full[-1] < 1.35 * full[0]


def test_mix_follows_targets(spark):
    rows = [(i, "w " * (5 + i % 7), "abc"[min(i % 10, 2)]) for i in range(4000)] + [(None, None, None), (9000, "one two", None), (9000, "one two", None)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit(-1)))
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA))
    assert Counter(map(tuple, mixed.select("doc_id", "taken").collect())) == Counter(map(tuple, again.select("doc_id", "taken").collect()))
    total = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("stated"), F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max(F.size("takes")).alias("times")).collect()
    for r in total:
        assert r["size"] == r.stated and r.target <= 3 * r["size"] + 1e-6 and r.times <= 3 and abs(r.taken - r.target) <= 2
    assert sum(r.target for r in total) == pytest.approx(sum(r["size"] for r in total))


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share all words by weight; what a source can't take at three times its size is shared again."""
    weight = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_weight for s in sizes}
        if not (over := {s for s in sizes if target[s] > 3 * sizes[s]}):
            return target
        full |= over


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_source_reaches_its_target(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    mixed = mix_sources(docs)
    got = {r.source: r for r in mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    for source, target in plain_targets({s: r["size"] for s, r in got.items()}).items():
        assert got[source].target == pytest.approx(target) and abs(got[source].taken - target) <= 5
    assert mixed.where("taken > 3 * size").isEmpty()


def test_mix_in_order(spark):
    # One source of few, long texts beside one of many short ones; a column named like an inner one.
    rows = [(i, " ".join(f"w{j}" for j in range(400)), "long") for i in range(5)] + [(100 + i, "a b c", "short") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("key_a", F.col("doc_id")).withColumn("take", F.lit("kept"))
    plan = mix_sources(docs).cache()
    mix = in_mix_order(plan).withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect()
    assert mix[0].asDict().keys() == {"doc_id", "text", "source", "key_a", "take", "at"}
    taken = Counter()
    for r in mix:
        taken[r.doc_id] += len(r.text.split())
        assert (r.key_a, r.take) == (r.doc_id, "kept") and dict((i, t) for i, t, _ in rows)[r.doc_id].startswith(r.text)
    assert taken == {r.doc_id: r.taken for r in plan.collect() if r.taken}
    half = Counter(r.source for r in mix[: len(mix) // 2])
    assert half["long"] == pytest.approx(Counter(r.source for r in mix)["long"] / 2, abs=1.5)
    last = {}
    for at, r in enumerate(mix):  # copies of a document lie a whole pass of its source apart
        assert at - last.get(r.doc_id, -10_000) > 100
        last[r.doc_id] = at


def test_language_of_held_out_texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs.withColumn("score", F.lit("x")), learn_from=~held).where(held & F.col("lang").isNotNull())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


@pytest.mark.parametrize("rare", ["ok", "amen", "hi there"])
def test_rare_language_with_one_tiny_text(spark, sf_small, rare):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    stray = spark.createDataFrame([(-1, rare, "zz")], docs.schema)  # a made-up label
    found = identify_language(docs.union(stray), learn_from=~held | (F.col("doc_id") == -1)).where(held & (F.col("doc_id") != -1) & F.col("lang").isNotNull())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_with_long_texts_only(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang").where("lang is not null and text is not null")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    books = docs.where(~held & (F.col("lang") == "fr")).groupBy((-1 - F.col("doc_id") % 5).alias("doc_id")).agg(F.array_join(F.collect_list("text"), "\n").alias("text"), F.lit("fr").alias("lang"))
    assert books.agg(F.min(F.length("text"))).first()[0] > 10_000
    found = identify_language(docs.where(held | (F.col("lang") != "fr")).union(books), learn_from=~held | (F.col("doc_id") < 0)).where(held & (F.col("doc_id") >= 0))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_with_few_short_texts(spark):
    lines = F.when(F.col("id") < 3, "short").otherwise(F.repeat(F.lit("long "), 2001))
    samples = labelled_samples(spark.range(3000).select("id", lines.alias("text"), F.lit("xx").alias("lang")), F.lit(True), id="id", text="text", lang="lang")
    assert len(samples["xx"]) > 10_000


def test_languages_of_many_letters():
    rng = np.random.default_rng(8)
    first = [0x4E00, 0x5000, 0x6000, 0x7000, 0xAC00, 0x20000]  # made-up languages of 80 letters each
    text = lambda start, size: "".join(chr(start + i) for i in rng.integers(0, 80, size))
    model = learn_languages({hex(start): text(start, 3000) for start in first})
    for start in first:
        assert model.predict(pa.array([text(start, 10) for _ in range(20)])).field("lang").to_pylist() == [hex(start)] * 20


def test_language_without_letters(docs):
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs.withColumn("lang", F.lit("xx"))).collect()}
    assert got[70] == got[71] == got[72] == ("und", 0.0) and got[1][0] == "xx"


def test_toxic_texts_of_held_out_labels(spark):
    rng = np.random.default_rng(2)
    words = [a + b for a in ("ba", "ko", "li", "mu") for b in ("n", "sto", "via", "ra", "del")]
    rows = []
    for i in range(600):  # made up: toxic texts hold one of many forms of one stem
        text = rng.choice(words, 40).tolist()
        if i % 6 == 0:
            text[rng.integers(40)] = "grumbo" + "".join(rng.choice(list("aeiou"), 3))
        rows.append((i, " ".join(text), "en" if i % 2 else None))
    docs = spark.createDataFrame([*rows, (None, None, None), (900, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels, learn_from=F.col("doc_id") % 5 != 0).collect()
    held = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 600]
    assert np.mean([(r.doc_id % 6 == 0) == r.rejected for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 602


def test_losses_equal_a_plain_count(docs, spark, texts):
    good = {*range(0, 40, 3), 70}
    grams = lambda text: [(b"\0" * 4 + text.encode())[k : k + 5] for k in range(len(text.encode()))]
    half = {r.doc_id: r.half for r in docs.select("doc_id", half_of(F.col("doc_id")).alias("half")).collect()}
    assert {half[i] for i in good if i in half} == {0, 1}
    models = []
    for rows in (*([r for r in texts if r[0] in good and half[r[0]] != own] for own in (0, 1)), texts):
        full = Counter(g for _, text, _ in rows for g in grams(text or ""))
        context = Counter()
        for g, n in full.items():
            context[g[:4]] += n
        models.append(lambda g, full=full, context=context: -math.log2((full[g] + 0.05) / (context[g[:4]] + 0.05 * 256)))
    got = cross_entropy_difference(docs, spark.createDataFrame([(i,) for i in good] + [(None,)], "doc_id long")).collect()
    assert len(got) == len(texts)
    by_id = {r.doc_id: r for r in got}
    for doc, text, _ in texts:
        row, own = by_id[doc], grams(text or "")
        assert row.n_tokens == len(own)
        if own:
            target, background = (sum(map(model, own)) / len(own) for model in (models[half[doc]], models[2]))
            assert (row.target_loss, row.background_loss, row.difference) == pytest.approx((target, background, target - background))
        else:
            assert row.target_loss is row.background_loss is row.difference is None


def test_good_texts_score_alike_inside_and_outside_the_target_set(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{sf_small}/labels.parquet").where("quality = 1").select("doc_id")
    inside = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    scored = cross_entropy_difference(docs, good.where(inside)).join(good, "doc_id")
    mean = {r["inside"]: r["mean"] for r in scored.groupBy(inside.alias("inside")).agg(F.avg("difference").alias("mean")).collect()}
    assert mean[True] == pytest.approx(mean[False], abs=0.1)


def test_empty_tables(empty, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        remove_repeats(empty), simhash_groups(empty), mix_sources(empty), pack_documents(empty, default_tokenizer()),
        identify_language(empty.withColumn("lang", F.lit("a"))), score_toxicity(empty.withColumn("lang", F.lit("a")), labels),
        cross_entropy_difference(empty, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_fingerprints_of_all_tiles_meet(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 62, 60)
    prints = np.unique(np.concatenate([base, base ^ 1, base ^ 6, base ^ (1 << 40 | 1 << 30 | 1 << 20), base ^ 0b11110000]))
    roots = {r.node: r.root for r in connected(close_links(spark.createDataFrame([(int(p),) for p in prints], "print long"), 3, tile_rows=7)).collect()}
    lowest = prints.copy()
    while True:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
        after = np.where(near, lowest[None, :], np.iinfo(np.int64).max).min(1)
        if (after == lowest).all():
            break
        lowest = after
    assert [roots.get(int(p), int(p)) for p in prints] == lowest.tolist()
