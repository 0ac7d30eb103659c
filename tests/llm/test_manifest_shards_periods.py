"""Manifest, shards and periodic runs against plain versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from samovar.llm import manifest
from samovar.llm.manifest import fold_path, merkle_manifest, path_digest
from samovar.llm.periods import find_runs, run_summary
from samovar.llm.shards import interleave

SCHEMA = "doc_id long, text string, lang string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and per node its siblings on the way up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in groups[i]:
                    proofs[member] += [nodes[j] for j in run if j != i]
        nodes, groups = [sha(*[nodes[i] for i in run]) for run in runs], [[m for i in run for m in groups[i]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 4])  # small blocks make several tiers of few rows
def test_manifest_equals_plain_trees(spark, texts, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK_NODES", 8**levels)
    more = [(1000 + i, f"text {i}", "s0") for i in range(90)]
    docs = spark.createDataFrame([*texts, *more], SCHEMA).withColumn("leaf", F.lit("clash")).repartition(5)
    out = merkle_manifest(docs, ("doc_id", "text"), keep=("doc_id", "leaf"))
    assert out.columns == ["doc_id", "leaf", "leaf", "subroot", "root", "path"]
    got = out.toDF("doc_id", "own", "leaf", "subroot", "root", "path").select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")), fold_path(F.col("leaf"), F.col("path")), fold_path(F.lit(sha("other")), F.col("path"))
    ).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for id, text, lang in [*texts, *more]:
        groups.setdefault(lang, []).append((id is not None, id or 0, sha(field(id), field(text)), id))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots, want = [], []
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(groups[lang], key=lambda r: r[:3])]) for lang in order]
    root, above = plain_tree([t[0] for t in trees])
    for lang, (subroot, proofs), rest in zip(order, trees, above):
        for (_, _, leaf, id), proof in zip(sorted(groups[lang], key=lambda r: r[:3]), proofs):
            want.append((id, leaf, subroot, root, sha(*proof, *rest), root))
    assert Counter(tuple(r)[:6] for r in got) == Counter(want)
    assert all(r[6] != root for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, None)], SCHEMA)
    row = merkle_manifest(one, ("doc_id", "text")).first()
    assert row.leaf == row.subroot == row.root == sha("1:1", "-") and row.path == []
    assert merkle_manifest(one.limit(0), ("doc_id",)).count() == 0


def test_shards_match_the_mixture(spark, texts):
    rows = [*texts, *[(2000 + i, "x", f"s{i % 7 // 3}") for i in range(500)]]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("clash")).withColumn("slot", F.lit(-1)).repartition(6)
    out = interleave(docs, 8, source="lang")
    assert out.columns == ["doc_id", "text", "lang", "rank", "shard", "slot"]
    got = out.collect()
    assert Counter((r.doc_id, r.text, r.lang) for r in got) == Counter(rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in range(8) for k in range(sizes[s])]
    for source, total in Counter(r[2] for r in rows).items():
        assert all(abs(sum(r.shard == s and r.lang == source for r in got) - total / 8) <= 2 for s in range(8))
    once, plan = docs.distinct(), lambda df: Counter(map(tuple, interleave(df, 8, source="lang").collect()))
    assert plan(once.repartition(3)) == plan(once.coalesce(1))


def test_shards_of_few_rows(spark):
    few = spark.createDataFrame([(i, "x", None) for i in range(3)], SCHEMA)
    assert sorted((r.shard, r.slot) for r in interleave(few, 8, source="lang").collect()) == [(0, 0), (2, 0), (5, 0)]
    assert interleave(few.limit(0), 8, source="lang").count() == 0


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying all periods, those that are a multiple of a smaller one left out."""
    out = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[i : end + q]
            smallest = next(p for p in range(1, q + 1) if stretch[p:] == stretch[:-p])
            if smallest == q and len(stretch) >= max(24, 3 * q):
                out.append((i, len(stretch), q))
            i = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_all_periods(spark, texts):
    rng = random.Random(11)
    rows = [(id, text) for id, text, _ in texts if len(text or "") < 30_000]
    for i in range(250):
        words = [rng.choice("abcdef"[: rng.choice((2, 3, 6))]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice("ab") for _ in range(rng.randint(1, 30))]
            words += (unit * 9)[: rng.randint(1, 6 * len(unit))] + [rng.choice("abcx") for _ in range(rng.randint(0, 5))]
        rows.append((3000 + i, rng.choice((" ", "\n", "\t ")).join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash")).repartition(4)
    want = []
    for id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = plain_runs(words)
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        want.append((id, text, len(words), tuple(found), " ".join(w for i, w in enumerate(words) if i not in gone)))
    out = find_runs(docs)
    assert out.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    assert Counter((r.doc_id, r.text, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in out.collect()) == Counter(want)
    summary = {r.doc_id: r for r in run_summary(out).collect()}
    assert any(len(w[3]) > 1 for w in want)
    for id, _, _, found, collapsed in want:
        row = summary[id]
        best = min(found, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(found), *best)
        assert row.exponent_milli == (best[1] * 1000 // best[2] if found else None)
        assert row.runs_sha256 == sha(*[f"{s},{n},{p}\n" for s, n, p in found]) and row.collapsed_sha256 == sha(collapsed)


def test_runs_of_long_texts(spark):
    rng = random.Random(2)
    unit = [f"w{rng.randint(0, 50)}" for _ in range(7000)]
    rows = [(1, "na " * 300_000), (2, " ".join(["x", *unit * 4, "y"])), (3, None), (4, "")]
    got = {r.doc_id: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(r) for r in got[1].runs] == [(0, 300_000, 1)] and got[1].collapsed == "na"
    assert [tuple(r) for r in got[2].runs] == [(1, 28_000, 7000)] and got[2].collapsed == " ".join(["x", *unit, "y"])
    assert got[3].runs == got[4].runs == [] and got[3].collapsed == got[4].collapsed == ""
