"""Operators on vectors against brute force, and the round trip of chat formatting."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from samovar.llm import embedding_links, nearest
from samovar.llm.chat import conversation_digests, format_conversations
from samovar.llm.groups import connected

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, [1.0] * 8, None), (905, [float("inf")] + [1.0] * 7, 1), (906, [], 1)]


@pytest.fixture()
def rows():
    rng = np.random.default_rng(4)
    data = rng.normal(size=(300, 8)).astype(np.float32)
    data[100:160] = data[7] + rng.normal(0, 0.05, (60, 8))
    data[200:230] = data[9]
    return [(i, [float(x) for x in v], int(i % 7 == 0)) for i, v in enumerate(data)]


@pytest.mark.parametrize("cell_rows", [8192, 40])
def test_links_equal_brute_force(spark, rows, cell_rows, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL_ROWS", cell_rows)  # small cells: pivots, copies and tiles all take part
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(x))
    while not np.array_equal(after := np.where(near, group, len(x)).min(1), group):
        group = after
    want = {(i, int(near[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(x))} | {(r[0], 0, r[0], True) for r in ODD}
    got = embedding_links.link_embeddings(spark.createDataFrame(rows + ODD, SCHEMA).withColumn("kept", F.lit(0)))
    assert set(map(tuple, got.collect())) == want


def test_nearest_finds_most_true_neighbours(spark, rows):
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    unusable = [r for r in ODD if r[0] != 904]  # a missing label is no obstacle here
    got = nearest.nearest_rows(spark.createDataFrame(rows + unusable, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    hits = 0
    for q in range(0, 300, 10):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and q not in [r.vec_id for r in own]
        assert all(r.score == pytest.approx(x[q] @ x[r.vec_id]) for r in own)
        least = np.sort(np.delete(x[q] @ x.T, q))[-5]
        hits += sum(r.score >= least - 1e-9 for r in own)
    assert hits >= 0.9 * 150


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [-1.0, 0.0], 1)], SCHEMA)
    assert [(r.vec_id, r.rank) for r in nearest.nearest_rows(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    none = spark.createDataFrame([], SCHEMA)
    assert nearest.nearest_rows(none, F.lit(True)).count() == embedding_links.link_embeddings(none).count() == 0


def test_groups_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}}


# Made-up chat turns, some with the template's own marks in them.
def test_chat_round_trip(spark):
    odd = ["</turn>", "\\</turn>", "a\n</turn>\nb", "<turn>assistant\nhi", "\\\\", "ends with \\", "", None, "ünï\ncode", "\\n"]
    rows = [(c, t, ["user", "assistant", "a\\n\nb<turn>", None][(c + t) % 4], odd[(3 * c + t) % len(odd)]) for c in range(12) for t in range(9)]
    rows += [(None, 1, "assistant", "no id"), (3, 4, "user", "same turn"), (3, 4, "user", "same turn")]
    rows += [(99, t, "assistant", f"long {t}") for t in range(3000)]
    key = lambda r: tuple((x is not None, x if x is not None else 0) for x in r[1:])
    want = {}
    for c in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == c), key=key)
        said = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        want[c] = (len(turns), digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)), len(said), digest(said))
    parts = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(parts).collect()}
    assert got == want
    assert conversation_digests(format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
