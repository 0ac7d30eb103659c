"""Near-duplicate embeddings by an exact range join in metric space.

For vectors of length 1 the cosine fixes their distance, so "cosine of at
least c" is "distance of at most r".  Pivots, vectors of the table itself,
split each label's vectors into cells by the nearest pivot.  By the triangle
inequality a vector within r of a cell's member is at most 2 r farther from
that cell's pivot than from its own; vectors that near a cell are copied to
it.  Then each cell finds the partners of its own members by itself.

A cell may be large (many close copies, or vectors so spread that every
cell borders every other), so cells are compared in tiles of bounded size,
and a tile returns counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.groups import Forest, lowest_in_group
from samovar.llm.vectors import comparable, directions, matrix
from samovar.session import cut_lineage

CELL_ROWS = 8192  # members a cell should have, and most rows of a tile
MAX_PIVOTS = 1024  # of all labels together: they are sent to every task
BLOCK_ROWS = 256


def _pick_pivots(own: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Pivots of every kind of vectors that needs more than one cell; at most ``MAX_PIVOTS`` in all."""
    large = own.groupBy("kind").count().where(F.col("count") > CELL_ROWS).orderBy(F.desc("count")).limit(MAX_PIVOTS // 2).collect()
    if not large:
        return {}
    scale = min(1.0, MAX_PIVOTS * CELL_ROWS / sum(2 * r["count"] for r in large))
    share = F.create_map(*[F.lit(x) for r in large for x in (r.kind, scale * 2 / CELL_ROWS)])
    chance = (F.pmod(F.xxhash64("node", F.lit("pivot")), F.lit(1 << 30)) / float(1 << 30)) < share[F.col("kind")]
    rows = own.where(chance).select("kind", "vector").limit(2 * MAX_PIVOTS).collect()
    return {kind: directions(np.array([r.vector for r in rows if r.kind == kind], float)) for kind in {r.kind for r in rows}}


def _spread(pivots: dict, radius: float):
    """Give each vector its cell, and copy it to every cell it may have partners in."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            rows, cells, home = [], [], []
            for kind in np.unique(kinds):
                own = np.flatnonzero(kinds == kind)
                if kind not in pivots:
                    rows.append(own), cells.append(np.zeros(len(own), int)), home.append(np.ones(len(own), bool))
                    continue
                near = directions(matrix(batch["vector"].take(pa.array(own)))) @ pivots[kind].T
                apart = np.sqrt(np.maximum(0, 2 - 2 * near))
                best = apart.argmin(1)
                i, cell = np.nonzero(apart <= apart.min(1)[:, None] + 2 * radius + 1e-6)
                rows.append(own[i]), cells.append(cell), home.append(best[i] == cell)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(np.concatenate(rows))) for c in batch.columns), pa.array(np.concatenate(cells), pa.int32()), pa.array(np.concatenate(home))],
                    [*batch.schema.names, "cell", "home"],
                )

    return spread


def _compare(cosine: float):
    def compare(tile: pa.Table) -> pa.Table:
        nodes, copies, side = tile["node"].to_numpy(), tile["copies"].to_numpy(), tile["side"].to_numpy()
        rows = directions(matrix(tile["vector"]))
        left, right = np.flatnonzero((side != 1) & tile["home"].to_numpy()), np.flatnonzero(side != 0)
        forest, links = Forest(len(nodes)), np.zeros(len(left), np.int64)
        for at in range(0, len(left), BLOCK_ROWS):
            near = rows[left[at : at + BLOCK_ROWS]] @ rows[right].T >= cosine
            i, j = np.nonzero(near)
            np.add.at(links, i + at, copies[right[j]])
            forest.link(left[i + at], right[j])
        below, root = forest.links()
        return pa.table({
            "node": np.concatenate([nodes[left], nodes[below]]),
            "links": np.concatenate([links, np.zeros(len(below), np.int64)]),
            "root": pa.array(np.concatenate([nodes[left], nodes[root]]), mask=np.arange(len(left) + len(below)) < len(left)),
        })

    return compare


def link_embeddings(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``cosine``.

    Returns ``id`` with ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether
    that is its own).  Vectors without a label or a direction (null, zero,
    with null or non-finite parts) link with nothing, nor do vectors of
    different length.  Exact copies are compared once and count each.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    usable = comparable(F.col("vector")) & F.col("label").isNotNull()
    rows = rows.withColumn("kind", F.when(usable, F.xxhash64("label", F.size("vector"))))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("kind", "vector")))
    own = rows.where(F.col("node").isNotNull()).groupBy("kind", "node").agg(F.min("id").alias("low"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    own = cut_lineage(own)
    radius = float(np.sqrt(2 - 2 * cosine))
    item = own.schema["vector"].dataType.simpleString()
    cells = own.select("kind", "node", "copies", "vector").mapInArrow(
        _spread(_pick_pivots(own), radius), f"kind long, node long, copies long, vector {item}, cell int, home boolean"
    )
    tiles = cells.groupBy("kind", "cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("tiles"))
    cells = cells.join(tiles, ["kind", "cell"]).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    other = F.sequence(F.lit(0), F.col("tiles") - 1)
    meets = F.flatten(F.transform(other, lambda t: F.when(t == F.col("tile"), F.array(F.struct(t.alias("a"), t.alias("b"), F.lit(2).alias("side")))).otherwise(
        F.array(F.struct(F.col("tile").alias("a"), t.alias("b"), F.lit(0).alias("side")), F.struct(t.alias("a"), F.col("tile").alias("b"), F.lit(1).alias("side"))))))
    cells = cells.withColumn("meet", F.explode(meets)).select("kind", "cell", "meet.*", "node", "copies", "vector", "home").where("home or side != 0")
    found = cut_lineage(cells.groupBy("kind", "cell", "a", "b").applyInArrow(_compare(cosine), "node long, links long, root long"))
    counts = found.groupBy("node").agg((F.sum("links")).alias("links"))
    groups = lowest_in_group(own.select("node", "low"), found.where(F.col("root").isNotNull()).select("node", "root"))
    return (
        rows.select("id", "node").join(counts.join(groups, "node"), "node", "left")
        .select(
            F.col("id").alias(id), F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"), F.coalesce("lowest", "id").alias("component_id"),
            F.coalesce(F.coalesce("lowest", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def embedding_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with equal labels and a cosine of at least 0.93."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
