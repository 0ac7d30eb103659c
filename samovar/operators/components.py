"""Connected groups of linked rows over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.session import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns, the ends of each link, without nulls.
    Returns ``node`` and ``root`` for every node but the roots.  Rounds of
    two steps link a node's larger neighbours, then its smaller ones, to
    the smallest of them (the alternating large-star and small-star
    algorithm), so the number of rounds grows with the logarithm of a
    group's size.  Nodes with very many neighbours are pre-aggregated and
    joined, never gathered in one task; each round is checkpointed.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges, before = cut_lineage(edges), None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        edges = (
            both.join(lowest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
        edges = (
            edges.join(lowest, "node").where(F.col("root") != F.col("low")).select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(lowest)
            .distinct()
        )
        edges = cut_lineage(edges)
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.pmod(F.xxhash64("root", "node"), F.lit(1 << 20)))).first())
