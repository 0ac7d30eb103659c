"""Merkle manifest of a table: one hash that stands for all rows, and for each row the proof that it belongs.

Rows are hashed to leaves.  In each group (say, a language) the leaves stand
in the order of their ids; every ``FANOUT`` neighbours are hashed to a parent,
these again, up to the group's root.  The groups' roots give the root of the
whole table in the same way.

A tree is never in one task.  Nodes are cut into aligned blocks that hold
``BLOCK_LEVELS`` levels of the tree.  A block keeps each of its levels as one
string of hex digests, so that parents are hashes of fixed-width substrings,
and a node's siblings are the substrings on both sides of it.  The blocks' own
roots are the nodes of the next tier, until one block is left; then the paths
to the root are handed down from tier to tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samovar.llm.order import place_in_group
from samovar.session import cut_lineage

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK_NODES = FANOUT**BLOCK_LEVELS
DIGEST = 64  # hex digits of a SHA-256


def row_digest(values: list[Column]) -> Column:
    """Hash of a row: each value as ``-`` if null, else its number of UTF-8 bytes, a colon and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_path(node: Column, path: Column) -> Column:
    """The root that ``node`` leads to, given its siblings on each level."""
    return F.aggregate(path, node, lambda below, side: F.sha2(F.concat(side["left"], below, side["right"]), 256))


def path_digest(path: Column) -> Column:
    """Hash of all siblings on the way to the root, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), ""), 256)


def _parents(level: Column) -> Column:
    width = FANOUT * DIGEST
    runs = F.sequence(F.lit(0), ((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * width + 1, F.lit(width)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``place``, ``node`` and others) gathered into blocks, with their levels and the block's own root."""
    at = (F.col("place") % BLOCK_NODES).cast("int").alias("at")
    others = [c for c in nodes.columns if c not in ("tree", "place")]
    blocks = nodes.groupBy("tree", F.expr(f"place div {BLOCK_NODES}").alias("block")).agg(F.sort_array(F.collect_list(F.struct(at, *others))).alias("members"))
    blocks = blocks.withColumn("level_0", F.array_join(F.transform("members", lambda m: m["node"]), "").cast("binary"))
    # Later blocks have earlier ones beside them, so that they always go through all levels.
    size = F.when(F.col("block") > 0, BLOCK_NODES).otherwise(F.size("members"))
    for k in range(BLOCK_LEVELS):
        level = F.col(f"level_{k}")
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(size > FANOUT**k, _parents(level)).otherwise(level))
    levels = sum((size > FANOUT**k).cast("int") for k in range(BLOCK_LEVELS))
    return blocks.withColumn("levels", levels).withColumn("top", F.col(f"level_{BLOCK_LEVELS}").cast("string")).drop(f"level_{BLOCK_LEVELS}")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of blocks from ``nodes`` up, and the root of each tree."""
    tiers = []
    while True:
        tiers.append(cut_lineage(_blocks(nodes)))
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), F.col("top").alias("node"))
        if not nodes.agg(F.max("place")).first()[0]:
            return tiers, nodes.select("tree", "node")


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand ``path`` and the columns beside it down from the roots of trees to their first nodes."""
    told = [c for c in above.columns if c not in ("tree", "place", "path")]
    for blocks in reversed(tiers):
        upper = above.select(F.col("tree").alias("of"), F.col("place").alias("number"), F.col("path").alias("rest"), *told)
        members = blocks.join(upper, blocks["tree"].eqNullSafe(upper["of"]) & (F.col("block") == F.col("number"))).withColumn("member", F.explode("members"))
        sides = []
        for k in range(BLOCK_LEVELS):
            at = F.shiftright(F.col("member.at"), 3 * k)
            turn = at % FANOUT
            cut = lambda start, count: F.substring(F.col(f"level_{k}"), start * DIGEST + 1, count * DIGEST).cast("string")
            sides.append(F.struct(cut(at - turn, turn).alias("left"), cut(at + 1, FANOUT - 1 - turn).alias("right")))
        path = F.concat(F.slice(F.array(*sides), F.lit(1), F.col("levels")), F.col("rest"))
        above = members.select("tree", (F.col("block") * BLOCK_NODES + F.col("member.at")).alias("place"), path.alias("path"), *told, "member.*").drop("at")
        if blocks is not tiers[0]:
            above = above.drop("node")
    return above


def merkle_manifest(docs: DataFrame, columns: tuple[str, ...], *, id: str = "doc_id", group: str = "lang", keep: tuple[str, ...] = ()) -> DataFrame:
    """Leaf, roots and proof of each row.

    ``columns`` are hashed, in this order.  Returned are the columns named in
    ``keep`` with ``leaf``, ``subroot`` (of its group), ``root`` and
    ``path``: on each level up to the root the siblings' digests to the left
    and to the right.  ``fold_path(leaf, path)`` gives the root again, from
    any other leaf another one.

    Null ids come first, rows with equal ids in the order of their digests;
    null is a group of its own, the first.  Repeated rows are leaves each.  An
    empty table has no rows and no root.
    """
    kept = {f"k{i}": c for i, c in enumerate(keep)}
    leaves = docs.select(
        F.col(group).cast("string").alias("tree"), F.col(id).alias("key"), row_digest([F.col(c) for c in columns]).alias("node"),
        *[F.col(c).alias(k) for k, c in kept.items()],
    )
    # Hashing is done once, before the rows are sampled for sorting.
    leaves = place_in_group(cut_lineage(leaves), "tree", [F.col("key"), F.col("node")], "place").drop("key", "place_of")
    tiers, subroots = _climb(leaves)
    groups = subroots.select(F.lit(None).cast("string").alias("all"), F.col("tree").alias("name"), "node")
    groups = place_in_group(groups, "all", [F.col("name")], "place").select(F.col("all").alias("tree"), "place", "node", "name")
    group_tiers, root = _climb(groups)
    side = "array<struct<left:string,right:string>>"
    above = root.select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(side).alias("path"), F.col("node").alias("root"))
    above = _descend(group_tiers, above).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root", F.col("node").alias("subroot"))
    rows = _descend(tiers, above)
    return rows.select(*[F.col(k).alias(c) for k, c in kept.items()], F.col("node").alias("leaf"), "subroot", "root", "path")
