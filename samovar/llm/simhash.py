"""Near-duplicates by SimHash fingerprints, compared exactly in tiles.

A fingerprint bit is set if more than half of a text's shingles have it set
in their hash.  Texts whose fingerprints differ in few bits are linked.
Two fingerprints whose numbers of set bits differ by more than that many
can't be linked, so fingerprints are grouped by their population count and
only tiles of close counts meet.  Within two tiles the same holds for the
halves of the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.groups import Forest, lowest_in_group
from samovar.session import cut_lineage

SEED = 42
# Most fingerprints in a tile: a task holds two tiles and compares them a
# few rows at a time.
TILE_ROWS = 16_384
BLOCK_ROWS = 32
HALF = np.uint64(0xFFFFFFFF)


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text, as an unsigned 64-bit number.

    A to Z are lower-cased; words are runs without ASCII white space.  A
    text of fewer than ``shingle`` words counts as one shingle, one without
    words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    take = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(take))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(words) - take + 1)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # eight times the hashes' size at once
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle: int):
    """Column expression: the fingerprint as a (signed) long."""

    @F.arrow_udf("long")
    def compute(column: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in column], np.uint64).view(np.int64))

    return compute(text)


def may_be_close(left: np.ndarray, right: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints of two tiles to compare, all of the first with all of the second.

    Each half of two fingerprints differs in at least as many bits as its
    population counts do; pairs for which that is too many are left out.
    """
    halves = [np.stack([np.bitwise_count(x & HALF), np.bitwise_count(x >> 32)]).astype(np.int8) for x in (left, right)]
    for low, high in sorted(set(zip(*halves[0].tolist()))):
        apart = abs(halves[1][0] - low) + abs(halves[1][1] - high)
        yield np.flatnonzero((halves[0][0] == low) & (halves[0][1] == high)), np.flatnonzero(apart <= distance)


def close_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all fingerprints of two tiles that differ in at most ``distance`` bits."""
    for rows, others in may_be_close(left, right, distance):
        facing = right[others]
        for at in range(0, len(rows), BLOCK_ROWS):
            block = rows[at : at + BLOCK_ROWS]
            near = np.bitwise_count(left[block, None] ^ facing) <= distance
            if near.any():
                i, j = np.nonzero(near)
                yield block[i], others[j]


def _compare(distance: int):
    def compare(tiles: pa.Table) -> pa.Table:
        prints = tiles["print"].to_numpy().view(np.uint64)
        side = tiles["side"].to_numpy()
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)  # 2: a tile against itself
        forest = Forest(len(prints))
        for i, j in close_pairs(prints[left], prints[right], distance):
            forest.link(left[i], right[j])
        rows, roots = forest.links()
        return pa.table({"a": prints[rows].view(np.int64), "b": prints[roots].view(np.int64)})

    return compare


def close_links(prints: DataFrame, distance: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links that connect all fingerprints of at most ``distance`` differing bits.

    ``prints`` has one column ``print`` of distinct longs.  Every fingerprint
    pair of close population counts is compared; of the links that two tiles
    have between them, those that hold each group together are returned.
    """
    prints = prints.withColumn("ones", F.bit_count("print").cast("int"))
    # At most 65 population counts, so these rows fit anywhere.
    sizes = {r.ones: -(-r["count"] // tile_rows) for r in prints.groupBy("ones").count().collect()}
    if not sizes:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b"))
    tiles = F.create_map(*[F.lit(x) for kv in sizes.items() for x in kv])
    number = lambda ones, tile: F.shiftleft(ones.cast("long"), 32) + tile  # of a tile among all
    own = number(F.col("ones"), F.pmod(F.xxhash64("print"), tiles[F.col("ones")]))
    close = F.filter(F.map_keys(tiles), lambda ones: F.abs(ones - F.col("ones")) <= distance)
    others = F.flatten(F.transform(close, lambda ones: F.transform(F.sequence(F.lit(0), tiles[ones] - 1), lambda tile: number(ones, tile))))
    met = prints.select("print", own.alias("own"), F.explode(others).alias("other")).select(
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print",
        F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    return met.groupBy("low", "high").applyInArrow(_compare(distance), "a long, b long")


def simhash_groups(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with its ``fingerprint`` (hex), ``component_id``, the smallest id reachable by links, and ``group_id``.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Copies share a fingerprint and are compared once.  A null id is kept;
    a group of nothing but null ids has a null ``component_id``.  Where ids
    repeat, two groups may have the same smallest one; ``group_id`` tells
    them apart.  Columns named like the new ones are replaced.
    """
    docs = docs.drop("fingerprint", "component_id", "group_id")
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    keyed = docs.select(
        F.xxhash64(F.col(id).cast("string")).alias("key_a"), F.xxhash64(F.col(text), F.lit("text")).alias("key_b"), *[F.col(c).alias(n) for c, n in names.items()]
    )
    # Fingerprints take most of the time, so they are computed once and kept without the texts.
    prints = cut_lineage(
        keyed.select("key_a", "key_b", F.col(names[id]).alias("low"), fingerprint_column(F.col(names[text]), shingle).alias("node"))
        .groupBy("key_a", "key_b").agg(F.first("node").alias("node"), F.min("low").alias("low"))
    )
    own = cut_lineage(prints.groupBy("node").agg(F.min("low").alias("low")))
    links = close_links(own.select(F.col("node").alias("print")), distance)
    groups = prints.drop("low").join(lowest_in_group(own, links), "node")
    groups = groups.select("key_a", "key_b", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), F.col("lowest").alias("component_id"), F.col("root").alias("group_id"))
    found = keyed.join(groups, ["key_a", "key_b"])
    return found.select(*[F.col(n).alias(c) for c, n in names.items()], "fingerprint", "component_id", "group_id")


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: 3-word shingles, at most 3 differing bits."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return simhash_groups(docs).select("doc_id", "fingerprint", "component_id")
