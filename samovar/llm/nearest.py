"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns each vector into a binary code, whose Hamming
distance follows the angle.  Codes are cut into parts of four bits, each
with its own index.  If two codes differ in at most r bits, then in some
part they differ in few (pigeonhole principle), so looking up every part
within that few bits retrieves all codes within r.  The vectors of those are
then compared exactly.

Rows and queries are split into blocks of bounded size; each pair of blocks
is searched by itself and passes on a query's best few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samovar.llm.vectors import comparable, directions, lengths, matrix
from samovar.session import cut_lineage

PART_BITS = 4
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4096
SAMPLE_ROWS = 8192  # vectors that the rotation and the radius are learned from
SAMPLE_QUERIES = 256


def learn_rotation(sample: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Project on the main axes, then turn them until signs lose least (iterative quantization)."""
    bits = min(64, sample.shape[1]) // PART_BITS * PART_BITS or sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :bits]
    low = sample @ axes
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(low @ turn).T @ low)
        turn = (left @ right).T
    return axes @ turn


def encode(rows: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Binary codes as unsigned 64-bit numbers."""
    ones = np.zeros((len(rows), 64), np.uint8)
    ones[:, : rotation.shape[1]] = rows @ rotation > 0
    return np.packbits(ones, axis=1, bitorder="little").view("<u8").reshape(-1)


def learn_radius(sample: np.ndarray, codes: np.ndarray, k: int, share: float) -> int:
    """The Hamming distance that holds ``share`` of the sample's true neighbours; in more rows they lie closer."""
    near = sample[:SAMPLE_QUERIES] @ sample.T
    np.fill_diagonal(near, -2)
    true = np.argsort(-near, axis=1)[:, :k]
    return int(np.ceil(np.quantile(np.bitwise_count(codes[true] ^ codes[: len(near), None]), share)))


class CodeIndex:
    """For each part of the code and each value of it, the rows close to that value as a bitmap."""

    def __init__(self, codes: np.ndarray, bits: int, radius: int) -> None:
        self.codes, self.radius, self.parts = codes, radius, -(-bits // PART_BITS)
        values = np.arange(1 << PART_BITS)
        # Parts may differ in so many bits that, if all differed in more, the codes would differ in more than radius.
        spare = radius - self.parts + 1
        self.maps = []
        for part in range(self.parts):
            reach = spare // self.parts + (part < spare % self.parts)
            own = self.part(codes, part)
            close = np.bitwise_count(values[:, None] ^ values[None, :]).astype(int) <= reach
            self.maps.append(np.packbits(close[:, own], axis=1))

    @staticmethod
    def part(codes: np.ndarray, part: int) -> np.ndarray:
        return ((codes >> np.uint64(part * PART_BITS)) & np.uint64((1 << PART_BITS) - 1)).astype(int)

    def within(self, code: np.ndarray) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        union = np.bitwise_or.reduce([self.maps[part][self.part(code, part)] for part in range(self.parts)])
        rows = np.flatnonzero(np.unpackbits(union, count=len(self.codes)))
        return rows[np.bitwise_count(self.codes[rows] ^ code) <= self.radius]


def _search(bits: int, radius: int, k: int):
    def search(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        ids, codes, vectors = block["id"].to_numpy(), block["code"].to_numpy().view(np.uint64), matrix(block["vector"])
        size = lengths(vectors)
        own = np.flatnonzero(~asks)
        index, data, own_ids, own_size = CodeIndex(codes[own], bits, radius), vectors[own], ids[own], size[own]
        query, found, score = [], [], []
        for q in np.flatnonzero(asks):
            rows = index.within(codes[q])
            rows = rows[own_ids[rows] != ids[q]]
            cosine = (data[rows] * vectors[q]).sum(axis=1) / (own_size[rows] * size[q])
            if len(rows) > k:
                best = cosine >= np.partition(cosine, -k)[-k]
                rows, cosine = rows[best], cosine[best]
            order = np.lexsort((own_ids[rows], -cosine))[:k]
            query.append(np.full(len(order), ids[q])), found.append(own_ids[rows[order]]), score.append(cosine[order])
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        return pa.table({"query_id": join(query, np.int64), "id": join(found, np.int64), "score": join(score, np.float64)})

    return search


def nearest_rows(vectors: DataFrame, queries, *, id: str = "vec_id", vector: str = "embedding", k: int = 5, share: float = 0.98) -> DataFrame:
    """The ``k`` rows with the largest cosine for each row where ``queries`` (a condition) holds.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the cosine
    in double precision; ties go to the smaller id.  A query is not its own
    neighbour.  The search radius is learned so that about ``share`` of true
    neighbours lie in it; a query that finds fewer than ``k`` is searched
    again without a radius.  Rows with a null id, without a direction (null,
    zero, with null or non-finite parts) or of another length than most
    take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.where(comparable(F.col(vector)) & F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, id long, score double"
    if usual is None:
        return _ranked(spark.createDataFrame([], schema), id, k)
    rows, total = rows.where(F.size("vector") == usual["size"]), usual["count"]
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE_ROWS / total))
    sample = directions(np.array([r.vector for r in rows.where(chance).select("vector").limit(2 * SAMPLE_ROWS).collect()] or [rows.first().vector], float))
    rotation = learn_rotation(sample)
    bits = rotation.shape[1]
    radius = learn_radius(sample, encode(sample, rotation), k, share)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = encode(directions(matrix(batch["vector"])), rotation) if batch.num_rows else np.zeros(0, np.uint64)
            yield batch.append_column("code", pa.array(code.view(np.int64)))

    coded = rows.mapInArrow(codes, f"id long, vector {rows.schema['vector'].dataType.simpleString()}, asks boolean, code long")

    def search(asking: DataFrame, n_asking: int, reach: int) -> DataFrame:
        blocks, groups = -(-total // BLOCK_ROWS), max(1, -(-n_asking // BLOCK_QUERIES))
        part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        data = coded.select(part(blocks).alias("block"), every(groups).alias("group"), "id", "code", "vector", F.lit(False).alias("asks"))
        asked = asking.select(every(blocks).alias("block"), part(groups).alias("group"), "id", "code", "vector", F.lit(True).alias("asks"))
        return data.union(asked).groupBy("block", "group").applyInArrow(_search(bits, reach, k), schema)

    asking = coded.where("asks")
    found = cut_lineage(_ranked(search(asking, rows.where("asks").count(), radius), id, k))
    want = min(k, total - 1)
    few = asking.join(found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= want), "id", "left_anti")
    if not (n_few := few.count()) or radius >= bits:
        return found
    again = _ranked(search(few, n_few, bits), id, k)
    return found.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(again)


def _ranked(found: DataFrame, id: str, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_rows(vectors, F.col("vec_id") % 50 == 0)
