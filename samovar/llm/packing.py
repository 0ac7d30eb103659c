"""Packing of documents into training sequences of balanced cost.

A token costs the same everywhere in the linear layers, but attention costs
the square of a piece's length.  Documents go in descending order of cost to
the cheapest sequence that has room for them, so that sequences of one
block take about equally long to train.  Each task packs blocks of its own
documents; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.tokens import word_encoder
from samovar.llm.words import bounded_slices

END_OF_TEXT = 2
BLOCK_TOKENS = 1 << 20
SLICE_BYTES = 4 << 20
# A token's attention to this many others costs as much as its linear layers.
ATTENTION_LENGTH = 8192

PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def piece_cost(length: int) -> float:
    return length + length * length / ATTENTION_LENGTH


def room_for(tokens: int, size: int) -> list[int]:
    """Lengths of the sequences that hold exactly ``tokens``: full ones, then powers of two, which need no padding."""
    full, rest = divmod(tokens, size)
    return [size] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_block(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one block of documents.

    Documents longer than a sequence fill whole ones first.  The rest is cut
    only where no sequence has room for it whole.
    """
    pieces, rest, sequences = [], [], 0
    for doc, length in enumerate(lengths):
        full = length // size
        pieces += [(doc, k * size, size, sequences + k, 0) for k in range(full)]
        sequences += full
        if length % size:
            rest.append((length % size, doc, full * size))
    rooms = np.array(room_for(sum(r[0] for r in rest), size), np.int64)
    free, cost = rooms.copy(), np.array([piece_cost(size - r) for r in rooms.tolist()])  # a short sequence counts as partly filled
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            fits = np.flatnonzero(free >= length)
            to = int(fits[cost[fits].argmin()]) if len(fits) else int(free.argmax())
            take = min(length, int(free[to]))
            pieces.append((doc, start, take, sequences + to, int(rooms[to] - free[to])))
            free[to] -= take
            cost[to] += piece_cost(take)
            start, length = start + take, length - take
    return pieces


def _pack(path: str, size: int, text: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        next_sequence = TaskContext.get().partitionId() << 40
        held, ids, tokens = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            lengths = [len(x) for x in ids]
            doc, start, length, sequence, offset = np.array(pack_block(lengths, size), np.int64).reshape(-1, 5).T
            rows = pa.Table.from_batches(held).take(pa.array(doc))
            for name, values in (("start", start), ("length", length), ("doc_tokens", np.array(lengths)[doc]), ("sequence_id", sequence + next_sequence), ("offset", offset)):
                rows = rows.append_column(name, pa.array(values, pa.int64()))
            rows = rows.append_column("ids", pa.array([ids[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(doc, start, length)], pa.binary()))
            next_sequence += int(sequence.max()) + 1
            yield from rows.combine_chunks().to_batches()

        for batch in bounded_slices(batches, text, SLICE_BYTES):
            held.append(batch.drop_columns([text]))
            for value in batch[text]:
                ids.append(np.append(encoder.ids(value.as_py() or ""), np.uint32(END_OF_TEXT)))
                tokens += len(ids[-1])
            if tokens >= BLOCK_TOKENS:
                yield from packed()
                held, ids, tokens = [], [], 0
        if ids:
            yield from packed()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, *, text: str = "text", size: int = 4096) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a vocabulary file that every worker can
    read.  Each row of ``docs`` gives its ids and an end mark; each id lies
    in exactly one piece.  Returned are the other columns of ``docs`` with
    ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian 32-bit numbers).  A null or empty text is its end mark
    alone; repeated rows are packed each; columns named like the new ones are
    replaced.
    """
    new = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
    docs = docs.drop(*new)
    names = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != text}
    renamed = docs.select(F.col(text).alias("text"), *[F.col(c).alias(n) for c, n in names.items()])
    schema = ", ".join([*(f"{n} {renamed.schema[n].dataType.simpleString()}" for n in names.values()), PIECE_SCHEMA])
    pieces = renamed.mapInArrow(_pack(tokenizer, size, "text"), schema)
    return pieces.select(*[F.col(n).alias(c) for c, n in names.items()], *new)


def default_tokenizer() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each piece with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pieces = pack_documents(docs, default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
