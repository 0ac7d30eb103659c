"""Removal of passages that occur more than once, by factoring texts against reference blocks.

A passage repeats where a window of ``window`` words starts in two places.
As in relative Lempel-Ziv parsing, texts are described by factors, stretches
that agree with a reference.  The reference is the corpus itself, indexed so
that a text meets only those parts of it that it can share a window with:

* Each text is cut into blocks: a block is a run of windows that share one
  anchor, the phrase of ``PHRASE`` words with the smallest hash in each of
  them.  The cut depends on the words alone, so equal windows have equal
  anchors, at the same place in them, wherever they stand.  An anchor that
  occurs once has no repeated window; most of the corpus leaves the job here.
* Of each other anchor one block is the reference.  Laid over it at the anchor,
  any other block of that anchor agrees with it up to some word on either side.
  If this factor is at least a window long, all its windows repeat, in the
  text and in the reference.
* The windows that reach over the boundary of a factor differ from the
  reference, but may be shared by other texts.  They are looked up one by
  one, by hash, among those left over by all texts.

Equal windows either all agree with the reference or all don't, so the two
steps together find every repeated window.  Factors end with their block: a
longer match is a row of factors, whose windows together are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.words import Words, bounded_slices, mix, split_words, word_hashes
from samovar.session import cut_lineage

# Words in an anchor.  Shorter ones make fewer, longer blocks but are more
# often shared by unrelated texts.
PHRASE = 8
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0xD1342543DE82EF95)  # odd, so that its powers can be undone
_UNDO = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE_BITS = np.uint64(24)
_PLACE = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)

BLOCK_SCHEMA = "anchor long, span long, key_a long, key_b long, start int, windows int, lead int"
PIECE_SCHEMA = "anchor long, key_a long, key_b long, start int, lead int, known boolean, hashes array<long>"


class Spans:
    """Hashes of any span of words, from sums over the words before it."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.full(len(hashes), _BASE, np.uint64)
        undo = np.full(len(hashes) + 1, _UNDO, np.uint64)
        if len(hashes):
            powers[0] = 1
        undo[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.multiply.accumulate(powers))])
        self.undo = np.multiply.accumulate(undo)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.undo[start])


def find_blocks(words: Words, spans: Spans, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor position of every block."""
    phrase = min(PHRASE, window)
    size = len(words.start)
    if size < window:
        return (np.zeros(0, np.int64),) * 3
    place = np.arange(size - phrase + 1)
    order = (spans.hash(place, place + phrase) & ~_PLACE) | (place.astype(np.uint64) & _PLACE)  # the first of equals wins
    reach, want = 1, window - phrase + 1
    while 2 * reach <= want:
        order = np.minimum(order[:-reach], order[reach:])
        reach *= 2
    if want > reach:
        order = np.minimum(order[: -(want - reach)], order[want - reach :])
    first = np.arange(len(order))
    anchor = first + (((order & _PLACE).astype(np.int64) - first) & int(_PLACE))
    last = np.repeat(words.first[1:], np.diff(words.first))  # where each word's text ends
    inside = first + window <= last[: len(first)]
    first, anchor = first[inside], anchor[inside]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(first) != 1)])[: len(first)])
    return first[new], np.diff(np.append(new, len(first))), anchor[new]


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", SLICE_BYTES):
            words = split_words(batch["text"])
            spans = Spans(word_hashes(words))
            start, windows, anchor = find_blocks(words, spans, window)
            text = np.searchsorted(words.first, start, "right") - 1
            yield pa.RecordBatch.from_pydict({
                "anchor": spans.hash(anchor, anchor + min(PHRASE, window)).view(np.int64),
                "span": spans.hash(start, start + windows - 1 + window).view(np.int64),
                "key_a": batch["key_a"].to_numpy()[text],
                "key_b": batch["key_b"].to_numpy()[text],
                "start": (start - words.first[text]).astype(np.int32),
                "windows": windows.astype(np.int32),
                "lead": (anchor - start).astype(np.int32),
            })

    return cut


def _pieces(window: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", SLICE_BYTES):
            words = split_words(batch["text"])
            spans = Spans(word_hashes(words))
            blocks = batch["blocks"]
            each, text = blocks.flatten(), np.repeat(np.arange(len(blocks)), blocks.value_lengths().to_numpy())
            count = each.field("windows").to_numpy()
            ends = np.cumsum(count)
            first = words.first[text] + each.field("start").to_numpy()
            at = np.repeat(first - ends + count, count) + np.arange(count.sum())
            hashes = pa.array(spans.hash(at, at + window).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "anchor": each.field("anchor"), "key_a": batch["key_a"].to_numpy()[text], "key_b": batch["key_b"].to_numpy()[text],
                "start": each.field("start"), "lead": each.field("lead"), "known": each.field("known"),
                "hashes": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), hashes),
            })

    return pieces


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", SLICE_BYTES):
            words = split_words(batch["text"])
            size = len(words.start)
            spans = batch["spans"]
            each, text = spans.flatten(), np.repeat(np.arange(len(spans)), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
            start = words.first[text] + each.field("start").to_numpy()
            change = np.zeros(size + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + each.field("windows").to_numpy() - 1 + window, -1)
            drop = np.cumsum(change)[:size] > 0
            kept, n_words, removed = [], np.diff(words.first), np.add.reduceat(np.append(drop, False).astype(np.int64), words.first[:-1])
            removed[n_words == 0] = 0
            data = words.data.tobytes()
            for a, b in zip(words.first[:-1], words.first[1:]):
                keep = np.flatnonzero(~drop[a:b]) + a
                kept.append(b" ".join([data[i:j] for i, j in zip(words.start[keep].tolist(), words.end[keep].tolist())]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in batch.schema.names if c not in ("text", "spans")), batch["text"], pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [*(c for c in batch.schema.names if c not in ("text", "spans")), "text", "n_words", "n_removed", "kept"],
            )

    return remove


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Where each text holds windows that occur again: ``start``, and the number of ``windows`` from there.

    ``texts`` has ``key_a`` and ``key_b``, which together tell texts apart,
    and ``text``.  One row per text with any, its ``spans`` as an array.
    """
    blocks = texts.select("key_a", "key_b", "text").mapInArrow(_cut(window), BLOCK_SCHEMA)
    index = blocks.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("partly")).where("n > 1")
    # As a table of its own the index is shuffled for the join, and Spark can split an anchor that very many texts share.
    hits = cut_lineage(blocks.join(cut_lineage(index.select("anchor", "partly")), "anchor"))
    inner = hits.where(~F.col("partly"))
    border = hits.where("partly")
    block = F.struct("key_a", "key_b", "start", "windows", "lead")
    shapes = border.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(block).alias("one"))
    whole = border.join(shapes.where("n > 1").select("anchor", "span"), ["anchor", "span"])
    ask = shapes.select("anchor", "one.*", (F.col("n") > 1).alias("known")).groupBy("key_a", "key_b")
    ask = ask.agg(F.collect_list(F.struct("anchor", "start", "windows", "lead", "known")).alias("blocks"))
    pieces = cut_lineage(texts.select("key_a", "key_b", "text").join(ask, ["key_a", "key_b"]).mapInArrow(_pieces(window), PIECE_SCHEMA))
    found = [part.select("key_a", "key_b", "start", "windows") for part in (inner, whole, *factors(pieces))]
    return reduce(DataFrame.union, found).groupBy("key_a", "key_b").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def factors(pieces: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Repeated windows of different blocks with equal anchors: factors, the same in their references, and windows at boundaries.

    A block has the ``hashes`` of its windows and ``lead``, the words before
    its anchor.  All windows of a ``known`` one repeat; it is the reference
    rather than others.
    """
    place = ("key_a", "key_b", "start")
    # Tables of their own are both shuffled for the join, and Spark can split an anchor that very many blocks share.
    reference = cut_lineage(pieces.groupBy("anchor").agg(F.max(F.struct("known", *place, "lead", "hashes")).alias("ref")))
    met = pieces.join(reference, "anchor").where(~reduce(and_, [F.col(c) == F.col(f"ref.{c}") for c in place]))
    shift = F.col("ref.lead") - F.col("lead")
    agrees = F.transform("hashes", lambda own, k: F.get("ref.hashes", k + shift).eqNullSafe(own))
    # Blocks agree from the anchor outwards, so the windows that agree follow on each other.
    met = met.withColumn("agrees", agrees).withColumn("windows", F.size(F.filter("agrees", lambda x: x)))
    met = met.withColumn("first", (F.array_position("agrees", True) - 1).cast("int"))
    own = met.where("windows > 0 and not known").select("key_a", "key_b", (F.col("start") + F.col("first")).alias("start"), "windows")
    there = met.where("windows > 0 and not ref.known").select("ref.key_a", "ref.key_b", (F.col("ref.start") + F.col("first") + shift).alias("start"), "windows").distinct()
    rest = F.filter(F.transform("hashes", lambda h, k: F.struct(h.alias("hash"), (F.col("start") + k).alias("start"), F.get("agrees", k).alias("agrees"))), lambda w: ~w["agrees"])
    rest = met.select("key_a", "key_b", "known", F.explode(rest).alias("w")).select("key_a", "key_b", "known", "w.hash", "w.start")
    again = rest.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return own, there, rest.where("not known").join(again, "hash").withColumn("windows", F.lit(1))


def remove_repeats(docs: DataFrame, *, id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the text without its repeated passages.

    A word goes if any window of ``window`` consecutive words around it also
    starts elsewhere, in the same text or another; all copies lose it.  The
    kept words are joined by one blank.  A null text has no words and
    ``kept`` is empty; a repeated row, equal in id and text, counts as two
    texts and so loses every window.  Columns named like the new ones are
    replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    names = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != text}
    texts = docs.select(
        F.xxhash64(F.col(id).cast("string")).alias("key_a"), F.xxhash64(F.col(text), F.lit("text")).alias("key_b"),
        F.col(text).alias("text"), *[F.col(c).alias(n) for c, n in names.items()],
    )
    spans = repeated_spans(texts, window)
    joined = texts.join(spans, ["key_a", "key_b"], "left").drop("key_a", "key_b")
    schema = ", ".join([*(f"{n} {joined.schema[n].dataType.simpleString()}" for n in names.values()), "text string, n_words long, n_removed long, kept string"])
    out = joined.mapInArrow(_remove(window), schema)
    return out.select(*[F.col(names.get(c, "text")).alias(c) for c in docs.columns], "n_words", "n_removed", "kept")


def text_digest(text):
    """Column expression: SHA-256 of a string's UTF-8 bytes in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its passages of 35 words or more that repeat: word counts and digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", text_digest(F.col("kept")).alias("kept_sha256"))
