"""Passages in which a text repeats itself: runs of words that recur with one period.

A run is a stretch of consecutive words in which words one period apart are
equal, at least ``REPEATS`` periods and ``MIN_WORDS`` words long, and which no
neighbouring word extends.  Laid beside itself, shifted by the period, a text
with such a run agrees with itself over a guaranteed number of words.  So runs
are found by seeds and extension:

* For each octave of periods, all phrases of the length guaranteed there are
  indexed.  A phrase and its next occurrence in the text are a seed; the
  distance between them, the lag, is the diagonal on which they lie.  Phrases
  are as long as the period, so within a run the next occurrence is exactly
  one period away, and no pair beyond the next is needed.
* A seed is extended along its diagonal in both directions.  A table of the
  furthest word covered on each diagonal skips the seeds in what was already
  extended, which are all but the first of a run.

A phrase that doesn't recur in a text contains no longer one that does, so each
octave only looks where the one before it found something; most texts are done
after the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samovar.llm.substrings import Spans
from samovar.llm.words import Words, bounded_slices, mix, split_words, word_hashes

MIN_WORDS = 24
REPEATS = 3
SLICE_BYTES = 4 << 20
STRETCH = 256  # words compared at once when a seed is extended

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def seeds(words: Words, spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, lags and lengths of phrases whose next occurrence in the same text is one lag away."""
    size = np.diff(words.first)
    last = np.repeat(words.first[1:], size)  # where each word's text ends
    text = words.text_of()
    at = np.flatnonzero(size[text] >= MIN_WORDS)
    low, found = 0, []  # this octave holds periods above low, up to high
    high = MIN_WORDS // REPEATS
    while len(at):
        phrase = max(MIN_WORDS - high, (REPEATS - 1) * (low + 1))
        at = at[at + phrase <= last[at]]
        # The text is part of the key: only phrases of one text are compared.
        key = spans.hash(at, at + phrase) ^ mix(text[at].astype(np.uint64) + np.uint64(1))
        order = np.lexsort((at, key))
        same = key[order][1:] == key[order][:-1]
        first, again = order[:-1][same], order[1:][same]
        lag = at[again] - at[first]
        own = (lag > low) & (lag <= high)
        found.append((at[first][own], lag[own], np.full(own.sum(), phrase)))
        at = at[np.union1d(first, again)]
        low, high = high, 2 * high
    place, lag, phrase = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
    order = np.lexsort((place, lag, text[place]))
    return place[order], lag[order], phrase[order]


def _agreement(hashes: np.ndarray, left: int, right: int, limit: int, step: int) -> int:
    """How many words from ``left`` and ``right`` on, in the direction of ``step``, are equal, at most ``limit``."""
    total = 0
    while total < limit:
        count = min(STRETCH, limit - total)
        reach = step * np.arange(total, total + count)
        differ = np.flatnonzero(hashes[left + reach] != hashes[right + reach])
        if len(differ):
            return total + int(differ[0])
        total += count
    return total


def runs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start in ``words``, length and period of every run, by text, start and period."""
    place, lag, phrase = seeds(words, Spans(hashes))
    text = np.searchsorted(words.first, place, "right") - 1
    # Most seeds follow directly on another of the same diagonal and are covered by its extension.
    follows = np.zeros(len(place), bool)
    follows[1:] = (text[1:] == text[:-1]) & (lag[1:] == lag[:-1]) & (place[1:] == place[:-1] + 1)
    covered, out = {}, []
    for t, at, q, length in zip(*(x[~follows].tolist() for x in (text, place, lag, phrase))):
        if at < covered.get((t, q), -1):
            continue
        begin, end = int(words.first[t]), int(words.first[t + 1])
        ahead = length + _agreement(hashes, at + length, at + q + length, end - at - q - length, 1)
        back = _agreement(hashes, at - 1, at + q - 1, at - begin, -1)
        covered[t, q] = at + ahead
        whole = back + ahead + q
        if whole >= max(MIN_WORDS, REPEATS * q):
            out.append((t, at - back, whole, q))
    found = np.array(sorted(out, key=lambda r: (r[0], r[1], r[3])), np.int64).reshape(-1, 4)
    return found[:, 0], found[:, 1], found[:, 2], found[:, 3]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text", SLICE_BYTES):
        words = split_words(batch["text"])
        text, start, length, period = runs(words, word_hashes(words))
        fields = [pa.array(start - words.first[text]), pa.array(length), pa.array(period)]
        offsets = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
        found = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        # Of each run everything after its first period goes.
        change = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        keep = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        data, first = words.data.tobytes(), np.searchsorted(keep, words.first)
        pieces = [data[a:b] for a, b in zip(words.start[keep].tolist(), words.end[keep].tolist())]
        collapsed = [b" ".join(pieces[a:b]).decode("utf-8", "replace") for a, b in zip(first[:-1], first[1:])]
        columns = {**dict(zip(batch.schema.names, batch.columns)), "n_words": pa.array(np.diff(words.first), pa.int64()), "runs": found, "collapsed": pa.array(collapsed, pa.string())}
        yield pa.RecordBatch.from_pydict(columns)


def find_runs(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    ``runs`` lists ``start`` (words before it), ``length`` and ``period`` of
    every run, by start and period.  Words are parted by ASCII white space;
    the words of ``collapsed`` are joined by one blank.  Null and empty texts
    have no words, no runs and an empty ``collapsed``.  Rows don't influence each
    other, so repeated ones get equal results.  Columns named like the new
    ones are replaced.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    names = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != text}
    renamed = docs.select(F.col(text).alias("text"), *[F.col(c).alias(n) for c, n in names.items()])
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in renamed.schema.fields), f"n_words long, runs {RUNS_TYPE}, collapsed string"])
    found = renamed.mapInArrow(_find, schema)
    return found.select(*[F.col(names.get(c, "text")).alias(c) for c in docs.columns], "n_words", "runs", "collapsed")


def run_summary(found: DataFrame, id: str = "doc_id") -> DataFrame:
    """Per text its number of runs, the one with most repeats, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest length in periods, then the
    smallest start and period; without runs its four columns are null.
    """
    # The quotient of two whole numbers below 2^26 is exact enough to tell any two of them apart.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("turns"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda value: F.sha2(value.cast("binary"), 256)
    return found.withColumn("best", best).select(
        id, F.size("runs").cast("long").alias("n_runs"), *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), digest(lines).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
