"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of some labelled
text.  A text is parsed against it into longest matches: each phrase is as
long as the language's own text allows.  The better a language fits, the
longer the phrases and the fewer of them.  A phrase costs the bits of its
place in the labelled text and of the character that ended it, which keeps a
language with hardly any labelled text from being cheap for every text.  A
character that the labelled text lacks costs as much as one phrase more.  The
language that needs fewest bits wins.
"""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.words import bounded_slices

UNKNOWN = "und"
# Labelled text per language: texts up to so many characters in all, and of a
# text longer than LONGEST_SAMPLE only so much from its middle.
SAMPLE_CHARS = 40_000
SAMPLE_TEXTS = 60
LONGEST_SAMPLE = 10_000
# Texts are parsed in stretches of this many characters, all at the same time;
# a phrase ends where a stretch does.
STRETCH = 512
SLICE_BYTES = 4 << 20
LETTER_BITS = 6  # of the character that ends a phrase, at least
GUESSES = 16  # places tried for a state's moves among those of other states before the table grows


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Each state's moves, by code, in the automaton whose paths from state 0 spell all substrings."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({}), link.append(0), length.append(length[last] + 1)
        back = last
        while back >= 0 and code not in moves[back]:
            moves[back][code] = state
            back = link[back]
        if back >= 0:
            goal = moves[back][code]
            if length[goal] == length[back] + 1:
                link[state] = goal
            else:  # the path to goal has two lengths: part them
                copy = len(moves)
                moves.append(dict(moves[goal])), link.append(link[goal]), length.append(length[back] + 1)
                while back >= 0 and moves[back].get(code) == goal:
                    moves[back][code] = copy
                    back = link[back]
                link[goal] = link[state] = copy
        last = state
    return moves


def interleave(moves: list[dict[int, int]]) -> tuple[list[int], int]:
    """A place for each state, and the size of the table in which its move by code c stands c after that place.

    Rows of different states interleave, so the table grows with the number
    of moves and not with that of letters.
    """
    place, taken, filled, size, guess = [0] * len(moves), set(), set(), 0, Random(0)
    for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
        own = moves[state]
        for _ in range(GUESSES):
            at = int(guess.random() * size)
            if at not in taken and filled.isdisjoint([at + code for code in own]):
                break
        else:
            at = size
        place[state] = at
        taken.add(at)
        filled.update([at + code for code in own])
        size = max(size, at + max(own, default=0) + 1)
    return place, size


@dataclass
class Languages:
    names: list[str]
    symbol: np.ndarray  # symbol of each character
    owner: np.ndarray  # for all automata: the place of the state whose move stands here
    goal: np.ndarray  # and the place of the state it leads to
    first: np.ndarray  # for each automaton, where a phrase that begins with a symbol leads
    root: np.ndarray  # place of each automaton's state 0
    bits: np.ndarray  # of a phrase in each language

    def codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lowered = [text.lower() for text in texts]
        chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
        return self.symbol[chars], np.array([len(t) for t in lowered], np.int64)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Number of phrases of each text in each language, and of characters that the language lacks."""
        codes, length = self.codes(texts)
        stretches = -(-length // STRETCH)
        text = np.repeat(np.arange(len(texts)), stretches)
        step = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = (np.cumsum(length) - length)[text] + step * STRETCH
        size = np.minimum(length[text] - step * STRETCH, STRETCH)
        order = np.argsort(-size, kind="stable")
        start, size, text = start[order], size[order], text[order]
        state = np.repeat(self.root[:, None], len(start), axis=1)
        ended = np.zeros(state.shape, np.int32)
        for at in range(int(size.max(initial=0))):
            live = int(np.searchsorted(-size, -at, "left"))  # stretches longer than at
            code = codes[start[:live] + at]
            move = state[:, :live] + code
            language, ends = np.nonzero(self.owner.take(move) != state[:, :live])
            state[:, :live] = self.goal.take(move)
            begun = self.first[language, code[ends]]  # the next phrase begins with this character
            state[language, ends] = begun
            ended[language, ends] += 1 + (begun == self.root[language])  # one that the language lacks has to be spelled besides
        return np.stack([np.bincount(text, own + 1, len(texts)) for own in ended], axis=1)  # the last phrase ends with its stretch

    def predict(self, column: pa.Array) -> pa.Array:
        """Language and score of each text."""
        texts = pc.fill_null(column, "").to_pylist()
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.names or not texts:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts), pa.string()), pa.array([0.0] * len(texts))], ["lang", "score"])
        cost = self.phrases(texts) * self.bits
        best = cost.argmin(1)
        ranked = np.sort(cost, axis=1)
        lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(self.names) > 1 else np.ones(len(texts))
        names = [self.names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(lettered, lead, 0.0))], ["lang", "score"])


def learn_languages(samples: dict[str, str]) -> Languages:
    """Build the automata from some text per language."""
    samples = {name: text.lower() for name, text in sorted(samples.items()) if text}
    letters = Counter(c for text in samples.values() for c in text if c.isalpha())
    symbol = np.zeros(sys.maxunicode + 1, np.int32)  # 0 is a blank or any other character that is no letter
    symbol[[c for c in range(len(symbol)) if chr(c).isalpha()]] = 1  # a letter that no sample has
    for i, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))):
        symbol[ord(c)] = i + 2
    symbols = len(letters) + 2
    owners, goals, firsts, roots, before = [], [], [], [], 0
    for text in samples.values():
        moves = suffix_automaton(symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].tolist())
        place, size = interleave(moves)
        place = np.array(place, np.int32) + before
        state = np.repeat(place, [len(own) for own in moves])
        at = state - before + np.array([code for own in moves for code in own], np.int32)
        owner, goal, first = np.full(size, -1, np.int32), np.zeros(size, np.int32), np.full(symbols, place[0], np.int32)
        owner[at], goal[at] = state, place[[to for own in moves for to in own.values()]]
        first[list(moves[0])] = place[list(moves[0].values())]
        owners.append(owner), goals.append(goal), firsts.append(first), roots.append(place[0])
        before += size
    end = np.full(symbols, -1, np.int32)  # moves are also looked up past the last state's own
    owner, goal = np.concatenate([*owners, end]), np.concatenate([*goals, end])
    first = np.array(firsts, np.int32).reshape(len(samples), symbols)
    bits = np.array([np.log2(len(text) + 1) for text in samples.values()]) + max(LETTER_BITS, np.log2(symbols))
    return Languages(list(samples), symbol, owner, goal, first, np.array(roots, np.int64), bits)


def labelled_samples(docs: DataFrame, learn_from: Column, *, id: str, text: str, lang: str) -> dict[str, str]:
    """Labelled texts of each language, up to ``SAMPLE_CHARS``; the same ones on every run."""
    usable = docs.where(learn_from & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    count = {r[0]: r["count"] for r in usable.groupBy(lang).count().collect()}  # one row per language
    if not count:
        return {}
    order = F.pmod(F.xxhash64(F.col(id).cast("string")), F.lit(1 << 30))
    limit = F.create_map(*[F.lit(x) for name, n in count.items() for x in (name, int((1 << 30) * min(1.0, 2 * SAMPLE_TEXTS / n)))])
    middle = F.substr(F.col(text), F.greatest(F.lit(0), F.floor((F.length(text) - LONGEST_SAMPLE) / 2)).cast("int") + 1, F.lit(LONGEST_SAMPLE))
    rows = usable.where(order < limit[F.col(lang)]).select(order.alias("order"), F.col(lang).alias("lang"), middle.alias("text"))
    samples: dict[str, str] = {}
    for row in sorted(rows.limit(4 * SAMPLE_TEXTS * len(count)).collect()):
        own = samples.get(row.lang, "")
        if len(own) + len(row.text) < SAMPLE_CHARS:
            samples[row.lang] = f"{own}\n{row.text}"
    return samples


def identify_language(docs: DataFrame, *, id: str = "doc_id", text: str = "text", lang: str = "lang", learn_from: Column | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the lead over the next language (0 to 1).

    ``learn_from`` limits the rows whose text and ``lang`` are learned from;
    only the text enters a prediction.  Null texts and those without letters
    are ``und`` with score 0.  Columns named like the new ones are replaced.
    """
    model = learn_languages(labelled_samples(docs, F.lit(True) if learn_from is None else learn_from, id=id, text=text, lang=lang))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        parts = [shared.value.predict(part["text"]) for part in bounded_slices(iter([batch]), "text", SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else shared.value.predict(column)

    found = docs.drop("lang_pred", "score").withColumn("_found", predict(F.col(text)))
    return found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter, by checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    return identify_language(docs, learn_from=part != 2).select("doc_id", (part == 2).alias("held_out"), "lang_pred", "score")
