"""Toxicity scores from a small convolutional text classifier, trained and run in Spark tasks.

Words are embedded by hashing: the whole word and its first bytes each have
a bucket, so that inflected and newly coined forms share what was learned of
their stem.  Half of each embedding is fixed, the bucket's log odds among
labelled texts, the other half is learned.  Filters over one, two and three
words slide over the text; the few strongest answers of each, wherever they
stand, decide: one suspicious word may be chance, several are not.  Texts are
read whole.

Every labelled text counts.  They are dealt into shards by hash and split into
words once; in each round of training each task improves the same weights on
its own shard, and the changes are averaged.  Thresholds come from all labelled texts too, each scored
by a model of the half that it isn't in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm.words import bounded_slices, eight_bytes, mix, split_words, word_hashes
from samovar.operators.joins import possible_matches

# Everything but lower-case letters and the bytes of non-ASCII characters parts words.
NOT_LETTERS = ~np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(128, 256)])
STEM_BYTES = (4, 5, 6, 7)
VIEWS = 1 + len(STEM_BYTES)
BUCKET_BITS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
STRONGEST = 3  # answers of each filter that count; equal ones count once
SAME_ANSWER = 1e-3
GAP = max(WIDTHS)  # empty places behind each text, so that no filter sees two texts
PRIOR_TEXTS = 10  # log odds start as if a bucket had been seen in so many average texts
SLICE_BYTES = 1 << 20
PACKED_BYTES = 4 << 20  # texts that share one list of different words

NO_WORD = VIEWS << BUCKET_BITS  # the bucket of gaps

# A task trains on about so many texts or characters, which it holds in memory.
SHARD_TEXTS, SHARD_CHARS = 12_800, 32_000_000
# Each round goes through all texts, and through few texts several times: until that makes so many texts or characters in all.
ROUNDS, LEAST_TEXTS, LEAST_CHARS = 3, 38_400, 400_000_000
BATCH, RATE, SEED = 64, 0.02, 3
PIECES = 64  # what the shards found is summed in so many tasks
DEFAULT_THRESHOLD = 0.7
THRESHOLDS = np.linspace(0.5, 0.9, 41)
# Languages with fewer toxic texts keep the default threshold.
CALIBRATION_TOXIC = 25


def places(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word in each view, and where texts start; gaps have bucket -1."""
    words = split_words(pc.utf8_lower(column.cast(pa.large_string())), NOT_LETTERS)
    length = words.end - words.start
    views = [word_hashes(words)]
    views += [eight_bytes(words, words.start, np.minimum(length, n)) for n in STEM_BYTES]
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = [(mix(v + np.uint64(i + 1)) >> shift).astype(np.int32) + (i << BUCKET_BITS) for i, v in enumerate(views)]
    first = words.first + GAP * np.arange(len(words.first))
    out = np.full((first[-1], VIEWS), -1, np.int32)
    out[np.arange(len(length)) + GAP * words.text_of()] = np.stack(buckets, axis=1)
    return out, first


@dataclass
class Model:
    fixed: np.ndarray  # log odds per bucket; the last entry, for gaps, is 0
    learned: np.ndarray
    filters: list[np.ndarray] = field(default_factory=list)  # per width: (width * 2 * VIEWS, FILTERS)
    output: np.ndarray = None  # weights of the filters' answers, then the bias
    thresholds: dict[str, float] = field(default_factory=dict)

    def weights(self) -> list[np.ndarray]:
        """What is learned in training."""
        return [*self.filters, self.output, self.learned]

    def copy(self) -> Model:
        """The same weights, free to change."""
        return replace(self, learned=self.learned.copy(), filters=[f.copy() for f in self.filters], output=self.output.copy())

    def embed(self, buckets: np.ndarray, fixed: np.ndarray | None = None) -> np.ndarray:
        return np.concatenate([self.fixed[buckets] if fixed is None else fixed, self.learned[buckets]], axis=1)

    def answers(self, words: np.ndarray) -> list[np.ndarray]:
        """What each filter says at each place."""
        size, depth = len(words) - GAP + 1, words.shape[1]
        return [sum(words[k : k + size] @ filters[k * depth : (k + 1) * depth] for k in range(width)) for width, filters in zip(WIDTHS, self.filters)]

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of the toxic label for each text."""
        if self.output is None or not len(column):
            return np.zeros(len(column))
        buckets, first = places(column)
        return self.judge(self.embed(buckets), first)

    def judge(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of the toxic label for each text of embedded words."""
        top = []
        for answer in self.answers(words):
            for back in range(1, GAP):  # filters that start this close to the next text would see it
                at = first[1:] - back
                answer[at[at < len(answer)]] = -np.inf
            for _ in range(STRONGEST):
                top.append(np.maximum.reduceat(answer, first[:-1]))
                answer[answer >= np.repeat(top[-1] - SAME_ANSWER, np.diff(first), axis=0)[: len(answer)]] = -np.inf
        return 1 / (1 + np.exp(-(np.maximum(np.concatenate(top, axis=1), 0) @ self.output[:-1] + self.output[-1]).astype(float)))


def peaks(answer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of each filter's strongest answers in one text; ``answer`` has a row per filter."""
    places, values = [], []
    for _ in range(STRONGEST):
        if places:
            answer = np.where(answer >= values[-1][:, None] - SAME_ANSWER, -np.inf, answer)
        places.append(answer.argmax(1))
        values.append(answer[np.arange(len(answer)), places[-1]])
    return np.stack(places), np.stack(values)


def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a shard's texts, as buckets, in compressed pieces: each pass reads these instead of splitting texts again."""
    for part in bounded_slices(batches, "text", PACKED_BYTES):
        buckets, first = places(part["text"])
        words = buckets[buckets[:, 0] >= 0].astype(f"u{BUCKET_BITS // 8}")  # which view it is follows from the column
        words = pa.Array.from_buffers(pa.binary(words.itemsize * VIEWS), len(words), [None, pa.py_buffer(words)]).dictionary_encode()
        ends = pa.array(first - GAP * np.arange(len(first)), pa.int32())
        texts = pa.RecordBatch.from_pydict({"words": pa.ListArray.from_arrays(ends, words), **{c: part[c] for c in ("toxic", "half", "lang")}})
        packed = pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(texts)
        yield pa.RecordBatch.from_pydict({"shard": part["shard"][:1], "texts": pa.array([packed.getvalue().to_pybytes()], pa.binary())})


def unpack_words(batches: Iterator[pa.RecordBatch], half: int | None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Packed texts, all or one half: their rows, and what ``places`` finds in them, but with ``NO_WORD`` in gaps."""
    for packed in (texts for batch in batches for texts in batch["texts"]):
        texts = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
        if half is not None:
            texts = texts.filter(pc.equal(texts["half"], half))
        words = texts["words"].flatten()
        known = np.frombuffer(words.dictionary.buffers()[1] or b"", f"u{BUCKET_BITS // 8}").reshape(-1, VIEWS)
        known = np.vstack([known + (np.arange(VIEWS, dtype=np.int32) << BUCKET_BITS), np.full((1, VIEWS), NO_WORD, np.int32)])
        length = pc.list_value_length(texts["words"]).to_numpy()
        first = np.append(0, np.cumsum(length + GAP, dtype=np.int64))
        at = np.full(first[-1], len(known) - 1)
        at[np.arange(len(words)) + GAP * np.repeat(np.arange(len(length)), length)] = words.indices.to_numpy()
        yield texts, known[at], first


@contextmanager
def shared(spark: SparkSession, value: Any) -> Iterator[Any]:
    """``value`` as a broadcast, which leaves all memory at the end instead of waiting for the driver's garbage collection."""
    sent = spark.sparkContext.broadcast(value)
    try:
        yield sent
    finally:
        sent.destroy()


def over_shards(
    texts: DataFrame, half: int | None, work: Callable[[list[np.ndarray], np.ndarray, int], np.ndarray], merge: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """What ``merge`` makes of the arrays that ``work`` finds in the shards; it gets a row per shard, for one stretch of the arrays at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, toxic, shard = [], [], None
        batches = list(batches)
        for texts, buckets, first in unpack_words(batches, half):
            docs += [buckets[a:b] for a, b in zip(first[:-1], first[1:])]
            toxic += texts["toxic"].to_pylist()
            shard = batches[0]["shard"][0].as_py()
        if docs:
            for piece, values in enumerate(np.array_split(work(docs, np.array(toxic), shard), PIECES)):
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "shard": pa.array([shard], pa.int32()), "numbers": [values.tobytes()], "kind": [values.dtype.str]})

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard")  # so that rounding is the same on every run
        merged = merge(np.stack([np.frombuffer(numbers.as_buffer(), rows["kind"][0].as_py()) for numbers in rows["numbers"]]))
        return pa.table({"piece": rows["piece"][:1], "numbers": [merged.tobytes()], "kind": [merged.dtype.str]})

    found = texts.mapInArrow(run, "piece int, shard int, numbers binary, kind string")
    rows = sorted(found.groupBy("piece").applyInArrow(add, "piece int, numbers binary, kind string").collect())
    return np.concatenate([np.frombuffer(r.numbers, r.kind) for r in rows]) if rows else np.zeros(0)


def total(counts: np.ndarray) -> np.ndarray:
    return counts.sum(0, dtype=np.int64).astype(np.int32)


def mean_change(changes: np.ndarray) -> np.ndarray:
    """A word's weights are averaged over the shards that have the word."""
    return (changes.sum(0, dtype=float) / np.maximum((changes != 0).sum(0), 1)).astype(np.float32)


def texts_per_bucket(docs: list[np.ndarray], toxic: np.ndarray, shard: int) -> np.ndarray:
    """How many clean texts have each bucket, then how many toxic ones."""
    count = np.zeros((2, NO_WORD + 1), np.int32)
    for doc, label in zip(docs, toxic):
        count[label, np.unique(doc)] += 1
    return count.ravel()


def log_odds(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    return np.log((bad + PRIOR_TEXTS * share) / (bad + good + PRIOR_TEXTS) / share).astype(np.float32)


def fit(texts: DataFrame, half: int | None, passes: int) -> Model:
    """Train on packed texts, all or one half, each partition one shard; without both labels every score is 0.

    Each of the ``ROUNDS`` goes ``passes`` times through all texts.
    """
    rng = np.random.default_rng(SEED)
    model = Model(np.zeros(NO_WORD + 1, np.float32), np.append(rng.normal(0, 0.05, NO_WORD), 0).astype(np.float32))
    count = over_shards(texts, half, texts_per_bucket, total).reshape(2, -1)
    if not count.size or not count[:, NO_WORD].all():  # each text ends in a gap
        return model
    share = count[1, NO_WORD] / count[:, NO_WORD].sum()
    model.fixed = log_odds(count[1], count[0], share)
    model.fixed[NO_WORD] = 0
    model.filters = [rng.normal(0, 0.1, (w * 2 * VIEWS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for filters in model.filters:
        filters[:VIEWS] += 0.5  # filters start out attentive to log odds
    model.output = np.append(np.full(len(WIDTHS) * STRONGEST * FILTERS, 0.2 / STRONGEST), -2.0).astype(np.float32)
    with shared(texts.sparkSession, count) as counted:
        for number in range(ROUNDS):
            with shared(texts.sparkSession, replace(model, fixed=None)) as start:

                def improve(docs: list[np.ndarray], toxic: np.ndarray, shard: int) -> np.ndarray:
                    model = start.value.copy()
                    train(model, counted.value, share, docs, toxic, passes, np.random.default_rng([SEED, number, shard]))
                    return np.concatenate([(w - before).ravel() for w, before in zip(model.weights(), start.value.weights())])

                change, at = over_shards(texts, half, improve, mean_change), 0
            for w in model.weights():
                w += change[at : at + w.size].reshape(w.shape)
                at += w.size
    return model


def train(model: Model, count: np.ndarray, share: float, docs: list[np.ndarray], toxic: np.ndarray, passes: int, rng: np.random.Generator) -> None:
    """Improve the model's weights in ``passes`` through these texts, given as buckets."""
    depth, weights = 2 * VIEWS, model.weights()
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    # By label: a text doesn't count towards the odds of its own words.
    odds = [log_odds(np.maximum(count[1] - label, 0), np.maximum(count[0] - (1 - label), 0), share) for label in (0, 1)]
    for values in odds:
        values[NO_WORD] = 0
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(docs))
        for start in range(0, len(order), BATCH):
            batch, step = order[start : start + BATCH], step + 1
            buckets = np.concatenate([docs[d] for d in batch])
            words = model.embed(buckets, np.concatenate([odds[toxic[d]][docs[d]] for d in batch]))
            answers, first, found = np.concatenate(model.answers(words), axis=1).T, 0, []
            for d in batch:
                at, value = peaks(np.ascontiguousarray(answers[:, first : first + len(docs[d]) - GAP + 1]))
                found.append((at + first, value))
                first += len(docs[d])
            # By text, width, strength and filter, as the output's weights are.
            at, top = (np.stack(x).reshape(len(batch), STRONGEST, len(WIDTHS), FILTERS).swapaxes(1, 2) for x in zip(*found))
            live = np.maximum(top, 0).reshape(len(batch), -1).astype(np.float32)
            error = (1 / (1 + np.exp(-(live @ model.output[:-1] + model.output[-1]))) - toxic[batch]).astype(np.float32)
            back = (error[:, None] * model.output[:-1] * (live > 0)).reshape(at.shape)
            grads, touched, pull = [np.zeros_like(w) for w in model.filters], [], []
            for k, width in enumerate(WIDTHS):
                for w in range(width):
                    part = slice(w * depth, (w + 1) * depth)
                    grads[k][part] = (words[at[:, k] + w] * back[:, k, ..., None]).sum((0, 1)).T
                    touched.append(buckets[at[:, k] + w].ravel())
                    pull.append((back[:, k, ..., None] * model.filters[k][part][VIEWS:].T).ravel())
            grads.append(np.append(error @ live, error.sum()))
            ids, where = np.unique(np.concatenate(touched), return_inverse=True)
            grads = [g / BATCH for g in grads] + [np.bincount(where, np.concatenate(pull)).astype(np.float32) / BATCH]
            for k, (w, g, (m, v)) in enumerate(zip(weights, grads, moments)):  # Adam; of the embeddings only those used, and slowly, so that they don't learn texts by heart
                part = ids if k == len(weights) - 1 else slice(None)
                m[part] = 0.9 * m[part] + 0.1 * g
                v[part] = 0.99 * v[part] + 0.01 * g * g
                w[part] -= (RATE / 10 if w is model.learned else RATE) * (m[part] / (1 - 0.9**step) / (np.sqrt(v[part] / (1 - 0.99**step)) + 1e-6) + 1e-3 * w[part])
            model.learned[NO_WORD] = 0


def find_thresholds(score: np.ndarray, toxic: np.ndarray, languages: np.ndarray, texts: np.ndarray | None = None) -> dict[str, float]:
    """Per language with enough toxic texts the threshold of the best F1, as near to the default as possible.

    Each entry stands for one text, or for as many as ``texts`` says.
    """
    out, texts = {}, np.ones(len(score)) if texts is None else texts
    for name in sorted(set(languages) - {""}):
        own = languages == name
        bad = (toxic * texts)[own]
        if bad.sum() >= CALIBRATION_TOXIC:
            f1 = [2 * (bad * (score[own] >= t)).sum() / (bad.sum() + (texts[own] * (score[own] >= t)).sum()) for t in THRESHOLDS]
            best = THRESHOLDS[np.isclose(f1, max(f1))]
            out[str(name)] = float(best[np.abs(best - DEFAULT_THRESHOLD).argmin()])
    return out


def labelled_texts(docs: DataFrame, labels: DataFrame, learn_from: Column, *, id: str, text: str, lang: str) -> tuple[DataFrame, int]:
    """The words of every text that has a label, dealt into shards by hash, and how often each round goes through them.

    Each partition holds one shard, in an order of its own, so that the files'
    layout doesn't change what is learned.  Equal texts are in the same half.
    Texts are shuffled once, and few without a label: labels come to the shards as the texts do.
    """
    usable = labels.where(learn_from & F.col("toxic").isin(0, 1) & F.col(id).isNotNull())
    known = usable.groupBy(F.col(id).alias("of")).agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.where(F.col(text).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = texts.select("id", F.length("text").alias("chars")).join(known, F.col("id") == F.col("of"))
    number, chars = sizes.agg(F.count("*"), F.coalesce(F.sum("chars"), F.lit(0))).first()
    shards = max(1, -(-number // SHARD_TEXTS), -(-chars // SHARD_CHARS))
    passes = max(1, round(min(LEAST_TEXTS / max(1, number), LEAST_CHARS / max(1, chars)) / ROUNDS))
    shard = lambda column: F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(shards)).cast("int")
    texts = possible_matches(texts, usable.select(F.col(id).alias("id")), "id").withColumn("shard", shard("id")).repartitionById(shards, F.col("shard"))
    known = known.withColumn("in", shard("of")).repartitionById(shards, F.col("in"))
    dealt = texts.join(known, (F.col("shard") == F.col("in")) & (F.col("id") == F.col("of")))
    dealt = dealt.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")).sortWithinPartitions(F.xxhash64(F.col("id").cast("string"), "text"), "id", "text", "lang")
    return dealt.select("shard", "text", "toxic", "half", "lang").mapInArrow(pack_words, "shard int, texts binary"), passes


def scorer(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """The model as a function of a text column."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(sent.value.scores(part["text"]) for part in bounded_slices(iter([batch]), "text", SLICE_BYTES))]))

    return score


def learn(docs: DataFrame, labels: DataFrame, learn_from: Column, *, id: str, text: str, lang: str) -> Model:
    """A model of all labelled texts, with thresholds from all of them."""
    texts, passes = labelled_texts(docs, labels, learn_from, id=id, text=text, lang=lang)
    texts.persist()
    try:
        texts.count()  # fill it before several jobs ask for it at once
        with ThreadPoolExecutor(3) as pool:  # a few small tasks each, side by side
            model, *others = pool.map(lambda half: fit(texts, half, passes), [None, 1, 0])
        if all(other.output is not None for other in others):
            model.thresholds = find_thresholds(*judged_texts(texts, others))
    finally:
        texts.unpersist()
    return model


def judged_texts(texts: DataFrame, others: list[Model]) -> tuple[np.ndarray, ...]:
    """Threshold reached, label, language and number of texts, each half scored by the model of the other."""
    with shared(texts.sparkSession, others) as models:

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            for half, model in enumerate(models.value):
                for texts, buckets, first in unpack_words(batches, half):
                    if texts.num_rows:
                        yield pa.RecordBatch.from_pydict({"lang": texts["lang"], "toxic": texts["toxic"], "score": model.judge(model.embed(buckets), first)})

        reached = F.array_max(F.filter(F.array(*[F.lit(float(t)) for t in THRESHOLDS]), lambda t: t <= F.col("score")))
        scored = texts.mapInArrow(judge, "lang string, toxic int, score double")
        rows = scored.groupBy(F.coalesce(reached, F.lit(0.0)), "toxic", F.coalesce("lang", F.lit(""))).count().collect()
    return tuple(np.array(column) for column in zip(*rows))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", lang: str = "lang", learn_from: Column | None = None,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), the ``threshold`` of its language, and whether it is ``rejected``.

    ``labels`` has ``id`` and ``toxic`` (0 or 1; other values are ignored);
    ``learn_from`` limits the labels used.  Only the text enters a score;
    empty and null texts are scored as texts without words.  A language that
    is null or has few labels has threshold 0.7.  Columns named like the new
    ones are replaced.
    """
    model = learn(docs, labels, F.lit(True) if learn_from is None else learn_from, id=id, text=text, lang=lang)
    score = scorer(docs.sparkSession, model)
    limits = F.create_map(*[F.lit(x) for kv in model.thresholds.items() for x in kv]) if model.thresholds else None
    threshold = F.lit(DEFAULT_THRESHOLD) if limits is None else F.coalesce(F.try_element_at(limits, F.col(lang)), F.lit(DEFAULT_THRESHOLD))
    scored = docs.drop("score", "threshold", "rejected").withColumn("score", score(F.col(text))).withColumn("threshold", threshold)
    return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, by checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    scored = score_toxicity(docs, labels, learn_from=part != 1)
    return scored.select("doc_id", (part == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "threshold", "rejected")
