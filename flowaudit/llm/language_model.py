"""Log probabilities of texts under word counts and a self-attention model over subwords.

Words and subword units are counted over all training texts. The attention model spells words as such
units. It gets its first weights from a small sample, then learns from every window of every training
text: in each round all tasks start from the same weights and learn from their own texts, and the mean of
what they learnt starts the next round. It scores every unit of every text once. The probability of a
word is the mean of both: its share of the corpus, and the product of its units given what came before.
So frequent words keep their share, words the corpus never had can still be spelled, and what a text is
about, its language first of all, counts.

Counts of the most frequent words travel with the job (a table of fixed size); those of all others are
joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowaudit.llm import attention_model as am
from flowaudit.llm import bpe
from flowaudit.llm import text_arrays as ta
from flowaudit.llm.storage import stored

# Frequent words whose counts are sent to the tasks.
HEAD = 1 << 19
# The first weights come from about so many texts, and from so many units in a row of each.
SAMPLE_TEXTS = 4000
SAMPLE_UNITS = 2048
MAX_UNITS = 8190
# All training texts are dealt over so many rounds; the step falls from round to round.
ROUNDS = 4
RATE = 0.015
# Windows of one step in a task, and units of text that a task holds at once.
TASK_BATCH = 512
HELD_UNITS = 1 << 20
# Hash of the token that ends every text.
END = 0


class Model(NamedTuple):
    """What scoring needs: counts of frequent words, the attention model and its units.

    The model has one place for all units but its own; ``rare`` has the log share of each in that place,
    and 0 for the model's own units.
    """

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    weights: am.Weights
    rare: np.ndarray


class Tokens(NamedTuple):
    """Tokens (words in lower case, then one end per text) with their subword units.

    A unit is twice a subword's id, and one more at the last of its word.
    Token i has ``units[first_unit[i]:first_unit[i + 1]]``; text i has tokens from ``first[i]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    units: np.ndarray
    first_unit: np.ndarray


def _with_ends(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Insert the end token after each text."""
    return np.insert(hashes, first[1:], np.uint64(END)), first + np.arange(len(first))


def tokens_of(texts: pa.Array, ranks: bytes) -> Tokens:
    text = ta.text_bytes(texts)
    words = ta.words(text, lower=True)
    _, at, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
    data = text.data.tobytes()
    ids, begin = bpe.encode_words([data[a:b].lower().decode(errors="replace") for a, b in
                                   zip(words.start[at].tolist(), words.end[at].tolist())], ranks)
    sizes = np.append(np.diff(begin, append=len(ids)), 1)
    flat = np.append(2 * ids, 2 * bpe.IDS)  # the end is a unit of its own
    begin = np.append(begin, len(ids))
    flat[(begin + sizes - 1)[:-1]] += 1
    hashes, first = _with_ends(words.hashes, words.first)
    kind = np.insert(kind, words.first[1:], len(sizes) - 1)
    first_unit = np.concatenate([[0], np.cumsum(sizes[kind])])
    place = np.arange(first_unit[-1]) - np.repeat(first_unit[:-1] - begin[kind], sizes[kind])
    return Tokens(hashes, first, flat[place], first_unit)


def numbered_units(units: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in the sorted ``known`` units; all others share the place after the last."""
    places = np.full(2 * bpe.IDS + 2, len(known))
    places[known] = np.arange(len(known))
    return places[units]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens of a task with their counts, combined before they leave it."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        values, inverse = np.unique(np.concatenate([v for v, _ in held]), return_inverse=True)
        return values, np.bincount(inverse, np.concatenate([n for _, n in held])).astype(np.int64)

    def add(texts: pa.Array) -> pa.Array:
        words = ta.words(ta.text_bytes(texts), lower=True)
        held.append(np.unique(_with_ends(words.hashes, words.first)[0], return_counts=True))
        return pa.array([], pa.int64())

    for batch in batches:
        ta.in_slices(add, batch["text"])
        if sum(len(v) for v, _ in held) > 3_000_000:
            values, counts = merged()
            held = []
            yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["word", "n"])
    if held:
        values, counts = merged()
        yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["word", "n"])


def count_words(training: DataFrame) -> DataFrame:
    """(word, n): hash and count of every token of all training texts."""
    counted = training.select("text").mapInArrow(_count, "word bigint, n bigint")
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "lm-words")


def text_units(training: DataFrame, ranks: bytes) -> DataFrame:
    """(draw, units): the subword units of every training text, and a random number that text keeps."""

    def units(texts: pa.Array) -> pa.Array:
        tokens = tokens_of(texts, ranks)
        return pa.ListArray.from_arrays(pa.array(tokens.first_unit[tokens.first], pa.int32()),
                                        pa.array(tokens.units, pa.int32()))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def spelled(texts: pa.Array) -> pa.Array:
        return ta.in_slices(units, texts)

    return stored(training.select(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("draw"),
                                  spelled("text").alias("units")), "lm-units")


def _sample(texts: DataFrame) -> pa.Array:
    """Pieces of about ``SAMPLE_TEXTS`` texts, long ones too, each from a random place of its text."""
    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    start = F.pmod("draw", F.greatest(F.size("units") - SAMPLE_UNITS, F.lit(0)) + 1) + 1
    chosen = (texts.where(F.col("draw") <= int(share * (2 ** 63 - 1024))).limit(2 * SAMPLE_TEXTS)
              .select("draw", F.slice("units", start.cast("int"), SAMPLE_UNITS).alias("units")))
    return chosen.toArrow().sort_by("draw")["units"].combine_chunks()


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(2 * bpe.IDS + 2, np.int64)
    for batch in batches:
        total += np.bincount(batch["units"].flatten().to_numpy(), minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["unit", "n"])


def _held_texts(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Units and bounds of runs of texts with about ``HELD_UNITS`` units each; a longer text is cut."""
    flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    bounds = np.unique(np.concatenate([[0], ends, np.arange(0, len(flat), HELD_UNITS)]))
    for a in range(0, len(flat), HELD_UNITS):
        b = min(a + HELD_UNITS, len(flat))
        yield flat[a:b], bounds[(bounds >= a) & (bounds <= b)] - a


def _learn(texts: DataFrame, weights: am.Weights, known: np.ndarray, rate: float) -> am.Weights:
    """Mean of the weights that the tasks reach from ``weights``, each counted by its windows."""
    blank = len(known) + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, seen, rng = am.Adam(weights), 0, np.random.default_rng(3)
        for batch in batches:
            for units, bounds in _held_texts(batch["units"]):
                inputs, targets, _ = am.windows(numbered_units(units, known), bounds, blank)
                order = rng.permutation(len(inputs))
                for a in range(0, len(order), TASK_BATCH):
                    rows = order[a:a + TASK_BATCH]
                    fitted.follow(inputs[rows], targets[rows], rate * len(rows) / TASK_BATCH)
                seen += len(order)
        if seen:
            yield pa.record_batch([pa.array([seen]), pa.array([am.packed(fitted.weights).tobytes()])], ["n", "weights"])

    # One task per core: each sends a whole set of weights, however few texts it has.
    tasks = texts.sparkSession.sparkContext.defaultParallelism
    reached = texts.select("units").coalesce(tasks).mapInArrow(learn, "n bigint, weights binary").rdd
    n, total = reached.treeAggregate(
        (0, np.float64(0)), lambda t, r: (t[0] + r["n"], t[1] + r["n"] * np.frombuffer(r["weights"], np.float32).astype(float)),
        lambda t, u: (t[0] + u[0], t[1] + u[1]))
    return am.unpacked(total / n, weights) if n else weights


def fit(training: DataFrame, counts: DataFrame, ranks: bytes) -> Model:
    """Fit on (doc_id, text). Without training texts every unit is as likely as any other."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    words = head["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    texts = text_units(training, ranks)
    found = texts.select("units").mapInArrow(_count_units, "unit bigint, n bigint").groupBy("unit").agg(F.sum("n").alias("n")).toArrow()
    times = np.zeros(2 * bpe.IDS + 2)
    times[found["unit"].to_numpy()] = found["n"].to_numpy()
    known = np.sort(np.argsort(-times, kind="stable")[:min(MAX_UNITS, np.count_nonzero(times))])
    blank = len(known) + 1
    others = np.setdiff1d(np.arange(len(times)), known)
    rare = np.zeros(len(times), np.float32)
    rare[others] = np.log((times[others] + 0.5) / (times[others] + 0.5).sum())
    sample = _sample(texts)
    bounds = np.concatenate([[0], np.cumsum(sample.value_lengths().to_numpy())]).astype(np.int64)
    inputs, targets, _ = am.windows(numbered_units(sample.flatten().to_numpy(), known), bounds, blank)
    weights = am.train(inputs, targets, np.concatenate([times[known], [times[others].sum(), 0]]))
    for turn in range(ROUNDS):
        weights = _learn(texts.where(F.col("draw") % ROUNDS == turn), weights, known, RATE * (1 - turn / ROUNDS))
    return Model(total, distinct, words[order], head["n"].to_numpy()[order], known, weights, rare)


SCORES = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                       T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
                       T.StructField("words", T.ArrayType(T.LongType())),
                       T.StructField("spelled", T.ArrayType(T.FloatType()))])


def head_scores(text: Column, model: Model, ranks: bytes) -> Column:
    """Sums over a text's frequent words, and its other words with their log10 spelling probability."""
    blank = len(model.units) + 1

    def scores(texts: pa.Array) -> pa.Array:
        tokens = tokens_of(texts, ranks)
        units = numbered_units(tokens.units, model.units)
        texts_at = tokens.first_unit[tokens.first]
        inputs, targets, _ = am.windows(units, texts_at, blank)
        emitted = am.emissions(model.weights)
        logs = am.log_probabilities(model.weights, emitted, inputs, targets)[targets != blank] + model.rare[tokens.units]
        spelled = np.add.reduceat(logs, tokens.first_unit[:-1]).astype(np.float64) / np.log(10)
        at = np.minimum(np.searchsorted(model.words, tokens.hashes), max(0, len(model.words) - 1))
        known = model.words[at] == tokens.hashes if len(model.words) else np.zeros(len(at), bool)
        n = np.where(known, model.counts[at], 0) if len(model.words) else np.zeros(len(at))
        base = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
        with np.errstate(divide="ignore"):  # a share of 0 has the log -inf, which adds nothing
            both = np.logaddexp(spelled * np.log(10), np.log(n / max(1, model.tokens))) / np.log(10) - np.log10(2)
        rest = ta.per_text(~known, tokens.first)
        ends = pa.array(np.concatenate([[0], np.cumsum(rest)]), pa.int32())

        def total(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(known, x, 0.0), tokens.first[:-1])

        return pa.StructArray.from_arrays(
            [pa.array(np.diff(tokens.first)), pa.array(ta.per_text(known, tokens.first)), pa.array(total(base)),
             pa.array(total(both)), pa.ListArray.from_arrays(ends, pa.array(tokens.hashes[~known].view(np.int64))),
             pa.ListArray.from_arrays(ends, pa.array(spelled[~known].astype(np.float32)))], SCORES.names)

    @F.arrow_udf(SCORES)
    def scored(texts: pa.Array) -> pa.Array:
        return ta.in_slices(scores, texts)

    return scored(text)


def score_texts(docs: DataFrame, training: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of (doc_id, text).

    ``training`` has the same columns. Tokens are the words in lower case and one end per text, which is
    all that a null or empty text has. ``n_known`` counts tokens that occur in training texts.
    ``base_score`` sums log10((c + 0.5) / (N + 0.5 * (V + 1))) over the tokens, ``score`` is the log10
    probability under the mean of word share and spelling.
    """
    counts = count_words(training)
    model = fit(training, counts, ranks)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                              head_scores(F.col("text"), model, ranks).alias("s")).select("row", "doc_id", "s.*"), "lm-scores")
    rare = rows.select("row", F.explode(F.arrays_zip("words", "spelled")).alias("x")).select(
        "row", F.col("x.words").alias("word"), F.col("x.spelled").cast("double").alias("spelled"))
    n = F.coalesce(F.col("n"), F.lit(0))
    share = F.log10(n / max(1, model.tokens))
    high, low = F.greatest("spelled", share), F.least("spelled", share)
    # Added as logs: the probability of a long word is too small for a number.
    both = F.when(n > 0, high + F.log1p(F.pow(F.lit(10.0), low - high)) / np.log(10).item()).otherwise(F.col("spelled"))
    found = rare.join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10((n + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))).alias("more_base"),
        F.sum(both - np.log10(2).item()).alias("more_score"))
    zero = F.lit(0)
    return rows.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))
