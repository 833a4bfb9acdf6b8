"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms (letter runs in lower case, as 64-bit hashes). The machine gives each
term a weight and a short vector; the product of two vectors is the weight of the two terms occurring
together, so a pair can be toxic where neither term alone is.

Two kinds of terms enter the machine: those that go with the toxic label by themselves, and those of
pairs that go with what a machine of the first kind leaves unexplained.

The model is fitted on at most ``MAX_LABELLED`` labelled documents, chosen by hash, so what reaches the
driver is bounded. Every document is scored, in whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowaudit.llm import text_arrays as ta
from flowaudit.llm.storage import stored

MAX_LABELLED = 30_000
# A term enters the model when at least this many labelled documents hold it ...
MIN_DOCUMENTS = 5
# ... and its share of toxic ones departs from the overall share by this many standard errors.
MIN_DEVIATION = 5.5
# Pairs are searched for in so many of the labelled documents ...
PAIR_DOCUMENTS = 8192
# ... among terms in this share of the toxic or of the other ones. A pair is taken when this many documents
# hold it, and its toxic ones depart from the expected number by this many standard errors.
PAIR_SHARE = 0.01
MIN_PAIR_DOCUMENTS = 20
MIN_PAIR_DEVIATION = 7.5
FACTORS = 8
STEPS = 400


class Terms(NamedTuple):
    """Sorted hashes of terms, and which of them go with the label by themselves."""

    hashes: np.ndarray
    telling: np.ndarray


class Machine(NamedTuple):
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


@F.arrow_udf(T.ArrayType(T.LongType()))
def distinct_terms(texts: pa.Array) -> pa.Array:
    return ta.in_slices(_distinct_terms, texts)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    found = ta.terms(ta.text_bytes(texts))
    sets = [np.unique(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:])]
    ends = np.cumsum([0, *map(len, sets)])
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(terms, toxic, draw) of at most ``MAX_LABELLED`` labelled documents.

    The chosen labels have a fixed greatest size (ids and a flag), which is why they are broadcast.
    Rows without a label are left out.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select(distinct_terms("text").alias("terms"), "toxic", F.xxhash64("doc_id").alias("draw")), "toxicity-sample")


def candidate_terms(sample: DataFrame) -> Terms:
    """The terms that go with the label, and those frequent enough to do so in a pair."""
    rows, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, rows):
        return Terms(np.zeros(0, np.uint64), np.zeros(0, bool))
    share = toxic / rows
    far = F.abs(F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    frequent = (F.col("t") >= PAIR_SHARE * toxic) | (F.col("n") - F.col("t") >= PAIR_SHARE * (rows - toxic))
    found = (sample.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")).where(F.col("n") >= MIN_DOCUMENTS)
             .select("term", (far >= MIN_DEVIATION).alias("telling"), frequent.alias("frequent"))
             .where("telling or frequent").toArrow())
    hashes = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Terms(hashes[order], found["telling"].to_numpy()[order])


def _held(sample: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place in ``terms``) of every known term that a document holds, and the documents' labels."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def places(lists: pa.Array) -> pa.Array:
        hashes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        at = np.searchsorted(terms, hashes)
        known = np.append(terms, 0)[at] == hashes
        known &= at < len(terms)
        ends = np.append(0, np.cumsum(known))[np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[known], pa.int32()))

    rows = sample.select(places("terms").alias("places"), "toxic").toArrow()
    lists = rows["places"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return (np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(zero_copy_only=False),
            rows["toxic"].to_numpy().astype(float))


def paired_terms(row: np.ndarray, term: np.ndarray, error: np.ndarray, size: int, block: int = 512) -> np.ndarray:
    """Which of ``size`` terms belong to a pair whose documents' errors add up to more than chance gives.

    Documents of equal terms count once, so that copies don't make a pair.
    """
    held = np.zeros((len(error), size), bool)
    held[row, term] = True
    _, first = np.unique(np.packbits(held, axis=1), axis=0, return_index=True)
    held, error = held[first], error[first].astype(np.float32)
    spread = float((error ** 2).mean()) if len(error) else 0.0
    found = np.zeros(size, bool)
    for a in range(0, size, block):
        left = held[:, a:a + block].astype(np.float32)
        pull = (left * error[:, None]).T
        for b in range(a, size, block):
            right = held[:, b:b + block].astype(np.float32)
            both = left.T @ right
            telling = (both >= MIN_PAIR_DOCUMENTS) & (np.abs(pull @ right) >= MIN_PAIR_DEVIATION * np.sqrt(both * spread))
            if a == b:
                np.fill_diagonal(telling, False)
            found[a:a + block] |= telling.any(axis=1)
            found[b:b + block] |= telling.any(axis=0)
    return found


def _logits(row: np.ndarray, term: np.ndarray, rows: int, m: Machine) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic curve, and per row the sums of its terms' factors."""
    def total(x: np.ndarray) -> np.ndarray:
        return np.bincount(row, x, rows)

    sums = np.stack([total(m.factors[term, f]) for f in range(FACTORS)], axis=1)
    squares = total((m.factors[term] ** 2).sum(axis=1))
    return m.bias + total(m.weights[term]) + ((sums ** 2).sum(axis=1) - squares) / 2, sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(row: np.ndarray, term: np.ndarray, toxic: np.ndarray, terms: np.ndarray) -> Machine:
    """Fit on (row, term) pairs by Adam on the log loss with a small penalty on every weight."""
    rng = np.random.default_rng(5)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    size = len(terms)
    values = np.concatenate([[np.log(share / (1 - share))], np.zeros(size), rng.normal(0, 0.05, size * FACTORS)])
    slope, curve = np.zeros_like(values), np.zeros_like(values)

    def machine() -> Machine:
        return Machine(terms, values[0], values[1:size + 1], values[size + 1:].reshape(size, FACTORS))

    for step in range(1, STEPS + 1 if len(term) else 1):
        m = machine()
        logits, sums = _logits(row, term, len(toxic), m)
        error = (_sigmoid(logits) - toxic) / len(toxic)
        pull = error[row, None] * (sums[row] - m.factors[term])
        grad = np.concatenate([[error.sum()], np.bincount(term, error[row], size),
                               np.stack([np.bincount(term, pull[:, f], size) for f in range(FACTORS)], 1).ravel()])
        grad[1:] += 1e-5 * values[1:]
        slope, curve = 0.9 * slope + 0.1 * grad, 0.99 * curve + 0.01 * grad ** 2
        values = values - 0.05 * (slope / (1 - 0.9 ** step)) / (np.sqrt(curve / (1 - 0.99 ** step)) + 1e-8)
    return machine()


def train(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit the machine. Without labels, or with one label only, every score is the labels' share."""
    sample = labelled_sample(docs, labels)
    terms = candidate_terms(sample)
    alone = terms.hashes[terms.telling]
    machine = fit(*_held(sample, alone), alone)
    if not len(terms.hashes):
        return machine
    row, term, toxic = _held(sample.orderBy("draw").limit(PAIR_DOCUMENTS), terms.hashes)
    known = terms.telling[term]
    logits, _ = _logits(row[known], (np.cumsum(terms.telling) - 1)[term[known]], len(toxic), machine)
    paired = paired_terms(row, term, toxic - _sigmoid(logits), len(terms.hashes)) & ~terms.telling
    if not paired.any():
        return machine
    entered = terms.hashes[terms.telling | paired]
    return fit(*_held(sample, entered), entered)


def score(text: Column, machine: Machine) -> Column:
    """Probability that a text is toxic; empty and null texts get the score of no known term."""

    def scores(texts: pa.Array) -> pa.Array:
        found = ta.terms(ta.text_bytes(texts))
        if not len(machine.terms):
            return pa.array(np.full(len(texts), _sigmoid(np.array(machine.bias))))
        at = np.minimum(np.searchsorted(machine.terms, found.hashes), len(machine.terms) - 1)
        hit = machine.terms[at] == found.hashes
        row = np.repeat(np.arange(len(texts)), np.diff(found.first))[hit]
        pairs = np.unique(row * len(machine.terms) + at[hit])
        logits, _ = _logits(pairs // len(machine.terms), pairs % len(machine.terms), len(texts), machine)
        return pa.array(_sigmoid(logits))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return ta.in_slices(scores, texts)

    return scored(text)
