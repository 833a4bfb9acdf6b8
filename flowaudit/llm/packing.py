"""Packing documents into training sequences next to documents they share words with.

Every document is followed by an end id. Documents are sorted by their most telling token, so those
on one subject tend to meet in one partition, and each run of them that fits in memory is a shard with
an inverted index of its own. A sequence starts with a seed document; the index ranks the shard's unused
documents by BM25 against the seed's most telling tokens, and they fill the sequence in that order. The
document that reaches the end of the sequence is cut there, and its rest seeds the next one, so full
sequences have no padding. What a partition has left at its end becomes sequences of 1024, 512, 256 ...
ids, which need none either.

Document frequencies and lengths come from all documents; there is one count per id of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowaudit.llm import bpe
from flowaudit.llm.storage import stored

LENGTH = 2048
END_ID = 1
SHARD_TOKENS = 1 << 21
QUERY_TERMS = 12
K1, B = 1.2, 0.75

PIECES = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Corpus(NamedTuple):
    """Inverse document frequency per id, and the mean number of ids in a document."""

    rarity: np.ndarray
    mean_length: float


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), "<u2") for x in column]


def tokenized(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids): ids of every whole text and the end id, as 16-bit numbers."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([np.append(bpe.encode(t.as_py(), ranks), END_ID).astype("<u2").tobytes() for t in texts],
                        pa.binary())

    return docs.select("doc_id", encoded("text").alias("ids"))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, rows, ids = np.zeros(bpe.IDS, np.int64), 0, 0
    for batch in batches:
        for doc in _ids(batch["ids"]):
            counts[np.unique(doc)] += 1
            rows, ids = rows + 1, ids + len(doc)
    seen = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(np.append(seen, [-1, -2])), pa.array(np.append(counts[seen], [rows, ids]))],
                          ["id", "n"])


def corpus(tokens: DataFrame) -> Corpus:
    counted = tokens.select("ids").mapInArrow(_document_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n"))
    found = {r[0]: r[1] for r in counted.collect()}  # at most one row per id of the vocabulary
    rows, ids = found.pop(-1, 0), found.pop(-2, 0)
    n = np.zeros(bpe.IDS)
    n[list(found)] = list(found.values())
    return Corpus(np.log1p((rows - n + 0.5) / (n + 0.5)), ids / max(rows, 1))


def _weights(doc: np.ndarray, known: Corpus) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids of a document and their BM25 weights in it."""
    terms, times = np.unique(doc, return_counts=True)
    norm = K1 * (1 - B + B * len(doc) / known.mean_length)
    return terms, known.rarity[terms] * times * (K1 + 1) / (times + norm)


class Shard:
    """An inverted index over some documents, which hands out each of them once."""

    def __init__(self, docs: list[np.ndarray], known: Corpus) -> None:
        weighed = [_weights(d, known) for d in docs]
        self.queries = [t[np.argsort(-w, kind="stable")[:QUERY_TERMS]] for t, w in weighed]
        terms = np.concatenate([t for t, _ in weighed])
        order = np.argsort(terms, kind="stable")
        self.owner = np.repeat(np.arange(len(docs)), [len(t) for t, _ in weighed])[order]
        self.weight = np.concatenate([w for _, w in weighed])[order]
        self.first = np.searchsorted(terms[order], np.arange(bpe.IDS + 1))
        self.unused = np.ones(len(docs), bool)
        self.next = 0

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share a telling token with the seed, best first."""
        lists = [slice(self.first[t], self.first[t + 1]) for t in self.queries[seed].tolist()]
        scores = np.bincount(np.concatenate([self.owner[x] for x in lists]),
                             np.concatenate([self.weight[x] for x in lists]), len(self.unused)) * self.unused
        while scores[best := int(scores.argmax())] > 0:
            scores[best] = 0
            yield best

    def next_seed(self) -> int | None:
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.next if self.next < len(self.unused) else None


class Sequences:
    """Lays documents end to end into numbered sequences, and gives the pieces of each."""

    def __init__(self, first_id: int) -> None:
        self.id, self.filled, self.rows = first_id, 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> bool:
        """Append a document; whether it was cut at the end of a sequence."""
        at = 0
        while at < len(ids):
            part = ids[at:at + LENGTH - self.filled]
            self.rows.append((doc_id, at, len(ids), self.id, self.filled, part))
            at, self.filled = at + len(part), self.filled + len(part)
            if self.filled == LENGTH:
                self.id, self.filled = self.id + 1, 0
        return self.filled > 0 and self.rows[-1][1] > 0

    def finish(self) -> None:
        """Cut the last, unfilled sequence into ones whose lengths are powers of two."""
        open_rows = [r for r in self.rows if r[3] == self.id]
        self.rows = [r for r in self.rows if r[3] != self.id]
        room = used = 0
        left = self.filled
        for doc_id, start, size, _, _, ids in open_rows:
            while len(ids):
                if used == room:
                    self.id, room, used = self.id + 1, 1 << (left.bit_length() - 1), 0
                    left -= room
                part, ids = ids[:room - used], ids[room - used:]
                self.rows.append((doc_id, start, size, self.id, used, part))
                start, used = start + len(part), used + len(part)

    def batch(self, done: bool) -> pa.RecordBatch:
        """The pieces of finished sequences, or of all."""
        ready = [r for r in self.rows if done or r[3] != self.id]
        self.rows = [] if done else [r for r in self.rows if r[3] == self.id]
        columns = list(zip(*ready)) or [()] * 6
        return pa.record_batch([*[pa.array(c, pa.int64()) for c in columns[:5]],
                                pa.array([x.astype("<u4").tobytes() for x in columns[5]], pa.binary())],
                               ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Runs of documents of about ``SHARD_TOKENS`` ids; a longer document is a shard of its own."""
    names, docs, size = [], [], 0
    for batch in batches:
        for name, doc in zip(batch["doc_id"].to_pylist(), _ids(batch["ids"])):
            if docs and size + len(doc) > SHARD_TOKENS:
                yield names, docs
                names, docs, size = [], [], 0
            names.append(name)
            docs.append(doc)
            size += len(doc)
    if docs:
        yield names, docs


def _fill(out: Sequences, names: list, docs: list[np.ndarray], known: Corpus) -> None:
    """Lay out a shard: a seed, its neighbours, the neighbours of the one that was cut, and so on."""
    shard = Shard(docs, known)
    while (seed := shard.next_seed()) is not None:
        shard.unused[seed] = False
        out.add(names[seed], docs[seed])
        while seed is not None:
            near, seed = shard.neighbours(seed), None
            for found in near:
                shard.unused[found] = False
                if out.add(names[found], docs[found]):
                    seed = found
                    break


def packed(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Pieces of packed sequences: every id of every document of (doc_id, text) lies in exactly one.

    A piece has its document (``doc_id``, ``doc_tokens`` with the end id, ``start`` within it), its place
    (``sequence_id``, ``offset``) and its ``ids`` as little-endian 32-bit numbers. A null or empty text is
    its end id alone. Copies and rows of equal id are packed each. An empty table gives no pieces.
    """
    tokens = stored(tokenized(docs, ranks), "packing-tokens")
    known = corpus(tokens)

    @F.arrow_udf("int")
    def subject(column: pa.Array) -> pa.Array:
        best = [t[w.argmax()] for t, w in (_weights(d, known) for d in _ids(column))]
        return pa.array(np.array(best, np.int32))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Sequences(TaskContext.get().partitionId() << 32)
        for names, texts in _shards(batches):
            _fill(out, names, texts, known)
            yield out.batch(False)
        out.finish()
        yield out.batch(True)

    placed = tokens.withColumn("subject", subject("ids")).repartitionByRange("subject", "doc_id")
    return placed.sortWithinPartitions("subject", "doc_id").select("doc_id", "ids").mapInArrow(pack, PIECES)
