"""Packing documents into as few fixed-length sequences as best-fit packing finds, planned on lengths alone.

A document is only cut when it is longer than a sequence. How many pieces there are of each length says all that
packing needs to know, and this histogram has at most one entry per length, whatever the size of the corpus. So
the plan is made on the histogram: from the longest pieces to the shortest, all pieces of one length go at once to
the sequences that they fill best. Each planned slot is then taken by the piece with its rank among those of its
length. Pieces are ranked where they were cut, by counts per block of documents; their ids never move for it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowaudit.llm.storage import stored
from flowaudit.llm.word_ids import encoder

LENGTH = 4096
END_ID = 1
BATCH_BYTES = 1 << 22

PIECES = ("doc_id bigint, piece int, start bigint, length int, doc_tokens bigint, ids binary, "
          "block int, place bigint")


class Slots(NamedTuple):
    """Places for pieces of one length: ``per`` in each sequence, from ``offset`` on.

    They belong to the pieces whose ranks begin at ``rank``.
    """

    length: int
    rank: int
    sequence: int
    per: int
    offset: int


def plan(counts: dict[int, int], capacity: int = LENGTH) -> list[Slots]:
    """Best-fit packing, longest first, of ``counts[length]`` pieces of each length.

    Sequences with equal contents are kept as one run of numbers, which is split when only some of them take
    a further piece. The effort depends on the number of lengths, not of pieces.
    """
    slots: list[Slots] = []
    rooms: list[int] = []  # distinct free rooms, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # free room: (first sequence, how many)
    opened = 0

    def put_back(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                put_back(capacity, opened, n)
                opened += n
                continue
            room = rooms[at]
            first, n = runs[room].pop()
            if not runs[room]:
                del runs[room], rooms[at]
            per = min(room // length, left)
            filled = min(n, left // per)
            slots.append(Slots(length, rank, first, per, capacity - room))
            put_back(room - per * length, first, filled)
            put_back(room, first + filled, n - filled)
            rank, left = rank + filled * per, left - filled * per
    return slots


def _cut(tokenizer: bytes, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end = np.array([END_ID], "<u2").tobytes()

        def pieces(names: list, texts: list) -> pa.RecordBatch:
            rows = []
            for name, ids in zip(names, encoder(tokenizer).encode(texts)):
                ids = np.frombuffer(ids + end, "<u2")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity].astype("<u4")
                    rows.append((name, piece, start, len(part), len(ids), part.tobytes(), block, seen[len(part)]))
                    seen[len(part)] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                   ["doc_id", "piece", "start", "length", "doc_tokens", "ids", "block", "place"])

        for batch in batches:
            names, texts, size = [], [], 0
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                names.append(name)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > BATCH_BYTES:
                    yield pieces(names, texts)
                    names, texts, size = [], [], 0
            if names:
                yield pieces(names, texts)

    return cut


def packed(docs: DataFrame, tokenizer: bytes, capacity: int = LENGTH) -> DataFrame:
    """Where each piece of each document of (doc_id, text) lies: ``sequence_id`` and ``offset``.

    A document is its text's ids and an end id; a null or empty text is the end id alone. One longer than
    ``capacity`` gives full pieces and a rest. A piece has its number in the document (``piece``), the ids before
    it (``start``), its ``length``, the document's length (``doc_tokens``) and its ``ids`` as little-endian 32-bit
    numbers. Repeated rows and ids are packed each; other columns are ignored. An empty table gives no pieces.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, capacity), PIECES), "fit-pieces")
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
                    .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "fit-blocks")
    # At most ``capacity`` rows reach the driver.
    counts = {r.length: r.n for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    keys = (slots[:, 0] << 48) + slots[:, 1]

    @F.arrow_udf("sequence_id bigint, offset long")
    def slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = length.to_numpy(False).astype(np.int64), rank.to_numpy(False)
        own = slots[np.searchsorted(keys, (size << 48) + rank, side="right") - 1]
        sequence, nth = np.divmod(rank - own[:, 1], own[:, 3])
        return pa.StructArray.from_arrays([pa.array(own[:, 2] + sequence), pa.array(own[:, 4] + nth * size)],
                                          ["sequence_id", "offset"])

    ranked = pieces.join(blocks.select("length", "block", "before"), ["length", "block"])
    placed = ranked.withColumn("slot", slot("length", F.col("before") + F.col("place")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "doc_tokens",
                         "slot.sequence_id", "slot.offset", "ids")
