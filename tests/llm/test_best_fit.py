"""Best-fit packing: a round trip to the tokenizer's ids, and the plan against packing piece by piece."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from flowaudit.llm import best_fit, word_ids


def best_fit_one_by_one(lengths: list[int], capacity: int) -> int:
    """How many sequences best-fit packing opens, longest first."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


def test_plan_fills_as_many_sequences_as_packing_one_by_one():
    draw = random.Random(3)
    for _ in range(300):
        capacity = draw.choice([10, 64, 100])
        lengths = [draw.randint(1, draw.choice([5, capacity])) for _ in range(draw.randrange(1, 120))]
        counts, filled, taken = Counter(lengths), Counter(), defaultdict(list)
        slots = best_fit.plan(dict(counts), capacity)
        for length, n in counts.items():
            own = sorted(s for s in slots if s.length == length)
            for slot, end in zip(own, [s.rank for s in own[1:]] + [n]):
                for k in range(end - slot.rank):
                    sequence = slot.sequence + k // slot.per
                    filled[sequence] += length
                    taken[sequence].append((slot.offset + k % slot.per * length, length))
        assert max(filled.values()) <= capacity and sum(filled.values()) == sum(lengths)
        assert sorted(filled) == list(range(len(filled)))
        for places in taken.values():
            places.sort()
            assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert len(filled) == best_fit_one_by_one(lengths, capacity)


def test_pieces_give_back_the_ids_of_every_text(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " \n ", "Don't stop\x01here \x01 now", "a b c \x1c d", "café café ΣΑΣ",
             "x<|endoftext|>y <|startoftext|>", "word " * 900, "z" * 5000, "word " * 900, "\n" * 100_000 + "end"]
    docs = spark.createDataFrame([(i % 9, t, "x", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, block string, length int").repartition(3)
    rows = best_fit.packed(docs, word_ids.tokenizer_file(folder), capacity=64).collect()
    assert all(len(r.ids) == 4 * r.length for r in rows)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    expected = Counter((i % 9, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,))
                       for i, t in enumerate(texts))
    sizes = {(i, len(ids)) for i, ids in expected}
    assert {(r.doc_id, r.doc_tokens) for r in rows} == sizes
    for (doc, ids), n in expected.items():
        own = [r for r in rows if (r.doc_id, r.doc_tokens) == (doc, len(ids))]
        for r in own:
            part = tuple(np.frombuffer(r.ids, "<u4").tolist())
            assert any(part == other[r.start:r.start + r.length] for d, other in expected if (d, len(other)) == (doc, len(ids)))
        assert len(own) == n * -(-len(ids) // 64)
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert best_fit.packed(docs.limit(0), word_ids.tokenizer_file(folder)).collect() == []


def test_known_words_are_joined_without_learning_and_new_ones_are_learnt():
    encoder = word_ids.WordEncoder(word_ids.tokenizer_file())
    plain = Tokenizer.from_buffer(word_ids.tokenizer_file())
    texts = ["one two  one", None, "two three\x01 \x01", "one"]
    assert encoder._joined([b"one", b"two"]) is None
    for _ in range(2):
        assert encoder.encode(texts) == [np.array(plain.encode(" ".join((t or "").split()), add_special_tokens=False).ids,
                                                  "<u2").tobytes() for t in texts]
    assert encoder._joined([b"one", b"two"]) == encoder.encode(["one two"])[0]
