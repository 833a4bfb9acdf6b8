"""Ids of whole texts from a ``tokenizers`` file whose tokens never span white space.

Such a tokenizer gives a word the same ids wherever it stands, so each worker encodes a word once and looks it
up from then on.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A control character that is a token of its own between blanks; it separates words that are encoded together.
MARK = "\x01"
REMEMBERED = 1 << 20


def tokenizer_file(folder: str | None = None) -> bytes:
    """The tokenizer file's content, read on the driver and sent with the job (under 2 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


class WordEncoder:
    """Encodes texts word by word; ids are little-endian 16-bit numbers."""

    def __init__(self, content: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(content)
        self.known: dict[bytes, bytes] = {}
        self.mark = self._encode(MARK)

    def _encode(self, text: str) -> np.ndarray:
        # The fast way leaves out where each token lies in the text.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2")

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        plain = [t for t in texts if MARK not in t]
        ids = self._encode(f" {MARK} ".join(plain))
        ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids)).tolist()
        data, start = ids.tobytes(), 0
        for text, end in zip(plain, ends):
            self.known[text.encode()] = data[2 * start:2 * end]
            start = end + 1
        for text in texts:
            if MARK in text:
                self.known[text.encode()] = self._encode(text).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [(t or "").encode().split() for t in texts]
        found = [self._joined(words) for words in split]
        unsure = [i for i, ids in enumerate(found) if ids is None]
        if unsure:
            self._learn(list(set().union(*(split[i] for i in unsure)) - self.known.keys()))
            for i in unsure:
                found[i] = self._joined(split[i])
        return found

    def _joined(self, words: list[bytes]) -> bytes | None:
        """The ids of all words in a row, or None if one of them is new."""
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            return None


@lru_cache(maxsize=1)
def encoder(content: bytes) -> WordEncoder:
    """One encoder for each worker process, so that later tasks find the words of earlier ones."""
    return WordEncoder(content)
