"""Byte-level BPE ids of whole texts.

Ids come from a rank file of the ``tiktoken`` library, whose vocabulary and results equal those of the
matching ``tokenizers`` file at several times its speed.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The pattern needs too much memory for longer runs of white space, so they are taken out of the text first.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
# All ids lie below this.
IDS = 50_257


def rank_file(folder: str | None = None) -> bytes:
    """The rank file's content, read on the driver and sent with the job (under 1 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def encode(text: str | None, ranks: bytes) -> np.ndarray:
    """The ids of a text; the special token's name stands for that token. A null text has no ids."""
    text, at, parts = text or "", 0, []
    for run in LONG_BLANKS.finditer(text):
        # The last blank belongs to what follows, unless the text ends or the special token's name comes there.
        end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
        parts.append(_encoding(ranks).encode_to_numpy(text[at:run.start()], allowed_special="all"))
        parts.append(_encoding(ranks, r"[\s\S]+").encode_to_numpy(text[run.start():end], allowed_special="all"))
        at = end
    parts.append(_encoding(ranks).encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts) if at else parts[0]


@lru_cache(maxsize=2)
def _after_space(ranks: bytes) -> np.ndarray:
    """Per id, whether its bytes begin with a space."""
    pairs = [(int(b), base64.b64decode(a)[:1] == b" ") for a, b in map(bytes.split, ranks.splitlines())]
    return np.array([starts for _, starts in sorted(pairs)] + [False])


def encode_words(words: list[str], ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words without spaces, each as if a space stood before it, and where each word's ids begin.

    All words are encoded as one text; exactly the ids that begin with a space begin a word.
    """
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids = _encoding(ranks).encode_to_numpy(" " + " ".join(words), disallowed_special=()).astype(np.int64)
    return ids, np.flatnonzero(_after_space(ranks)[ids])
