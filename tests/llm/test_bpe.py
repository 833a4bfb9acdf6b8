"""Byte-level ids of texts with very long runs."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from flowaudit.llm import bpe


@pytest.mark.parametrize("text", [
    "\n" * 1_100_000, "a" + " " * 1_100_000 + "b", "a" + " \n" * 20_000 + "b c", "x" + "\t" * 30_000 + "<|endoftext|>y",
    " " * 9_999 + "z", "1" + "　" * 20_000 + "\x1c\x1d2", " " * 20_000 + "\x1c" + " " * 20_000, "word" * 300_000,
])
def test_long_runs_have_the_ids_of_the_tokenizer_file(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert bpe.encode(text, bpe.rank_file()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
