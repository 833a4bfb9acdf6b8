"""Words, lines and shingles of whole Arrow text columns as 64-bit hashes.

Everything works on the column's UTF-8 bytes with NumPy, one pass per batch instead of a Python
loop over words. A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; a line is a run of
bytes other than ``\\n``. Both end at the end of their text. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 19
_SLICE = 1 << 20


class TextBytes(NamedTuple):
    """The bytes of a text column; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Runs(NamedTuple):
    """Runs of bytes (words or lines) of a column, in order.

    ``hashes`` has one value per run; ``first`` has, per text, the index of its first run, and the
    number of all runs at the end.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> TextBytes:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if len(column) == 0 or data is None:
        return TextBytes(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return TextBytes(np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0])


def in_slices(compute: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``compute`` to runs of rows with about a megabyte of text each, which bounds its memory."""
    if not len(columns[0]):
        return compute(*columns)
    ends = np.cumsum(sum(np.diff(text_bytes(c).bounds) for c in columns))
    out, at = [], 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + _SLICE, side="right")))
        out.append(compute(*[c.slice(at, to - at) for c in columns]))
        at = to
    return pa.concat_arrays(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..length of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(length + 1, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def _runs(text: TextBytes, separators: bytes, lower: bool) -> Runs:
    data, bounds = text
    table = np.zeros(256, bool)
    table[list(separators)] = True
    gap = table[data]
    begins, ends = ~gap, ~gap
    if len(data):
        begins[1:] &= gap[:-1]
        ends[:-1] &= gap[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        begins[inner] = ~gap[inner]
        ends[inner - 1] = ~gap[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    values, hashes = _byte_values(lower), np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):  # blocks that fit the CPU's cache; a longer run is a block of its own
        j = max(i + 1, int(np.searchsorted(end, start[i] + _BLOCK, side="right")))
        at, to = start[i], end[j - 1]
        up, down = _powers(max(_BLOCK, int(to - at)))
        total = np.zeros(to - at + 1, np.uint64)
        np.cumsum(values[data[at:to]] * up[:to - at], out=total[1:])
        hashes[i:j] = (total[end[i:j] - at] - total[start[i:j] - at]) * down[start[i:j] - at]
        i = j
    return Runs(mix(hashes + (end - start).astype(np.uint64)), start, end, np.searchsorted(start, bounds))


def words(text: TextBytes, lower: bool = False) -> Runs:
    """Words in order; ``lower`` gives A-Z the hash of a-z."""
    return _runs(text, BLANKS, lower)


def lines(text: TextBytes) -> Runs:
    """Lines that hold at least one word."""
    found = _runs(text, b"\n", False)
    table = np.ones(256, np.int64)
    table[list(BLANKS)] = 0
    solid = np.concatenate([[0], np.cumsum(table[text.data])])
    keep = solid[found.end] > solid[found.start]
    before = np.concatenate([[0], np.cumsum(keep)])
    return Runs(found.hashes[keep], found.start[keep], found.end[keep], before[found.first])


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and a mask of those that lie in one text.

    Entry i starts at word i, so both have as many entries as there are words.
    """
    n = len(hashes)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        out[:n - k] = out[:n - k] * np.uint64(_BASE) + hashes[k:]
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(n)
    return mix(out), left >= size


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` (one per run) within each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def bytes_per_text(text: TextBytes, wanted: np.ndarray) -> np.ndarray:
    """Per text, how many of its bytes have a true entry in ``wanted`` (256 flags)."""
    total = np.concatenate([[0], np.cumsum(wanted[text.data], dtype=np.int64)])
    return total[text.bounds[1:]] - total[text.bounds[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over ``keys``: equal to an earlier entry; equal to any other entry."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice = later.copy()
    twice[order[:-1][same]] = True
    return later, twice


def within_text(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes made different between texts, so that equal values mean a repeat inside one text."""
    return hashes ^ mix(np.repeat(np.arange(1, len(first), dtype=np.uint64), np.diff(first)))


def terms(text: TextBytes) -> Runs:
    """Runs of letters and digits, A-Z as a-z. Every character beyond ASCII counts as a letter."""
    return _runs(text, bytes(b for b in range(128) if not chr(b).isalnum()), True)
