"""Whole Arrow batches of text as NumPy arrays: words, hashes and shingles.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z unless told otherwise. Everything
here works on the UTF-8 bytes of many documents at once, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CASED_VALUES = np.random.default_rng(20_231).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES = _CASED_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that ``mix`` turned into these."""
    back = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
    x = (x ^ (x >> np.uint64(32))) * back
    x = (x ^ (x >> np.uint64(32))) * back
    return x ^ (x >> np.uint64(32))


@dataclass
class Block:
    """Consecutive texts of a batch: their bytes, one after the other."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def texts(self) -> list[bytes]:
        raw, at = self.data.tobytes(), self.offsets.tolist()
        return [raw[a:b] for a, b in zip(at, at[1:])]


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; null counts as empty.

    A text is never divided, so a block holds more than the limit only when it
    consists of one long text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield Block(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


@dataclass
class Words:
    """Words of a block: byte spans, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values in each stretch ``starts[i]`` to ``ends[i]``; equal stretches get equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def words(block: Block, fold_case: bool = True) -> Words:
    """Find and hash every word of a block."""
    data, bounds = block.data, block.offsets
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(bounds), np.int64))
    inside = ~_SPACE[data]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    before[first] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    after[first[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = run_hashes((_BYTE_VALUES if fold_case else _CASED_VALUES)[data], starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, with repeats, and each text's offsets.

    A text of fewer words gives its whole word sequence as one shingle; a text
    without words gives none.
    """
    at, counts = found.offsets, np.diff(found.offsets)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    begin = np.arange(offsets[-1]) + np.repeat(at[:-1] - offsets[:-1], per_text)
    out = np.zeros(len(begin), np.uint64)
    short = np.repeat(counts < width, per_text)
    end = np.repeat(at[1:], per_text) if short.any() else None
    for k in range(width):
        if end is None:
            out = out * np.uint64(_BASE) + found.hashes[begin + k]
        else:
            there = begin + k < end
            more = found.hashes[np.minimum(begin + k, len(found.hashes) - 1)]
            out = np.where(there, out * np.uint64(_BASE) + more, out)
    return mix(out + np.uint64(1)), offsets
