"""Monotone integers in little space, searched without unpacking them."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_CHUNK = 1 << 16


def mapped(values: np.ndarray) -> np.ndarray:
    """The same array in a memory-mapped file, which goes when the array does."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.asarray(np.memmap(file, values.dtype, "r", shape=values.shape))


@dataclass
class EliasFano:
    """A rising sequence of distinct integers.

    The low bits lie side by side. The high bits are in unary: for every value a
    one, after as many zeros as the high part has grown. ``zeros`` counts the
    zeros before each 64-bit word of these.
    """

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, universe: int) -> EliasFano:
        """Pack rising values below ``universe``."""
        values = values.astype(np.uint64)
        n = len(values)
        low_bits = max(0, (universe // max(n, 1)).bit_length() - 1)
        low = np.zeros((n * low_bits + 7) // 8 + 8, np.uint8)
        places = np.arange(low_bits, dtype=np.uint64)
        for a in range(0, n, _CHUNK):
            bits = (values[a : a + _CHUNK, None] >> places) & np.uint64(1)
            packed = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
            low[a * low_bits // 8 : a * low_bits // 8 + len(packed)] = packed
        top = (values >> np.uint64(low_bits)).astype(np.int64)
        last = universe >> low_bits
        unary = np.zeros(-(-(n + last + 2) // 64) * 64, np.uint8)
        unary[top + np.arange(n)] = 1
        high = np.packbits(unary, bitorder="little")
        zeros = np.concatenate([[0], np.cumsum(64 - unary.reshape(-1, 64).sum(axis=1, dtype=np.int64))])
        return cls(n, low_bits, mapped(low), mapped(high), mapped(zeros))

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        """What to store of the sequence, as arrays whose names begin with ``name``."""
        shape = np.array([self.size, self.low_bits])
        return {f"{name}_shape": shape, f"{name}_low": self.low, f"{name}_high": self.high}

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray], name: str) -> EliasFano:
        """The sequence that was stored in ``arrays``, memory-mapped."""
        size, low_bits = arrays[f"{name}_shape"].tolist()
        low, high = arrays[f"{name}_low"], arrays[f"{name}_high"]
        ones = np.bitwise_count(high.view(np.uint64)).astype(np.int64)
        zeros = np.concatenate([[0], np.cumsum(64 - ones)])
        return cls(size, low_bits, mapped(low), mapped(high), mapped(zeros))

    def _lows(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        first, shift = bit >> 3, (bit & 7).astype(np.uint64)
        word = np.zeros(len(at), np.uint64)
        for k in range((self.low_bits + 14) // 8):
            word |= self.low[first + k].astype(np.uint64) << np.uint64(8 * k)
        return (word >> shift) & np.uint64((1 << self.low_bits) - 1)

    def _bucket(self, top: np.ndarray) -> np.ndarray:
        """How many values have a high part below ``top``."""
        out = np.zeros(len(top), np.int64)
        words = self.high.view(np.uint64)
        ask = np.flatnonzero(top > 0)
        for a in range(0, len(ask), _CHUNK):
            part = ask[a : a + _CHUNK]
            word = np.searchsorted(self.zeros, top[part], "left") - 1
            left = top[part] - self.zeros[word]
            # Halve the word until only the wanted zero is left.
            bits, place = ~words[word], np.zeros(len(part), np.int64)
            for half in (32, 16, 8, 4, 2, 1):
                lower = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
                upper = left > lower
                left = np.where(upper, left - lower, left)
                place += np.where(upper, half, 0)
                bits = np.where(upper, bits >> np.uint64(half), bits)
            out[part] = word * 64 + place + 1 - top[part]
        return out

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1 where it is not in the sequence."""
        top = (values >> self.low_bits).astype(np.int64)
        at, end = self._bucket(top), self._bucket(top + 1)
        wanted = values.astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)
        out = np.full(len(values), -1)
        left = np.flatnonzero(at < end)
        while len(left):
            middle = (at[left] + end[left]) >> 1
            low, want = self._lows(middle), wanted[left]
            out[left[low == want]] = middle[low == want]
            at[left] = np.where(low < want, middle + 1, at[left])
            end[left] = np.where(low < want, end[left], middle)
            left = left[(low != want) & (at[left] < end[left])]
        return out
