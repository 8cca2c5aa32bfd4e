"""Rising sequences of whole numbers in little space, readable at any place without unpacking.

The low bits of every value are stored side by side. The high bits are stored as a row of bits:
a one for each value, and a zero wherever the high part grows by one.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


class EliasFano:
    """A view on the arrays that ``encode`` made, which may be memory-mapped."""

    def __init__(self, size: int, low_bits: int, lows: np.ndarray, highs: np.ndarray, ones: np.ndarray):
        self.size, self.low_bits, self.highs, self.ones = size, low_bits, highs, ones
        self.lows = np.ndarray(len(lows) - 7, "<u8", lows, strides=(1,))
        self.zeros = np.arange(len(ones), dtype=np.int64) * 64 - ones

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = min(max(0, (top // max(size, 1)).bit_length() - 1), 56)
        values = values.astype(np.uint64)
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & _U(1)
        lows = np.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.zeros(8, np.uint8))
        marks = np.zeros(-(-(size + (top >> low_bits) + 2) // 64) * 64, np.uint8)
        marks[(values >> _U(low_bits)).astype(np.int64) + np.arange(size)] = 1
        highs = np.packbits(marks, bitorder="little").view("<u8")
        return size, low_bits, lows, highs, np.append(0, np.cumsum(np.bitwise_count(highs), dtype=np.int64))

    def _select(self, number: np.ndarray, bit: int) -> np.ndarray:
        """Place of the one, or zero, that has so many of its kind before it."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, number, side="right") - 1
        left, bits = number - before[word], self.highs[word] if bit else ~self.highs[word]
        place = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            low = bits & _U((1 << width) - 1)
            count = np.bitwise_count(low).astype(np.int64)
            beyond = left >= count
            left = left - count * beyond
            bits = np.where(beyond, bits >> _U(width), low)
            place = place + width * beyond
        return place

    def _low(self, index: np.ndarray) -> np.ndarray:
        at = index * self.low_bits
        return (self.lows[at >> 3] >> (at & 7).astype(np.uint64)) & _U((1 << self.low_bits) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at these places."""
        return ((self._select(index, 1) - index).astype(np.uint64) << _U(self.low_bits)) | self._low(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Where each value stands, or -1."""
        high = (values >> _U(self.low_bits)).astype(np.int64)
        known = high < self.zeros[-1]
        high = np.where(known, high, 0)
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        end = self._select(high, 0) - high
        low, out = values & _U((1 << self.low_bits) - 1), np.full(len(values), -1)
        open_ = np.flatnonzero(known & (first < end))
        first, end, low = first[open_], end[open_], low[open_]
        while len(open_):
            middle = (first + end) >> 1
            there = self._low(middle)
            out[open_[there == low]] = middle[there == low]
            first, end = np.where(there < low, middle + 1, first), np.where(there < low, end, middle)
            going = (first < end) & (there != low)
            open_, first, end, low = open_[going], first[going], end[going], low[going]
        return out
