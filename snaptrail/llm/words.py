"""Finds the words of many texts at once, straight in the Arrow buffers of a batch.

A text is handled as UTF-8 bytes. A table maps every byte to itself, to its lower-case form or
to a space; words are the runs between spaces. Nothing here makes a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = 32
#: Bytes of text handled together; one longer text is handled alone and whole.
SLICE_BYTES = 1 << 20


def _table(keeps: str) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for byte in range(128):
        char = chr(byte)
        if (keeps == "alnum" and not char.isalnum()) or (keeps == "nonspace" and (char == " " or "\t" <= char <= "\r")):
            table[byte] = SPACE
    return table


#: Words are runs without white space; A-Z become lower case.
NONSPACE = _table("nonspace")
#: Words are runs of ASCII letters, digits and any non-ASCII characters; A-Z become lower case.
ALNUM = _table("alnum")
#: Words are runs without white space, as written.
CASED = np.where(NONSPACE == SPACE, SPACE, np.arange(256)).astype(np.uint8)


@dataclass
class WordSlice:
    """Words of consecutive texts. ``data[starts[k]:ends[k]]`` is word k; text i has ``counts[i]`` words."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Index of each text's first word, then the number of words."""
        return np.concatenate(([0], np.cumsum(self.counts)))

    def word(self, index: int) -> bytes:
        return self.data[self.starts[index] : self.ends[index]].tobytes()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return bounds, np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def text_slices(bounds: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``most`` bytes together, or of one longer text."""
    first, texts = 0, len(bounds) - 1
    while first < texts:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        yield first, min(last, texts)
        first = last


def word_slices(texts: pa.Array, table: np.ndarray, most: int = SLICE_BYTES) -> Iterator[WordSlice]:
    """The words of every text, in slices that keep memory bounded by ``most`` or by the longest text."""
    bounds, raw = text_buffers(texts)
    for first, last in text_slices(bounds, most):
        edges = bounds[first : last + 1] - bounds[first]
        data = table[raw[bounds[first] : bounds[last]]]
        inside = data != SPACE
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = edges[(edges > 0) & (edges < len(data))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield WordSlice(first, data, starts, ends, np.diff(np.searchsorted(starts, edges)))


def single_spaced(words: WordSlice) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts with one space between words, and where each word now starts and ends."""
    keep = words.data != SPACE
    keep[words.ends[words.ends < len(keep)]] = True
    place = np.concatenate(([0], np.cumsum(keep)))
    return words.data[keep].tobytes(), place[words.starts], place[words.ends]


_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    up, down = np.full(size, _STEP), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over the data; equal bytes, equal hash."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(words: WordSlice) -> np.ndarray:
    return range_hashes(words.data, words.starts, words.ends)
