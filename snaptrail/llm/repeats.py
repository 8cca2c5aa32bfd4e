"""Finds stretches of a text in which the same words come again and again, and collapses them.

A stretch with a period of q words that holds it four times contains, at the scale B with
B <= q < 2B, an aligned block of B words that occurs again q words later. For every block, the sums
of squared differences from all places of the two blocks after it are computed at once, as a
convolution by a number-theoretic transform; a sum of zero marks an occurrence. Its distance is a
candidate period, and comparing words from there in both directions gives the whole stretch. A block
never meets more than two others, so the work grows little faster than the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.words import CASED, SPACE, WordSlice, mix, word_slices

#: A prime with 2**27 dividing what is one less, and a number whose powers give all others.
PRIME, ROOT = 2013265921, 31
#: How often a stretch must hold its period, and its least number of words.
COPIES, LEAST_WORDS = 4, 6
#: Numbers transformed together.
_AT_ONCE = 1 << 18
_U = np.uint64


def _rest(values: np.ndarray) -> np.ndarray:
    """The remainder by the prime; numpy divides by a constant faster than it takes remainders."""
    return values - values // _U(PRIME) * _U(PRIME)


@lru_cache(maxsize=64)
def _turns(size: int, back: bool) -> np.ndarray:
    """The powers below ``size // 2`` of a root of unity of order ``size``, or of its inverse."""
    step = pow(ROOT, (PRIME - 1) // size, PRIME)
    powers, step = np.ones(1, _U), pow(step, -1, PRIME) if back else step
    while len(powers) < size // 2:
        powers = np.concatenate((powers, _rest(powers * _U(pow(step, len(powers), PRIME)))))
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of every row, its entries in the order of their reversed binary numbers."""
    size = width = rows.shape[1]
    while width > 1:
        halves = rows.reshape(-1, 2, width // 2)
        low, high = halves[:, 0], halves[:, 1]
        rows = np.stack((_rest(low + high), _rest((low + _U(PRIME) - high) * _turns(width, False))), axis=1)
        width //= 2
    return rows.reshape(-1, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Undoes :func:`transform`."""
    size, width = rows.shape[1], 2
    while width <= size:
        halves = rows.reshape(-1, 2, width // 2)
        low, high = halves[:, 0], _rest(halves[:, 1] * _turns(width, True))
        rows = np.stack((_rest(low + high), _rest(low + _U(PRIME) - high)), axis=1)
        width *= 2
    return _rest(rows.reshape(-1, size) * _U(pow(size, -1, PRIME)))


@lru_cache(maxsize=32)
def _opposite(size: int) -> np.ndarray:
    """Where the entry for the negated frequency stands in the order that :func:`transform` gives."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate((2 * order, 2 * order + 1))
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    return place[-order % size]


def block_repeats(values: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and distance of every occurrence of a block that starts in the block after it.

    ``values`` is cut into blocks. Equal blocks always meet; unequal ones only if a sum happens to be a
    multiple of the prime, so whoever uses the result must compare. The last two blocks aren't looked up.
    """
    rows = values[: len(values) // block * block].reshape(-1, block)
    found = [np.zeros((2, 0), np.int64)]
    for first in range(0, len(rows) - 2, step := max(1, _AT_ONCE // block)):
        part = rows[first : first + step + 2]
        own, after = len(part) - 2, part.shape[1]
        changed = transform(np.concatenate((part, np.zeros_like(part)), axis=1))
        # A shift by half the size changes the sign of odd frequencies, which stand in the second half.
        shifted = np.concatenate((changed[2:, :after], _U(PRIME) - changed[2:, after:]), axis=1)
        products = transform_back(_rest(changed[:own, _opposite(2 * after)] * _rest(changed[1:-1] + shifted)))[:, :after]
        squares = np.cumsum(_rest(part * part), axis=1)
        whole = squares[:, -1:]
        before = np.concatenate((np.zeros_like(whole), squares[:, :-1]), axis=1)
        facing = whole[1:-1] - before[1:-1] + before[2:]
        number, shift = np.nonzero(_rest(whole[:-2] + facing) == _rest(products * _U(2)))
        found.append(np.stack((number + first, shift + block)))
    return tuple(np.concatenate(found, axis=1))


def _reach(same: np.ndarray) -> np.ndarray:
    """How many leading entries of each row are true."""
    return np.where(same.all(1), same.shape[1], np.argmin(same, axis=1))


def _stretches(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, blocks: np.ndarray, periods: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the stretches around repeated blocks, each at its greatest extent.

    The blocks are ordered by period, then number.
    ``starts`` and ``ends`` tell for each word where its text starts and ends. Blocks that follow each
    other with the same period lie in one stretch, so only the first and last of them are extended.
    """
    opens = np.flatnonzero(np.append(True, (np.diff(blocks) != 1) | (np.diff(periods) != 0))) if len(blocks) else blocks
    last = np.append(opens[1:], len(blocks))[: len(opens)] - 1
    # What repeats is at least three periods long, less two parts of blocks.
    enough = (last - opens + 1) * size + 2 * (size - 1) >= (COPIES - 1) * periods[opens]
    first, end, period = blocks[opens[enough]] * size, (blocks[last[enough]] + 1) * size, periods[opens[enough]]
    found = [np.zeros((3, 0), np.int64)]
    for at in range(0, len(first), step := max(1, _AT_ONCE // size)):
        a, b, q = first[at : at + step], end[at : at + step], period[at : at + step]
        low, high = starts[a], ends[a]
        back, on = a[:, None] - 1 - np.arange(size), b[:, None] + np.arange(size)
        left = (back >= low[:, None]) & (words[np.maximum(back, 0)] == words[np.maximum(back, 0) + q[:, None]])
        ahead = np.minimum(on + q[:, None], len(words) - 1)
        right = (on + q[:, None] < high[:, None]) & (words[ahead - q[:, None]] == words[ahead])
        found.append(np.stack((a - _reach(left), b + _reach(right) + q, q)))
    return tuple(np.concatenate(found, axis=1))


def _with_neighbour(blocks: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The candidates whose next or last block has the same period too, as in every run, by period and block."""
    order = np.lexsort((blocks, periods))
    blocks, periods = blocks[order], periods[order]
    next_too = (np.diff(blocks) == 1) & (np.diff(periods) == 0)
    both = np.append(next_too, False) | np.append(False, next_too) if len(blocks) else np.zeros(0, bool)
    return blocks[both], periods[both]


def _equal_inside(words: np.ndarray, ends: np.ndarray, blocks: np.ndarray, periods: np.ndarray, size: int) -> np.ndarray:
    """Whether each block and its occurrence lie in one text and hold the same words."""
    first = blocks * size
    fine = first + periods + size <= ends[first]
    for at in range(0, len(first), step := max(1, _AT_ONCE // size)):
        part = np.arange(at, min(at + step, len(first)))[fine[at : at + step]]
        places = first[part, None] + np.arange(size)
        fine[part] = (words[places] == words[places + periods[part, None]]).all(1)
    return fine


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Text, start, length and period of every run, ordered by text, start and period.

    ``words`` numbers the words of texts with ``counts`` words each; equal numbers are equal words. A
    run has at least COPIES periods and LEAST_WORDS words, can't be extended, and has no smaller period.
    """
    text_ends = np.cumsum(counts)
    text, found, size = np.repeat(np.arange(len(counts)), counts), [np.zeros((4, 0), np.int64)], 1
    known = np.zeros((2, 0), np.int64)
    while True:
        kept = np.flatnonzero(counts[text] >= COPIES * size)
        if not len(kept):
            break
        own, of = words[kept], text[kept]
        sizes = np.bincount(of, minlength=len(counts))
        own_ends = np.cumsum(sizes)
        starts, ends = (own_ends - sizes)[of], own_ends[of]
        # Two more blocks of a word of their own let the last blocks be looked up as well.
        padded = np.concatenate((own, np.full(3 * size, -1)))
        blocks, periods = block_repeats(_rest(mix(padded.astype(_U) + _U(1))), size)
        inside = blocks * size < len(own)
        blocks, periods = blocks[inside], periods[inside]
        first = kept[blocks * size]
        at = np.searchsorted(known[0], first, side="right") - 1
        # Within a run of a smaller period, repeats tell nothing new.
        new = (at < 0) | (known[1][at] < first + periods + size) if known.shape[1] else np.ones(len(at), bool)
        blocks, periods = _with_neighbour(blocks[new], periods[new])
        same = _equal_inside(own, ends, blocks, periods, size)
        first, end, period = _stretches(own, starts, ends, blocks[same], periods[same], size)
        enough = (end - first >= COPIES * period) & (end - first >= LEAST_WORDS)
        first, length, period = kept[first[enough]], (end - first)[enough], period[enough]
        found.append(np.stack((text[first], first, length, period)))
        # Of the runs that start before a place, the one that reaches furthest.
        spans = np.concatenate((known, np.stack((first, first + length))), axis=1)
        spans = spans[:, np.argsort(spans[0], kind="stable")]
        known = np.stack((spans[0], np.maximum.accumulate(spans[1])))
        size *= 2
    runs = np.concatenate(found, axis=1)
    runs[1] -= (text_ends - counts)[runs[0]]
    return runs[:, np.lexsort((runs[3], runs[1], runs[0]))]


def number_words(words: WordSlice) -> np.ndarray:
    """A number for every word, the same for the same bytes."""
    ends = np.append(0, np.cumsum(words.ends - words.starts))
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(words.data[words.data != SPACE])]
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers).dictionary_encode().indices.to_numpy().astype(np.int64)


def without_repeats(words: WordSlice, runs: np.ndarray) -> pa.Array:
    """The texts, one space between words, without the words that a run holds after its first period."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    first = words.bounds[runs[0]] + runs[1]
    np.add.at(change, first + runs[3], 1)
    np.add.at(change, first + runs[2], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    sizes = words.ends[kept] - words.starts[kept] + 1
    ends = np.cumsum(sizes)
    letters = np.append(words.data, np.uint8(SPACE))[np.arange(sizes.sum()) + np.repeat(words.starts[kept] - ends + sizes, sizes)]
    letters[ends - 1] = SPACE
    left = np.diff(np.searchsorted(kept, words.bounds))
    closing = ends[np.cumsum(left)[left > 0] - 1] - 1
    bounds = np.append(0, ends)[np.append(0, np.cumsum(left))] - np.append(0, np.cumsum(left > 0))
    return pa.Array.from_buffers(pa.large_string(), len(left), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.delete(letters, closing))]).cast(pa.string())


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every document.

    Words are runs without white space, as written, numbered from 0. ``runs`` lists every stretch of words
    with period ``period`` (words so far apart are the same, and no smaller number does) that has at least
    four periods and six words and can't be extended, as ``start``, ``length`` and ``period``, by start and
    period. ``collapsed`` is the text without the words that some run holds after its first period, one
    space between the others. A null or empty text has no runs and collapses to the empty text. Every row
    gives one row, repeated or null doc_ids included; other columns are ignored, and an empty table gives
    an empty result. Memory grows with the longest single text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], CASED):
                runs, rows = find_runs(number_words(words), words.counts), len(words.counts)
                structs = pa.StructArray.from_arrays([pa.array(column) for column in runs[1:]], names=["start", "length", "period"])
                lists = pa.ListArray.from_arrays(np.searchsorted(runs[0], np.arange(rows + 1)).astype(np.int32), structs)
                yield pa.record_batch([batch["doc_id"].slice(words.first, rows), lists, without_repeats(words, runs)], names=["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its run with most periods, and digests of all runs and the collapsed text.

    Of runs with as many periods the first one counts, then the one with the smaller period; without runs it is null.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = repeated_stretches(docs).select("doc_id", "runs", "collapsed", most.alias("most"))
    start, length, period = -F.col("most.start"), F.col("most.length"), -F.col("most.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
