"""Finds passages of benchmark items in documents, by Wu-Manber search over words.

All runs of ten words of the benchmark are the test strings. A table tells for each hashed pair
of words how far a window may move on without missing a test string that ends later; most
windows of clean text move nine words. Where the pair ends some test string, the window's hash
picks the candidates, and their words are compared directly. Many windows move at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.storage import rows_with
from snaptrail.llm.words import ALNUM, WordSlice, mix, single_spaced, word_hashes, word_slices

#: Bytes of benchmark text searched at once, and words that one moving window walks over.
ITEM_BYTES, LANE_WORDS = 16 << 20, 1024
_TABLE_BITS = 18


def _run_hashes(hashes: np.ndarray, lasts: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(lasts), np.uint64)
    for back in range(length):
        total = mix(total + hashes[lasts - back])
    return total


def _block_slots(hashes: np.ndarray, lasts: np.ndarray, block: int) -> np.ndarray:
    """Table slots of the last ``block`` words of the windows that end at ``lasts``."""
    value = hashes[lasts] if block == 1 else hashes[lasts] + np.uint64(3) * hashes[lasts - 1]
    return ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


class TestStrings:
    """Test strings of one length, with the tables that find them. String n is ``text[firsts[n]:ends[n]]``."""

    def __init__(self, length: int, hashes: np.ndarray, lasts: np.ndarray, items: np.ndarray, text: bytes, firsts: np.ndarray, ends: np.ndarray):
        self.length, self.block = length, min(2, length)
        order = np.argsort(keys := _run_hashes(hashes, lasts, length), kind="stable")
        self.keys, self.items, self.text, self.firsts, self.ends = keys[order], items[order], text, firsts[order], ends[order]
        self.shifts = np.full(1 << _TABLE_BITS, length - self.block + 1, np.int64)
        for back in range(length - self.block, -1, -1):
            self.shifts[_block_slots(hashes, lasts - back, self.block)] = back

    def places(self, words: WordSlice, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word and index of the test string, for every occurrence in the texts."""
        lengths = np.maximum(words.counts - self.length + 1, 0)
        lanes = -(-lengths // LANE_WORDS)
        number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(words.bounds[:-1] + self.length - 1, lanes) + number * LANE_WORDS
        stop = np.minimum(at + LANE_WORDS, np.repeat(words.bounds[1:], lanes))
        found = [at[:0]]
        while len(at):
            shift = self.shifts[_block_slots(hashes, at, self.block)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        lasts = np.concatenate(found)
        keys = _run_hashes(hashes, lasts, self.length)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        lasts, low, high = lasts[high > low], low[high > low], high[high > low]
        out: list[tuple[int, int]] = []
        for last, first, end in zip(lasts.tolist(), low.tolist(), high.tolist()):
            text = b" ".join(words.data[words.starts[last - self.length + 1] : words.ends[last]].tobytes().split())
            out += [(last, k) for k in range(first, end) if self.text[self.firsts[k] : self.ends[k]] == text]
        pairs = np.array(out, np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1]


def test_strings(items: pa.Array, window: int) -> list[TestStrings]:
    """Every run of ``window`` words of each item; an item of fewer words, but not none, is one run."""
    words = next(word_slices(items, ALNUM, 1 << 62), None)
    if words is None:
        return []
    text, starts, ends = single_spaced(words)
    lengths, hashes = np.minimum(words.counts, window), word_hashes(words)
    found = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        runs = np.where(lengths == length, words.counts - length + 1, 0)
        owner = np.repeat(np.arange(len(runs)), runs)
        lasts = words.bounds[owner] + length - 1 + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
        found.append(TestStrings(length, hashes, lasts, owner, text, starts[lasts - length + 1], ends[lasts]))
    return found


def _spans(words: WordSlice, lasts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of every stretch of words covered by occurrences."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, lasts - lengths + 1, 1)
    np.add.at(change, lasts + 1, -1)
    covered = np.flatnonzero(np.cumsum(change)[:-1] > 0)
    text = np.searchsorted(words.bounds, covered, side="right") - 1
    opens = np.ones(len(covered), bool)
    opens[1:] = (np.diff(covered) > 1) | (np.diff(text) > 0)
    first = np.flatnonzero(opens)
    ends = covered[np.append(first[1:], len(covered)) - 1] + 1 if len(first) else covered
    return text[first], covered[first] - words.bounds[text[first]], ends - words.bounds[text[first]]


def _lists(owner: np.ndarray, rows: int, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), values)


def _blocks(items: DataFrame, window: int, block_bytes: int) -> list:
    """The benchmark in blocks of about ``block_bytes``, each broadcast: item ids and test strings."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = []
    for number in range(parts := 1 + total // block_bytes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).toArrow()
        blocks.append(items.sparkSession.sparkContext.broadcast((rows["item_id"].to_pylist(), test_strings(rows["text"], window))))
    return blocks


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = ITEM_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no passage of an item occurs (see :func:`find_passages`)."""
    blocks = _blocks(items, window, block_bytes)

    def clean(texts: pa.Array) -> Iterator[np.ndarray]:
        for words in word_slices(texts, ALNUM):
            hashes, kept = word_hashes(words), np.ones(len(words.counts), bool)
            for block in blocks:
                for group in block.value[1]:
                    lasts, _ = group.places(words, hashes)
                    kept[np.searchsorted(words.bounds, lasts, side="right") - 1] = False
            yield kept

    return rows_with(docs, clean)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = ITEM_BYTES) -> DataFrame:
    """``(doc_id, n_words, spans, item_ids)`` for every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    ``spans`` are the stretches of words inside any occurrence, as ``first`` and ``end`` (words
    from 0, end excluded); ``item_ids`` are the items that occur, distinct and sorted as strings.
    A null or empty text has no words. Items without words match nothing; repeated items all
    count, and a null item_id reads as the empty string. Every row of ``docs`` gives one row,
    repeated or null ids included; other columns are ignored, and an empty table gives an empty
    result. Every task holds the whole benchmark: its text once, and about 40 bytes for each word.
    Otherwise memory grows with the longest single text.
    """
    blocks = _blocks(items, window, block_bytes)

    def search(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for words in word_slices(texts, ALNUM):
            hashes, found, named = word_hashes(words), [], []
            for block in blocks:
                ids, groups = block.value
                for group in groups:
                    lasts, strings = group.places(words, hashes)
                    found.append(np.stack((lasts, np.full(len(lasts), group.length))))
                    texts_hit = np.searchsorted(words.bounds, lasts, side="right") - 1
                    named += [(t, ids[i]) for t, i in set(zip(texts_hit.tolist(), group.items[strings].tolist()))]
            places = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            owner, first, end = _spans(words, *places)
            named = sorted(set(named))
            rows = len(words.counts)
            spans = pa.StructArray.from_arrays([pa.array(first), pa.array(end)], names=["first", "end"])
            yield [pa.array(words.counts), _lists(owner, rows, spans), _lists(np.array([t for t, _ in named], np.int64), rows, pa.array([i for _, i in named], pa.string()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for columns in search(batch["text"]):
                yield pa.record_batch([batch["doc_id"].slice(row, len(columns[0])), *columns], names=["doc_id", "n_words", "spans", "item_ids"])
                row += len(columns[0])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_words long, spans array<struct<first: long, end: long>>, item_ids array<string>")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many words, and of which items."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
