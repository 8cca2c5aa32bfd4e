"""Packs tokenised documents into as few training sequences as possible.

The plan is made from the number of pieces of each length alone. A sequence starts with the
longest piece left; one, two or three pieces whose lengths add up to the gap exactly close it,
and where there are none, the longest piece that fits goes in and the rest is tried again. Each
such combination is used as often as the counts allow, so the plan stays as small as the number
of lengths. Every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.llm.storage import stored
from snaptrail.llm.words import NONSPACE, WordSlice, word_hashes, word_slices

#: Ends every document.
END_ID = 1
_SLOTS, _WIDTH = 1 << 20, 16
_MARK = "\x01"


class WordTokenizer:
    """Token ids of texts whose tokens never span white space; remembers the ids of recent words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.hashes = np.zeros(_SLOTS, np.uint64)
        self.sizes = np.zeros(_SLOTS, np.int32)
        self.rows = np.zeros((_SLOTS, _WIDTH), np.uint32 if self.tokenizer.get_vocab_size() > 65535 else np.uint16)

    def _encoded(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word; plain words go through the tokenizer as one text with marks between them."""
        ids: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        plain = [i for i, w in enumerate(words) if _MARK not in w and "<|" not in w]
        odd = sorted(set(range(len(words))) - set(plain))
        if plain and len(self.mark) == 1:
            joined = self.tokenizer.encode_batch_fast([f" {_MARK} ".join(words[i] for i in plain)], add_special_tokens=False)[0].ids
            all_ids = np.array(joined, np.int64)
            for i, part in zip(plain, np.split(all_ids, np.flatnonzero(all_ids == self.mark[0]))):
                ids[i] = part[1:] if i != plain[0] else part
        else:
            odd = range(len(words))
        for i in odd:
            ids[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.int64)
        return ids

    def documents(self, words: WordSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each closed by the end id, and where each text ends."""
        keys = word_hashes(words)
        slots = (keys >> np.uint64(44)).astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != keys)
        new, firsts, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        encoded = self._encoded([words.word(i).decode() for i in missing[firsts].tolist()])
        sizes, rows = self.sizes[slots], self.rows[slots]
        new_sizes = np.array([len(x) for x in encoded], np.int32)
        new_rows = np.zeros((len(new), _WIDTH), self.rows.dtype)
        for row, x in zip(new_rows, encoded):
            row[: len(x)] = x[:_WIDTH]
        sizes[missing], rows[missing] = new_sizes[which], new_rows[which]
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        starts = np.cumsum(sizes, dtype=np.int64) - sizes + text
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))[words.bounds[1:]] + np.arange(1, len(words.counts) + 1)
        out = np.full(ends[-1], END_ID, "<u4")
        short = sizes <= _WIDTH
        for column in range(_WIDTH):
            has = np.flatnonzero(short & (sizes > column))
            out[starts[has] + column] = rows[has, column]
        for at in np.flatnonzero(~short[missing]).tolist():
            out[starts[missing[at]] : starts[missing[at]] + sizes[missing[at]]] = encoded[which[at]]
        kept = new_sizes <= _WIDTH
        into = (new[kept] >> np.uint64(44)).astype(np.int64)
        self.hashes[into], self.sizes[into], self.rows[into] = new[kept], new_sizes[kept], new_rows[kept]
        return out, ends


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Every document's pieces of at most ``capacity`` tokens, ranked among the task's pieces of equal length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen, part = _tokenizer(tokenizer_path), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for words in word_slices(batch["text"], NONSPACE):
                ids, ends = tokenizer.documents(words)
                totals = np.diff(ends, prepend=0)
                pieces = -(-totals // capacity)
                owner = np.repeat(np.arange(len(totals)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(totals[owner] - start, capacity)
                first = (ends - totals)[owner] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                order = np.argsort(length, kind="stable")
                lengths, at, counts = np.unique(length[order], return_index=True, return_counts=True)
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.repeat(at, counts) + np.repeat(seen[lengths], counts)
                seen[lengths] += counts
                doc_ids = batch["doc_id"].slice(words.first, len(totals)).take(pa.array(owner))
                yield pa.record_batch([doc_ids, *map(pa.array, (piece.astype(np.int32), start, length, np.array(crc, np.int64), np.full(len(owner), part), rank))], names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, rank long")


def _pair(counts: np.ndarray, gap: int) -> list[int]:
    """Two lengths in stock that add up to ``gap``, the longer one as long as possible."""
    low = np.arange(1, gap // 2 + 1)
    fits = (counts[low] > 0) & (counts[gap - low] > 0) & ((low != gap - low) | (counts[low] > 1))
    return [gap - int(low[k]), int(low[k])] if fits.any() and (k := int(np.argmax(fits))) >= 0 else []


def exact_fill(counts: np.ndarray, gap: int) -> list[int]:
    """One, two or three lengths in stock that add up to ``gap``; none if there are none."""
    if counts[gap]:
        return [gap]
    if found := _pair(counts, gap):
        return found
    for length in np.flatnonzero(counts[: max(gap - 1, 0)])[::-1].tolist():
        if 3 * length < gap:
            break
        counts[length] -= 1
        found = _pair(counts, gap - length)
        counts[length] += 1
        if found:
            return [length, *found]
    return []


def packing_plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each; ``counts[n]`` pieces have length n."""
    counts, capacity, plan = counts.copy(), len(counts) - 1, []
    while counts.any():
        taken: list[int] = []
        gap, left = capacity, counts.copy()
        while gap:
            more = exact_fill(left, gap) if taken or left[gap] else []
            if not more:
                fitting = np.flatnonzero(left[: gap + 1])
                if not len(fitting):
                    break
                more = [int(fitting[-1])]
            for length in more:
                left[length] -= 1
            taken += more
            gap -= sum(more)
        used = np.bincount(taken, minlength=capacity + 1)
        times = int((counts[used > 0] // used[used > 0]).min())
        counts -= times * used
        plan.append((sorted(taken, reverse=True), times))
    return plan


def _places(plan: list[tuple[list[int], int]], capacity: int) -> np.ndarray:
    """Rows of: length, first rank, first sequence, offset, pieces of that length per sequence; ordered by length and rank."""
    ranks, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for lengths, times in plan:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            rows.append((length, ranks[length], sequence, offset, each))
            ranks[length] += times * each
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document.

    A document is its text's token ids and an end id. Only documents over ``capacity`` tokens are
    cut, into pieces of ``capacity``; the last may be shorter. ``start`` counts the document's ids
    before the piece; ``offset`` is the piece's place in its sequence, without gaps. The tokenizer
    must treat white space as a border that no token crosses. A null or empty text is one end id.
    Rows with null or repeated ids are packed like any other, each for itself; other columns are
    ignored, and an empty table gives no sequence. Memory grows with the longest single text.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity))
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0))))
    stock = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        stock[row["length"]] = row["pieces"]
    places = _places(packing_plan(stock), capacity)
    keys = places[:, 0] << 48 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, sequence, offset, each = places[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
            found = [pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)]
            yield pa.record_batch([*batch.columns[:5], *found], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(counts.select("part", "length", "before"), ["part", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer(), 4096)
