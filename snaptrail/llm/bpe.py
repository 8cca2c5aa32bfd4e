"""Encodes texts with a byte-level BPE vocabulary and decodes them again.

A text is cut into pieces by the vocabulary's pattern. For pieces not seen lately, the longest
tokens that match are proposed from left to right. The proposal is what merging gives if no two
neighbours would have merged across their border, which is checked for all pairs of all pieces at
once, by taking both tokens apart in the reverse order of their merges. Only pieces with a failing
pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from snaptrail.llm.words import range_hashes, text_buffers, text_slices

_LETTER, _NUMBER, _BLANK, _OTHER = range(4)
#: Slots for remembered pieces, and how many ids of such pieces are kept.
_SLOTS, _REMEMBERED = 1 << 20, 6_000_000
#: Bytes of pieces that are merged together; longer ones are merged alone.
_SHORT = 64
_NEVER = 1 << 40


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a vocabulary file: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file, as arrays.

    ``age`` is 0 for single bytes and then counts merges in the order they are applied; ``parts``
    holds the two tokens that each merge joins.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        model, signs = read["model"], _byte_signs()
        if model["type"] != "BPE" or read["pre_tokenizer"]["type"] != "ByteLevel" or read["pre_tokenizer"]["add_prefix_space"] or read["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        ids, self.special = model["vocab"], {t["content"]: t["id"] for t in read["added_tokens"]}
        size = 1 + max(*ids.values(), *self.special.values(), 0)
        self.bytes = [b""] * size
        for token, number in ids.items():
            self.bytes[number] = bytes(signs[sign] for sign in token)
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self.single = np.array([ids[sign] for sign, _ in sorted(signs.items(), key=lambda pair: pair[1])])
        self.age, self.parts = np.zeros(size, np.int64), np.full((size, 2), -1)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for age, merge in enumerate(model["merges"], 1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            number = ids[left + right]
            self.merges[ids[left], ids[right]] = (age, number)
            self.age[number], self.parts[number] = age, (ids[left], ids[right])
        if len(self.merges) != np.count_nonzero(self.age):
            raise ValueError(f"{path} has tokens that several merges make")
        keys = np.array([left * size + right for left, right in self.merges], np.int64)
        order = np.argsort(keys)
        self._pair_keys, self._pair_ages = keys[order], np.arange(1, len(keys) + 1)[order]
        self._pair_tokens = np.array([number for _, number in self.merges.values()], np.int64)[order]
        self.lengths = np.array([len(b) for b in self.bytes])
        self.flat, self.firsts = np.frombuffer(b"".join(self.bytes), np.uint8), np.cumsum(self.lengths) - self.lengths
        self._plant(self._reachable())

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair stands among the merges, and whether it is one."""
        keys = left * len(self.age) + right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return at, self._pair_keys[at] == keys

    def stay_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether no merge older than ``until`` joins anything across the border of each two tokens.

        Both are taken apart at the border, the younger merge first. Two parts at the border merge if
        their merge comes before the one that used up either of them; of equal merges the left one is first.
        """
        apart, rows = np.ones(len(left), bool), np.arange(len(left))
        until = np.broadcast_to(until, len(left))
        while len(rows):
            at, known = self._merge_of(left, right)
            joins = known & (self._pair_ages[at] < until)
            apart[rows[joins]] = False
            going = ~joins & ((self.age[left] > 0) | (self.age[right] > 0))
            rows, left, right = rows[going], left[going], right[going]
            newer = self.age[left] > self.age[right]
            until = np.where(newer, self.age[left], self.age[right] + 1)
            left, right = np.where(newer, self.parts[left, 1], left), np.where(newer, right, self.parts[right, 0])
        return apart

    def _reachable(self) -> np.ndarray:
        """Tokens whose own bytes merge to just them."""
        made = np.flatnonzero(self.age)
        whole = np.zeros(len(self.age), bool)
        whole[self.single] = True
        fine = self.stay_apart(*self.parts[made].T, self.age[made])
        for number, good in sorted(zip(made.tolist(), fine.tolist()), key=lambda pair: self.age[pair[0]]):
            left, right = self.parts[number]
            whole[number] = good and whole[left] and whole[right]
        return whole

    def _plant(self, tokens: np.ndarray) -> None:
        """A tree of the tokens' bytes: children under ``node << 8 | byte``, and the token that ends at each node."""
        nodes, ends = {b"": 0}, [-1]
        for number in np.flatnonzero(tokens).tolist():
            token = self.bytes[number]
            for size in range(1, len(token) + 1):
                if nodes.setdefault(token[:size], len(ends)) == len(ends):
                    ends.append(-1)
            ends[nodes[token]] = number
        steps = sorted((nodes[path[:-1]] << 8 | path[-1], node) for path, node in nodes.items() if path)
        self._steps, self._children = np.array(steps, np.int64).reshape(-1, 2).T.copy()
        self._ends = np.array(ends)

    def longest(self, data: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The longest token that starts at each byte and ends by its stop."""
        at, node, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        best = self.single[data]
        while len(at):
            keys = node << 8 | data[at + depth]
            place = np.minimum(np.searchsorted(self._steps, keys), len(self._steps) - 1)
            known = self._steps[place] == keys
            at, node, depth = at[known], self._children[place[known]], depth + 1
            ends = self._ends[node]
            best[at[ends >= 0]] = ends[ends >= 0]
            inside = at + depth < stops[at]
            at, node = at[inside], node[inside]
        return best

    def merged(self, piece: np.ndarray) -> list[int]:
        """The tokens of one piece, merged step by step: the oldest merge first, the leftmost of equal ones."""
        tokens: list[int] = self.single[piece].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting = [(*self.merges[pair], at, pair) for at, pair in enumerate(pairwise(tokens)) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, number, at, pair = heapq.heappop(waiting)
            then = after[at]
            if then == len(tokens) or (tokens[at], tokens[then]) != pair:
                continue
            tokens[at], tokens[then], after[at] = number, -1, after[then]
            if after[at] < len(tokens):
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < len(tokens) and (new := (tokens[first], tokens[after[first]])) in self.merges:
                    heapq.heappush(waiting, (*self.merges[new], first, new))
        return [t for t in tokens if t >= 0]

    def merged_together(self, data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of many short pieces and the piece of each; every round applies each piece's oldest merge."""
        tokens, done = self.single[data], []
        while len(tokens):
            at, known = self._merge_of(tokens[:-1], tokens[1:])
            ages = np.append(np.where(known & (owner[1:] == owner[:-1]), self._pair_ages[at], _NEVER), _NEVER)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            oldest = np.repeat(np.minimum.reduceat(ages, first), np.diff(np.append(first, len(tokens))))
            over = oldest == _NEVER
            done.append((tokens[over], owner[over]))
            joins = np.flatnonzero((ages == oldest) & ~over)
            # Of overlapping places, as in a row of equal tokens, every second one counts from the left.
            rows = np.flatnonzero(np.append(True, np.diff(joins) > 1)) if len(joins) else joins
            joins = joins[(np.arange(len(joins)) - np.repeat(rows, np.diff(np.append(rows, len(joins))))) % 2 == 0]
            tokens[joins] = self._pair_tokens[at[joins]]
            over[joins + 1] = True
            tokens, owner = tokens[~over], owner[~over]
        return tuple(map(np.concatenate, zip(*done))) if done else (self.single[data], owner)

    def encode_pieces(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, which stand one after another in ``data``, and the number of each piece's ids."""
        owner, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        proposed = self.longest(data, ends[owner])
        chosen, piece = np.zeros(len(proposed), bool), np.arange(len(sizes))
        at = ends - sizes
        while len(at):
            chosen[at] = True
            at = at + self.lengths[proposed[at]]
            at, piece = at[at < ends[piece]], piece[at < ends[piece]]
        ids, of = proposed[chosen], owner[chosen]
        inner = np.flatnonzero(of[1:] == of[:-1])
        failing = np.zeros(len(sizes), bool)
        failing[of[inner[~self.stay_apart(ids[inner], ids[inner + 1])]]] = True
        short = (failing & (sizes <= _SHORT))[owner]
        found = [(ids[~failing[of]], of[~failing[of]]), self.merged_together(data[short], owner[short])]
        for number in np.flatnonzero(failing & (sizes > _SHORT)).tolist():
            merged = self.merged(data[ends[number] - sizes[number] : ends[number]])
            found.append((np.array(merged), np.full(len(merged), number)))
        ids, of = map(np.concatenate, zip(*found))
        return ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(sizes))

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all tokens, and how many each has. Ids without a token have none."""
        ids = np.where((ids >= 0) & (ids < len(self.lengths)), ids, -1)
        lengths = np.where(ids >= 0, self.lengths[ids], 0)
        at = np.arange(lengths.sum()) + np.repeat(self.firsts[ids] - np.cumsum(lengths) + lengths, lengths)
        return self.flat[at].tobytes(), lengths


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other sign, for every character, as the tokenizers library's patterns see them."""
    codes = np.concatenate((np.arange(0xD800), np.arange(0xE000, 0x110000)))
    text, kinds = codes.astype("<u4").tobytes().decode("utf-32-le"), np.full(0x110000, _OTHER, np.uint8)
    for kind, others in ((_LETTER, r"\P{L}+"), (_NUMBER, r"\P{N}+"), (_BLANK, r"\S+")):
        for _, (first, end) in Split(Regex(others), "removed").pre_tokenize_str(text):
            kinds[codes[first:end]] = kind
    return kinds


def cut_pieces(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start, as byte-level vocabularies cut them. ``edges`` are the texts' borders.

    A piece is a run of letters, of numbers or of other signs with one blank before it, or white space.
    White space leaves its last character to the next piece. The endings 's, 't, 'm, 'd, 're, 've and 'll
    are pieces of their own where a piece would start.
    """
    codes, chars = data, np.arange(len(data))
    if len(data) and data.max() > 127:
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kinds = _kinds()[codes]
    border = np.zeros(len(codes) + 3, bool)
    border[np.searchsorted(chars, edges)] = True
    opens = border[: len(codes)].copy()
    opens[1:] |= kinds[1:] != kinds[:-1]
    blank = kinds == _BLANK
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~border[1 : len(codes)])
    opens[last] = True
    opens[last[codes[last] == ord(" ")] + 1] = False
    after = np.append(codes, [0, 0, 0])
    marks = np.flatnonzero(opens & (codes == ord("'")))
    marks = marks[~border[marks + 1]]
    one, two = after[marks + 1], after[marks + 1].astype(np.int64) << 8 | after[marks + 2]
    sizes = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, np.where(np.isin(two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & ~border[marks + 2], 3, 0))
    marks, sizes = marks[sizes > 0], sizes[sizes > 0]
    opens[marks + 1] = False
    ends = marks + sizes
    opens[ends[ends < len(opens)]] = True
    return chars[opens]


class Encoder:
    """Encodes texts; remembers the ids of pieces by their hash."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.keys, self.firsts, self.counts = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.int32)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile(b"|".join(re.escape(name.encode()) for name in names) or b"(?!)")
        self.ids = np.array([vocabulary.special[name] for name in names], np.int32)
        self.places = {name.encode(): place for place, name in enumerate(names)}

    def _special_tokens(self, data: np.ndarray, edges: np.ndarray) -> list[tuple[int, int, int]]:
        """Start, end and place among ``ids`` of every special token that stands within a text."""
        raw = data.tobytes()
        if not self.special.search(raw):
            return []
        texts = [(first, raw[first:end]) for first, end in pairwise(edges.tolist())]
        return [(first + t.start(), first + t.end(), self.places[t[0]]) for first, text in texts for t in self.special.finditer(text)]

    def encode(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of each text's ids; text n is ``data[edges[n]:edges[n + 1]]``."""
        special = np.array(self._special_tokens(data, edges), np.int64).reshape(-1, 3)
        starts = cut_pieces(data, np.concatenate((edges, special[:, 0], special[:, 1])))
        if len(special):
            starts = starts[np.searchsorted(special[:, 0], starts) - np.searchsorted(special[:, 1], starts, side="right") == 0]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys = range_hashes(data, starts, ends)
        slots = (keys >> np.uint64(44)).astype(np.int64)
        firsts, counts = self.firsts[slots].astype(np.int64), self.counts[slots].astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != keys)
        new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        a, sizes = starts[missing[first]], (ends - starts)[missing[first]]
        found, found_counts = self.vocabulary.encode_pieces(data[np.arange(sizes.sum()) + np.repeat(a - np.cumsum(sizes) + sizes, sizes)], sizes)
        found_firsts = len(self.ids) + np.cumsum(found_counts) - found_counts
        firsts[missing], counts[missing] = found_firsts[which], found_counts[which]
        known = np.searchsorted(starts, special[:, 0])
        firsts[known], counts[known] = special[:, 2], 1
        held = np.concatenate((self.ids, found.astype(np.int32)))
        places = np.append(0, np.cumsum(counts))
        ids = held[np.arange(places[-1]) + np.repeat(firsts - places[:-1], counts)]
        if len(held) > _REMEMBERED:
            self.ids = self.ids[: len(self.places)]
            self.keys[:] = 0
        else:
            self.ids, into = held, (new >> np.uint64(44)).astype(np.int64)
            self.keys[into], self.firsts[into], self.counts[into] = new, found_firsts, found_counts
        return ids, np.diff(places[np.searchsorted(starts, edges)])


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(Vocabulary(path))


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text.

    The vocabulary is a byte-level BPE file of the tokenizers library, and the ids are those that
    the library gives without adding special tokens; special tokens that stand in a text are found.
    A null or empty text has no ids. Every row gives one row, repeated or null doc_ids included;
    other columns are ignored, and an empty table gives an empty result. Memory grows with the
    longest single text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, raw = text_buffers(batch["text"])
            for first, last in text_slices(bounds):
                edges = bounds[first : last + 1]
                ids, sizes = encoder(vocabulary_path).encode(raw[edges[0] : edges[-1]], edges - edges[0])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(ids))
                yield pa.record_batch([batch["doc_id"].slice(first, last - first), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def _as_text(data: bytes, sizes: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    raw = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([value.decode("utf-8", "replace") for value in raw.to_pylist()], pa.string())


def decode_column(rows: DataFrame, column: str, vocabulary_path: str) -> DataFrame:
    """The same rows with the token ids in ``column`` replaced by their text, special tokens included.

    Null ids give a null text; ids that the vocabulary lacks, or null among others, add nothing.
    Bytes that form no character read as U+FFFD.
    """
    place = rows.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                lists = part.column(place)
                ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                counts = pa.compute.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
                data, lengths = encoder(vocabulary_path).vocabulary.decode(ids.astype(np.int64))
                ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
                texts = pa.compute.if_else(lists.is_valid(), _as_text(data, np.diff(ends)), None)
                yield pa.record_batch([texts if n == place else part.column(n) for n in range(part.num_columns)], names=part.schema.names)

    fields = [T.StructField(f.name, T.StringType() if n == place else f.dataType) for n, f in enumerate(rows.schema.fields)]
    return rows.mapInArrow(run, T.StructType(fields))


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: what encoding every text and decoding its ids gives."""
    encoded = encode_texts(docs, vocabulary_path)
    listed = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    decoded = decode_column(encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), listed.alias("ids_sha256"), "ids"), "ids", vocabulary_path)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("ids", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded with a public vocabulary and decoded again."""
    return round_trip_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
