"""Scores texts with an n-gram model of characters kept in an Elias-Fano trie.

A text is a row of words and one end sign. The model tells how likely each character of a word
is after the characters before it, with the space that closes the word, so that words never
seen get a probability too. Every level of the trie holds contexts of one length: a rising row of
contexts, rising pointers to their successors, the successors, and their smoothed probabilities
as 16-bit steps. Levels are memory-mapped and searched context first, then successor.

A word's probability mixes how often it follows the two words before it, how often it follows one,
its share of all words, and the probability of its spelling, which the trie gives. Each mixes with
the next by how much was seen, so a word never seen is scored by its spelling.
Slices of texts send each row of words they hold once to the task that counts it, and get the counts
over all texts back. No row of words, however common, takes more than one entry for each slice.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.elias_fano import EliasFano
from snaptrail.llm.words import NONSPACE, SPACE, WordSlice, mix, range_hashes, word_hashes, word_slices

ORDER = 6
#: Stands for the end of a text; no word holds a line break.
END = 10
#: Hashes of the start and end signs among those of words.
_START_KEY, _END_KEY = np.uint64(0x3C6EF372FE94F82B), np.uint64(0x5DEECE66D5DEECE6)
_ROW_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEPS, _FLOOR = 65535, -14.0
#: So many words before a word have a say in its probability.
CONTEXT = 2
#: What a shorter context says weighs as much as so many occurrences of the longer one.
PRIOR = 50.0
#: Bytes of text whose rows of words are sent together, and for which one more task counts them.
_SLICE_BYTES, _SHARD_BYTES = 4 << 20, 16 << 20
_CACHE = 1 << 20


def _codes(words: WordSlice, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each character of the chosen words and their closing space: it and the characters before it, and its word."""
    sizes = words.ends[chosen] - words.starts[chosen] + 1
    owner = np.repeat(np.arange(len(chosen)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = words.starts[chosen][owner] + place
    codes = np.zeros(len(owner), np.uint64)
    last = (sizes - 1)[owner]
    for back in range(ORDER):
        there = place - back
        inside = (there >= 0) & (there < last)
        letters = np.where(inside, words.data[np.where(inside, at - back, 0)], np.where((there == -1) | (there == last), SPACE, 0))
        codes |= letters.astype(np.uint64) << np.uint64(8 * back)
    return codes, owner


_END_CODE = SPACE << 8 | END


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(code, times)``: how often each row of up to ORDER characters ends at some character of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, times = np.zeros(0, np.uint64), np.zeros(0)
        for batch in batches:
            for words in word_slices(batch["text"], NONSPACE):
                _, first, repeats = np.unique(word_hashes(words), return_index=True, return_counts=True)
                found, owner = _codes(words, first)
                codes, which = np.unique(np.concatenate((codes, found, [np.uint64(_END_CODE)])), return_inverse=True)
                times = np.bincount(which, np.concatenate((times, repeats[owner], [len(words.counts)])))
        yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(times.astype(np.int64))], names=["code", "times"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "code long, times long").groupBy("code").agg(F.sum("times").alias("times"))


def _steps(logs: np.ndarray) -> np.ndarray:
    return np.round(np.clip(logs / _FLOOR, 0, 1) * _STEPS).astype(np.uint16)


def build_trie(codes: np.ndarray, times: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of all levels. A successor's probability mixes its share with that in the context without its first character."""
    codes = codes.astype(np.uint64)
    arrays, lower_codes = {}, np.arange(256, dtype=np.uint64)
    shares = np.bincount((codes & np.uint64(255)).astype(np.int64), times, 256)
    lower = (shares + 1 / 256) / (shares.sum() + 1)
    arrays["0.logs"] = _steps(np.log10(lower))
    for length in range(1, ORDER):
        grams, which = np.unique(codes & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
        counts = np.bincount(which, times, len(grams))
        contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
        ends = np.append(first[1:], len(grams))
        kinds, owner = ends - first, np.repeat(np.arange(len(contexts)), ends - first)
        totals = np.add.reduceat(counts, first) if len(first) else counts
        shorter = lower[np.searchsorted(lower_codes, grams & np.uint64((1 << 8 * length) - 1))]
        lower, lower_codes = (counts + kinds[owner] * shorter) / (totals + kinds)[owner], grams
        for name, values in (("contexts", contexts), ("pointers", np.append(first, len(grams)))):
            size, low_bits, lows, highs, ones = EliasFano.encode(values)
            arrays |= {f"{length}.{name}.shape": np.array([size, low_bits]), f"{length}.{name}.lows": lows, f"{length}.{name}.highs": highs, f"{length}.{name}.ones": ones}
        arrays |= {f"{length}.successors": (grams & np.uint64(255)).astype(np.uint8), f"{length}.logs": _steps(np.log10(lower)), f"{length}.backoffs": _steps(np.log10(kinds / (totals + kinds)))}
    return arrays


class Trie:
    """Reads levels from a memory-mapped file."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        with tempfile.TemporaryFile() as file:
            places = {}
            for name, values in arrays.items():
                file.write(b"\0" * (-file.tell() % 8))
                places[name] = (file.tell(), values.dtype, len(values))
                file.write(values.tobytes())
            file.flush()
            data = np.memmap(file, np.uint8, "r")
        view = {name: data[at : at + size * kind.itemsize].view(kind) for name, (at, kind, size) in places.items()}
        read = lambda name: EliasFano(*map(int, view[f"{name}.shape"]), view[f"{name}.lows"], view[f"{name}.highs"], view[f"{name}.ones"])
        self.base = view["0.logs"]
        self.levels = [(read(f"{n}.contexts"), read(f"{n}.pointers"), view[f"{n}.successors"], view[f"{n}.logs"], view[f"{n}.backoffs"]) for n in range(1, ORDER)]

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Base-10 logarithm of each code's last character after the others, from the longest context that knows it."""
        out, left = np.zeros(len(codes)), np.arange(len(codes))
        for length in range(ORDER - 1, 0, -1):
            contexts, pointers, successors, logs, backoffs = self.levels[length - 1]
            part = codes[left] & np.uint64((1 << 8 * (length + 1)) - 1)
            context = contexts.find(part >> np.uint64(8))
            known = np.flatnonzero(context >= 0)
            context, wanted = context[known], (part[known] & np.uint64(255)).astype(np.uint8)
            first, stop = pointers.get(context).astype(np.int64), pointers.get(context + 1).astype(np.int64)
            end = stop
            for _ in range(8):
                middle = (first + end) >> 1
                less = (first < end) & (successors[np.minimum(middle, len(successors) - 1)] < wanted)
                first, end = np.where(less, middle + 1, first), np.where(less, end, middle)
            hit = (first < stop) & (successors[np.minimum(first, len(successors) - 1)] == wanted)
            out[left[known[hit]]] += logs[first[hit]] * (_FLOOR / _STEPS)
            out[left[known[~hit]]] += backoffs[context[~hit]] * (_FLOOR / _STEPS)
            left = np.delete(left, known[hit])
        out[left] += self.base[(codes[left] & np.uint64(255)).astype(np.int64)] * (_FLOOR / _STEPS)
        return out


class WordScorer:
    """Scores of words; remembers recent ones, and recent rows of characters."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.trie = Trie(arrays)
        self.end = float(self.trie.log_probabilities(np.array([_END_CODE], np.uint64))[0])
        self.keys, self.known = np.zeros(_CACHE, np.uint64), np.zeros(_CACHE)
        self.codes, self.chances = np.zeros(_CACHE, np.uint64), np.zeros(_CACHE)

    def _chances(self, codes: np.ndarray) -> np.ndarray:
        """The trie's log-probabilities; rows of characters that came up lately aren't looked up again."""
        slots = (codes * _ROW_STEP >> np.uint64(44)).astype(np.int64)
        found, missing = self.chances[slots], np.flatnonzero(self.codes[slots] != codes)
        new, which = np.unique(codes[missing], return_inverse=True)
        looked_up = self.trie.log_probabilities(new)
        found[missing] = looked_up[which]
        into = (new * _ROW_STEP >> np.uint64(44)).astype(np.int64)
        self.codes[into], self.chances[into] = new, looked_up
        return found

    def of(self, words: WordSlice, keys: np.ndarray) -> np.ndarray:
        """The log-probability of the spelling of each word."""
        slots = (keys >> np.uint64(44)).astype(np.int64)
        scores, missing = self.known[slots], np.flatnonzero(self.keys[slots] != keys)
        new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        found = np.zeros(len(new))
        for at in range(0, len(new), 20_000):
            codes, owner = _codes(words, missing[first[at : at + 20_000]])
            found[at : at + 20_000] = np.bincount(owner, self._chances(codes), len(first[at : at + 20_000]))
        scores[missing] = found[which]
        into = (new >> np.uint64(44)).astype(np.int64)
        self.keys[into], self.known[into] = new, found
        return scores


@lru_cache(maxsize=1)
def _scorer(name: str, shared) -> WordScorer:
    return WordScorer(shared.value)


def _hashes(words: WordSlice) -> np.ndarray:
    """The hash of every word, some at a time to save memory."""
    found = [np.zeros(0, np.uint64)]
    for at in range(0, len(words.starts), 100_000):
        starts, ends = words.starts[at : at + 100_000], words.ends[at : at + 100_000]
        found.append(range_hashes(words.data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0]))
    return np.concatenate(found)


@dataclass
class Tokens:
    """The words of a slice of texts, each text between a start and an end sign.

    ``keys[asked[n]]`` names each token with the n tokens before it; ``keys`` is rising. The lowest
    bit marks single tokens that count as words. Rows of tokens have 43 bits of a hash, which take less
    space than the 55 of single ones; of a billion rows, one in 10,000 is counted together with another.
    """

    text: np.ndarray
    place: np.ndarray
    keys: np.ndarray
    asked: np.ndarray


def _tokens(words: WordSlice, hashes: np.ndarray) -> Tokens:
    sizes = words.counts + 2
    last = np.cumsum(sizes) - 1
    first = last - sizes + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(text)) - first[text]
    token, inner = np.zeros(len(text), np.uint64), np.ones(len(text), bool)
    inner[first] = inner[last] = False
    token[inner], token[first], token[last] = hashes, _START_KEY, _END_KEY
    rows, keys = token, [token >> np.uint64(8) | np.uint64(1)]
    keys[0][first] ^= np.uint64(1)
    for length in range(1, CONTEXT + 1):
        rows = mix(np.append(np.uint64(0), rows[:-1]) * _ROW_STEP + token)
        keys.append(np.where(place >= length, rows >> np.uint64(21) << np.uint64(13), 0))
    keys, asked = np.unique(np.concatenate(keys), return_inverse=True)
    return Tokens(text, place, keys, asked.reshape(CONTEXT + 1, -1))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers by place value, first all lowest bytes, compressed."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _log2(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts, out=np.full(len(counts), -np.inf), where=counts > 0)


def _as_bytes(texts: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as out:
        out.write_batch(texts)
    return sink.getvalue().to_pybytes()


_SENT = pa.schema([("slice", pa.int64()), ("shard", pa.int32()), ("size", pa.int64()), ("keys", pa.binary()), ("learned", pa.binary()), ("texts", pa.binary())])
_COUNTED = pa.schema([("slice", pa.int64()), ("shard", pa.int32()), ("size", pa.int64()), ("counts", pa.binary()), ("kinds", pa.int64()), ("texts", pa.binary())])


def _count_shard(rows: pa.Table) -> pa.Table:
    """Adds up one shard's rows of words over all slices; answers each slice in the order it asked, with the shard's number of distinct words."""
    sent = rows.filter(pa.compute.is_valid(rows["keys"]))
    sizes = sent["size"].to_pylist()
    read = lambda name: np.concatenate([np.zeros(0, np.uint64), *(_unpacked(x.as_py(), size) for x, size in zip(sent[name], sizes))])
    steps, ends = read("keys"), np.cumsum(sizes)
    for end, size in zip(ends, sizes):
        np.cumsum(steps[end - size : end], out=steps[end - size : end])
    keys, which = np.unique(steps, return_inverse=True)
    counts = np.bincount(which, read("learned"), len(keys))
    kinds = int(((counts > 0) & (keys & np.uint64(1) > 0)).sum())
    answers = [_packed(counts[which[end - size : end]]) for end, size in zip(ends, sizes)]
    answered = pa.table([sent["slice"], sent["shard"], sent["size"], pa.array(answers, pa.binary()), pa.array([kinds] * len(sizes), pa.int64()), sent["texts"]], schema=_COUNTED)
    texts = rows.filter(pa.compute.is_null(rows["keys"]))
    empty = lambda kind: pa.nulls(len(texts), kind)
    return pa.concat_tables([answered, pa.table([texts["slice"], texts["shard"], texts["size"], empty(pa.binary()), empty(pa.int64()), texts["texts"]], schema=_COUNTED)])


def score_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    Learns from the rows of ``docs(doc_id, text, held_out)`` that are not held out. Words are runs
    without white space with A-Z in lower case; the end of a text counts as one token. ``score`` is
    the model's log10 probability of the text, unknown words spelled out. ``base_score`` adds up log10((c + 0.5) / (N + (V + 1) / 2))
    over its tokens, with c, N and V the token's count, all tokens and distinct tokens learned from;
    ``n_known`` counts tokens with c over 0. A null or empty text is its end alone; a null
    ``held_out`` counts as held out. Every row gives one row, repeated or null ids included; other
    columns are ignored and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("held_out", F.lit(True)).alias("held_out"))
    ngrams = count_ngrams(docs.where("not held_out")).toArrow()
    codes, times = ngrams["code"].to_numpy().view(np.uint64), ngrams["times"].to_numpy()
    last = codes & np.uint64(255)
    total = int(times[(last == SPACE) | (last == END)].sum())
    shards, name = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _SHARD_BYTES, uuid.uuid4().hex
    shared = docs.sparkSession.sparkContext.broadcast(build_trie(codes, times))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for words in word_slices(batch["text"], NONSPACE, _SLICE_BYTES):
                number += 1
                texts = batch.slice(words.first, len(words.counts))
                tokens = _tokens(words, _hashes(words))
                learns = ~texts["held_out"].to_numpy(zero_copy_only=False).astype(bool)
                learned = np.bincount(tokens.asked.ravel(), np.tile(learns[tokens.text], CONTEXT + 1), len(tokens.keys))
                cuts = np.searchsorted((tokens.keys >> np.uint64(24)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
                found = [{"slice": number, "shard": number % shards, "size": 0, "texts": _as_bytes(texts)}]
                for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    found.append({"slice": number, "shard": shard, "size": b - a, "keys": _packed(np.diff(tokens.keys[a:b], prepend=np.uint64(0))), "learned": _packed(learned[a:b])})
                yield pa.RecordBatch.from_pylist(found, schema=_SENT)

    def score(rows: pa.Table) -> pa.Table:
        texts = pa.ipc.open_stream(rows["texts"].drop_null()[0].as_py()).read_all()
        answers = rows.filter(pa.compute.is_valid(rows["counts"])).sort_by("shard")
        kinds = pa.compute.sum(answers["kinds"]).as_py()
        counts = np.concatenate([_unpacked(x.as_py(), size) for x, size in zip(answers["counts"], answers["size"].to_pylist())]).astype(float)
        words = next(word_slices(texts["text"], NONSPACE, 1 << 62))
        hashes, scorer = _hashes(words), _scorer(name, shared)
        tokens, size = _tokens(words, hashes), len(words.counts)
        spelled = np.full(len(tokens.text), scorer.end)
        spelled[(tokens.place > 0) & (tokens.place <= words.counts[tokens.text])] = scorer.of(words, hashes)
        own = counts[tokens.asked[0]]
        mixed = lambda seen, weight, wider, times: np.logaddexp2(_log2(seen), np.log2(weight) + wider) - np.log2(times + weight)
        chance = mixed(own, kinds + 1.0, spelled * np.log2(10), total)
        for length in range(1, CONTEXT + 1):
            before = np.append(0, counts[tokens.asked[length - 1]][:-1])
            chance = np.where(tokens.place >= length, mixed(counts[tokens.asked[length]], PRIOR, chance, before), chance)
        real = tokens.place > 0
        add = lambda values: np.bincount(tokens.text[real], values[real], size)
        base = add(np.log10(own + 0.5)) - (words.counts + 1) * np.log10(total + 0.5 * (kinds + 1))
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": words.counts + 1, "n_known": add(own > 0).astype(np.int64),
            "train_tokens": np.full(size, total), "base_score": base, "score": add(chance * np.log10(2)),
        })

    counted = docs.mapInArrow(ask, "slice long, shard int, size long, keys binary, learned binary, texts binary").groupBy("shard").applyInArrow(_count_shard, "slice long, shard int, size long, counts binary, kinds long, texts binary")
    return counted.groupBy("slice").applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log-probability of every document, learned without the fifth that is held out for measuring."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out")))
