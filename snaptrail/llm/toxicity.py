"""Toxicity of documents by a small recurrent network over all overlapping windows of words.

Every word enters as two kinds of input: how much more often the word itself, and its groups of
four characters, occur in toxic than in clean texts. A bidirectional gated recurrent network
reads windows of words, attention pools its states, and the window with the highest probability
decides the document's score. The tables of inputs are learned on one half of a bounded sample
of labelled texts and the network on the other half, so that it learns to trust them no more
than they deserve on unseen text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.storage import rows_with
from snaptrail.llm.words import NONSPACE, WordSlice, word_hashes, word_slices

WINDOW, STRIDE, HIDDEN, INPUTS = 32, 16, 8, 4
WORD_BITS, GRAM_BITS = 18, 18
_WINDOWS_AT_ONCE = 2048


def _grams(words: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of the groups of four bytes in the words and their borders, and the word of each."""
    data = words.data.astype(np.uint32)
    if len(data) < 4 or not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    marks = np.zeros(len(data) + 1, np.int64)
    marks[words.starts] = 1
    owner = np.cumsum(marks)[:-1] - 1
    full = (words.data[1:-2] != 32) & (words.data[2:-1] != 32) & (owner[1:-2] == owner[2:-1])
    some = words.counts > 0
    for edge in (words.starts[words.bounds[:-1][some]], words.ends[words.bounds[1:][some] - 1]):
        for back in (1, 2, 3):
            at = edge - back
            crosses = at[(at >= 0) & (at < len(full))]
            full[crosses] &= words.data[crosses + back - 1] == 32 if back == 1 else False
    at = np.flatnonzero(full)
    return ((codes[at] * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64), owner[at + 1]


def _word_slots(words: WordSlice) -> np.ndarray:
    return (word_hashes(words) >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _log_odds(slots: list[np.ndarray], toxic: np.ndarray, bits: int) -> np.ndarray:
    """For each slot, how much likelier a toxic text holds it than a clean one."""
    seen = np.zeros((2, 1 << bits))
    for found, label in zip(slots, toxic):
        seen[int(label), np.unique(found)] += 1
    shares = (seen + 0.5) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 1)
    odds = np.log(shares[1] / shares[0])
    # Slots that no text held say nothing.
    return np.clip(np.where(seen.sum(0) > 0, odds - np.log(shares[1].min() / shares[0].min()), 0), -4, 8).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    """Input tables and network weights; ``inputs`` and ``windows`` turn texts into what the network reads."""

    def __init__(self, word_odds: np.ndarray, gram_odds: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.4, shape).astype(np.float32)
        self.word_odds, self.gram_odds = word_odds, gram_odds
        self.weights = {"attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "base": np.zeros(1, np.float32)}
        for side in "fb":
            self.weights |= {f"{side}x": normal(INPUTS, 3 * HIDDEN), f"{side}h": normal(HIDDEN, 3 * HIDDEN), f"{side}b": np.zeros(3 * HIDDEN, np.float32)}

    def inputs(self, words: WordSlice) -> np.ndarray:
        """A row for each word."""
        out = np.zeros((len(words.starts), INPUTS), np.float32)
        out[:, 0] = self.word_odds[_word_slots(words)]
        slots, owner = _grams(words)
        if len(slots):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            odds = self.gram_odds[slots]
            out[owner[first], 1] = np.maximum.reduceat(odds, first)
            out[owner[first], 2] = np.add.reduceat(odds, first) / np.diff(np.append(first, len(slots)))
        out[:, 3] = np.log1p(words.ends - words.starts) / 4
        out[:, :3] /= 3
        return out

    def _states(self, side: str, x: np.ndarray, inside: np.ndarray, keep: list | None) -> np.ndarray:
        w = self.weights
        steps, rows, _ = x.shape
        states, h = np.zeros((steps, rows, HIDDEN), np.float32), np.zeros((rows, HIDDEN), np.float32)
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            from_x, from_h = x[t] @ w[f"{side}x"] + w[f"{side}b"], h @ w[f"{side}h"]
            gates = _sigmoid(from_x[:, : 2 * HIDDEN] + from_h[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(from_x[:, 2 * HIDDEN :] + reset * from_h[:, 2 * HIDDEN :])
            step = (1 - update) * inside[t][:, None]
            if keep is not None:
                keep.append((t, h, update, reset, new, from_h[:, 2 * HIDDEN :]))
            h = h + step * (new - h)
            states[t] = h
        return states

    def probabilities(self, x: np.ndarray, inside: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """``x`` has a row of inputs for each step and window; ``inside`` is 0 beyond the text."""
        sides = {"f": [], "b": []} if kept is not None else {"f": None, "b": None}
        states = np.concatenate([self._states(side, x, inside, keep) for side, keep in sides.items()], axis=2)
        heed = states @ self.weights["attend"] + np.where(inside > 0, 0, -60).astype(np.float32)
        heed = np.exp(heed - heed.max(0))
        heed /= heed.sum(0)
        pooled = np.einsum("tb,tbh->bh", heed, states)
        if kept is not None:
            kept.update(sides=sides, states=states, heed=heed, pooled=pooled)
        return _sigmoid(pooled @ self.weights["out"] + self.weights["base"])

    def gradients(self, x: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        w, kept = self.weights, {}
        error = ((self.probabilities(x, inside, kept) - labels) / len(labels)).astype(np.float32)
        states, heed, pooled = kept["states"], kept["heed"], kept["pooled"]
        grads = {"out": pooled.T @ error, "base": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_heed = heed * (np.einsum("tbh,bh->tb", states, to_pooled) - (pooled * to_pooled).sum(1))
        grads["attend"] = np.einsum("tb,tbh->h", to_heed, states)
        to_states = heed[:, :, None] * to_pooled + to_heed[:, :, None] * w["attend"]
        for n, side in enumerate("fb"):
            gx, gh, gb = np.zeros_like(w[f"{side}x"]), np.zeros_like(w[f"{side}h"]), np.zeros_like(w[f"{side}b"])
            back = np.zeros_like(to_states[0, :, :HIDDEN])
            for t, h, update, reset, new, new_h in reversed(kept["sides"][side]):
                back = back + to_states[t, :, n * HIDDEN : (n + 1) * HIDDEN]
                moved = back * inside[t][:, None]
                to_new = moved * (1 - update) * (1 - new**2)
                to_update, to_reset = moved * (h - new) * update * (1 - update), to_new * new_h * reset * (1 - reset)
                to_x = np.concatenate((to_update, to_reset, to_new), axis=1)
                to_h = np.concatenate((to_update, to_reset, to_new * reset), axis=1)
                gx += x[t].T @ to_x
                gh += h.T @ to_h
                gb += to_x.sum(0)
                back = back - moved * (1 - update) + to_h @ w[f"{side}h"].T
            grads |= {f"{side}x": gx, f"{side}h": gh, f"{side}b": gb}
        return grads

    def fit(self, x: np.ndarray, inside: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128) -> None:
        rng, step = np.random.default_rng(2), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(max(epochs, 300 * batch // max(1, len(labels)))):
            for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
                step += 1
                for k, g in self.gradients(x[:, rows], inside[:, rows], labels[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)

    def scores(self, words: WordSlice) -> np.ndarray:
        """The highest probability among each text's windows."""
        inputs = np.concatenate((self.inputs(words), np.zeros((1, INPUTS), np.float32)))
        owner, first, end = all_windows(words)
        best = np.zeros(len(words.counts))
        for at in range(0, len(owner), _WINDOWS_AT_ONCE):
            part = slice(at, at + _WINDOWS_AT_ONCE)
            np.maximum.at(best, owner[part], self.probabilities(*_steps(inputs, first[part], end[part])))
        return best


def all_windows(words: WordSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of every window; a text without words has one empty window."""
    windows = np.maximum(1, -(-(words.counts - (WINDOW - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(len(windows)), windows)
    first = words.bounds[owner] + STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows))
    return owner, first, np.minimum(first + WINDOW, words.bounds[owner + 1])


def _steps(inputs: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = first + np.arange(WINDOW)[:, None]
    inside = at < end
    return inputs[np.where(inside, at, len(inputs) - 1)], inside.astype(np.float32)


def train(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Learns from labelled texts; odd ones teach the input tables, even ones the network."""
    slots, grams = [], []
    teach = np.arange(len(toxic)) % 2 == 1
    for words in word_slices(texts.filter(pa.array(teach)), NONSPACE):
        of_words, (of_grams, owner) = _word_slots(words), _grams(words)
        slots += np.split(of_words, words.bounds[1:-1])
        grams += np.split(of_grams, np.searchsorted(owner, words.bounds[1:-1]))
    model = ToxicityModel(_log_odds(slots, toxic[teach], WORD_BITS), _log_odds(grams, toxic[teach], GRAM_BITS))
    x, inside, labels, rng = [], [], [], np.random.default_rng(3)
    for words in word_slices(texts.filter(pa.array(~teach)), NONSPACE):
        inputs = np.concatenate((model.inputs(words), np.zeros((1, INPUTS), np.float32)))
        owner, first, end = all_windows(words)
        sums = np.append(0, np.cumsum(inputs[:, :2].max(1) ** 3))
        evidence = sums[end] - sums[first]
        order = np.lexsort((evidence, owner))
        strongest = order[np.append(owner[order][1:] != owner[order][:-1], True)] if len(order) else order
        own = toxic[~teach][words.first : words.first + len(words.counts)]
        # A toxic text is toxic where the evidence is strongest; a clean one is clean anywhere.
        more = np.array([w for w in rng.permutation(len(owner))[: 2 * len(own)] if not own[owner[w]]], np.int64)
        chosen = np.concatenate((strongest, more))
        a, b = _steps(inputs, first[chosen], end[chosen])
        x.append(a)
        inside.append(b)
        labels.append(own[owner[chosen]])
    if x:
        model.fit(np.concatenate(x, axis=1), np.concatenate(inside, axis=1), np.concatenate(labels).astype(np.float32))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most so many documents of each class, picked by a hash of their id."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), "toxic")
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for label in (0, 1)]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(picked[0].union(picked[1])), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    mixed = np.random.default_rng(4).permutation(len(rows))
    rows = rows.take(pa.array(mixed))
    return rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.int64)


def score_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> DataFrame:
    """``(doc_id, score)``: each document's probability of being toxic, from 0 to 1.

    ``labels(doc_id, toxic)`` tells what to learn; of each class at most ``rows_per_class``
    labelled documents are taken. Whole texts are scored. A null or empty text is scored as an
    empty window; without labels every score is about one half. Every row of ``docs`` gives one
    row, repeated or null ids included; other columns are ignored, and an empty table gives an
    empty result. Memory grows with the longest single text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(*labelled_sample(docs, labels, rows_per_class)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(words) for words in word_slices(batch["text"], NONSPACE)]
            yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate(found) if found else np.zeros(0))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, rows_per_class: int = 3000) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold`` (see :func:`score_toxicity`)."""
    shared = docs.sparkSession.sparkContext.broadcast(train(*labelled_sample(docs, labels, rows_per_class)))
    return rows_with(docs, lambda texts: (shared.value.scores(words) < threshold for words in word_slices(texts, NONSPACE)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the third that is held out for measuring."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scores = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
