"""Quality of documents from simple statistics of their text, by kernel regression.

Random Fourier features approximate a Gaussian kernel over the statistics. Every task sums its
part of the normal equations, so the ridge fit sees all labelled documents however many there
are. Isotonic calibration on a fourth of them, kept out of the fit, turns fits into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.storage import stored
from snaptrail.llm.words import CASED, WordSlice, mix, word_hashes, word_slices

FEATURES, RIDGE, BINS = 96, 1e-3, 2048
STATISTICS = 12
#: Lower case, upper case, digits, sentence marks, other marks, non-ASCII characters, spaces.
_KINDS = np.array([5 if b > 127 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 if chr(b) in ".,;:'\"?-" else 6 if b == 32 else 4 for b in range(256)])


def statistics(words: WordSlice) -> np.ndarray:
    """A row for each text: its size, word lengths, shares of kinds of characters, and repetition."""
    texts, counts = len(words.counts), np.maximum(words.counts, 1)
    owner = np.repeat(np.arange(texts), words.counts)
    lengths = words.ends - words.starts
    per_text = lambda values: np.bincount(owner, values, texts) / counts
    running = np.append(0, np.cumsum(lengths))
    letters = np.maximum(running[words.bounds[1:]] - running[words.bounds[:-1]], 1)
    byte_owner = np.repeat(owner, lengths)
    kinds = np.bincount(byte_owner * 8 + _KINDS[words.data[words.data != 32]], minlength=8 * texts).reshape(texts, 8)
    hashes = word_hashes(words)
    same = np.append(False, hashes[1:] == hashes[:-1]) & np.append(False, owner[1:] == owner[:-1])
    distinct = np.bincount(_owners_of_distinct(hashes, owner), minlength=texts)
    marked = _KINDS[words.data[words.ends - 1]] == 4 if len(owner) else np.zeros(0)
    mean = per_text(lengths)
    columns = [np.log1p(words.counts), mean, np.sqrt(np.maximum(per_text(lengths.astype(float) ** 2) - mean**2, 0)), *(kinds[:, :6] / letters[:, None]).T, per_text(same), np.log(distinct + 1) / np.log(counts + 1), per_text(marked)]
    return np.stack(columns, axis=1).astype(float)


def _owners_of_distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    _, first = np.unique(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    return owner[first]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, stats)`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(words) for words in word_slices(batch["text"], CASED)]
            values = np.concatenate(found).ravel() if found else np.zeros(0)
            lists = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, STATISTICS, dtype=np.int32), pa.array(values))
            yield pa.record_batch([batch["doc_id"], lists], names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, stats array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel over standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.maximum(spread, 1e-6)
        self.turns = rng.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES))
        self.starts = rng.uniform(0, 2 * np.pi, FEATURES)

    def of(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -6, 6)
        return np.concatenate((np.cos(scaled @ self.turns + self.starts) * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))), axis=1)


def _normal_equations(rows: DataFrame, features: FourierFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products of features, and of features and labels; a task sends one row for each pair of features."""
    size = FEATURES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = features.of(_matrix(batch["stats"]))
            total += z.T @ np.column_stack((z, batch["quality"].to_numpy()))
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    summed = np.zeros(size * (size + 1))
    for row in rows.select("stats", F.col("quality").cast("double")).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        summed[row["cell"]] = row["value"]
    summed = summed.reshape(size, size + 1)
    return summed[:, :size], summed[:, size]


def isotonic(good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The rising step function closest to the share of good rows in each bin; empty bins take their neighbours' step."""
    blocks: list[list[float]] = []
    for g, n in zip(good.tolist(), count.tolist()):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(bins), g / n if n else 0.5) for g, n, bins in blocks])


def _bins(fits: np.ndarray) -> np.ndarray:
    return np.clip((fits + 0.5) * (BINS / 2), 0, BINS - 1).astype(np.int64)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)``: each document's probability of being of good quality, from 0 to 1.

    Learns from all of ``labels(doc_id, quality)``. Whole texts are measured; a null or empty
    text has the statistics of no words and is scored like any other. Without labels every score
    is one half. Every row of ``docs`` gives one row, repeated or null ids included; other columns
    are ignored. Memory grows with the longest single text.
    """
    measured = stored(document_statistics(docs))
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), "quality")
    known = stored(measured.join(known, "doc_id").withColumn("tests", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0))
    moments = known.agg(F.count("*"), *(f(F.col("stats")[k]) for k in range(STATISTICS) for f in (F.avg, F.stddev_pop))).first()
    if not moments[0]:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    features = FourierFeatures(np.array(moments[1::2], float), np.array(moments[2::2], float))
    products, towards = _normal_equations(known.where("not tests"), features)
    weights = np.linalg.solve(products + RIDGE * max(products[-1, -1], 1) * np.eye(len(products)), towards)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = _bins(features.of(_matrix(batch["stats"])) @ weights)
            yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(bins)], names=["doc_id", "quality", "bin"])

    tested = known.where("tests").select("doc_id", "quality", "stats").mapInArrow(fit, "doc_id long, quality int, bin long")
    good, count = np.zeros(BINS), np.zeros(BINS)
    for row in tested.groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("rows")).collect():
        good[row["bin"]], count[row["bin"]] = row["good"], row["rows"]
    steps = isotonic(good, count)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(steps[_bins(features.of(_matrix(batch["stats"])) @ weights)])], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned without the fifth that is held out for measuring."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scores = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
