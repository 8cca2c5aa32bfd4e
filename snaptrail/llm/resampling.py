"""Draws the documents that look most like a target corpus, with a share of chance.

Runs of words fall into buckets by their checksum. A bucket that is likelier in the target than in
the documents raises a document's weight. Adding noise of the right shape to the logarithms and
taking the highest sums draws without replacement in proportion to the weights. The lowest sum that
is drawn is found by narrowing: random rows serve as pivots, and exact counts of what lies before
and at each tell between which two the search goes on. Only drawn rows are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.storage import stored
from snaptrail.llm.words import ALNUM, WordSlice, single_spaced, word_slices

#: Pivots of one narrowing step, and drawn rows sorted by one task.
PIVOTS, SORTED_ROWS = 15, 1_000_000
_SHORT = 200


@lru_cache(maxsize=1)
def _checksum_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


def range_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte range: one byte of all short ranges at a time, long ranges each by itself."""
    steps, sizes = _checksum_steps(), ends - starts
    long = np.flatnonzero(sizes > _SHORT)
    sizes[long] = 0
    order = np.argsort(-sizes, kind="stable")
    firsts, rising = starts[order], np.sort(sizes)
    sums = np.full(len(sizes), 0xFFFFFFFF, np.uint32)
    for place in range(int(sizes.max(initial=0))):
        going = len(sizes) - int(np.searchsorted(rising, place, side="right"))
        part = sums[:going]
        sums[:going] = steps[(part ^ data[firsts[:going] + place]) & 255] ^ part >> 8
    out = np.empty(len(sizes), np.uint32)
    out[order] = ~sums
    out[long] = [zlib.crc32(data[starts[n] : ends[n]]) for n in long.tolist()]
    return out


def features(words: WordSlice, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``longest`` words, joined by one space, and the text of each."""
    text, starts, ends = single_spaced(words)
    data, of = np.frombuffer(text, np.uint8), np.repeat(np.arange(len(words.counts)), words.counts)
    found, owners = [], []
    for length in range(1, longest + 1):
        last = np.arange(length - 1, len(starts))
        last = last[of[last] == of[last - length + 1]]
        found.append(range_checksums(data, starts[last - length + 1], ends[last]) % np.uint32(buckets))
        owners.append(of[last])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


def count_features(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends its sums once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in word_slices(batch["text"], ALNUM):
                counts += np.bincount(features(words, longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(held), pa.array(counts[held])], names=["bucket", "times"])

    held = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[held["bucket"].to_numpy()] = held["times"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the logarithm of how much likelier it is in the target, rounded down."""
    target, source = target.astype(float), source.astype(float)
    return np.floor(1000 * np.log((target + 1) * (source.sum() + len(source)) / ((source + 1) * (target.sum() + len(target))))).astype(np.int64)


def _noise(seed: int) -> Column:
    """A whole number with a Gumbel distribution of scale 1000, fixed by the seed and doc_id."""
    digest = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((digest + 0.5) / 4294967296.0)))


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], ALNUM):
                found, text = features(words, longest, len(shared.value))
                sizes = np.bincount(text, minlength=len(words.counts))
                sums = np.zeros(len(sizes), np.int64)
                np.add.at(sums, text, shared.value[found])
                yield pa.record_batch([batch["doc_id"].slice(words.first, len(sizes)), pa.array(words.counts), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + _noise(seed))


def _key(score: Column, doc_id: Column) -> Column:
    """Rises from the best row to the worst: high scores first, then small ids, null last."""
    return F.struct((-score).alias("score"), doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"))


def _literal(key) -> Column:
    return F.struct(F.lit(key["score"]).alias("score"), F.lit(key["unnamed"]).alias("unnamed"), F.lit(key["doc_id"]).cast("long").alias("doc_id"))


def kth_key(keys: DataFrame, k: int, seed: int = 0):
    """The k-th smallest ``key`` of a stored table, from 1, without sorting it.

    Every step takes the rows that are left with the lowest random numbers as pivots and counts
    the rows before and at each, so what is left shrinks about tenfold.
    """
    left, before = keys, 0
    while True:
        seed += 1
        pivots = sorted({row["key"] for row in left.orderBy(F.xxhash64(F.lit(seed), "key")).limit(PIVOTS).collect()}, key=lambda p: (p["score"], p["unnamed"], p["doc_id"] or 0))
        counted = [F.count_if(F.col("key") < _literal(p)) for p in pivots] + [F.count_if(F.col("key") == _literal(p)) for p in pivots]
        counts = left.agg(*(c.alias(f"n{n}") for n, c in enumerate(counted))).first()
        low = high = None
        for pivot, less, same in zip(pivots, counts[: len(pivots)], counts[len(pivots) :]):
            if before + less < k <= before + less + same:
                return pivot
            if k <= before + less:
                high = pivot
                break
            low, passed = pivot, less + same
        if low is not None:
            left, before = left.where(F.col("key") > _literal(low)), before + passed
        if high is not None:
            left = left.where(F.col("key") < _literal(high))


def _ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank``, from 1, by ``key``; every task sorts one range of keys."""
    parts = 1 + rows.count() // SORTED_ROWS
    placed = rows.repartitionByRange(parts, "key").sortWithinPartitions("key")
    placed = stored(placed.select("*", F.spark_partition_id().alias("part"), (F.monotonically_increasing_id() % (1 << 33) + 1).alias("place")))
    sizes, before, offsets = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}, 0, []
    for part in sorted(sizes):
        offsets.append((part, before))
        before += sizes[part]
    offsets = rows.sparkSession.createDataFrame(offsets, "part int, before long")
    return placed.join(F.broadcast(offsets), "part").withColumn("rank", F.col("place") + F.col("before")).drop("part", "place", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every document; ``rank`` is null where it isn't drawn.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; features
    are all runs of up to ``longest`` words. ``weight`` is the mean gain of a document's features, rounded
    down, and ``score`` adds the noise. Of the documents with ``least_words`` words or more, ``percent``
    in a hundred are drawn, rounded down: those with the highest scores, ties to smaller doc_ids.
    A null or empty text has no features and weight 0. Every row gives one row: repeated doc_ids take a
    rank each, null ones come last among ties. Other columns are ignored; empty tables, the target's
    too, are fine.
    """
    gains = bucket_gains(count_features(target, longest, buckets), count_features(docs, longest, buckets))
    weighed = stored(weigh(docs, gains, longest, seed))
    key, fits = _key(F.col("score"), F.col("doc_id")), F.col("n_words") >= least_words
    drawn = percent * weighed.where(fits).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return weighed.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = _literal(kth_key(weighed.where(fits).select(key.alias("key")), drawn))
    wins = fits & (key <= last)
    best = _ranked(weighed.where(wins).select(*columns, key.alias("key"))).select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return weighed.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")).union(best)


def drawn_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's words."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
