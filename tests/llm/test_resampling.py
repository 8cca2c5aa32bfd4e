"""Importance resampling against a plain version of the same draw."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from snaptrail.llm.resampling import kth_key, range_checksums, resample
from snaptrail.llm.storage import stored

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows: list[tuple], target: list[str | None], percent: int, least: int, longest: int, buckets: int) -> list[tuple]:
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    source, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((source, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            for feature in _features(text, longest)[1]:
                counts[bucket(feature)] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(source) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(source, wanted)]
    found = []
    for doc_id, text in rows:
        n_words, features = _features(text, longest)
        weight = sum(gains[bucket(f)] for f in features) // len(features) if features else 0
        chance = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32))), None, n_words])
    order = sorted((row for row in found if row[5] >= least), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(order[: percent * len(order) // 100], 1):
        row[4] = rank
    return [tuple(row[:5]) for row in found]


def _in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: (r[0], r[4] or 0))


def test_draws_as_the_plain_version(spark):
    rng = random.Random(5)
    vocabulary = ["Ant", "bee", "cat's", "dé", "ΑΣ", "12", "fox", "GNU", "--", "中文"] + [f"w{n}" for n in range(40)]
    rows = [(n, " ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 6, 30, 200])))) for n in range(400)]
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "fox " * 30_000), (7, rows[7][1]), (7, rows[7][1]), (8, rows[8][1])]
    target = ["ant bee fox fox", None, "", "w1 w2 " * 9]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, rank string").repartition(5)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent in ((1, 10), (2, 55), (1, 100)):
        got = resample(docs, items, percent, least_words=5, longest=longest, buckets=97).collect()
        assert _in_order(got) == _in_order(plain(rows, target, percent, 5, longest, 97))


def test_empty_tables_and_null_ids(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resample(nothing, nothing).collect() == []
    rows = [(n if n % 3 else None, "one two three " * 9) for n in range(30)]
    got = resample(spark.createDataFrame(rows, "doc_id long, text string"), nothing, percent=50).collect()
    assert len(got) == 30 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 16))


def test_finds_every_place_among_repeated_keys(spark):
    rng = random.Random(6)
    scores = [rng.randint(0, 40) for _ in range(300)]
    key = F.struct(F.col("s").alias("score"), F.lit(False).alias("unnamed"), (F.col("s") % 3).alias("doc_id"))
    keys = stored(spark.createDataFrame([(s,) for s in scores], "s long").select(key.alias("key")))
    for k in (1, 2, 150, 299, 300):
        assert kth_key(keys, k)["score"] == sorted(scores)[k - 1]


def test_checksums_of_ranges():
    data = np.frombuffer("a bc Ünï xyz".encode() * 50, np.uint8)
    starts, ends = np.array([0, 2, 5, 1, 0]), np.array([1, 4, 5, 9, len(data)])
    assert range_checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
