"""Repeated stretches against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from snaptrail.llm.repeats import PRIME, block_repeats, find_runs, repeated_stretches, run_digests, transform, transform_back


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs as start, length and period, by trying every period everywhere."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        first = 0
        for place in range(len(words) - period + 1):
            if place == len(words) - period or words[place] != words[place + period]:
                length = place + period - first
                if length >= max(6, 4 * period):
                    found.setdefault((first, length), period)
                first = place + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def some_words(rng: random.Random) -> list[str]:
    """Random words, in part repeated with some period, and that repeated in turn."""
    words = rng.choices(["a", "b", "A", "né", "中"][: rng.randint(1, 5)], k=rng.randint(0, 40))
    for _ in range(rng.randint(0, 3)):
        first = rng.randint(0, len(words))
        part = words[first : first + rng.choice([1, 2, 3, 5, 9, 17, 30])]
        words[first:first] = part * rng.randint(2, 7)
        if rng.random() < 0.3 and words:
            words[rng.randrange(len(words))] = "x"
    return words


def test_runs_are_those_of_a_plain_search():
    rng = random.Random(11)
    texts = [some_words(rng) for _ in range(1500)] + [["a"] * 500, (["a"] * 60 + ["x"]) * 9, []]
    numbers = {w: n for n, w in enumerate(sorted({w for t in texts for w in t}))}
    for at in range(0, len(texts), 50):
        part = texts[at : at + 50]
        runs = find_runs(np.array([numbers[w] for t in part for w in t], np.int64), np.array([len(t) for t in part]))
        for text, words in enumerate(part):
            assert [tuple(r) for r in runs[1:, runs[0] == text].T.tolist()] == plain_runs(words)


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_transform_counts_differences(size):
    rng = np.random.default_rng(size)
    rows = rng.integers(0, PRIME, (3, 2 * size), dtype=np.uint64)
    assert (transform_back(transform(rows)) == rows).all()
    values = rng.integers(0, 2, 12 * size).astype(np.uint64)
    wanted = [(k, d) for k in range(10) for d in range(size, 2 * size) if (values[k * size : (k + 1) * size] == values[k * size + d : (k + 1) * size + d]).all()]
    assert list(zip(*(x.tolist() for x in block_repeats(values, size)))) == wanted


def test_table_of_odd_texts(spark):
    rng = random.Random(12)
    texts = [" ".join(some_words(rng)) for _ in range(60)] + [None, "", " \t\n", "one", " x\x0by " * 5000, "\xa0 \xa0 " * 4, "Ab ab " * 6 + "\n"]
    rows = [(n, text, 1) for n, text in enumerate(texts)] + [(3, texts[3], 1), (None, "z " * 9, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    key = lambda row: (row[0] is None, row[0] or 0)
    wanted, digests = [], []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        wanted.append((doc_id, runs, plain_collapse(words, runs)))
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None, digest(listed), digest(wanted[-1][2])))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in repeated_stretches(docs).collect()]
    assert sorted(got, key=key) == sorted(wanted, key=key)
    assert sorted(map(tuple, run_digests(docs).collect()), key=key) == sorted(digests, key=key)
    assert repeated_stretches(docs.limit(0)).collect() == []
