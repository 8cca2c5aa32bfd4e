"""Models and digests against the same formulas written out in plain Python, one text at a time."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snaptrail.llm import language, quality, toxicity
from snaptrail.llm.chat import conversation_digests, render_conversations
from snaptrail.llm.language_model import ORDER, Trie, build_trie
from snaptrail.llm.words import CASED, NONSPACE, word_slices


def test_conversation_digests(spark):
    # Made-up turns, some of which hold control strings.
    talks = {
        1: [("user", "hi <|end|>\n"), ("assistant", "é </s>"), ("assistant", "")], 2: [("assistant", "x" * 200_000), ("user", "")], 3: [("user", "no answer")],
        None: [("assistant", "[INST]\n"), ("assistant", "\\")],
    }
    rows = [(conv, place, 0, 0, "start", role, text, "other") for conv, turns in talks.items() for place, (role, text) in enumerate(turns)]
    events = spark.createDataFrame(rows, "conv_id long, turn long, message long, seq int, kind string, role string, text string, formatted string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    formatted = {r.conv_id: r.formatted for r in render_conversations(events).collect()}
    got = {r.conv_id: tuple(r)[1:] for r in conversation_digests(events).collect()}
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        trained = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert got[conv] == (len(turns), digest(whole), len(trained), digest(trained), len(formatted[conv]))


def test_trie_probabilities():
    rng = random.Random(3)
    grams = {tuple(rng.choice(b"abc ") for _ in range(ORDER)): rng.randint(1, 9) for _ in range(400)}
    times, followers = defaultdict(int), defaultdict(set)
    for gram, n in grams.items():
        for size in range(1, ORDER + 1):
            times[gram[-size:]] += n
            followers[gram[-size:-1]].add(gram[-1])
    total = sum(grams.values())
    after = defaultdict(int)
    for gram, n in times.items():
        after[gram[:-1]] += n

    def chance(gram: tuple) -> float:
        if len(gram) == 1:
            return (times.get(gram, 0) + 1 / 256) / (total + 1)
        context, shorter = gram[:-1], chance(gram[1:])
        kinds = len(followers.get(context, ()))
        return (times.get(gram, 0) + kinds * shorter) / (after[context] + kinds) if kinds else shorter

    code = lambda gram: sum(byte << 8 * back for back, byte in enumerate(reversed(gram)))
    trie = Trie(build_trie(np.array([code(g) for g in grams], np.uint64), np.array(list(grams.values()), float)))
    asked = [*grams, *(tuple(rng.choice(b"abcd ") for _ in range(ORDER)) for _ in range(600))]
    found = trie.log_probabilities(np.array([code(g) for g in asked], np.uint64))
    assert found == pytest.approx([math.log10(chance(g)) for g in asked], abs=1e-3)


def test_languages_by_likelihoods_and_priors(spark):
    texts = {"en": "the cat and the hat sat on the mat", "de": "der hund und die katze sind im haus"}
    model = language.learn_languages(spark.createDataFrame([(t, k) for k, t in texts.items()], "text string, lang string"))
    rows = [
        (1, "the dog", None, "a.x", "x"), (2, "die Katze und", "en", "a.x", "x"), (3, None, "de", "a.x", "x"), (4, "cat haus", None, "b.x", "x"),
        (5, "", None, "b.x", "x"), (6, "und the", "fr", "c.y", "y"), (7, "und the", None, None, None),
    ]

    def chances(text: str | None, declared: str | None) -> list[float]:
        found = []
        for lang, table in zip(model.languages, model.chances):
            grams = [w[i : i + 3] for w in (text or "").lower().encode().split() for i in range(len(w) - 2)]
            slots = [(int.from_bytes(g, "little") * 2654435761 % 2**32) >> (32 - language.GRAM_BITS) for g in grams]
            told = sum(float(table[s]) for s in slots) * min(1, language.MOST_EVIDENCE / max(len(slots), 1))
            right = language.DECLARED_RIGHT
            found.append(told + (math.log(right if declared == lang else 1 - right) if declared in texts else 0))
        weights = [math.exp(x - max(found)) for x in found]
        return [w / sum(weights) for w in weights]

    each = {r[0]: chances(r[1], r[2]) for r in rows}
    place = {r[0]: (r[4] or "", r[3] or "") for r in rows}
    added = lambda ids: [sum(each[i][k] for i in ids) for k in range(2)]
    smoothed = lambda own, wider: [(n + language.SMOOTHING * w) / (sum(own) + language.SMOOTHING) for n, w in zip(own, wider)]
    overall = [(n + 1) / (len(rows) + 2) for n in added(each)]
    table = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string")
    for got in language.identify_languages(table, model).collect():
        wider = smoothed(added([i for i in each if place[i][0] == place[got.id][0]]), overall)
        prior = smoothed(added([i for i in each if place[i] == place[got.id]]), wider)
        fused = [a * b for a, b in zip(each[got.id], prior)]
        assert got.language == model.languages[fused.index(max(fused))]
        assert got.confidence == pytest.approx(max(fused) / sum(fused), rel=1e-6)


def test_quality_statistics():
    texts = ["The the the cat, 12 cats!", "", "Ünïcode (a) (b) -- x", "one", None, "a a a b"]
    found = np.concatenate([quality.statistics(words) for words in word_slices(pa.array(texts), CASED)])
    for text, row in zip(texts, found):
        words = (text or "").encode().split()
        if not words:
            assert not row.any() or row[0] == 0
            continue
        letters, sizes = b"".join(words), [len(w) for w in words]
        share = lambda test: sum(map(test, letters)) / len(letters)
        marks = b".,;:'\"?-"
        other = lambda b: b < 128 and not chr(b).isalnum() and b not in marks
        wanted = [
            math.log1p(len(words)), np.mean(sizes), np.std(sizes), share(lambda b: 97 <= b <= 122), share(lambda b: 65 <= b <= 90), share(lambda b: 48 <= b <= 57),
            share(lambda b: b in marks), share(other), share(lambda b: b > 127), sum(a == b for a, b in zip(words, words[1:])) / len(words),
            math.log(len(set(words)) + 1) / math.log(len(words) + 1), sum(other(w[-1]) for w in words) / len(words),
        ]
        assert row == pytest.approx(wanted, abs=1e-6), text


def test_normal_equations_over_tasks(spark):
    rng = np.random.default_rng(5)
    stats, labels = rng.normal(size=(90, quality.STATISTICS)), rng.integers(0, 2, 90)
    features = quality.FourierFeatures(stats.mean(0), stats.std(0))
    rows = spark.createDataFrame([(s.tolist(), int(y)) for s, y in zip(stats, labels)], "stats array<double>, quality int").repartition(4)
    products, towards = quality._normal_equations(rows, features)
    z = features.of(stats)
    assert np.allclose(products, z.T @ z) and np.allclose(towards, z.T @ labels)


def test_windows_cover_every_word_twice_and_stay_in_their_text():
    texts = ["w " * n for n in (0, 1, 16, 31, 32, 33, 48, 49, 500)]
    for words in word_slices(pa.array(texts), NONSPACE):
        owner, first, end = toxicity.all_windows(words)
        for text, size in enumerate(words.counts):
            start = words.bounds[text]
            own = [(a - start, b - start) for a, b in zip(first[owner == text], end[owner == text])]
            assert own[0][0] == 0 and own[-1][1] == size and all(b - a <= toxicity.WINDOW for a, b in own)
            assert all(any(a <= at and min(at + toxicity.STRIDE, size) <= b for a, b in own) for at in range(size))


def test_toxic_documents_are_found_and_clean_ones_left_alone(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = toxicity.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in rows}
    assert share[1] >= 0.4 and share[0] <= 0.02
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
