"""Held-out accuracy of the text classifiers, and top-k search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from snaptrail.llm.quality import document_quality, isotonic, score_quality
from snaptrail.llm import topk
from snaptrail.llm.topk import top_k, whole_vectors
from snaptrail.llm.toxicity import INPUTS, ToxicityModel, document_toxicity, score_toxicity


def test_toxicity_gradients_equal_differences():
    model, rng = ToxicityModel(np.zeros(2), np.zeros(2)), np.random.default_rng(0)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    x, inside, labels = rng.normal(size=(5, 4, INPUTS)), np.ones((5, 4)), np.array([1.0, 0, 1, 0])
    inside[3:, 1] = inside[:, 2] = 0

    def loss() -> float:
        p = model.probabilities(x, inside)
        return float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())

    gradients = model.gradients(x, inside, labels)
    for name, values in model.weights.items():
        for at in list(np.ndindex(values.shape))[:5]:
            values[at] += 1e-3
            above = loss()
            values[at] -= 2e-3
            below = loss()
            values[at] += 1e-3
            assert gradients[name][at] == pytest.approx((above - below) / 2e-3, abs=1e-5)


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    for job, label, least in ((document_toxicity, "toxic", 0.95), (document_quality, "quality", 0.9)):
        rows = job(spark, sf01).where("held_out").join(labels, "doc_id").collect()
        assert all(0 <= r["score"] <= 1 for r in rows)
        assert sum(r["predicted"] == r[label] for r in rows) / len(rows) >= least


def test_odd_texts_and_missing_labels_are_scored(spark):
    docs = spark.createDataFrame([(1, None, 3), (None, "", 3), (2, "x" * 50000, 3), (2, " a b ", 3)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for scored in (score_quality(docs, labels), score_toxicity(docs, labels)):
        assert sorted((r["doc_id"] or 0) for r in scored.collect()) == [0, 1, 2, 2]
        assert scored.where("score between 0 and 1").count() == 4
        assert score_quality(docs.limit(0), labels).count() == 0


def test_isotonic_rises_and_keeps_the_mean():
    good, count = np.array([1.0, 0, 5, 2, 0, 9]), np.array([2.0, 4, 6, 6, 0, 9])
    steps = isotonic(good, count)
    assert (np.diff(steps) >= 0).all() and (steps * count).sum() == pytest.approx(good.sum())


def test_top_k_equals_brute_force(spark):
    rng = random.Random(6)
    rows: list[tuple] = [(i, [rng.choice([0.0, 0.0, 0.02, -0.3, 0.5]) for _ in range(6)], 1) for i in range(300)]
    rows += [(400, None, 1), (420, [0.1, None] * 3, 1), (440, [math.nan] * 6, 1), (460, [math.inf] * 6, 1), (None, [0.5] * 6, 1)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int").repartition(5))
    got = sorted(tuple(r) for r in top_k(vectors, vectors.where("vec_id % 20 = 0"), 7).collect())
    plain = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows[:300]}
    wanted = []
    for query in range(0, 300, 20):
        scored = sorted((-sum(a * b for a, b in zip(plain[query], v)), i) for i, v in plain.items() if i != query)
        wanted += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scored[:7])]
    assert got == wanted
    few = vectors.where("vec_id < 3")
    assert top_k(few, few.where("vec_id = 0"), 7).count() == 2 and top_k(few.limit(0), few.limit(0)).count() == 0


def test_blocks_of_queries_and_batches_change_nothing(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i // 2 * 2, [rng.randint(-3, 3) for _ in range(5)]) for i in range(900)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    queries = vectors.where("vec_id % 20 = 0")
    whole = sorted(map(tuple, top_k(vectors, queries, 6).collect()))
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        assert sorted(map(tuple, top_k(vectors, queries, 6).collect())) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
