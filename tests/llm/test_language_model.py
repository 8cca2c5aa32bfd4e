"""The trie against plain lookups, word counts against plain Python, and held-out probabilities."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from snaptrail.llm.elias_fano import EliasFano
from snaptrail.llm.language_model import document_probabilities, score_texts


def test_sequences_are_read_back_and_searched():
    rng = np.random.default_rng(1)
    for values in (np.array([0]), np.array([5, 5, 9]), np.unique(rng.integers(0, 1 << 45, 5000)), np.arange(300), np.unique(rng.integers(0, 900, 700))):
        sequence = EliasFano(*EliasFano.encode(values))
        assert (sequence.get(np.arange(len(values))) == values).all()
        if len(np.unique(values)) == len(values):
            asked = np.concatenate((values, values + 1, [1 << 50])).astype(np.uint64)
            place = {int(v): i for i, v in enumerate(values)}
            assert sequence.find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def plain_tokens(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def test_scores_of_all_documents(spark, sf01):
    got = {r.doc_id: r for r in document_probabilities(spark, sf01).collect()}
    texts = {r.doc_id: plain_tokens(r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    assert got.keys() == texts.keys()
    counts = Counter(t for i, tokens in texts.items() if not got[i].held_out for t in tokens)
    total, kinds = sum(counts.values()), len(counts)
    for doc_id, tokens in texts.items():
        row = got[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens), rel=1e-9)
    held = [r for r in got.values() if r.held_out]
    assert 0 < len(held) < len(got) and all(r.score < 0 for r in got.values())
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows_and_tables(spark):
    rows = [(1, None, False), (None, "", None), (2, "É é\x00x", False), (2, "b" * 3000, True), (3, "a a a b", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = score_texts(docs).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(0, 1, 1, 9), (1, 1, 1, 9), (2, 2, 1, 9), (2, 3, 3, 9), (3, 5, 5, 9)]
    assert all(math.isfinite(r.score) for r in got)
    assert score_texts(docs.limit(0)).count() == 0
    assert [r.n_known for r in score_texts(docs.where("held_out")).collect()] == [0]


def test_words_are_scored_by_those_before_them_and_new_ones_by_their_spelling(spark):
    learned = [(n, "the old cat sat on the warm mat while the other cats rested", False) for n in range(40)]
    asked = [(100, "the old cat sat on the warm mat", True), (101, "mat warm the on sat cat old the", True), (102, "rester", True), (103, "xqzjkv", True)]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(learned + asked, "doc_id long, text string, held_out boolean")).collect()}
    assert score[100] > score[101] + 3 and score[102] > score[103] + 3


def test_probabilities_of_all_next_words_add_up(spark):
    """Known words after a context take what is left by unknown ones, never more."""
    words = ["a", "b", "c", "d"]
    rows = [(n, "a b c a b d", False) for n in range(60)] + [(100, "a b", True), *((200 + n, f"a b {w}", True) for n, w in enumerate(words))]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert sum(10 ** score[200 + n] for n in range(len(words))) + 10 ** score[100] < 1
