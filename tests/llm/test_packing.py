"""Packing: an exact round trip against the tokenizer, and how full the sequences are."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from snaptrail.llm.packing import default_tokenizer, exact_fill, pack, packing_plan


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    rng = random.Random(2)
    texts: list[str | None] = [None, "", " \n", "<|endoftext|> it's <|startoftext|>x", "a\x01b \x01 c", "É́ ǅ ΑΣ Σ 中文 １２3", "x" * 700, "don't!!! stop now  wide"]
    syllables = ["the", "Ion", "é", "st", ",", ".", "7", "!!", "-", "ß", "'s"]
    texts += [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(rng.choice([2, 30, 400]))) for _ in range(80)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "hello", "x"), (3, "again", "x")]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(4), default_tokenizer(), 256).collect()
    tokenizer, wanted = Tokenizer.from_file(default_tokenizer()), []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[start : start + 256], "<u4")
            wanted.append((str(doc_id), piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(wanted)
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    gaps: list[int] = []
    for length in sorted((r.length for r in got), reverse=True):
        fitting = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if fitting is None:
            gaps.append(256 - length)
        else:
            gaps[fitting] -= length
    assert len(sequences) <= len(gaps)


def test_exact_fill_uses_only_what_is_in_stock():
    counts = np.zeros(101, np.int64)
    counts[[20, 30]] = 1
    assert exact_fill(counts, 50) == [30, 20] and exact_fill(counts, 40) == [] and exact_fill(counts, 60) == []
    counts[20] = 3
    assert exact_fill(counts, 60) == [20, 20, 20] and exact_fill(counts, 70) == [30, 20, 20]


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 9, 513)
    counts[0] = 0
    used = sum(times * np.bincount(lengths, minlength=513) for lengths, times in packing_plan(counts))
    assert (used == counts).all()


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).collect() == []
