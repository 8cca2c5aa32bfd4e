"""Byte-level BPE against the tokenizers library, and back to the text."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snaptrail.llm.bpe import decode_column, encode_texts, encoder, round_trip_digests
from snaptrail.llm.words import text_buffers

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(PATH)


def ids_of(texts: list[str]) -> list[list[int]]:
    bounds, data = text_buffers(pa.array(texts))
    ids, sizes = encoder(PATH).encode(data, bounds)
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]


def odd_texts() -> list[str]:
    rng = random.Random(3)
    signs = ["a", "b", " ", "  ", "'s", "'", "'re", "é", "中文", "1", "²", "-", "=", "\n", "\t", " ", "́", "\U0001f600", "ing", "The", "\0", "<|endoftext|>", "<|endof"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 50))) for _ in range(1500)]
    return texts + ["", "=" * 3000, " " * 700 + "x", "qzx" * 2000, "text|>", "it's we'll I'd 's''s'll'", "aaaaaaaaaaaaaaaaa " * 3]


def test_ids_are_the_librarys(library):
    texts = odd_texts()
    assert ids_of(texts) == [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]


def test_every_character_is_cut_as_in_the_library(library):
    codes = [c for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{chr(c)}1{chr(c)} {chr(c)}'s" for c in codes[at : at + 500]) for at in range(0, len(codes), 500)]
    assert ids_of(texts) == [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]


def test_some_proposals_fail_and_are_merged(library):
    """Long and short pieces for which the longest tokens from the left are not what merging gives."""
    vocabulary, rng = encoder(PATH).vocabulary, random.Random(4)
    pieces = ["".join(rng.choices("abdeghinorst", k=size)) for size in [6, 9, 14] * 200 + [70, 200]]
    data = np.frombuffer("".join(pieces).encode(), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    proposed = vocabulary.longest(data, np.repeat(ends, [len(p) for p in pieces]))
    greedy = []
    for first, end in zip([0, *ends.tolist()], ends.tolist()):
        greedy.append([])
        while first < end:
            greedy[-1].append(int(proposed[first]))
            first += len(vocabulary.bytes[proposed[first]])
    wanted = [found.ids for found in library.encode_batch(pieces, add_special_tokens=False)]
    assert 20 < sum(a != b for a, b in zip(greedy, wanted)) < len(pieces)
    assert ids_of(pieces) == wanted


def test_tables_round_trip(spark, library):
    rows = [(n, text, "x") for n, text in enumerate(odd_texts()[-200:])] + [(None, "again", "x"), (5, None, "x"), (5, "ß", "x"), (5, "ß", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = encode_texts(docs, PATH)
    decoded = decode_column(encoded, "ids", PATH).collect()
    assert sorted((str(r["doc_id"]), r["ids"]) for r in decoded) == sorted((str(doc_id), text or "") for doc_id, text, _ in rows)
    digest, wanted = lambda value: hashlib.sha256(value.encode()).hexdigest(), []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted.append((str(doc_id), len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted((str(r[0]), *r[1:]) for r in round_trip_digests(docs, PATH).collect()) == sorted(wanted)
    assert round_trip_digests(docs.limit(0), PATH).collect() == []


def test_odd_ids_decode(spark, library):
    ids = library.encode("中 x", add_special_tokens=False).ids
    rows = spark.createDataFrame([(1, [ids[0]], "k"), (2, [], "k"), (3, None, "k"), (4, [10**6, -5, None, ids[-1], 50256], "k")], "n int, t array<int>, text string")
    got = {r["n"]: (r["t"], r["text"]) for r in decode_column(rows, "t", PATH).collect()}
    assert got == {1: (library.decode(ids[:1]), "k"), 2: ("", "k"), 3: (None, "k"), 4: (" x<|endoftext|>", "k")}
