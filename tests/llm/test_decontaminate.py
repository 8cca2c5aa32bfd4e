"""Benchmark passages in documents against brute force."""

from __future__ import annotations

import random
import re

from snaptrail.llm.decontaminate import find_passages, without_passages


def plain_words(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(text: str | None, items: list[tuple], window: int) -> tuple[int, set[int], list[str]]:
    words, hit, named = plain_words(text), set(), set()
    for item_id, item in items:
        tested = plain_words(item)
        length = min(window, len(tested))
        runs = {tuple(tested[i : i + length]) for i in range(len(tested) - length + 1)} if length else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in runs:
                hit |= set(range(i, i + length))
                named.add("" if item_id is None else str(item_id))
    return len(words), hit, sorted(named)


def test_occurrences_equal_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["a", "b", "É", "x1", "the", "of", "ü"] + [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=k)) for k in (10, 11, 14, 40, 40, 3, 1, 25)]
    items = list(enumerate(texts)) + [(90, None), (91, "?!"), (None, texts[3]), (92, texts[3].upper()), (93, "a a a a a a a a a a a a")]
    docs: list[tuple] = [(1, None, 7), (2, "", 7), (3, "--", 7), (None, texts[0], 7), (4, "a " * 3000, 7)]
    for k in range(5, 60):
        words = rng.choices(vocabulary, k=rng.choice([5, 80, 2500]))
        item = rng.choice(texts).split()
        cut = rng.randrange(len(item))
        at = rng.randrange(len(words))
        docs.append((k, "; ".join(words[:at] + item[cut:] + item[:cut] + words[at:]).replace("a", "A"), 7))
    docs.append(docs[-1])
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string, item_id int").repartition(3), spark.createDataFrame(items, "item_id long, text string")).collect()
    found = sorted((r.doc_id or 0, r.n_words, tuple(sorted({w for s in r.spans for w in range(s["first"], s["end"])})), tuple(r.item_ids)) for r in got)
    wanted = []
    for doc_id, text, _ in docs:
        n_words, hit, named = plain_search(text, items, 10)
        wanted.append((doc_id or 0, n_words, tuple(sorted(hit)), tuple(named)))
    assert found == sorted(wanted)


def test_small_blocks_and_filters_agree(spark):
    rng = random.Random(2)
    items = [(k, " ".join(rng.choices([f"w{n}" for n in range(30)], k=25))) for k in range(40)]
    docs = [(k, " ".join(rng.choices([f"w{n}" for n in range(30)], k=20)) + " " + rng.choice([" ".join(items[k][1].split()[:12]), "x"]), k) for k in range(40)]
    docs += [(50, None, 1), (51, "", 1), (52, "x " * 300_000 + items[3][1], 1)]
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string, spans int"), spark.createDataFrame(items, "item_id long, text string")
    whole, parted = (sorted(map(tuple, find_passages(table, benchmark, block_bytes=size).collect())) for size in (1 << 20, 300))
    assert whole == parted and 0 < sum(bool(row[2]) for row in whole) < len(whole)
    kept = without_passages(table, benchmark, block_bytes=300)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [row[0] for row in whole if not row[2]]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, items).collect()] == [(1, 2, [], [])]
    assert find_passages(docs.limit(0), items).collect() == []
