"""Near-duplicate groups against plain Python and brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from snaptrail.llm.simhash import near_duplicates, trie_groups


def plain_fingerprint(text: str | None, length: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    runs = [" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], most: int) -> list[int]:
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= most and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_brute_force_over_odd_texts(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    texts: list[str | None] = [None, "", "  \n", "one", "ONE", "two words", "é É", "a\x00b c"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 300]))
        texts += [" ".join(words)] * 2
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "CHANGED"
            texts.append("  ".join(changed))
    rows = [(1000 - i, t, "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, bucket int").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    values = [plain_fingerprint(t, 3) for t in texts]
    groups = plain_groups(values, 3)
    least = {g: min(rows[i][0] for i in range(len(rows)) if groups[i] == g) for g in set(groups)}
    assert got == {rows[i][0]: (f"{values[i]:016x}", least[groups[i]]) for i in range(len(rows))}


def test_crowded_tries_equal_brute_force():
    rng = random.Random(5)
    for most, flips in ((3, 12), (3, 40), (1, 9), (2, 20)):
        base, places = rng.getrandbits(64), rng.sample(range(48), flips)
        values = sorted({base ^ sum(1 << b for b in rng.sample(places, rng.randint(0, min(5, flips)))) for _ in range(400)})
        labels = trie_groups(np.array(values, np.uint64), np.zeros(len(values), np.int64), 16, most)
        plain = plain_groups(values, most)
        assert len(set(zip(labels.tolist(), plain))) == len(set(plain)) == len(set(labels.tolist()))


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c")], schema)).collect()
    assert [(r.doc_id, r.component_id) for r in rows] == [(4, 4), (4, 4)]
