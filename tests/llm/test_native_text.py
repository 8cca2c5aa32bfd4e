"""Chat rendering by exact round trip, licence notices against plain Python."""

from __future__ import annotations

import random
import re

from snaptrail.llm.chat import read_back, render_conversations
from snaptrail.llm.licenses import BASE_PHRASES, NOTICES, find_notices

SCHEMA = "conv_id long, turn long, message long, seq int, kind string, role string, text string"


def test_every_text_is_restored(spark):
    # Made-up texts that hold control strings, escaped and not.
    rng = random.Random(8)
    pieces = ["<|", "|>", "<|end|>\n", "\\", "<\\|", "[INST]", "[/INST]", "</s>", "<s>", "<", "[", "\n", "é", " ok ", "$1", "[\\INST]"]
    roles = ["user", "assistant", None, "a|b%7C", ""]
    wanted: dict[int, list] = {}
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 5)):
            role, parts = rng.choice(roles), [rng.choice(pieces) for _ in range(rng.randint(0, 7))]
            rows += [(conv, turn, 1, 0, "start", role, "gone"), (conv, turn, 1, 1, "delta", None, "gone too"), (conv, turn, 1, 2, rng.choice(["edit", "regenerate"]), None, "".join(parts[:1]) or None)]
            rows += [(conv, turn, 1, 3 + n, "delta", None, part) for n, part in enumerate(parts[1:])]
            wanted.setdefault(conv, []).append((role or "", "".join(parts)))
    rng.shuffle(rows)
    got = read_back(render_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == wanted
    assert all(r.loss_mask == [t.role == "assistant" for t in r.turns] for r in got)


def test_odd_events(spark):
    rows = [(None, None, None, None, None, None, None), (5, 1, 1, 0, "start", "user", "b"), (5, None, 1, 0, "start", "user", "a"), (5, 1, 2, 0, "start", "user", "b")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in read_back(render_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {None: [("", "")], 5: [("user", "a"), ("user", "b"), ("user", "b")]}
    assert render_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_notices_equal_a_plain_search(spark):
    rng = random.Random(9)
    vocabulary = ["the", "mit", "Mit", "license", "und", "é", "by", "cc", "nc", "version", "2", "Key", "under"]
    texts: list[str | None] = [None, "", "...", "CC-BY-NC", "under the MIT License", "gnu general public license", "x" * 30000]
    for _ in range(120):
        words = rng.choices(vocabulary, k=rng.choice([2, 30, 300]))
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(NOTICES)[1].title())
        texts.append("".join(w + rng.choice([" ", ", ", "\n"]) for w in words))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    got = {r.doc_id: r for r in find_notices(docs).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        places = sorted((i, n) for n, (_, key, _, _) in enumerate(NOTICES) for i in range(len(words)) if words[i : i + len(key.split())] == key.split())
        assert got[doc_id].n_words == len(words)
        assert sorted((n.word, n.notice) for n in got[doc_id].notices) == places
        assert all(0 < n.share <= 1 and (n.notice >= BASE_PHRASES or n.share == 1) for n in got[doc_id].notices)


def test_reworded_and_cut_notices_keep_their_label(spark):
    permission = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = {
        1: (permission, "mit"), 2: (f"Notice: {permission.replace('any person', 'everybody')} -- etc.", "mit"), 3: ("permission is granted free of charge", ""),
        4: ("GNU " * 3000 + "license", ""), 5: ("modify it under the terms of the GNU Affero General Public License", "agpl"), 6: ("GNU public license general", ""),
        7: ("Redistribution and use, in source and binary forms, are allowed " * 3, "bsd"), 8: (None, ""),
    }
    docs = spark.createDataFrame([(k, t, "x") for k, (t, _) in texts.items()] + [(1, permission, "x")], "doc_id long, text string, notices string")
    found = find_notices(docs).collect()
    assert len(found) == 9 and all({n.label for n in r.notices} == ({texts[r.doc_id][1]} - {""}) for r in found)
    shares = {r.doc_id: [n.share for n in r.notices] for r in found}
    assert shares[2][0] < shares[1][0] < 1 and len(shares[7]) == 3
    assert find_notices(docs.limit(0)).collect() == []
