"""Licence notices in documents, found through a positional index of rare licence words.

A template is a notice's whole passage, with a key phrase that must be there in full. The index names
the rarest words of each key phrase, counted over all templates, and their places. Where a document
has such words, each tells where the template would start; only starts on which the words agree are
looked at further. There the key phrase is compared, and the share of the template's words that stand
in their place is the score, so a reworded or cut notice scores less. Nothing but the document's own row
is needed, so the scan moves no data.
"""

from __future__ import annotations

import string
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Label, key phrase, and the passage's words before and after it.
NOTICES = [
    ("mit", "under the mit license", "", ""),
    ("apache-2", "apache license version 2", "", ""),
    ("cc-by-nc", "cc by nc", "", ""),
    ("mit", "permission is hereby granted free of charge", "", "to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("gpl", "gnu general public license", "you can redistribute it and or modify it under the terms of the", "as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license", "you can redistribute it and or modify it under the terms of the", "as published by the free software foundation"),
    ("agpl", "gnu affero general public license", "you can redistribute it and or modify it under the terms of the", "as published by the free software foundation"),
    ("mpl-2", "mozilla public license version 2", "this source code form is subject to the terms of the", "0"),
    ("bsd", "redistribution and use in source and binary forms", "", "with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "cc by 4 0", "licensed under", ""),
    ("cc-by-sa", "cc by sa", "licensed under", "4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial", "this work is licensed under a", "4 0 international license"),
    ("all-rights-reserved", "all rights reserved", "", ""),
]
#: So many of a key phrase's rarest words are indexed, and must agree on where the template starts.
INDEXED = 2
#: The first so many notices are phrases that are counted wherever they stand.
BASE_PHRASES = 3
_BORDERS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lowered(word: Column) -> Column:
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def _templates() -> tuple[list[dict], list[str]]:
    """The templates with the places of their indexed words, and all indexed words."""
    passages = [[*before.split(), *key.split(), *after.split()] for _, key, before, after in NOTICES]
    holding = Counter(word for words in passages for word in set(words))
    found = []
    for (label, key, before, _), words in zip(NOTICES, passages):
        at, size = len(before.split()), len(key.split())
        rarest = sorted(range(at, at + size), key=lambda place: (holding[words[place]], place))[:INDEXED]
        found.append({"label": label, "words": words, "key": key.split(), "key_at": at, "rare": [(words[place], place) for place in rarest]})
    return found, sorted({word for template in found for word, _ in template["rare"]})


def find_notices(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, notices)`` for every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z in lower
    case. ``notices`` lists every place where a key phrase stands: the phrase's first ``word``
    (from 0), the ``notice``'s number, its ``label``, and the ``share`` of the notice's words that
    are in their place. A null or empty text has no words. Every row of ``docs`` gives one row,
    repeated or null ids included; other columns are ignored, and an empty table gives an empty
    result. Memory grows with the longest single text.
    """
    templates, rare = _templates()
    texts = lambda values: F.array(*map(F.lit, values))
    table = F.array(*(F.struct(F.lit(t["label"]).alias("label"), texts(t["words"]).alias("words"), texts(t["key"]).alias("key"), F.lit(t["key_at"]).alias("key_at")) for t in templates))
    words = F.array_remove(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), _BORDERS), "")
    hits = F.filter(F.transform("words", lambda w, i: F.struct(F.lower(w).alias("word"), i.alias("at"))), lambda h: h["word"].isin(rare))
    scanned = docs.select(F.col("doc_id").cast("long"), words.alias("words")).select("*", hits.alias("hits"))
    starts = lambda word, place: F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - place)
    agreed = [reduce(F.array_intersect, (starts(*posting) for posting in t["rare"])) for t in templates]
    named = lambda number: lambda start: F.struct(start.alias("start"), F.lit(number).alias("notice"))
    placed = F.concat(*(F.transform(found, named(number)) for number, found in enumerate(agreed)))
    placed = F.when(F.size("hits") >= INDEXED, placed).otherwise(F.array().cast("array<struct<start: int, notice: int>>"))
    row = lambda c: F.get(table, c["notice"])
    first = lambda c: c["start"] + row(c)["key_at"]
    stands = lambda c: (first(c) >= 0) & (F.transform(F.slice("words", F.greatest(first(c), F.lit(0)) + 1, F.size(row(c)["key"])), _lowered) == row(c)["key"])
    in_place = lambda c: F.size(F.filter(F.transform(row(c)["words"], lambda w, i: _lowered(F.get("words", c["start"] + i)) == w), lambda same: same))
    found = F.transform(F.filter("placed", stands), lambda c: F.struct(first(c).cast("long").alias("word"), c["notice"].alias("notice"), row(c)["label"].alias("label"), (in_place(c) / F.size(row(c)["words"])).alias("share")))
    return scanned.select("doc_id", "words", placed.alias("placed")).select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("notices"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the three base phrases."""
    found = find_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    base = found.withColumn("base", F.filter("notices", lambda n: n["notice"] < BASE_PHRASES))
    starts = F.transform("base", lambda n: n["word"])
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("notices").alias("labels"), F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
