"""Language identification by held-out accuracy, and the corpus stages one after another."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from snaptrail.llm.language import LanguageModel, identify_languages, learn_languages, page_languages


def test_pages_have_the_language_of_their_markup(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", F.regexp_extract("html", '<html lang="(..)"', 1).alias("declared"))
    found = page_languages(spark, sf01)
    rows = found.join(pages, "page_id").where("declared != ''").collect()
    assert found.count() == pages.count()
    assert sum(r.language == r.declared for r in rows) > 0.9 * len(rows)


def test_documents_are_told_apart_by_text_alone(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 2 = 0"), 200)
    rows = docs.where("doc_id % 2 = 1").selectExpr("doc_id id", "text", "null declared", "null host", "null suffix")
    found = identify_languages(rows, model).join(docs.selectExpr("doc_id id", "lang"), "id").collect()
    assert sum(r.language == r.lang for r in found) > 0.95 * len(found)


def test_evidence_besides_the_text_decides_when_there_is_none(spark):
    docs = spark.createDataFrame([("the cat and the hat", "EN"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    model = learn_languages(docs)
    rows = [(1, None, "de", "a", None), (None, "", None, None, None), (2, "the hat and the cat", "xx", "a", "b"), (2, "the hat", "de", None, "b")]
    table = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string")
    found = identify_languages(table, model).collect()
    assert len(found) == 4 and {(r.id, r.has_text) for r in found} == {(1, False), (None, False), (2, True)}
    assert [r.language for r in found if r.id == 1] == ["de"]
    assert identify_languages(table.limit(0), model).count() == 0
    assert isinstance(model, LanguageModel) and {r.language for r in identify_languages(table, learn_languages(docs.limit(0))).collect()} == {None}


def test_stages_take_out_what_they_should(spark, sf01):
    docs = before = spark.read.parquet(f"{sf01}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf01}/benchmark.parquet").first().text
    copy = before.where("length(text) > 2000").orderBy("doc_id").first()
    more = [(10**6, copy.text + " end", "en", "x", 1), (10**6 + 1, benchmark, "en", "x", 1), (None, None, None, None, None), (10**6 + 2, "", "en", "x", 0)]
    docs = docs.union(spark.createDataFrame(more, before.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, sf01))
        assert kept.columns == before.columns and 0.8 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    assert docs.where("doc_id >= 1000000").count() == 0 and docs.where("doc_id is null").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, sf01)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_every_labelled_language_is_learnt(spark):
    rows = [(f"{chr(0x4E00 + 40 * n)}{chr(0x4E01 + 40 * n)} " * 9, f"l{n:02}") for n in range(70)]
    assert learn_languages(spark.createDataFrame(rows, "text string, lang string")).languages == [lang for _, lang in rows]


def test_texts_in_no_learnt_language_are_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    # The last two texts are random characters made up for the test.
    texts = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw", "Все люди рождаются свободными и равными в своем достоинстве",
        "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である", "q8ZxV0pLk3Jt9WmYc2RbN7fHs5GdQ1uEaTiXoP6vKz4wMyB", "xqz vkjw pqxz jjvk wqzx kzvq xjqp zzkw",
    ]
    more = spark.createDataFrame([(10**6 + n, text, "de", "x", len(text)) for n, text in enumerate(texts)], docs.schema)
    kept = corpus_pipeline.drop_unclear_language(spark, docs.union(more), sf01)
    assert kept.where("doc_id >= 1000000").count() == 0 and kept.count() > 0.98 * docs.count()


def test_a_rare_language_changes_no_other_verdict(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: one Icelandic text, and one of random characters.
    rare, noise = (10**6, "Hver maður er borinn frjáls og jafn öðrum að virðingu og réttindum", "is"), (10**6 + 1, "xqz vkjw pqxz jjvk wqzx kzvq xjqp zzkw", "is")
    table = docs.union(spark.createDataFrame([rare, noise], docs.schema)).selectExpr("doc_id id", "text", "lang declared", "null host", "null suffix", "lang row")
    found = []
    for learnt in (docs, docs.union(spark.createDataFrame([rare], docs.schema))):
        model = learn_languages(learnt)
        assert np.isfinite(model.least).all()
        found.append({r.id: (r.recognised, r.row) for r in identify_languages(table, model, carried="row").collect()})
    changed = [k for k in found[0] if found[0][k] != found[1][k]]
    assert changed == [10**6] and found[1][10**6] == (True, "is") and not found[1][10**6 + 1][0]


def test_work_grows_with_the_number_of_languages(spark):
    """No more than in proportion: probabilities are computed once for each language."""
    rng, took = np.random.default_rng(1), []
    words = ["".join(map(chr, row)) for row in rng.integers(97, 123, (2000, 12))]
    table = spark.createDataFrame([(n, w, None, None, None) for n, w in enumerate(words)], "id long, text string, declared string, host string, suffix string")
    for size in (4, 80):
        model = learn_languages(spark.createDataFrame([(w, f"l{n % size:02}") for n, w in enumerate(words)], "text string, lang string"))
        identify_languages(table, model).collect()
        began = time.monotonic()
        assert len(identify_languages(table, model).collect()) == 2000
        took.append(time.monotonic() - began)
    assert took[1] < 20 * took[0]


def test_long_texts_and_clashing_columns(spark):
    rows = [(1, "the cat and the hat " * 50_000, "en", "a", "b", 1.0), (2, "der hund und die katze", None, "a", "b", 2.0)]
    table = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string, confidence double")
    model = learn_languages(spark.createDataFrame([("the cat and the hat", "en"), ("der hund und die katze", "de")], "text string, lang string"))
    assert {r.id: r.language for r in identify_languages(table, model).collect()} == {1: "en", 2: "de"}


def test_stages_take_empty_tables(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf01).count() == 0


def test_rows_are_judged_by_themselves_whatever_their_doc_id(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf01}/benchmark.parquet").first().text
    text = docs.where("length(text) > 2000").orderBy("doc_id").first().text
    rows = [(7, text, "en", "x", 1), (7, text, "en", "x", 1), (None, text, "en", "x", 1), (8, benchmark, "en", "x", 1), (8, "a clean row", "en", "x", 1), (None, benchmark, "en", "x", 1)]
    table = spark.createDataFrame(rows, docs.schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, table.where(F.col("text") == text), sf01).collect()
    assert [r.doc_id for r in kept] == [7]
    kept = corpus_pipeline.drop_contaminated(spark, table.where(F.col("text") != text), sf01).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(8, "a clean row")]
