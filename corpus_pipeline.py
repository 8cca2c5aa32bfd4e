"""Prepares a corpus for training, in five stages over the documents table.

Toxic documents go, then those without a recognisable language, then all but one of each group of
near-duplicates, then those that hold benchmark passages; the rest is packed into sequences. Each
stage's result is written to the cluster's shared folder and read again by the next.
Every row is judged by itself, whether its doc_id is null or repeated. Of near-duplicates the one with
the smallest doc_id stays; null counts as the largest. Null and empty texts go with the second stage, an
empty table gives an empty result, and whole texts are read, so memory grows with the longest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm import decontaminate, language, packing, simhash, toxicity
from snaptrail.llm.storage import stored

#: Probability from which a document is rejected as toxic, and below which its language is unclear.
TOXIC, UNCLEAR = 0.7, 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), TOXIC)


def drop_unclear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in a recognisable language; the source takes the place of a host."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(F.lit(0).alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit("").alias("suffix"), row)
    found = language.identify_languages(rows, language.learn_languages(docs), carried="row")
    return found.where(F.col("has_text") & F.col("recognised") & (F.col("confidence") >= UNCLEAR)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4,096 tokens."""
    return packing.pack(docs, packing.default_tokenizer(), 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unclear_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
