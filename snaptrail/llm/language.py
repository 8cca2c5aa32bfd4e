"""Language of pages and documents by fusing several kinds of evidence.

The text's groups of three bytes give a likelihood for each language. The declared language is
one more witness that is often, not always, right. Where the row comes from gives the prior: the
languages of its host, smoothed by those of the hosts with the same address suffix, which are
smoothed by those of all rows. These counts are grouped sums over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.storage import stored
from snaptrail.llm.words import NONSPACE, WordSlice, word_slices

GRAM_BITS = 16
#: Share of a language's groups of bytes that its learnt texts don't hold, whatever their number.
UNSEEN = 0.015
#: A text counts as this many independent groups of bytes at most, as its groups depend on each other.
MOST_EVIDENCE = 60
#: From so many texts of a language, its usual likelihoods can be told.
MANY = 40
#: A text is like those of a language if its groups' mean log-likelihood is at most so far below the median of texts
#: kept apart in learning; the second is divided by the root of the number of groups, as short texts vary more.
MARGIN, SHORT_MARGIN = 3.6, 10.0
#: How often a declared language is right, and how many rows of a wider level weigh as much as a host's own.
DECLARED_RIGHT, SMOOTHING = 0.9, 20.0


def _grams(words: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all groups of three bytes that hold no white space, and the text of each."""
    data = words.data.astype(np.uint32)
    owner = np.repeat(np.arange(len(words.starts)), words.ends - words.starts)
    letters = data[words.data != 32]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    whole = np.flatnonzero(owner[2:] == owner[:-2])
    codes = letters[whole] | letters[whole + 1] << 8 | letters[whole + 2] << 16
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    return ((codes * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64), text[owner[whole]]


def _shares(texts: pa.ChunkedArray) -> np.ndarray:
    """The logarithm of each group's share. Among many texts, groups that a single one holds don't count: they tell of it, not of its language."""
    counts, holders = np.zeros((2, 1 << GRAM_BITS))
    for words in word_slices(texts, NONSPACE):
        slots, text = _grams(words)
        counts += np.bincount(slots, minlength=len(counts))
        holders += np.bincount(np.unique(text << GRAM_BITS | slots) & (len(counts) - 1), minlength=len(counts))
    counts = np.where(holders > (len(texts) >= MANY), counts, 0)
    return np.log((1 - UNSEEN) * counts / max(counts.sum(), 1) + UNSEEN / len(counts))


def _learned(rows: pa.Table) -> pa.Table:
    """What one language's texts tell: each group's share, and the least mean of its logarithm that a text of the language should have.

    Every fifth text is first kept apart to find that mean; too few texts set no bound of their own.
    """
    least = np.nan
    if len(rows) >= MANY:
        apart, means = np.arange(len(rows)) % 5 == 4, []
        chances = _shares(rows["text"].filter(pa.array(~apart)))
        for words in word_slices(rows["text"].filter(pa.array(apart)), NONSPACE):
            slots, text = _grams(words)
            sizes = np.bincount(text, minlength=len(words.counts))
            means.extend((np.bincount(text, chances[slots], len(sizes))[sizes > 0] / sizes[sizes > 0]).tolist())
        least = float(np.median(means)) - MARGIN if means else least
    return pa.table({"lang": rows["lang"][:1], "chances": pa.array([_shares(rows["text"]).astype("<f4").tobytes()], pa.binary()), "least": [least]})


class LanguageModel:
    """For each language, how likely each group of bytes is. Languages with too few texts have the median bound of the others."""

    def __init__(self, learned: pa.Table):
        self.languages = learned["lang"].to_pylist()
        self.chances = [np.frombuffer(x, "<f4") for x in learned["chances"].to_pylist()]
        bounds = learned["least"].to_numpy()
        usual = np.median(bounds[~np.isnan(bounds)]) if (~np.isnan(bounds)).any() else -np.inf
        self.least = np.where(np.isnan(bounds), usual, bounds)

    def likelihoods(self, words: WordSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-likelihoods, a row for each text; whether there was anything to go by; and whether the text is like those of any language."""
        slots, text = _grams(words)
        out = np.zeros((len(words.counts), len(self.languages)))
        sizes = np.bincount(text, minlength=len(out))
        for number, chances in enumerate(self.chances):
            out[:, number] = np.bincount(text, chances[slots], len(out))
        some, sizes = sizes > 0, np.maximum(sizes, 1)[:, None]
        like = (out / sizes >= self.least - SHORT_MARGIN / np.sqrt(sizes)).any(1)
        return out * (np.minimum(sizes, MOST_EVIDENCE) / sizes), some, like

    def declared(self, names: pa.Array) -> np.ndarray:
        """What a declared language adds to the log-likelihoods; nothing if the model doesn't know it."""
        number = pa.compute.index_in(names, pa.array(self.languages, pa.string())).fill_null(-1).to_numpy(zero_copy_only=False)
        out = np.zeros((len(number), len(self.languages)))
        known = np.flatnonzero(number >= 0)
        out[known] = np.log(max((1 - DECLARED_RIGHT) / max(len(self.languages) - 1, 1), 1e-9))
        out[known, number[known]] = np.log(DECLARED_RIGHT)
        return out


def learn_languages(labelled: DataFrame, rows_per_language: int = 500) -> LanguageModel:
    """Learns every language of ``labelled(text, lang)``: of each so many distinct texts, those with the lowest hashes.

    Only texts with a hash below a bound, which some more than that are expected to pass, are sent on. The table
    of bounds is broadcast: it has a row for each language, for which the model holds a far larger table anyway.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.lower("lang").alias("lang")).where("text is not null and lang != ''")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    share = (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("size")
    near = labelled.join(F.broadcast(sizes), "lang").where(share <= 4 * rows_per_language).groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.any_value("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    sample = near.withColumn("place", place).where(F.col("place") <= rows_per_language)
    return LanguageModel(sample.groupBy("lang").applyInArrow(_learned, "lang string, chances binary, least double").toArrow().sort_by("lang"))


def _level(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Summed probabilities of every language for each value of ``keys``."""
    return rows.groupBy(*keys).agg(F.array(*(F.sum(F.col("chance")[k]) for k in range(size))).alias("counts"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _smoothed(level: DataFrame, wider: Column, name: str) -> DataFrame:
    """Replaces ``counts`` by shares under ``name``, smoothed by those of the wider level."""
    summed = level.withColumn("total", _total(F.col("counts")))
    return summed.withColumn(name, F.zip_with("counts", wider, lambda own, prior: (own + SMOOTHING * prior) / (F.col("total") + SMOOTHING))).drop("total", "counts")


def identify_languages(rows: DataFrame, model: LanguageModel, carried: str | None = None) -> DataFrame:
    """``(id, language, confidence, has_text, recognised)`` for every row of ``rows(id, text, declared, host, suffix)``.

    ``language`` is the likeliest of the model's languages and ``confidence`` its probability.
    A null text, or one without a group of three characters, is judged by the other evidence and
    has ``has_text`` false. ``recognised`` is false for a text unlike those of all the model's languages,
    such as one in another language or in none; ``language`` is then only the nearest. Nulls in the other columns count as unknown; a declared language that
    the model doesn't know says nothing. Rows with null or repeated ids each give a row. A model
    without languages gives null. An empty table gives an empty result. Other columns are ignored, but
    ``carried`` may name one to hand through. Memory grows with the longest single text.
    """
    size, more = len(model.languages), [carried] if carried else []
    if not size:
        return rows.select(F.col("id"), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("has_text"), F.lit(False).alias("recognised"), *more)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found, some, like = map(np.concatenate, zip(*(shared.value.likelihoods(words) for words in word_slices(batch["text"], NONSPACE))))
            found += shared.value.declared(batch["declared"])
            found = np.exp(found - found.max(1, keepdims=True))
            values = pa.array((found / found.sum(1, keepdims=True)).ravel())
            lists = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, size, dtype=np.int32), values)
            yield pa.record_batch([batch["id"], batch["host"], batch["suffix"], lists, pa.array(some), pa.array(like), *(batch[c] for c in more)], names=["id", "host", "suffix", "chance", "has_text", "recognised", *more])

    known = lambda name: F.lower(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
    read = rows.select(F.col("id").cast("long"), F.col("text").cast("string"), known("declared"), known("host"), known("suffix"), *more)
    schema = T.StructType.fromDDL("id long, host string, suffix string, chance array<double>, has_text boolean, recognised boolean")
    told = stored(read.mapInArrow(run, T.StructType([*schema.fields, *(read.schema[c] for c in more)])))
    by_host = stored(_level(told, ["suffix", "host"], size))
    again = lambda table: table.withColumn("chance", F.col("counts"))
    by_suffix = _level(again(by_host), ["suffix"], size)
    everything = [n or 0.0 for n in _level(again(by_suffix), [], size).first()["counts"]]
    overall = F.array(*(F.lit((n + 1) / (sum(everything) + size)) for n in everything))
    hosts = stored(_smoothed(by_host.join(_smoothed(by_suffix, overall, "wider"), "suffix"), F.col("wider"), "prior").drop("wider"))
    fused = told.join(hosts, ["suffix", "host"]).withColumn("fused", F.zip_with("chance", "prior", lambda chance, prior: chance * prior))
    best = F.array_max("fused")
    language = F.get(F.array(*map(F.lit, model.languages)), (F.array_position("fused", best) - 1).cast("int"))
    return fused.select("id", language.alias("language"), (best / _total(F.col("fused"))).alias("confidence"), "has_text", "recognised", *more)


def page_evidence(pages: DataFrame) -> DataFrame:
    """The visible text, declared language, host and address suffix of every web page."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    host = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return pages.select(
        F.col("page_id").alias("id"), F.regexp_replace("html", hidden, " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1).alias("declared"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"),
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page, by its text, markup and address."""
    model = learn_languages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", "lang"))
    found = identify_languages(page_evidence(spark.read.parquet(f"{sf_dir}/pages.parquet")), model)
    return found.select(F.col("id").alias("page_id"), "language", "confidence", "has_text")
