"""Loads of deliveries that don't describe everyone: extracts without some companies, and change records.

Stored rows that such a delivery says nothing about are set aside before the comparison and stay as they
are, so a missing key still means a deletion for all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.naming import col
from snaptrail.plans.load import LoadResult, TrackedTable, load


def missing_groups(stored: DataFrame, feed: DataFrame, group: str) -> DataFrame:
    """``(_group)``: groups with stored rows of which the extract holds none; NULL is a group."""
    marked = [rows.select(col(group).alias("_group"), F.lit(fed).alias("_fed")) for rows, fed in ((stored, False), (feed, True))]
    return marked[0].union(marked[1]).groupBy("_group").agg(F.max("_fed").alias("_fed")).where("not _fed").select("_group")


def _parted(stored: DataFrame, keys, known: DataFrame, spared) -> tuple[DataFrame, DataFrame]:
    """Stored rows to compare, and those whose key isn't ``known`` and for which ``spared`` holds."""
    names = [f"_k{n}" for n in range(len(keys))]
    listed = known.select(*[col(k).alias(n) for k, n in zip(keys, names)]).dropna().distinct().withColumn("_known", F.lit(True))
    same = F.lit(True)
    for key, name in zip(keys, names):
        same = same & (col(key) == F.col(name))
    marked = stored.join(listed, same, "left")
    aside = F.col("_known").isNull() & spared
    columns = [col(c) for c in stored.columns]
    return marked.where(~aside).select(*columns), marked.where(aside).select(*columns)


def load_partial(spark: SparkSession, table: TrackedTable, feed: DataFrame, run_date: str, group: str, **kw) -> LoadResult:
    """:func:`load` for an extract in which whole groups may be missing: nobody of theirs is deleted.

    Who moved to a group that was delivered is updated as usual. Rows with a NULL key stay with their group.
    """

    def split(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        missing = missing_groups(stored, feed, group).withColumn("_missing", F.lit(True))
        marked = stored.join(missing, col(group).eqNullSafe(F.col("_group")), "left").drop("_group")
        compared, kept = _parted(marked, table.spec.keys, feed, F.col("_missing").isNotNull())
        return compared.drop("_missing"), kept.drop("_missing")

    return load(spark, table, feed, run_date, split=split, **kw)


def latest_records(records: DataFrame, keys, batch: str) -> DataFrame:
    """The distinct records of every key in the latest batch that has it."""
    newest = records.groupBy(*map(col, keys)).agg(F.max(col(batch)).alias(batch))
    return records.join(newest, [*keys, batch], "left_semi").drop(batch).distinct()


def load_change_records(spark: SparkSession, table: TrackedTable, records: DataFrame, run_date: str, deletes: str, **kw) -> LoadResult:
    """:func:`load` for change records: rows with new values, or deletions where the column ``deletes`` is true.

    Keys without records stay as they are; deleting one that isn't stored changes nothing.
    """
    return load(spark, table, records.where(~col(deletes)).drop(deletes), run_date, split=lambda stored: _parted(stored, table.spec.keys, records, F.lit(True)), **kw)
