"""A guard against incomplete extracts.

A key that an extract lacks counts as deleted, so a file that was cut short would delete everyone
it lost. The guard compares the keys before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.naming import col
from snaptrail.plans.load import LoadResult, TrackedTable, load
from snaptrail.spec import LoadRefused


def count_missing_keys(stored: DataFrame, feed: DataFrame, keys) -> tuple[int, int]:
    """How many distinct keys are stored, and how many of them the feed lacks.

    Keys with a NULL don't count. Only key columns are read, and repeated keys are reduced before
    the shuffle.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    sides = [
        rows.select(*[col(k).alias(n) for k, n in zip(keys, names)], F.lit(is_stored).alias("_stored"), F.lit(not is_stored).alias("_fed"))
        for rows, is_stored in ((stored, True), (feed, False))
    ]
    per_key = sides[0].union(sides[1]).dropna(subset=names).groupBy(*names).agg(F.max("_stored").alias("_stored"), F.max("_fed").alias("_fed"))
    row = per_key.where("_stored").agg(F.count("*"), F.count_if(~F.col("_fed"))).first()
    return row[0], row[1]


def guarded_load(spark: SparkSession, table: TrackedTable, feed: DataFrame, run_date: str, max_missing_percent: int = 5, **kw) -> LoadResult:
    """:func:`load`, refused when the feed lacks more than ``max_missing_percent`` of the stored keys."""
    n_stored, n_missing = count_missing_keys(table.read_snapshot(spark), feed, table.spec.keys)
    if 100 * n_missing > max_missing_percent * n_stored:
        raise LoadRefused(f"the extract lacks {n_missing} of {n_stored} stored keys, more than {max_missing_percent} %")
    return load(spark, table, feed, run_date, **kw)
