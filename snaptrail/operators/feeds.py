"""Quality and delivery reports over delivered extracts, before any of them is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.naming import col


def key_quality_report(feed_table: DataFrame, key: str, file_col: str = "file_name", date_col: str = "feed_date") -> DataFrame:
    """Per delivered file: rows, NULL keys, distinct keys, duplicated keys and repeated rows.

    One row per file; its ``feed_date`` is the greatest one its rows carry (a file describes
    one date, so normally the only one). ``n_repeated`` is the row count minus the number of
    distinct rows. Both counts come from aggregations with map-side partial combine (one over
    the key column, one over whole rows), so a very large file needs no single task.
    """
    per_key = feed_table.groupBy(col(file_col), col(key)).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(col(date_col)).alias("_date")
    )
    keys = per_key.groupBy(col(file_col)).agg(
        F.max("_date").alias(date_col),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(col(key).isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("n_null_key"),
        F.count_if(col(key).isNotNull()).cast("bigint").alias("n_keys"),
        F.count_if(col(key).isNotNull() & (F.col("_rows") > 1)).cast("bigint").alias("n_dup_keys"),
    )
    distinct_rows = (
        feed_table.groupBy(*[col(c) for c in feed_table.columns])
        .agg(F.lit(1).alias("_one"))
        .groupBy(col(file_col))
        .agg(F.count(F.lit(1)).cast("bigint").alias("_distinct"))
    )
    return keys.join(distinct_rows, file_col).select(
        file_col, date_col, "n_rows", "n_null_key", "n_keys", "n_dup_keys",
        (F.col("n_rows") - F.col("_distinct")).alias("n_repeated"),
    )


def approx_distinct_keys(feed_table: DataFrame, key: str, file_col: str = "file_name", rsd: float = 0.01) -> DataFrame:
    """Per file, a HyperLogLog++ estimate of distinct non-NULL keys (relative error ``rsd``)."""
    return feed_table.groupBy(col(file_col)).agg(F.approx_count_distinct(col(key), rsd).cast("bigint").alias("approx_keys"))


def value_fingerprint(columns, types, seed: int | None = None) -> Column:
    """A 64-bit fingerprint of values that tells NULL from empty and keeps array positions; each ``seed`` gives another.

    Each value is hashed together with its NULL flag; an array contributes its size and its
    elements with their NULL flags, so ``[a, NULL]`` and ``[NULL, a]`` differ.
    """
    parts = [] if seed is None else [F.lit(seed)]
    for c in columns:
        v = col(c)
        parts.append(v.isNull())
        dtype = types[c]
        if isinstance(dtype, T.ArrayType):
            parts.append(F.size(v))
            parts.append(F.transform(v, lambda x: F.struct(x.isNull().alias("n"), x.alias("v"))))
        else:
            parts.append(v)
    return F.xxhash64(*parts)


def changed_share_per_date(
    feed_table: DataFrame, plan: DataFrame, key: str, tracked, date_col: str = "feed_date", file_col: str = "file_name"
) -> DataFrame:
    """Per date after the first, the share of continuing keys whose tracked values changed.

    ``plan`` lists the file that counts for each date (``feed_date``, ``file_name``). A key
    continues when it appears exactly once in both that file and the previous date's file.
    Rows are compared through a 64-bit fingerprint of their tracked values, so the result is
    an estimate whose only error is a fingerprint collision.
    """
    types = {f.name: f.dataType for f in feed_table.schema.fields}
    counted = feed_table.join(plan.select(date_col, file_col), [date_col, file_col], "left_semi")
    per_key = counted.where(col(key).isNotNull()).groupBy(date_col, key).agg(
        F.count(F.lit(1)).alias("_n"), F.first(value_fingerprint(tracked, types)).alias("_fp")
    ).where(F.col("_n") == 1)
    # One row per date, so numbering them takes no more than one small task.
    dates = plan.select(date_col).distinct().withColumn("_i", F.row_number().over(Window.orderBy(date_col)))
    indexed = per_key.join(dates, date_col)
    prev = indexed.select(F.col(key), (F.col("_i") + 1).alias("_i"), F.col("_fp").alias("_prev_fp"))
    pairs = indexed.join(prev, [key, "_i"])
    return pairs.groupBy(date_col).agg(
        (F.count_if(F.col("_fp") != F.col("_prev_fp")) / F.count(F.lit(1))).alias("changed_share")
    )


def orphans(child: DataFrame, parent_keys: DataFrame, on, count_name: str = "n_rows") -> DataFrame:
    """Child rows whose ``on`` columns match no parent row (a NULL never matches), counted per
    distinct ``on`` value with repeats included."""
    present = reduce(lambda a, b: a & b, [col(c).isNotNull() for c in on])
    p = parent_keys.select(*[col(c) for c in on]).where(present).distinct()
    unmatched = child.where(~present).unionByName(child.where(present).join(p, list(on), "left_anti"))
    return unmatched.groupBy(*[col(c) for c in on]).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
