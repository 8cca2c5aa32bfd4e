"""Small stored summaries of extracts, from which later questions are answered without the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.naming import col

#: Theta sketches keep up to 2**16 hashes: half a megabyte. Of all keys two files have, an estimate of a
#: share s is wrong by about s**0.5 / 256.
KEY_BITS = 16
#: Quantile sketches of this size are wrong by less than half a percent in rank.
QUANTILE_SIZE = 800


def key_sketches(feed_table: DataFrame, key: str, file_col: str = "file_name") -> DataFrame:
    """``(file_name, keys)``: a sketch of every file's distinct keys; a file with only NULL keys has an empty one."""
    return feed_table.groupBy(col(file_col)).agg(F.theta_sketch_agg(col(key), KEY_BITS).alias("keys"))


def estimated_key_changes(sketches: DataFrame, file_col: str = "file_name") -> DataFrame:
    """``(old_file, new_file, n_gained, n_lost)`` for every two files, the smaller name being the old one.

    Names are few, one for each delivery; sketches are fetched by name for every pair.
    """
    old, new = (sketches.select(col(file_col).alias(f"{side}_file"), F.col("keys").alias(f"_{side}")) for side in ("old", "new"))
    names = F.array(*(F.lit(r[0]) for r in sketches.select(file_col).collect())).cast("array<string>")
    pairs = old.withColumn("new_file", F.explode(F.filter(names, lambda name: name > F.col("old_file"))))
    only = lambda a, b: F.theta_sketch_estimate(F.theta_difference(a, b)).cast("bigint")
    return pairs.join(new, "new_file").select("old_file", "new_file", only("_new", "_old").alias("n_gained"), only("_old", "_new").alias("n_lost"))


def quantile_sketches(rows: DataFrame, value: str, group: str, date_col: str = "feed_date") -> DataFrame:
    """``(group, date, n, sketch)`` of every group's non-NULL values on each date."""
    return rows.where(col(value).isNotNull()).groupBy(col(group), col(date_col)).agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint(col(value), QUANTILE_SIZE).alias("sketch"))


def quantile_drift(sketches: DataFrame, group: str, date_col: str = "feed_date", quantiles=(0.1, 0.5, 0.9)) -> DataFrame:
    """The quantiles of every sketch, and the median of all earlier ones of its group, NULL if it has none.

    Sketches of earlier dates are merged; the values themselves aren't read again.
    """
    earlier = sketches.select(col(group).alias("_group"), col(date_col).alias("_date"), F.col("sketch").alias("_earlier"))
    paired = sketches.select(group, date_col).join(earlier, col(group).eqNullSafe(F.col("_group")) & (F.col("_date") < col(date_col)))
    before = paired.groupBy(group, date_col).agg(F.kll_merge_agg_bigint("_earlier", QUANTILE_SIZE).alias("_earlier")).withColumnsRenamed({group: "_group", date_col: "_date"})
    joined = sketches.join(before, col(group).eqNullSafe(F.col("_group")) & (F.col("_date") == col(date_col)), "left")
    at = lambda sketch, share: F.kll_sketch_get_quantile_bigint(sketch, F.lit(float(share)))
    return joined.select(group, date_col, "n", *(at("sketch", p).alias(f"p{round(100 * p)}") for p in quantiles), F.when(F.col("_earlier").isNotNull(), at("_earlier", 0.5)).alias("p50_before"))
