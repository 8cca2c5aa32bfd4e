"""Finds the rows in which two copies of a history table differ, mostly from stored digests.

A digest covers the rows of one date whose keys hash into one range: their number and the sums of two
fingerprints of each row. It doesn't depend on the order of rows or their division into files, so two
clusters can compute digests by themselves and exchange only these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.naming import col, q
from snaptrail.operators.feeds import value_fingerprint
from snaptrail.spec import REC_EFF_DT


def _range(key: str, ranges: int):
    return F.pmod(F.xxhash64(col(key)), F.lit(ranges)).cast("int").alias("key_range")


def history_digests(history: DataFrame, key: str, ranges: int = 64) -> DataFrame:
    """``(rec_eff_dt, key_range, n_rows, digest)`` with a pair of sums as ``digest``."""
    types = {f.name: f.dataType for f in history.schema.fields}
    sums = [F.sum(value_fingerprint(history.columns, types, seed).cast("decimal(38,0)")).alias(f"s{seed}") for seed in (1, 2)]
    return history.groupBy(REC_EFF_DT, _range(key, ranges)).agg(F.count("*").alias("n_rows"), *sums).select(REC_EFF_DT, "key_range", "n_rows", F.struct("s1", "s2").alias("digest"))


def differing_parts(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(rec_eff_dt, key_range)`` of digests that one side lacks or that differ.

    Whole dates are compared first; only digests of dates with a difference are compared one by one.
    """
    by_date = lambda digests, side: digests.groupBy(REC_EFF_DT).agg(*(F.sum(c).alias(f"{side}{n}") for n, c in enumerate(("n_rows", "digest.s1", "digest.s2"))))
    same = F.struct("l0", "l1", "l2") == F.struct("r0", "r1", "r2")
    dates = by_date(left, "l").join(by_date(right, "r"), REC_EFF_DT, "full").where(~same).select(REC_EFF_DT)
    digests = left.join(dates, REC_EFF_DT, "left_semi").union(right.join(dates, REC_EFF_DT, "left_semi"))
    counted = digests.groupBy(REC_EFF_DT, "key_range", "n_rows", "digest").agg(F.count("*").alias("sides"))
    return counted.where("sides = 1").select(REC_EFF_DT, "key_range").distinct()


def differing_rows(original: DataFrame, copy: DataFrame, parts: DataFrame, key: str, ranges: int = 64) -> DataFrame:
    """Distinct rows that the two tables hold a different number of times, with both numbers.

    Only rows in ``parts`` are compared. Their dates are few, and known, so that other partitions aren't read.
    """
    dates = [r[0] for r in parts.select(REC_EFF_DT).distinct().collect()]
    columns = [q(c) for c in original.columns]
    sides = []
    for rows, held in ((original, (1, 0)), (copy, (0, 1))):
        near = rows.where(F.col(REC_EFF_DT).isin(dates)).select("*", _range(key, ranges)).join(parts, [REC_EFF_DT, "key_range"], "left_semi")
        sides.append(near.select(*columns, F.lit(held[0]).alias("_a"), F.lit(held[1]).alias("_b")))
    counted = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_a").alias("n_original"), F.sum("_b").alias("n_copy"))
    return counted.where("n_original != n_copy")
