"""The four change classes and the two key joins as standalone operators.

Each one needs only part of :func:`~snaptrail.operators.classify.classify`, so each uses the
cheapest join for its part: an anti join for inserts and deletes (the other side contributes
only its key columns, so Spark can broadcast it when small) and an inner join for updates
and unchanged rows. NULL keys never match; rows with NULL keys bypass the anti joins so they
cannot crowd into the one task that hashes NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.equality import all_equal
from snaptrail.functions.hashing import hash_of
from snaptrail.functions.naming import col
from snaptrail.functions.stamping import stamp_change_metadata
from snaptrail.spec import (
    COMPARE_MD5,
    DELETED,
    INSERTED,
    REC_EFF_DT,
    UNCHANGED,
    UPDATED,
    ChangeSpec,
    check_run_date,
)


def _any_null(df: DataFrame, keys) -> Column:
    return reduce(lambda a, b: a | b, [col(k).isNull() for k in keys])


def unmatched_rows(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` whose key has no equal, non-NULL partner in ``right``.

    The right side contributes each key once: the distinct keys are reduced map-side before
    the shuffle, so a key repeated many times on the right never crowds one task.
    """
    null_key = _any_null(left, keys)
    right_keys = right.select(*[col(k) for k in keys]).where(~_any_null(right, keys)).distinct()
    return left.where(null_key).unionByName(left.where(~null_key).join(right_keys, list(keys), "left_anti"))


def inserted(stored: DataFrame, feed: DataFrame, spec: ChangeSpec, run_date: str) -> DataFrame:
    """Feed rows whose key is not in the stored rows: feed values, ``I``, run date."""
    check_run_date(run_date)
    business = spec.business_columns(stored.columns)
    return stamp_change_metadata(unmatched_rows(feed.select(*[col(c) for c in business]), stored, spec.keys),
                                 INSERTED, run_date)


def deleted(stored: DataFrame, feed: DataFrame, spec: ChangeSpec, run_date: str) -> DataFrame:
    """Stored rows whose key is missing from the feed: last stored values, ``D``, run date."""
    check_run_date(run_date)
    business = spec.business_columns(stored.columns)
    return stamp_change_metadata(unmatched_rows(stored.select(*[col(c) for c in business]), feed, spec.keys),
                                 DELETED, run_date)


def matched_pairs(stored: DataFrame, feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Stored and feed rows sharing a non-NULL key, side by side with a ``_same`` flag.

    Stored columns are named ``_s<i>`` plus ``_sdt`` (stored ``rec_eff_dt``), feed columns
    ``_f<i>``, where ``i`` is the column's position among the stored business columns.
    A key with m stored and n feed rows gives m times n pairs.
    """
    business = spec.business_columns(stored.columns)
    types = {f.name: f.dataType for f in stored.schema.fields}
    s = stored.select(*[col(c).alias(f"_s{i}") for i, c in enumerate(business)], col(REC_EFF_DT).alias("_sdt"))
    f = feed.select(*[col(c).alias(f"_f{i}") for i, c in enumerate(business)])
    idx = {c: i for i, c in enumerate(business)}
    cond = reduce(lambda a, b: a & b, [F.col(f"_s{idx[k]}") == F.col(f"_f{idx[k]}") for k in spec.keys])
    tracked = spec.tracked_columns(business)
    if spec.compare == COMPARE_MD5:
        same = hash_of((c, F.col(f"_s{idx[c]}"), types[c]) for c in tracked) == hash_of(
            (c, F.col(f"_f{idx[c]}"), types[c]) for c in tracked
        )
    else:
        same = all_equal((F.col(f"_s{idx[c]}"), F.col(f"_f{idx[c]}"), types[c]) for c in tracked)
    return s.join(f, cond, "inner").withColumn("_same", same)


def _side(pairs: DataFrame, business, prefix: str) -> DataFrame:
    return pairs.select(*[F.col(f"{prefix}{i}").alias(c) for i, c in enumerate(business)], F.col("_sdt").alias(REC_EFF_DT))


def updated(stored: DataFrame, feed: DataFrame, spec: ChangeSpec, run_date: str) -> DataFrame:
    """Matched pairs whose tracked values differ: feed values, ``U``, run date."""
    check_run_date(run_date)
    business = spec.business_columns(stored.columns)
    pairs = matched_pairs(stored, feed, spec).where(~F.col("_same"))
    return stamp_change_metadata(_side(pairs, business, "_f").drop(REC_EFF_DT), UPDATED, run_date)


def unchanged(stored: DataFrame, feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Matched pairs whose tracked values agree: stored values, ``N``, stored date."""
    business = spec.business_columns(stored.columns)
    pairs = matched_pairs(stored, feed, spec).where(F.col("_same"))
    return stamp_change_metadata(_side(pairs, business, "_s"), UNCHANGED)


def join_matched_keys(stored: DataFrame, feed: DataFrame, spec: ChangeSpec, feed_columns=()) -> DataFrame:
    """One row per matched pair: the keys, the stored ``rec_eff_dt`` as ``stored_rec_eff_dt``,
    the requested feed columns prefixed ``feed_``, and ``same``."""
    business = spec.business_columns(stored.columns)
    idx = {c: i for i, c in enumerate(business)}
    pairs = matched_pairs(stored, feed, spec)
    return pairs.select(
        *[F.col(f"_s{idx[k]}").alias(k) for k in spec.keys],
        F.col("_sdt").alias("stored_rec_eff_dt"),
        *[F.col(f"_f{idx[c]}").alias(f"feed_{c}") for c in feed_columns],
        F.col("_same").alias("same"),
    )


def join_unmatched_keys(stored: DataFrame, feed: DataFrame, spec: ChangeSpec, columns=()) -> DataFrame:
    """Rows of either side without a partner: ``side`` ('stored' or 'feed'), keys, columns."""
    picked = [*spec.keys, *[c for c in columns if c not in spec.keys]]
    lost = unmatched_rows(stored.select(*[col(c) for c in picked]), feed, spec.keys)
    new = unmatched_rows(feed.select(*[col(c) for c in picked]), stored, spec.keys)
    return lost.select(F.lit("stored").alias("side"), "*").unionByName(new.select(F.lit("feed").alias("side"), "*"))
