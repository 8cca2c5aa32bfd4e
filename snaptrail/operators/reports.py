"""Reports over one load's classification: counts, before/after images and audits.

All of them are aggregations with map-side partial combine or projections of the matched
pairs, so a heavily used grouping value (one company code holding a large share of rows)
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.equality import null_safe_equal
from snaptrail.functions.hashing import hash_of
from snaptrail.functions.naming import col
from snaptrail.functions.text import canonical
from snaptrail.operators.views import matched_pairs, unmatched_rows
from snaptrail.spec import COMPARE_VALUES, REC_EFF_DT, ROW_OPERN, TAGS, ChangeSpec


def _stack(pairs, name_col: str, value_col: str) -> Column:
    """``stack`` of ``(label, expression)`` pairs into two columns."""
    args = ", ".join(f"'{label}', `{expr}`" for label, expr in pairs)
    return F.expr(f"stack({len(pairs)}, {args}) AS (`{name_col}`, `{value_col}`)")


def change_counts_by_tag(classified: DataFrame) -> DataFrame:
    """One row per tag I, U, D, N with the number of classified rows (0 when absent)."""
    sums = classified.agg(
        *[F.count_if(F.col(ROW_OPERN) == t).cast("bigint").alias(f"_n{t}") for t in TAGS]
    )
    return sums.select(_stack([(t, f"_n{t}") for t in TAGS], ROW_OPERN, "n_rows"))


def counts_per_group(classified: DataFrame, group_col: str) -> DataFrame:
    """Rows per tag for each value of ``group_col`` (NULL is its own group)."""
    return classified.groupBy(col(group_col)).agg(
        *[F.count_if(F.col(ROW_OPERN) == t).cast("bigint").alias(f"n_{t.lower()}") for t in TAGS]
    )


def _tracked(stored: DataFrame, spec: ChangeSpec):
    business = spec.business_columns(stored.columns)
    idx = {c: i for i, c in enumerate(business)}
    types = {f.name: f.dataType for f in stored.schema.fields}
    return business, idx, types, spec.tracked_columns(business)


def update_before_after(stored: DataFrame, feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row per updated pair: keys, the stored date, then ``old_<c>`` and ``new_<c>``
    for every tracked column."""
    business, idx, _, tracked = _tracked(stored, spec)
    pairs = matched_pairs(stored, feed, spec).where(~F.col("_same"))
    images = []
    for c in tracked:
        images += [F.col(f"_s{idx[c]}").alias(f"old_{c}"), F.col(f"_f{idx[c]}").alias(f"new_{c}")]
    return pairs.select(
        *[F.col(f"_s{idx[k]}").alias(k) for k in spec.keys], F.col("_sdt").alias(f"old_{REC_EFF_DT}"), *images
    )


def changed_column_counts(stored: DataFrame, feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Per tracked column, the number of updated pairs in which it changed (0 included)."""
    _, idx, types, tracked = _tracked(stored, spec)
    pairs = matched_pairs(stored, feed, spec).where(~F.col("_same"))
    sums = pairs.agg(
        *[
            F.count_if(~null_safe_equal(F.col(f"_s{idx[c]}"), F.col(f"_f{idx[c]}"), types[c]))
            .cast("bigint")
            .alias(f"_c{i}")
            for i, c in enumerate(tracked)
        ]
    )
    return sums.select(_stack([(c, f"_c{i}") for i, c in enumerate(tracked)], "column_name", "n_changed"))


def _differing_columns(idx, types, tracked) -> Column:
    """Names of the tracked columns whose values differ within a pair, in ascending order."""
    names = [
        F.when(~null_safe_equal(F.col(f"_s{idx[c]}"), F.col(f"_f{idx[c]}"), types[c]), F.lit(c))
        for c in tracked
    ]
    return F.array_sort(F.array_compact(F.array(*names)))


def cosmetic_updates(stored: DataFrame, feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Updated pairs whose only differences are in the form of text.

    A pair is cosmetic when its tracked values become equal after Unicode NFC normalisation,
    removal of leading and trailing white space and lower-casing of every text value and
    string array element. The output names the columns that differ exactly.
    """
    _, idx, types, tracked = _tracked(stored, spec)
    pairs = matched_pairs(stored, feed, spec).where(~F.col("_same"))
    cosmetic = reduce(
        lambda a, b: a & b,
        [
            null_safe_equal(
                canonical(F.col(f"_s{idx[c]}"), types[c]), canonical(F.col(f"_f{idx[c]}"), types[c]), types[c]
            )
            for c in tracked
        ],
        F.lit(True),
    )
    return pairs.where(cosmetic).select(
        *[F.col(f"_s{idx[k]}").alias(k) for k in spec.keys], _differing_columns(idx, types, tracked).alias("columns")
    )


def md5_missed_changes(stored: DataFrame, feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Matched pairs whose values differ while their legacy hashes agree.

    These are the changes that the hash comparison misses: a value moved between columns,
    a NULL that became an empty part, or a pipe inside a value.
    """
    by_value = ChangeSpec(spec.keys, spec.ignored, COMPARE_VALUES)
    _, idx, types, tracked = _tracked(stored, spec)
    pairs = matched_pairs(stored, feed, by_value).where(~F.col("_same"))
    s_hash = hash_of((c, F.col(f"_s{idx[c]}"), types[c]) for c in tracked)
    f_hash = hash_of((c, F.col(f"_f{idx[c]}"), types[c]) for c in tracked)
    return pairs.where(s_hash == f_hash).select(
        *[F.col(f"_s{idx[k]}").alias(k) for k in spec.keys],
        F.col("_sdt").alias("stored_rec_eff_dt"),
        s_hash.alias("hash"),
    )


def rekey_candidates(stored: DataFrame, feed: DataFrame, spec: ChangeSpec, old_name="old_", new_name="new_") -> DataFrame:
    """Pairs of a deleted and an inserted row of one load with identical tracked values.

    Such a pair is likely one entity whose key was edited. Only keys are compared to find the
    deleted and inserted rows. The join is on all tracked columns with NULL equal to NULL;
    repeated rows give repeated pairs.
    """
    business = spec.business_columns(stored.columns)
    tracked = spec.tracked_columns(business)
    gone = unmatched_rows(stored.select(*[col(c) for c in business]), feed, spec.keys).select(
        *[col(k).alias(f"{old_name}{k}") for k in spec.keys], *[col(c).alias(f"_d{i}") for i, c in enumerate(tracked)]
    )
    came = unmatched_rows(feed.select(*[col(c) for c in business]), stored, spec.keys).select(
        *[col(k).alias(f"{new_name}{k}") for k in spec.keys], *[col(c).alias(f"_i{i}") for i, c in enumerate(tracked)]
    )
    types = {f.name: f.dataType for f in stored.schema.fields}
    if not tracked:
        raise ValueError("rekey candidates need at least one tracked column")
    cond = reduce(
        lambda a, b: a & b, [null_safe_equal(F.col(f"_d{i}"), F.col(f"_i{i}"), types[c]) for i, c in enumerate(tracked)]
    )
    return gone.join(came, cond, "inner").select(
        *[f"{old_name}{k}" for k in spec.keys], *[f"{new_name}{k}" for k in spec.keys]
    )


__all__ = [
    "change_counts_by_tag",
    "changed_column_counts",
    "cosmetic_updates",
    "counts_per_group",
    "duplicate_key_pairs",
    "md5_missed_changes",
    "rekey_candidates",
    "update_before_after",
]


def duplicate_key_pairs(stored: DataFrame, feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Keys present on both sides whose rows pair more than once.

    A key with m stored and n feed rows yields m times n classified pairs, so duplicated
    keys multiply the next snapshot on every load. The report counts each side with a
    partial aggregation and joins the per-key counts, without producing any pair.
    """
    keys = [col(k) for k in spec.keys]
    present = reduce(lambda a, b: a & b, [k.isNotNull() for k in keys])
    s = stored.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_rows"))
    f = feed.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("feed_rows"))
    return (
        s.join(f, list(spec.keys), "inner")
        .withColumn("pairs", F.col("stored_rows") * F.col("feed_rows"))
        .where(F.col("pairs") > 1)
    )
