"""Questions answered from the history table alone.

History holds one row per key and load date on which the key changed, tagged ``I``, ``U``
or ``D``. The *state* of a key at a date is its rows on its latest load date not after that
date, unless one of them is a deletion. Rows with a NULL key are left out of every state.

Per-key work is done on pre-aggregated data: rows are first reduced to one row per
``(key, date)`` with map-side partial aggregation, so a key with very many rows never has to
be gathered into a single task. Filters on ``rec_eff_dt`` prune history partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.naming import col
from snaptrail.spec import DELETED, INSERTED, REC_EFF_DT, ROW_OPERN, UPDATED


def _keys_present(keys) -> Column:
    return reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys])


def change_counts_per_date(history: DataFrame) -> DataFrame:
    """Per load date, the number of I, U and D rows; every row counted, repeats included."""
    return history.groupBy(REC_EFF_DT).agg(
        *[F.count_if(F.col(ROW_OPERN) == t).cast("bigint").alias(f"n_{t.lower()}") for t in (INSERTED, UPDATED, DELETED)]
    )


def latest_dates(history: DataFrame, keys) -> DataFrame:
    """Per key: its latest date in ``history`` and whether a deletion sits on that date.

    Structs compare field by field, so the greatest ``(date, is_deletion)`` of a key is its
    latest date, flagged when any row of that date is a deletion: one aggregation.
    """
    latest = F.max(F.struct(col(REC_EFF_DT).alias("d"), (F.col(ROW_OPERN) == DELETED).cast("int").alias("x")))
    return history.groupBy(*[col(k) for k in keys]).agg(latest.alias("_last")).select(
        *[col(k) for k in keys], F.col("_last.d").alias("_last_date"), F.col("_last.x").alias("_last_has_d")
    )


def state_at(history: DataFrame, keys, as_of: str | None = None) -> DataFrame:
    """The distinct rows of every live key on its latest date not after ``as_of``.

    Without ``as_of`` the latest date overall is used. Columns are those of ``history``.
    A key whose latest rows include a deletion is absent; exact repeats collapse.
    """
    h = history.where(_keys_present(keys))
    if as_of is not None:
        h = h.where(F.col(REC_EFF_DT) <= as_of)
    live = latest_dates(h, keys).where(F.col("_last_has_d") == 0)
    rows = h.join(
        live.select(*[col(k) for k in keys], F.col("_last_date").alias(REC_EFF_DT)),
        [*keys, REC_EFF_DT],
        "left_semi",
    )
    return rows.select(*[col(c) for c in history.columns]).distinct()


def rebuild_snapshot(history: DataFrame, keys, load_date: str) -> DataFrame:
    """The snapshot as it stood right after the load of ``load_date``.

    Rows changed by that load keep their own tag (``I`` or ``U``); older rows become ``N``.
    """
    state = state_at(history, keys, load_date)
    tag = F.when(F.col(REC_EFF_DT) == load_date, F.col(ROW_OPERN)).otherwise(F.lit("N"))
    return state.select(*[tag.alias(ROW_OPERN) if c == ROW_OPERN else col(c) for c in history.columns])


def validity_ranges(history: DataFrame, keys, valid_from="valid_from", valid_to="valid_to") -> DataFrame:
    """Each distinct inserted or updated version with the date it took effect and the date it
    ended: the next load date of the same key with any tag, or NULL while current."""
    h = history.where(_keys_present(keys))
    dates = h.groupBy(*[col(k) for k in keys], col(REC_EFF_DT)).agg(F.lit(1).alias("_one")).drop("_one")
    nxt = dates.withColumn(
        "_next", F.lead(REC_EFF_DT).over(Window.partitionBy(*[col(k) for k in keys]).orderBy(REC_EFF_DT))
    )
    business = [c for c in history.columns if c not in (ROW_OPERN, REC_EFF_DT)]
    # Exact repeats collapse over every column, the tag included, before the tag is dropped.
    versions = h.where(F.col(ROW_OPERN).isin(INSERTED, UPDATED)).distinct().select(*[col(c) for c in business], col(REC_EFF_DT))
    return versions.join(nxt, [*keys, REC_EFF_DT], "inner").select(
        *[col(c) for c in business], F.col(REC_EFF_DT).alias(valid_from), F.col("_next").alias(valid_to)
    )


def reappearing_keys(history: DataFrame, keys) -> DataFrame:
    """Per key and deletion date, the earliest later date on which the key was inserted again."""
    h = history.where(_keys_present(keys))
    per_day = h.groupBy(*[col(k) for k in keys], col(REC_EFF_DT)).agg(
        F.max((F.col(ROW_OPERN) == DELETED).cast("int")).alias("_d"),
        F.max((F.col(ROW_OPERN) == INSERTED).cast("int")).alias("_i"),
    )
    later = Window.partitionBy(*[col(k) for k in keys]).orderBy(REC_EFF_DT).rowsBetween(1, Window.unboundedFollowing)
    nxt_i = F.min(F.when(F.col("_i") == 1, F.col(REC_EFF_DT))).over(later)
    return (
        per_day.withColumn("returned_on", nxt_i)
        .where((F.col("_d") == 1) & F.col("returned_on").isNotNull())
        .select(*[col(k) for k in keys], F.col(REC_EFF_DT).alias("deleted_on"), "returned_on")
    )


def compare_row_sets(left: DataFrame, right: DataFrame, keys, columns, date_col: str | None = None) -> DataFrame:
    """Per key, how the distinct rows of two sides compare over ``columns`` (keys included).

    One union and two aggregations, both with map-side partial combine: ``in_left`` and
    ``in_right`` tell whether the side has rows for the key, ``same_rows`` whether the two
    sets of distinct rows are equal, and, with ``date_col``, ``left_date`` / ``right_date``
    are each side's greatest date.
    """
    cols = [col(c) for c in columns]
    date = col(date_col) if date_col else F.lit(None).cast("string")
    none = F.lit(None).cast("string")
    sides = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"), date.alias("_ld"), none.alias("_rd")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"), none.alias("_ld"), date.alias("_rd"))
    )
    return _compare_marked(sides, keys, cols)


def _compare_marked(sides: DataFrame, keys, cols) -> DataFrame:
    """The comparison per key of rows that carry the sides they belong to and their dates there."""
    per_row = sides.groupBy(*cols).agg(
        F.max("_l").alias("_l"), F.max("_r").alias("_r"), F.max("_ld").alias("_ld"), F.max("_rd").alias("_rd")
    )
    return per_row.groupBy(*[col(k) for k in keys]).agg(
        (F.max("_l") == 1).alias("in_left"),
        (F.max("_r") == 1).alias("in_right"),
        ((F.min("_l") == 1) & (F.min("_r") == 1)).alias("same_rows"),
        F.max("_ld").alias("left_date"),
        F.max("_rd").alias("right_date"),
    )


def snapshot_history_consistency(snapshot: DataFrame, history: DataFrame, keys) -> DataFrame:
    """Keys on which the snapshot and the latest live history version disagree, with the issue:
    ``missing_in_snapshot``, ``missing_in_history`` or ``values_differ``. ``row_opern`` is
    not compared; rows with NULL keys are left out."""
    compared = [c for c in snapshot.columns if c != ROW_OPERN]
    live = state_at(history, keys).select(*[col(c) for c in compared])
    snap = snapshot.where(_keys_present(keys)).select(*[col(c) for c in compared])
    per_key = compare_row_sets(snap, live, keys, compared)
    issue = (
        F.when(~F.col("in_left"), F.lit("missing_in_snapshot"))
        .when(~F.col("in_right"), F.lit("missing_in_history"))
        .when(~F.col("same_rows"), F.lit("values_differ"))
    )
    return per_key.select(*[col(k) for k in keys], issue.alias("issue")).where(F.col("issue").isNotNull())


def changes_between(history: DataFrame, keys, old_date: str, new_date: str, compared) -> DataFrame:
    """Keys added, removed or changed between the states at two dates.

    ``compared`` are the columns whose row sets decide ``changed``. The state's date on each
    side is reported as ``old_rec_eff_dt`` / ``new_rec_eff_dt`` (NULL when absent). One
    aggregation finds both dates of every key; keys with the same date on both sides did not
    change, so only the rows of the others are compared.
    """
    h = history.where(_keys_present(keys) & (F.col(REC_EFF_DT) <= max(old_date, new_date)))
    seen = F.struct(col(REC_EFF_DT).alias("d"), (F.col(ROW_OPERN) == DELETED).cast("int").alias("x"))
    latest = h.groupBy(*[col(k) for k in keys]).agg(
        *[F.max(F.when(F.col(REC_EFF_DT) <= day, seen)).alias(name) for name, day in (("_o", old_date), ("_n", new_date))]
    )
    live = latest.select(
        *[col(k) for k in keys], *[F.when(F.col(f"{side}.x") == 0, F.col(f"{side}.d")).alias(f"{side}d") for side in ("_o", "_n")]
    ).where(~F.col("_od").eqNullSafe(F.col("_nd")))
    is_old, is_new = (F.col(REC_EFF_DT).eqNullSafe(F.col(day)) for day in ("_od", "_nd"))
    sides = h.join(live, list(keys)).where(is_old | is_new).select(
        *[col(c) for c in (*keys, *compared)],
        is_old.cast("int").alias("_l"), is_new.cast("int").alias("_r"),
        F.when(is_old, F.col("_od")).alias("_ld"), F.when(is_new, F.col("_nd")).alias("_rd"),
    )
    per_key = _compare_marked(sides, keys, [col(c) for c in (*keys, *compared)])
    change = (
        F.when(~F.col("in_left"), F.lit("added"))
        .when(~F.col("in_right"), F.lit("removed"))
        .when(~F.col("same_rows"), F.lit("changed"))
    )
    return per_key.select(
        *[col(k) for k in keys],
        change.alias("change"),
        F.col("left_date").alias("old_rec_eff_dt"),
        F.col("right_date").alias("new_rec_eff_dt"),
    ).where(F.col("change").isNotNull())


def duplicate_keys(table: DataFrame, keys) -> DataFrame:
    """Keys held more than once: row count and distinct row count per key. NULL keys form
    one group of their own, reported when it holds at least two rows."""
    per_row = table.groupBy(*[col(c) for c in table.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*[col(k) for k in keys])
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def partitions_with_repeats(history: DataFrame) -> DataFrame:
    """Load dates whose partition holds some row more than once."""
    per_row = history.groupBy(*[col(c) for c in history.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.where(F.col("_n") > 1).select(REC_EFF_DT).distinct()


__all__ = [
    "change_counts_per_date",
    "changes_between",
    "compare_row_sets",
    "duplicate_keys",
    "latest_dates",
    "partitions_with_repeats",
    "reappearing_keys",
    "rebuild_snapshot",
    "snapshot_history_consistency",
    "state_at",
    "validity_ranges",
]
