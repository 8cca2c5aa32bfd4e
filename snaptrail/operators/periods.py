"""Validity periods of history versions: joined with other periods, and merged where nothing of interest changed.

Dates are ISO strings. A version is valid from its date up to, but not on, the next date of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.naming import col
from snaptrail.spec import DELETED, REC_EFF_DT, ROW_OPERN


def _key_dates(history: DataFrame, key: str) -> DataFrame:
    """Per key and date of change: its place among the key's dates, the next date, and whether the key was deleted."""
    gone = F.max(F.col(ROW_OPERN) == DELETED).alias("gone")
    own = Window.partitionBy(col(key)).orderBy(REC_EFF_DT)
    dates = history.where(col(key).isNotNull()).groupBy(col(key), REC_EFF_DT).agg(gone)
    return dates.select("*", F.row_number().over(own).alias("place"), F.lead(REC_EFF_DT).over(own).alias("valid_to"))


def merged_periods(history: DataFrame, key: str, columns) -> DataFrame:
    """``key, columns, valid_from, valid_to``: the unbroken periods in which a key held some values.

    Other changes start no new period; a deletion, or a date without these values, ends one. NULL is a
    value. ``valid_to`` is the next date on which the key no longer holds them, NULL if there is none.
    """
    held = history.where(col(key).isNotNull()).select(col(key), *map(col, columns), REC_EFF_DT).distinct()
    placed = held.join(_key_dates(history, key).where(~F.col("gone")), [key, REC_EFF_DT])
    # Within an unbroken period, the place among all dates and among those with the values grow alike.
    period = F.col("place") - F.row_number().over(Window.partitionBy(col(key), *map(col, columns)).orderBy(REC_EFF_DT))
    merged = placed.withColumn("_period", period).groupBy(col(key), *map(col, columns), "_period")
    ends = F.max(F.struct("place", "valid_to")).getField("valid_to")
    return merged.agg(F.min(REC_EFF_DT).alias("valid_from"), ends.alias("valid_to")).drop("_period")


def _month(date: Column) -> Column:
    return F.substring(date, 1, 4).cast("int") * 12 + F.substring(date, 6, 2).cast("int")


def overlapping_versions(spans: DataFrame, history: DataFrame, key: str, first: str, last: str, columns) -> DataFrame:
    """Every span with each distinct version of its key that was valid during it.

    ``spans`` has the key and two ISO dates, both included. The versions' ``columns``, ``valid_from`` and
    ``valid_to`` are added. Both sides are dealt over the quarters they touch and joined on key and quarter,
    so a key with very many rows is spread over tasks; a pair is reported in the first quarter it shares.
    """
    live = history.where(F.col(ROW_OPERN) != DELETED).select(col(key), *map(col, columns), REC_EFF_DT).distinct()
    versions = live.join(_key_dates(history, key).select(col(key), REC_EFF_DT, "valid_to"), [key, REC_EFF_DT]).withColumnRenamed(REC_EFF_DT, "valid_from")
    quarter = lambda date: F.floor(_month(date) / 3)
    latest = spans.agg(F.max(col(last))).first()[0]
    if latest is None:
        return spans.join(versions, key).where(F.lit(False))
    dealt = lambda rows, a, b: rows.withColumn("_from", quarter(a)).withColumn("_quarter", F.explode(F.sequence("_from", F.greatest("_from", quarter(b)))))
    left = dealt(spans.where(col(first) <= col(last)), col(first), col(last)).withColumnRenamed("_from", "_since")
    right = dealt(versions.where(F.col("valid_from") <= latest), F.col("valid_from"), F.least(F.coalesce("valid_to", F.lit(latest)), F.lit(latest)))
    shared = (F.col("valid_from") <= col(last)) & (F.col("valid_to").isNull() | (F.col("valid_to") > col(first)))
    joined = left.join(right, [key, "_quarter"]).where(shared & (F.col("_quarter") == F.greatest("_since", "_from")))
    return joined.drop("_quarter", "_since", "_from")
