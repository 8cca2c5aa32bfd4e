"""Looking after a history table: its sizes, trends and point-in-time values, trimming and erasure.

Rows are first reduced to one row per key and load date, so the windows below see at most one row
per date, however many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.naming import col
from snaptrail.operators.history import latest_dates
from snaptrail.operators.views import unmatched_rows
from snaptrail.spec import DELETED, REC_EFF_DT, ROW_OPERN

MOVES = ("n_joined", "n_moved_in", "n_left", "n_moved_out")


def partition_sizes(history: DataFrame, key: str) -> DataFrame:
    """Per load date: rows, rows without a key, distinct keys, and the most rows that share one key."""
    per_key = history.groupBy(REC_EFF_DT, col(key)).agg(F.count(F.lit(1)).alias("_n"))
    keyed = col(key).isNotNull()
    return per_key.groupBy(REC_EFF_DT).agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_n"))), F.lit(0)).alias("n_null_key"),
        F.count_if(keyed).alias("n_keys"),
        F.coalesce(F.max(F.when(keyed, F.col("_n"))), F.lit(0)).alias("max_key_rows"),
    )


def headcount_trend(history: DataFrame, key: str, group: str) -> DataFrame:
    """Per load date and group: its keys, and how many joined, left or changed groups since the load before.

    A key's state only changes on its own load dates, so moves are found there and added up to
    headcounts, which then hold until the group's next move. NULL is a group like any other.
    """
    keyed = history.where(col(key).isNotNull())
    # One value per load, so the list is small.
    dates = F.array(*(F.lit(r[0]) for r in keyed.select(REC_EFF_DT).distinct().orderBy(REC_EFF_DT).collect())).cast("array<string>")
    states = keyed.groupBy(col(key), REC_EFF_DT).agg(
        F.collect_set(F.struct(col(group).alias("name"))).alias("_all"), F.max(F.col(ROW_OPERN) == DELETED).alias("_gone")
    ).withColumn("_now", F.filter("_all", lambda g: ~F.col("_gone")))
    before = F.lag("_now").over(Window.partitionBy(col(key)).orderBy(REC_EFF_DT))
    states = states.withColumn("_was", F.coalesce(before, F.filter("_now", lambda g: F.lit(False))))

    def moves(to: str, since: str, from_nowhere: str, from_elsewhere: str):
        kind = F.when(F.size(since) == 0, from_nowhere).otherwise(from_elsewhere)
        return F.transform(F.array_except(to, since), lambda g: F.struct(g["name"].alias("_group"), kind.alias("_kind")))

    moved = states.select(REC_EFF_DT, F.inline(F.concat(moves("_now", "_was", *MOVES[:2]), moves("_was", "_now", *MOVES[2:]))))
    counts = moved.groupBy("_group", REC_EFF_DT).agg(*(F.count_if(F.col("_kind") == kind).alias(kind) for kind in MOVES))
    in_order = Window.partitionBy("_group").orderBy(REC_EFF_DT)
    net = F.col("n_joined") + F.col("n_moved_in") - F.col("n_left") - F.col("n_moved_out")
    held = counts.withColumn("headcount", F.sum(net).over(in_order)).withColumn("_next", F.lead(REC_EFF_DT).over(in_order))
    until_next = F.filter(dates, lambda d: (d >= F.col(REC_EFF_DT)) & (F.col("_next").isNull() | (d < F.col("_next"))))
    every_date = held.select("*", F.explode(until_next).alias("_date"))
    on_date = [F.when(F.col("_date") == F.col(REC_EFF_DT), F.col(kind)).otherwise(0).alias(kind) for kind in MOVES]
    return every_date.where((F.col("headcount") > 0) | (F.col("_date") == F.col(REC_EFF_DT))).select(
        F.col("_date").alias(REC_EFF_DT), F.col("_group").alias(group), "headcount", *on_date
    )


def values_at(facts: DataFrame, history: DataFrame, key: str, on: str, columns) -> DataFrame:
    """Every distinct row of ``facts`` with the ``columns`` that its key had on the fact's date ``on``.

    They come from the key's latest load date not after that date, one row per distinct version.
    Without such a date, after a deletion, or if key or date are NULL, they are NULL.
    """
    facts = facts.distinct()
    day = col(on).cast("string")
    asked = facts.select(col(key), day.alias("_on")).where(col(key).isNotNull() & F.col("_on").isNotNull()).distinct()
    keyed = history.where(col(key).isNotNull())
    known = keyed.groupBy(col(key), REC_EFF_DT).agg(F.max(F.col(ROW_OPERN) == DELETED).alias("_gone"))
    timeline = known.select(col(key), F.col(REC_EFF_DT).alias("_on"), F.lit(0).alias("_asks"), F.struct(REC_EFF_DT, "_gone").alias("_state")).unionByName(
        asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(col(key)).orderBy("_on", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    states = timeline.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where((F.col("_asks") == 1) & ~F.col("_state._gone"))
    versions = keyed.select(col(key), REC_EFF_DT, *map(col, columns)).distinct()
    found = states.select(col(key), "_on", f"_state.{REC_EFF_DT}").join(versions, [key, REC_EFF_DT])
    return facts.withColumn("_on", day).join(found, [key, "_on"], "left").select(*map(col, facts.columns), *map(col, columns), REC_EFF_DT)


def split_at_cutoff(history: DataFrame, key: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """The rows still needed to tell the table's state at ``cutoff`` or later, and all others."""
    old, keyed = history.where(F.col(REC_EFF_DT) <= cutoff), [key, REC_EFF_DT]
    in_force = latest_dates(old.where(col(key).isNotNull()), [key]).where("_last_has_d = 0").select(col(key), F.col("_last_date").alias(REC_EFF_DT))
    kept = old.join(in_force, keyed, "left_semi").select(*map(col, history.columns))
    return history.where(F.col(REC_EFF_DT) > cutoff).unionByName(kept), unmatched_rows(old, in_force, keyed).select(*map(col, history.columns))


def erase_leavers(history: DataFrame, key: str, left_by: str, personal) -> DataFrame:
    """All rows, with the ``personal`` columns NULL for keys deleted for good not after ``left_by``."""
    keyed = history.where(col(key).isNotNull())
    leavers = latest_dates(keyed, [key]).where((F.col("_last_has_d") == 1) & (F.col("_last_date") <= left_by)).select(col(key), F.lit(True).alias("_left"))
    marked = keyed.join(leavers, key, "left")
    shown = [F.when(F.col("_left").isNull(), col(c)).alias(c) if c in personal else col(c) for c in history.columns]
    return marked.select(*shown).unionByName(history.where(col(key).isNull()))
