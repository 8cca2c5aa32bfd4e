"""Moves the stored tables to new keys when the source renumbers its entities.

Without this, the next extract would delete everyone under the old key and insert them under the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.naming import align_to_table, col
from snaptrail.plans.load import TrackedTable
from snaptrail.sinks.tables import write_history_partition
from snaptrail.spec import LoadRefused, business_schema


def check_renumbering(numbers: DataFrame) -> None:
    """Refuses a list ``(old, new)`` that gives a key two new ones, or two keys the same new one."""
    pairs = numbers.select("old", "new").distinct()
    for given, other in (("old", "new"), ("new", "old")):
        if twice := pairs.groupBy(given).agg(F.count(other).alias("n")).where("n > 1").select(given).take(1):
            raise LoadRefused(f"the list pairs the {given} key {twice[0][0]!r} with more than one {other} key")


def renumbered(rows: DataFrame, key: str, numbers: DataFrame) -> DataFrame:
    """The rows with the new key where the list has one, else the old key in the new one's type; NULL stays NULL."""
    new_type = numbers.schema["new"].dataType
    listed = numbers.select(F.col("old").alias("_old"), F.col("new").alias("_new")).where("_old is not null").distinct()
    key_of = F.coalesce(F.col("_new"), col(key).cast(new_type)).alias(key)
    return rows.join(listed, col(key) == F.col("_old"), "left").select(*[key_of if c == key else col(c) for c in rows.columns])


def renumber_table(spark: SparkSession, old: TrackedTable, new: TrackedTable, numbers: DataFrame) -> TrackedTable:
    """Writes snapshot and history of ``old`` under the new keys into the tables of ``new``."""
    check_renumbering(numbers)
    key, = old.spec.keys
    snapshot = renumbered(old.read_snapshot(spark), key, numbers)
    new.create(spark, business_schema(snapshot.schema))
    align_to_table(snapshot, spark.table(new.snapshot).columns).write.insertInto(new.snapshot, overwrite=True)
    write_history_partition(spark, renumbered(old.read_history(spark), key, numbers).hint("rebalance", "rec_eff_dt"), new.history)
    return new
