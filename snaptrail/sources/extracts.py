"""Reading delivered extracts and the delivery log.

Feed tables such as ``staff_feed`` hold many delivered files; ``feed_date`` and ``file_name``
form the delivery envelope and every other column is the extract's business content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.functions.naming import col

ENVELOPE_COLUMNS = ("feed_date", "file_name")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def business_columns(feed_table: DataFrame) -> list[str]:
    """The extract's own columns: everything but the delivery envelope, in table order."""
    return [c for c in feed_table.columns if c not in ENVELOPE_COLUMNS]


def extract(feed_table: DataFrame, file_name: str, columns=None) -> DataFrame:
    """The rows of one delivered file, restricted to its business columns."""
    cols = list(columns) if columns is not None else business_columns(feed_table)
    return feed_table.where(F.col("file_name") == file_name).select(*[col(c) for c in cols])


def files_that_count(feed_files: DataFrame, entity: str | None = None) -> DataFrame:
    """Per ``(entity, feed_date)``, the file with the latest ``landed_at``, the number of
    files delivered, and whether its first file landed after a later date's file.

    A corrected file for a date replaces the earlier one, so the latest landing counts.
    """
    ff = feed_files if entity is None else feed_files.where(F.col("entity") == entity)
    per_date = Window.partitionBy("entity", "feed_date")
    ranked = ff.select(
        "entity",
        "feed_date",
        "file_name",
        "landed_at",
        F.count(F.lit(1)).over(per_date).alias("n_files"),
        F.min("landed_at").over(per_date).alias("first_landed"),
        F.row_number().over(per_date.orderBy(F.col("landed_at").desc(), F.col("file_name").desc())).alias("_rank"),
    ).where(F.col("_rank") == 1)
    # Late: some file of the same entity with a later feed_date landed before this date's first file.
    later_dates = Window.partitionBy("entity").orderBy("feed_date").rowsBetween(1, Window.unboundedFollowing)
    return ranked.select(
        "entity",
        "feed_date",
        "file_name",
        "n_files",
        F.coalesce(F.min("first_landed").over(later_dates) < F.col("first_landed"), F.lit(False)).alias("late"),
        "landed_at",
    )


def load_plan(feed_files: DataFrame, entity: str) -> list[tuple[str, str]]:
    """``(feed_date, file_name)`` of the file that counts for each date, ascending by date.

    The delivery log holds one row per delivered file, so this list is small; loads of one
    table must run one date after another, which is why the plan is brought to the driver.
    """
    rows = files_that_count(feed_files, entity).select("feed_date", "file_name").orderBy("feed_date").collect()
    return [(r.feed_date, r.file_name) for r in rows]
