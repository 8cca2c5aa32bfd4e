"""Jobs that answer questions about staff over time and check deliveries: periods, sketches, keys, a copied state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.jobs.streams import table_stream
from snaptrail.operators import keys, periods, sketches
from snaptrail.sinks.tables import checkpoint_root, fresh_database, new_table_name
from snaptrail.sources.extracts import files_that_count, read_table
from snaptrail.streaming.current_state import current_rows, follow_history


def assignment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project assignment with every company, department and pay its employee had while it lasted."""
    rows = read_table(spark, data_dir, "assign_feed").where("eid is not null and since is not null")
    lasted = rows.groupBy("eid", "proj_code", "since").agg(F.max("feed_date").alias("last_seen")).withColumn("first", F.col("since").cast("string"))
    found = periods.overlapping_versions(lasted, read_table(spark, data_dir, "staff_history"), "eid", "first", "last_seen", ["org_code", "dept", "pay_cents"])
    return found.select("eid", "proj_code", "since", "last_seen", "org_code", "dept", "pay_cents", "valid_from", "valid_to")


def staff_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's unbroken periods in one company and department."""
    return periods.merged_periods(read_table(spark, data_dir, "staff_history"), "eid", ["org_code", "dept"])


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Writes summaries to a new table and reads them back, as a later job would."""
    table = new_table_name(fresh_database(spark, name), name)
    rows.write.saveAsTable(table)
    return spark.table(table)


def staff_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two staff extracts, estimates of the employees gained and lost, from stored sketches."""
    return sketches.estimated_key_changes(stored(spark, sketches.key_sketches(read_table(spark, data_dir, "staff_feed"), "eid"), "key_sketches"))


def company_pay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay quantiles of every company and extract, next to the median of all its earlier extracts."""
    counting = files_that_count(read_table(spark, data_dir, "feed_files"), "staff").select("feed_date", "file_name")
    rows = read_table(spark, data_dir, "staff_feed").drop("feed_date").join(F.broadcast(counting), "file_name")
    found = sketches.quantile_drift(stored(spark, sketches.quantile_sketches(rows, "pay_cents", "org_code"), "pay_sketches"), "org_code")
    return found.withColumnRenamed("n", "n_paid")


def assignment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns could be the key of each assignment extract."""
    return keys.minimal_keys(read_table(spark, data_dir, "assign_feed"), ["eid", "proj_code", "role", "alloc_pct", "since"], "file_name")


def staff_followed_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current staff table as kept elsewhere, from the stream of history rows."""
    database, stream = fresh_database(spark, "staff_followed"), table_stream(spark, data_dir, "staff_history")
    changes = new_table_name(database, "changes")
    follow_history(stream, "eid", changes, f"{checkpoint_root(spark)}/{database}/changes")
    return current_rows(spark, changes, stream.schema)
