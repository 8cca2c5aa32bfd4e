"""Reports over delivered files: key quality, delivery order and quick estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptrail.jobs.staff import STAFF_SPEC
from snaptrail.operators.feeds import approx_distinct_keys, changed_share_per_date, key_quality_report
from snaptrail.sources.csv_lines import DIRECTORY_SCHEMA, parse_csv_lines, quarantine_csv_lines, well_formed_csv_lines
from snaptrail.sources.extracts import business_columns, files_that_count, read_table
from snaptrail.sinks.tables import fresh_database, new_table_name


def staff_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered staff file: rows, NULL keys, distinct and duplicated keys, repeated rows."""
    return key_quality_report(read_table(spark, data_dir, "staff_feed"), "eid")


def staff_approx_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered staff file, an estimate of its distinct employees."""
    return approx_distinct_keys(read_table(spark, data_dir, "staff_feed"), "eid")


def staff_changed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the estimated share of continuing employees whose tracked values changed."""
    feeds = read_table(spark, data_dir, "staff_feed")
    plan = files_that_count(read_table(spark, data_dir, "feed_files"), "staff").select("feed_date", "file_name")
    tracked = STAFF_SPEC.tracked_columns(business_columns(feeds))
    return changed_share_per_date(feeds, plan, "eid", tracked)


def delivery_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and date: the file that counts, how many were delivered, whether it was late."""
    return files_that_count(read_table(spark, data_dir, "feed_files")).drop("landed_at")


def directory_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty directory line parsed under the declared schema, malformed ones kept."""
    return parse_csv_lines(read_table(spark, data_dir, "dir_lines"), DIRECTORY_SCHEMA)


def directory_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed directory lines with a reason, written to their own table and read back.

    The well-formed lines, parsed, go to a second table in the same database
    (``directory_accepted``), which is what a load of the directory extracts takes as input.
    """
    database = fresh_database(spark, "quarantine")
    lines = read_table(spark, data_dir, "dir_lines")
    rejected = new_table_name(database, "directory_quarantine")
    quarantine_csv_lines(lines, DIRECTORY_SCHEMA).write.format("parquet").saveAsTable(rejected)
    accepted = new_table_name(database, "directory_accepted")
    well_formed_csv_lines(lines, DIRECTORY_SCHEMA).write.format("parquet").saveAsTable(accepted)
    return spark.table(rejected)

