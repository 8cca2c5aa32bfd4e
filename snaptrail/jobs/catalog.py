"""Catalog jobs: table creation, scans by name, the three sinks and history repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.naming import align_to_table
from snaptrail.jobs.staff import FIRST_DATE, STAFF_SPEC, staff_inputs
from snaptrail.operators import history as hist
from snaptrail.operators.classify import change_set, classify, next_snapshot
from snaptrail.sinks.tables import (
    copy_into_new_table,
    create_history_table,
    create_snapshot_table,
    describe_columns,
    fresh_database,
    is_empty,
    new_table_name,
    replace_snapshot_from_staging,
    write_history_partition,
    write_staging,
)
from snaptrail.sources.extracts import read_table
from snaptrail.spec import REC_EFF_DT, business_schema

REBUILD_DATE = "2026-02-01"


def register_table(spark: SparkSession, name: str, path: str) -> str:
    """Register existing Parquet data as an external catalog table; nothing is copied."""
    spark.catalog.createTable(name, path=path, source="parquet")
    return name


def _staff_snapshot_table(spark: SparkSession, data_dir: str, database: str) -> str:
    name = new_table_name(database, "staff_snapshot")
    return register_table(spark, name, f"{data_dir.rstrip('/')}/staff_snapshot.parquet")


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot registered in the catalog and read back by name."""
    return spark.table(_staff_snapshot_table(spark, data_dir, fresh_database(spark, "scan")))


def create_staff_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty unpartitioned staff snapshot table; its column description."""
    name = new_table_name(fresh_database(spark, "ddl"), "staff_snapshot")
    create_snapshot_table(spark, name, business_schema(read_table(spark, data_dir, "staff_snapshot").schema))
    return describe_columns(spark, name)


def create_staff_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty staff history table partitioned by date; its column description."""
    name = new_table_name(fresh_database(spark, "ddl"), "staff_history")
    create_history_table(spark, name, business_schema(read_table(spark, data_dir, "staff_history").schema))
    return describe_columns(spark, name)


def snapshot_emptiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the stored snapshot and a newly created snapshot table are empty."""
    database = fresh_database(spark, "empty_check")
    stored = _staff_snapshot_table(spark, data_dir, database)
    new = new_table_name(database, "new_snapshot")
    create_snapshot_table(spark, new, business_schema(spark.table(stored).schema))
    rows = [("staff_snapshot", is_empty(spark, stored)), ("new_snapshot", is_empty(spark, new))]
    return spark.createDataFrame(rows, "table_name STRING, is_empty BOOLEAN")


def _classified(spark, data_dir) -> DataFrame:
    stored, feed = staff_inputs(spark, data_dir)
    return classify(stored, feed, STAFF_SPEC, FIRST_DATE)


def history_partition_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load's change set written into its date partition of a copy of the history, followed
    by an empty change set; the table read back."""
    database = fresh_database(spark, "history_sink")
    history = new_table_name(database, "staff_history")
    copy_into_new_table(spark, read_table(spark, data_dir, "staff_history"), history, partitioned=True)
    changes = change_set(_classified(spark, data_dir))
    write_history_partition(spark, changes, history)
    write_history_partition(spark, changes.limit(0), history)
    return spark.table(history)


def staging_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next snapshot written to a staging table twice; the second write replaces the first."""
    staging = new_table_name(fresh_database(spark, "staging_sink"), "staff_staging")
    nxt = next_snapshot(_classified(spark, data_dir))
    columns = read_table(spark, data_dir, "staff_snapshot").columns
    write_staging(spark, nxt, staging, columns)
    write_staging(spark, nxt, staging, columns)
    return spark.table(staging)


def snapshot_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the snapshot replaced with the staged next snapshot; staging is kept."""
    database = fresh_database(spark, "snapshot_sink")
    snapshot, staging = new_table_name(database, "staff_snapshot"), new_table_name(database, "staff_staging")
    stored = read_table(spark, data_dir, "staff_snapshot")
    copy_into_new_table(spark, stored, snapshot, partitioned=False)
    write_staging(spark, next_snapshot(_classified(spark, data_dir)), staging, stored.columns)
    replace_snapshot_from_staging(spark, staging, snapshot)
    return spark.table(snapshot)


def repair_repeated_history(spark: SparkSession, history: str, staging: str) -> list[str]:
    """Remove exact repeats from a history table, rewriting only the dates that hold some.

    The repaired rows of those dates are staged first, because Spark cannot overwrite a
    table it is reading from; partition-scoped overwrite then leaves every other date alone.
    Returns the rewritten dates.
    """
    rows = spark.table(history)
    dates = [r[0] for r in hist.partitions_with_repeats(rows).collect()]
    if not dates:
        return []
    repaired = rows.where(F.col(REC_EFF_DT).isin(dates)).distinct()
    repaired.write.mode("overwrite").format("parquet").saveAsTable(staging)
    write_history_partition(spark, align_to_table(spark.table(staging), rows.columns), history)
    return sorted(dates)


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the stored history with exact repeats removed, date by date; read back."""
    database = fresh_database(spark, "history_repair")
    history = new_table_name(database, "staff_history")
    copy_into_new_table(spark, read_table(spark, data_dir, "staff_history"), history, partitioned=True)
    repair_repeated_history(spark, history, new_table_name(database, "staff_history_repair"))
    return spark.table(history)


def snapshot_rebuild(spark: SparkSession, data_dir: str, load_date: str = REBUILD_DATE) -> DataFrame:
    """The snapshot as it stood right after an earlier load, rebuilt from history alone and
    written as a new snapshot table."""
    rebuilt = hist.rebuild_snapshot(read_table(spark, data_dir, "staff_history"), STAFF_SPEC.keys, load_date)
    name = new_table_name(fresh_database(spark, "rebuild"), "staff_snapshot")
    copy_into_new_table(spark, rebuilt, name, partitioned=False)
    return spark.table(name)

