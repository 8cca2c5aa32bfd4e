"""Streaming jobs: staff and directory loads driven by arriving files, and running counts.

Each stream reads the delivered rows from the data folder with a file stream source and runs
until everything available has been processed. Checkpoints go to the cluster's shared
checkpoint folder, one per job run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.jobs.loads import DIRECTORY_SPEC, staff_copies
from snaptrail.plans.load import TrackedTable
from snaptrail.sinks.tables import checkpoint_root, fresh_database, new_table_name
from snaptrail.sources.csv_lines import DIRECTORY_SCHEMA, parse_csv_lines
from snaptrail.sources.extracts import business_columns, read_table
from snaptrail.streaming.change_counts import stream_change_counts
from snaptrail.streaming.file_loads import create_load_log, file_loader, run_file_loads


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a stream source, schema declared up front."""
    schema = read_table(spark, data_dir, name).schema
    # As a pattern the path stands for a single file as well as for a folder of part files.
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{name}.parque[t]")


def _database_of(table: TrackedTable) -> str:
    return table.snapshot.split(".")[0].strip("`")


def staff_stream_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff extracts loaded as they arrive, in landing order, starting from copies of the
    stored tables; one load-log row per file with its outcome and change counts."""
    table = staff_copies(spark, data_dir, "staff_stream")
    database = _database_of(table)
    log = new_table_name(database, "staff_load_log")
    create_load_log(spark, log)
    deliveries = read_table(spark, data_dir, "feed_files").where(F.col("entity") == "staff")
    source = table_stream(spark, data_dir, "staff_feed")
    cols = business_columns(source)
    loader = file_loader(table, deliveries, log, lambda rows: rows.select(*cols))
    run_file_loads(source, loader, f"{checkpoint_root(spark)}/{database}/staff_loads", new_table_name(database, "staff_arrivals"))
    return spark.table(log).select("file_name", "feed_date", "accepted", "n_i", "n_u", "n_d")


def directory_stream_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory CSV files loaded as they arrive: each file's lines are parsed and loaded by
    hash comparison, the first file as a first load; the history afterwards."""
    database = fresh_database(spark, "directory_stream")
    table = TrackedTable.in_database(database, "directory", DIRECTORY_SPEC).create(spark, DIRECTORY_SCHEMA)
    log = new_table_name(database, "directory_load_log")
    create_load_log(spark, log)
    deliveries = read_table(spark, data_dir, "feed_files").where(F.col("entity") == "directory")
    loader = file_loader(table, deliveries, log, lambda rows: parse_csv_lines(rows, DIRECTORY_SCHEMA, keep=()))
    run_file_loads(table_stream(spark, data_dir, "dir_lines"), loader, f"{checkpoint_root(spark)}/{database}/directory_loads", new_table_name(database, "directory_arrivals"))
    return table.read_history(spark)


def history_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running I, U and D counts per load date over the history rows as they arrive."""
    database = fresh_database(spark, "history_counts")
    result = new_table_name(database, "change_counts")
    stream_change_counts(table_stream(spark, data_dir, "staff_history"), result, f"{checkpoint_root(spark)}/{database}/counts")
    return spark.table(result)
