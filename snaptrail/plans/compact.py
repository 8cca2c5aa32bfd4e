"""Merges the small files that repeated writes leave in a history table.

A date's rows are first copied, merged, into a helper table. The catalog then points the date at that
copy, the date's own folder is replaced with merged files, and the catalog points back. At every
moment the date is read from one whole set of files, so a stop loses no row and doubles none. The
next run finds dates that still point at the helper table and brings them home.

No load may write to the table meanwhile.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.naming import align_to_table, col
from snaptrail.sinks.tables import create_history_table, table_exists, write_history_partition
from snaptrail.spec import REC_EFF_DT, business_schema

#: A date up to this size gets one file; larger ones get files of at least this size.
FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, history: str) -> dict[str | None, dict]:
    """Per load date: its rows, files, bytes and folder. Column values aren't read."""
    file = spark.table(history).select(REC_EFF_DT, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    per_file = file.groupBy(REC_EFF_DT, "path", "size").agg(F.count(F.lit(1)).alias("n_rows"))
    per_date = per_file.groupBy(REC_EFF_DT).agg(F.sum("n_rows").alias("n_rows"), F.count("path").alias("n_files"), F.sum("size").alias("size"), F.min("path").alias("path"))
    # One row per load, so the list is small.
    return {r[0]: {"n_rows": r.n_rows, "n_files": r.n_files, "size": r.size, "folder": unquote(r.path).rsplit("/", 1)[0]} for r in per_date.collect()}


def _too_many(files: dict) -> bool:
    return files["n_files"] > 1 and (files["size"] <= FILE_BYTES or files["size"] < files["n_files"] * FILE_BYTES // 2)


def _merged(spark: SparkSession, history: str, sizes: dict[str | None, int]) -> DataFrame:
    """The rows of some dates, brought together so that each date is written to as few files as its size allows."""
    counts = {date: max(1, size // FILE_BYTES) for date, size in sizes.items()}
    files = spark.createDataFrame(list(counts.items()), "_date string, _files long")
    rows = spark.table(history).where(_among(sizes))
    dealt = rows.join(F.broadcast(files), F.col(REC_EFF_DT).eqNullSafe(F.col("_date"))).withColumn("_file", F.monotonically_increasing_id() % F.col("_files"))
    return dealt.repartition(sum(counts.values()), REC_EFF_DT, "_file").select(*map(col, rows.columns))


def _among(dates) -> Column:
    return F.col(REC_EFF_DT).isin([d for d in dates if d is not None]) | (F.col(REC_EFF_DT).isNull() if None in dates else F.lit(False))


def _literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def point_at(spark: SparkSession, history: str, folders: dict[str | None, str]) -> None:
    """Makes the catalog read dates from other folders, one date at a time."""
    for date, folder in folders.items():
        spark.sql(f"ALTER TABLE {history} PARTITION ({REC_EFF_DT} = {_literal(date)}) SET LOCATION {_literal(folder)}")


def bring_home(spark: SparkSession, history: str, home: str, away: dict[str | None, dict]) -> None:
    """Rewrites dates that are read from elsewhere into their own folders, then reads them from there."""
    rows = _merged(spark, history, {date: files["size"] for date, files in away.items()})
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(REC_EFF_DT).parquet(home)
    point_at(spark, history, {date: home + "/" + files["folder"].rsplit("/", 1)[1] for date, files in away.items()})


def table_folder(spark: SparkSession, name: str) -> str:
    """Where a catalog table keeps its files."""
    return next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Location").rstrip("/")


def compact_history(spark: SparkSession, history: str, helper: str) -> DataFrame:
    """Merges the files of every date that has too many; one row per date with its files before and after.

    ``helper`` names a table for this purpose alone. It is created and dropped again; one that a
    stopped run left is used and stays. Dates whose files are large enough aren't rewritten. A NULL
    date is one like any other, and an empty table gives an empty result.
    """
    home, before = table_folder(spark, history), partition_files(spark, history)
    same_folder = lambda files: _plain(files["folder"]).startswith(_plain(home) + "/")
    away = {date: files for date, files in before.items() if not same_folder(files)}
    if away:
        bring_home(spark, history, home, away)
    scattered = {date: files["size"] for date, files in before.items() if date not in away and _too_many(files)}
    if scattered:
        created = not table_exists(spark, helper)
        if created:
            create_history_table(spark, helper, business_schema(spark.table(history).schema))
        write_history_partition(spark, align_to_table(_merged(spark, history, scattered), spark.table(helper).columns), helper)
        copies = {date: files for date, files in partition_files(spark, helper).items() if date in scattered}
        point_at(spark, history, {date: files["folder"] for date, files in copies.items()})
        bring_home(spark, history, home, copies)
        if created:
            spark.sql(f"DROP TABLE {helper}")
    after = partition_files(spark, history) if away or scattered else before
    rows = [(date, files["n_rows"], before[date]["n_files"], files["n_files"]) for date, files in after.items()]
    return spark.createDataFrame(rows, f"{REC_EFF_DT} string, n_rows long, n_files_before long, n_files_after long")


def _plain(folder: str) -> str:
    """A folder without the differing numbers of slashes that local paths start with."""
    return folder.replace("file:///", "file:/")
