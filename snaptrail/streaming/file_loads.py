"""Loads driven by arriving files, with Structured Streaming.

Delivered rows are read as a stream. A file's rows may come in several batches, so every batch is
first added to a table of arrivals, by file; when the available input is read, the files are loaded
one at a time in landing order, each as one daily load that may be refused (stale date, conflicting
rerun). Every outcome is appended to a load log table. Where files appear whole, batches can also be
loaded directly.

Exactly once: the stream's checkpoint makes Spark hand over each batch until it commits, a repeated
batch replaces its own arrivals, and a logged file is skipped. Rows that arrive for a file loaded
earlier are an error: a file is one complete extract, and its missing keys were taken for deletions.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaptrail.functions.naming import col
from snaptrail.plans.load import TrackedTable, last_loaded_source, try_load
from snaptrail.sinks.tables import DYNAMIC_OPTION
from snaptrail.spec import FeedSchemaError

#: In the table of arrivals, the batch that brought a row.
BATCH = "_batch"
#: How the catalog lists a partition whose value is NULL.
NO_NAME = "__HIVE_DEFAULT_PARTITION__"

LOG_SCHEMA = "file_name STRING, feed_date STRING, accepted BOOLEAN, n_i BIGINT, n_u BIGINT, n_d BIGINT, batch_id BIGINT"


def create_load_log(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LOG_SCHEMA}) USING parquet")


def _logged_files(spark: SparkSession, log_table: str, names: list[str], batch_id: int) -> set[str]:
    """Those of ``names`` that this batch has logged; an error if another batch has logged one."""
    logged = spark.table(log_table).where(F.col("file_name").isin(names)).select("file_name", "batch_id").collect()
    late = sorted({r.file_name for r in logged if r.batch_id != batch_id})
    if late:
        raise ValueError(f"rows arrived for files that an earlier batch loaded: {late}")
    return {r.file_name for r in logged}


def _stored_counts(spark: SparkSession, table: TrackedTable, feed_date: str) -> dict:
    rows = (
        spark.table(table.history)
        .where(F.col("rec_eff_dt") == feed_date)
        .groupBy("row_opern")
        .count()
        .collect()
    )
    counts = {"I": 0, "U": 0, "D": 0}
    counts.update({r.row_opern: r["count"] for r in rows})
    return counts


def file_loader(
    table: TrackedTable,
    deliveries: DataFrame,
    log_table: str,
    to_feed: Callable[[DataFrame], DataFrame],
    file_col: str = "file_name",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function loading each file of a batch in landing order.

    ``deliveries`` is the delivery log (``file_name``, ``feed_date``, ``landed_at``);
    ``to_feed`` turns one file's arrived rows into the extract to load.
    """

    def load_files(rows: DataFrame, ordered: list, batch_id: int) -> None:
        """Loads the files of ``ordered``, rows of :func:`landing_order`, from the arrived ``rows``."""
        spark = rows.sparkSession
        done = _logged_files(spark, log_table, [row.file_name for row in ordered], batch_id)
        for row in ordered:
            if row.file_name in done:
                continue
            if last_loaded_source(spark, table) == (row.file_name, row.feed_date):
                # Loaded before a stop that came ahead of its log entry: record it as done.
                accepted, counts = True, _stored_counts(spark, table, row.feed_date)
            else:
                feed = to_feed(rows.where(F.col(file_col) == row.file_name))
                try:
                    result = try_load(spark, table, feed, row.feed_date, source=row.file_name)
                except FeedSchemaError:
                    result = None
                accepted = bool(result is not None and result.accepted)
                counts = result.counts if accepted else {"I": 0, "U": 0, "D": 0}
            entry = [(row.file_name, row.feed_date, accepted, counts["I"], counts["U"], counts["D"], batch_id)]
            spark.createDataFrame(entry, LOG_SCHEMA).write.insertInto(log_table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            names = [r[0] for r in batch.select(F.col(file_col)).distinct().collect()]
            load_files(batch, landing_order(deliveries, names), batch_id)
        finally:
            batch.unpersist()

    handle.tables, handle.load_files, handle.deliveries = (table.snapshot, table.history, table.staging, log_table), load_files, deliveries
    handle.log_table, handle.file_col = log_table, file_col
    return handle


def landing_order(deliveries: DataFrame, names: list[str]) -> list:
    """``file_name`` and ``feed_date`` of these files in landing order; an error if the delivery log lacks one."""
    ordered = deliveries.where(F.col("file_name").isin(names)).orderBy("landed_at", "file_name").select("file_name", "feed_date").collect()
    if unlisted := sorted(set(names) - {row.file_name for row in ordered}):
        raise ValueError(f"files arrived that the delivery log doesn't list: {unlisted}")
    return ordered


def _keeper(arrivals: str, file_col: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's rows to a table by file and batch; a repeated batch replaces its own."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = [col(c) for c in batch.columns if c != file_col]
        rows = batch.select(*columns, F.col(file_col), F.lit(batch_id).cast("long").alias(BATCH))
        if not spark.catalog.tableExists(arrivals):
            rows.limit(0).write.partitionBy(file_col, BATCH).option(DYNAMIC_OPTION, "dynamic").saveAsTable(arrivals)
        rows.write.insertInto(arrivals, overwrite=True)

    return keep


def last_batches(spark: SparkSession, arrivals: str) -> dict[str | None, int]:
    """The last batch that brought rows of each file, from the catalog's partition list; no row is read."""
    last = {}
    for (partition,) in spark.sql(f"SHOW PARTITIONS {arrivals}").collect():
        name, batch = (unquote(part.partition("=")[2]) for part in partition.split("/"))
        name = None if name == NO_NAME else name
        last[name] = max(int(batch), last.get(name, 0))
    return last


def load_arrived(spark: SparkSession, arrivals: str, loader) -> None:
    """Loads the files in the arrivals table that aren't logged, in landing order, each with all its rows.

    A file that is logged and got more rows since is an error: it was loaded without them.
    """
    if not spark.catalog.tableExists(arrivals):
        return
    arrived = spark.table(arrivals)
    last = last_batches(spark, arrivals)
    logged = {r.file_name: r.batch_id for r in spark.table(loader.log_table).select("file_name", "batch_id").collect()}
    if late := sorted(name for name, batch in last.items() if logged.get(name, batch) != batch):
        raise ValueError(f"rows arrived for files that were loaded before: {late}")
    ordered = landing_order(loader.deliveries, [name for name in last if name not in logged])
    for name in dict.fromkeys(row.file_name for row in ordered):
        rows = arrived.where(F.col(loader.file_col) == name).drop(BATCH)
        loader.load_files(rows, [row for row in ordered if row.file_name == name], last[name])


def refresh_tables(spark: SparkSession, names) -> None:
    """Drop the caller's cached file listings of tables a stream wrote.

    ``foreachBatch`` writes through the stream's own session, so the session that started
    the stream must refresh what it reads afterwards.
    """
    for name in names:
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)


def run_file_loads(source: DataFrame, loader: Callable[[DataFrame, int], None], checkpoint: str, arrivals: str | None = None) -> StreamingQuery:
    """Start the stream over ``source``, process every file available now, then stop.

    With ``arrivals``, the name of a table, a file's rows may be spread over batches: all are kept there
    first, and files are loaded once the available input is read. Without it every batch holds whole files.
    """
    spark = source.sparkSession
    keep = _keeper(arrivals, loader.file_col) if arrivals else loader
    query = source.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if arrivals:
        refresh_tables(spark, [arrivals])
        load_arrived(spark, arrivals, loader)
    refresh_tables(spark, getattr(loader, "tables", ()))
    return query
