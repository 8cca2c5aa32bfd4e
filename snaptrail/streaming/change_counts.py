"""A running count of history rows per load date and tag, as rows arrive.

A streaming aggregation keeps the counts in Spark's state store; the checkpoint records
which input has been counted, so a restarted query continues without counting a row twice.
Each micro-batch replaces a result table with the complete, updated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snaptrail.operators.history import change_counts_per_date
from snaptrail.streaming.file_loads import refresh_tables


def stream_change_counts(history_stream: DataFrame, result_table: str, checkpoint: str) -> StreamingQuery:
    """Count I, U and D rows per ``rec_eff_dt`` of a history stream into ``result_table``."""

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").format("parquet").saveAsTable(result_table)

    counts = change_counts_per_date(history_stream)
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    refresh_tables(history_stream.sparkSession, [result_table])
    return query
