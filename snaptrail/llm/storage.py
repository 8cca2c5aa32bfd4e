"""Intermediate tables in the cluster's shared folder, and filters that look at each row's text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; where it is unset, a folder beside the warehouse's tables."""
    return spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/shared"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to and read from a new table in the shared folder, so that lost executors cost no rework."""
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_with(docs: DataFrame, keeps: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` is to be kept.

    ``keeps`` gets the texts of a batch and tells for each, in order and in parts, whether its row stays.
    """
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.filter(pa.array(np.concatenate(list(keeps(batch.column(place)))), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
