"""Catalog tables of a tracked dimension and the three writes of a load.

* The **snapshot** table is unpartitioned Parquet: business columns, then ``row_opern`` and
  ``rec_eff_dt``.
* The **history** table has the same columns and is partitioned by ``rec_eff_dt``. It is
  created with the table option ``partitionOverwriteMode=dynamic`` so that an overwrite
  replaces only the dates it writes: without it Spark's default static mode would erase every
  other date, and writing no rows would empty the table.
* The **staging** table holds the next snapshot before it replaces the stored one. Spark
  refuses to overwrite a table that the same plan reads, so the snapshot is always replaced
  from staging, never straight from the classification.

``insertInto`` matches columns by position, so every write is aligned to the target first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.naming import align_to_table, q
from snaptrail.spec import METADATA_COLUMNS, REC_EFF_DT, ROW_OPERN, business_schema

DYNAMIC_OPTION = "partitionOverwriteMode"


def sql_type(dtype: T.DataType) -> str:
    """A type in Spark SQL spelling: ``BIGINT``, ``ARRAY<STRING>``, ``STRUCT<a: INT>``."""
    if isinstance(dtype, T.ArrayType):
        return f"ARRAY<{sql_type(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"MAP<{sql_type(dtype.keyType)}, {sql_type(dtype.valueType)}>"
    if isinstance(dtype, T.StructType):
        return "STRUCT<" + ", ".join(f"{q(f.name)}: {sql_type(f.dataType)}" for f in dtype.fields) + ">"
    return dtype.simpleString().upper()


def _column_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{q(f.name)} {sql_type(f.dataType)}" for f in schema.fields)


def tracked_schema(business: T.StructType) -> T.StructType:
    """Business columns followed by the two metadata columns."""
    fields = [f for f in business.fields if f.name not in METADATA_COLUMNS]
    return T.StructType(fields + [T.StructField(ROW_OPERN, T.StringType()), T.StructField(REC_EFF_DT, T.StringType())])


def fresh_database(spark: SparkSession, prefix: str = "snaptrail") -> str:
    """Create a database with a unique name in the session's warehouse and return its name.

    Each job that writes gets its own, so concurrent or repeated runs never share tables.
    The warehouse is the cluster's shared storage, so the tables outlive the job and any
    lazily read DataFrame that points at them.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {q(name)}")
    return name


def create_snapshot_table(spark: SparkSession, name: str, business: T.StructType) -> None:
    """Create the unpartitioned current-state table."""
    spark.sql(f"CREATE TABLE {name} ({_column_ddl(tracked_schema(business))}) USING parquet")


def create_history_table(spark: SparkSession, name: str, business: T.StructType) -> None:
    """Create the history table partitioned by ``rec_eff_dt`` with partition-scoped overwrite."""
    spark.sql(
        f"CREATE TABLE {name} ({_column_ddl(tracked_schema(business))}) USING parquet "
        f"PARTITIONED BY ({REC_EFF_DT}) OPTIONS ('{DYNAMIC_OPTION}' = 'dynamic')"
    )


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a catalog table: name, SQL type, ordinal from 1, partition flag."""
    schema = spark.table(name).schema
    partition_cols = {c.name for c in spark.catalog.listColumns(name) if c.isPartition}
    rows = [(f.name, sql_type(f.dataType), i + 1, f.name in partition_cols) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "col_name STRING, data_type STRING, ordinal INT, is_partition BOOLEAN")


def _storage_properties(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return " ".join(r.data_type or "" for r in rows if r.col_name in ("Storage Properties", "Table Properties"))


def overwrites_by_partition(spark: SparkSession, name: str) -> bool:
    """True when an overwrite of ``name`` replaces only the partitions it writes."""
    if f"{DYNAMIC_OPTION}=dynamic" in _storage_properties(spark, name).replace(" ", ""):
        return True
    return spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() == "dynamic"


def write_history_partition(spark: SparkSession, changes: DataFrame, history: str) -> None:
    """Overwrite the dates present in ``changes``; other dates survive, no rows writes nothing."""
    if not overwrites_by_partition(spark, history):
        raise ValueError(
            f"history table {history} lacks the table option {DYNAMIC_OPTION}='dynamic'; "
            "an overwrite would erase every other date"
        )
    align_to_table(changes, spark.table(history).columns).write.insertInto(history, overwrite=True)


def clear_history_date(spark: SparkSession, history: str, date: str) -> None:
    """Overwrite one date of the history with no rows, for a restated load that changes nothing."""
    columns = ", ".join(f"CAST(NULL AS {sql_type(f.dataType)})" for f in spark.table(history).schema.fields if f.name != REC_EFF_DT)
    spark.sql(f"INSERT OVERWRITE TABLE {history} PARTITION ({REC_EFF_DT} = '{date}') SELECT {columns} WHERE false")


def add_missing_columns(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Add the columns of ``schema`` that a table lacks; stored rows read NULL there, and no file is rewritten."""
    held = set(spark.table(name).columns)
    new = T.StructType([f for f in schema.fields if f.name not in held])
    if new.fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_column_ddl(new)})")


def write_staging(spark: SparkSession, next_snapshot: DataFrame, staging: str, columns) -> None:
    """Create or replace the staging table with the next snapshot, columns in snapshot order."""
    align_to_table(next_snapshot, columns).write.mode("overwrite").format("parquet").saveAsTable(staging)


def replace_snapshot_from_staging(spark: SparkSession, staging: str, snapshot: str, condition: str = "true") -> None:
    """Replace the whole snapshot with the staged rows that meet a condition, columns matched by name."""
    staged = align_to_table(spark.table(staging).where(condition), spark.table(snapshot).columns)
    staged.write.insertInto(snapshot, overwrite=True)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def is_empty(spark: SparkSession, name: str) -> bool:
    """Whether a table holds no rows; reads at most one row."""
    return spark.table(name).isEmpty()


def history_dates(spark: SparkSession, history: str) -> list[str]:
    """The dates the history table holds, from the catalog's partition list, ascending."""
    rows = spark.sql(f"SHOW PARTITIONS {history}").collect()
    prefix = f"{REC_EFF_DT}="
    return sorted(r[0][len(prefix):] for r in rows if r[0].startswith(prefix))


def copy_into_new_table(spark: SparkSession, rows: DataFrame, name: str, partitioned: bool) -> None:
    """Create a snapshot-like (or, if ``partitioned``, history-like) table and fill it.

    Rows of many dates are brought together by date first, in parts of an even size, so that
    every date gets a few files and not one from each task.
    """
    business = business_schema(rows.schema)
    if partitioned:
        create_history_table(spark, name, business)
        write_history_partition(spark, rows.hint("rebalance", REC_EFF_DT), name)
    else:
        create_snapshot_table(spark, name, business)
        align_to_table(rows, spark.table(name).columns).write.insertInto(name, overwrite=True)


def new_table_name(database: str, name: str) -> str:
    return f"{q(database)}.{q(name)}"


def bag_difference_is_empty(a: DataFrame, b: DataFrame) -> bool:
    """True when two DataFrames hold the same rows with the same multiplicities.

    One aggregation over both inputs: each row adds +1 from ``a`` and -1 from ``b``; the bags
    are equal when no group's sum is non-zero. Grouping compares NULLs and arrays exactly.
    """
    cols = [q(c) for c in a.columns]
    signed = a.select(*cols, F.lit(1).alias("_w")).unionByName(b.select(*cols, F.lit(-1).alias("_w")))
    return signed.groupBy(*cols).agg(F.sum("_w").alias("_n")).where(F.col("_n") != 0).isEmpty()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` when the cluster names one,
    else ``spark.sql.streaming.checkpointLocation``, else a folder in the warehouse."""
    for key in ("spark.checkpoint.dir", "spark.sql.streaming.checkpointLocation"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
