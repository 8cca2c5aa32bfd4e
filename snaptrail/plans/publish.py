"""Snapshots that are published at once, so that readers never meet an empty or half-written one.

Readers query a view. Behind it two tables take turns: each load writes the next snapshot into the
one that isn't published, then points the view at it. Compared with copying staged rows into the
snapshot table, this saves writing every snapshot a second time.

A query that is already running keeps reading the table it began with, which the load after the
next one replaces.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snaptrail.functions.naming import q
from snaptrail.plans.load import DATE_PROPERTY, SOURCE_PROPERTY, TrackedTable, last_loaded_source, properties_sql, table_properties
from snaptrail.sinks.tables import add_missing_columns, create_history_table, create_snapshot_table, table_exists, write_history_partition, write_staging
from snaptrail.spec import business_schema

#: On the view: the table it shows.
SHOWN_PROPERTY = "snaptrail.shows"


@dataclass(frozen=True)
class PublishedTable(TrackedTable):
    """A tracked table whose ``snapshot`` is a view over one of two tables.

    ``staging`` names the pair; the tables end in ``_1`` and ``_2``. ``before_publish`` is called when
    the next snapshot is written and not yet shown; an error there keeps the old one in place.
    """

    before_publish: Callable[[SparkSession], None] | None = None
    emptied_by_stops: ClassVar[bool] = False

    def _pair(self) -> tuple[str, str]:
        base = self.staging.rstrip("`").removesuffix("_1").removesuffix("_2")
        return f"{base}_1`", f"{base}_2`"

    def _shown(self, spark: SparkSession) -> str:
        return table_properties(spark, self.snapshot)[SHOWN_PROPERTY]

    def opened(self, spark: SparkSession) -> "PublishedTable":
        """The same table with the one that isn't shown as staging."""
        first, second = self._pair()
        return replace(self, staging=second if self._shown(spark) == first else first)

    def _show(self, spark: SparkSession, name: str, notes: dict[str, str]) -> None:
        """Points the view at a table and notes what it holds, in one step of the catalog."""
        columns = ", ".join(q(c) for c in spark.table(name).columns)
        spark.sql(f"CREATE OR REPLACE VIEW {self.snapshot} TBLPROPERTIES ({properties_sql({SHOWN_PROPERTY: name} | notes)}) AS SELECT {columns} FROM {name}")

    def publish(self, spark: SparkSession, source: str, run_date: str) -> None:
        if self.before_publish:
            self.before_publish(spark)
        self._show(spark, self.staging, {SOURCE_PROPERTY: source, DATE_PROPERTY: run_date})

    def create(self, spark: SparkSession, business: T.StructType) -> "PublishedTable":
        """Create the history table and an empty snapshot behind the view, where they don't exist."""
        if not table_exists(spark, self.history):
            create_history_table(spark, self.history, business)
        if not table_exists(spark, self.snapshot):
            first, _ = self._pair()
            if not table_exists(spark, first):
                create_snapshot_table(spark, first, business)
            self._show(spark, first, {})
        return self

    def start_from(self, spark: SparkSession, snapshot: DataFrame, history: DataFrame) -> "PublishedTable":
        """Create the tables with copies of an existing snapshot and history."""
        create_history_table(spark, self.history, business_schema(snapshot.schema))
        write_history_partition(spark, history, self.history)
        write_staging(spark, snapshot, self._pair()[0], snapshot.columns)
        self._show(spark, self._pair()[0], {})
        return self

    def widen(self, spark: SparkSession, feed: DataFrame) -> None:
        """Give history and the shown snapshot the columns that a feed brings and they lack."""
        shown, (source, date) = self._shown(spark), last_loaded_source(spark, self)
        for name in (self.history, shown):
            add_missing_columns(spark, name, feed.schema)
        self._show(spark, shown, {SOURCE_PROPERTY: source, DATE_PROPERTY: date} if source and date else {})
