"""Type-4 dimension loads: one complete extract per run date into a snapshot and a history table.

A load runs in this order, and the order is what makes it safe to retry:

1. Check the feed's columns against the snapshot's business columns (nothing written on error).
2. If staging names a source and date that the snapshot doesn't name, a load stopped while it
   replaced the snapshot: replace it from staging again. If that was this load, it is finished;
   otherwise go on with the extract at hand. If the snapshot is empty but staging holds rows,
   restore the snapshot from staging first.
3. Refuse a run date earlier than the latest history date (nothing written).
4. Classify the feed against the snapshot once; an empty snapshot makes every row an insert.
5. For a run date that history already holds, go ahead only if the new change set is empty or
   equal, as a bag of rows, to the stored partition; otherwise refuse (nothing written).
6. Write the change set (I, U, D) into its history partition, write the next snapshot
   (I, U, N) to staging, then replace the snapshot from staging.

The classified rows are persisted between the writes so the join runs once per load. If an
executor is lost, Spark recomputes the lost blocks from the inputs, which are unchanged until
the final step replaces the snapshot from the already-written staging table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.naming import align_to_table, col
from snaptrail.functions.stamping import stamp_change_metadata
from snaptrail.operators.classify import DEFAULT_SKEW, SkewPolicy, change_set, classify, next_snapshot
from snaptrail.sinks.tables import (
    add_missing_columns,
    bag_difference_is_empty,
    create_history_table,
    create_snapshot_table,
    history_dates,
    is_empty,
    new_table_name,
    replace_snapshot_from_staging,
    table_exists,
    write_history_partition,
    write_staging,
)
from snaptrail.spec import (
    DELETED,
    INSERTED,
    REC_EFF_DT,
    ROW_OPERN,
    TAGS,
    UNCHANGED,
    UPDATED,
    ChangeSpec,
    LoadRefused,
    business_schema,
    check_feed_schema,
    check_run_date,
)


@dataclass(frozen=True)
class TrackedTable:
    """The three catalog tables of one tracked entity and how it is compared."""

    spec: ChangeSpec
    snapshot: str
    history: str
    staging: str
    #: Name of a column that counts equal rows: the tables then hold each distinct row once. Where keys repeat, every
    #: load pairs all rows of a key, so its equal rows multiply from load to load; their number costs nothing.
    copies: str | None = None
    #: Whether a stop can leave the snapshot empty, as copying staging into it does.
    emptied_by_stops: ClassVar[bool] = True

    @classmethod
    def in_database(cls, database: str, entity: str, spec: ChangeSpec, copies: str | None = None) -> "TrackedTable":
        return cls(
            spec=spec,
            snapshot=new_table_name(database, f"{entity}_snapshot"),
            history=new_table_name(database, f"{entity}_history"),
            staging=new_table_name(database, f"{entity}_staging"),
            copies=copies,
        )

    def with_copies(self, rows: DataFrame) -> DataFrame:
        """``rows`` as these tables take them: where equal rows are counted, each stands for one."""
        return rows.withColumn(self.copies, F.lit(1).cast("long")) if self.copies else rows

    def merged(self, rows: DataFrame) -> DataFrame:
        """``rows`` with equal ones merged where these tables count them."""
        if not self.copies:
            return rows
        others = [col(c) for c in rows.columns if c != self.copies]
        return rows.groupBy(*others).agg(F.sum(col(self.copies)).alias(self.copies)).select(*[col(c) for c in rows.columns])

    def count_of(self, condition: Column) -> Column:
        """An aggregate: how many rows meet a condition, copies included."""
        return F.coalesce(F.sum(F.when(condition, col(self.copies))), F.lit(0)) if self.copies else F.count_if(condition)

    def create(self, spark: SparkSession, business: T.StructType) -> "TrackedTable":
        """Create the snapshot and history tables where they don't exist (staging is created by the first load)."""
        if not table_exists(spark, self.snapshot):
            create_snapshot_table(spark, self.snapshot, business)
        if not table_exists(spark, self.history):
            create_history_table(spark, self.history, business)
        return self

    def opened(self, spark: SparkSession) -> "TrackedTable":
        """The table as the next load is to see it."""
        return self

    def publish(self, spark: SparkSession, source: str, run_date: str) -> None:
        """Make the staged rows the snapshot, and note where they come from."""
        replace_snapshot_from_staging(spark, self.staging, self.snapshot)
        record_source(spark, self.snapshot, source, run_date)

    def widen(self, spark: SparkSession, feed: DataFrame) -> None:
        """Give all tables the columns that a feed brings and they lack, NULL in every stored row.

        Each table is looked at by itself, so a widening that was stopped halfway can be repeated.
        """
        for name in (self.snapshot, self.history, self.staging):
            if table_exists(spark, name):
                add_missing_columns(spark, name, feed.schema)

    def read_snapshot(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.snapshot)

    def read_history(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.history)


@dataclass
class LoadResult:
    """What one load did. ``counts`` holds the classified rows per tag (0 when refused)."""

    run_date: str
    accepted: bool
    reason: str = ""
    counts: dict = field(default_factory=lambda: dict.fromkeys(TAGS, 0))

    @property
    def snapshot_rows(self) -> int:
        return self.counts["I"] + self.counts["U"] + self.counts["N"]


SOURCE_PROPERTY = "snaptrail.loaded_from"
DATE_PROPERTY = "snaptrail.loaded_date"
#: On a staging table: source and date of the snapshot that it is to replace.
BASE_PROPERTY = "snaptrail.replaces"


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def properties_sql(values: dict[str, str]) -> str:
    return ", ".join(f"'{name}' = '{_sql_text(value)}'" for name, value in values.items())


def record_source(spark: SparkSession, name: str, source: str, run_date: str, base: str | None = None) -> None:
    """Notes on a table which delivered file and date its rows come from."""
    notes = {SOURCE_PROPERTY: source, DATE_PROPERTY: run_date} | ({} if base is None else {BASE_PROPERTY: base})
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties_sql(notes)})")


def last_loaded_source(spark: SparkSession, table: TrackedTable) -> tuple[str | None, str | None]:
    """The file name and date of the last load that replaced the snapshot, if recorded."""
    notes = table_properties(spark, table.snapshot)
    return notes.get(SOURCE_PROPERTY), notes.get(DATE_PROPERTY)


def _base(loaded: tuple[str | None, str | None]) -> str:
    return " ".join(map(str, loaded))


def finish_stopped_load(spark: SparkSession, table: TrackedTable) -> tuple[str, str] | None:
    """Publishes a snapshot that was staged completely but not published; its source and date, or None."""
    if not table_exists(spark, table.staging):
        return None
    notes, loaded = table_properties(spark, table.staging), last_loaded_source(spark, table)
    staged = (notes.get(SOURCE_PROPERTY), notes.get(DATE_PROPERTY))
    if staged == loaded or notes.get(BASE_PROPERTY) != _base(loaded):
        return None
    table.publish(spark, *staged)
    return staged


def _finished(spark: SparkSession, table: TrackedTable, run_date: str) -> LoadResult:
    """The result of a load that an earlier run had written almost completely."""
    counts = dict.fromkeys(TAGS, 0)
    written = table.read_history(spark).where(F.col(REC_EFF_DT) == run_date)
    kept = table.read_snapshot(spark).where(F.col(ROW_OPERN) == UNCHANGED)
    for row in written.unionByName(kept).groupBy(ROW_OPERN).agg(table.count_of(F.lit(True)).alias("n")).collect():
        counts[row[0]] = row["n"]
    return LoadResult(run_date=run_date, accepted=True, counts=counts)


def _count_tags(table: TrackedTable, rows: DataFrame, name: str, tags) -> tuple[DataFrame, Observation]:
    """``rows`` with an observation that counts the given tags while an action runs."""
    observation = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    metrics = [table.count_of(F.col(ROW_OPERN) == t).alias(t) for t in tags]
    return rows.observe(observation, *metrics), observation


def restore_interrupted_swap(spark: SparkSession, table: TrackedTable, snapshot_empty: bool | None = None) -> bool:
    """Refill an emptied snapshot from a filled staging table; True when it did so."""
    if not table_exists(spark, table.staging):
        return False
    if snapshot_empty is None:
        snapshot_empty = is_empty(spark, table.snapshot)
    if snapshot_empty and not is_empty(spark, table.staging):
        replace_snapshot_from_staging(spark, table.staging, table.snapshot)
        return True
    return False


def load(
    spark: SparkSession,
    table: TrackedTable,
    feed: DataFrame,
    run_date: str,
    skew: SkewPolicy | None = DEFAULT_SKEW,
    source: str | None = None,
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
) -> LoadResult:
    """Load one complete extract dated ``run_date`` (first or incremental load).

    ``source`` names the delivered file. It is recorded on the staging table before the snapshot is
    replaced and on the snapshot table after it (see :func:`last_loaded_source`), so a retry can tell
    how far the load came. An extract without a name is never taken for one loaded before: after a
    stop, what was staged is published and the extract then counts as another one for its date.
    ``split`` may set stored rows aside that the extract says nothing about: it gives the rows to
    compare and those to keep as they are.
    """
    check_run_date(run_date)
    source = source or f"unnamed extract {uuid.uuid4().hex}"
    table = table.opened(spark)
    stored_schema = spark.table(table.snapshot).schema
    feed = table.with_copies(feed)
    check_feed_schema(feed, stored_schema)
    if finished := finish_stopped_load(spark, table):
        if finished == (source, run_date):
            return _finished(spark, table, run_date)
        table = table.opened(spark)
    stored = table.read_snapshot(spark)
    snapshot_empty = stored.isEmpty()
    if snapshot_empty and table.emptied_by_stops and restore_interrupted_swap(spark, table, snapshot_empty):
        stored, snapshot_empty = table.read_snapshot(spark), False

    dates = history_dates(spark, table.history)
    if dates and run_date < dates[-1]:
        raise LoadRefused(f"run date {run_date} is earlier than the latest loaded date {dates[-1]}")

    business = [f.name for f in business_schema(stored_schema).fields]
    if snapshot_empty:
        classified = stamp_change_metadata(feed.select(*[col(c) for c in business]), INSERTED, run_date)
    else:
        compared, kept_rows = split(stored) if split else (stored, None)
        classified = classify(compared, feed.select(*[col(c) for c in business]), table.spec, run_date, skew=skew, copies=table.copies)
        if kept_rows is not None:
            classified = classified.unionByName(kept_rows.withColumn(ROW_OPERN, F.lit(UNCHANGED)))
    # Both writes read the classified rows; persisting them runs the join once per load.
    classified = table.merged(classified).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changes = change_set(classified)
        if dates and run_date == dates[-1]:
            stored_part = table.read_history(spark).where(F.col(REC_EFF_DT) == run_date)
            aligned = align_to_table(changes, stored_part.columns)
            if not aligned.isEmpty() and not bag_difference_is_empty(aligned, stored_part):
                raise LoadRefused(f"date {run_date} is already loaded with a different change set")
        changes, changed = _count_tags(table, changes, f"changes_{run_date}", (INSERTED, UPDATED, DELETED))
        write_history_partition(spark, changes, table.history)
        staged, kept = _count_tags(table, next_snapshot(classified), f"kept_{run_date}", (UNCHANGED,))
        write_staging(spark, staged, table.staging, stored_schema.fieldNames())
        record_source(spark, table.staging, source, run_date, base=_base(last_loaded_source(spark, table)))
        table.publish(spark, source, run_date)
    finally:
        classified.unpersist()
    counts = {**{t: int(n) for t, n in changed.get.items()}, **{t: int(n) for t, n in kept.get.items()}}
    return LoadResult(run_date=run_date, accepted=True, counts=counts)


def try_load(spark, table: TrackedTable, feed: DataFrame, run_date: str, **kw) -> LoadResult:
    """:func:`load`, returning a refused result instead of raising :class:`LoadRefused`."""
    try:
        return load(spark, table, feed, run_date, **kw)
    except LoadRefused as exc:
        return LoadResult(run_date=run_date, accepted=False, reason=str(exc))


def initial_load(spark, table: TrackedTable, feed: DataFrame, run_date: str, source: str | None = None) -> LoadResult:
    """First load of a new tracked table: create both tables, then load every row as an insert.

    After a stop it can be called again: tables that exist are kept, and the load is finished.
    """
    table.create(spark, business_schema(table.with_copies(feed).schema))
    return load(spark, table, feed, run_date, source=source)


def successive_loads(spark, table: TrackedTable, feeds, first_load: bool = False, **kw) -> list[LoadResult]:
    """Load ``(run_date, source, feed)`` triples strictly in the given order; each sees the last one's state.

    With ``first_load`` the tables are created by the first one's load. Each load reads the
    snapshot back from its table, so the lineage of one load never reaches into the previous one.
    """
    results = []
    for i, (run_date, source, feed) in enumerate(feeds):
        if i == 0 and first_load:
            results.append(initial_load(spark, table, feed, run_date, source=source))
        else:
            results.append(load(spark, table, feed, run_date, source=source, **kw))
    return results
