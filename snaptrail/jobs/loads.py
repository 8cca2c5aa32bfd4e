"""End-to-end loads of the staff, assignment and directory dimensions.

Every job that writes creates its own database in the session's warehouse, so runs never
share tables, and returns a fresh read of the table it reports on. Loads of one table run
one date after another: each reads back the snapshot the previous load wrote, so lineage
never spans two loads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.naming import align_to_table
from snaptrail.functions.stamping import stamp_change_metadata
from snaptrail.jobs.staff import FIRST_DATE, FIRST_FILE, NEXT_DATE, NEXT_FILE, STAFF_SPEC
from snaptrail.operators.classify import classify
from snaptrail.operators.feeds import orphans
from snaptrail.plans.load import LoadResult, TrackedTable, initial_load, load, successive_loads, try_load
from snaptrail.plans.publish import PublishedTable
from snaptrail.plans.restate import apply_delivery, history_changes, start_states
from snaptrail.sinks.tables import create_history_table, create_snapshot_table, fresh_database, new_table_name, write_history_partition
from snaptrail.sources.csv_lines import DIRECTORY_SCHEMA, parse_csv_lines
from snaptrail.sources.extracts import extract, files_that_count, load_plan, read_table
from snaptrail.spec import COMPARE_MD5, INSERTED, ChangeSpec, business_schema

#: Assignments are keyed by employee and project; extracted_at is delivery metadata.
ASSIGN_SPEC = ChangeSpec(("eid", "proj_code"), ignored=("extracted_at",))
#: The directory extracts are compared the legacy way, by MD5 of the tracked values.
DIRECTORY_SPEC = ChangeSpec("eid", compare=COMPARE_MD5)
ASSIGN_FIRST_FILE, ASSIGN_NEXT_FILE = "assign_2026-03-02.parquet", "assign_2026-03-03.parquet"
DIRECTORY_FIRST_FILE, DIRECTORY_FIRST_DATE = "directory_2026-03-12.csv", "2026-03-12"
DIRECTORY_NEXT_FILE, DIRECTORY_NEXT_DATE = "directory_2026-03-13.csv", "2026-03-13"


def seed_tables(spark: SparkSession, table: TrackedTable, snapshot: DataFrame, history: DataFrame) -> TrackedTable:
    """Create the tables of ``table`` and fill them with copies of existing state."""
    business = business_schema(snapshot.schema)
    create_snapshot_table(spark, table.snapshot, business)
    create_history_table(spark, table.history, business)
    align_to_table(snapshot, spark.table(table.snapshot).columns).write.insertInto(table.snapshot, overwrite=True)
    write_history_partition(spark, history, table.history)
    return table


def staff_copies(spark: SparkSession, data_dir: str, prefix: str = "staff_load") -> TrackedTable:
    """A new database holding copies of the stored staff snapshot and history."""
    table = TrackedTable.in_database(fresh_database(spark, prefix), "staff", STAFF_SPEC)
    return seed_tables(spark, table, read_table(spark, data_dir, "staff_snapshot"), read_table(spark, data_dir, "staff_history"))


def published_copies(spark: SparkSession, data_dir: str, prefix: str, **kw) -> PublishedTable:
    """The same copies with the snapshot behind a view, which saves a write for each load."""
    database = fresh_database(spark, prefix)
    table = PublishedTable(STAFF_SPEC, *(new_table_name(database, name) for name in ("staff_snapshot", "staff_history", "staff_rows")), **kw)
    return table.start_from(spark, read_table(spark, data_dir, "staff_snapshot"), read_table(spark, data_dir, "staff_history"))


def _staff_feed(spark, data_dir, file_name):
    return extract(read_table(spark, data_dir, "staff_feed"), file_name)


def staff_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of a new staff table: the first extract becomes all inserts."""
    table = TrackedTable.in_database(fresh_database(spark, "staff_first"), "staff", STAFF_SPEC)
    initial_load(spark, table, _staff_feed(spark, data_dir, FIRST_FILE), FIRST_DATE, source=FIRST_FILE)
    return table.read_snapshot(spark)


def _daily(spark, data_dir) -> TrackedTable:
    table = staff_copies(spark, data_dir)
    load(spark, table, _staff_feed(spark, data_dir, FIRST_FILE), FIRST_DATE, source=FIRST_FILE)
    return table


def staff_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of one extract against copies of the stored tables; the new snapshot."""
    return _daily(spark, data_dir).read_snapshot(spark)


def staff_daily_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same incremental load; the whole history table afterwards."""
    return _daily(spark, data_dir).read_history(spark)


def replay(spark: SparkSession, table: TrackedTable, feed_table: DataFrame, plan, first_load: bool = False) -> list[LoadResult]:
    """Load the ``(feed_date, file_name)`` plan in order; optionally the first is a first load."""
    feeds = ((feed_date, file_name, extract(feed_table, file_name)) for feed_date, file_name in plan)
    return successive_loads(spark, table, feeds, first_load=first_load)


def _staff_replay(spark, data_dir) -> tuple[TrackedTable, list]:
    table = published_copies(spark, data_dir, "staff_replay")
    plan = load_plan(read_table(spark, data_dir, "feed_files"), "staff")
    replay(spark, table, read_table(spark, data_dir, "staff_feed"), plan)
    return table, plan


def staff_replay_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff extract loaded in date order from the stored state; the final snapshot."""
    table, _ = _staff_replay(spark, data_dir)
    return table.read_snapshot(spark)


def staff_replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same successive loads; the history rows they added."""
    table, plan = _staff_replay(spark, data_dir)
    return table.read_history(spark).where(F.col("rec_eff_dt") >= plan[0][0])


def _tag_counts(snapshot: DataFrame) -> tuple:
    return snapshot.agg(F.count("*"), *(F.count_if(F.col("row_opern") == tag) for tag in "IUN")).first()


def staff_published_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff extract loaded in date order while readers query the snapshot under one name.

    For each load, what they see before it, when the next snapshot is written, and after it."""
    seen = []
    look = lambda moment: seen.append((feed_date, moment, *_tag_counts(spark.table(table.snapshot))))
    table = published_copies(spark, data_dir, "staff_published", before_publish=lambda _: look("written"))
    feeds = read_table(spark, data_dir, "staff_feed")
    for feed_date, file_name in load_plan(read_table(spark, data_dir, "feed_files"), "staff"):
        look("before")
        load(spark, table, extract(feeds, file_name), feed_date, source=file_name)
        look("after")
    return spark.createDataFrame(seen, "feed_date STRING, moment STRING, n_rows BIGINT, n_i BIGINT, n_u BIGINT, n_n BIGINT")


def staff_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full history rebuilt from all staff extracts, starting from empty tables."""
    table = TrackedTable.in_database(fresh_database(spark, "staff_backfill"), "staff", STAFF_SPEC)
    plan = load_plan(read_table(spark, data_dir, "feed_files"), "staff")
    replay(spark, table, read_table(spark, data_dir, "staff_feed"), plan, first_load=True)
    return table.read_history(spark)


def _counts(spark, table: TrackedTable) -> tuple[int, int]:
    return spark.table(table.snapshot).count(), spark.table(table.history).count()


def staff_rerun_same_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same extract and date loaded twice: the second run goes ahead only when its change
    set is empty or equal to the stored partition."""
    table = staff_copies(spark, data_dir, "staff_rerun")
    rows = []
    for attempt in (1, 2):
        result = try_load(spark, table, _staff_feed(spark, data_dir, FIRST_FILE), FIRST_DATE, source=FIRST_FILE)
        snap_rows, hist_rows = _counts(spark, table)
        n_unchanged = spark.table(table.snapshot).where(F.col("row_opern") == "N").count()
        rows.append((attempt, result.accepted, snap_rows, hist_rows, n_unchanged))
    return spark.createDataFrame(
        rows, "attempt INT, accepted BOOLEAN, snapshot_rows BIGINT, history_rows BIGINT, n_unchanged BIGINT"
    )


def staff_stale_feed_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """A feed dated before the latest loaded date is refused and nothing is written."""
    table = staff_copies(spark, data_dir, "staff_stale")
    rows = []
    for file_name, feed_date in ((NEXT_FILE, NEXT_DATE), (FIRST_FILE, FIRST_DATE)):
        result = try_load(spark, table, _staff_feed(spark, data_dir, file_name), feed_date, source=file_name)
        rows.append((file_name, feed_date, result.accepted, *_counts(spark, table)))
    return spark.createDataFrame(
        rows, "file_name STRING, feed_date STRING, accepted BOOLEAN, snapshot_rows BIGINT, history_rows BIGINT"
    )


def staff_late_and_corrected_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff extract in the order of landing; late and corrected ones restate history from
    their date on. For each file, the history rows whose number of copies it changed."""
    table = staff_copies(spark, data_dir, "staff_restated")
    states = fresh_database(spark, "staff_states")
    start_states(spark, table, states)
    feeds = read_table(spark, data_dir, "staff_feed")
    delivered = read_table(spark, data_dir, "feed_files").where(F.col("entity") == "staff")
    landed = delivered.join(feeds.select("file_name").distinct(), "file_name", "left_semi").orderBy("landed_at", "file_name")
    extracts = {}
    for row in landed.select("feed_date", "file_name").collect():
        extracts[row.feed_date] = extract(feeds, row.file_name)
        apply_delivery(spark, table, states, extracts, row.feed_date, row.file_name)
    return history_changes(spark, states)


def assign_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the assignment table on its composite key; the snapshot read back."""
    table = TrackedTable.in_database(fresh_database(spark, "assign_first"), "assign", ASSIGN_SPEC)
    feed = extract(read_table(spark, data_dir, "assign_feed"), ASSIGN_FIRST_FILE)
    initial_load(spark, table, feed, "2026-03-02", source=ASSIGN_FIRST_FILE)
    return table.read_snapshot(spark)


def assign_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second assignment extract classified against the first on (eid, proj_code)."""
    feeds = read_table(spark, data_dir, "assign_feed")
    stored = stamp_change_metadata(extract(feeds, ASSIGN_FIRST_FILE), INSERTED, "2026-03-02")
    return classify(stored, extract(feeds, ASSIGN_NEXT_FILE), ASSIGN_SPEC, "2026-03-03")


def assign_replay_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All assignment extracts loaded in date order from empty tables; the history."""
    table = TrackedTable.in_database(fresh_database(spark, "assign_replay"), "assign", ASSIGN_SPEC)
    plan = load_plan(read_table(spark, data_dir, "feed_files"), "assign")
    replay(spark, table, read_table(spark, data_dir, "assign_feed"), plan, first_load=True)
    return table.read_history(spark)


def assign_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments whose employee is missing from the same day's counting staff extract."""
    staff = read_table(spark, data_dir, "staff_feed")
    counting = files_that_count(read_table(spark, data_dir, "feed_files"), "staff").select("feed_date", "file_name")
    staff_keys = staff.join(counting, ["feed_date", "file_name"], "left_semi").select("feed_date", "eid")
    assignments = read_table(spark, data_dir, "assign_feed").select("feed_date", "eid")
    return orphans(assignments, staff_keys, ["feed_date", "eid"])


def directory_extract(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    """One directory CSV file parsed under its declared schema (malformed lines kept as parsed)."""
    lines = read_table(spark, data_dir, "dir_lines").where(F.col("file_name") == file_name)
    return parse_csv_lines(lines, DIRECTORY_SCHEMA, keep=())


def directory_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first directory extract loaded as all inserts; the snapshot read back."""
    table = TrackedTable.in_database(fresh_database(spark, "directory_first"), "directory", DIRECTORY_SPEC)
    initial_load(spark, table, directory_extract(spark, data_dir, DIRECTORY_FIRST_FILE), DIRECTORY_FIRST_DATE, source=DIRECTORY_FIRST_FILE)
    return table.read_snapshot(spark)


def directory_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first directory extract, then the next one by hash comparison; the history."""
    table = TrackedTable.in_database(fresh_database(spark, "directory_daily"), "directory", DIRECTORY_SPEC)
    initial_load(spark, table, directory_extract(spark, data_dir, DIRECTORY_FIRST_FILE), DIRECTORY_FIRST_DATE, source=DIRECTORY_FIRST_FILE)
    load(spark, table, directory_extract(spark, data_dir, DIRECTORY_NEXT_FILE), DIRECTORY_NEXT_DATE, source=DIRECTORY_NEXT_FILE)
    return table.read_history(spark)


def directory_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directory extract loaded in date order; the final snapshot."""
    table = TrackedTable.in_database(fresh_database(spark, "directory_replay"), "directory", DIRECTORY_SPEC)
    plan = load_plan(read_table(spark, data_dir, "feed_files"), "directory")
    feeds = ((feed_date, file_name, directory_extract(spark, data_dir, file_name)) for feed_date, file_name in plan)
    successive_loads(spark, table, feeds, first_load=True)
    return table.read_snapshot(spark)


def spec_driven_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity of ``track_specs`` loaded from its own extracts, with its keys, ignored
    columns and comparison mode read from the spec table at run time; one row per load.

    Entities are independent, so each one's dated loads are submitted from its own thread and
    Spark runs them side by side; within an entity the dates still load strictly in order.
    The tables count equal rows, as those of repeated keys double from date to date.
    """
    specs = read_table(spark, data_dir, "track_specs").collect()
    feed_files = read_table(spark, data_dir, "feed_files")
    database = fresh_database(spark, "spec_loads")

    def load_entity(s) -> list[tuple]:
        spec = ChangeSpec(tuple(s.key_cols), tuple(s.ignored_cols), s.compare)
        names = (new_table_name(database, f"{s.entity}_{kind}") for kind in ("snapshot", "history", "rows"))
        table = PublishedTable(spec, *names, copies="n_copies")
        rows = []
        for i, (feed_date, file_name) in enumerate(load_plan(feed_files, s.entity)):
            feed = _entity_extract(spark, data_dir, s.entity, file_name)
            result = (initial_load if i == 0 else load)(spark, table, feed, feed_date, source=file_name)
            c = result.counts
            rows.append((s.entity, feed_date, c["I"], c["U"], c["D"], c["N"], result.snapshot_rows))
        return rows

    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        per_entity = list(pool.map(load_entity, sorted(specs, key=lambda r: r.entity)))
    return spark.createDataFrame(
        [row for rows in per_entity for row in rows],
        "entity STRING, feed_date STRING, n_i BIGINT, n_u BIGINT, n_d BIGINT, n_n BIGINT, snapshot_rows BIGINT",
    )


def _entity_extract(spark, data_dir, entity: str, file_name: str) -> DataFrame:
    if entity == "directory":
        return directory_extract(spark, data_dir, file_name)
    return extract(read_table(spark, data_dir, f"{entity}_feed"), file_name)
