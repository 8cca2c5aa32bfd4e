"""Change detection jobs on the staff tables.

The staff dimension is keyed by ``eid``; ``extracted_at`` (when the source produced the row)
differs on every extract, so it is stored but never compared. Every job reads the stored
``staff_snapshot`` and one delivered file of ``staff_feed`` from a data folder holding
``<table>.parquet`` files. By default the file is the first extract after the stored
snapshot, dated by its ``feed_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptrail.functions.hashing import HASH_COLUMN, add_row_hash
from snaptrail.functions.naming import suffix_columns
from snaptrail.functions.stamping import stamp_change_metadata
from snaptrail.operators import history as hist
from snaptrail.operators import reports, views
from snaptrail.operators.classify import change_set, classify, filter_live_changes, next_snapshot
from snaptrail.sources.extracts import extract, read_table
from snaptrail.spec import COMPARE_MD5, INSERTED, UNCHANGED, UPDATED, ChangeSpec

#: Staff rows are identified by eid; extracted_at is a delivery timestamp, not content.
STAFF_SPEC = ChangeSpec("eid", ignored=("extracted_at",))
#: The extract that follows the stored snapshot, and the one after it.
FIRST_FILE, FIRST_DATE = "staff_2026-03-02.parquet", "2026-03-02"
NEXT_FILE, NEXT_DATE = "staff_2026-03-03.parquet", "2026-03-03"


def staff_inputs(spark: SparkSession, data_dir: str, file_name: str = FIRST_FILE) -> tuple[DataFrame, DataFrame]:
    """The stored snapshot and the business columns of one delivered staff file."""
    stored = read_table(spark, data_dir, "staff_snapshot")
    feed = extract(read_table(spark, data_dir, "staff_feed"), file_name)
    return stored, feed


def _classified(spark, data_dir, spec=STAFF_SPEC, file_name=FIRST_FILE, run_date=FIRST_DATE) -> DataFrame:
    stored, feed = staff_inputs(spark, data_dir, file_name)
    return classify(stored, feed, spec, run_date)


def classify_staff_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored and feed row labelled I, U, D or N against the stored snapshot."""
    return _classified(spark, data_dir)


def staff_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose eid is not in the stored snapshot (NULL eids always)."""
    stored, feed = staff_inputs(spark, data_dir)
    return views.inserted(stored, feed, STAFF_SPEC, FIRST_DATE)


def staff_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs whose tracked values differ, with the feed's values."""
    stored, feed = staff_inputs(spark, data_dir)
    return views.updated(stored, feed, STAFF_SPEC, FIRST_DATE)


def staff_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose eid is missing from the feed, with their stored values."""
    stored, feed = staff_inputs(spark, data_dir)
    return views.deleted(stored, feed, STAFF_SPEC, FIRST_DATE)


def staff_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs whose tracked values agree, with the stored values and date."""
    stored, feed = staff_inputs(spark, data_dir)
    return views.unchanged(stored, feed, STAFF_SPEC)


def classify_ignoring_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification that leaves remarks and skills out of the comparison as well."""
    spec = ChangeSpec("eid", ignored=("extracted_at", "remarks", "skills"))
    return _classified(spark, data_dir, spec)


def classify_staff_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification by the legacy MD5 comparison, collisions included."""
    return _classified(spark, data_dir, ChangeSpec("eid", ignored=("extracted_at",), compare=COMPARE_MD5))


def classify_staff_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification with nothing tracked: only whether each eid is present counts."""
    stored, feed = staff_inputs(spark, data_dir)
    spec = ChangeSpec("eid", ignored=[c for c in feed.columns if c != "eid"])
    return classify(stored, feed, spec, FIRST_DATE)


def staff_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows this load appends to history: I, U and D."""
    return change_set(_classified(spark, data_dir))


def staff_next_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the next snapshot: I, U and N."""
    return next_snapshot(_classified(spark, data_dir))


def staff_live_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change set without deletions: the new versions entering the snapshot."""
    return filter_live_changes(change_set(_classified(spark, data_dir)))


def staff_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows this load inserts, updates, deletes and leaves unchanged."""
    return reports.change_counts_by_tag(_classified(spark, data_dir))


def staff_update_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each update, the stored before-image next to the feed's after-image."""
    stored, feed = staff_inputs(spark, data_dir)
    return reports.update_before_after(stored, feed, STAFF_SPEC)


def staff_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked column, in how many updated pairs it changed."""
    stored, feed = staff_inputs(spark, data_dir)
    return reports.changed_column_counts(stored, feed, STAFF_SPEC)


def staff_org_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change activity per company code, each row counted under the code it carries."""
    return reports.counts_per_group(_classified(spark, data_dir), "org_code")


def staff_rekey_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted and inserted rows with identical tracked values: probably an edited eid."""
    stored, feed = staff_inputs(spark, data_dir)
    return reports.rekey_candidates(stored, feed, STAFF_SPEC)


def staff_cosmetic_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that only change case, edge spaces or the Unicode form of text."""
    stored, feed = staff_inputs(spark, data_dir)
    return reports.cosmetic_updates(stored, feed, STAFF_SPEC)


def staff_hash_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose values differ while their legacy hashes agree."""
    stored, feed = staff_inputs(spark, data_dir)
    return reports.md5_missed_changes(stored, feed, STAFF_SPEC)


def staff_duplicate_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose stored and delivered rows pair more than once in the next load."""
    stored, feed = staff_inputs(spark, data_dir)
    return reports.duplicate_key_pairs(stored, feed, STAFF_SPEC)


def staff_matched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and feed rows sharing an eid, with whether their tracked values agree."""
    stored, feed = staff_inputs(spark, data_dir)
    return views.join_matched_keys(stored, feed, STAFF_SPEC, feed_columns=("extracted_at",))


def staff_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of either side whose eid has no partner on the other side."""
    stored, feed = staff_inputs(spark, data_dir)
    return views.join_unmatched_keys(stored, feed, STAFF_SPEC, columns=("name",))


def staff_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered rows with the legacy change hash added."""
    _, feed = staff_inputs(spark, data_dir)
    return add_row_hash(feed, STAFF_SPEC)


def staff_key_only_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """With nothing tracked every row gets the same constant hash."""
    _, feed = staff_inputs(spark, data_dir)
    spec = ChangeSpec("eid", ignored=[c for c in feed.columns if c != "eid"])
    return add_row_hash(feed.select("eid"), spec).select("eid", HASH_COLUMN)


def staff_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows stamped as updates of the run date, then stored rows stamped unchanged."""
    stored, feed = staff_inputs(spark, data_dir)
    return stamp_change_metadata(feed, UPDATED, FIRST_DATE).unionByName(stamp_change_metadata(stored, UNCHANGED))


def staff_snapshot_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot with its payload columns marked as the history side."""
    return suffix_columns(read_table(spark, data_dir, "staff_snapshot"), "history", STAFF_SPEC.keys)


def compare_consecutive_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify one extract against the previous one directly, without a stored snapshot."""
    feeds = read_table(spark, data_dir, "staff_feed")
    old = stamp_change_metadata(extract(feeds, FIRST_FILE), INSERTED, FIRST_DATE)
    return classify(old, extract(feeds, NEXT_FILE), STAFF_SPEC, NEXT_DATE)


def staff_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date, the number of I, U and D rows in the stored history."""
    return hist.change_counts_per_date(read_table(spark, data_dir, "staff_history"))


def staff_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-01-15") -> DataFrame:
    """The staff table as it stood on a past date, from the history table."""
    return hist.state_at(read_table(spark, data_dir, "staff_history"), STAFF_SPEC.keys, as_of)


def staff_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored version with the date it took effect and the date it ended."""
    return hist.validity_ranges(read_table(spark, data_dir, "staff_history"), STAFF_SPEC.keys)


def staff_reappearing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees deleted and later inserted again."""
    return hist.reappearing_keys(read_table(spark, data_dir, "staff_history"), STAFF_SPEC.keys)


def staff_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees on which the snapshot and the latest live history version disagree."""
    return hist.snapshot_history_consistency(
        read_table(spark, data_dir, "staff_snapshot"), read_table(spark, data_dir, "staff_history"), STAFF_SPEC.keys
    )


def staff_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees the snapshot holds more than once."""
    return hist.duplicate_keys(read_table(spark, data_dir, "staff_snapshot"), STAFF_SPEC.keys)


def staff_changes_between(
    spark: SparkSession, data_dir: str, old_date: str = "2026-01-01", new_date: str = "2026-02-15"
) -> DataFrame:
    """Employees added, removed or changed between two past dates, from history alone."""
    history = read_table(spark, data_dir, "staff_history")
    compared = ["org_code", "name", "address", "phone_num", "dept", "pay_cents", "skills", "remarks"]
    return hist.changes_between(history, STAFF_SPEC.keys, old_date, new_date, compared)

