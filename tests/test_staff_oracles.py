"""Staff classification jobs against their reference SQL, run by DuckDB on the same tables."""

import pytest

from snaptrail.jobs import staff, staff_sql
from tests.bags import assert_same_bag

CASES = [
    (staff.classify_staff_extract, staff_sql.STAFF_CLASSIFY_SQL),
    (staff.classify_ignoring_free_text, staff_sql.STAFF_CLASSIFY_IGNORING_FREE_TEXT_SQL),
    (staff.classify_staff_by_hash, staff_sql.STAFF_CLASSIFY_BY_HASH_SQL),
    (staff.classify_staff_keys_only, staff_sql.STAFF_CLASSIFY_KEYS_ONLY_SQL),
    (staff.compare_consecutive_extracts, staff_sql.STAFF_FEED_TO_FEED_SQL),
    (staff.staff_change_set, staff_sql.STAFF_CHANGE_SET_SQL),
    (staff.staff_next_snapshot, staff_sql.STAFF_NEXT_SNAPSHOT_SQL),
    (staff.staff_live_changes, staff_sql.STAFF_LIVE_CHANGES_SQL),
    (staff.staff_inserted, staff_sql.STAFF_INSERTED_SQL),
    (staff.staff_updated, staff_sql.STAFF_UPDATED_SQL),
    (staff.staff_deleted, staff_sql.STAFF_DELETED_SQL),
    (staff.staff_unchanged, staff_sql.STAFF_UNCHANGED_SQL),
    (staff.staff_change_counts, staff_sql.STAFF_CHANGE_COUNTS_SQL),
    (staff.staff_org_counts, staff_sql.STAFF_ORG_COUNTS_SQL),
    (staff.staff_row_hash, staff_sql.STAFF_ROW_HASH_SQL),
    (staff.staff_key_only_hash, staff_sql.STAFF_KEY_ONLY_HASH_SQL),
    (staff.staff_unmatched_keys, staff_sql.STAFF_UNMATCHED_KEYS_SQL),
    (staff.staff_matched_keys, staff_sql.STAFF_MATCHED_KEYS_SQL),
    (staff.staff_stamped, staff_sql.STAFF_STAMPED_SQL),
    (staff.staff_history_counts, staff_sql.STAFF_HISTORY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, data_dir), data_dir, sql)
