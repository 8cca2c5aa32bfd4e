"""Reports, history analytics and load end states against their reference SQL."""

import pytest

from snaptrail.jobs import catalog, feeds, loads, staff, staff_sql
from tests.bags import assert_same_bag

CASES = [
    (staff.staff_update_images, staff_sql.STAFF_UPDATE_IMAGES_SQL),
    (staff.staff_changed_columns, staff_sql.STAFF_CHANGED_COLUMNS_SQL),
    (staff.staff_hash_blind_spots, staff_sql.STAFF_HASH_BLIND_SPOTS_SQL),
    (staff.staff_cosmetic_updates, staff_sql.STAFF_COSMETIC_UPDATES_SQL),
    (staff.staff_rekey_candidates, staff_sql.STAFF_REKEY_CANDIDATES_SQL),
    (staff.staff_duplicate_key_pairs, staff_sql.STAFF_DUPLICATE_KEY_PAIRS_SQL),
    (staff.staff_as_of, staff_sql.STAFF_AS_OF_SQL),
    (staff.staff_validity_ranges, staff_sql.STAFF_VALIDITY_RANGES_SQL),
    (staff.staff_reappearing_keys, staff_sql.STAFF_REAPPEARING_KEYS_SQL),
    (staff.staff_duplicate_keys, staff_sql.STAFF_DUPLICATE_KEYS_SQL),
    (staff.staff_consistency, staff_sql.STAFF_CONSISTENCY_SQL),
    (staff.staff_changes_between, staff_sql.STAFF_CHANGES_BETWEEN_SQL),
    (staff.staff_snapshot_suffixed, staff_sql.STAFF_SUFFIXED_SQL),
    (feeds.staff_key_quality, staff_sql.STAFF_KEY_QUALITY_SQL),
    (feeds.delivery_order, staff_sql.FEED_DELIVERY_ORDER_SQL),
    (loads.assign_orphans, staff_sql.ASSIGN_ORPHANS_SQL),
    (loads.assign_composite_key, staff_sql.ASSIGN_COMPOSITE_KEY_SQL),
    (loads.assign_initial_load, staff_sql.ASSIGN_INITIAL_LOAD_SQL),
    (loads.staff_initial_load, staff_sql.STAFF_INITIAL_LOAD_SQL),
    (loads.staff_daily_load, staff_sql.STAFF_NEXT_SNAPSHOT_SQL),
    (loads.staff_daily_load_history, staff_sql.STAFF_DAILY_LOAD_HISTORY_SQL),
    (catalog.scan_catalog_table, staff_sql.STAFF_SCAN_SQL),
    (catalog.history_partition_sink, staff_sql.STAFF_DAILY_LOAD_HISTORY_SQL),
    (catalog.staging_sink, staff_sql.STAFF_NEXT_SNAPSHOT_SQL),
    (catalog.snapshot_overwrite_sink, staff_sql.STAFF_NEXT_SNAPSHOT_SQL),
    (catalog.history_dedup, staff_sql.STAFF_HISTORY_DEDUP_SQL),
    (catalog.snapshot_rebuild, staff_sql.STAFF_REBUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, data_dir), data_dir, sql)
