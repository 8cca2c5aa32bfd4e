"""Jobs that create tables, look at them, or refuse a load."""

from __future__ import annotations

import os

import duckdb

from snaptrail.jobs import catalog, loads, staff_sql

COLUMNS = [
    ("eid", "BIGINT"), ("org_code", "STRING"), ("name", "STRING"), ("address", "STRING"), ("phone_num", "STRING"), ("dept", "STRING"),
    ("pay_cents", "BIGINT"), ("skills", "ARRAY<STRING>"), ("remarks", "STRING"), ("extracted_at", "TIMESTAMP"),
    ("row_opern", "STRING"), ("rec_eff_dt", "STRING"),
]


def _count(folder, sql):
    con = duckdb.connect()
    for name in ("staff_feed", "staff_snapshot", "staff_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(f"SELECT count(*) FROM ({sql.strip().rstrip(';')})").fetchone()[0]


def test_created_tables_have_the_declared_columns(spark, sf001):
    snapshot = catalog.create_staff_snapshot_table(spark, sf001).orderBy("ordinal").collect()
    assert [tuple(r) for r in snapshot] == [(*c, i, False) for i, c in enumerate(COLUMNS, 1)]
    history = catalog.create_staff_history_table(spark, sf001).orderBy("ordinal").collect()
    assert [tuple(r) for r in history] == [(*c, i, c[0] == "rec_eff_dt") for i, c in enumerate(COLUMNS, 1)]


def test_only_a_new_snapshot_is_empty(spark, sf001):
    assert {tuple(r) for r in catalog.snapshot_emptiness(spark, sf001).collect()} == {("staff_snapshot", False), ("new_snapshot", True)}


def test_second_run_of_a_date_is_refused_when_its_changes_differ(spark, sf01):
    # Rows without a key never match, so a second run would delete and insert them again.
    first_file = "SELECT * FROM staff_feed WHERE file_name = 'staff_2026-03-02.parquet'"
    assert _count(sf01, first_file + " AND eid IS NULL") > 0
    snapshot = _count(sf01, staff_sql.STAFF_NEXT_SNAPSHOT_SQL)
    history = _count(sf01, "FROM staff_history") + _count(sf01, staff_sql.STAFF_CHANGE_SET_SQL)
    unchanged = _count(sf01, staff_sql.STAFF_UNCHANGED_SQL)
    rows = [tuple(r) for r in loads.staff_rerun_same_date(spark, sf01).orderBy("attempt").collect()]
    assert rows == [(1, True, snapshot, history, unchanged), (2, False, snapshot, history, unchanged)]


def test_feed_older_than_the_last_load_is_refused(spark, sf01):
    # The reference query states the load of the first file; here the second one is loaded in its place.
    second = {name: getattr(staff_sql, name).replace("2026-03-02", "2026-03-03") for name in ("STAFF_NEXT_SNAPSHOT_SQL", "STAFF_CHANGE_SET_SQL")}
    snapshot = _count(sf01, second["STAFF_NEXT_SNAPSHOT_SQL"])
    history = _count(sf01, "FROM staff_history") + _count(sf01, second["STAFF_CHANGE_SET_SQL"])
    assert {tuple(r) for r in loads.staff_stale_feed_rejected(spark, sf01).collect()} == {
        ("staff_2026-03-03.parquet", "2026-03-03", True, snapshot, history),
        ("staff_2026-03-02.parquet", "2026-03-02", False, snapshot, history),
    }
