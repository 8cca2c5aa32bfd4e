"""Successive loads checked against an independent replay in DuckDB.

The replay applies the reference classification SQL date by date: the change set is appended
to a history table and the I, U and N rows become the next snapshot. It shares no code with
the engine's join, staging or partition writes.
"""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from snaptrail.jobs import loads, staff_sql
from snaptrail.jobs.staff_sql import classification_sql
from snaptrail.sources.csv_lines import DIRECTORY_SCHEMA, parse_csv_lines
from snaptrail.sources.extracts import load_plan, read_table
from tests.bags import _norm

STAFF_COLS = staff_sql.STAFF_BUSINESS
ASSIGN_COLS = ["eid", "proj_code", "role", "alloc_pct", "since", "extracted_at"]


def _connect(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def replay(con, plan, feed_sql, cols, keys, tracked, compare="values", start=None):
    """Run the plan in DuckDB; ``start`` is (snapshot SQL, history SQL) or None for empty tables."""
    if start:
        con.execute(f"CREATE OR REPLACE TABLE snap AS {start[0]}")
        con.execute(f"CREATE OR REPLACE TABLE hist AS {start[1]}")
    for feed_date, file_name in plan:
        feed = feed_sql(file_name)
        empty = not start and con.execute("SELECT count(*) FROM information_schema.tables WHERE table_name = 'snap'").fetchone()[0] == 0
        if empty or con.execute("SELECT count(*) FROM snap").fetchone()[0] == 0:
            cls = f"SELECT *, 'I' AS row_opern, '{feed_date}' AS rec_eff_dt FROM ({feed})"
        else:
            cls = classification_sql("SELECT * FROM snap", feed, cols, keys, tracked, feed_date, compare)
        con.execute(f"CREATE OR REPLACE TABLE cls AS {cls}")
        if empty:
            con.execute("CREATE TABLE hist AS SELECT * FROM cls WHERE row_opern <> 'N'")
        else:
            con.execute("INSERT INTO hist SELECT * FROM cls WHERE row_opern <> 'N'")
        con.execute("CREATE OR REPLACE TABLE snap AS SELECT * FROM cls WHERE row_opern <> 'D'")
    return con


def bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_bag(spark_df, duck_rows):
    got, want = bag(spark_df.collect()), bag(duck_rows)
    assert got == want, f"{sum((want - got).values())} missing, {sum((got - want).values())} extra"


@pytest.fixture(scope="module")
def staff_plan(spark, sf01):
    return load_plan(read_table(spark, sf01, "feed_files"), "staff")


def _staff_feed(file_name):
    return f"SELECT {', '.join(STAFF_COLS)} FROM staff_feed WHERE file_name = '{file_name}'"


def test_staff_replay_snapshot_and_history(spark, sf01, staff_plan):
    con = replay(
        _connect(sf01), staff_plan, _staff_feed, STAFF_COLS, ["eid"], staff_sql.STAFF_TRACKED,
        start=("SELECT * FROM staff_snapshot", "SELECT * FROM staff_history"),
    )
    assert_bag(loads.staff_replay_feeds(spark, sf01), con.execute("SELECT * FROM snap").fetchall())
    assert_bag(
        loads.staff_replay_history(spark, sf01),
        con.execute(f"SELECT * FROM hist WHERE rec_eff_dt >= '{staff_plan[0][0]}'").fetchall(),
    )


def test_staff_backfill(spark, sf01, staff_plan):
    con = replay(_connect(sf01), staff_plan, _staff_feed, STAFF_COLS, ["eid"], staff_sql.STAFF_TRACKED)
    assert_bag(loads.staff_history_backfill(spark, sf01), con.execute("SELECT * FROM hist").fetchall())


def test_assign_replay(spark, sf01):
    plan = load_plan(read_table(spark, sf01, "feed_files"), "assign")
    con = replay(
        _connect(sf01), plan,
        lambda f: f"SELECT {', '.join(ASSIGN_COLS)} FROM assign_feed WHERE file_name = '{f}'",
        ASSIGN_COLS, ["eid", "proj_code"], ["role", "alloc_pct", "since"],
    )
    assert_bag(loads.assign_replay_feeds(spark, sf01), con.execute("SELECT * FROM hist").fetchall())


def test_directory_loads(spark, sf01, tmp_path):
    # The directory feeds are parsed by Spark once and handed to DuckDB as Parquet.
    parsed = parse_csv_lines(read_table(spark, sf01, "dir_lines"), DIRECTORY_SCHEMA)
    out = str(tmp_path / "parsed")
    parsed.write.parquet(out)
    con = _connect(sf01)
    con.execute(f"CREATE VIEW parsed AS SELECT * FROM read_parquet('{out}/*.parquet')")
    plan = load_plan(read_table(spark, sf01, "feed_files"), "directory")
    cols = ["eid", "name", "address", "phone_num"]

    def feed(file_name):
        return f"SELECT {', '.join(cols)} FROM parsed WHERE file_name = '{file_name}'"

    replay(con, plan[:1], feed, cols, ["eid"], ["name", "address", "phone_num"], "md5")
    assert_bag(loads.directory_first_load(spark, sf01), con.execute("SELECT * FROM snap").fetchall())
    replay(con, plan[1:2], feed, cols, ["eid"], ["name", "address", "phone_num"], "md5", start=None)
    assert_bag(loads.directory_daily_load(spark, sf01), con.execute("SELECT * FROM hist").fetchall())
    replay(con, plan[2:], feed, cols, ["eid"], ["name", "address", "phone_num"], "md5", start=None)
    assert_bag(loads.directory_replay(spark, sf01), con.execute("SELECT * FROM snap").fetchall())


def test_spec_driven_counts_match_per_entity_replays(spark, sf01):
    result = {(r.entity, r.feed_date): r for r in loads.spec_driven_loads(spark, sf01).collect()}
    staff_plan = load_plan(read_table(spark, sf01, "feed_files"), "staff")
    con = _connect(sf01)
    for i in range(len(staff_plan)):
        replay(con, staff_plan[i:i + 1], _staff_feed, STAFF_COLS, ["eid"], staff_sql.STAFF_TRACKED)
        counts = dict(con.execute("SELECT row_opern, count(*) FROM cls GROUP BY 1").fetchall())
        row = result[("staff", staff_plan[i][0])]
        assert (row.n_i, row.n_u, row.n_d, row.n_n) == tuple(counts.get(t, 0) for t in "IUDN")
        assert row.snapshot_rows == con.execute("SELECT count(*) FROM snap").fetchone()[0]
    assert {e for e, _ in result} == {"staff", "assign", "directory"}


def test_stream_matches_loads_in_landing_order(spark, sf01):
    from snaptrail.jobs.streams import staff_stream_loads

    log = {r.file_name: r for r in staff_stream_loads(spark, sf01).collect()}
    assert not log["staff_2026-03-09.parquet"].accepted
    delivered = read_table(spark, sf01, "feed_files").where("entity = 'staff'").orderBy("landed_at", "file_name").collect()
    assert log.keys() == {r.file_name for r in delivered}
    latest = ""
    for r in delivered:
        # A file dated before the latest loaded one is stale; a corrected file for a loaded date differs from it.
        assert log[r.file_name].accepted == (r.feed_date > latest), r.file_name
        latest = max(latest, r.feed_date)
    first = log["staff_2026-03-02.parquet"]
    counts = Counter(r.row_opern for r in loads.staff_daily_load_history(spark, sf01).where(F.col("rec_eff_dt") == "2026-03-02").collect())
    assert (first.n_i, first.n_u, first.n_d) == (counts["I"], counts["U"], counts["D"])


def test_directory_stream_matches_replay(spark, sf01, tmp_path):
    from snaptrail.jobs.streams import directory_stream_loads

    parsed = parse_csv_lines(read_table(spark, sf01, "dir_lines"), DIRECTORY_SCHEMA)
    out = str(tmp_path / "parsed")
    parsed.write.parquet(out)
    con = _connect(sf01)
    con.execute(f"CREATE VIEW parsed AS SELECT * FROM read_parquet('{out}/*.parquet')")
    landing = [
        (r.feed_date, r.file_name)
        for r in read_table(spark, sf01, "feed_files").where("entity = 'directory'").orderBy("landed_at").collect()
    ]
    cols = ["eid", "name", "address", "phone_num"]

    def feed(file_name):
        return f"SELECT {', '.join(cols)} FROM parsed WHERE file_name = '{file_name}'"

    replay(con, landing, feed, cols, ["eid"], ["name", "address", "phone_num"], "md5")
    assert_bag(directory_stream_loads(spark, sf01), con.execute("SELECT * FROM hist").fetchall())
