"""A load stopped while it replaces the snapshot is finished by its retry as if nothing had happened."""

from __future__ import annotations

from collections import Counter

import pytest

from snaptrail import ChangeSpec
from snaptrail.jobs import loads as load_jobs
from snaptrail.plans import load as loads
from snaptrail.plans.load import TrackedTable, initial_load, load
from snaptrail.plans.publish import PublishedTable
from snaptrail.sinks.tables import fresh_database


@pytest.mark.parametrize("stop", ["emptied", "replaced"])
@pytest.mark.parametrize("keys", [[1, 2, 3], [1, None, 3]])
def test_retry_ends_like_an_uninterrupted_load(spark, monkeypatch, stop, keys):
    first = spark.createDataFrame([(k, "a") for k in keys], "k int, v string")
    second = spark.createDataFrame([(keys[0], "b"), (keys[1], "a"), (9, "new")], "k int, v string")
    ends = []
    for stopped in (False, True):
        table = loads.TrackedTable.in_database(fresh_database(spark, "retry"), "t", ChangeSpec("k"))
        loads.initial_load(spark, table, first, "2026-01-01")
        if stopped:
            replace = loads.replace_snapshot_from_staging

            def stop_here(spark, staging, snapshot):
                if stop == "replaced":
                    replace(spark, staging, snapshot)
                else:
                    spark.sql(f"TRUNCATE TABLE {snapshot}")
                raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(loads, "replace_snapshot_from_staging", stop_here)
                with pytest.raises(RuntimeError, match="stopped"):
                    loads.load(spark, table, second, "2026-01-02", source="second.csv")
        result = loads.load(spark, table, second, "2026-01-02", source="second.csv")
        rows = [Counter(map(tuple, read(spark).collect())) for read in (table.read_snapshot, table.read_history)]
        ends.append((result, loads.last_loaded_source(spark, table), rows))
    assert ends[0] == ends[1]


@pytest.mark.parametrize("kind", [TrackedTable, PublishedTable])
def test_equal_rows_are_counted_instead_of_stored(spark, kind):
    """A repeated key doubles its rows with every load; tables that count them stay as small as the extracts."""
    spec, days = ChangeSpec("k"), 5
    plain = TrackedTable.in_database(fresh_database(spark, "plain"), "t", spec)
    database = fresh_database(spark, "counted")
    counted = kind(spec, *(f"{database}.{name}" for name in ("snapshot", "history", "`rows`")), copies="n")
    for day in range(1, days + 1):
        feed = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, f"c{day // 3}"), (None, "d"), (day, "e")], "k int, v string")
        results = [(initial_load if day == 1 else load)(spark, table, feed, f"2026-01-0{day}", source=f"day {day}") for table in (plain, counted)]
        assert results[0] == results[1]
    for read in ("read_snapshot", "read_history"):
        rows = getattr(counted, read)(spark).collect()
        expanded = Counter()
        for row in rows:
            expanded[row.k, row.v, row.row_opern, row.rec_eff_dt] += row.n
        assert len(rows) == len(expanded) and expanded == Counter(map(tuple, getattr(plain, read)(spark).collect()))


def test_spec_driven_tables_count_equal_rows(spark, sf001, monkeypatch):
    opened = []
    monkeypatch.setattr(load_jobs, "fresh_database", lambda *args: opened.append(fresh_database(*args)) or opened[-1])
    load_jobs.spec_driven_loads(spark, sf001)
    held = spark.table(f"{opened[0]}.assign_snapshot")
    assert held.count() == held.distinct().count() == held.drop("n_copies").distinct().count()
