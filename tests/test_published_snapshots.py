"""Snapshots behind a view: what readers see, stops, and loads that must not count as done."""

from __future__ import annotations

from collections import Counter

import pytest

from snaptrail import ChangeSpec
from snaptrail.jobs.loads import staff_published_snapshots, staff_replay_feeds
from snaptrail.plans import load as loads
from snaptrail.plans.publish import PublishedTable
from snaptrail.sinks.tables import fresh_database, new_table_name
from snaptrail.spec import LoadRefused

FEED = "k int, v string"


def published(spark, **kw) -> PublishedTable:
    database = fresh_database(spark, "published")
    return PublishedTable(ChangeSpec("k"), *(new_table_name(database, n) for n in ("t", "t_history", "t_rows")), **kw)


def bags(spark, table) -> list[Counter]:
    return [Counter(map(tuple, read(spark).collect())) for read in (table.read_snapshot, table.read_history)]


def test_readers_see_the_old_snapshot_until_the_new_one_is_whole(spark, sf001):
    seen = {(r.feed_date, r.moment): tuple(r)[2:] for r in staff_published_snapshots(spark, sf001).collect()}
    before = None
    for date in sorted({d for d, _ in seen}):
        assert seen[date, "written"] == seen[date, "before"]
        assert before in (None, seen[date, "before"])
        before = seen[date, "after"]
    final = Counter(r.row_opern for r in staff_replay_feeds(spark, sf001).select("row_opern").collect())
    assert before == (sum(final.values()), final["I"], final["U"], final["N"])


def test_published_loads_equal_copied_ones(spark):
    days = [[(1, "a"), (2, "b"), (None, "n")], [(1, "x"), (None, "n"), (3, "c")], [], [(3, "c"), (3, "d")]]
    ends = []
    for table in (published(spark), loads.TrackedTable.in_database(fresh_database(spark, "copied"), "t", ChangeSpec("k"))):
        feeds = [(f"2026-01-0{n}", f"file {n}", spark.createDataFrame(rows, FEED)) for n, rows in enumerate(days, 1)]
        results = loads.successive_loads(spark, table, feeds, first_load=True)
        ends.append((results, bags(spark, table)))
    assert ends[0] == ends[1]


@pytest.mark.parametrize("stop", ["write_history_partition", "write_staging", "record_source", "publish"])
def test_a_stop_leaves_the_old_snapshot_and_a_retry_finishes(spark, monkeypatch, stop):
    first, second = (spark.createDataFrame(rows, FEED) for rows in ([(1, "a"), (2, "b")], [(1, "x"), (3, "c")]))
    plain = published(spark)
    loads.initial_load(spark, plain, first, "2026-01-01", source="first")
    loads.load(spark, plain, second, "2026-01-02", source="second")
    table = published(spark)
    loads.initial_load(spark, table, first, "2026-01-01", source="first")
    old = bags(spark, table)[0]

    def stopped(*args, **kw):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(*((PublishedTable, stop, stopped) if stop == "publish" else (loads, stop, stopped)))
        with pytest.raises(RuntimeError, match="stopped"):
            loads.load(spark, table, second, "2026-01-02", source="second")
    assert bags(spark, table)[0] == old
    loads.load(spark, table, second, "2026-01-02", source="second")
    assert bags(spark, table) == bags(spark, plain)
    assert len([t for t in spark.catalog.listTables(table.snapshot.split(".")[0].strip("`")) if "_rows" in t.name]) == 2


def test_columns_can_be_added(spark):
    table = published(spark)
    loads.initial_load(spark, table, spark.createDataFrame([(1, "a")], FEED), "2026-01-01", source="first")
    wide = spark.createDataFrame([(1, "a", 5)], f"{FEED}, w int")
    table.widen(spark, wide)
    loads.load(spark, table, wide, "2026-01-02", source="second")
    assert [(r.k, r.w, r.row_opern) for r in table.read_snapshot(spark).collect()] == [(1, 5, "U")]


@pytest.mark.parametrize("named", [True, False])
def test_another_extract_is_never_taken_for_the_stopped_one(spark, monkeypatch, named):
    """A load stops before its snapshot is replaced; then a corrected extract comes for the same date."""
    table = loads.TrackedTable.in_database(fresh_database(spark, "stopped"), "t", ChangeSpec("k"))
    loads.initial_load(spark, table, spark.createDataFrame([(1, "a")], FEED), "2026-01-01", source="first")
    wrong, corrected = (spark.createDataFrame([(1, v)], FEED) for v in ("wrong", "right"))

    def stopped(*args, **kw):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(loads, "replace_snapshot_from_staging", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.load(spark, table, wrong, "2026-01-02", source="wrong" if named else None)
    with pytest.raises(LoadRefused, match="different change set"):
        loads.load(spark, table, corrected, "2026-01-02", source="corrected" if named else None)
    assert [r.v for r in table.read_snapshot(spark).collect()] == ["wrong"]
    loads.load(spark, table, corrected, "2026-01-03", source="corrected")
    assert [r.v for r in table.read_snapshot(spark).collect()] == ["right"]


def test_a_stopped_first_load_can_be_called_again(spark, monkeypatch):
    table, first = loads.TrackedTable.in_database(fresh_database(spark, "first"), "t", ChangeSpec("k")), spark.createDataFrame([(1, "a")], FEED)
    for stop in ("write_history_partition", "write_staging", "replace_snapshot_from_staging"):
        with monkeypatch.context() as patch:
            patch.setattr(loads, stop, lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                loads.initial_load(spark, table, first, "2026-01-01", source="first")
    assert loads.initial_load(spark, table, first, "2026-01-01", source="first").counts["I"] == 1
    assert bags(spark, table) == [Counter([(1, "a", "I", "2026-01-01")])] * 2
