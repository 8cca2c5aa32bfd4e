"""Partial deliveries, change records and renumbered keys, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from snaptrail import ChangeSpec
from snaptrail.plans.load import TrackedTable, initial_load, load
from snaptrail.plans.partial import latest_records, load_change_records, load_partial
from snaptrail.plans.renumber import renumber_table
from snaptrail.sinks.tables import fresh_database
from snaptrail.spec import LoadRefused

FEED = "k int, org string, v string"
STORED = [(1, "x", "a"), (2, "x", "b"), (3, "y", "c"), (3, "y", "c"), (None, "y", "n"), (None, "x", "n"), (5, None, "e"), (6, "y", "f")]


def started(spark) -> TrackedTable:
    table = TrackedTable.in_database(fresh_database(spark, "partial"), "t", ChangeSpec("k"))
    initial_load(spark, table, spark.createDataFrame(STORED, FEED), "2026-01-01", source="first")
    return table


def bag(rows) -> Counter:
    return Counter(map(tuple, rows.collect()))


def test_groups_that_were_not_delivered_stay(spark):
    table = started(spark)
    result = load_partial(spark, table, spark.createDataFrame([(1, "x", "a"), (6, "x", "f")], FEED), "2026-01-02", "org", source="second")
    old, new = "2026-01-01", "2026-01-02"
    kept = [(1, "x", "a", "N", old), (3, "y", "c", "N", old), (3, "y", "c", "N", old), (None, "y", "n", "N", old), (5, None, "e", "N", old), (6, "x", "f", "U", new)]
    assert bag(table.read_snapshot(spark)) == Counter(kept) and result.counts == {"I": 0, "U": 1, "D": 2, "N": 5}
    gone = [(2, "x", "b", "D", new), (None, "x", "n", "D", new), (6, "x", "f", "U", new)]
    assert bag(table.read_history(spark).where("rec_eff_dt = '2026-01-02'")) == Counter(gone)


def test_complete_deliveries_load_as_usual(spark):
    feed, ends = spark.createDataFrame([(1, "x", "z"), (3, "y", "c"), (5, None, "e")], FEED), []
    for loading, more in ((load_partial, {"group": "org"}), (load, {})):
        table = started(spark)
        loading(spark, table, feed, "2026-01-02", source="second", **more)
        ends.append((bag(table.read_snapshot(spark)), bag(table.read_history(spark))))
    assert ends[0] == ends[1]


def test_change_records_touch_only_their_keys(spark):
    table = started(spark)
    rows = [(1, "x", "old", False, 1), (1, "x", "new", False, 2), (2, "x", "b", True, 2), (2, "x", "b", False, 1), (3, "y", "c", False, 1), (3, "y", "c", False, 1), (8, "z", "i", False, 1), (9, "z", "?", True, 1)]
    records = latest_records(spark.createDataFrame(rows, f"{FEED}, gone boolean, batch int"), ["k"], "batch")
    load_change_records(spark, table, records, "2026-01-02", "gone", source="second")
    changes = [(1, "x", "new", "U"), (2, "x", "b", "D"), (8, "z", "i", "I")]
    assert bag(table.read_history(spark).where("rec_eff_dt = '2026-01-02'").drop("rec_eff_dt")) == Counter(changes)
    assert Counter(r.k for r in table.read_snapshot(spark).collect()) == Counter([1, 3, 3, None, None, 5, 6, 8])


def test_renumbering_alone_changes_nobody(spark):
    table = started(spark)
    numbers = [(1, "E1"), (2, "E2"), (3, "E3"), (3, "E3"), (6, "E6")]
    new = TrackedTable.in_database(fresh_database(spark, "renumbered"), "t", ChangeSpec("k"))
    renumber_table(spark, table, new, spark.createDataFrame(numbers, "old int, new string"))
    assert Counter(r.k for r in new.read_history(spark).collect()) == Counter(["E1", "E2", "E3", "E3", None, None, "5", "E6"])
    feed = spark.createDataFrame([("E1", "x", "a"), ("E2", "x", "b"), ("E3", "y", "c"), ("5", None, "e"), ("E6", "y", "f")], "k string, org string, v string")
    counts = load(spark, new, feed, "2026-01-02", source="second").counts
    assert counts == {"I": 0, "U": 0, "D": 2, "N": 6}


@pytest.mark.parametrize("numbers", [[(1, "a"), (1, "b")], [(1, "a"), (2, "a")]])
def test_ambiguous_lists_are_refused(spark, numbers):
    new = TrackedTable.in_database(fresh_database(spark, "renumbered"), "t", ChangeSpec("k"))
    with pytest.raises(LoadRefused, match="more than one"):
        renumber_table(spark, new, new, spark.createDataFrame(numbers, "old int, new string"))
