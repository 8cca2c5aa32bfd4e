"""Late and corrected extracts, incomplete extracts and new columns, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from snaptrail import ChangeSpec
from snaptrail.plans.guard import guarded_load
from snaptrail.plans.load import TrackedTable, initial_load, load
from snaptrail.sinks.tables import fresh_database
from snaptrail.sources.csv_lines import read_csv_feed
from snaptrail.spec import LoadRefused

FEED = "k int, v string"


def replayed(first, extracts):
    """Snapshot and history after a first load and the given extracts in date order, row by row."""
    snapshot = [(k, v, "I", "2026-01-01") for k, v in first]
    history = Counter(snapshot)
    for date in sorted(extracts):
        feed, after = extracts[date], []
        for k, v, _, since in snapshot:
            pairs = [new for key, new in feed if key is not None and key == k]
            history.update([(k, v, "D", date)] if not pairs else [])
            after += [(k, v, "N", since) if new == v else (k, new, "U", date) for new in pairs]
        known = {row[0] for row in snapshot} - {None}
        after += [(k, v, "I", date) for k, v in feed if k not in known]
        history.update(row for row in after if row[2] != "N")
        snapshot = after
    return Counter(snapshot), history


def bag(rows):
    return Counter(map(tuple, rows.collect()))


def test_extract_that_lacks_too_many_keys_is_refused(spark):
    table = TrackedTable.in_database(fresh_database(spark, "guarded"), "t", ChangeSpec("k"))
    stored = [(k, "a") for k in range(20)] + [(3, "a"), (None, "a"), (None, "b")]
    initial_load(spark, table, spark.createDataFrame(stored, FEED), "2026-01-01")
    before = bag(table.read_snapshot(spark)), bag(table.read_history(spark))
    with pytest.raises(LoadRefused, match="2 of 20"):
        guarded_load(spark, table, spark.createDataFrame(stored[:18], FEED), "2026-01-02")
    assert before == (bag(table.read_snapshot(spark)), bag(table.read_history(spark)))
    assert guarded_load(spark, table, spark.createDataFrame(stored[:19], FEED), "2026-01-02").accepted


def test_new_column_joins_both_tables(spark):
    table = TrackedTable.in_database(fresh_database(spark, "widened"), "t", ChangeSpec("k"))
    initial_load(spark, table, spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], FEED), "2026-01-01")
    feed = spark.createDataFrame([(1, "a", None), (2, "b", "")], FEED + ", note string")
    table.widen(spark, feed)
    table.widen(spark, feed)
    load(spark, table, feed, "2026-01-02")
    columns = ["k", "v", "note", "row_opern", "rec_eff_dt"]
    stored = [(k, v, None, "I", "2026-01-01") for k, v in ((1, "a"), (2, "b"), (3, "c"))]
    assert bag(table.read_history(spark).select(columns)) == Counter([*stored, (2, "b", "", "U", "2026-01-02"), (3, "c", None, "D", "2026-01-02")])
    assert bag(table.read_snapshot(spark).select(columns)) == Counter([(1, "a", None, "N", "2026-01-01"), (2, "b", "", "U", "2026-01-02")])


def test_csv_dialect_is_given_as_options(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("k;v\n'1';'it''s; two\nlines '\n'2';''\n'3';NONE\n", newline="")
    read = read_csv_feed(spark, str(tmp_path), spark.createDataFrame([], FEED).schema, header=True, sep=";", quote="'", escape="'", nullValue="NONE", multiLine=True)
    assert bag(read) == Counter([(1, "it's; two\nlines "), (2, ""), (3, None)])
