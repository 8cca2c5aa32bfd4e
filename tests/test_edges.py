"""Edge cases of classification and loads on small rows built here (all values made up)."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail import ChangeSpec, FeedSchemaError, LoadRefused, SkewPolicy, classify
from snaptrail.functions.naming import strip_column_suffix, suffix_columns
from snaptrail.functions.stamping import stamp_change_metadata
from snaptrail.plans.load import TrackedTable, initial_load, load
from snaptrail.sinks.tables import fresh_database, history_dates
from snaptrail.sources.csv_lines import parse_csv_lines, read_csv_feed

SCHEMA = "k INT, a STRING, b STRING"
DAY0, DAY1, DAY2 = "2024-01-01", "2024-01-02", "2024-01-03"


def stored(spark, rows, schema=SCHEMA, date=DAY0):
    return stamp_change_metadata(spark.createDataFrame(rows, schema), "I", date)


def tags(df):
    return Counter(r.row_opern for r in df.collect())


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_only_ignored_column_changes(spark):
    spec = ChangeSpec("k", ignored=("b",))
    same = classify(stored(spark, [(1, "x", "old")]), spark.createDataFrame([(1, "x", "new")], SCHEMA), spec, DAY1)
    assert rows_of(same) == [(1, "x", "old", "N", DAY0)]
    moved = classify(stored(spark, [(1, "x", "old")]), spark.createDataFrame([(1, "y", "new")], SCHEMA), spec, DAY1)
    assert rows_of(moved) == [(1, "y", "new", "U", DAY1)]


@pytest.mark.parametrize("old,new", [((1, "x", None), (1, None, "x")), ((1, "x|y", "z"), (1, "x", "y|z"))])
def test_hash_collisions(spark, old, new):
    s, f = stored(spark, [old]), spark.createDataFrame([new], SCHEMA)
    assert tags(classify(s, f, ChangeSpec("k"), DAY1)) == {"U": 1}
    assert tags(classify(s, f, ChangeSpec("k", compare="md5"), DAY1)) == {"N": 1}


def test_null_key_never_matches(spark):
    out = classify(stored(spark, [(None, "x", "y")]), spark.createDataFrame([(None, "x", "y")], SCHEMA), ChangeSpec("k"), DAY1)
    assert tags(out) == {"D": 1, "I": 1}


def test_duplicate_keys_pair_every_row(spark):
    rows = [(1, "x", "y"), (1, "p", "q")]
    out = classify(stored(spark, rows), spark.createDataFrame(rows, SCHEMA), ChangeSpec("k"), DAY1)
    assert tags(out) == {"N": 2, "U": 2}


def test_nothing_tracked(spark):
    s = stored(spark, [(1,), (2,)], "k INT")
    out = classify(s, spark.createDataFrame([(2,), (3,)], "k INT"), ChangeSpec("k"), DAY1)
    assert {(r.k, r.row_opern) for r in out.collect()} == {(1, "D"), (2, "N"), (3, "I")}


def test_awkward_column_names(spark):
    schema = "k INT, `hash` STRING, credit_history STRING, is_current STRING, `a.b` STRING"
    s = stored(spark, [(1, "h", "c", "i", "d")], schema)
    f = spark.createDataFrame([(1, "h", "c", "i", "changed")], schema)
    for mode in ("values", "md5"):
        out = classify(s, f, ChangeSpec("k", compare=mode), DAY1)
        assert out.columns == ["k", "hash", "credit_history", "is_current", "a.b", "row_opern", "rec_eff_dt"]
        assert [tuple(r) for r in out.collect()] == [(1, "h", "c", "i", "changed", "U", DAY1)]
    renamed = suffix_columns(s, "history", ["k"])
    assert strip_column_suffix(renamed, "history").columns == s.columns
    # Only a trailing "_current" is removed, once; the same text inside a name stays.
    odd = spark.createDataFrame([(1, "a", "b")], "k INT, `x_current_note` STRING, `y_current_current` STRING")
    assert strip_column_suffix(odd, "current").columns == ["k", "x_current_note", "y_current"]


def test_arrays_compare_element_by_element(spark):
    schema = "k INT, tags ARRAY<STRING>"
    s = stored(spark, [(1, ["a", None]), (2, None), (3, ["a", "b"])], schema)
    f = spark.createDataFrame([(1, ["a", None]), (2, []), (3, ["b", "a"])], schema)
    out = {r.k: r.row_opern for r in classify(s, f, ChangeSpec("k"), DAY1).collect()}
    assert out == {1: "N", 2: "U", 3: "U"}


def test_map_columns_compare_by_entries(spark):
    schema = "k INT, m MAP<STRING, INT>"
    s = stored(spark, [(1, {"a": 1, "b": 2}), (2, {"a": 1})], schema)
    f = spark.createDataFrame([(1, {"b": 2, "a": 1}), (2, {"a": 2})], schema)
    out = {r.k: r.row_opern for r in classify(s, f, ChangeSpec("k"), DAY1).collect()}
    assert out == {1: "N", 2: "U"}


def test_hot_key_path_matches_plain_join(spark):
    rows_s = [(i % 3 if i % 7 else None, f"a{i % 5}", "b") for i in range(60)] + [(100 + i, "z", "b") for i in range(20)]
    rows_f = [(i % 3 if i % 11 else None, f"a{i % 4}", "b") for i in range(50)] + [(110 + i, "z", "c") for i in range(20)]
    s, f = stored(spark, rows_s), spark.createDataFrame(rows_f, SCHEMA)
    plain = classify(s, f, ChangeSpec("k"), DAY1, skew=None)
    salted = classify(s, f, ChangeSpec("k"), DAY1, skew=SkewPolicy(sample_fraction=1.0, min_sampled_rows=5, salt_buckets=4))
    assert Counter(map(tuple, plain.collect())) == Counter(map(tuple, salted.collect()))


def test_hot_key_heavy_on_either_side(spark):
    # Key 0 is heavy in the feed only, key 1 in the stored rows only.
    rows_s = [(0, "a", "b")] + [(1, f"s{i % 3}", "b") for i in range(40)] + [(2, "c", "d")]
    rows_f = [(0, f"f{i % 4}", "b") for i in range(40)] + [(1, "s1", "b"), (3, "e", "f")]
    s, f = stored(spark, rows_s), spark.createDataFrame(rows_f, SCHEMA)
    plain = classify(s, f, ChangeSpec("k"), DAY1, skew=None)
    salted = classify(s, f, ChangeSpec("k"), DAY1, skew=SkewPolicy(sample_fraction=1.0, min_sampled_rows=10, salt_buckets=8))
    assert Counter(map(tuple, plain.collect())) == Counter(map(tuple, salted.collect()))


def test_classification_plan_has_one_join_and_no_python(spark, sf01):
    from snaptrail.jobs import staff

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        staff.classify_staff_extract(spark, sf01).explain()
    plan = out.getvalue()
    assert plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin") + plan.count("BroadcastHashJoin") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def _table(spark, name, spec=ChangeSpec("k")):
    return TrackedTable.in_database(fresh_database(spark, "edge"), name, spec)


def test_csv_extracts_of_a_stock_list(spark):
    # Made-up extracts of the articles on a shop's shelves, keyed by shelf and article number.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = {
        DAY0: ['B,10,"washer",100', 'A,11,"nut ""M4""",20', 'A,10,"bolt, short",500'],
        DAY1: ['A,10,"bolt, short",550', 'C,7,,900', 'B,10,"washer",100'],
        DAY2: ['C,7,"",900', 'A,11,"nut ""M4""",20', 'A,10,"bolt, short",550'],
    }
    struct = T.StructType.fromDDL("shelf STRING, article INT, label STRING, cents INT")
    table = _table(spark, "stock", ChangeSpec(("shelf", "article")))
    for day, lines in days.items():
        path = os.path.join(folder, f"{day}.csv")
        with open(path, "w") as fh:
            fh.write("\n".join(lines))
        (initial_load if day == DAY0 else load)(spark, table, read_csv_feed(spark, path, struct), day)
    bolt, nut, washer = ("A", 10, "bolt, short"), ("A", 11, 'nut "M4"', 20), ("B", 10, "washer", 100)
    assert Counter(map(tuple, table.read_history(spark).collect())) == Counter([
        (*bolt, 500, "I", DAY0), (*nut, "I", DAY0), (*washer, "I", DAY0),
        (*bolt, 550, "U", DAY1), (*nut, "D", DAY1), ("C", 7, None, 900, "I", DAY1),
        ("C", 7, "", 900, "U", DAY2), (*nut, "I", DAY2), (*washer, "D", DAY2),
    ])
    assert Counter(map(tuple, table.read_snapshot(spark).collect())) == Counter([
        (*bolt, 550, "N", DAY1), (*nut, "I", DAY2), ("C", 7, "", 900, "U", DAY2),
    ])


def test_key_returns_and_rerun_and_dates(spark):
    table = _table(spark, "returns")

    def feed(rows):
        return spark.createDataFrame(rows, SCHEMA)

    initial_load(spark, table, feed([(1, "x", "y"), (2, "p", "q")]), DAY0)
    load(spark, table, feed([(2, "p", "q")]), DAY1)
    before = Counter(map(tuple, table.read_history(spark).collect()))
    # The same feed and date again changes no history and tags everything N.
    load(spark, table, feed([(2, "p", "q")]), DAY1)
    assert Counter(map(tuple, table.read_history(spark).collect())) == before
    assert tags(table.read_snapshot(spark)) == {"N": 1}
    # A different feed for a loaded date, or an earlier date, is refused without writes.
    with pytest.raises(LoadRefused):
        load(spark, table, feed([(2, "p", "CHANGED")]), DAY1)
    with pytest.raises(LoadRefused):
        load(spark, table, feed([(2, "p", "q")]), DAY0)
    assert Counter(map(tuple, table.read_history(spark).collect())) == before
    # Key 1 comes back.
    load(spark, table, feed([(1, "x", "y"), (2, "p", "q")]), DAY2)
    one = sorted((r.rec_eff_dt, r.row_opern) for r in table.read_history(spark).where("k = 1").collect())
    assert one == [(DAY0, "I"), (DAY1, "D"), (DAY2, "I")]
    assert history_dates(spark, table.history) == [DAY0, DAY1, DAY2]


def test_schema_errors_write_nothing(spark):
    table = _table(spark, "drift")
    initial_load(spark, table, spark.createDataFrame([(1, "x", "y")], SCHEMA), DAY0)
    bad = [
        spark.createDataFrame([(1, "x", "y", "z")], SCHEMA + ", c STRING"),
        spark.createDataFrame([(1, "x")], "k INT, a STRING"),
        spark.createDataFrame([(1, "x", "y", DAY1)], SCHEMA + ", rec_eff_dt STRING"),
        spark.createDataFrame([("1", "x", "y")], "k STRING, a STRING, b STRING"),
    ]
    for feed in bad:
        with pytest.raises(FeedSchemaError):
            load(spark, table, feed, DAY1)
    assert history_dates(spark, table.history) == [DAY0]
    reordered = spark.createDataFrame([("y", "x", 1)], "b STRING, a STRING, k INT")
    load(spark, table, reordered, DAY1)
    assert tags(table.read_snapshot(spark)) == {"N": 1}


def test_empty_feed_deletes_everything(spark):
    table = _table(spark, "empty")
    initial_load(spark, table, spark.createDataFrame([(1, "x", "y"), (2, "p", "q")], SCHEMA), DAY0)
    result = load(spark, table, spark.createDataFrame([], SCHEMA), DAY1)
    assert result.counts["D"] == 2 and table.read_snapshot(spark).count() == 0


def test_malformed_csv_lines(spark):
    schema = T.StructType.fromDDL("k BIGINT, a STRING, b STRING")
    lines = spark.createDataFrame([("f", 1, "bad,b,c"), ("f", 2, "4,only")], "file_name STRING, line_no BIGINT, line STRING")
    parsed = [tuple(r)[2:] for r in parse_csv_lines(lines, schema).orderBy("line_no").collect()]
    assert parsed == [(None, "b", "c"), (4, "only", None)]


def test_snapshot_restored_from_staging(spark):
    table = _table(spark, "restart")
    initial_load(spark, table, spark.createDataFrame([(1, "x", "y")], SCHEMA), DAY0)
    load(spark, table, spark.createDataFrame([(1, "x", "z"), (2, "p", "q")], SCHEMA), DAY1)
    expected = Counter(map(tuple, table.read_snapshot(spark).collect()))
    spark.sql(f"TRUNCATE TABLE {table.snapshot}")
    from snaptrail.plans.load import try_load

    try_load(spark, table, spark.createDataFrame([(1, "x", "z"), (2, "p", "q")], SCHEMA), DAY1)
    got = Counter(map(tuple, table.read_snapshot(spark).collect()))
    # The snapshot is back; an equal rerun retags the rows N, keeping their values and dates.
    assert Counter((r[0], r[1], r[2], r[4]) for r in got) == Counter((r[0], r[1], r[2], r[4]) for r in expected)


def test_properties_with_unique_keys(spark):
    import random

    rnd = random.Random(5)
    old = [(k, rnd.choice("abc"), rnd.choice([None, "p", "q"])) for k in range(200) if rnd.random() < 0.8]
    new = [(k, rnd.choice("abc"), rnd.choice([None, "p", "q"])) for k in range(200) if rnd.random() < 0.8]
    table = _table(spark, "props")
    initial_load(spark, table, spark.createDataFrame(old, SCHEMA), DAY0)
    load(spark, table, spark.createDataFrame(new, SCHEMA), DAY1)
    snap = table.read_snapshot(spark)
    assert Counter((r.k, r.a, r.b) for r in snap.collect()) == Counter(new)
    latest = (
        table.read_history(spark).groupBy("k").agg(F.max_by(F.struct("a", "b", "row_opern", "rec_eff_dt"), "rec_eff_dt").alias("v"))
        .where("v.row_opern <> 'D'").select("k", "v.a", "v.b", "v.rec_eff_dt")
    )
    assert Counter(map(tuple, latest.collect())) == Counter((r.k, r.a, r.b, r.rec_eff_dt) for r in snap.collect())


def test_validity_ranges_keep_versions_that_differ_only_in_tag(spark):
    from snaptrail.operators.history import validity_ranges

    # Made-up history: the same values tagged I and U on one date, plus an exact repeat.
    rows = [(1, "x", "I", "2024-01-01"), (1, "x", "U", "2024-01-01"), (1, "x", "U", "2024-01-01"), (1, "y", "D", "2024-01-05")]
    history = spark.createDataFrame(rows, "k INT, a STRING, row_opern STRING, rec_eff_dt STRING")
    got = sorted(tuple(r) for r in validity_ranges(history, ["k"]).collect())
    assert got == [(1, "x", "2024-01-01", "2024-01-05"), (1, "x", "2024-01-01", "2024-01-05")]
