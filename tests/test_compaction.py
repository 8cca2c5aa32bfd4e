"""Merging small files keeps every row, also when it is stopped at any step."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from snaptrail.plans import compact
from snaptrail.sinks.tables import create_history_table, fresh_database
from snaptrail.spec import business_schema

DATES = ["2026-01-01", "2026-01-02", "it's 5%: late", None]


def _scattered(spark):
    """Three writes to every date but the last one, repeated rows included."""
    database = fresh_database(spark, "compaction")
    history = f"{database}.history"
    rows = [(k, "a b", "I", date) for date in DATES for k in (1, 1, None)]
    schema = "k int, v string, row_opern string, rec_eff_dt string"
    create_history_table(spark, history, business_schema(spark.createDataFrame([], schema).schema))
    for _ in range(3):
        spark.createDataFrame(rows, schema).coalesce(1).write.insertInto(history)
    spark.createDataFrame([(7, "alone", "I", "2026-01-09")], schema).coalesce(1).write.insertInto(history)
    return history, f"{database}.helper"


def _rows(spark, history):
    return Counter(map(tuple, spark.table(history).collect()))


def _paths(spark, history):
    return {r[0] for r in spark.table(history).select("_metadata.file_path").collect()}


def test_each_date_ends_in_one_file_and_a_second_run_rewrites_nothing(spark):
    history, helper = _scattered(spark)
    rows, alone = _rows(spark, history), {p for p in _paths(spark, history) if "2026-01-09" in p}
    found = {tuple(r) for r in compact.compact_history(spark, history, helper).collect()}
    assert found == {(date, 9, 3, 1) for date in DATES} | {("2026-01-09", 1, 1, 1)}
    assert _rows(spark, history) == rows
    paths = _paths(spark, history)
    assert alone < paths and not spark.catalog.tableExists(helper)
    again = {tuple(r) for r in compact.compact_history(spark, history, helper).collect()}
    assert again == {(date, 9, 1, 1) for date in DATES} | {("2026-01-09", 1, 1, 1)}
    assert _paths(spark, history) == paths


@pytest.mark.parametrize("call", [1, 2])
@pytest.mark.parametrize("done", [0, 2, 4])
def test_a_stop_while_dates_are_switched_loses_nothing(spark, monkeypatch, call, done):
    history, helper = _scattered(spark)
    rows, point_at, calls = _rows(spark, history), compact.point_at, []

    def stopped(spark, name, folders):
        calls.append(1)
        if len(calls) == call:
            point_at(spark, name, dict(list(folders.items())[:done]))
            raise RuntimeError("stopped")
        point_at(spark, name, folders)

    with monkeypatch.context() as patch:
        patch.setattr(compact, "point_at", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            compact.compact_history(spark, history, helper)
    assert _rows(spark, history) == rows
    found = compact.compact_history(spark, history, helper).collect()
    assert {(r.rec_eff_dt, r.n_files_after) for r in found} == {(d, 1) for d in [*DATES, "2026-01-09"]}
    assert _rows(spark, history) == rows
    assert all("/helper/" not in path for path in _paths(spark, history))


def test_large_dates_are_dealt_over_several_tasks(spark):
    history, _ = _scattered(spark)
    sizes = {date: 4 * compact.FILE_BYTES for date in DATES}
    merged = compact._merged(spark, history, sizes)
    tasks = merged.select("rec_eff_dt", F.spark_partition_id().alias("task")).distinct().groupBy("rec_eff_dt").count().collect()
    assert len(tasks) == len(DATES) and all(1 < r["count"] <= 4 for r in tasks)
    assert merged.count() == 9 * len(DATES)


def test_empty_history_gives_an_empty_result(spark):
    database = fresh_database(spark, "compaction")
    create_history_table(spark, f"{database}.history", spark.createDataFrame([], "k int").schema)
    assert compact.compact_history(spark, f"{database}.history", f"{database}.helper").count() == 0
