"""Streaming jobs restarted from their checkpoints: nothing is loaded or counted twice.

Files land in a scratch folder in two steps, with the stream stopped in between. All rows are
made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snaptrail import ChangeSpec
from snaptrail.operators.history import change_counts_per_date
from snaptrail.plans.load import LoadResult, TrackedTable
from snaptrail.sinks.tables import fresh_database, new_table_name
from snaptrail.streaming.change_counts import stream_change_counts
from snaptrail.streaming import file_loads
from snaptrail.streaming.file_loads import create_load_log, file_loader, run_file_loads

HISTORY_SCHEMA = "k BIGINT, a STRING, row_opern STRING, rec_eff_dt STRING"
FEED_SCHEMA = "file_name STRING, k BIGINT, a STRING"


def _land(folder: str, name: str, columns: dict) -> None:
    pq.write_table(pa.table(columns), os.path.join(folder, name))


def test_change_counts_survive_a_restart(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = new_table_name(fresh_database(spark, "stream_counts"), "counts")
    first = {"k": [1, 2, None, 2], "a": ["x", "y", "z", "y"], "row_opern": ["I", "I", "I", "I"],
             "rec_eff_dt": ["2024-01-01"] * 4}
    second = {"k": [1, 3, 2], "a": ["x2", "w", "y"], "row_opern": ["U", "I", "D"], "rec_eff_dt": ["2024-01-02"] * 3}
    _land(landing, "h1.parquet", first)
    source = spark.readStream.schema(HISTORY_SCHEMA).parquet(landing)
    stream_change_counts(source, result, checkpoint)
    assert {r.rec_eff_dt: (r.n_i, r.n_u, r.n_d) for r in spark.table(result).collect()} == {"2024-01-01": (4, 0, 0)}
    _land(landing, "h2.parquet", second)
    stream_change_counts(spark.readStream.schema(HISTORY_SCHEMA).parquet(landing), result, checkpoint)
    batch = change_counts_per_date(spark.read.schema(HISTORY_SCHEMA).parquet(landing))
    assert Counter(map(tuple, spark.table(result).collect())) == Counter(map(tuple, batch.collect()))


def test_file_loads_run_each_file_once(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    database = fresh_database(spark, "stream_loads")
    table = TrackedTable.in_database(database, "t", ChangeSpec("k"))
    table.create(spark, spark.createDataFrame([], "k BIGINT, a STRING").schema)
    log = new_table_name(database, "load_log")
    create_load_log(spark, log)
    deliveries = spark.createDataFrame(
        [("d1.parquet", "2024-01-01", 1), ("d2.parquet", "2024-01-02", 2), ("d0.parquet", "2023-12-31", 3)],
        "file_name STRING, feed_date STRING, landed_at INT",
    )
    loader = file_loader(table, deliveries, log, lambda rows: rows.select("k", "a"))
    _land(landing, "d1.parquet", {"file_name": ["d1.parquet"] * 2, "k": [1, 2], "a": ["x", "y"]})
    run_file_loads(spark.readStream.schema(FEED_SCHEMA).parquet(landing), loader, checkpoint)
    _land(landing, "d2.parquet", {"file_name": ["d2.parquet"] * 2, "k": [2, 3], "a": ["y2", "z"]})
    # A late file dated before the loaded dates arrives last and is refused.
    _land(landing, "d0.parquet", {"file_name": ["d0.parquet"], "k": [9], "a": ["late"]})
    run_file_loads(spark.readStream.schema(FEED_SCHEMA).parquet(landing), loader, checkpoint)
    run_file_loads(spark.readStream.schema(FEED_SCHEMA).parquet(landing), loader, checkpoint)

    # Handing the same rows over again, as a replayed batch would, loads nothing twice; rows of
    # a loaded file in another batch are an error.
    arrived = spark.read.schema(FEED_SCHEMA).parquet(landing)
    loader(arrived.where("file_name = 'd1.parquet'"), 0)
    loader(arrived.where("file_name != 'd1.parquet'"), 1)
    with pytest.raises(ValueError, match="d1.parquet"):
        loader(arrived, 99)
    outcomes = {r.file_name: (r.accepted, r.n_i, r.n_u, r.n_d) for r in spark.table(log).collect()}
    assert outcomes == {"d1.parquet": (True, 2, 0, 0), "d2.parquet": (True, 1, 1, 1), "d0.parquet": (False, 0, 0, 0)}
    assert spark.table(log).count() == 3
    history = Counter((r.k, r.row_opern, r.rec_eff_dt) for r in table.read_history(spark).collect())
    assert history == Counter([(1, "I", "2024-01-01"), (2, "I", "2024-01-01"),
                               (2, "U", "2024-01-02"), (3, "I", "2024-01-02"), (1, "D", "2024-01-02")])
    snap = {r.k: (r.a, r.row_opern) for r in table.read_snapshot(spark).where(F.col("k").isNotNull()).collect()}
    assert snap == {2: ("y2", "U"), 3: ("z", "I")}


def test_file_loaded_before_its_log_entry_is_not_loaded_again(spark):
    from snaptrail.plans.load import last_loaded_source, load

    database = fresh_database(spark, "stream_gap")
    table = TrackedTable.in_database(database, "t", ChangeSpec("k"))
    table.create(spark, spark.createDataFrame([], "k BIGINT, a STRING").schema)
    log = new_table_name(database, "load_log")
    create_load_log(spark, log)
    rows = spark.createDataFrame([("d1.parquet", 1, "x"), ("d1.parquet", 2, "y")], FEED_SCHEMA)
    # The load finished, but the run stopped before writing its log entry.
    load(spark, table, rows.select("k", "a"), "2024-01-01", source="d1.parquet")
    assert last_loaded_source(spark, table) == ("d1.parquet", "2024-01-01")
    deliveries = spark.createDataFrame([("d1.parquet", "2024-01-01", 1)], "file_name STRING, feed_date STRING, landed_at INT")
    file_loader(table, deliveries, log, lambda r: r.select("k", "a"))(rows, 0)
    assert [tuple(r)[:6] for r in spark.table(log).collect()] == [("d1.parquet", "2024-01-01", True, 2, 0, 0)]
    assert table.read_history(spark).count() == 2
    assert Counter(r.row_opern for r in table.read_snapshot(spark).collect()) == {"I": 2}


def test_a_file_spread_over_batches_is_loaded_whole(spark):
    landing, checkpoint = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    database = fresh_database(spark, "stream_parts")
    table = TrackedTable.in_database(database, "t", ChangeSpec("k"))
    table.create(spark, spark.createDataFrame([], "k BIGINT, a STRING").schema)
    log, arrivals = new_table_name(database, "load_log"), new_table_name(database, "arrivals")
    create_load_log(spark, log)
    deliveries = spark.createDataFrame([("b", "2024-01-02", 2), ("a", "2024-01-01", 1)], "file_name STRING, feed_date STRING, landed_at INT")
    loader = file_loader(table, deliveries, log, lambda rows: rows.select("k", "a"))
    stream = lambda: spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    _land(landing, "1.parquet", {"file_name": ["a", "b"], "k": [1, 1], "a": ["x", "y"]})
    _land(landing, "2.parquet", {"file_name": ["b", "a"], "k": [3, 2], "a": ["z", "x"]})
    for _ in range(2):
        run_file_loads(stream(), loader, checkpoint, arrivals)
        outcomes = {r.file_name: (r.accepted, r.n_i, r.n_u, r.n_d) for r in spark.table(log).collect()}
        assert outcomes == {"a": (True, 2, 0, 0), "b": (True, 1, 1, 1)} and spark.table(log).count() == 2
    _land(landing, "3.parquet", {"file_name": ["b"], "k": [4], "a": ["late"]})
    with pytest.raises(ValueError, match="loaded before.*b"):
        run_file_loads(stream(), loader, checkpoint, arrivals)


def test_arrived_files_are_told_apart_without_reading_their_rows(spark, monkeypatch):
    database = fresh_database(spark, "stream_names")
    table = TrackedTable.in_database(database, "t", ChangeSpec("k")).create(spark, spark.createDataFrame([], "k BIGINT, a STRING").schema)
    log, arrivals = new_table_name(database, "load_log"), new_table_name(database, "arrivals")
    create_load_log(spark, log)
    names = ["b=1/50%.csv", "ä b:c", "a"]
    # The delivery log lists one file twice: both entries are logged.
    listed = [(name, f"2024-01-0{i}", i) for i, name in enumerate([*names, "a"], 1)]
    loader = file_loader(table, spark.createDataFrame(listed, "file_name STRING, feed_date STRING, landed_at INT"), log, lambda rows: rows)
    keep = file_loads._keeper(arrivals, "file_name")
    keep(spark.createDataFrame([(name, 1, "x") for name in names] * 2, FEED_SCHEMA), 0)
    keep(spark.createDataFrame([("a", 2, None)], FEED_SCHEMA), 10)
    loaded = []

    def refuse(spark, table, feed, run_date, source):
        loaded.append((source, run_date, feed))
        return LoadResult(run_date, accepted=False)

    def aggregated(*_):
        raise AssertionError("the arrived rows are aggregated")

    with monkeypatch.context() as patch:
        patch.setattr(file_loads, "try_load", refuse)
        for method in ("distinct", "groupBy"):
            patch.setattr(type(spark.range(1)), method, aggregated)
        file_loads.load_arrived(spark, arrivals, loader)
    assert [(source, date, feed.count()) for source, date, feed in loaded] == [
        (names[0], "2024-01-01", 2), (names[1], "2024-01-02", 2), ("a", "2024-01-03", 3), ("a", "2024-01-04", 3)]
    assert Counter((r.file_name, r.batch_id) for r in spark.table(log).collect()) == {(names[0], 0): 1, (names[1], 0): 1, ("a", 10): 2}
    keep(spark.createDataFrame([(None, 1, "x")], FEED_SCHEMA), 11)
    with pytest.raises(ValueError, match="doesn't list.*None"):
        file_loads.load_arrived(spark, arrivals, loader)


def test_files_missing_from_the_delivery_log_are_an_error(spark):
    database = fresh_database(spark, "stream_unlisted")
    table = TrackedTable.in_database(database, "t", ChangeSpec("k"))
    log = new_table_name(database, "load_log")
    create_load_log(spark, log)
    deliveries = spark.createDataFrame([("a", "2024-01-01", 1)], "file_name STRING, feed_date STRING, landed_at INT")
    with pytest.raises(ValueError, match="doesn't list.*unknown"):
        file_loader(table, deliveries, log, lambda r: r)(spark.createDataFrame([("unknown", 1, "x")], FEED_SCHEMA), 0)
