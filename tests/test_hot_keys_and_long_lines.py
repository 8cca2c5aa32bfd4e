"""Hot keys of any input are split; long CSV fields parse; streams read tables kept as folders."""

from __future__ import annotations

from collections import Counter

from snaptrail import ChangeSpec, SkewPolicy, classify
from snaptrail.jobs.streams import history_stream_counts
from snaptrail.sources.csv_lines import parse_csv_lines, read_csv_feed

EVERY_ROW = SkewPolicy(sample_fraction=1.0, min_sampled_rows=20, salt_buckets=4)


def test_hot_keys_of_persisted_inputs_are_split_without_changing_the_result(spark):
    stored = spark.createDataFrame([(1, f"a{i}", "2026-01-01") for i in range(60)] + [(2, "gone", "2026-01-01")] * 50 + [(i, "x", "2026-01-01") for i in range(3, 40)], "k int, v string, rec_eff_dt string").persist()
    feed = spark.createDataFrame([(1, "a1"), (1, "b"), (None, "n")] + [(5, "new")] * 70 + [(i, "x") for i in range(8, 60)], "k int, v string").persist()
    plain = classify(stored, feed, ChangeSpec("k"), "2026-01-02", skew=None)
    split = classify(stored, feed, ChangeSpec("k"), "2026-01-02", skew=EVERY_ROW)
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))
    assert "Generate" in split._jdf.queryExecution().toString() and "Generate" not in plain._jdf.queryExecution().toString()


def test_each_side_is_read_once_without_hot_keys(spark, sf001):
    table = spark.read.parquet(f"{sf001}/customer.parquet").selectExpr("c_custkey k", "c_name v")
    plan = classify(table.selectExpr("*", "'2026-01-01' rec_eff_dt"), table, ChangeSpec("k"), "2026-01-02")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_quoted_fields_of_any_length(spark):
    plain, doubled = "x, y" * 25_000, 'say ""hi"", ' * 10_000
    lines = [(f'1,"{plain}","{doubled}","7"',), (f'2,"{plain}',)]
    first, second = parse_csv_lines(spark.createDataFrame(lines, "line string"), keep=()).orderBy("eid").collect()
    assert (first["name"], first["address"], first["phone_num"]) == (plain, doubled.replace('""', '"'), "7")
    assert second["name"] == f'"{plain}'


def test_reader_options_are_passed_on(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("eid;name;address;phone_num\n4;a;b;c\n")
    assert [tuple(r) for r in read_csv_feed(spark, str(tmp_path), sep=";", header=True).collect()] == [(4, "a", "b", "c")]


def test_streams_read_a_table_kept_as_a_folder(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/staff_history.parquet").repartition(3).write.parquet(f"{tmp_path}/staff_history.parquet")
    rows = lambda folder: sorted(map(tuple, history_stream_counts(spark, folder).collect()))
    assert rows(str(tmp_path)) == rows(sf001) != []
