"""Periods, sketches, keys and the streamed state against plain Python over whole small tables."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from snaptrail.jobs import analysis
from snaptrail.operators import keys as key_search
from snaptrail.operators.keys import minimal_keys
from snaptrail.operators.periods import merged_periods, overlapping_versions
from snaptrail.sources.extracts import files_that_count, read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf001, odd) -> str:
    return {"sf0.001": sf001, "odd": odd}[request.param]


def frozen(value):
    return tuple(map(frozen, value)) if isinstance(value, (list, tuple)) else value


def rows_of(spark, folder: str, table: str) -> list:
    return read_table(spark, folder, table).collect()


def by_employee(history: list) -> dict:
    """For each eid its dates, ascending, and the distinct rows of each; no rows where one is a deletion."""
    found = defaultdict(lambda: defaultdict(set))
    for row in history:
        if row.eid is not None:
            found[row.eid][row.rec_eff_dt].add(frozen(row))
    return found


def test_assignments_meet_every_version_valid_during_them(spark, folder):
    history, lasted = rows_of(spark, folder, "staff_history"), {}
    for r in rows_of(spark, folder, "assign_feed"):
        if r.eid is not None and r.since is not None:
            lasted[r.eid, r.proj_code, r.since] = max(lasted.get((r.eid, r.proj_code, r.since), ""), r.feed_date)
    dates, versions, wanted = defaultdict(set), defaultdict(set), set()
    for r in history:
        dates[r.eid].add(r.rec_eff_dt)
        if r.row_opern != "D":
            versions[r.eid].add((r.org_code, r.dept, r.pay_cents, r.rec_eff_dt))
    for (eid, project, since), last in lasted.items():
        for org, dept, pay, start in versions[eid]:
            end = min((d for d in dates[eid] if d > start), default=None)
            if str(since) <= last and start <= last and (end is None or end > str(since)):
                wanted.add((eid, project, since, last, org, dept, pay, start, end))
    got = analysis.assignment_costs(spark, folder)
    assert Counter(map(tuple, got.collect())) == Counter(wanted)
    assert "Cartesian" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()


def plain_periods(history: list) -> list[tuple]:
    found = []
    for eid, states in by_employee(history).items():
        dates = sorted(states)
        held = [set() if any(r[-2] == "D" for r in states[d]) else {(r[1], r[5]) for r in states[d]} for d in dates]
        for post in set().union(*held):
            for here, run in groupby(range(len(dates)), key=lambda n: post in held[n]):
                run = list(run)
                if here:
                    found.append((eid, *post, dates[run[0]], dates[run[-1] + 1] if run[-1] + 1 < len(dates) else None))
    return found


def test_posts_are_merged_over_other_changes(spark, folder):
    wanted = plain_periods(rows_of(spark, folder, "staff_history"))
    assert Counter(map(tuple, analysis.staff_posts(spark, folder).collect())) == Counter(wanted)


def test_returns_start_new_periods(spark):
    rows = [(1, "a", 1, "I", "01"), (1, "a", 2, "U", "02"), (1, "b", 2, "U", "03"), (1, "a", 2, "U", "04"), (1, "a", 2, "D", "05"), (1, "a", 2, "I", "06"), (None, "a", 1, "I", "01")]
    history = spark.createDataFrame(rows, "k int, v string, pay int, row_opern string, rec_eff_dt string")
    assert sorted(tuple(r)[2:] + (r.v,) for r in merged_periods(history, "k", ["v"]).collect()) == [("01", "03", "a"), ("03", "04", "b"), ("04", "05", "a"), ("06", None, "a")]


def test_no_spans_overlap_nothing(spark):
    history = spark.createDataFrame([(1, "a", "I", "2026-01-01")], "k int, v string, row_opern string, rec_eff_dt string")
    assert overlapping_versions(spark.createDataFrame([], "k int, a string, b string"), history, "k", "a", "b", ["v"]).collect() == []


def test_key_changes_are_estimated_from_sketches(spark, folder):
    keys = defaultdict(set)
    for r in rows_of(spark, folder, "staff_feed"):
        keys[r.file_name] |= {r.eid} - {None}
    got = {(r.old_file, r.new_file): (r.n_gained, r.n_lost) for r in analysis.staff_key_changes(spark, folder).collect()}
    assert set(got) == {(a, b) for a in keys for b in keys if a < b}
    for (a, b), estimates in got.items():
        for estimate, exact in zip(estimates, (len(keys[b] - keys[a]), len(keys[a] - keys[b]))):
            assert abs(estimate - exact) <= 0.1 * exact + 0.001 * len(keys[a] | keys[b])


def test_sketches_stay_small_and_close(spark):
    from snaptrail.operators.sketches import estimated_key_changes, key_sketches

    ids = spark.range(600_000)
    feed = ids.select("id", F.lit("a").alias("file_name")).union(ids.select(F.col("id") + 3000, F.lit("b"))).union(spark.createDataFrame([(None, "c")], "id long, file_name string"))
    made = key_sketches(feed, "id").persist()
    assert made.agg(F.max(F.length("keys"))).first()[0] < 1 << 20
    got = {(r.old_file, r.new_file): (r.n_gained, r.n_lost) for r in estimated_key_changes(made).collect()}
    assert all(abs(n - 3000) <= 300 + 603 for n in got["a", "b"])
    assert got["a", "c"][0] == 0 and abs(got["a", "c"][1] - 600_000) < 60_000


def test_pay_quantiles_are_near_and_use_earlier_dates(spark, folder):
    plan = {r.file_name: r.feed_date for r in files_that_count(read_table(spark, folder, "feed_files"), "staff").collect()}
    pays = defaultdict(list)
    for r in rows_of(spark, folder, "staff_feed"):
        if r.file_name in plan and r.pay_cents is not None:
            pays[r.org_code, plan[r.file_name]].append(r.pay_cents)

    def near(value, among, q):
        return value in among and sum(x < value for x in among) / len(among) - 0.02 <= q <= sum(x <= value for x in among) / len(among) + 0.02

    got = analysis.company_pay_drift(spark, folder).collect()
    assert Counter((r.org_code, r.feed_date, r.n_paid) for r in got) == Counter((*k, len(v)) for k, v in pays.items())
    for r in got:
        own, before = pays[r.org_code, r.feed_date], [x for (org, date), v in pays.items() if org == r.org_code and date < r.feed_date for x in v]
        assert near(r.p10, own, 0.1) and near(r.p50, own, 0.5) and near(r.p90, own, 0.9)
        assert r.p50_before is None if not before else near(r.p50_before, before, 0.5)


def plain_keys(rows: set[tuple], columns: list[str]) -> set[tuple]:
    found: list[tuple] = []
    for size in range(len(columns) + 1):
        for tried in combinations(range(len(columns)), size):
            if not any(set(k) <= set(tried) for k in found) and len({tuple(r[i] for i in tried) for r in rows}) == len(rows):
                found.append(tried)
    return {tuple(columns[i] for i in k) for k in found}


def test_smallest_keys_of_every_file(spark, folder):
    columns, files = ["alloc_pct", "eid", "proj_code", "role", "since"], defaultdict(set)
    for r in rows_of(spark, folder, "assign_feed"):
        files[r.file_name].add(tuple(r[c] for c in columns))
    wanted = {(name, key) for name, rows in files.items() for key in plain_keys(rows, columns)}
    assert Counter((r.file_name, tuple(r.key_cols)) for r in analysis.assignment_keys(spark, folder).collect()) == Counter(wanted)


def test_keys_of_odd_tables(spark):
    rng = random.Random(8)
    rows = [(g, *(rng.choice([None, 1, 2]) for _ in range(4))) for g in "abcdefgh" for _ in range(ord(g) - 96)] + [(None, 1, 1, 1, 1)] * 2
    table = spark.createDataFrame(rows, "g string, b int, a int, c int, d int")
    wanted = {(g, k) for g in {r[0] for r in rows} for k in plain_keys({(r[2], r[1], r[3], r[4]) for r in rows if r[0] == g}, ["a", "b", "c", "d"])}
    assert {(r.g, tuple(r.key_cols)) for r in minimal_keys(table, ["b", "a", "c", "d"], "g").collect()} == wanted
    assert minimal_keys(table.limit(0), ["a"], "g").collect() == []


def test_few_sets_are_tried_for_a_key(spark, monkeypatch):
    tried, search = [], key_search._repeated_sets

    def noted(distinct, columns, by, sets):
        tried.extend(s for some in sets.values() for s in some)
        return search(distinct, columns, by, sets)

    monkeypatch.setattr(key_search, "_repeated_sets", noted)
    # Names that the search could use itself, and 0.0 next to the equal -0.0.
    rows = [(None, x, y, 0, "s", None, 0.0 * y) for x in (None, 1, 2) for y in (-1, 1)]
    table = spark.createDataFrame(rows, "g STRING, _by INT, _n INT, _set INT, `a.b` STRING, c STRING, d DOUBLE")
    assert [tuple(r) for r in minimal_keys(table, table.columns[1:], "g").collect()] == [(None, ["_by", "_n"])]
    # Each column, all but each column, and the two that no key can lack; none of the sets between.
    assert len(tried) == 6 + 6 + 1


def current(history: list) -> Counter:
    latest = {eid: states[max(states)] for eid, states in by_employee(history).items()}
    return Counter(row for rows in latest.values() if not any(r[-2] == "D" for r in rows) for row in rows)


def test_state_followed_by_stream(spark, folder):
    got = analysis.staff_followed_by_stream(spark, folder).collect()
    assert Counter(map(frozen, got)) == current(rows_of(spark, folder, "staff_history"))
