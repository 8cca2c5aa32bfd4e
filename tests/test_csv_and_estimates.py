"""CSV line parsing against a plain-Python parser of the same rules, and the estimates' error."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from snaptrail.jobs import feeds
from snaptrail.sources.csv_lines import DIRECTORY_SCHEMA, parse_csv_lines, quarantine_csv_lines
from snaptrail.sources.extracts import read_table


def python_fields(line: str):
    """Split one line by the stated rules, one character at a time (the brute-force check)."""
    raw, start, i, in_quotes = [], 0, 0, False
    while i <= len(line):
        if i == len(line) or (line[i] == "," and not in_quotes):
            raw.append(line[start:i])
            start = i + 1
            i += 1
            continue
        if line[i] == '"':
            if in_quotes and i + 1 < len(line) and line[i + 1] == '"':
                i += 2
                continue
            if in_quotes:
                in_quotes = False
            elif i == start:
                in_quotes = True
        i += 1
    return raw


def value(token: str):
    if token == "":
        return None
    if len(token) >= 2 and token[0] == '"' and token[-1] == '"':
        return token[1:-1].replace('""', '"')
    return token


def as_key(token):
    v = value(token)
    if v is None:
        return None
    body = v[1:] if v[:1] in "+-" else v
    if body.isascii() and body.isdigit() and body:
        n = int(v)
        if -(2**63) <= n < 2**63:
            return n
    return None


def python_parse(line: str):
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    toks = python_fields(line)
    padded = toks + [""] * (4 - len(toks))
    return len(toks), (as_key(padded[0]), value(padded[1]), value(padded[2]), value(padded[3]))


# Made-up lines covering quotes, doubled quotes, empty fields, signs, spaces and overflow.
ODD_LINES = [
    '1,"a","b, c","d"', '2,"say ""hi""","x",', '3,,"",""', '+4,a,b,c', '-5,a,b,c', ' 6,a,b,c', '7 ,a,b,c',
    '99999999999999999999,a,b,c', '9223372036854775807,a,b,c', '8,"unterminated,b,c', '9,a"b,c,d',
    '10,a,b,c,d,e', '11,a', '', '\r', '12,"a","b","c"\r', '"13","n","a","p"', 'eid,name,address,phone_num',
    '14,"x\ny",b,c', '15,"",,', ',,,',
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_parse_matches_python_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_table(spark, data_dir, "dir_lines")
    extra = spark.createDataFrame([("made_up.csv", i, s) for i, s in enumerate(ODD_LINES)], lines.schema)
    lines = lines.unionByName(extra)
    want = {}
    for r in lines.collect():
        parsed = python_parse(r.line)
        if parsed is not None:
            want[(r.file_name, r.line_no)] = parsed[1]
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in parse_csv_lines(lines, DIRECTORY_SCHEMA).collect()}
    assert got == want
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine_csv_lines(lines, DIRECTORY_SCHEMA).collect()}
    expect = {}
    for r in lines.collect():
        parsed = python_parse(r.line)
        if parsed is None:
            continue
        n, fields = parsed
        if n != 4:
            expect[(r.file_name, r.line_no)] = "field_count"
        elif fields[0] is None:
            expect[(r.file_name, r.line_no)] = "bad_key"
    assert reasons == expect


def _exact_keys(data_dir):
    con = duckdb.connect()
    path = os.path.join(data_dir, "staff_feed.parquet")
    return dict(con.execute(f"SELECT file_name, count(DISTINCT eid) FROM read_parquet('{path}') GROUP BY 1").fetchall())


def test_approx_distinct_keys_within_five_percent(spark, sf01):
    exact = _exact_keys(sf01)
    for r in feeds.staff_approx_keys(spark, sf01).collect():
        assert abs(r.approx_keys - exact[r.file_name]) <= 0.05 * exact[r.file_name]


def test_changed_share_close_to_exact(spark, sf01):
    con = duckdb.connect()
    for name in ("staff_feed", "feed_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf01, name + '.parquet')}')")
    tracked = ["org_code", "name", "address", "phone_num", "dept", "pay_cents", "skills", "remarks"]
    exact = dict(con.execute(f"""
        WITH files AS (SELECT feed_date, arg_max(file_name, landed_at) AS file_name FROM feed_files
                       WHERE entity = 'staff' GROUP BY feed_date),
        d AS (SELECT feed_date, row_number() OVER (ORDER BY feed_date) AS i, file_name FROM files),
        once AS (SELECT s.*, d.i FROM staff_feed s JOIN d USING (feed_date, file_name) WHERE eid IS NOT NULL
                 QUALIFY count(*) OVER (PARTITION BY s.feed_date, eid) = 1)
        SELECT n.feed_date, avg(CASE WHEN {' AND '.join(f'n.{c} IS NOT DISTINCT FROM o.{c}' for c in tracked)}
                                     THEN 0.0 ELSE 1.0 END)
        FROM once n JOIN once o ON n.eid = o.eid AND n.i = o.i + 1 GROUP BY n.feed_date
    """).fetchall())
    got = {r.feed_date: r.changed_share for r in feeds.staff_changed_share(spark, sf01).collect()}
    assert set(got) == set(exact)
    for d, share in exact.items():
        assert abs(got[d] - share) <= max(0.1 * share, 0.001)


def test_quarantine_and_accepted_lines_split_every_line(spark, sf01):
    from snaptrail.sources.csv_lines import well_formed_csv_lines

    lines = read_table(spark, sf01, "dir_lines")
    non_empty = lines.where(F.regexp_replace("line", "\\r$", "") != "").count()
    rejected = quarantine_csv_lines(lines, DIRECTORY_SCHEMA)
    accepted = well_formed_csv_lines(lines, DIRECTORY_SCHEMA)
    assert rejected.count() + accepted.count() == non_empty
    assert accepted.join(rejected, ["file_name", "line_no"]).count() == 0
    assert accepted.where(F.col("eid").isNull()).count() == 0
    quarantined = feeds.directory_quarantine(spark, sf01)
    assert quarantined.columns == ["file_name", "line_no", "line", "reason"]
    assert quarantined.count() == rejected.count()


def test_parse_matches_python_rules_on_random_lines(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up lines drawn from the characters that matter to the splitter.
    line = st.text(alphabet='a1,"- \ré', max_size=24)

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(line, min_size=1, max_size=40))
    def check(lines):
        df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name STRING, line_no BIGINT, line STRING")
        got = {r.line_no: tuple(r)[2:] for r in parse_csv_lines(df, DIRECTORY_SCHEMA).collect()}
        want = {}
        for i, s in enumerate(lines):
            parsed = python_parse(s)
            if parsed is not None:
                want[i] = parsed[1]
        assert got == want

    check()
