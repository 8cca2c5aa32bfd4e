"""Classification against a brute-force Python version on random small inputs.

Inputs are made up by hypothesis: few distinct keys (so duplicates are common), NULL keys and
NULL values, and values containing the pipe that the legacy hash joins with.
"""

from __future__ import annotations

import hashlib
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snaptrail import ChangeSpec, SkewPolicy, classify

SCHEMA = "k INT, a STRING, b STRING"
RUN = "2024-01-02"
STORED_DATE = "2024-01-01"

row = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from([None, "x", "y", "x|y"]), st.sampled_from([None, "p", "y", ""]))
rows = st.lists(row, max_size=8)


def legacy_hash(r):
    return hashlib.md5("|".join(v for v in (r[1], r[2]) if v is not None).encode()).hexdigest()


def brute_force(stored, feed, compare):
    out = []
    for s in stored:
        partners = [f for f in feed if s[0] is not None and f[0] == s[0]]
        if not partners:
            out.append((*s, "D", RUN))
        for f in partners:
            same = legacy_hash(s) == legacy_hash(f) if compare == "md5" else (s[1], s[2]) == (f[1], f[2])
            out.append((*s, "N", STORED_DATE) if same else (*f, "U", RUN))
    for f in feed:
        if f[0] is None or not any(s[0] == f[0] for s in stored):
            out.append((*f, "I", RUN))
    return Counter(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=rows, feed=rows)
def test_classify_matches_brute_force(spark, stored, feed):
    s = spark.createDataFrame([(*r, "I", STORED_DATE) for r in stored], SCHEMA + ", row_opern STRING, rec_eff_dt STRING")
    f = spark.createDataFrame(feed, SCHEMA)
    for compare in ("values", "md5"):
        spec = ChangeSpec("k", compare=compare)
        want = brute_force(stored, feed, compare)
        assert Counter(map(tuple, classify(s, f, spec, RUN).collect())) == want
        salted = classify(s, f, spec, RUN, skew=SkewPolicy(sample_fraction=1.0, min_sampled_rows=2, salt_buckets=3))
        assert Counter(map(tuple, salted.collect())) == want
