"""Upkeep of the history table against reference SQL, and the laws that trimming must keep."""

import pytest

from snaptrail.jobs import upkeep
from snaptrail.operators.history import state_at
from snaptrail.operators.upkeep import split_at_cutoff
from snaptrail.sources.extracts import read_table
from tests.bags import assert_same_bag, spark_bag

CASES = [
    (upkeep.staff_partition_sizes, upkeep.PARTITION_SIZES_SQL),
    (upkeep.company_headcounts, upkeep.COMPANY_HEADCOUNTS_SQL),
    (upkeep.assignments_with_staff, upkeep.ASSIGNMENTS_WITH_STAFF_SQL),
    (upkeep.trimmed_history, upkeep.TRIMMED_HISTORY_SQL),
    (upkeep.history_without_leavers, upkeep.HISTORY_WITHOUT_LEAVERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, data_dir), data_dir, sql)


def test_trimming_loses_no_row_and_no_later_state(spark, odd):
    history = read_table(spark, odd, "staff_history")
    kept, archived = split_at_cutoff(history, "eid", "2026-01-15")
    assert spark_bag(kept) + spark_bag(archived) == spark_bag(history)
    for day in ("2026-01-15", "2026-02-10"):
        assert spark_bag(state_at(kept, ["eid"], day)) == spark_bag(state_at(history, ["eid"], day))


def test_headcount_of_a_history_without_rows(spark, odd):
    empty = read_table(spark, odd, "staff_history").limit(0)
    assert upkeep.upkeep.headcount_trend(empty, "eid", "org_code").count() == 0
