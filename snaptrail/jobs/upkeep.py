"""Jobs that look after the staff history: sizes, headcounts, values at a date, trimming, erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptrail.operators import upkeep
from snaptrail.sinks.tables import copy_into_new_table, fresh_database, new_table_name
from snaptrail.sources.extracts import read_table

PERSONAL = ("name", "address", "phone_num", "remarks")


def staff_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct employees per load date, to size shuffles and spot growing duplicates."""
    return upkeep.partition_sizes(read_table(spark, data_dir, "staff_history"), "eid")


def company_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount of every company on every load date, with who joined, left or moved."""
    return upkeep.headcount_trend(read_table(spark, data_dir, "staff_history"), "eid", "org_code")


def assignments_with_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project assignment with its employee's company, department and pay on its first day."""
    assignments = read_table(spark, data_dir, "assign_feed").select("eid", "proj_code", "since")
    return upkeep.values_at(assignments, read_table(spark, data_dir, "staff_history"), "eid", "since", ["org_code", "dept", "pay_cents"])


def trimmed_history(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-15") -> DataFrame:
    """The history without versions replaced by the cutoff date, which go to an archive table."""
    kept, archived = upkeep.split_at_cutoff(read_table(spark, data_dir, "staff_history"), "eid", cutoff)
    database = fresh_database(spark, "staff_retention")
    copy_into_new_table(spark, archived, new_table_name(database, "staff_archive"), partitioned=True)
    copy_into_new_table(spark, kept, history := new_table_name(database, "staff_history"), partitioned=True)
    return spark.table(history)


def history_without_leavers(spark: SparkSession, data_dir: str, left_by: str = "2026-02-01") -> DataFrame:
    """A copy of the history that holds no personal data of employees who left by a date."""
    rows = upkeep.erase_leavers(read_table(spark, data_dir, "staff_history"), "eid", left_by, PERSONAL)
    copy_into_new_table(spark, rows, history := new_table_name(fresh_database(spark, "staff_erasure"), "staff_history"), partitioned=True)
    return spark.table(history)


PARTITION_SIZES_SQL = """
SELECT rec_eff_dt, CAST(sum(n) AS BIGINT), CAST(coalesce(sum(n) FILTER (eid IS NULL), 0) AS BIGINT), count(eid),
       coalesce(max(n) FILTER (eid IS NOT NULL), 0)
FROM (SELECT rec_eff_dt, eid, count(*) AS n FROM staff_history GROUP BY ALL) GROUP BY rec_eff_dt
"""

COMPANY_HEADCOUNTS_SQL = """
WITH h AS (SELECT eid, rec_eff_dt, row_opern, coalesce('=' || org_code, '') AS c FROM staff_history WHERE eid IS NOT NULL),
dates AS (SELECT d, lead(d) OVER (ORDER BY d) AS next FROM (SELECT DISTINCT rec_eff_dt AS d FROM h)),
latest AS (SELECT d, eid, max(rec_eff_dt) AS m FROM dates JOIN h ON rec_eff_dt <= d GROUP BY ALL),
member AS (SELECT DISTINCT l.d, l.eid, h.c FROM latest l JOIN h ON h.eid = l.eid AND h.rec_eff_dt = l.m
           WHERE NOT EXISTS (SELECT 1 FROM h g WHERE g.eid = l.eid AND g.rec_eff_dt = l.m AND g.row_opern = 'D')),
earlier AS (SELECT next AS d, eid, c FROM member JOIN dates USING (d) WHERE next IS NOT NULL),
both_days AS (SELECT d, eid, c, m.here IS NOT NULL AS now, e.here IS NOT NULL AS was
              FROM (SELECT *, 1 AS here FROM member) m FULL JOIN (SELECT *, 1 AS here FROM earlier) e USING (d, eid, c)),
flagged AS (SELECT *, bool_or(now) OVER p AS any_now, bool_or(was) OVER p AS any_was FROM both_days WINDOW p AS (PARTITION BY d, eid))
SELECT d, CASE WHEN c != '' THEN c[2:] END, count(*) FILTER (now),
       count(*) FILTER (now AND NOT was AND NOT any_was), count(*) FILTER (now AND NOT was AND any_was),
       count(*) FILTER (was AND NOT now AND NOT any_now), count(*) FILTER (was AND NOT now AND any_now)
FROM flagged GROUP BY d, c
"""

ASSIGNMENTS_WITH_STAFF_SQL = """
WITH a AS (SELECT DISTINCT eid, proj_code, since FROM assign_feed),
latest AS (SELECT a.eid, since, max(rec_eff_dt) AS m FROM a JOIN staff_history h ON h.eid = a.eid AND rec_eff_dt <= CAST(since AS VARCHAR) GROUP BY ALL),
v AS (SELECT DISTINCT l.eid, l.since, org_code, dept, pay_cents, rec_eff_dt FROM latest l JOIN staff_history h ON h.eid = l.eid AND rec_eff_dt = m
      WHERE NOT EXISTS (SELECT 1 FROM staff_history g WHERE g.eid = l.eid AND g.rec_eff_dt = m AND g.row_opern = 'D'))
SELECT a.eid, proj_code, a.since, org_code, dept, pay_cents, rec_eff_dt FROM a LEFT JOIN v ON v.eid = a.eid AND v.since = a.since
"""

TRIMMED_HISTORY_SQL = """
WITH latest AS (SELECT eid, max(rec_eff_dt) AS m FROM staff_history WHERE rec_eff_dt <= '2026-01-15' GROUP BY eid)
SELECT h.* FROM staff_history h LEFT JOIN latest l ON l.eid = h.eid
WHERE rec_eff_dt > '2026-01-15' OR (rec_eff_dt = m AND NOT EXISTS (
    SELECT 1 FROM staff_history g WHERE g.eid = h.eid AND g.rec_eff_dt = m AND g.row_opern = 'D'))
"""

HISTORY_WITHOUT_LEAVERS_SQL = """
WITH latest AS (SELECT eid, max(rec_eff_dt) AS m FROM staff_history GROUP BY eid),
leavers AS (SELECT DISTINCT eid FROM staff_history JOIN latest USING (eid) WHERE rec_eff_dt = m AND row_opern = 'D' AND m <= '2026-02-01')
SELECT h.* REPLACE (CASE WHEN l.eid IS NULL THEN name END AS name, CASE WHEN l.eid IS NULL THEN address END AS address,
                    CASE WHEN l.eid IS NULL THEN phone_num END AS phone_num, CASE WHEN l.eid IS NULL THEN remarks END AS remarks)
FROM staff_history h LEFT JOIN leavers l ON l.eid = h.eid
"""
