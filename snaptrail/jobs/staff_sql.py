"""Reference SQL for the staff classification jobs, for DuckDB or Spark SQL.

It states what the classification returns without the full outer join the engine uses:
inserts and deletes through ``NOT EXISTS``, updates and unchanged rows through an inner join,
so tests can check the engine's plan against an independent formulation. Tables are read
from views named after them (``staff_snapshot``, ``staff_feed``).
"""

from __future__ import annotations

STAFF_BUSINESS = ["eid", "org_code", "name", "address", "phone_num", "dept", "pay_cents", "skills", "remarks", "extracted_at"]
STAFF_TRACKED = ["org_code", "name", "address", "phone_num", "dept", "pay_cents", "skills", "remarks"]


def _hash_text(alias: str, tracked) -> str:
    """The legacy hash input: non-NULL tracked values joined by '|', in name order."""
    parts = []
    for c in sorted(tracked):
        if c == "skills":
            parts.append(
                f"CASE WHEN len(list_filter({alias}.skills, lambda x: x IS NOT NULL)) > 0 "
                f"THEN array_to_string(list_filter({alias}.skills, lambda x: x IS NOT NULL), '|') END"
            )
        else:
            parts.append(f"CAST({alias}.{c} AS VARCHAR)")
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def classification_sql(stored: str, feed: str, business, keys, tracked, run_date: str, compare: str = "values") -> str:
    """Every stored and feed row tagged I, U, D or N, written without a full outer join."""
    keys_eq = " AND ".join(f"s.{k} = f.{k}" for k in keys)
    if compare == "md5":
        same = f"{_hash_text('s', tracked)} = {_hash_text('f', tracked)}"
    elif tracked:
        same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM f.{c}" for c in tracked)
    else:
        same = "TRUE"
    fcols = ", ".join(f"f.{c}" for c in business)
    scols = ", ".join(f"s.{c}" for c in business)
    return f"""
WITH s AS ({stored}), f AS ({feed})
SELECT {fcols}, 'I' AS row_opern, '{run_date}' AS rec_eff_dt
FROM f WHERE NOT EXISTS (SELECT 1 FROM s WHERE {keys_eq})
UNION ALL
SELECT {scols}, 'D' AS row_opern, '{run_date}' AS rec_eff_dt
FROM s WHERE NOT EXISTS (SELECT 1 FROM f WHERE {keys_eq})
UNION ALL
SELECT {fcols}, 'U' AS row_opern, '{run_date}' AS rec_eff_dt
FROM s JOIN f ON {keys_eq} WHERE NOT ({same})
UNION ALL
SELECT {scols}, 'N' AS row_opern, s.rec_eff_dt AS rec_eff_dt
FROM s JOIN f ON {keys_eq} WHERE {same}
"""


_FEED = f"SELECT {', '.join(STAFF_BUSINESS)} FROM staff_feed WHERE file_name = 'staff_2026-03-02.parquet'"
_NEXT_FEED = f"SELECT {', '.join(STAFF_BUSINESS)} FROM staff_feed WHERE file_name = 'staff_2026-03-03.parquet'"

#: All rows of the first extract classified against the stored snapshot.
STAFF_CLASSIFY_SQL = classification_sql("SELECT * FROM staff_snapshot", _FEED, STAFF_BUSINESS, ["eid"], STAFF_TRACKED, "2026-03-02")
#: The same with remarks and skills ignored.
STAFF_CLASSIFY_IGNORING_FREE_TEXT_SQL = classification_sql(
    "SELECT * FROM staff_snapshot", _FEED, STAFF_BUSINESS, ["eid"], [c for c in STAFF_TRACKED if c not in ("remarks", "skills")], "2026-03-02"
)
#: The same compared by the legacy MD5 hash.
STAFF_CLASSIFY_BY_HASH_SQL = classification_sql(
    "SELECT * FROM staff_snapshot", _FEED, STAFF_BUSINESS, ["eid"], STAFF_TRACKED, "2026-03-02", compare="md5"
)
#: The same with no tracked column.
STAFF_CLASSIFY_KEYS_ONLY_SQL = classification_sql("SELECT * FROM staff_snapshot", _FEED, STAFF_BUSINESS, ["eid"], [], "2026-03-02")
#: The second extract classified against the first one.
STAFF_FEED_TO_FEED_SQL = classification_sql(
    f"SELECT *, '2026-03-02' AS rec_eff_dt FROM ({_FEED})", _NEXT_FEED, STAFF_BUSINESS, ["eid"], STAFF_TRACKED, "2026-03-03"
)

STAFF_CHANGE_SET_SQL = f"SELECT * FROM ({STAFF_CLASSIFY_SQL}) WHERE row_opern <> 'N'"
STAFF_NEXT_SNAPSHOT_SQL = f"SELECT * FROM ({STAFF_CLASSIFY_SQL}) WHERE row_opern <> 'D'"
STAFF_LIVE_CHANGES_SQL = f"SELECT * FROM ({STAFF_CLASSIFY_SQL}) WHERE row_opern IN ('I', 'U')"
STAFF_INSERTED_SQL = f"SELECT * FROM ({STAFF_CLASSIFY_SQL}) WHERE row_opern = 'I'"
STAFF_UPDATED_SQL = f"SELECT * FROM ({STAFF_CLASSIFY_SQL}) WHERE row_opern = 'U'"
STAFF_DELETED_SQL = f"SELECT * FROM ({STAFF_CLASSIFY_SQL}) WHERE row_opern = 'D'"
STAFF_UNCHANGED_SQL = f"SELECT * FROM ({STAFF_CLASSIFY_SQL}) WHERE row_opern = 'N'"
STAFF_CHANGE_COUNTS_SQL = f"""
SELECT t.row_opern, CAST(count(c.row_opern) AS BIGINT) AS n_rows
FROM (VALUES ('I'), ('U'), ('D'), ('N')) t(row_opern)
LEFT JOIN ({STAFF_CLASSIFY_SQL}) c ON c.row_opern = t.row_opern
GROUP BY t.row_opern
"""
STAFF_ORG_COUNTS_SQL = f"""
SELECT org_code,
       CAST(count(*) FILTER (WHERE row_opern = 'I') AS BIGINT) AS n_i,
       CAST(count(*) FILTER (WHERE row_opern = 'U') AS BIGINT) AS n_u,
       CAST(count(*) FILTER (WHERE row_opern = 'D') AS BIGINT) AS n_d,
       CAST(count(*) FILTER (WHERE row_opern = 'N') AS BIGINT) AS n_n
FROM ({STAFF_CLASSIFY_SQL}) GROUP BY org_code
"""
STAFF_ROW_HASH_SQL = f"SELECT f.*, {_hash_text('f', STAFF_TRACKED)} AS hash FROM ({_FEED}) f"
STAFF_KEY_ONLY_HASH_SQL = f"SELECT eid, md5('1') AS hash FROM ({_FEED})"
STAFF_UNMATCHED_KEYS_SQL = f"""
WITH s AS (SELECT * FROM staff_snapshot), f AS ({_FEED})
SELECT 'stored' AS side, eid, name FROM s WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.eid = s.eid)
UNION ALL
SELECT 'feed' AS side, eid, name FROM f WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.eid = f.eid)
"""
STAFF_MATCHED_KEYS_SQL = f"""
WITH s AS (SELECT * FROM staff_snapshot), f AS ({_FEED})
SELECT s.eid, s.rec_eff_dt AS stored_rec_eff_dt, f.extracted_at AS feed_extracted_at,
       {' AND '.join(f's.{c} IS NOT DISTINCT FROM f.{c}' for c in STAFF_TRACKED)} AS same
FROM s JOIN f ON s.eid = f.eid
"""
STAFF_STAMPED_SQL = f"""
SELECT *, 'U' AS row_opern, '2026-03-02' AS rec_eff_dt FROM ({_FEED})
UNION ALL
SELECT {', '.join(STAFF_BUSINESS)}, 'N' AS row_opern, rec_eff_dt FROM staff_snapshot
"""
STAFF_HISTORY_COUNTS_SQL = """
SELECT rec_eff_dt,
       CAST(count(*) FILTER (WHERE row_opern = 'I') AS BIGINT) AS n_i,
       CAST(count(*) FILTER (WHERE row_opern = 'U') AS BIGINT) AS n_u,
       CAST(count(*) FILTER (WHERE row_opern = 'D') AS BIGINT) AS n_d
FROM staff_history GROUP BY rec_eff_dt
"""

_CMP_COLS = [c for c in STAFF_BUSINESS] + ["rec_eff_dt"]
_PAIRS = f"""
SELECT s.eid, s.rec_eff_dt AS s_rec_eff_dt,
       {', '.join(f's.{c} AS s_{c}, f.{c} AS f_{c}' for c in STAFF_TRACKED)},
       {' AND '.join(f's.{c} IS NOT DISTINCT FROM f.{c}' for c in STAFF_TRACKED)} AS same,
       {_hash_text('s', STAFF_TRACKED)} AS s_hash, {_hash_text('f', STAFF_TRACKED)} AS f_hash
FROM staff_snapshot s JOIN ({_FEED}) f ON s.eid = f.eid
"""

#: Before and after images of every updated pair.
STAFF_UPDATE_IMAGES_SQL = f"""
SELECT eid, s_rec_eff_dt AS old_rec_eff_dt, {', '.join(f's_{c} AS old_{c}, f_{c} AS new_{c}' for c in STAFF_TRACKED)}
FROM ({_PAIRS}) WHERE NOT same
"""
#: Per tracked column, the updated pairs in which it changed.
STAFF_CHANGED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE s_{c} IS DISTINCT FROM f_{c}) AS BIGINT) AS n_changed "
    f"FROM ({_PAIRS}) WHERE NOT same"
    for c in STAFF_TRACKED
)
#: Pairs whose values differ while the legacy hashes agree.
STAFF_HASH_BLIND_SPOTS_SQL = f"SELECT eid, s_rec_eff_dt AS stored_rec_eff_dt, s_hash AS hash FROM ({_PAIRS}) WHERE NOT same AND s_hash = f_hash"


def _canon(expr: str, column: str) -> str:
    tidy = "lower(regexp_replace(nfc_normalize({x}), '^\\s+|\\s+$', '', 'g'))"
    if column == "skills":
        return f"list_transform({expr}, lambda x: {tidy.format(x='x')})"
    if column == "pay_cents":
        return expr
    return tidy.format(x=expr)


#: Updated pairs whose differences vanish after NFC, edge-space trimming and lower-casing.
STAFF_COSMETIC_UPDATES_SQL = f"""
SELECT eid, list_sort(list_filter([{', '.join(f"CASE WHEN s_{c} IS DISTINCT FROM f_{c} THEN '{c}' END" for c in STAFF_TRACKED)}],
                                  lambda x: x IS NOT NULL)) AS columns
FROM ({_PAIRS})
WHERE NOT same AND {' AND '.join(f"{_canon(f's_{c}', c)} IS NOT DISTINCT FROM {_canon(f'f_{c}', c)}" for c in STAFF_TRACKED)}
"""
#: Deleted and inserted rows of one load with identical tracked values.
STAFF_REKEY_CANDIDATES_SQL = f"""
WITH c AS ({STAFF_CLASSIFY_SQL})
SELECT d.eid AS old_eid, i.eid AS new_eid FROM c d JOIN c i
  ON {' AND '.join(f'd.{c} IS NOT DISTINCT FROM i.{c}' for c in STAFF_TRACKED)}
WHERE d.row_opern = 'D' AND i.row_opern = 'I'
"""


def state_sql(as_of: str | None) -> str:
    """The distinct live rows of each non-NULL eid on its latest date not after ``as_of``."""
    bound = f" AND rec_eff_dt <= '{as_of}'" if as_of else ""
    return f"""
SELECT DISTINCT r.* FROM (
  SELECT h.* FROM (SELECT * FROM staff_history WHERE eid IS NOT NULL{bound}) h
  JOIN (SELECT eid, max(rec_eff_dt) AS d FROM staff_history WHERE eid IS NOT NULL{bound} GROUP BY eid) l
    ON h.eid = l.eid AND h.rec_eff_dt = l.d
) r
WHERE NOT EXISTS (SELECT 1 FROM staff_history x WHERE x.eid = r.eid AND x.rec_eff_dt = r.rec_eff_dt AND x.row_opern = 'D')
"""


STAFF_AS_OF_SQL = state_sql("2026-01-15")
STAFF_REBUILD_SQL = f"""
SELECT {', '.join(STAFF_BUSINESS)}, CASE WHEN rec_eff_dt = '2026-02-01' THEN row_opern ELSE 'N' END AS row_opern, rec_eff_dt
FROM ({state_sql('2026-02-01')})
"""
STAFF_VALIDITY_RANGES_SQL = f"""
WITH h AS (SELECT * FROM staff_history WHERE eid IS NOT NULL),
v AS (SELECT {', '.join(STAFF_BUSINESS)}, rec_eff_dt FROM (SELECT DISTINCT * FROM h WHERE row_opern IN ('I', 'U')))
SELECT {', '.join(f'v.{c}' for c in STAFF_BUSINESS)}, v.rec_eff_dt AS valid_from,
       (SELECT min(x.rec_eff_dt) FROM h x WHERE x.eid = v.eid AND x.rec_eff_dt > v.rec_eff_dt) AS valid_to
FROM v
"""
STAFF_REAPPEARING_KEYS_SQL = """
WITH h AS (SELECT DISTINCT eid, rec_eff_dt, row_opern FROM staff_history WHERE eid IS NOT NULL)
SELECT d.eid, d.rec_eff_dt AS deleted_on, min(i.rec_eff_dt) AS returned_on
FROM h d JOIN h i ON i.eid = d.eid AND i.row_opern = 'I' AND i.rec_eff_dt > d.rec_eff_dt
WHERE d.row_opern = 'D' GROUP BY d.eid, d.rec_eff_dt
"""
STAFF_DUPLICATE_KEYS_SQL = """
SELECT eid, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM (SELECT *, count(*) AS n FROM staff_snapshot GROUP BY ALL) GROUP BY eid HAVING sum(n) > 1
"""
_NO_TAG = [c for c in _CMP_COLS]
STAFF_CONSISTENCY_SQL = f"""
WITH live AS (SELECT DISTINCT {', '.join(_NO_TAG)} FROM ({state_sql(None)})),
snap AS (SELECT DISTINCT {', '.join(_NO_TAG)} FROM staff_snapshot WHERE eid IS NOT NULL),
lk AS (SELECT DISTINCT eid FROM live), sk AS (SELECT DISTINCT eid FROM snap)
SELECT eid, 'missing_in_snapshot' AS issue FROM lk WHERE eid NOT IN (SELECT eid FROM sk)
UNION ALL SELECT eid, 'missing_in_history' FROM sk WHERE eid NOT IN (SELECT eid FROM lk)
UNION ALL SELECT DISTINCT eid, 'values_differ' FROM (
  SELECT eid FROM (SELECT * FROM live EXCEPT SELECT * FROM snap)
  UNION SELECT eid FROM (SELECT * FROM snap EXCEPT SELECT * FROM live)
) WHERE eid IN (SELECT eid FROM lk) AND eid IN (SELECT eid FROM sk)
"""
_PAYLOAD = ", ".join(STAFF_TRACKED)
STAFF_CHANGES_BETWEEN_SQL = f"""
WITH o AS ({state_sql('2026-01-01')}), n AS ({state_sql('2026-02-15')}),
ok AS (SELECT eid, max(rec_eff_dt) AS d FROM o GROUP BY eid), nk AS (SELECT eid, max(rec_eff_dt) AS d FROM n GROUP BY eid),
k AS (SELECT coalesce(ok.eid, nk.eid) AS eid, ok.d AS old_d, nk.d AS new_d FROM ok FULL JOIN nk ON ok.eid = nk.eid),
op AS (SELECT DISTINCT eid, {_PAYLOAD} FROM o), np AS (SELECT DISTINCT eid, {_PAYLOAD} FROM n),
diff AS (SELECT eid FROM (SELECT * FROM op EXCEPT SELECT * FROM np) UNION SELECT eid FROM (SELECT * FROM np EXCEPT SELECT * FROM op))
SELECT eid, CASE WHEN old_d IS NULL THEN 'added' WHEN new_d IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_d AS old_rec_eff_dt, new_d AS new_rec_eff_dt
FROM k WHERE old_d IS NULL OR new_d IS NULL OR eid IN (SELECT eid FROM diff)
"""
STAFF_KEY_QUALITY_SQL = """
WITH per_key AS (SELECT file_name, eid, count(*) AS n FROM staff_feed GROUP BY ALL),
k AS (SELECT file_name, sum(n) AS n_rows, coalesce(sum(n) FILTER (WHERE eid IS NULL), 0) AS n_null_key,
             count(eid) AS n_keys, count(*) FILTER (WHERE eid IS NOT NULL AND n > 1) AS n_dup_keys
      FROM per_key GROUP BY ALL),
d AS (SELECT file_name, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM staff_feed) GROUP BY file_name),
dates AS (SELECT file_name, max(feed_date) AS feed_date FROM staff_feed GROUP BY file_name)
SELECT k.file_name, dates.feed_date, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null_key AS BIGINT) AS n_null_key,
       CAST(n_keys AS BIGINT) AS n_keys, CAST(n_dup_keys AS BIGINT) AS n_dup_keys,
       CAST(n_rows - n_distinct AS BIGINT) AS n_repeated
FROM k JOIN d USING (file_name) JOIN dates USING (file_name)
"""
FEED_DELIVERY_ORDER_SQL = """
WITH g AS (SELECT entity, feed_date, CAST(count(*) AS BIGINT) AS n_files, min(landed_at) AS first_landed,
                  arg_max(file_name, landed_at) AS file_name
           FROM feed_files GROUP BY entity, feed_date)
SELECT entity, feed_date, file_name, n_files,
       EXISTS (SELECT 1 FROM feed_files x WHERE x.entity = g.entity AND x.feed_date > g.feed_date
                                          AND x.landed_at < g.first_landed) AS late
FROM g
"""
ASSIGN_ORPHANS_SQL = """
WITH counting AS (SELECT feed_date, arg_max(file_name, landed_at) AS file_name FROM feed_files WHERE entity = 'staff' GROUP BY feed_date),
s AS (SELECT DISTINCT st.feed_date, st.eid FROM staff_feed st JOIN counting c ON st.file_name = c.file_name AND st.feed_date = c.feed_date)
SELECT a.feed_date, a.eid, CAST(count(*) AS BIGINT) AS n_rows FROM assign_feed a
WHERE a.eid IS NULL OR NOT EXISTS (SELECT 1 FROM s WHERE s.feed_date = a.feed_date AND s.eid = a.eid)
GROUP BY a.feed_date, a.eid
"""
STAFF_INITIAL_LOAD_SQL = f"SELECT *, 'I' AS row_opern, '2026-03-02' AS rec_eff_dt FROM ({_FEED})"
STAFF_DAILY_LOAD_HISTORY_SQL = f"SELECT * FROM staff_history UNION ALL {STAFF_CHANGE_SET_SQL}"
STAFF_SCAN_SQL = "SELECT * FROM staff_snapshot"
STAFF_HISTORY_DEDUP_SQL = "SELECT DISTINCT * FROM staff_history"
STAFF_SUFFIXED_SQL = (
    "SELECT eid, "
    + ", ".join(f"{c} AS {c}_history" for c in STAFF_BUSINESS if c != "eid")
    + ", row_opern, rec_eff_dt FROM staff_snapshot"
)
STAFF_STRIPPED_SQL = "SELECT *, remarks AS remarks_current_note FROM staff_snapshot"
ASSIGN_INITIAL_LOAD_SQL = """
SELECT eid, proj_code, role, alloc_pct, since, extracted_at, 'I' AS row_opern, '2026-03-02' AS rec_eff_dt
FROM assign_feed WHERE file_name = 'assign_2026-03-02.parquet'
"""
_ASSIGN_COLS = ["eid", "proj_code", "role", "alloc_pct", "since", "extracted_at"]
ASSIGN_COMPOSITE_KEY_SQL = classification_sql(
    f"SELECT {', '.join(_ASSIGN_COLS)}, '2026-03-02' AS rec_eff_dt FROM assign_feed WHERE file_name = 'assign_2026-03-02.parquet'",
    f"SELECT {', '.join(_ASSIGN_COLS)} FROM assign_feed WHERE file_name = 'assign_2026-03-03.parquet'",
    _ASSIGN_COLS, ["eid", "proj_code"], ["role", "alloc_pct", "since"], "2026-03-03",
)
STAFF_DUPLICATE_KEY_PAIRS_SQL = f"""
WITH s AS (SELECT eid, count(*) AS stored_rows FROM staff_snapshot WHERE eid IS NOT NULL GROUP BY eid),
f AS (SELECT eid, count(*) AS feed_rows FROM ({_FEED}) WHERE eid IS NOT NULL GROUP BY eid)
SELECT s.eid, CAST(stored_rows AS BIGINT) AS stored_rows, CAST(feed_rows AS BIGINT) AS feed_rows,
       CAST(stored_rows * feed_rows AS BIGINT) AS pairs
FROM s JOIN f ON s.eid = f.eid WHERE stored_rows * feed_rows > 1
"""
