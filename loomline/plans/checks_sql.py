"""DuckDB statements that state what the data tests return, used to test them."""

from loomline.plans.loads_sql import (
    INTERRUPTIONS_MESSAGES_SQL,
    PAUSE_CALENDAR_MESSAGES_SQL,
    USER_LOG_MESSAGES_SQL,
    USERS_MESSAGES_SQL,
    WORK_LOG_MESSAGES_SQL,
    WORK_LOG_ROW_MESSAGES_SQL,
)
from loomline.plans.reports_sql import CURRENT_STATE_CTES, TIME_BY_REASON_SQL

# Keys of every landing message, before dedup.
LANDING_KEYS_CTE = f"""
keys AS (
    SELECT 'users' AS entity, pk FROM ({USERS_MESSAGES_SQL})
    UNION ALL SELECT 'user_log', pk FROM ({USER_LOG_MESSAGES_SQL})
    UNION ALL SELECT 'work_log', pk FROM ({WORK_LOG_MESSAGES_SQL})
    UNION ALL SELECT 'work_log_row', pk FROM ({WORK_LOG_ROW_MESSAGES_SQL})
    UNION ALL SELECT 'interruptions', pk FROM ({INTERRUPTIONS_MESSAGES_SQL})
    UNION ALL SELECT 'pause_calendar', pk FROM ({PAUSE_CALENDAR_MESSAGES_SQL})
)
"""

CHECK_UNIQUE_KEYS_SQL = f"""
WITH {LANDING_KEYS_CTE}
SELECT entity, pk, COUNT(*) AS n FROM keys WHERE pk IS NOT NULL GROUP BY entity, pk HAVING COUNT(*) > 1
"""

CHECK_KEY_COUNTS_SQL = f"""
WITH {LANDING_KEYS_CTE}
SELECT entity, CAST(1 AS INTEGER) AS failed
FROM keys GROUP BY entity HAVING COUNT(pk) <> COUNT(DISTINCT pk)
"""

CHECK_NOT_NULL_SQL = f"""
WITH {CURRENT_STATE_CTES},
counts AS (
    SELECT 'users' AS entity, 'pk' AS column_name, COUNT(*) FILTER (WHERE pk IS NULL) AS n_null FROM users
    UNION ALL SELECT 'user_log', 'pk', COUNT(*) FILTER (WHERE pk IS NULL) FROM user_log
    UNION ALL SELECT 'user_log', 'user_pk', COUNT(*) FILTER (WHERE user_pk IS NULL) FROM user_log
    UNION ALL SELECT 'user_log', 'creationdate_tstamp', COUNT(*) FILTER (WHERE creationdate_tstamp IS NULL) FROM user_log
    UNION ALL SELECT 'work_log', 'pk', COUNT(*) FILTER (WHERE pk IS NULL) FROM work_log
    UNION ALL SELECT 'work_log', 'userpk_code', COUNT(*) FILTER (WHERE userpk_code IS NULL) FROM work_log
    UNION ALL SELECT 'work_log', 'status_type', COUNT(*) FILTER (WHERE status_type IS NULL) FROM work_log
    UNION ALL SELECT 'work_log', 'startdate_tstamp', COUNT(*) FILTER (WHERE startdate_tstamp IS NULL) FROM work_log
    UNION ALL SELECT 'work_log_row', 'pk', COUNT(*) FILTER (WHERE pk IS NULL) FROM work_log_row
    UNION ALL SELECT 'work_log_row', 'log_lavorazione_pk', COUNT(*) FILTER (WHERE log_lavorazione_pk IS NULL) FROM work_log_row
    UNION ALL SELECT 'work_log_row', 'status_type', COUNT(*) FILTER (WHERE status_type IS NULL) FROM work_log_row
    UNION ALL SELECT 'interruptions', 'pk', COUNT(*) FILTER (WHERE pk IS NULL) FROM interruptions
    UNION ALL SELECT 'interruptions', 'userpk_code', COUNT(*) FILTER (WHERE userpk_code IS NULL) FROM interruptions
    UNION ALL SELECT 'interruptions', 'startdate_tstamp', COUNT(*) FILTER (WHERE startdate_tstamp IS NULL) FROM interruptions
    UNION ALL SELECT 'pause_calendar', 'pk', COUNT(*) FILTER (WHERE pk IS NULL) FROM pause_calendar
)
SELECT entity, column_name, n_null FROM counts WHERE n_null > 0
"""

CHECK_EXPECTED_VALUES_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT 'work_log.status_type' AS column_name, status_type AS value, COUNT(*) AS n FROM work_log
WHERE status_type IS NOT NULL AND status_type NOT IN ('RUNNING', 'COMPLETED', 'CANCELLED', 'PAUSED') GROUP BY status_type
UNION ALL
SELECT 'work_log_row.status_type', status_type, COUNT(*) FROM work_log_row
WHERE status_type IS NOT NULL AND status_type NOT IN ('OPEN', 'COMPLETED') GROUP BY status_type
UNION ALL
SELECT 'interruptions.type_name', type_name, COUNT(*) FROM interruptions
WHERE type_name IS NOT NULL
  AND type_name NOT IN ('ORDINARIA', 'Pausa Ordinaria', 'GUASTO', 'MANCANZA MATERIALE', 'RIUNIONE')
GROUP BY type_name
UNION ALL
SELECT 'user_log.action_type', action_type, COUNT(*) FROM user_log
WHERE action_type IS NOT NULL AND action_type NOT IN ('LOGIN', 'LOGOUT', 'START_OPERATION', 'END_OPERATION', 'SCAN')
GROUP BY action_type
"""

CHECK_RELATIONSHIPS_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT 'work_log.userpk_code' AS relation, c.pk AS child_pk, c.userpk_code AS missing_value FROM work_log AS c
WHERE c.userpk_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users AS p WHERE p.pk = c.userpk_code)
UNION ALL
SELECT 'interruptions.userpk_code', c.pk, c.userpk_code FROM interruptions AS c
WHERE c.userpk_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users AS p WHERE p.pk = c.userpk_code)
UNION ALL
SELECT 'user_log.user_pk', c.pk, c.user_pk FROM user_log AS c
WHERE c.user_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users AS p WHERE p.pk = c.user_pk)
UNION ALL
SELECT 'work_log_row.log_lavorazione_pk', c.pk, c.log_lavorazione_pk FROM work_log_row AS c
WHERE c.log_lavorazione_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM work_log AS p WHERE p.pk = c.log_lavorazione_pk)
UNION ALL
SELECT 'interruptions.lavorazione_pk', c.pk, c.lavorazione_pk FROM interruptions AS c
WHERE c.lavorazione_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM work_log AS p WHERE p.pk = c.lavorazione_pk)
"""

# Freshness at 2027-01-09 00:00 UTC with warn past 24 hours and error past 48 hours.
CHECK_FRESHNESS_SQL = """
SELECT entity, newest, age_seconds,
       CASE WHEN age_seconds > 48 * 3600 THEN 'error' WHEN age_seconds > 24 * 3600 THEN 'warn' ELSE 'ok' END AS status
FROM (
    SELECT entity, newest, CAST(date_sub('second', newest, TIMESTAMP '2027-01-09 00:00:00') AS BIGINT) AS age_seconds
    FROM (
        SELECT 'users' AS entity, MAX(timezone('UTC', kafka_inserttime)) AS newest FROM landing_users
        UNION ALL SELECT 'user_log', MAX(timezone('UTC', kafka_inserttime)) FROM landing_user_log
        UNION ALL SELECT 'work_log', MAX(timezone('UTC', kafka_inserttime)) FROM landing_work_log
        UNION ALL SELECT 'work_log_row', MAX(timezone('UTC', kafka_inserttime)) FROM landing_work_log_row
        UNION ALL SELECT 'interruptions', MAX(timezone('UTC', kafka_inserttime)) FROM landing_interruptions
        UNION ALL SELECT 'pause_calendar', MAX(timezone('UTC', kafka_inserttime)) FROM landing_pause_calendar
    ) AS n
    WHERE newest IS NOT NULL
) AS a
"""

CHECK_NEGATIVE_DURATIONS_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT 'work_log' AS entity, pk, CAST(date_sub('second', startdate_tstamp, enddate_tstamp) AS BIGINT) AS seconds
FROM work_log WHERE startdate_tstamp IS NOT NULL AND enddate_tstamp IS NOT NULL AND enddate_tstamp < startdate_tstamp
UNION ALL
SELECT 'interruptions', pk, CAST(date_sub('second', startdate_tstamp, enddate_tstamp) AS BIGINT)
FROM interruptions WHERE startdate_tstamp IS NOT NULL AND enddate_tstamp IS NOT NULL AND enddate_tstamp < startdate_tstamp
"""

# Every pair of one worker's completed operations with intersecting [start, end) intervals.
CHECK_OVERLAPPING_OPERATIONS_SQL = f"""
WITH {CURRENT_STATE_CTES},
ops AS (
    SELECT pk, userpk_code, startdate_tstamp AS s, enddate_tstamp AS e FROM work_log
    WHERE status_type = 'COMPLETED' AND userpk_code IS NOT NULL AND startdate_tstamp IS NOT NULL
      AND enddate_tstamp IS NOT NULL AND enddate_tstamp > startdate_tstamp
)
SELECT a.userpk_code, a.pk AS pk_a, b.pk AS pk_b,
       CAST(date_sub('second', greatest(a.s, b.s), least(a.e, b.e)) AS BIGINT) AS overlap_seconds
FROM ops AS a JOIN ops AS b ON a.userpk_code = b.userpk_code AND a.pk < b.pk AND a.s < b.e AND b.s < a.e
"""

DUPLICATE_BREAKS_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT userpk_code, startdate_tstamp, enddate_tstamp, type_name, COUNT(*) AS n, MIN(pk) AS min_pk, MAX(pk) AS max_pk
FROM interruptions
WHERE userpk_code IS NOT NULL AND startdate_tstamp IS NOT NULL
GROUP BY userpk_code, startdate_tstamp, enddate_tstamp, type_name
HAVING COUNT(*) >= 2
"""

CHECK_REPORT_CONSISTENCY_SQL = f"""
WITH {CURRENT_STATE_CTES},
report AS (
    SELECT addetto, data_, SUM(tempo) AS report_minutes FROM ({TIME_BY_REASON_SQL}) AS t
    WHERE data_ IS NOT NULL GROUP BY addetto, data_
),
logs AS (
    SELECT au.user_id AS addetto, CAST(ll.startdate_tstamp AS DATE) AS data_, SUM(ll.actualtime_qty / 60) AS log_minutes
    FROM work_log AS ll JOIN users AS au ON ll.userpk_code = au.pk
    WHERE ll.status_type = 'COMPLETED' AND au.user_id IS NOT NULL AND ll.startdate_tstamp IS NOT NULL
    GROUP BY au.user_id, CAST(ll.startdate_tstamp AS DATE)
)
SELECT COALESCE(r.addetto, l.addetto) AS addetto, COALESCE(r.data_, l.data_) AS data_, r.report_minutes, l.log_minutes
FROM report AS r FULL OUTER JOIN logs AS l ON r.addetto = l.addetto AND r.data_ = l.data_
WHERE (r.report_minutes IS NULL) <> (l.log_minutes IS NULL)
   OR abs(r.report_minutes - l.log_minutes) > 1e-6 * greatest(abs(r.report_minutes), abs(l.log_minutes))
"""
