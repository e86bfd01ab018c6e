"""DuckDB statements that state what the live boards hold once every file is processed."""

from loomline.plans.reports_sql import CURRENT_STATE_CTES

STREAM_OPEN_OPERATIONS_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT userpk_code, COUNT(*) AS n_running, MIN(startdate_tstamp) AS oldest_start
FROM work_log WHERE status_type = 'RUNNING' AND userpk_code IS NOT NULL
GROUP BY userpk_code
"""

STREAM_PIECES_BY_HOUR_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT date_trunc('hour', creationdate_tstamp) AS hour_start, productcode_code, COUNT(*) AS n_rows,
       COUNT(DISTINCT cuttingorder_code || chr(31) || size_val || chr(31) || CAST(progressive_num AS VARCHAR)) AS n_pieces
FROM work_log_row WHERE status_type = 'COMPLETED' AND creationdate_tstamp IS NOT NULL
GROUP BY 1, 2
"""

# Sessions: islands of each worker's actions separated by more than 30 minutes.
STREAM_WORKSTATION_SESSIONS_SQL = f"""
WITH {CURRENT_STATE_CTES},
actions AS (
    SELECT user_pk, creationdate_tstamp AS t, postazione_code FROM user_log
    WHERE user_pk IS NOT NULL AND creationdate_tstamp IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(t) OVER (PARTITION BY user_pk ORDER BY t) + INTERVAL 30 MINUTE >= t THEN 0 ELSE 1 END AS fresh
    FROM actions
),
numbered AS (
    SELECT *, SUM(fresh) OVER (PARTITION BY user_pk ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM marked
)
SELECT user_pk, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS n_actions,
       COUNT(DISTINCT postazione_code) AS n_stations
FROM numbered GROUP BY user_pk, s
"""
