"""DuckDB statements that state what the cost and attendance queries return, used to test them."""

from loomline.plans.loads_sql import (
    LOAD_INTERRUPTIONS_SQL,
    LOAD_USER_LOG_SQL,
    LOAD_WORK_LOG_ROW_SQL,
    LOAD_WORK_LOG_SQL,
    USERS_MESSAGES_SQL,
)
from loomline.plans.reports_sql import ELIGIBLE_WORK_LOGS_SQL, PRODUCTION_DETAIL_SQL

WORKER_BADGE_HISTORY_SQL = f"""
WITH at_once AS (
    SELECT pk, inserttime_tstamp AS t, MAX(user_id) AS badge
    FROM (({USERS_MESSAGES_SQL}) UNION ALL ({USERS_MESSAGES_SQL.replace("landing_users", "landing_badge_changes")})) AS m
    WHERE pk IS NOT NULL AND partitiontime IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM at_once AS a
    WHERE NOT EXISTS (
        SELECT 1 FROM at_once AS b
        WHERE b.pk = a.pk AND b.badge IS NOT DISTINCT FROM a.badge
          AND b.t = (SELECT MAX(c.t) FROM at_once AS c WHERE c.pk = a.pk AND c.t < a.t)
    )
)
SELECT pk, badge AS user_id, t AS valid_from,
       (SELECT MIN(n.t) FROM starts AS n WHERE n.pk = s.pk AND n.t > s.t) AS valid_to
FROM starts AS s
"""

LABOUR_BY_BADGE_HELD_SQL = f"""
WITH held AS ({WORKER_BADGE_HISTORY_SQL}),
logs AS (
    SELECT userpk_code, startdate_tstamp AS t, COALESCE(actualtime_qty, 0) / 60 AS minutes
    FROM ({LOAD_WORK_LOG_SQL}) AS w
    WHERE status_type = 'COMPLETED' AND startdate_tstamp IS NOT NULL
),
shares AS (
    SELECT user_id, CAST(t AS DATE) AS day, minutes AS a, 0 AS b
    FROM logs JOIN held ON pk = userpk_code AND valid_from <= t AND (valid_to IS NULL OR t < valid_to)
    UNION ALL
    SELECT user_id, CAST(t AS DATE), 0, minutes FROM logs JOIN held ON pk = userpk_code AND valid_to IS NULL
)
SELECT user_id, day, CAST(SUM(a) AS DOUBLE) AS minutes_held, CAST(SUM(b) AS DOUBLE) AS minutes_present
FROM shares WHERE user_id IS NOT NULL GROUP BY ALL
"""

ORDER_COST_SHEET_SQL = f"""
WITH done AS ({ELIGIBLE_WORK_LOGS_SQL}),
logs AS (SELECT * FROM ({LOAD_WORK_LOG_SQL}) AS w),
mine AS (SELECT l.* FROM logs AS l WHERE l.pk IN (SELECT pk FROM done) AND l.ordercode_code IS NOT NULL),
orders AS (
    SELECT ordercode_code FROM mine
    UNION
    SELECT ordercode_code FROM logs WHERE status_type IN ('RUNNING', 'PAUSED') AND ordercode_code IS NOT NULL
),
labour AS (
    SELECT ordercode_code, COUNT(*) AS n, SUM(actualtime_qty) / 60 AS actual,
           SUM(actualtime_qty) FILTER (WHERE codicemotivoeconomia_code IS NOT NULL) / 60 AS off_standard,
           MIN(startdate_tstamp) AS first_start, MAX(enddate_tstamp) AS last_end
    FROM mine GROUP BY ALL
),
garments AS (
    SELECT ordercode_code, COUNT(*) AS pieces
    FROM (
        SELECT DISTINCT m.ordercode_code, r.size_val, r.progressive_num
        FROM ({LOAD_WORK_LOG_ROW_SQL}) AS r JOIN mine AS m ON m.pk = r.log_lavorazione_pk
        WHERE r.status_type = 'COMPLETED' AND r.size_val IS NOT NULL AND r.progressive_num IS NOT NULL
    ) AS g
    GROUP BY ALL
),
standard AS (
    SELECT pacco_commessa_code, SUM(tempo_totale_qty) AS minutes FROM ({PRODUCTION_DETAIL_SQL}) AS d GROUP BY ALL
)
SELECT o.ordercode_code, COALESCE(l.n, 0) AS n_completed,
       (SELECT COUNT(*) FROM logs AS x
        WHERE x.ordercode_code = o.ordercode_code AND x.status_type IN ('RUNNING', 'PAUSED')) AS n_open,
       COALESCE(g.pieces, 0) AS pieces, COALESCE(l.actual, 0) AS actual_minutes,
       COALESCE(l.off_standard, 0) AS off_standard_minutes, COALESCE(s.minutes, 0) AS standard_minutes,
       COALESCE(l.actual, 0) / g.pieces AS minutes_per_piece, l.first_start, l.last_end
FROM orders AS o
LEFT JOIN labour AS l USING (ordercode_code)
LEFT JOIN garments AS g USING (ordercode_code)
LEFT JOIN standard AS s ON s.pacco_commessa_code = o.ordercode_code
"""
