"""DuckDB statements that state what the analyses return, used to test them.

Interval questions are written the plain way here (islands over each whole
group, pairwise self-joins), unlike the bucketed Spark plans, so that the two
formulations check each other.
"""

from loomline.plans.loads_sql import WORK_LOG_CURRENT_TEMPLATE, WORK_LOG_MESSAGES_SQL
from loomline.plans.reports_sql import CURRENT_STATE_CTES, ELIGIBLE_CTE, PRODUCTION_DETAIL_SQL

WORKER_EFFICIENCY_DAILY_SQL = f"""
SELECT addetto_code, data_rilevazione_date, SUM(tempo_totale_qty) AS standard_minutes,
       SUM(durata_effettiva_qty) AS actual_minutes,
       CASE WHEN SUM(durata_effettiva_qty) <> 0 THEN SUM(tempo_totale_qty) / SUM(durata_effettiva_qty) END AS efficiency,
       COUNT(*) AS n_logs
FROM ({PRODUCTION_DETAIL_SQL}) AS d
GROUP BY addetto_code, data_rilevazione_date
"""

DEPARTMENT_DAILY_SUMMARY_SQL = f"""
SELECT reparto_code, data_rilevazione_date, COUNT(DISTINCT addetto_code) AS n_workers, COUNT(*) AS n_logs,
       CAST(SUM(capi_prodotti_qty) AS BIGINT) AS pieces, SUM(tempo_totale_qty) AS standard_minutes,
       SUM(durata_effettiva_qty) AS actual_minutes
FROM ({PRODUCTION_DETAIL_SQL}) AS d
GROUP BY reparto_code, data_rilevazione_date
"""

ANOMALOUS_OPERATIONS_SQL = f"""
WITH x AS (
    SELECT *, durata_effettiva_qty / capi_prodotti_qty AS mpp FROM ({PRODUCTION_DETAIL_SQL}) AS d
    WHERE capi_prodotti_qty > 0 AND durata_effettiva_qty IS NOT NULL
),
m AS (SELECT operazione_code, median(mpp) AS med FROM x GROUP BY operazione_code HAVING COUNT(*) >= 10),
mad AS (
    SELECT x.operazione_code, median(abs(x.mpp - m.med)) AS mad
    FROM x JOIN m ON x.operazione_code = m.operazione_code GROUP BY x.operazione_code
)
SELECT x.addetto_code, x.data_rilevazione_date, x.operazione_code, x.orario_time, x.mpp AS minutes_per_piece,
       (x.mpp - m.med) / mad.mad AS score
FROM x JOIN m ON x.operazione_code = m.operazione_code JOIN mad ON x.operazione_code = mad.operazione_code
WHERE mad.mad > 0 AND abs(x.mpp - m.med) > 5 * mad.mad
"""

WEEKLY_DEPARTMENT_ACTIVITY_SQL = f"""
WITH {CURRENT_STATE_CTES}, {ELIGIBLE_CTE}
SELECT codicereparto_code,
       CAST(startdate_tstamp AS DATE) - CAST(dayofweek(startdate_tstamp) AS INTEGER) AS week_start,
       COUNT(DISTINCT userpk_code) AS n_workers, COUNT(*) AS n_logs, AVG(actualtime_qty / 60) AS avg_actual_minutes
FROM eligible WHERE startdate_tstamp IS NOT NULL
GROUP BY 1, 2
"""

OFF_STANDARD_SHARE_BY_DEPARTMENT_SQL = f"""
WITH {CURRENT_STATE_CTES}, {ELIGIBLE_CTE},
weekly AS (
    SELECT codicereparto_code,
           CAST(startdate_tstamp AS DATE) - CAST(dayofweek(startdate_tstamp) AS INTEGER) AS week_start,
           SUM(actualtime_qty) / 60 AS total_minutes,
           COALESCE(SUM(actualtime_qty) FILTER (WHERE codicemotivoeconomia_code IS NOT NULL) / 60, 0.0)
               AS off_standard_minutes
    FROM eligible WHERE startdate_tstamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CASE WHEN total_minutes <> 0 THEN off_standard_minutes / total_minutes END AS share FROM weekly
"""

REASON_CODE_PARETO_SQL = f"""
WITH {CURRENT_STATE_CTES}, {ELIGIBLE_CTE},
per_code AS (
    SELECT codicereparto_code, codicemotivoeconomia_code, SUM(COALESCE(actualtime_qty, 0.0)) / 60 AS minutes
    FROM eligible WHERE codicemotivoeconomia_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT codicereparto_code, codicemotivoeconomia_code, minutes,
       CAST(row_number() OVER w AS INTEGER) AS rank,
       CASE WHEN SUM(minutes) OVER (PARTITION BY codicereparto_code) <> 0
            THEN SUM(minutes) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 / SUM(minutes) OVER (PARTITION BY codicereparto_code) END AS cum_share
FROM per_code
WINDOW w AS (PARTITION BY codicereparto_code ORDER BY minutes DESC, codicemotivoeconomia_code ASC)
"""

WORKER_DAY_GAPS_SQL = f"""
WITH {CURRENT_STATE_CTES}, {ELIGIBLE_CTE},
ordered AS (
    SELECT userpk_code, CAST(startdate_tstamp AS DATE) AS day,
           greatest(CAST(date_sub('second', enddate_tstamp,
                                  lead(startdate_tstamp) OVER (PARTITION BY userpk_code, CAST(startdate_tstamp AS DATE)
                                                               ORDER BY startdate_tstamp, pk)) AS BIGINT), 0) AS gap
    FROM eligible WHERE startdate_tstamp IS NOT NULL AND enddate_tstamp IS NOT NULL
)
SELECT userpk_code, day, COUNT(*) AS n_logs, CAST(COALESCE(SUM(gap), 0) AS BIGINT) AS idle_seconds,
       CAST(COALESCE(MAX(gap), 0) AS BIGINT) AS max_gap_seconds
FROM ordered GROUP BY userpk_code, day
"""

COMPLETED_ROWS_CTE = """
crows AS (
    SELECT r.productcode_code, r.log_lavorazione_pk, r.size_val, r.progressive_num, l.ordercode_code,
           CAST(l.startdate_tstamp AS DATE) AS day
    FROM work_log_row AS r JOIN work_log AS l ON r.log_lavorazione_pk = l.pk
    WHERE r.status_type = 'COMPLETED' AND l.status_type = 'COMPLETED' AND l.startdate_tstamp IS NOT NULL
)
"""

PIECES_BY_PRODUCT_DAY_SQL = f"""
WITH {CURRENT_STATE_CTES}, {COMPLETED_ROWS_CTE}
SELECT productcode_code, day, COUNT(*) AS n_rows, COUNT(DISTINCT log_lavorazione_pk) AS n_logs,
       COUNT(DISTINCT ordercode_code || chr(31) || size_val || chr(31) || CAST(progressive_num AS VARCHAR)) AS n_pieces
FROM crows GROUP BY productcode_code, day
"""

# Exact distinct garments per day: the yardstick for the approximate count.
EXACT_DISTINCT_PIECES_BY_DAY_SQL = f"""
WITH {CURRENT_STATE_CTES}, {COMPLETED_ROWS_CTE}
SELECT day, COUNT(*) AS n_rows,
       COUNT(DISTINCT ordercode_code || chr(31) || size_val || chr(31) || CAST(progressive_num AS VARCHAR))
           AS approx_pieces
FROM crows GROUP BY day
"""

GARMENT_ROUTE_SQL = f"""
WITH {CURRENT_STATE_CTES},
visits AS (
    SELECT DISTINCT r.cuttingorder_code, r.size_val, r.progressive_num, l.pk, l.codiceoperazione_code,
                    l.startdate_tstamp, l.enddate_tstamp
    FROM work_log_row AS r JOIN work_log AS l ON r.log_lavorazione_pk = l.pk
    WHERE r.status_type = 'COMPLETED' AND r.cuttingorder_code IS NOT NULL AND r.size_val IS NOT NULL
      AND r.progressive_num IS NOT NULL
)
SELECT cuttingorder_code, size_val, progressive_num,
       list(codiceoperazione_code ORDER BY startdate_tstamp NULLS LAST, pk) AS route,
       COUNT(*) AS n_operations, MIN(startdate_tstamp) AS first_start, MAX(enddate_tstamp) AS last_end
FROM visits GROUP BY cuttingorder_code, size_val, progressive_num
"""

OPERATION_DURATION_STATS_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT codiceoperazione_code, COUNT(*) AS n, AVG(actualtime_qty / 60) AS mean_minutes,
       quantile_cont(actualtime_qty / 60, 0.5) AS p50_minutes, quantile_cont(actualtime_qty / 60, 0.9) AS p90_minutes
FROM work_log WHERE status_type = 'COMPLETED' AND actualtime_qty IS NOT NULL
GROUP BY codiceoperazione_code
"""

BREAK_MINUTES_BY_TYPE_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT userpk_code, CAST(startdate_tstamp AS DATE) AS day, type_name, COUNT(*) AS n_breaks,
       COUNT(*) FILTER (WHERE enddate_tstamp IS NULL) AS n_open,
       CAST(COALESCE(SUM(date_sub('minute', startdate_tstamp, enddate_tstamp)), 0) AS BIGINT) AS minutes
FROM interruptions WHERE userpk_code IS NOT NULL AND startdate_tstamp IS NOT NULL
GROUP BY 1, 2, 3
"""

# Union length per workstation-day: islands of each group's intervals in start order.
WORKSTATION_UTILIZATION_SQL = f"""
WITH {CURRENT_STATE_CTES},
iv AS (
    SELECT postazione_code, CAST(startdate_tstamp AS DATE) AS day, userpk_code,
           startdate_tstamp AS s, enddate_tstamp AS e
    FROM work_log
    WHERE status_type = 'COMPLETED' AND postazione_code IS NOT NULL AND startdate_tstamp IS NOT NULL
      AND enddate_tstamp IS NOT NULL AND enddate_tstamp > startdate_tstamp
),
marked AS (
    SELECT *, CASE WHEN MAX(e) OVER (PARTITION BY postazione_code, day ORDER BY s, e
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s THEN 0 ELSE 1 END AS fresh
    FROM iv
),
islands AS (
    SELECT *, SUM(fresh) OVER (PARTITION BY postazione_code, day ORDER BY s, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM marked
),
blocks AS (
    SELECT postazione_code, day, island, MIN(s) AS s, MAX(e) AS e FROM islands GROUP BY 1, 2, 3
),
busy AS (
    SELECT postazione_code, day, CAST(SUM(epoch_us(e) - epoch_us(s)) // 1000000 AS BIGINT) AS busy_seconds
    FROM blocks GROUP BY 1, 2
)
SELECT b.postazione_code, b.day, b.busy_seconds, c.n_logs, c.n_workers
FROM busy AS b JOIN (
    SELECT postazione_code, day, COUNT(*) AS n_logs, COUNT(DISTINCT userpk_code) AS n_workers FROM iv GROUP BY 1, 2
) AS c ON b.postazione_code = c.postazione_code AND b.day = c.day
"""

# Presence blocks: islands of operations and breaks at most 10 minutes apart, per worker.
SHIFT_RECONSTRUCTION_SQL = f"""
WITH {CURRENT_STATE_CTES},
work AS (
    SELECT userpk_code, startdate_tstamp AS s, enddate_tstamp AS e FROM work_log
    WHERE status_type = 'COMPLETED' AND userpk_code IS NOT NULL AND startdate_tstamp IS NOT NULL
      AND enddate_tstamp IS NOT NULL AND enddate_tstamp > startdate_tstamp
),
iv AS (
    SELECT * FROM work
    UNION ALL
    SELECT userpk_code, startdate_tstamp, enddate_tstamp FROM interruptions
    WHERE userpk_code IS NOT NULL AND startdate_tstamp IS NOT NULL AND enddate_tstamp IS NOT NULL
      AND enddate_tstamp > startdate_tstamp
),
marked AS (
    SELECT *, CASE WHEN MAX(e) OVER (PARTITION BY userpk_code ORDER BY s, e
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 10 MINUTE >= s
                   THEN 0 ELSE 1 END AS fresh
    FROM iv
),
islands AS (
    SELECT *, SUM(fresh) OVER (PARTITION BY userpk_code ORDER BY s, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM marked
),
blocks AS (
    SELECT userpk_code, island, MIN(s) AS block_start, MAX(e) AS block_end, COUNT(*) AS n_intervals
    FROM islands GROUP BY 1, 2
),
wmarked AS (
    SELECT *, CASE WHEN MAX(e) OVER (PARTITION BY userpk_code ORDER BY s, e
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s THEN 0 ELSE 1 END AS fresh
    FROM work
),
wislands AS (
    SELECT *, SUM(fresh) OVER (PARTITION BY userpk_code ORDER BY s, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM wmarked
),
pieces AS (SELECT userpk_code, island, MIN(s) AS s, MAX(e) AS e FROM wislands GROUP BY 1, 2)
SELECT b.userpk_code, b.block_start, b.block_end, b.n_intervals,
       CAST(COALESCE(SUM(epoch_us(p.e) - epoch_us(p.s)), 0) // 1000000 AS BIGINT) AS work_seconds
FROM blocks AS b
LEFT JOIN pieces AS p ON p.userpk_code = b.userpk_code AND p.s >= b.block_start AND p.s < b.block_end
GROUP BY b.userpk_code, b.block_start, b.block_end, b.n_intervals
"""

STALE_RUNNING_OPERATIONS_SQL = f"""
WITH work_log AS ({WORK_LOG_CURRENT_TEMPLATE.format(
    messages=WORK_LOG_MESSAGES_SQL, until="AND inserttime_tstamp <= TIMESTAMP '2027-01-09 00:00:00'"
)})
SELECT pk, userpk_code, postazione_code, codicereparto_code, startdate_tstamp,
       CAST(date_sub('hour', startdate_tstamp, TIMESTAMP '2027-01-09 00:00:00') AS BIGINT) AS hours_open
FROM work_log
WHERE status_type = 'RUNNING' AND startdate_tstamp IS NOT NULL
  AND startdate_tstamp < TIMESTAMP '2027-01-09 00:00:00' - INTERVAL 12 HOUR
"""

MONTHLY_TIME_BY_REASON_SQL = f"""
WITH {CURRENT_STATE_CTES}, {ELIGIBLE_CTE}
SELECT user_id AS addetto, codicemotivoeconomia_code AS codice_economia,
       CAST(date_trunc('month', startdate_tstamp) AS DATE) AS month_start,
       SUM(actualtime_qty) / 60 AS tempo, COUNT(*) AS n_logs
FROM eligible GROUP BY 1, 2, 3
"""
