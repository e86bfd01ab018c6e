"""DuckDB statement of the garment flow, used to test it: it counts garments present without running totals."""

from loomline.plans.reports_sql import CURRENT_STATE_CTES

DEPARTMENT_GARMENT_FLOW_SQL = f"""
WITH {CURRENT_STATE_CTES},
steps AS (
    SELECT DISTINCT r.cuttingorder_code || '|' || r.size_val || '|' || r.progressive_num AS garment,
           l.pk, l.codicereparto_code AS dept, l.startdate_tstamp AS s, greatest(l.startdate_tstamp, l.enddate_tstamp) AS e
    FROM work_log_row AS r JOIN work_log AS l ON l.pk = r.log_lavorazione_pk
    WHERE r.status_type = 'COMPLETED' AND l.status_type = 'COMPLETED' AND l.startdate_tstamp IS NOT NULL
      AND r.cuttingorder_code IS NOT NULL AND r.size_val IS NOT NULL AND r.progressive_num IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY garment ORDER BY s, pk)
              - row_number() OVER (PARTITION BY garment, dept ORDER BY s, pk) AS island
    FROM steps
), islands AS (
    SELECT garment, dept, island, min((s, pk)) AS first_step, min(s) AS begun, max(e) AS latest
    FROM numbered GROUP BY garment, dept, island
), stays AS (
    SELECT dept, begun, coalesce(lead(begun) OVER (PARTITION BY garment ORDER BY first_step), latest) AS ended FROM islands
), days AS (
    SELECT dept, CAST(begun AS DATE) AS day FROM stays UNION SELECT dept, CAST(ended AS DATE) FROM stays
)
SELECT d.dept AS codicereparto_code, d.day, count(*) FILTER (WHERE CAST(begun AS DATE) = d.day) AS n_arrived,
       count(*) FILTER (WHERE CAST(ended AS DATE) = d.day) AS n_left,
       count(*) FILTER (WHERE CAST(begun AS DATE) <= d.day AND CAST(ended AS DATE) > d.day) AS n_present,
       avg(epoch_us(ended) - epoch_us(begun)) FILTER (WHERE CAST(ended AS DATE) = d.day) / 3.6e9 AS avg_stay_hours
FROM days AS d JOIN stays AS t ON t.dept IS NOT DISTINCT FROM d.dept
GROUP BY d.dept, d.day
"""
