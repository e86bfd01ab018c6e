"""DuckDB statements that state what the identity and schedule queries return, used to test them."""

from loomline.plans.reports_sql import CURRENT_STATE_CTES

# Connected components of user records linked by badge or normalised e-mail, by recursive reachability.
BADGE_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {CURRENT_STATE_CTES},
u AS (SELECT pk, user_id, lower(trim(email_desc)) AS email FROM users WHERE pk IS NOT NULL),
edges AS (
    SELECT a.pk AS src, b.pk AS dst FROM u AS a JOIN u AS b ON a.user_id = b.user_id
    UNION
    SELECT a.pk, b.pk FROM u AS a JOIN u AS b ON a.email = b.email
),
reach(src, dst) AS (
    SELECT pk, pk FROM u
    UNION
    SELECT r.src, e.dst FROM reach AS r JOIN edges AS e ON r.dst = e.src
),
comp AS (SELECT src AS pk, MIN(dst) AS cluster_id FROM reach GROUP BY src)
SELECT pk, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""

# Ordinary breaks per worker and day against the calendar slots valid that day (15-minute tolerance).
BREAK_SCHEDULE_ADHERENCE_SQL = f"""
WITH {CURRENT_STATE_CTES},
b AS (
    SELECT pk, userpk_code, CAST(startdate_tstamp AS DATE) AS day,
           hour(startdate_tstamp) * 60 + minute(startdate_tstamp) AS minute_of_day,
           date_sub('minute', startdate_tstamp, enddate_tstamp) AS minutes
    FROM interruptions
    WHERE type_name IN ('ORDINARIA', 'Pausa Ordinaria') AND userpk_code IS NOT NULL AND startdate_tstamp IS NOT NULL
),
raw AS (
    SELECT pk, trim(startdate_value) AS st, trim(enddate_value) AS en,
           CAST(startvalidity_tstamp AS DATE) AS valid_from, CAST(endvalidity_tstamp AS DATE) AS valid_to
    FROM pause_calendar WHERE pk IS NOT NULL AND startvalidity_tstamp IS NOT NULL
),
cal AS (
    SELECT pk, valid_from, valid_to,
           CASE WHEN regexp_matches(st, '^[0-9]{{1,2}}[:.][0-9]{{2}}([:.][0-9]{{2}})?$')
                 AND CAST(regexp_extract(st, '^([0-9]{{1,2}})', 1) AS INTEGER) < 24
                 AND CAST(regexp_extract(st, '^[0-9]{{1,2}}[:.]([0-9]{{2}})', 1) AS INTEGER) < 60
                THEN CAST(regexp_extract(st, '^([0-9]{{1,2}})', 1) AS INTEGER) * 60
                     + CAST(regexp_extract(st, '^[0-9]{{1,2}}[:.]([0-9]{{2}})', 1) AS INTEGER) END AS s,
           CASE WHEN regexp_matches(en, '^[0-9]{{1,2}}[:.][0-9]{{2}}([:.][0-9]{{2}})?$')
                 AND CAST(regexp_extract(en, '^([0-9]{{1,2}})', 1) AS INTEGER) < 24
                 AND CAST(regexp_extract(en, '^[0-9]{{1,2}}[:.]([0-9]{{2}})', 1) AS INTEGER) < 60
                THEN CAST(regexp_extract(en, '^([0-9]{{1,2}})', 1) AS INTEGER) * 60
                     + CAST(regexp_extract(en, '^[0-9]{{1,2}}[:.]([0-9]{{2}})', 1) AS INTEGER) END AS e
    FROM raw
),
slots AS (
    SELECT d.day, c.pk, c.s, c.e
    FROM (SELECT DISTINCT day FROM b) AS d
    JOIN cal AS c ON d.day >= c.valid_from AND (c.valid_to IS NULL OR d.day < c.valid_to)
    WHERE c.s IS NOT NULL AND c.e IS NOT NULL
),
per_worker AS (
    SELECT userpk_code, day, COUNT(*) AS n_breaks,
           COUNT(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM slots AS s WHERE s.day = b.day AND abs(b.minute_of_day - s.s) <= 15)) AS n_on_schedule,
           CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS taken_minutes
    FROM b GROUP BY userpk_code, day
),
per_day AS (SELECT day, COUNT(*) AS n_scheduled, SUM(e - s) AS scheduled_minutes FROM slots GROUP BY day)
SELECT w.userpk_code, w.day, w.n_breaks, w.n_on_schedule, w.taken_minutes,
       CAST(COALESCE(d.n_scheduled, 0) AS BIGINT) AS n_scheduled,
       CAST(COALESCE(d.scheduled_minutes, 0) AS BIGINT) AS scheduled_minutes
FROM per_worker AS w LEFT JOIN per_day AS d ON w.day = d.day
"""
