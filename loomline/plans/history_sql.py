"""DuckDB statements that state what the change-history queries return, used to test them."""

from loomline.plans.loads_sql import LOAD_WORK_LOG_SQL, USERS_MESSAGES_SQL, WORK_LOG_MESSAGES_SQL

STATUS_TRANSITION_TIMES_SQL = f"""
SELECT pk, first_running, first_completed,
       CAST(date_sub('second', first_running, first_completed) AS BIGINT) AS seconds
FROM (
    SELECT pk,
           MIN(inserttime_tstamp) FILTER (WHERE status_type = 'RUNNING') AS first_running,
           MIN(inserttime_tstamp) FILTER (WHERE status_type = 'COMPLETED') AS first_completed
    FROM ({WORK_LOG_MESSAGES_SQL}) AS m
    WHERE pk IS NOT NULL
    GROUP BY pk
) AS p
WHERE first_running IS NOT NULL AND first_completed IS NOT NULL
"""

CHANGE_AUDIT_WORK_LOG_SQL = f"""
WITH msgs AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) pk, status_type, inserttime_tstamp, kafka_offset
    FROM ({WORK_LOG_MESSAGES_SQL}) AS m
    WHERE pk IS NOT NULL
),
ordered AS (
    SELECT *,
           lag(status_type) OVER (PARTITION BY pk ORDER BY inserttime_tstamp, kafka_offset) AS prev_status,
           row_number() OVER (PARTITION BY pk ORDER BY inserttime_tstamp, kafka_offset) AS rn,
           row_number() OVER (PARTITION BY pk ORDER BY inserttime_tstamp DESC, kafka_offset DESC) AS rn_desc
    FROM msgs
)
SELECT pk, COUNT(*) AS n_versions,
       CAST(SUM(CASE WHEN rn > 1 AND status_type IS DISTINCT FROM prev_status THEN 1 ELSE 0 END) AS BIGINT)
           AS n_status_changes,
       MIN(inserttime_tstamp) AS first_inserttime, MAX(inserttime_tstamp) AS last_inserttime,
       MAX(CASE WHEN rn_desc = 1 THEN status_type END) AS last_status
FROM ordered
GROUP BY pk
"""

USERS_HISTORY_SQL = f"""
WITH msgs AS (
    SELECT * FROM ({USERS_MESSAGES_SQL}) AS m WHERE pk IS NOT NULL AND partitiontime IS NOT NULL
),
ordered AS (
    SELECT *,
           lag(email_desc) OVER w AS p_email, lag(name_) OVER w AS p_name, lag(surname) OVER w AS p_surname,
           lag(username) OVER w AS p_username, lag(place_pk) OVER w AS p_place, lag(user_id) OVER w AS p_user,
           row_number() OVER w AS rn
    FROM msgs
    WINDOW w AS (PARTITION BY pk ORDER BY inserttime_tstamp, email_desc NULLS FIRST, name_ NULLS FIRST,
                 surname NULLS FIRST, username NULLS FIRST, place_pk NULLS FIRST, user_id NULLS FIRST,
                 partitiontime NULLS FIRST)
),
kept AS (
    SELECT * FROM ordered
    WHERE rn = 1 OR NOT (
        email_desc IS NOT DISTINCT FROM p_email AND name_ IS NOT DISTINCT FROM p_name
        AND surname IS NOT DISTINCT FROM p_surname AND username IS NOT DISTINCT FROM p_username
        AND place_pk IS NOT DISTINCT FROM p_place AND user_id IS NOT DISTINCT FROM p_user)
)
SELECT pk, email_desc, name_, surname, username, place_pk, user_id, inserttime_tstamp AS valid_from,
       lead(inserttime_tstamp) OVER w2 AS valid_to,
       lead(inserttime_tstamp) OVER w2 IS NULL AND row_number() OVER w2 = COUNT(*) OVER (PARTITION BY pk) AS is_current
FROM kept
WINDOW w2 AS (PARTITION BY pk ORDER BY inserttime_tstamp, email_desc NULLS FIRST, name_ NULLS FIRST,
              surname NULLS FIRST, username NULLS FIRST, place_pk NULLS FIRST, user_id NULLS FIRST,
              partitiontime NULLS FIRST)
"""

RESTATED_DAYS_SQL = f"""
WITH last_message AS (
    SELECT pk, MAX(inserttime_tstamp) AS last_ins FROM ({WORK_LOG_MESSAGES_SQL}) AS m
    WHERE pk IS NOT NULL GROUP BY pk
),
days AS (
    SELECT pk, CAST(startdate_tstamp AS DATE) AS day FROM ({LOAD_WORK_LOG_SQL}) AS c
    WHERE pk IS NOT NULL AND startdate_tstamp IS NOT NULL
)
SELECT d.day, COUNT(*) AS n_logs,
       COUNT(*) FILTER (WHERE l.last_ins > CAST(d.day AS TIMESTAMP) + INTERVAL 22 HOUR) AS n_restated,
       MAX(l.last_ins) AS last_change
FROM days AS d JOIN last_message AS l ON d.pk = l.pk
GROUP BY d.day
"""
