"""DuckDB statements that state what the monitoring queries return, used to test them."""

from loomline.plans.loads_sql import (
    USERS_MESSAGES_SQL,
    USER_LOG_MESSAGES_SQL,
    WORK_LOG_MESSAGES_SQL,
    WORK_LOG_ROW_MESSAGES_SQL,
    INTERRUPTIONS_MESSAGES_SQL,
    PAUSE_CALENDAR_MESSAGES_SQL,
)

# Messages that cannot yield a keyed record, with the first reason that applies.
LANDING_QUARANTINE_SQL = """
SELECT * FROM (
    SELECT 'users' AS entity, kafka_topic AS topic, kafka_partition, kafka_offset,
           timezone('UTC', kafka_inserttime) AS inserttime,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN TRY_CAST(payload AS JSON) IS NULL THEN 'unparsable'
                WHEN json_type(TRY_CAST(payload AS JSON)) <> 'OBJECT' THEN 'not_object'
                WHEN json_extract_string(TRY_CAST(payload AS JSON), '$.pk') IS NULL THEN 'no_pk'
                WHEN _partitiontime IS NULL THEN 'no_partition' END AS reason,
           payload
    FROM landing_users
    UNION ALL
    SELECT 'user_log' AS entity, kafka_topic AS topic, kafka_partition, kafka_offset,
           timezone('UTC', kafka_inserttime) AS inserttime,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN TRY_CAST(payload AS JSON) IS NULL THEN 'unparsable'
                WHEN json_type(TRY_CAST(payload AS JSON)) <> 'OBJECT' THEN 'not_object'
                WHEN json_extract_string(TRY_CAST(payload AS JSON), '$.pk') IS NULL THEN 'no_pk'
                WHEN _partitiontime IS NULL THEN 'no_partition' END AS reason,
           payload
    FROM landing_user_log
    UNION ALL
    SELECT 'work_log' AS entity, kafka_topic AS topic, kafka_partition, kafka_offset,
           timezone('UTC', kafka_inserttime) AS inserttime,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN TRY_CAST(payload AS JSON) IS NULL THEN 'unparsable'
                WHEN json_type(TRY_CAST(payload AS JSON)) <> 'OBJECT' THEN 'not_object'
                WHEN json_extract_string(TRY_CAST(payload AS JSON), '$.pk') IS NULL THEN 'no_pk'
                WHEN _partitiontime IS NULL THEN 'no_partition' END AS reason,
           payload
    FROM landing_work_log
    UNION ALL
    SELECT 'work_log_row' AS entity, kafka_topic AS topic, kafka_partition, kafka_offset,
           timezone('UTC', kafka_inserttime) AS inserttime,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN TRY_CAST(payload AS JSON) IS NULL THEN 'unparsable'
                WHEN json_type(TRY_CAST(payload AS JSON)) <> 'OBJECT' THEN 'not_object'
                WHEN json_extract_string(TRY_CAST(payload AS JSON), '$.pk') IS NULL THEN 'no_pk'
                WHEN _partitiontime IS NULL THEN 'no_partition' END AS reason,
           payload
    FROM landing_work_log_row
    UNION ALL
    SELECT 'interruptions' AS entity, kafka_topic AS topic, kafka_partition, kafka_offset,
           timezone('UTC', kafka_inserttime) AS inserttime,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN TRY_CAST(payload AS JSON) IS NULL THEN 'unparsable'
                WHEN json_type(TRY_CAST(payload AS JSON)) <> 'OBJECT' THEN 'not_object'
                WHEN json_extract_string(TRY_CAST(payload AS JSON), '$.pk') IS NULL THEN 'no_pk'
                WHEN _partitiontime IS NULL THEN 'no_partition' END AS reason,
           payload
    FROM landing_interruptions
    UNION ALL
    SELECT 'pause_calendar' AS entity, kafka_topic AS topic, kafka_partition, kafka_offset,
           timezone('UTC', kafka_inserttime) AS inserttime,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN TRY_CAST(payload AS JSON) IS NULL THEN 'unparsable'
                WHEN json_type(TRY_CAST(payload AS JSON)) <> 'OBJECT' THEN 'not_object'
                WHEN json_extract_string(TRY_CAST(payload AS JSON), '$.pk') IS NULL THEN 'no_pk'
                WHEN _partitiontime IS NULL THEN 'no_partition' END AS reason,
           payload
    FROM landing_pause_calendar
) AS q
WHERE reason IS NOT NULL
"""

# How often each payload key occurs per entity and landing day, and whether the load reads it.
PAYLOAD_KEY_DRIFT_SQL = """
    SELECT 'users' AS entity, landing_date, json_key, COUNT(*) AS n_messages, json_key IN ('pk', 'email', 'name', 'surname', 'username', 'placePk', 'userId') AS declared
    FROM (
        SELECT CAST(timezone('UTC', _partitiontime) AS DATE) AS landing_date, unnest(list_distinct(json_keys(j))) AS json_key
        FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM landing_users) AS m
        WHERE json_type(j) = 'OBJECT' AND _partitiontime IS NOT NULL
    ) AS k
    GROUP BY landing_date, json_key
    UNION ALL
    SELECT 'user_log' AS entity, landing_date, json_key, COUNT(*) AS n_messages, json_key IN ('pk', 'creationDate', 'action', 'userPK', 'postazione') AS declared
    FROM (
        SELECT CAST(timezone('UTC', _partitiontime) AS DATE) AS landing_date, unnest(list_distinct(json_keys(j))) AS json_key
        FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM landing_user_log) AS m
        WHERE json_type(j) = 'OBJECT' AND _partitiontime IS NOT NULL
    ) AS k
    GROUP BY landing_date, json_key
    UNION ALL
    SELECT 'work_log' AS entity, landing_date, json_key, COUNT(*) AS n_messages, json_key IN ('pk', 'actualTime', 'codiceBarratura', 'codiceMacrofase', 'codiceMotivoEconomia', 'codiceOperazione', 'datamatrix', 'descrizioneBarratura', 'descrizioneMacrofase', 'descrizioneMotivoEconomia', 'descrizioneOperazione', 'endDate', 'moltiplicatore', 'startDate', 'status', 'totalTime', 'userPk', 'orderCode', 'postazione', 'codiceReparto', 'descrizioneReparto', 'centroLavoroCode', 'stabilimentoCode', 'repartoCode') AS declared
    FROM (
        SELECT CAST(timezone('UTC', _partitiontime) AS DATE) AS landing_date, unnest(list_distinct(json_keys(j))) AS json_key
        FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM landing_work_log) AS m
        WHERE json_type(j) = 'OBJECT' AND _partitiontime IS NOT NULL
    ) AS k
    GROUP BY landing_date, json_key
    UNION ALL
    SELECT 'work_log_row' AS entity, landing_date, json_key, COUNT(*) AS n_messages, json_key IN ('creationdate', 'pk', 'mezzoCapo', 'codiceCiclo', 'conformation', 'cuttingOrder', 'productCode', 'productDescription', 'progressive', 'size', 'tempiMedi', 'totalTime', 'logLavorazionePk', 'status') AS declared
    FROM (
        SELECT CAST(timezone('UTC', _partitiontime) AS DATE) AS landing_date, unnest(list_distinct(json_keys(j))) AS json_key
        FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM landing_work_log_row) AS m
        WHERE json_type(j) = 'OBJECT' AND _partitiontime IS NOT NULL
    ) AS k
    GROUP BY landing_date, json_key
    UNION ALL
    SELECT 'interruptions' AS entity, landing_date, json_key, COUNT(*) AS n_messages, json_key IN ('pk', 'endDate', 'startDate', 'type', 'lavorazione', 'userId') AS declared
    FROM (
        SELECT CAST(timezone('UTC', _partitiontime) AS DATE) AS landing_date, unnest(list_distinct(json_keys(j))) AS json_key
        FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM landing_interruptions) AS m
        WHERE json_type(j) = 'OBJECT' AND _partitiontime IS NOT NULL
    ) AS k
    GROUP BY landing_date, json_key
    UNION ALL
    SELECT 'pause_calendar' AS entity, landing_date, json_key, COUNT(*) AS n_messages, json_key IN ('pk', 'endDate', 'startDate', 'startValidity', 'endValidity') AS declared
    FROM (
        SELECT CAST(timezone('UTC', _partitiontime) AS DATE) AS landing_date, unnest(list_distinct(json_keys(j))) AS json_key
        FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM landing_pause_calendar) AS m
        WHERE json_type(j) = 'OBJECT' AND _partitiontime IS NOT NULL
    ) AS k
    GROUP BY landing_date, json_key
"""

# Messages, distinct keys, redeliveries and late arrivals per entity and landing day.
LANDING_VOLUME_BY_DAY_SQL = f"""
    SELECT 'users' AS entity, CAST(partitiontime AS DATE) AS landing_date, COUNT(*) AS n_rows,
           COUNT(DISTINCT kafka_key) AS n_keys,
           COUNT(*) - COUNT(DISTINCT kafka_topic || '/' || kafka_partition || '/' || kafka_offset) AS n_redelivered,
           CAST(0 AS BIGINT) AS n_late
    FROM ({USERS_MESSAGES_SQL}) AS m
    GROUP BY CAST(partitiontime AS DATE)
    UNION ALL
    SELECT 'user_log' AS entity, CAST(partitiontime AS DATE) AS landing_date, COUNT(*) AS n_rows,
           COUNT(DISTINCT kafka_key) AS n_keys,
           COUNT(*) - COUNT(DISTINCT kafka_topic || '/' || kafka_partition || '/' || kafka_offset) AS n_redelivered,
           COUNT(*) FILTER (WHERE creationdate_tstamp IS NOT NULL AND inserttime_tstamp > creationdate_tstamp + INTERVAL 24 HOUR) AS n_late
    FROM ({USER_LOG_MESSAGES_SQL}) AS m
    GROUP BY CAST(partitiontime AS DATE)
    UNION ALL
    SELECT 'work_log' AS entity, CAST(partitiontime AS DATE) AS landing_date, COUNT(*) AS n_rows,
           COUNT(DISTINCT kafka_key) AS n_keys,
           COUNT(*) - COUNT(DISTINCT kafka_topic || '/' || kafka_partition || '/' || kafka_offset) AS n_redelivered,
           COUNT(*) FILTER (WHERE startdate_tstamp IS NOT NULL AND inserttime_tstamp > startdate_tstamp + INTERVAL 24 HOUR) AS n_late
    FROM ({WORK_LOG_MESSAGES_SQL}) AS m
    GROUP BY CAST(partitiontime AS DATE)
    UNION ALL
    SELECT 'work_log_row' AS entity, CAST(partitiontime AS DATE) AS landing_date, COUNT(*) AS n_rows,
           COUNT(DISTINCT kafka_key) AS n_keys,
           COUNT(*) - COUNT(DISTINCT kafka_topic || '/' || kafka_partition || '/' || kafka_offset) AS n_redelivered,
           COUNT(*) FILTER (WHERE creationdate_tstamp IS NOT NULL AND inserttime_tstamp > creationdate_tstamp + INTERVAL 24 HOUR) AS n_late
    FROM ({WORK_LOG_ROW_MESSAGES_SQL}) AS m
    GROUP BY CAST(partitiontime AS DATE)
    UNION ALL
    SELECT 'interruptions' AS entity, CAST(partitiontime AS DATE) AS landing_date, COUNT(*) AS n_rows,
           COUNT(DISTINCT kafka_key) AS n_keys,
           COUNT(*) - COUNT(DISTINCT kafka_topic || '/' || kafka_partition || '/' || kafka_offset) AS n_redelivered,
           COUNT(*) FILTER (WHERE startdate_tstamp IS NOT NULL AND inserttime_tstamp > startdate_tstamp + INTERVAL 24 HOUR) AS n_late
    FROM ({INTERRUPTIONS_MESSAGES_SQL}) AS m
    GROUP BY CAST(partitiontime AS DATE)
    UNION ALL
    SELECT 'pause_calendar' AS entity, CAST(partitiontime AS DATE) AS landing_date, COUNT(*) AS n_rows,
           COUNT(DISTINCT kafka_key) AS n_keys,
           COUNT(*) - COUNT(DISTINCT kafka_topic || '/' || kafka_partition || '/' || kafka_offset) AS n_redelivered,
           CAST(0 AS BIGINT) AS n_late
    FROM ({PAUSE_CALENDAR_MESSAGES_SQL}) AS m
    GROUP BY CAST(partitiontime AS DATE)
"""

# One row per top-level key of every work-log payload object; a repeated key keeps one row.
PAYLOAD_SHRED_SQL = """
SELECT kafka_partition, kafka_offset, json_key,
       json_extract_string(j, '$."' || json_key || '"') AS json_value
FROM (
    SELECT DISTINCT rid, kafka_partition, kafka_offset, j, unnest(json_keys(j)) AS json_key
    FROM (
        SELECT row_number() OVER () AS rid, kafka_partition, kafka_offset, TRY_CAST(payload AS JSON) AS j
        FROM landing_work_log
    ) AS m
    WHERE json_type(j) = 'OBJECT'
) AS k
"""
