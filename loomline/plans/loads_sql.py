"""DuckDB statements that state what the loads return, used to test them.

Each ``*_MESSAGES_SQL`` types every message of one landing table the way the
loads do; each ``*_CURRENT_SQL`` keeps the latest message per ``pk``.  Larger
statements are built from these fragments.
"""

# Every message of landing_users, typed; envelope columns kept for monitoring queries.
USERS_MESSAGES_SQL = """
SELECT
    CAST(CASE WHEN json_type(j, '$.pk') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.pk') END AS BIGINT) AS pk,
    CASE WHEN json_type(j, '$.email') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.email') END AS email_desc,
    CASE WHEN json_type(j, '$.name') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.name') END AS name_,
    CASE WHEN json_type(j, '$.surname') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.surname') END AS surname,
    CASE WHEN json_type(j, '$.username') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.username') END AS username,
    CAST(CASE WHEN json_type(j, '$.placePk') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.placePk') END AS BIGINT) AS place_pk,
    CAST(CASE WHEN json_type(j, '$.userId') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.userId') END AS BIGINT) AS user_id,
    timezone('UTC', kafka_inserttime) AS inserttime_tstamp,
    timezone('UTC', _partitiontime) AS partitiontime,
    kafka_topic, kafka_partition, kafka_offset, kafka_key, payload
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j
    FROM landing_users
) AS m
"""

# Latest message per pk (NULL pk one group) among messages with a landing day, optionally
# limited to those inserted by a bound (placeholder {until}).
USERS_CURRENT_TEMPLATE = """
SELECT pk, email_desc, name_, surname, username, place_pk, user_id, inserttime_tstamp, partitiontime
FROM (
    SELECT *, row_number() OVER (PARTITION BY pk ORDER BY inserttime_tstamp DESC, email_desc DESC NULLS LAST, name_ DESC NULLS LAST, surname DESC NULLS LAST, username DESC NULLS LAST, place_pk DESC NULLS LAST, user_id DESC NULLS LAST, partitiontime DESC NULLS LAST) AS rn
    FROM ({messages}) AS x
    WHERE partitiontime IS NOT NULL {until}
) AS ranked
WHERE rn = 1
"""

# Every message of landing_user_log, typed; envelope columns kept for monitoring queries.
USER_LOG_MESSAGES_SQL = """
SELECT
    CAST(CASE WHEN json_type(j, '$.pk') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.pk') END AS BIGINT) AS pk,
    timezone('UTC', CAST(CASE WHEN json_type(j, '$.creationDate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.creationDate') END AS TIMESTAMPTZ)) AS creationdate_tstamp,
    CASE WHEN json_type(j, '$.action') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.action') END AS action_type,
    CAST(CASE WHEN json_type(j, '$.userPK') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.userPK') END AS BIGINT) AS user_pk,
    CASE WHEN json_type(j, '$.postazione') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.postazione') END AS postazione_code,
    timezone('UTC', kafka_inserttime) AS inserttime_tstamp,
    timezone('UTC', _partitiontime) AS partitiontime,
    kafka_topic, kafka_partition, kafka_offset, kafka_key, payload
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j
    FROM landing_user_log
) AS m
"""

# Latest message per pk (NULL pk one group) among messages with a landing day, optionally
# limited to those inserted by a bound (placeholder {until}).
USER_LOG_CURRENT_TEMPLATE = """
SELECT pk, creationdate_tstamp, action_type, user_pk, postazione_code, inserttime_tstamp, partitiontime
FROM (
    SELECT *, row_number() OVER (PARTITION BY pk ORDER BY inserttime_tstamp DESC, creationdate_tstamp DESC NULLS LAST, action_type DESC NULLS LAST, user_pk DESC NULLS LAST, postazione_code DESC NULLS LAST, partitiontime DESC NULLS LAST) AS rn
    FROM ({messages}) AS x
    WHERE partitiontime IS NOT NULL {until}
) AS ranked
WHERE rn = 1
"""

# Every message of landing_work_log, typed; envelope columns kept for monitoring queries.
WORK_LOG_MESSAGES_SQL = """
SELECT
    CAST(CASE WHEN json_type(j, '$.pk') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.pk') END AS BIGINT) AS pk,
    CAST(CASE WHEN json_type(j, '$.actualTime') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.actualTime') END AS DOUBLE) AS actualtime_qty,
    CASE WHEN json_type(j, '$.codiceBarratura') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.codiceBarratura') END AS codicebarratura_code,
    CASE WHEN json_type(j, '$.codiceMacrofase') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.codiceMacrofase') END AS codicemacrofase_code,
    CASE WHEN json_type(j, '$.codiceMotivoEconomia') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.codiceMotivoEconomia') END AS codicemotivoeconomia_code,
    CASE WHEN json_type(j, '$.codiceOperazione') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.codiceOperazione') END AS codiceoperazione_code,
    CASE WHEN json_type(j, '$.datamatrix') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.datamatrix') END AS datamatrix_code,
    CASE WHEN json_type(j, '$.descrizioneBarratura') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.descrizioneBarratura') END AS descrizionebarratura_desc,
    CASE WHEN json_type(j, '$.descrizioneMacrofase') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.descrizioneMacrofase') END AS descrizionemacrofase_desc,
    CASE WHEN json_type(j, '$.descrizioneMotivoEconomia') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.descrizioneMotivoEconomia') END AS descrizionemotivoeconomia_desc,
    CASE WHEN json_type(j, '$.descrizioneOperazione') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.descrizioneOperazione') END AS descrizioneoperazione_desc,
    timezone('UTC', CAST(CASE WHEN json_type(j, '$.endDate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.endDate') END AS TIMESTAMPTZ)) AS enddate_tstamp,
    CAST(CASE WHEN json_type(j, '$.moltiplicatore') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.moltiplicatore') END AS DOUBLE) AS moltiplicatore_num,
    timezone('UTC', CAST(CASE WHEN json_type(j, '$.startDate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.startDate') END AS TIMESTAMPTZ)) AS startdate_tstamp,
    CASE WHEN json_type(j, '$.status') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.status') END AS status_type,
    CAST(CASE WHEN json_type(j, '$.totalTime') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.totalTime') END AS DOUBLE) AS totaltime_qty,
    CAST(CASE WHEN json_type(j, '$.userPk') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.userPk') END AS BIGINT) AS userpk_code,
    CASE WHEN json_type(j, '$.orderCode') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.orderCode') END AS ordercode_code,
    CASE WHEN json_type(j, '$.postazione') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.postazione') END AS postazione_code,
    CASE WHEN json_type(j, '$.codiceReparto') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.codiceReparto') END AS codicereparto_code,
    CASE WHEN json_type(j, '$.descrizioneReparto') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.descrizioneReparto') END AS descrizionereparto_desc,
    CASE WHEN json_type(j, '$.centroLavoroCode') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.centroLavoroCode') END AS centrolavorocode_code,
    CASE WHEN json_type(j, '$.stabilimentoCode') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.stabilimentoCode') END AS stabilimentocode_code,
    CASE WHEN json_type(j, '$.repartoCode') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.repartoCode') END AS repartocode_code,
    timezone('UTC', kafka_inserttime) AS inserttime_tstamp,
    timezone('UTC', _partitiontime) AS partitiontime,
    kafka_topic, kafka_partition, kafka_offset, kafka_key, payload
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j
    FROM landing_work_log
) AS m
"""

# Latest message per pk (NULL pk one group) among messages with a landing day, optionally
# limited to those inserted by a bound (placeholder {until}).
WORK_LOG_CURRENT_TEMPLATE = """
SELECT pk, actualtime_qty, codicebarratura_code, codicemacrofase_code, codicemotivoeconomia_code, codiceoperazione_code, datamatrix_code, descrizionebarratura_desc, descrizionemacrofase_desc, descrizionemotivoeconomia_desc, descrizioneoperazione_desc, enddate_tstamp, moltiplicatore_num, startdate_tstamp, status_type, totaltime_qty, userpk_code, ordercode_code, postazione_code, codicereparto_code, descrizionereparto_desc, centrolavorocode_code, stabilimentocode_code, repartocode_code, inserttime_tstamp, partitiontime
FROM (
    SELECT *, row_number() OVER (PARTITION BY pk ORDER BY inserttime_tstamp DESC, actualtime_qty DESC NULLS LAST, codicebarratura_code DESC NULLS LAST, codicemacrofase_code DESC NULLS LAST, codicemotivoeconomia_code DESC NULLS LAST, codiceoperazione_code DESC NULLS LAST, datamatrix_code DESC NULLS LAST, descrizionebarratura_desc DESC NULLS LAST, descrizionemacrofase_desc DESC NULLS LAST, descrizionemotivoeconomia_desc DESC NULLS LAST, descrizioneoperazione_desc DESC NULLS LAST, enddate_tstamp DESC NULLS LAST, moltiplicatore_num DESC NULLS LAST, startdate_tstamp DESC NULLS LAST, status_type DESC NULLS LAST, totaltime_qty DESC NULLS LAST, userpk_code DESC NULLS LAST, ordercode_code DESC NULLS LAST, postazione_code DESC NULLS LAST, codicereparto_code DESC NULLS LAST, descrizionereparto_desc DESC NULLS LAST, centrolavorocode_code DESC NULLS LAST, stabilimentocode_code DESC NULLS LAST, repartocode_code DESC NULLS LAST, partitiontime DESC NULLS LAST) AS rn
    FROM ({messages}) AS x
    WHERE partitiontime IS NOT NULL {until}
) AS ranked
WHERE rn = 1
"""

# Every message of landing_work_log_row, typed; envelope columns kept for monitoring queries.
WORK_LOG_ROW_MESSAGES_SQL = """
SELECT
    timezone('UTC', CAST(CASE WHEN json_type(j, '$.creationdate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.creationdate') END AS TIMESTAMPTZ)) AS creationdate_tstamp,
    CAST(CASE WHEN json_type(j, '$.pk') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.pk') END AS BIGINT) AS pk,
    CASE WHEN json_type(j, '$.mezzoCapo') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.mezzoCapo') END AS mezzocapo,
    CASE WHEN json_type(j, '$.codiceCiclo') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.codiceCiclo') END AS codiceciclo_code,
    CASE WHEN json_type(j, '$.conformation') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.conformation') END AS conformation_type,
    CASE WHEN json_type(j, '$.cuttingOrder') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.cuttingOrder') END AS cuttingorder_code,
    CASE WHEN json_type(j, '$.productCode') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.productCode') END AS productcode_code,
    CASE WHEN json_type(j, '$.productDescription') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.productDescription') END AS productdescription_desc,
    CAST(CASE WHEN json_type(j, '$.progressive') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.progressive') END AS DOUBLE) AS progressive_num,
    CASE WHEN json_type(j, '$.size') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.size') END AS size_val,
    CAST(CASE WHEN json_type(j, '$.tempiMedi') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.tempiMedi') END AS DOUBLE) AS tempimedi_qty,
    CAST(CASE WHEN json_type(j, '$.totalTime') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.totalTime') END AS DOUBLE) AS totaltime_qty,
    CAST(CASE WHEN json_type(j, '$.logLavorazionePk') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.logLavorazionePk') END AS BIGINT) AS log_lavorazione_pk,
    timezone('UTC', kafka_inserttime) AS inserttime_tstamp,
    CASE WHEN json_type(j, '$.status') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.status') END AS status_type,
    timezone('UTC', _partitiontime) AS partitiontime,
    kafka_topic, kafka_partition, kafka_offset, kafka_key, payload
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j
    FROM landing_work_log_row
) AS m
"""

# Latest message per pk (NULL pk one group) among messages with a landing day, optionally
# limited to those inserted by a bound (placeholder {until}).
WORK_LOG_ROW_CURRENT_TEMPLATE = """
SELECT creationdate_tstamp, pk, mezzocapo, codiceciclo_code, conformation_type, cuttingorder_code, productcode_code, productdescription_desc, progressive_num, size_val, tempimedi_qty, totaltime_qty, log_lavorazione_pk, inserttime_tstamp, status_type, partitiontime
FROM (
    SELECT *, row_number() OVER (PARTITION BY pk ORDER BY inserttime_tstamp DESC, creationdate_tstamp DESC NULLS LAST, mezzocapo DESC NULLS LAST, codiceciclo_code DESC NULLS LAST, conformation_type DESC NULLS LAST, cuttingorder_code DESC NULLS LAST, productcode_code DESC NULLS LAST, productdescription_desc DESC NULLS LAST, progressive_num DESC NULLS LAST, size_val DESC NULLS LAST, tempimedi_qty DESC NULLS LAST, totaltime_qty DESC NULLS LAST, log_lavorazione_pk DESC NULLS LAST, status_type DESC NULLS LAST, partitiontime DESC NULLS LAST) AS rn
    FROM ({messages}) AS x
    WHERE partitiontime IS NOT NULL {until}
) AS ranked
WHERE rn = 1
"""

# Every message of landing_interruptions, typed; envelope columns kept for monitoring queries.
INTERRUPTIONS_MESSAGES_SQL = """
SELECT
    CAST(CASE WHEN json_type(j, '$.pk') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.pk') END AS BIGINT) AS pk,
    timezone('UTC', CAST(CASE WHEN json_type(j, '$.endDate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.endDate') END AS TIMESTAMPTZ)) AS enddate_tstamp,
    timezone('UTC', CAST(CASE WHEN json_type(j, '$.startDate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.startDate') END AS TIMESTAMPTZ)) AS startdate_tstamp,
    CASE WHEN json_type(j, '$.type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.type') END AS type_name,
    CAST(CASE WHEN json_type(j, '$.lavorazione') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.lavorazione') END AS BIGINT) AS lavorazione_pk,
    CAST(CASE WHEN json_type(j, '$.userId') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.userId') END AS BIGINT) AS userpk_code,
    timezone('UTC', kafka_inserttime) AS inserttime_tstamp,
    timezone('UTC', _partitiontime) AS partitiontime,
    kafka_topic, kafka_partition, kafka_offset, kafka_key, payload
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j
    FROM landing_interruptions
) AS m
"""

# Latest message per pk (NULL pk one group) among messages with a landing day, optionally
# limited to those inserted by a bound (placeholder {until}).
INTERRUPTIONS_CURRENT_TEMPLATE = """
SELECT pk, enddate_tstamp, startdate_tstamp, type_name, lavorazione_pk, userpk_code, inserttime_tstamp, partitiontime
FROM (
    SELECT *, row_number() OVER (PARTITION BY pk ORDER BY inserttime_tstamp DESC, enddate_tstamp DESC NULLS LAST, startdate_tstamp DESC NULLS LAST, type_name DESC NULLS LAST, lavorazione_pk DESC NULLS LAST, userpk_code DESC NULLS LAST, partitiontime DESC NULLS LAST) AS rn
    FROM ({messages}) AS x
    WHERE partitiontime IS NOT NULL {until}
) AS ranked
WHERE rn = 1
"""

# Every message of landing_pause_calendar, typed; envelope columns kept for monitoring queries.
PAUSE_CALENDAR_MESSAGES_SQL = """
SELECT
    CAST(CASE WHEN json_type(j, '$.pk') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.pk') END AS BIGINT) AS pk,
    CASE WHEN json_type(j, '$.endDate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.endDate') END AS enddate_value,
    CASE WHEN json_type(j, '$.startDate') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.startDate') END AS startdate_value,
    timezone('UTC', CAST(CASE WHEN json_type(j, '$.startValidity') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.startValidity') END AS TIMESTAMPTZ)) AS startvalidity_tstamp,
    timezone('UTC', CAST(CASE WHEN json_type(j, '$.endValidity') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.endValidity') END AS TIMESTAMPTZ)) AS endvalidity_tstamp,
    timezone('UTC', kafka_inserttime) AS inserttime_tstamp,
    timezone('UTC', _partitiontime) AS partitiontime,
    kafka_topic, kafka_partition, kafka_offset, kafka_key, payload
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j
    FROM landing_pause_calendar
) AS m
"""

# Latest message per pk (NULL pk one group) among messages with a landing day, optionally
# limited to those inserted by a bound (placeholder {until}).
PAUSE_CALENDAR_CURRENT_TEMPLATE = """
SELECT pk, enddate_value, startdate_value, startvalidity_tstamp, endvalidity_tstamp, inserttime_tstamp, partitiontime
FROM (
    SELECT *, row_number() OVER (PARTITION BY pk ORDER BY inserttime_tstamp DESC, enddate_value DESC NULLS LAST, startdate_value DESC NULLS LAST, startvalidity_tstamp DESC NULLS LAST, endvalidity_tstamp DESC NULLS LAST, partitiontime DESC NULLS LAST) AS rn
    FROM ({messages}) AS x
    WHERE partitiontime IS NOT NULL {until}
) AS ranked
WHERE rn = 1
"""






LOAD_USERS_SQL = USERS_CURRENT_TEMPLATE.format(messages=USERS_MESSAGES_SQL, until="")
LOAD_USER_LOG_SQL = USER_LOG_CURRENT_TEMPLATE.format(messages=USER_LOG_MESSAGES_SQL, until="")
LOAD_WORK_LOG_SQL = WORK_LOG_CURRENT_TEMPLATE.format(messages=WORK_LOG_MESSAGES_SQL, until="")
LOAD_WORK_LOG_ROW_SQL = WORK_LOG_ROW_CURRENT_TEMPLATE.format(messages=WORK_LOG_ROW_MESSAGES_SQL, until="")
LOAD_INTERRUPTIONS_SQL = INTERRUPTIONS_CURRENT_TEMPLATE.format(messages=INTERRUPTIONS_MESSAGES_SQL, until="")
LOAD_PAUSE_CALENDAR_SQL = PAUSE_CALENDAR_CURRENT_TEMPLATE.format(messages=PAUSE_CALENDAR_MESSAGES_SQL, until="")

# The work-log table as of 2026-11-15 00:00 UTC.
WORK_LOG_AS_OF_SQL = WORK_LOG_CURRENT_TEMPLATE.format(
    messages=WORK_LOG_MESSAGES_SQL, until="AND inserttime_tstamp <= TIMESTAMP '2026-11-15 00:00:00'"
)

# One nightly run: the table a full load at the prior run (2026-12-30 22:00) left, merged with the
# latest-per-pk batch of messages inserted by this run (2026-12-31 22:00) on today's landing partition.
INCREMENTAL_TEMPLATE = """
WITH target AS ({target}), batch AS ({batch})
SELECT * FROM target
WHERE pk IS NULL OR pk NOT IN (SELECT pk FROM batch WHERE pk IS NOT NULL)
UNION ALL
SELECT * FROM batch
"""
PRIOR_BOUND = "AND inserttime_tstamp <= TIMESTAMP '2026-12-30 22:00:00'"
BATCH_BOUND = (
    "AND inserttime_tstamp <= TIMESTAMP '2026-12-31 22:00:00' AND CAST(partitiontime AS DATE) > DATE '2026-12-30'"
)

INCREMENTAL_LOAD_USERS_SQL = INCREMENTAL_TEMPLATE.format(
    target=USERS_CURRENT_TEMPLATE.format(messages=USERS_MESSAGES_SQL, until=PRIOR_BOUND),
    batch=USERS_CURRENT_TEMPLATE.format(messages=USERS_MESSAGES_SQL, until=BATCH_BOUND),
)
INCREMENTAL_LOAD_USER_LOG_SQL = INCREMENTAL_TEMPLATE.format(
    target=USER_LOG_CURRENT_TEMPLATE.format(messages=USER_LOG_MESSAGES_SQL, until=PRIOR_BOUND),
    batch=USER_LOG_CURRENT_TEMPLATE.format(messages=USER_LOG_MESSAGES_SQL, until=BATCH_BOUND),
)
INCREMENTAL_LOAD_WORK_LOG_SQL = INCREMENTAL_TEMPLATE.format(
    target=WORK_LOG_CURRENT_TEMPLATE.format(messages=WORK_LOG_MESSAGES_SQL, until=PRIOR_BOUND),
    batch=WORK_LOG_CURRENT_TEMPLATE.format(messages=WORK_LOG_MESSAGES_SQL, until=BATCH_BOUND),
)
INCREMENTAL_LOAD_WORK_LOG_ROW_SQL = INCREMENTAL_TEMPLATE.format(
    target=WORK_LOG_ROW_CURRENT_TEMPLATE.format(messages=WORK_LOG_ROW_MESSAGES_SQL, until=PRIOR_BOUND),
    batch=WORK_LOG_ROW_CURRENT_TEMPLATE.format(messages=WORK_LOG_ROW_MESSAGES_SQL, until=BATCH_BOUND),
)
INCREMENTAL_LOAD_INTERRUPTIONS_SQL = INCREMENTAL_TEMPLATE.format(
    target=INTERRUPTIONS_CURRENT_TEMPLATE.format(messages=INTERRUPTIONS_MESSAGES_SQL, until=PRIOR_BOUND),
    batch=INTERRUPTIONS_CURRENT_TEMPLATE.format(messages=INTERRUPTIONS_MESSAGES_SQL, until=BATCH_BOUND),
)
INCREMENTAL_LOAD_PAUSE_CALENDAR_SQL = INCREMENTAL_TEMPLATE.format(
    target=PAUSE_CALENDAR_CURRENT_TEMPLATE.format(messages=PAUSE_CALENDAR_MESSAGES_SQL, until=PRIOR_BOUND),
    batch=PAUSE_CALENDAR_CURRENT_TEMPLATE.format(messages=PAUSE_CALENDAR_MESSAGES_SQL, until=BATCH_BOUND),
)

# The work-log table after the nightly schedule: a full load at {first} 22:00, then one run per night
# from the next day to {last} at 22:00, each merging the latest per pk of the messages inserted by the
# run and landed on the run's day.  Written night by night over a calendar.
NIGHTLY_WORK_LOG_TEMPLATE = """
WITH msgs AS (
    SELECT * FROM (""" + WORK_LOG_MESSAGES_SQL + """) AS m WHERE partitiontime IS NOT NULL
),
nights AS (
    SELECT CAST(d AS DATE) AS night
    FROM generate_series(DATE '{first}' + INTERVAL 1 DAY, DATE '{last}', INTERVAL 1 DAY) AS g(d)
),
seen AS (
    SELECT n.night, m.*
    FROM msgs AS m JOIN nights AS n
      ON m.inserttime_tstamp <= CAST(n.night AS TIMESTAMP) + INTERVAL 22 HOUR
     AND CAST(m.partitiontime AS DATE) > n.night - 1
),
first_run AS (
    SELECT DATE '{first}' AS night, m.* FROM msgs AS m
    WHERE m.inserttime_tstamp <= TIMESTAMP '{first} 22:00:00'
),
runs AS (SELECT * FROM seen UNION ALL SELECT * FROM first_run),
per_run AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY night, pk
            ORDER BY inserttime_tstamp DESC, actualtime_qty DESC NULLS LAST, codicebarratura_code DESC NULLS LAST,
                     codicemacrofase_code DESC NULLS LAST, codicemotivoeconomia_code DESC NULLS LAST,
                     codiceoperazione_code DESC NULLS LAST, datamatrix_code DESC NULLS LAST,
                     descrizionebarratura_desc DESC NULLS LAST, descrizionemacrofase_desc DESC NULLS LAST,
                     descrizionemotivoeconomia_desc DESC NULLS LAST, descrizioneoperazione_desc DESC NULLS LAST,
                     enddate_tstamp DESC NULLS LAST, moltiplicatore_num DESC NULLS LAST,
                     startdate_tstamp DESC NULLS LAST, status_type DESC NULLS LAST, totaltime_qty DESC NULLS LAST,
                     userpk_code DESC NULLS LAST, ordercode_code DESC NULLS LAST, postazione_code DESC NULLS LAST,
                     codicereparto_code DESC NULLS LAST, descrizionereparto_desc DESC NULLS LAST,
                     centrolavorocode_code DESC NULLS LAST, stabilimentocode_code DESC NULLS LAST,
                     repartocode_code DESC NULLS LAST, partitiontime DESC NULLS LAST) AS rn
        FROM runs
    ) AS r WHERE rn = 1
),
final AS (
    SELECT * EXCLUDE (last_night) FROM (
        SELECT *, MAX(night) OVER (PARTITION BY pk) AS last_night FROM per_run WHERE pk IS NOT NULL
    ) AS k WHERE night = last_night
    UNION ALL
    SELECT * FROM per_run WHERE pk IS NULL
)
SELECT pk, actualtime_qty, codicebarratura_code, codicemacrofase_code, codicemotivoeconomia_code,
       codiceoperazione_code, datamatrix_code, descrizionebarratura_desc, descrizionemacrofase_desc,
       descrizionemotivoeconomia_desc, descrizioneoperazione_desc, enddate_tstamp, moltiplicatore_num,
       startdate_tstamp, status_type, totaltime_qty, userpk_code, ordercode_code, postazione_code,
       codicereparto_code, descrizionereparto_desc, centrolavorocode_code, stabilimentocode_code,
       repartocode_code, inserttime_tstamp, partitiontime
FROM final
"""

NIGHTLY_LOAD_SEQUENCE_WORK_LOG_SQL = NIGHTLY_WORK_LOG_TEMPLATE.format(first="2026-10-01", last="2027-01-08")

# Work logs whose nightly row differs from a full rebuild at 2027-01-08 22:00.
INCREMENTAL_GAP_WORK_LOG_SQL = (
    "WITH n AS ("
    + NIGHTLY_LOAD_SEQUENCE_WORK_LOG_SQL
    + "), f AS ("
    + WORK_LOG_CURRENT_TEMPLATE.format(
        messages=WORK_LOG_MESSAGES_SQL, until="AND inserttime_tstamp <= TIMESTAMP '2027-01-08 22:00:00'"
    )
    + """)
SELECT COALESCE(n.pk, f.pk) AS pk, n.pk IS NOT NULL AS in_nightly, f.pk IS NOT NULL AS in_full,
       n.inserttime_tstamp AS nightly_inserttime, f.inserttime_tstamp AS full_inserttime
FROM (SELECT * FROM n WHERE pk IS NOT NULL) AS n
FULL OUTER JOIN (SELECT * FROM f WHERE pk IS NOT NULL) AS f ON n.pk = f.pk
WHERE n.pk IS NULL OR f.pk IS NULL OR NOT (
    n.actualtime_qty IS NOT DISTINCT FROM f.actualtime_qty
    AND n.codicebarratura_code IS NOT DISTINCT FROM f.codicebarratura_code
    AND n.codicemacrofase_code IS NOT DISTINCT FROM f.codicemacrofase_code
    AND n.codicemotivoeconomia_code IS NOT DISTINCT FROM f.codicemotivoeconomia_code
    AND n.codiceoperazione_code IS NOT DISTINCT FROM f.codiceoperazione_code
    AND n.datamatrix_code IS NOT DISTINCT FROM f.datamatrix_code
    AND n.descrizionebarratura_desc IS NOT DISTINCT FROM f.descrizionebarratura_desc
    AND n.descrizionemacrofase_desc IS NOT DISTINCT FROM f.descrizionemacrofase_desc
    AND n.descrizionemotivoeconomia_desc IS NOT DISTINCT FROM f.descrizionemotivoeconomia_desc
    AND n.descrizioneoperazione_desc IS NOT DISTINCT FROM f.descrizioneoperazione_desc
    AND n.enddate_tstamp IS NOT DISTINCT FROM f.enddate_tstamp
    AND n.moltiplicatore_num IS NOT DISTINCT FROM f.moltiplicatore_num
    AND n.startdate_tstamp IS NOT DISTINCT FROM f.startdate_tstamp
    AND n.status_type IS NOT DISTINCT FROM f.status_type
    AND n.totaltime_qty IS NOT DISTINCT FROM f.totaltime_qty
    AND n.userpk_code IS NOT DISTINCT FROM f.userpk_code
    AND n.ordercode_code IS NOT DISTINCT FROM f.ordercode_code
    AND n.postazione_code IS NOT DISTINCT FROM f.postazione_code
    AND n.codicereparto_code IS NOT DISTINCT FROM f.codicereparto_code
    AND n.descrizionereparto_desc IS NOT DISTINCT FROM f.descrizionereparto_desc
    AND n.centrolavorocode_code IS NOT DISTINCT FROM f.centrolavorocode_code
    AND n.stabilimentocode_code IS NOT DISTINCT FROM f.stabilimentocode_code
    AND n.repartocode_code IS NOT DISTINCT FROM f.repartocode_code
    AND n.inserttime_tstamp IS NOT DISTINCT FROM f.inserttime_tstamp
    AND n.partitiontime IS NOT DISTINCT FROM f.partitiontime
)
"""
)

# Re-merge landing days 2026-12-20 .. 2026-12-24 (messages inserted by 2026-12-24 22:00) into the
# nightly table as of 2026-12-19 22:00.
LATE_MESSAGE_BACKFILL_SQL = INCREMENTAL_TEMPLATE.format(
    target=NIGHTLY_WORK_LOG_TEMPLATE.format(first="2026-10-01", last="2026-12-19"),
    batch=WORK_LOG_CURRENT_TEMPLATE.format(
        messages=WORK_LOG_MESSAGES_SQL,
        until="AND inserttime_tstamp <= TIMESTAMP '2026-12-24 22:00:00' "
        "AND CAST(partitiontime AS DATE) BETWEEN DATE '2026-12-20' AND DATE '2026-12-24'",
    ),
)
