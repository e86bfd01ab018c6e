"""Public report views in Spark's catalog.

The four labour reports as Spark SQL over the stored current-state tables.  A view keeps its
text, not its rows: whoever reads it, in whatever session, gets the figures of the last load.
The statements say the same as the report functions in ``loomline.plans.reports``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loomline.plans.loads import load_entity
from loomline.plans.reports import DEFAULT_LABEL
from loomline.session import new_work_dir, use_utc
from loomline.sources.landing import as_timestamp
from loomline.sources.tables import CurrentTables, properties, quoted

TABLE_SCHEMA = "incremental"
PUBLIC_SCHEMA = "gold_layer"
LABELS = {"brand": "loomline", "domain": "labour", "environment": "production"}
FIRST_LOAD = dt.datetime(2026, 12, 15, 22)

WORKER_ROSTER = """
SELECT {label} AS source_name, '' AS ditta_name, user_id AS addetto_code, surname AS cognome, name_ AS nome,
       '' AS matricola_code, '' AS cdc_dipendente_code, '' AS cdc_descrizione_desc, pk, '' AS matricola_name
FROM {tables}.users
WHERE user_id IS NOT NULL
"""

TIME_BY_REASON = """
SELECT {label} AS source_, worker.user_id AS addetto, log.codicemotivoeconomia_code AS codice_economia,
       to_date(log.startdate_tstamp) AS data_, sum(log.actualtime_qty) / 60 AS tempo
FROM {tables}.work_log AS log
JOIN {tables}.users AS worker ON worker.pk = log.userpk_code AND worker.user_id IS NOT NULL
WHERE log.status_type = 'COMPLETED'
GROUP BY worker.user_id, log.codicemotivoeconomia_code, to_date(log.startdate_tstamp)
"""

PRODUCTION_DETAIL = """
WITH garments AS (
  SELECT log_lavorazione_pk, max(productdescription_desc) AS description, max(productcode_code) AS product,
         sum(totaltime_qty) AS seconds, count(DISTINCT size_val, progressive_num) AS pieces, max(tempimedi_qty) AS unit_time
  FROM {tables}.work_log_row
  WHERE status_type = 'COMPLETED'
  GROUP BY log_lavorazione_pk
), lines AS (
  SELECT log.*, worker.user_id, garments.description, garments.product, garments.seconds,
         split(log.codiceoperazione_code, '-') AS parts, coalesce(garments.unit_time, 0D) AS unit_time,
         CASE WHEN log.ordercode_code IS NULL THEN 0L ELSE coalesce(garments.pieces, 0L) END AS pieces
  FROM (SELECT DISTINCT * FROM {tables}.work_log WHERE status_type = 'COMPLETED') AS log
  JOIN {tables}.users AS worker ON worker.pk = log.userpk_code AND worker.user_id IS NOT NULL
  LEFT JOIN garments ON garments.log_lavorazione_pk = log.pk
)
SELECT {label} AS source_, codicemacrofase_code AS fase_code, user_id AS addetto_code,
       codicemotivoeconomia_code AS codice_economia_code, codicereparto_code AS reparto_code,
       codicemacrofase_code AS macrofase_code, descrizionemacrofase_desc AS descrizione_macrofase_desc,
       ordercode_code AS pacco_commessa_code, description AS descrzione_modello_desc, product AS sku_code,
       moltiplicatore_num AS prl_moltiplica_tempi_num, 'M' AS unita_tempo_uom,
       to_date(startdate_tstamp) AS data_rilevazione_date, coalesce(get(parts, 0), '') AS operazione_code,
       coalesce(get(parts, 1), '') AS barratura_code, coalesce(get(parts, 2), '') AS asterisco_code,
       unit_time AS tempo_unitario_qty, pieces AS capi_prodotti_qty, unit_time * pieces AS tempo_totale_qty,
       if(codicemotivoeconomia_code IS NULL, '', 'S') AS economia_code,
       date_format(startdate_tstamp, 'HH:mm') || ' - ' || coalesce(date_format(enddate_tstamp, 'HH:mm'), '') AS orario_time,
       actualtime_qty / 60 AS durata_effettiva_qty, coalesce(seconds, totaltime_qty) / 60 AS durata_totale_qty
FROM lines
"""

DAILY_TIMESHEET = """
WITH worker_days AS (
  SELECT log.userpk_code, to_date(log.startdate_tstamp) AS day, max(worker.user_id) AS badge,
         sum(log.totaltime_qty) / 60 AS presence,
         timestampdiff(MINUTE, date_trunc('minute', min(log.startdate_tstamp)), date_trunc('minute', max(log.enddate_tstamp))) AS span,
         coalesce(sum(log.actualtime_qty) FILTER (WHERE log.codicemotivoeconomia_code IS NOT NULL) / 60, 0D) AS off_standard
  FROM {tables}.work_log AS log
  JOIN {tables}.users AS worker ON worker.pk = log.userpk_code AND worker.user_id IS NOT NULL
  WHERE log.status_type = 'COMPLETED' AND log.startdate_tstamp IS NOT NULL
  GROUP BY log.userpk_code, to_date(log.startdate_tstamp)
), breaks AS (
  SELECT userpk_code, to_date(startdate_tstamp) AS day, count(*) AS copies,
         timestampdiff(MINUTE, startdate_tstamp, enddate_tstamp) AS minutes
  FROM {tables}.interruptions
  WHERE type_name IN ('ORDINARIA', 'Pausa Ordinaria') AND userpk_code IS NOT NULL
  GROUP BY userpk_code, startdate_tstamp, enddate_tstamp, type_name
), break_days AS (
  SELECT userpk_code, day, count(*) AS groups, sum(copies * minutes - abs(minutes - copies * minutes)) AS minutes
  FROM breaks
  GROUP BY userpk_code, day
)
SELECT {label} AS source_, badge AS addetto_code, day AS data_, presence AS minuti_presenza_qty, span AS minuti_lavorati_qty,
       coalesce(CAST(minutes AS double), 0D) AS minuti_pausa_qty, coalesce(groups, 1) * off_standard AS minuti_ecopure_qty
FROM worker_days LEFT JOIN break_days USING (userpk_code, day)
LATERAL VIEW explode(sequence(1L, coalesce(groups, 1L))) AS copy
"""

REPORTS = {
    "worker_roster": ("Badged workers for the HR reporting tool", WORKER_ROSTER),
    "time_by_reason": ("Actual minutes of completed work per badge, reason and day", TIME_BY_REASON),
    "production_detail": ("One line per completed operation with product, pieces and minutes", PRODUCTION_DETAIL),
    "daily_timesheet": ("Daily presence, span, break and off-standard minutes, once per break group", DAILY_TIMESHEET),
}


def publish_lasting_views(
    tables: CurrentTables, public_schema: str = PUBLIC_SCHEMA, label: str = DEFAULT_LABEL
) -> dict[str, DataFrame]:
    """Create or replace the four report views over ``tables``; they outlive the session."""
    spark = use_utc(tables.spark)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {public_schema}")
    labels = f"TBLPROPERTIES ({properties(tables.labels)})" if tables.labels else ""
    for name, (about, text) in REPORTS.items():
        query = text.format(tables=tables.schema, label=quoted(label))
        spark.sql(f"CREATE OR REPLACE VIEW {public_schema}.{name} COMMENT {quoted(about)} {labels} AS {query}")
    return {name: spark.table(f"{public_schema}.{name}") for name in REPORTS}


def load_report_tables(tables: CurrentTables, landing: str | Mapping[str, str], as_of: dt.datetime | None = None) -> None:
    """Full-load the four tables that the reports read."""
    for name in ("users", "work_log", "work_log_row", "interruptions"):
        at = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        tables.commit(load_entity(tables.spark, landing, name, as_of), name, at, "full", f"full-{uuid.uuid4().hex}")


def publish_lasting_reports(
    spark: SparkSession,
    landing: str | Mapping[str, str],
    first_load: dt.datetime | str = FIRST_LOAD,
    dest: str | None = None,
    table_schema: str = TABLE_SCHEMA,
    public_schema: str = PUBLIC_SCHEMA,
    labels: Mapping[str, str] = LABELS,
) -> DataFrame:
    """Publish the reports once, load again, and show what a later session reads.

    ``landing`` is a folder, or the location of every landing table by entity name, so the same
    job serves test and production.  Returns, per report, the view's rows after the first load
    (messages up to ``first_load``) and after the second (all messages), the latter read by a
    session that published nothing.
    """
    tables = CurrentTables(use_utc(spark), dest or new_work_dir(spark, "current-state"), table_schema, labels)
    load_report_tables(tables, landing, as_timestamp(first_load))
    first = {name: view.count() for name, view in publish_lasting_views(tables, public_schema).items()}
    load_report_tables(tables, landing)
    reader = spark.newSession()
    rows = [(name, n, reader.table(f"{public_schema}.{name}").count()) for name, n in first.items()]
    return spark.createDataFrame(rows, "view_name string, rows_first long, rows_second long")
