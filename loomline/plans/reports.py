"""The labour reports and their shared base.

Every report starts from *eligible logs*: work-log rows whose status is exactly
``COMPLETED`` and whose worker (``userpk_code`` = users ``pk``) has a badge
(``user_id``).  Report functions take current-state DataFrames; the functions
taking ``(spark, landing_dir)`` build those from the landing tables first.

Shapes chosen for scale:

* the users side of each join is a small dimension; the planner broadcasts it
  only when its measured size is under the broadcast threshold, otherwise it
  shuffles both sides;
* garment rows are reduced to one row per log *before* they meet the logs, so
  the largest table crosses the network once, already map-side combined;
* the daily timesheet computes presence, span and off-standard minutes in one
  conditional aggregate per worker-day instead of three joined aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.functions.columns import clock_minutes, clock_range, code_part, hashed_key, whole_minutes
from loomline.plans.loads import load_entity
from loomline.sources.tables import publish_view

DEFAULT_LABEL = "MES"
COMPLETED = "COMPLETED"
# Break types that count as ordinary (scheduled) breaks in the timesheet.
ORDINARY_BREAK_TYPES = ("ORDINARIA", "Pausa Ordinaria")

ROSTER_COLUMNS = [
    "source_name", "ditta_name", "addetto_code", "cognome", "nome",
    "matricola_code", "cdc_dipendente_code", "cdc_descrizione_desc", "pk", "matricola_name",
]
TIME_BY_REASON_COLUMNS = ["source_", "addetto", "codice_economia", "data_", "tempo"]
PRODUCTION_DETAIL_COLUMNS = [
    "source_", "fase_code", "addetto_code", "codice_economia_code", "reparto_code", "macrofase_code",
    "descrizione_macrofase_desc", "pacco_commessa_code", "descrzione_modello_desc", "sku_code",
    "prl_moltiplica_tempi_num", "unita_tempo_uom", "data_rilevazione_date", "operazione_code",
    "barratura_code", "asterisco_code", "tempo_unitario_qty", "capi_prodotti_qty", "tempo_totale_qty",
    "economia_code", "orario_time", "durata_effettiva_qty", "durata_totale_qty",
]
DAILY_TIMESHEET_COLUMNS = [
    "source_", "addetto_code", "data_", "minuti_presenza_qty", "minuti_lavorati_qty",
    "minuti_pausa_qty", "minuti_ecopure_qty",
]


def badged_workers(users: DataFrame) -> DataFrame:
    """``(pk, user_id)`` of workers that carry a badge."""
    return users.where(F.col("user_id").isNotNull()).select(F.col("pk").alias("_worker_pk"), "user_id")


def eligible_logs(work_log: DataFrame, users: DataFrame) -> DataFrame:
    """Completed logs of badged workers, every work-log column plus the worker's ``user_id``."""
    logs = work_log.where(F.col("status_type") == F.lit(COMPLETED))
    workers = badged_workers(users)
    return logs.join(workers, logs["userpk_code"] == workers["_worker_pk"], "inner").drop("_worker_pk")


# ------------------------------------------------------------------ reports


def worker_roster_report(users: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """One row per badged worker in the HR tool's shape; unknown HR fields are empty strings."""
    empty = F.lit("")
    return users.where(F.col("user_id").isNotNull()).select(
        F.lit(label).alias("source_name"),
        empty.alias("ditta_name"),
        F.col("user_id").alias("addetto_code"),
        F.col("surname").alias("cognome"),
        F.col("name_").alias("nome"),
        empty.alias("matricola_code"),
        empty.alias("cdc_dipendente_code"),
        empty.alias("cdc_descrizione_desc"),
        F.col("pk"),
        empty.alias("matricola_name"),
    )


def time_by_reason_report(work_log: DataFrame, users: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """Actual minutes per badge, reason code and UTC start day.

    Workers sharing a badge fall into one group; a NULL reason and a NULL day
    are groups of their own.
    """
    logs = eligible_logs(work_log, users)
    return (
        logs.groupBy(
            F.col("user_id").alias("addetto"),
            F.col("codicemotivoeconomia_code").alias("codice_economia"),
            F.to_date("startdate_tstamp").alias("data_"),
        )
        .agg((F.sum("actualtime_qty") / 60).alias("tempo"))
        .select(F.lit(label).alias("source_"), *TIME_BY_REASON_COLUMNS[1:])
    )


def row_rollup(work_log_row: DataFrame) -> DataFrame:
    """Per log: maxima of description, product code and unit time, summed time, distinct pieces.

    Only completed rows count.  A piece is a distinct (size, serial) pair with
    both present; the log's order code completes the garment identity and is
    applied by the caller.  Maxima are independent (binary string order).
    """
    rows = work_log_row.where(F.col("status_type") == F.lit(COMPLETED))
    return rows.groupBy(F.col("log_lavorazione_pk").alias("_log_pk")).agg(
        F.max("productdescription_desc").alias("_description"),
        F.max("productcode_code").alias("_product"),
        F.sum("totaltime_qty").alias("_rows_total"),
        F.count_distinct("size_val", "progressive_num").alias("_pieces"),
        F.max("tempimedi_qty").alias("_unit_time"),
    )


def distinct_completed(work_log: DataFrame) -> DataFrame:
    """Completed logs with identical rows collapsed.

    Only NULL-key rows of a merged table can be identical.  Right after the
    latest-per-key step the rows are already hash-partitioned by ``pk``, which
    satisfies the distinct's grouping, so the distinct adds no shuffle there.
    """
    return work_log.where(F.col("status_type") == F.lit(COMPLETED)).distinct()


def production_detail_report(
    work_log: DataFrame, work_log_row: DataFrame, users: DataFrame, label: str = DEFAULT_LABEL, keep=()
) -> DataFrame:
    """One line per eligible log with operation parts, product, pieces, standard and real minutes.

    ``keep`` appends work-log columns (such as ``pk``) after the report's own.
    """
    logs = eligible_logs(distinct_completed(work_log), users)
    rollup = row_rollup(work_log_row)
    joined = logs.join(rollup, logs["pk"] == rollup["_log_pk"], "left")
    pieces = F.when(F.col("ordercode_code").isNull(), F.lit(0)).otherwise(F.coalesce("_pieces", F.lit(0)))
    unit_time = F.coalesce(F.col("_unit_time"), F.lit(0.0))
    return joined.select(
        F.lit(label).alias("source_"),
        F.col("codicemacrofase_code").alias("fase_code"),
        F.col("user_id").alias("addetto_code"),
        F.col("codicemotivoeconomia_code").alias("codice_economia_code"),
        F.col("codicereparto_code").alias("reparto_code"),
        F.col("codicemacrofase_code").alias("macrofase_code"),
        F.col("descrizionemacrofase_desc").alias("descrizione_macrofase_desc"),
        F.col("ordercode_code").alias("pacco_commessa_code"),
        F.col("_description").alias("descrzione_modello_desc"),
        F.col("_product").alias("sku_code"),
        F.col("moltiplicatore_num").alias("prl_moltiplica_tempi_num"),
        F.lit("M").alias("unita_tempo_uom"),
        F.to_date("startdate_tstamp").alias("data_rilevazione_date"),
        code_part(F.col("codiceoperazione_code"), 0).alias("operazione_code"),
        code_part(F.col("codiceoperazione_code"), 1).alias("barratura_code"),
        code_part(F.col("codiceoperazione_code"), 2).alias("asterisco_code"),
        unit_time.alias("tempo_unitario_qty"),
        pieces.cast("bigint").alias("capi_prodotti_qty"),
        (unit_time * pieces).alias("tempo_totale_qty"),
        F.when(F.col("codicemotivoeconomia_code").isNotNull(), F.lit("S")).otherwise(F.lit("")).alias("economia_code"),
        clock_range(F.col("startdate_tstamp"), F.col("enddate_tstamp")).alias("orario_time"),
        (F.col("actualtime_qty") / 60).alias("durata_effettiva_qty"),
        (F.coalesce(F.col("_rows_total"), F.col("totaltime_qty")) / 60).alias("durata_totale_qty"),
        *[logs[c] for c in keep],
    )


def worker_days(work_log: DataFrame, users: DataFrame) -> DataFrame:
    """Per (worker pk, UTC start day) of eligible logs: presence, span and off-standard minutes.

    Days with a NULL start are dropped.  ``_has_off`` tells whether any log of
    the day carried a reason code ('' counts).
    """
    logs = eligible_logs(work_log, users).where(F.col("startdate_tstamp").isNotNull())
    off = F.col("codicemotivoeconomia_code").isNotNull()
    return logs.groupBy(F.col("userpk_code"), F.to_date("startdate_tstamp").alias("data_")).agg(
        F.max("user_id").alias("addetto_code"),
        (F.sum("totaltime_qty") / 60).alias("minuti_presenza_qty"),
        clock_minutes(F.min("startdate_tstamp"), F.max("enddate_tstamp")).alias("minuti_lavorati_qty"),
        (F.sum(F.when(off, F.col("actualtime_qty"))) / 60).alias("_off_minutes"),
        F.max(off).alias("_has_off"),
    )


def break_groups(interruptions: DataFrame) -> DataFrame:
    """Ordinary breaks grouped by (worker, day, start, end, type).

    ``n`` copies of a ``d``-minute break give ``n*d - |d - n*d|``: ``d`` for a
    non-negative duration, ``(2n-1)*d`` for a negative one, NULL while open.
    """
    breaks = interruptions.where(F.col("type_name").isin(*ORDINARY_BREAK_TYPES) & F.col("userpk_code").isNotNull())
    grouped = breaks.groupBy(
        "userpk_code",
        F.to_date("startdate_tstamp").alias("data_"),
        "startdate_tstamp",
        "enddate_tstamp",
        "type_name",
    ).agg(F.count(F.lit(1)).alias("_n"))
    d = whole_minutes(F.col("startdate_tstamp"), F.col("enddate_tstamp"))
    total = F.col("_n") * d
    return grouped.select("userpk_code", "data_", (total - F.abs(d - total)).alias("_break_minutes"))


def daily_break_totals(interruptions: DataFrame) -> DataFrame:
    """Per worker-day: number of break groups and the sum of their minutes (NULLs skipped)."""
    return break_groups(interruptions).groupBy("userpk_code", "data_").agg(
        F.count(F.lit(1)).alias("_groups"),
        F.sum("_break_minutes").alias("_break_sum"),
    )


def _timesheet_base(work_log: DataFrame, interruptions: DataFrame, users: DataFrame) -> DataFrame:
    days = worker_days(work_log, users)
    breaks = daily_break_totals(interruptions)
    return days.join(breaks, ["userpk_code", "data_"], "left").withColumns(
        {
            "minuti_pausa_qty": F.coalesce(F.col("_break_sum").cast("double"), F.lit(0.0)),
            "_off": F.when(F.col("_has_off"), F.coalesce(F.col("_off_minutes"), F.lit(0.0))).otherwise(F.lit(0.0)),
            "_copies": F.greatest(F.coalesce(F.col("_groups"), F.lit(0)), F.lit(1)),
        }
    )


def daily_timesheet_report(
    work_log: DataFrame, interruptions: DataFrame, users: DataFrame, label: str = DEFAULT_LABEL
) -> DataFrame:
    """Daily presence, span, break and off-standard minutes per worker, as the published view has them.

    A worker-day with ``k`` break groups appears ``max(k, 1)`` times, and its
    off-standard minutes are multiplied by that count on every copy; the
    break total is right.  ``daily_timesheet_one_row_report`` is the corrected
    form.
    """
    base = _timesheet_base(work_log, interruptions, users)
    copies = base.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return copies.select(
        F.lit(label).alias("source_"),
        "addetto_code",
        "data_",
        "minuti_presenza_qty",
        "minuti_lavorati_qty",
        "minuti_pausa_qty",
        (F.col("_copies") * F.col("_off")).alias("minuti_ecopure_qty"),
    )


def daily_timesheet_one_row_report(
    work_log: DataFrame, interruptions: DataFrame, users: DataFrame, label: str = DEFAULT_LABEL
) -> DataFrame:
    """One row per worker-day with the true off-standard total."""
    base = _timesheet_base(work_log, interruptions, users)
    return base.select(
        F.lit(label).alias("source_"),
        "userpk_code",
        "addetto_code",
        "data_",
        "minuti_presenza_qty",
        "minuti_lavorati_qty",
        "minuti_pausa_qty",
        F.col("_off").alias("minuti_ecopure_qty"),
    )


def surrogate_keyed(detail: DataFrame) -> DataFrame:
    """The seven key parts of production lines plus their hashed ``row_key``."""
    parts = [
        "addetto_code", "data_rilevazione_date", "pacco_commessa_code", "operazione_code",
        "barratura_code", "asterisco_code", "orario_time",
    ]
    return detail.select(*parts, hashed_key(*[F.col(p) for p in parts]).alias("row_key"))


# ------------------------------------------------------- jobs on landing data


def _state(spark: SparkSession, landing_dir: str, *names: str) -> list[DataFrame]:
    return [load_entity(spark, landing_dir, n) for n in names]


def eligible_work_logs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Completed operations of badged workers with the badge attached."""
    work_log, users = _state(spark, landing_dir, "work_log", "users")
    return eligible_logs(work_log, users).select(
        "pk", "userpk_code", "user_id", "startdate_tstamp", "enddate_tstamp", "actualtime_qty",
        "totaltime_qty", "codicemotivoeconomia_code", "codicereparto_code",
    )


def worker_roster(spark: SparkSession, landing_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """The roster of badged workers, published as the ``worker_roster`` view."""
    (users,) = _state(spark, landing_dir, "users")
    return publish_view(worker_roster_report(users, label), "worker_roster")


def time_by_reason(spark: SparkSession, landing_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """Actual minutes by badge, reason and day, published as the ``time_by_reason`` view."""
    work_log, users = _state(spark, landing_dir, "work_log", "users")
    return publish_view(time_by_reason_report(work_log, users, label), "time_by_reason")


def production_lines(spark: SparkSession, landing_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """One line per completed operation, for analyses; publishes nothing."""
    work_log, rows, users = _state(spark, landing_dir, "work_log", "work_log_row", "users")
    return production_detail_report(work_log, rows, users, label)


def production_detail(spark: SparkSession, landing_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """One line per completed operation, published as the ``production_detail`` view."""
    return publish_view(production_lines(spark, landing_dir, label), "production_detail")


def daily_timesheet(spark: SparkSession, landing_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """The daily timesheet as the published view computes it, published as ``daily_timesheet``."""
    work_log, interruptions, users = _state(spark, landing_dir, "work_log", "interruptions", "users")
    return publish_view(daily_timesheet_report(work_log, interruptions, users, label), "daily_timesheet")


def daily_timesheet_one_row(spark: SparkSession, landing_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    work_log, interruptions, users = _state(spark, landing_dir, "work_log", "interruptions", "users")
    return daily_timesheet_one_row_report(work_log, interruptions, users, label)


def surrogate_key_production_detail(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Production lines with a stable hashed key for downstream references."""
    return surrogate_keyed(production_lines(spark, landing_dir))


# Public view names of the four reports.
PUBLIC_VIEWS = {
    "worker_roster": worker_roster,
    "time_by_reason": time_by_reason,
    "production_detail": production_detail,
    "daily_timesheet": daily_timesheet,
}


def publish_reports(spark: SparkSession, landing_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """Publish the four reports as public views; one row per view with its width and row count."""
    counts = []
    for name, job in PUBLIC_VIEWS.items():
        view = job(spark, landing_dir, label)
        counts.append(
            view.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("view_name"),
                F.lit(len(view.columns)).cast("bigint").alias("n_columns"),
                "n_rows",
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
