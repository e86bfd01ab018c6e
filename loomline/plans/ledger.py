"""The labour ledger: what each night added to or took from the time-by-reason report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline.entities import entity
from loomline.operators.changelog import KEY, ORDER, extract
from loomline.plans.costing import NO_MINUTES
from loomline.plans.loads import RUN_HOUR, first_run_day
from loomline.plans.reports import COMPLETED
from loomline.session import new_work_dir
from loomline.sources.landing import Landing, full_load_window, landing_scan
from loomline.sources.tables import CurrentTables

LEDGER = "labour_cost_ledger"
FIRST_NIGHT = dt.date(2026, 10, 1)
LAST_NIGHT = dt.date(2027, 1, 9)


def nightly_versions(messages: DataFrame, first_night: dt.date, last_night: dt.date) -> DataFrame:
    """The rows a table shows from night ``_from`` until before night ``_to`` (NULL: still).

    ``messages`` are extracted messages.  They are reduced to one row per key and night before
    any ordering, so a key with very many messages is at most as many rows as there are nights.
    """
    rest = [c for c in messages.columns if c not in (KEY, ORDER)]
    night = F.greatest(first_run_day(F.col(ORDER), RUN_HOUR), F.lit(first_night))
    latest = (
        messages.withColumn("_from", night)
        .where(F.col("_from") <= F.lit(last_night))
        .groupBy(KEY, "_from")
        .agg(F.max(F.struct(ORDER, *rest)).alias("_latest"))
    )
    until = F.lead("_from").over(Window.partitionBy(KEY).orderBy("_from"))
    return latest.select(KEY, "_latest.*", "_from", until.alias("_to"))


def posted_minutes(logs: DataFrame, workers: DataFrame) -> DataFrame:
    """Minutes that each night posts to every report line, from the nightly versions of both tables.

    An operation counts on its line while its own version and its worker's badge last: it is
    booked on the first of these nights and taken back on the night after the last.
    """
    logs = logs.where(F.col("status_type") == COMPLETED).select(
        F.col("userpk_code").alias("_worker"),
        F.col("codicemotivoeconomia_code").alias("codice_economia"),
        F.to_date("startdate_tstamp").alias("data_"),
        (F.coalesce("actualtime_qty", F.lit(0.0)) / 60).alias("_minutes"),
        F.col("_from").alias("_log_from"),
        F.col("_to").alias("_log_to"),
    )
    badges = workers.where(F.col("user_id").isNotNull()).select(
        F.col("pk").alias("_worker"), F.col("user_id").alias("addetto"), "_from", "_to"
    )

    def entry(night: Column, minutes: Column) -> Column:
        return F.struct(night.alias("posted_on"), minutes.alias("minutes"))

    begins, ends = F.greatest("_log_from", "_from"), F.least("_log_to", "_to")
    return (
        logs.join(badges, "_worker")
        .where(ends.isNull() | (begins < ends))
        .select(
            "addetto", "codice_economia", "data_",
            F.inline(F.array(entry(begins, F.col("_minutes")), entry(ends, -F.col("_minutes")))),
        )
        .where(F.col("posted_on").isNotNull())
        .groupBy("posted_on", "addetto", "codice_economia", "data_")
        .agg(F.sum("minutes").alias("minutes"))
        .where(F.abs("minutes") >= NO_MINUTES)
    )


def post_nights(ledger: CurrentTables, landing: Landing, first_night: dt.date, last_night: dt.date) -> DataFrame:
    """Append the nights up to ``last_night`` that the stored ledger lacks, and return the ledger."""
    last = ledger.last_run(LEDGER)
    start = first_night if last is None else last.as_of.date() + dt.timedelta(days=1)
    if start <= last_night:
        logs, workers = (
            nightly_versions(
                extract(landing_scan(ledger.spark, landing, entity(name)).where(full_load_window()), entity(name)),
                first_night,
                last_night,
            )
            for name in ("work_log", "users")
        )
        nights = [start + dt.timedelta(days=n) for n in range((last_night - start).days + 1)]
        new = posted_minutes(logs, workers).where(F.col("posted_on") >= F.lit(start))
        ledger.commit_days(new, nights, LEDGER, dt.datetime.combine(last_night, dt.time(RUN_HOUR)), "ledger")
    return ledger.current(LEDGER)


def labour_cost_ledger(
    spark: SparkSession,
    landing: Landing,
    first_night: dt.date = FIRST_NIGHT,
    last_night: dt.date = LAST_NIGHT,
    dest: str | None = None,
) -> DataFrame:
    """Minutes each night added to or took from every time-by-reason line, kept in a stored ledger.

    A line's minutes up to any night add up to what the report showed after that night's load.
    Nights already posted stay as they are.
    """
    ledger = CurrentTables(spark, dest or new_work_dir(spark, "ledger"), dated_by={LEDGER: "posted_on"})
    return post_nights(ledger, landing, first_night, last_night)
