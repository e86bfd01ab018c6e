"""Scheduled breaks: parse the break calendar and compare it with the breaks taken."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.functions.columns import whole_minutes
from loomline.plans.loads import load_entity
from loomline.plans.reports import ORDINARY_BREAK_TYPES

# A break taken within this many minutes of a scheduled start counts as on schedule.
ON_SCHEDULE_TOLERANCE_MINUTES = 15


def clock_minute(text: Column) -> Column:
    """Minute of the day of clock text such as ``10:15``, ``9:30:00`` or `` 10.15``; NULL if unreadable."""
    parts = F.regexp_extract(F.trim(text), r"^(\d{1,2})[:.](\d{2})(?:[:.](\d{2}))?$", 0)
    hour = F.regexp_extract(F.trim(text), r"^(\d{1,2})[:.]", 1)
    minute = F.regexp_extract(F.trim(text), r"^\d{1,2}[:.](\d{2})", 1)
    value = hour.cast("int") * 60 + minute.cast("int")
    return F.when((parts != "") & (hour.cast("int") < 24) & (minute.cast("int") < 60), value)


def scheduled_slots(calendar: DataFrame, first_day, last_day) -> DataFrame:
    """Calendar slots valid on each day of ``[first_day, last_day]``: ``(day, slot_pk, slot_start, slot_end)``.

    An entry is valid from the day of ``startvalidity_tstamp`` up to, not
    including, the day of ``endvalidity_tstamp`` (open when NULL).  Each entry
    is spread over the days it is valid inside the range, so later joins on
    the day are equi-joins; the row count is bounded by the calendar size times
    the days in the range, whatever the number of breaks.
    """
    slots = calendar.where(F.col("pk").isNotNull() & F.col("startvalidity_tstamp").isNotNull()).select(
        F.col("pk").alias("slot_pk"),
        clock_minute(F.col("startdate_value")).alias("slot_start"),
        clock_minute(F.col("enddate_value")).alias("slot_end"),
        F.greatest(F.to_date("startvalidity_tstamp"), F.lit(first_day)).alias("_from"),
        F.least(
            F.coalesce(F.date_sub(F.to_date("endvalidity_tstamp"), 1), F.lit(last_day)), F.lit(last_day)
        ).alias("_to"),
    ).where(F.col("slot_start").isNotNull() & F.col("slot_end").isNotNull() & (F.col("_from") <= F.col("_to")))
    return slots.select(
        F.explode(F.sequence("_from", "_to")).alias("day"), "slot_pk", "slot_start", "slot_end"
    )


def break_schedule_adherence(
    spark: SparkSession, landing_dir: str, tolerance_minutes: int = ON_SCHEDULE_TOLERANCE_MINUTES
) -> DataFrame:
    """Per worker and day: ordinary breaks taken, how many started near a scheduled break, and minutes.

    Columns: ``userpk_code``, ``day``, ``n_breaks``, ``n_on_schedule`` (start
    within ``tolerance_minutes`` of a scheduled start valid that day),
    ``taken_minutes`` (closed breaks, whole minutes), ``n_scheduled`` and
    ``scheduled_minutes`` (calendar slots valid that day).

    Breaks are matched to slots by an equi-join on (day, minute of day): each
    slot is spread over the minutes of its tolerance window (deduplicated), so
    a break meets at most one window row and is never compared with every slot
    of its day.  Valid slots per day come from spreading each calendar entry
    over the days of the breaks' date range; that is bounded by the calendar and the time
    span, not by the number of workers or plants; only the first and last break
    day (one aggregate row) reach the driver.
    """
    breaks = load_entity(spark, landing_dir, "interruptions").where(
        F.col("type_name").isin(*ORDINARY_BREAK_TYPES)
        & F.col("userpk_code").isNotNull()
        & F.col("startdate_tstamp").isNotNull()
    ).select(
        "pk",
        "userpk_code",
        F.to_date("startdate_tstamp").alias("day"),
        (F.hour("startdate_tstamp") * 60 + F.minute("startdate_tstamp")).alias("minute_of_day"),
        whole_minutes(F.col("startdate_tstamp"), F.col("enddate_tstamp")).alias("minutes"),
    )
    first_day, last_day = breaks.agg(F.min("day"), F.max("day")).first()
    calendar = load_entity(spark, landing_dir, "pause_calendar")
    if first_day is None:
        first_day = last_day = dt.date(1970, 1, 1)
    slots = scheduled_slots(calendar, first_day, last_day)
    windows = slots.select(
        "day",
        F.explode(
            F.sequence(F.col("slot_start") - tolerance_minutes, F.col("slot_start") + tolerance_minutes)
        ).alias("minute_of_day"),
    ).distinct().withColumn("_on", F.lit(True))
    per_worker = (
        breaks.join(windows, ["day", "minute_of_day"], "left")
        .groupBy("userpk_code", "day")
        .agg(
            F.count(F.lit(1)).alias("n_breaks"),
            F.count(F.col("_on")).alias("n_on_schedule"),
            F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("taken_minutes"),
        )
    )
    per_day = slots.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_scheduled"),
        F.sum(F.col("slot_end") - F.col("slot_start")).cast("long").alias("scheduled_minutes"),
    )
    return per_worker.join(per_day, "day", "left").select(
        "userpk_code",
        "day",
        "n_breaks",
        "n_on_schedule",
        "taken_minutes",
        F.coalesce("n_scheduled", F.lit(0)).cast("long").alias("n_scheduled"),
        F.coalesce("scheduled_minutes", F.lit(0)).cast("long").alias("scheduled_minutes"),
    )
