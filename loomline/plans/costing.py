"""Labour costs by badge and order, attendance against booked time, and what late messages change."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline.entities import entity
from loomline.operators.changelog import extract
from loomline.plans.loads import LAST_RUN, load_entity, replay_nightly
from loomline.plans.reports import COMPLETED, eligible_logs, production_detail_report, time_by_reason_report
from loomline.sources.landing import landing_scan

OPEN_STATUSES = ("RUNNING", "PAUSED")
# Line differences below this many minutes are rounding.
NO_MINUTES = 1e-6


# ------------------------------------------------------------- badges over time


def badge_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``pk``, ``user_id`` and arrival of every worker message, from the worker and the badge log."""
    users = entity("users")
    logs = [users, dataclasses.replace(users, name="badge_changes")]
    columns = ["pk", "user_id", "inserttime_tstamp", "partitiontime"]
    first, second = (extract(landing_scan(spark, landing_dir, log), log, columns=columns) for log in logs)
    return first.unionByName(second)


def badge_assignments(messages: DataFrame) -> DataFrame:
    """Periods in which a worker held one badge (or none): ``pk, user_id, valid_from, valid_to``.

    Of several messages at one instant the greatest badge counts.  A badge that
    comes back later starts a new period.
    """
    known = messages.where(F.col("pk").isNotNull() & F.col("partitiontime").isNotNull())
    badges = known.groupBy("pk", F.col("inserttime_tstamp").alias("valid_from")).agg(F.max("user_id").alias("user_id"))
    in_order = Window.partitionBy("pk").orderBy("valid_from")
    starts = badges.withColumns(
        {"_first": F.row_number().over(in_order) == 1, "_before": F.lag("user_id").over(in_order)}
    ).where(F.col("_first") | ~F.col("user_id").eqNullSafe(F.col("_before")))
    return starts.select("pk", "user_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def worker_badge_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Which badge each worker held when, so past labour goes to the badge valid at the time."""
    return badge_assignments(badge_messages(spark, landing_dir))


def labour_by_badge(work_log: DataFrame, assignments: DataFrame) -> DataFrame:
    """Minutes per badge and day, by the badge held at the start of the work and by today's badge.

    Each worker's few periods travel as one array, so a log meets one row and
    is never multiplied by the number of periods.
    """
    periods = assignments.groupBy("pk").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "user_id"))).alias("_periods")
    )
    logs = work_log.where((F.col("status_type") == COMPLETED) & F.col("startdate_tstamp").isNotNull()).select(
        "userpk_code",
        "startdate_tstamp",
        F.to_date("startdate_tstamp").alias("day"),
        (F.coalesce("actualtime_qty", F.lit(0.0)) / 60).alias("_minutes"),
    )
    begun = F.filter("_periods", lambda p: p["valid_from"] <= F.col("startdate_tstamp"))
    held, present = (F.try_element_at(p, F.lit(-1))["user_id"] for p in (begun, F.col("_periods")))
    none = F.lit(0.0)
    shares = F.array(
        F.struct(held.alias("user_id"), F.col("_minutes").alias("_held"), none.alias("_present")),
        F.struct(present.alias("user_id"), none.alias("_held"), F.col("_minutes").alias("_present")),
    )
    return (
        logs.join(periods, logs["userpk_code"] == periods["pk"])
        .select("day", F.inline(shares))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.sum("_held").alias("minutes_held"), F.sum("_present").alias("minutes_present"))
    )


def labour_by_badge_held(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily labour minutes per badge as held at the time, beside what today's badges would give."""
    return labour_by_badge(load_entity(spark, landing_dir, "work_log"), worker_badge_history(spark, landing_dir))


# ---------------------------------------------------------------- late messages


def report_shift(nightly: DataFrame, full: DataFrame) -> DataFrame:
    """Per day, how the minutes of two versions of the time-by-reason report differ line by line."""
    none = F.lit(0.0)
    minutes = F.coalesce("tempo", none)
    line = ["addetto", "codice_economia", "data_"]
    lines = (
        nightly.select(*line, minutes.alias("_nightly"), none.alias("_full"))
        .unionByName(full.select(*line, none.alias("_nightly"), minutes.alias("_full")))
        .groupBy(*line)
        .agg(F.sum("_nightly").alias("_nightly"), F.sum("_full").alias("_full"))
    )
    more = F.col("_full") - F.col("_nightly")
    return lines.groupBy("data_").agg(
        F.sum("_nightly").alias("nightly_minutes"),
        F.sum("_full").alias("full_minutes"),
        F.sum(F.when(more >= NO_MINUTES, more).otherwise(none)).alias("missing_minutes"),
        F.sum(F.when(-more >= NO_MINUTES, -more).otherwise(none)).alias("surplus_minutes"),
    )


def late_message_impact(spark: SparkSession, landing_dir: str, as_of=LAST_RUN) -> DataFrame:
    """Report minutes per day that the nightly tables get wrong because messages landed late.

    Work logs without a key are left out on both sides: the nightly merge
    repeats them whether they are late or not.
    """

    def nightly(name: str) -> DataFrame:
        return replay_nightly(landing_scan(spark, landing_dir, entity(name)), entity(name), last_run=as_of)

    def full(name: str) -> DataFrame:
        return load_entity(spark, landing_dir, name, as_of)

    versions = [
        time_by_reason_report(tables("work_log").where(F.col("pk").isNotNull()), tables("users"))
        for tables in (nightly, full)
    ]
    return report_shift(*versions)


# ----------------------------------------------------------------------- orders


def order_costs(work_log: DataFrame, work_log_row: DataFrame, users: DataFrame) -> DataFrame:
    """One row per order: its completed and open logs, garments, minutes and time span.

    Three narrow aggregates (labour, open logs, garments) are stacked and summed
    per order, so no order's rows are joined with each other.
    """
    order = F.col("ordercode_code")
    detail = production_detail_report(work_log, work_log_row, users, keep=("startdate_tstamp", "enddate_tstamp"))
    minutes = F.col("durata_effettiva_qty")
    labour = detail.groupBy(F.col("pacco_commessa_code").alias("ordercode_code")).agg(
        F.count(F.lit(1)).alias("n_completed"),
        F.sum(minutes).alias("actual_minutes"),
        F.sum(F.when(F.col("codice_economia_code").isNotNull(), minutes)).alias("off_standard_minutes"),
        F.sum("tempo_totale_qty").alias("standard_minutes"),
        F.min("startdate_tstamp").alias("first_start"),
        F.max("enddate_tstamp").alias("last_end"),
    )
    still_open = work_log.where(F.col("status_type").isin(*OPEN_STATUSES)).groupBy(order).agg(
        F.count(F.lit(1)).alias("n_open")
    )
    logs = eligible_logs(work_log, users).select(F.col("pk").alias("_log_pk"), order)
    rows = work_log_row.where(F.col("status_type") == COMPLETED)
    garments = (
        rows.join(logs, rows["log_lavorazione_pk"] == logs["_log_pk"])
        .groupBy(order)
        .agg(F.count_distinct("size_val", "progressive_num").alias("pieces"))
    )
    parts = labour.unionByName(still_open, allowMissingColumns=True).unionByName(garments, allowMissingColumns=True)
    counts = ["n_completed", "n_open", "pieces"]
    sums = ["actual_minutes", "off_standard_minutes", "standard_minutes"]
    costs = parts.where(order.isNotNull()).groupBy(order).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums],
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    )
    per_piece = F.when(F.col("pieces") > 0, F.col("actual_minutes") / F.col("pieces"))
    return costs.select("ordercode_code", *counts, *sums, per_piece.alias("minutes_per_piece"), "first_start", "last_end")


def order_cost_sheet(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cost and progress of every production order."""
    return order_costs(*(load_entity(spark, landing_dir, n) for n in ("work_log", "work_log_row", "users")))


# ------------------------------------------------------------------- attendance


def signed_in_spans(user_log: DataFrame) -> DataFrame:
    """Spans from a login to the worker's very next login or logout, if that is a logout on the same day."""
    signs = user_log.where(
        F.col("user_pk").isNotNull()
        & F.col("creationdate_tstamp").isNotNull()
        & F.col("action_type").isin("LOGIN", "LOGOUT")
    )
    in_order = Window.partitionBy("user_pk").orderBy("creationdate_tstamp", "pk")
    spans = signs.select(
        "user_pk",
        "action_type",
        F.to_date("creationdate_tstamp").alias("day"),
        F.col("creationdate_tstamp").alias("start"),
        F.lead("creationdate_tstamp").over(in_order).alias("end"),
        F.lead("action_type").over(in_order).alias("_next"),
    )
    return spans.where(
        (F.col("action_type") == "LOGIN") & (F.col("_next") == "LOGOUT") & (F.to_date("end") == F.col("day"))
    ).select("user_pk", "day", "start", "end")


def unbooked(spans: DataFrame, booked: DataFrame) -> DataFrame:
    """Signed-in seconds per worker and day, and how many of them no booked interval covers.

    ``booked`` holds ``user_pk``, ``start`` and ``end``.  Intervals are cut into
    days only between the worker's first and last day with a span, so one that
    never ends costs no more than the worker's attendance.  Then the starts and
    ends of a day are walked in order, counting how many intervals are open.
    """
    attended = spans.groupBy("user_pk").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    from_day, to_day = F.greatest(F.to_date("start"), "_first"), F.least(F.to_date("end"), "_last")
    days = booked.join(attended, "user_pk").where(from_day <= to_day).withColumn(
        "day", F.explode(F.sequence(from_day, to_day))
    )
    midnight, next_midnight = F.to_timestamp("day"), F.to_timestamp(F.date_add("day", 1))
    pieces = days.select(
        "user_pk", "day", F.greatest("start", midnight).alias("start"), F.least("end", next_midnight).alias("end")
    )

    def steps(intervals: DataFrame, signed_in: int, busy: int) -> DataFrame:
        edges = F.array(
            *[
                F.struct(F.unix_micros(c).alias("at"), F.lit(s * signed_in).alias("_in"), F.lit(s * busy).alias("_busy"))
                for c, s in (("start", 1), ("end", -1))
            ]
        )
        return intervals.select("user_pk", "day", F.inline(edges))

    edges = steps(spans, 1, 0).unionByName(steps(pieces, 0, 1)).groupBy("user_pk", "day", "at").agg(
        F.sum("_in").alias("_in"), F.sum("_busy").alias("_busy")
    )
    in_order = Window.partitionBy("user_pk", "day").orderBy("at")
    length = F.lead("at").over(in_order) - F.col("at")
    walked = edges.select(
        "user_pk",
        "day",
        length.alias("_length"),
        (F.sum("_in").over(in_order) > 0).alias("_is_in"),
        (F.sum("_busy").over(in_order) > 0).alias("_is_busy"),
    )
    free = walked.where(F.col("_is_in") & ~F.col("_is_busy")).groupBy("user_pk", "day").agg(F.sum("_length").alias("_free"))
    totals = spans.groupBy("user_pk", "day").agg(
        F.count(F.lit(1)).alias("n_spans"),
        F.sum(F.unix_micros("end") - F.unix_micros("start")).alias("_signed_in"),
    )
    return totals.join(free, ["user_pk", "day"], "left").select(
        "user_pk",
        "day",
        "n_spans",
        F.expr("_signed_in div 1000000").alias("signed_in_seconds"),
        F.expr("coalesce(_free, 0) div 1000000").alias("unbooked_seconds"),
    )


def unbooked_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Time signed in at workstations that no operation or break accounts for."""
    operations = load_entity(spark, landing_dir, "work_log").where(F.col("status_type") == COMPLETED)
    breaks = load_entity(spark, landing_dir, "interruptions")
    columns = [
        F.col("userpk_code").alias("user_pk"), F.col("startdate_tstamp").alias("start"), F.col("enddate_tstamp").alias("end")
    ]
    booked = operations.select(*columns).unionByName(breaks.select(*columns)).where(F.col("end") > F.col("start"))
    return unbooked(signed_in_spans(load_entity(spark, landing_dir, "user_log")), booked)
