"""Change history: versions, status transitions, restatements and worker history.

These read every landing message of an entity, because the history lives in
the versions that the current-state tables collapse.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline.entities import entity
from loomline.operators.changelog import extract
from loomline.plans.loads import RUN_HOUR, load_entity
from loomline.sources.landing import landing_scan


def status_transition_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per work log: first RUNNING and first COMPLETED message, and the seconds between them."""
    ent = entity("work_log")
    msgs = extract(landing_scan(spark, landing_dir, ent), ent, columns=["pk", "status_type", "inserttime_tstamp"])
    per_log = (
        msgs.where(F.col("pk").isNotNull())
        .groupBy("pk")
        .agg(
            F.min(F.when(F.col("status_type") == "RUNNING", F.col("inserttime_tstamp"))).alias("first_running"),
            F.min(F.when(F.col("status_type") == "COMPLETED", F.col("inserttime_tstamp"))).alias("first_completed"),
        )
    )
    return per_log.where(F.col("first_running").isNotNull() & F.col("first_completed").isNotNull()).withColumn(
        "seconds", F.timestamp_diff("SECOND", F.col("first_running"), F.col("first_completed"))
    )


def change_audit_work_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per work log: versions received, status changes between consecutive versions, first/last arrival."""
    ent = entity("work_log")
    msgs = extract(
        landing_scan(spark, landing_dir, ent),
        ent,
        columns=["pk", "status_type", "inserttime_tstamp"],
        keep=("kafka_partition", "kafka_offset"),
    )
    distinct = msgs.where(F.col("pk").isNotNull()).dropDuplicates(["kafka_partition", "kafka_offset"])
    ordered = Window.partitionBy("pk").orderBy("inserttime_tstamp", "kafka_offset")
    prev = F.lag("status_type").over(ordered)
    is_first = F.row_number().over(ordered) == 1
    marked = distinct.withColumns(
        {
            "_changed": F.when(~is_first & ~F.col("status_type").eqNullSafe(prev), 1).otherwise(0),
            "_rank": F.struct("inserttime_tstamp", "kafka_offset"),
        }
    )
    return marked.groupBy("pk").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("_changed").cast("long").alias("n_status_changes"),
        F.min("inserttime_tstamp").alias("first_inserttime"),
        F.max("inserttime_tstamp").alias("last_inserttime"),
        F.max_by("status_type", "_rank").alias("last_status"),
    )


USER_VALUE_COLUMNS = ["email_desc", "name_", "surname", "username", "place_pk", "user_id"]


def users_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Slowly changing history of workers: one row per distinct consecutive version, with validity."""
    ent = entity("users")
    msgs = extract(landing_scan(spark, landing_dir, ent), ent).where(
        F.col("pk").isNotNull() & F.col("partitiontime").isNotNull()
    )
    rest = [c for c in ent.columns if c not in ("pk", "inserttime_tstamp")]
    ordered = Window.partitionBy("pk").orderBy("inserttime_tstamp", *[F.col(c).asc_nulls_first() for c in rest])
    same = F.lit(True)
    for c in ["pk"] + USER_VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(ordered))
    kept = msgs.withColumn("_repeat", F.coalesce(same, F.lit(False))).where(~F.col("_repeat"))
    versions = Window.partitionBy("pk").orderBy("inserttime_tstamp", *[F.col(c).asc_nulls_first() for c in rest])
    next_from = F.lead("inserttime_tstamp").over(versions)
    return kept.select(
        "pk", *USER_VALUE_COLUMNS,
        F.col("inserttime_tstamp").alias("valid_from"),
        next_from.alias("valid_to"),
        F.lead(F.lit(1)).over(versions).isNull().alias("is_current"),
    )


def restated_days(spark: SparkSession, landing_dir: str, run_hour: int = RUN_HOUR) -> DataFrame:
    """Report days whose logs received messages after that day's nightly run."""
    ent = entity("work_log")
    msgs = extract(landing_scan(spark, landing_dir, ent), ent, columns=["pk", "inserttime_tstamp"])
    last_message = msgs.where(F.col("pk").isNotNull()).groupBy("pk").agg(F.max("inserttime_tstamp").alias("_last"))
    days = (
        load_entity(spark, landing_dir, "work_log")
        .where(F.col("pk").isNotNull() & F.col("startdate_tstamp").isNotNull())
        .select("pk", F.to_date("startdate_tstamp").alias("day"))
    )
    run_time = F.to_timestamp(F.col("day")) + F.make_dt_interval(hours=F.lit(run_hour))
    return (
        days.join(last_message, "pk")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_logs"),
            F.count(F.when(F.col("_last") > run_time, 1)).alias("n_restated"),
            F.max("_last").alias("last_change"),
        )
    )


