"""Live shop-floor boards kept up to date as messages stream in.

Each board is a pure function of one or two current-state tables.  The
streaming jobs keep those tables with ``streaming.upsert`` and, after every
committed micro-batch, rewrite the board from the new current state under the
batch's id, so a replayed batch rewrites the same board and a restarted stream
resumes from its checkpoint.  Late or corrected messages simply change the
current state, so they move counts between groups instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.entities import entity
from loomline.operators.intervals import DAY, time_bucket, sessions
from loomline.plans.reports import time_by_reason_report
from loomline.session import new_work_dir
from loomline.sources.tables import CurrentTables
from loomline.streaming.upsert import run_stream_upsert

SESSION_IDLE_SECONDS = 30 * 60


# ------------------------------------------------------------------ boards


def open_operations_board(work_log: DataFrame) -> DataFrame:
    """Per worker: current logs whose status is exactly RUNNING, and the oldest start among them."""
    running = work_log.where((F.col("status_type") == F.lit("RUNNING")) & F.col("userpk_code").isNotNull())
    return running.groupBy("userpk_code").agg(
        F.count(F.lit(1)).alias("n_running"), F.min("startdate_tstamp").alias("oldest_start")
    )


def open_operations_update(work_log: DataFrame, changed: DataFrame) -> DataFrame:
    """The new board rows of every worker that ``changed`` logs touch.

    A worker left with no running operation comes as ``n_running = 0`` so the
    consumer can clear that worker's line.
    """
    workers = changed.where(F.col("userpk_code").isNotNull()).select("userpk_code").distinct()
    counted = open_operations_board(work_log.join(workers, "userpk_code", "left_semi"))
    cleared = workers.join(counted.select("userpk_code"), "userpk_code", "left_anti").select(
        "userpk_code", F.lit(0).cast("long").alias("n_running"), F.lit(None).cast("timestamp").alias("oldest_start")
    )
    return counted.unionByName(cleared)


def pieces_by_hour_board(work_log_row: DataFrame) -> DataFrame:
    """Completed garment rows and distinct garments per UTC hour of creation and product."""
    rows = work_log_row.where(
        (F.col("status_type") == F.lit("COMPLETED")) & F.col("creationdate_tstamp").isNotNull()
    )
    return rows.groupBy(F.date_trunc("hour", "creationdate_tstamp").alias("hour_start"), "productcode_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("cuttingorder_code", "size_val", "progressive_num").alias("n_pieces"),
    )


def pieces_by_hour_update(work_log_row: DataFrame, changed: DataFrame) -> DataFrame:
    """The complete new content of every hour that ``changed`` rows touch.

    A micro-batch moves garments only between the hours of its own rows and of
    the rows they replaced, so only those hours are recounted, from the new
    state; a consumer replaces those hour slices of its copy of the board.  An
    hour left without rows comes as one row with ``n_rows = 0`` (and NULL
    product), so the consumer knows to clear it.
    """
    hours = (
        changed.where(F.col("creationdate_tstamp").isNotNull())
        .select(F.date_trunc("hour", "creationdate_tstamp").alias("hour_start"))
        .distinct()
    )
    current = work_log_row.withColumn("hour_start", F.date_trunc("hour", "creationdate_tstamp"))
    counted = pieces_by_hour_board(current.join(hours, "hour_start", "left_semi").drop("hour_start"))
    emptied = hours.join(counted.select("hour_start"), "hour_start", "left_anti").select(
        "hour_start",
        F.lit(None).cast("string").alias("productcode_code"),
        F.lit(0).cast("long").alias("n_rows"),
        F.lit(0).cast("long").alias("n_pieces"),
    )
    return counted.unionByName(emptied)


def workstation_sessions_board(user_log: DataFrame, idle_seconds: int = SESSION_IDLE_SECONDS) -> DataFrame:
    """Each worker's actions grouped into sessions split by more than ``idle_seconds`` of silence.

    Sessions come from the bucketed islands operator; stations are then
    counted by joining actions to their session on (worker, day bucket), a
    bounded range join instead of a scan of the worker's whole history.
    """
    actions = user_log.where(F.col("user_pk").isNotNull() & F.col("creationdate_tstamp").isNotNull())
    found = sessions(actions, ["user_pk"], "creationdate_tstamp", idle_seconds)
    spans = found.withColumn(
        "_day",
        F.explode(F.sequence(time_bucket(F.col("session_start"), DAY), time_bucket(F.col("session_end"), DAY))),
    )
    tagged = actions.select(
        F.col("user_pk").alias("_user"),
        F.col("creationdate_tstamp").alias("_t"),
        "postazione_code",
        time_bucket(F.col("creationdate_tstamp"), DAY).alias("_at_day"),
    )
    matched = spans.join(
        tagged,
        (spans["user_pk"] == tagged["_user"])
        & (spans["_day"] == tagged["_at_day"])
        & (tagged["_t"] >= spans["session_start"])
        & (tagged["_t"] <= spans["session_end"]),
    )
    stations = matched.groupBy("user_pk", "session_start").agg(
        F.count_distinct("postazione_code").alias("n_stations")
    )
    return found.join(stations, ["user_pk", "session_start"], "left").select(
        "user_pk",
        "session_start",
        "session_end",
        F.col("n_events").alias("n_actions"),
        F.coalesce(F.col("n_stations"), F.lit(0)).cast("long").alias("n_stations"),
    )


def workstation_sessions_update(user_log: DataFrame, changed: DataFrame) -> DataFrame:
    """The complete new sessions of every worker that ``changed`` actions touch.

    A consumer replaces those workers' sessions; a worker left without actions
    comes as one row with ``n_actions = 0`` so its sessions can be cleared.
    """
    workers = changed.where(F.col("user_pk").isNotNull()).select("user_pk").distinct()
    found = workstation_sessions_board(user_log.join(workers, "user_pk", "left_semi"))
    cleared = workers.join(found.select("user_pk"), "user_pk", "left_anti").select(
        "user_pk",
        F.lit(None).cast("timestamp").alias("session_start"),
        F.lit(None).cast("timestamp").alias("session_end"),
        F.lit(0).cast("long").alias("n_actions"),
        F.lit(0).cast("long").alias("n_stations"),
    )
    return found.unionByName(cleared)


# ------------------------------------------------------------ streaming jobs


def _board_writer(root: str, board, update=None):
    """Write, per micro-batch, the board's changed part (``update``) or else the whole board."""

    def write(current: DataFrame, batch_id: int, changed: DataFrame) -> None:
        out = board(current) if update is None else update(current, changed)
        out.write.mode("overwrite").parquet(f"{root}/board/batch-{batch_id:010d}")

    return write


def _stream_board(
    spark: SparkSession, landing_dir: str, name: str, board, purpose: str, update=None
) -> DataFrame:
    root = new_work_dir(spark, purpose)
    store = CurrentTables(spark, f"{root}/tables")
    run_stream_upsert(
        spark, landing_dir, name, store, f"{root}/checkpoint", after_commit=_board_writer(root, board, update)
    ).awaitTermination()
    current = store.current(name)
    if current is None:
        current = spark.createDataFrame([], entity(name).schema)
    return board(current)


def stream_open_operations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Live count of running operations per worker, from the streamed work-log state."""
    return _stream_board(
        spark, landing_dir, "work_log", open_operations_board, "open-operations", update=open_operations_update
    )


def stream_pieces_by_hour(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly completed garments per product, from the streamed garment-row state (late rows included)."""
    return _stream_board(
        spark, landing_dir, "work_log_row", pieces_by_hour_board, "pieces-by-hour", update=pieces_by_hour_update
    )


def stream_workstation_sessions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Workstation sessions per worker, from the streamed action state."""
    return _stream_board(
        spark, landing_dir, "user_log", workstation_sessions_board, "workstation-sessions",
        update=workstation_sessions_update,
    )


def stream_time_by_reason(spark: SparkSession, landing_dir: str, label: str = "MES") -> DataFrame:
    """The time-by-reason report kept current from streamed work-log and user messages."""
    root = new_work_dir(spark, "time-by-reason")
    store = CurrentTables(spark, f"{root}/tables")

    def refresher(stream: str):
        def refresh(_current: DataFrame, batch_id: int, _changed: DataFrame) -> None:
            work_log = store.current("work_log")
            users = store.current("users")
            if work_log is not None and users is not None:
                report = time_by_reason_report(work_log, users, label)
                report.write.mode("overwrite").parquet(f"{root}/board/{stream}-batch-{batch_id:010d}")

        return refresh

    queries = [
        run_stream_upsert(
            spark, landing_dir, name, store, f"{root}/checkpoint-{name}", after_commit=refresher(name)
        )
        for name in ("users", "work_log")
    ]
    for q in queries:
        q.awaitTermination()
    work_log = store.current("work_log")
    users = store.current("users")
    empty = spark.createDataFrame([], entity("work_log").schema)
    return time_by_reason_report(
        work_log if work_log is not None else empty,
        users if users is not None else spark.createDataFrame([], entity("users").schema),
        label,
    )
