"""Production and labour analyses built on the current states and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline.functions.columns import safe_ratio, week_start_sunday, whole_minutes, whole_seconds
from loomline.operators.intervals import covered_seconds, merge_intervals
from loomline.plans.loads import load_entity
from loomline.plans.reports import COMPLETED, eligible_logs, production_lines
from loomline.session import new_work_dir
from loomline.sources.landing import as_timestamp

# Gap that still joins two intervals into one presence block.
SHIFT_GAP_SECONDS = 10 * 60


def _completed(df: DataFrame) -> DataFrame:
    return df.where(F.col("status_type") == F.lit(COMPLETED))


def _eligible(spark: SparkSession, landing_dir: str) -> DataFrame:
    return eligible_logs(load_entity(spark, landing_dir, "work_log"), load_entity(spark, landing_dir, "users"))


# ------------------------------------------------------------ from the reports


def worker_efficiency_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Standard minutes earned over actual minutes per badge and day."""
    detail = production_lines(spark, landing_dir)
    return (
        detail.groupBy("addetto_code", "data_rilevazione_date")
        .agg(
            F.sum("tempo_totale_qty").alias("standard_minutes"),
            F.sum("durata_effettiva_qty").alias("actual_minutes"),
            F.count(F.lit(1)).alias("n_logs"),
        )
        .select(
            "addetto_code",
            "data_rilevazione_date",
            "standard_minutes",
            "actual_minutes",
            safe_ratio(F.col("standard_minutes"), F.col("actual_minutes")).alias("efficiency"),
            "n_logs",
        )
    )


def department_daily_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily department scorecard: workers, operations, pieces, standard and actual minutes."""
    return production_lines(spark, landing_dir).groupBy("reparto_code", "data_rilevazione_date").agg(
        F.count_distinct("addetto_code").alias("n_workers"),
        F.count(F.lit(1)).alias("n_logs"),
        F.sum("capi_prodotti_qty").alias("pieces"),
        F.sum("tempo_totale_qty").alias("standard_minutes"),
        F.sum("durata_effettiva_qty").alias("actual_minutes"),
    )


def anomalous_operations(
    spark: SparkSession, landing_dir: str, threshold: float = 5.0, min_group: int = 10
) -> DataFrame:
    """Production lines whose minutes per piece sit far from their operation's median (robust z-score)."""
    detail = production_lines(spark, landing_dir).where(
        (F.col("capi_prodotti_qty") > 0) & F.col("durata_effettiva_qty").isNotNull()
    )
    folder = new_work_dir(spark, "operation-times")  # read three times below, so built once
    detail.select(
        "addetto_code",
        "data_rilevazione_date",
        "operazione_code",
        "orario_time",
        (F.col("durata_effettiva_qty") / F.col("capi_prodotti_qty")).alias("_x"),
    ).write.parquet(folder)
    x = spark.read.parquet(folder)
    medians = x.groupBy("operazione_code").agg(
        F.median("_x").alias("_m"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= min_group)
    with_m = x.join(medians, "operazione_code")
    deviation = F.abs(F.col("_x") - F.col("_m"))
    mads = with_m.groupBy("operazione_code").agg(F.median(deviation).alias("_mad"))
    scored = with_m.join(mads, "operazione_code").where(
        (F.col("_mad") > 0) & (deviation > F.lit(threshold) * F.col("_mad"))
    )
    return scored.select(
        "addetto_code",
        "data_rilevazione_date",
        "operazione_code",
        "orario_time",
        F.col("_x").alias("minutes_per_piece"),
        ((F.col("_x") - F.col("_m")) / F.col("_mad")).alias("score"),
    )


# ---------------------------------------------------------- from eligible logs


def weekly_department_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weekly (Sunday-start) distinct workers, logs and mean actual minutes per department."""
    logs = _eligible(spark, landing_dir).where(F.col("startdate_tstamp").isNotNull())
    return logs.groupBy(
        "codicereparto_code", week_start_sunday(F.to_date("startdate_tstamp")).alias("week_start")
    ).agg(
        F.count_distinct("userpk_code").alias("n_workers"),
        F.count(F.lit(1)).alias("n_logs"),
        F.avg(F.col("actualtime_qty") / 60).alias("avg_actual_minutes"),
    )


def off_standard_share_by_department(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of actual minutes booked under a reason code, per department and Sunday-start week."""
    logs = _eligible(spark, landing_dir).where(F.col("startdate_tstamp").isNotNull())
    off = F.col("codicemotivoeconomia_code").isNotNull()
    weekly = logs.groupBy(
        "codicereparto_code", week_start_sunday(F.to_date("startdate_tstamp")).alias("week_start")
    ).agg(
        (F.sum("actualtime_qty") / 60).alias("total_minutes"),
        F.coalesce(F.sum(F.when(off, F.col("actualtime_qty"))) / 60, F.lit(0.0)).alias("off_standard_minutes"),
    )
    return weekly.withColumn("share", safe_ratio(F.col("off_standard_minutes"), F.col("total_minutes")))


def reason_code_pareto(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Off-standard minutes by reason code within each department, ranked, with cumulative share."""
    logs = _eligible(spark, landing_dir).where(F.col("codicemotivoeconomia_code").isNotNull())
    per_code = logs.groupBy("codicereparto_code", "codicemotivoeconomia_code").agg(
        (F.sum(F.coalesce(F.col("actualtime_qty"), F.lit(0.0))) / 60).alias("minutes")
    )
    ranked = Window.partitionBy("codicereparto_code").orderBy(
        F.col("minutes").desc(), F.col("codicemotivoeconomia_code").asc()
    )
    running = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("minutes").over(Window.partitionBy("codicereparto_code"))
    return per_code.select(
        "codicereparto_code",
        "codicemotivoeconomia_code",
        "minutes",
        F.row_number().over(ranked).alias("rank"),
        safe_ratio(F.sum("minutes").over(running), total).alias("cum_share"),
    )


def worker_day_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Idle seconds between consecutive operations of each worker-day (overlaps count as 0)."""
    logs = _eligible(spark, landing_dir).where(
        F.col("startdate_tstamp").isNotNull() & F.col("enddate_tstamp").isNotNull()
    ).withColumn("day", F.to_date("startdate_tstamp"))
    ordered = Window.partitionBy("userpk_code", "day").orderBy("startdate_tstamp", "pk")
    gap = F.greatest(whole_seconds(F.col("enddate_tstamp"), F.lead("startdate_tstamp").over(ordered)), F.lit(0))
    return (
        logs.withColumn("_gap", gap)
        .groupBy("userpk_code", "day")
        .agg(
            F.count(F.lit(1)).alias("n_logs"),
            F.coalesce(F.sum("_gap"), F.lit(0)).cast("long").alias("idle_seconds"),
            F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("max_gap_seconds"),
        )
    )


# ------------------------------------------------------------ from the tables


def pieces_by_product_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Completed garment rows, logs and distinct garments per product and log start day."""
    return _completed_rows_with_log(spark, landing_dir).groupBy("productcode_code", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("log_lavorazione_pk").alias("n_logs"),
        F.count_distinct("ordercode_code", "size_val", "progressive_num").alias("n_pieces"),
    )


def _completed_rows_with_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Completed rows of completed logs with a start, carrying the log's order code and start day."""
    rows = _completed(load_entity(spark, landing_dir, "work_log_row")).select(
        "log_lavorazione_pk", "productcode_code", "size_val", "progressive_num"
    )
    logs = (
        _completed(load_entity(spark, landing_dir, "work_log"))
        .where(F.col("startdate_tstamp").isNotNull())
        .select(F.col("pk").alias("_log_pk"), "ordercode_code", F.to_date("startdate_tstamp").alias("day"))
    )
    return rows.join(logs, rows["log_lavorazione_pk"] == logs["_log_pk"]).drop("_log_pk")


def approx_distinct_pieces_by_day(spark: SparkSession, landing_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Per log start day: exact row count and a mergeable HLL estimate of distinct garments.

    The HLL sketch keeps exact coupons while a day is small and about 0.8 %
    relative error at ``lg_config_k = 14`` once it is large, and sketches merge
    across partitions, so the day never needs its garments in one place.
    """
    rows = _completed_rows_with_log(spark, landing_dir)
    garment = F.when(
        F.col("ordercode_code").isNotNull() & F.col("size_val").isNotNull() & F.col("progressive_num").isNotNull(),
        F.to_json(F.struct("ordercode_code", "size_val", "progressive_num")),
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(garment, lg_config_k)), F.lit(0)).alias("approx_pieces"),
    )


def approx_duration_quantiles(spark: SparkSession, landing_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of actual minutes per department (rank error 1/accuracy)."""
    logs = _completed(load_entity(spark, landing_dir, "work_log")).where(F.col("actualtime_qty").isNotNull())
    q = F.percentile_approx(F.col("actualtime_qty") / 60, [0.5, 0.9], accuracy)
    return logs.groupBy("codicereparto_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "codicereparto_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_products(
    spark: SparkSession, landing_dir: str, top: int = 20, min_share: float = 0.015
) -> DataFrame:
    """Products carrying the most garment rows: up to ``top`` whose share passes ``min_share``.

    Counts are combined map-side per product, so only one row per product and
    partition is shuffled whatever the skew; the catalog, not the row count,
    bounds the final top-k.
    """
    rows = load_entity(spark, landing_dir, "work_log_row").where(F.col("productcode_code").isNotNull())
    per_product = rows.groupBy("productcode_code").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = per_product.agg(F.sum("approx_rows")).scalar()
    return (
        per_product.withColumn("_share", F.col("approx_rows") / total)
        .where(F.col("_share") >= min_share)
        .orderBy(F.col("approx_rows").desc(), F.col("productcode_code"))
        .limit(top)
        .select("productcode_code", "approx_rows")
    )


def garment_route(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each garment's operations in time order, with the first start and last end."""
    rows = _completed(load_entity(spark, landing_dir, "work_log_row")).where(
        F.col("cuttingorder_code").isNotNull() & F.col("size_val").isNotNull() & F.col("progressive_num").isNotNull()
    )
    logs = load_entity(spark, landing_dir, "work_log").select(
        F.col("pk").alias("_log_pk"), "codiceoperazione_code", "startdate_tstamp", "enddate_tstamp"
    )
    garment = ["cuttingorder_code", "size_val", "progressive_num"]
    visits = (
        rows.select(*garment, "log_lavorazione_pk")
        .join(logs, rows["log_lavorazione_pk"] == logs["_log_pk"])
        .dropDuplicates(garment + ["_log_pk"])
    )
    step = F.struct(
        F.col("startdate_tstamp").isNull().alias("_no_start"),
        F.col("startdate_tstamp").alias("_start"),
        F.col("_log_pk").alias("_pk"),
        F.col("codiceoperazione_code").alias("_code"),
    )
    routed = visits.groupBy(*garment).agg(
        F.array_sort(F.collect_list(step)).alias("_steps"),
        F.count(F.lit(1)).alias("n_operations"),
        F.min("startdate_tstamp").alias("first_start"),
        F.max("enddate_tstamp").alias("last_end"),
    )
    return routed.select(
        *garment,
        F.transform("_steps", lambda s: s["_code"]).alias("route"),
        "n_operations",
        "first_start",
        "last_end",
    )


def operation_duration_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact count, mean, median and 90th percentile of actual minutes per operation code."""
    logs = _completed(load_entity(spark, landing_dir, "work_log")).where(F.col("actualtime_qty").isNotNull())
    minutes = F.col("actualtime_qty") / 60
    q = F.percentile(minutes, [0.5, 0.9])
    return logs.groupBy("codiceoperazione_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg(minutes).alias("mean_minutes"), q.alias("_q")
    ).select(
        "codiceoperazione_code", "n", "mean_minutes", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes")
    )


def break_minutes_by_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily break and stoppage minutes per worker and type; open breaks counted apart."""
    breaks = load_entity(spark, landing_dir, "interruptions").where(
        F.col("userpk_code").isNotNull() & F.col("startdate_tstamp").isNotNull()
    )
    return breaks.groupBy("userpk_code", F.to_date("startdate_tstamp").alias("day"), "type_name").agg(
        F.count(F.lit(1)).alias("n_breaks"),
        F.count(F.when(F.col("enddate_tstamp").isNull(), 1)).alias("n_open"),
        F.coalesce(F.sum(whole_minutes(F.col("startdate_tstamp"), F.col("enddate_tstamp"))), F.lit(0))
        .cast("long")
        .alias("minutes"),
    )


def _closed_intervals(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("startdate_tstamp").isNotNull()
        & F.col("enddate_tstamp").isNotNull()
        & (F.col("enddate_tstamp") > F.col("startdate_tstamp"))
    )


def workstation_utilization(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily busy seconds of each workstation (overlapping operations counted once)."""
    logs = _closed_intervals(_completed(load_entity(spark, landing_dir, "work_log"))).where(
        F.col("postazione_code").isNotNull()
    ).withColumn("day", F.to_date("startdate_tstamp"))
    busy = covered_seconds(logs, ["postazione_code", "day"], "startdate_tstamp", "enddate_tstamp")
    counts = logs.groupBy("postazione_code", "day").agg(
        F.count(F.lit(1)).alias("n_logs"), F.count_distinct("userpk_code").alias("n_workers")
    )
    return counts.join(busy, ["postazione_code", "day"]).select(
        "postazione_code", "day", F.col("covered_seconds").alias("busy_seconds"), "n_logs", "n_workers"
    )


def shift_reconstruction(spark: SparkSession, landing_dir: str, gap_seconds: int = SHIFT_GAP_SECONDS) -> DataFrame:
    """Each worker's continuous presence blocks from operations and breaks at most ``gap_seconds`` apart.

    ``work_seconds`` is the part of the block covered by operations (their
    union, so overlapping operations count once).
    """
    columns = ["userpk_code", "startdate_tstamp", "enddate_tstamp"]
    work = _closed_intervals(_completed(load_entity(spark, landing_dir, "work_log"))).where(
        F.col("userpk_code").isNotNull()
    ).select(*columns)
    breaks = _closed_intervals(load_entity(spark, landing_dir, "interruptions")).where(
        F.col("userpk_code").isNotNull()
    ).select(*columns)
    blocks = merge_intervals(
        work.unionByName(breaks), ["userpk_code"], "startdate_tstamp", "enddate_tstamp", gap_seconds
    )
    # Union of the work intervals; every piece lies inside exactly one block.
    pieces = merge_intervals(work, ["userpk_code"], "startdate_tstamp", "enddate_tstamp", 0).select(
        "userpk_code",
        F.col("block_start").alias("_s"),
        (F.unix_micros("block_end") - F.unix_micros("block_start")).alias("_micros"),
    )
    marks = blocks.select("userpk_code", F.col("block_start").alias("_s"), F.lit(None).cast("long").alias("_micros"))
    timeline = Window.partitionBy("userpk_code").orderBy(F.col("_s"), F.col("_micros").asc_nulls_first())
    owner = F.last(F.when(F.col("_micros").isNull(), F.col("_s")), ignorenulls=True).over(
        timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    attributed = (
        marks.unionByName(pieces)
        .withColumn("block_start", owner)
        .where(F.col("_micros").isNotNull())
        .groupBy("userpk_code", "block_start")
        .agg((F.sum("_micros") / 1_000_000).cast("long").alias("work_seconds"))
    )
    return blocks.join(attributed, ["userpk_code", "block_start"], "left").select(
        "userpk_code",
        "block_start",
        "block_end",
        "n_intervals",
        F.coalesce(F.col("work_seconds"), F.lit(0)).cast("long").alias("work_seconds"),
    )


def sample_logs_for_audit(
    spark: SparkSession, landing_dir: str, per_department: int = 20, seed: int = 7
) -> DataFrame:
    """A reproducible stratified sample of completed operations: ``per_department`` logs per department.

    Logs are ordered within their department by a seeded hash of their key, so
    the same seed draws the same sample on every run and at any partitioning;
    the per-department limit is applied on both sides of the shuffle, so a
    large department never sends more than its sample to one task.
    """
    logs = _completed(load_entity(spark, landing_dir, "work_log")).where(F.col("pk").isNotNull())
    draw = Window.partitionBy("codicereparto_code").orderBy(F.xxhash64(F.col("pk"), F.lit(seed)), F.col("pk"))
    ranked = logs.withColumn("sample_rank", F.row_number().over(draw)).where(F.col("sample_rank") <= per_department)
    return ranked.select(
        "codicereparto_code", "sample_rank", "pk", "userpk_code", "startdate_tstamp", "actualtime_qty",
        "codiceoperazione_code",
    )


STALE_AS_OF = "2027-01-09T00:00:00"
STALE_AFTER_HOURS = 12


def stale_running_operations(
    spark: SparkSession, landing_dir: str, as_of=STALE_AS_OF, after_hours: float = STALE_AFTER_HOURS
) -> DataFrame:
    """Operations still RUNNING at ``as_of`` that started more than ``after_hours`` earlier (forgotten stops).

    Reads the current state as it stood at ``as_of`` (messages inserted by
    then), so a later completion does not hide a stop that was open at the
    check.  ``hours_open`` is whole hours from start to ``as_of``.
    """
    at = as_timestamp(as_of)
    logs = load_entity(spark, landing_dir, "work_log", as_of=at).where(
        (F.col("status_type") == F.lit("RUNNING"))
        & F.col("startdate_tstamp").isNotNull()
        & (F.col("startdate_tstamp") < F.lit(at) - F.make_dt_interval(secs=F.lit(int(after_hours * 3600))))
    )
    return logs.select(
        "pk",
        "userpk_code",
        "postazione_code",
        "codicereparto_code",
        "startdate_tstamp",
        F.timestamp_diff("HOUR", F.col("startdate_tstamp"), F.lit(at)).alias("hours_open"),
    )


def monthly_time_by_reason(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Actual minutes of completed work per badge, reason code and calendar month, for payroll periods."""
    logs = _eligible(spark, landing_dir)
    return logs.groupBy(
        F.col("user_id").alias("addetto"),
        F.col("codicemotivoeconomia_code").alias("codice_economia"),
        F.trunc(F.to_date("startdate_tstamp"), "month").alias("month_start"),
    ).agg((F.sum("actualtime_qty") / 60).alias("tempo"), F.count(F.lit(1)).alias("n_logs"))
