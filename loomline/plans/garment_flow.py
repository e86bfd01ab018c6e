"""How garments move through the departments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline.plans.loads import load_entity
from loomline.plans.reports import COMPLETED

GARMENT = ["cuttingorder_code", "size_val", "progressive_num"]


def department_stays(work_log: DataFrame, work_log_row: DataFrame) -> DataFrame:
    """One row per uninterrupted stay of a garment in a department: ``codicereparto_code, begun, ended``.

    A stay lasts until the garment's next one begins, the last until its latest operation ends.
    """
    handled = work_log_row.where(F.col("status_type") == COMPLETED).dropna(subset=GARMENT)
    operations = work_log.where((F.col("status_type") == COMPLETED) & F.col("startdate_tstamp").isNotNull()).select(
        F.col("pk").alias("log_lavorazione_pk"), "codicereparto_code", "startdate_tstamp", "enddate_tstamp"
    )
    steps = handled.select(*GARMENT, "log_lavorazione_pk").distinct().join(operations, "log_lavorazione_pk")
    in_order = Window.partitionBy(*GARMENT).orderBy("startdate_tstamp", "log_lavorazione_pk")
    moved = (F.row_number().over(in_order) == 1) | ~F.col("codicereparto_code").eqNullSafe(
        F.lag("codicereparto_code").over(in_order)
    )
    stays = (
        steps.withColumn("_moved", moved.cast("int"))
        .withColumn("_stay", F.sum("_moved").over(in_order))
        .groupBy(*GARMENT, "_stay", "codicereparto_code")
        .agg(
            F.min("startdate_tstamp").alias("begun"),
            F.max(F.greatest("startdate_tstamp", "enddate_tstamp")).alias("_last"),
        )
    )
    next_begun = F.lead("begun").over(Window.partitionBy(*GARMENT).orderBy("_stay"))
    return stays.select("codicereparto_code", "begun", F.coalesce(next_begun, "_last").alias("ended"))


def daily_flow(stays: DataFrame) -> DataFrame:
    """Stays begun, ended and lasting on, per department and day with a move, and the mean length of those ended."""
    hours = (F.unix_micros("ended") - F.unix_micros("begun")) / 3.6e9

    def move(at: str, arrived: int, left: int, length: Column) -> Column:
        return F.struct(
            F.to_date(at).alias("day"), F.lit(arrived).alias("_in"), F.lit(left).alias("_out"), length.alias("_hours")
        )

    moves = F.array(move("begun", 1, 0, F.lit(None).cast("double")), move("ended", 0, 1, hours))
    days = (
        stays.select("codicereparto_code", F.inline(moves))
        .groupBy("codicereparto_code", "day")
        .agg(F.sum("_in").alias("n_arrived"), F.sum("_out").alias("n_left"), F.avg("_hours").alias("avg_stay_hours"))
    )
    so_far = Window.partitionBy("codicereparto_code").orderBy("day")  # one row per day
    present = F.sum(F.col("n_arrived") - F.col("n_left")).over(so_far)
    return days.select("codicereparto_code", "day", "n_arrived", "n_left", present.alias("n_present"), "avg_stay_hours")


def department_garment_flow(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Garments that enter, leave and lie in each department day by day, and how long they stay."""
    return daily_flow(department_stays(*(load_entity(spark, landing_dir, n) for n in ("work_log", "work_log_row"))))
