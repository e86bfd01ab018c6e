"""Standard times of operations, corrected for the pace of the workers who did them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.operators.graph import components
from loomline.plans.loads import load_entity
from loomline.plans.reports import production_detail_report
from loomline.session import checkpoint_root

# Largest error left in a fitted logarithm, about, and the steps after which a fit is given up.
PRECISION = 1e-10
MAX_STEPS = 500


def fit_operations(cells: DataFrame) -> DataFrame:
    """``operation, n, total, level``: least-squares levels of operations beside worker effects.

    ``cells`` has ``operation, worker, n, total``: the number of values and their sum.  The worker
    effects are eliminated, and conjugate gradients solve for the levels, which are fixed up to
    one constant per group of linked operations.  A step sums the cells by worker and by
    operation; only four sums of it reach the driver.
    """

    def less_worker_means(operations: DataFrame, column: str) -> DataFrame:
        """Adds ``_rest``: n times each operation's value, less that of the means of its workers."""
        valued = cells.join(operations.select("operation", F.col(column).alias("_value")), "operation")
        means = valued.groupBy("worker").agg((F.sum(F.col("n") * F.col("_value")) / F.sum("n")).alias("_mean"))
        shares = cells.join(means, "worker").groupBy("operation").agg(F.sum(F.col("n") * F.col("_mean")).alias("_share"))
        return operations.join(shares, "operation").withColumn("_rest", F.col("n") * F.col(column) - F.col("_share")).drop("_share")

    workers = cells.groupBy("worker").agg((F.sum("total") / F.sum("n")).alias("_mean"))
    state = (
        cells.join(workers, "worker")
        .groupBy("operation")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.col("total") - F.col("n") * F.col("_mean")).alias("_left"))
        .withColumns({"level": F.lit(0.0), "_step": F.col("_left") / F.col("n")})
    )
    for _ in range(MAX_STEPS):
        state = less_worker_means(state, "_step").checkpoint()
        left, rest, n = F.col("_left"), F.col("_rest"), F.col("n")
        sums = state.agg(
            F.sum(left * left / n).alias("left"), F.sum(left * rest / n).alias("both"), F.sum(rest * rest / n).alias("rest"),
            F.sum(F.col("_step") * rest).alias("curve"), F.sum("n").alias("n"),
        ).first()
        if sums.n is None or sums.left <= PRECISION**2 * sums.n or sums.curve <= 0:
            return state.select("operation", "n", "total", "level")
        length = sums.left / sums.curve
        ahead = max(0.0, sums.left - 2 * length * sums.both + length**2 * sums.rest) / sums.left
        new_left = left - length * rest
        state = state.select(
            "operation", "n", "total",
            (F.col("level") + length * F.col("_step")).alias("level"),
            new_left.alias("_left"),
            (new_left / n + ahead * F.col("_step")).alias("_step"),
        )
    raise RuntimeError(f"the standard times did not settle in {MAX_STEPS} steps")


def neutral_times(logs: DataFrame) -> DataFrame:
    """Plain and worker-neutral minutes per operation from ``operation, worker, minutes`` of every log.

    Only operations of one ``comparable_group``, linked by shared workers, can be compared.
    """
    checkpoint_root(logs.sparkSession)
    cells = logs.groupBy("operation", "worker").agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("minutes")).alias("total")).checkpoint()
    groups = components(cells, "operation", "worker").withColumnRenamed("component", "comparable_group")
    fitted = fit_operations(cells).join(groups, "operation")
    # In every group the worker effects of all logs add up to nothing.
    shift = fitted.groupBy("comparable_group").agg((F.sum(F.col("total") - F.col("n") * F.col("level")) / F.sum("n")).alias("_shift"))
    workers = cells.groupBy("operation").agg(F.count(F.lit(1)).alias("n_workers"))
    return fitted.join(shift, "comparable_group").join(workers, "operation").select(
        F.col("operation").alias("codiceoperazione_code"),
        F.col("n").alias("n_logs"),
        "n_workers",
        F.exp(F.col("total") / F.col("n")).alias("plain_minutes"),
        F.exp(F.col("level") + F.col("_shift")).alias("neutral_minutes"),
        "comparable_group",
    )


def worker_neutral_standard_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Minutes per garment of each operation on standard work, whoever happened to do it."""
    tables = (load_entity(spark, landing_dir, name) for name in ("work_log", "work_log_row", "users"))
    lines = production_detail_report(*tables, keep=("userpk_code", "codiceoperazione_code", "actualtime_qty"))
    standard = lines.where(
        "codice_economia_code IS NULL AND codiceoperazione_code IS NOT NULL AND actualtime_qty > 0 AND capi_prodotti_qty > 0"
    )
    minutes = F.col("actualtime_qty") / 60 / F.col("capi_prodotti_qty")
    return neutral_times(standard.select(F.col("codiceoperazione_code").alias("operation"), F.col("userpk_code").alias("worker"), minutes.alias("minutes")))
