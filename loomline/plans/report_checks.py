"""Data tests on the published reports, as their readers see them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.plans.publishing import load_report_tables, publish_lasting_views
from loomline.session import new_work_dir, use_utc
from loomline.sources.landing import Landing
from loomline.sources.tables import CurrentTables

UNIQUE = (("worker_roster", "pk"), ("worker_roster", "addetto_code"), ("daily_timesheet", "addetto_code,data_"))
NOT_NULL = {
    "time_by_reason": ("data_", "tempo"),
    "production_detail": ("data_rilevazione_date", "durata_effettiva_qty"),
}
BADGES = {"time_by_reason": "addetto", "production_detail": "addetto_code", "daily_timesheet": "addetto_code"}
# What coded text begins with: reason codes and production orders.
PREFIXES = {("production_detail", "codice_economia_code"): "E", ("production_detail", "pacco_commessa_code"): "CO"}


def report_tests(reports: Mapping[str, DataFrame], prefixes: Mapping[tuple[str, str], str] = PREFIXES) -> DataFrame:
    """Every test on the four reports, one row each, passed or failed; an empty report passes.

    Tests that look at single lines of a report share one scan of it.
    """

    def result(test: str, report: str, column: str, failed: Column) -> Column:
        fields = {"test": F.lit(test), "report": F.lit(report), "column_name": F.lit(column), "n_failed": failed.cast("long")}
        return F.struct(*[value.alias(field) for field, value in fields.items()])

    results = []
    for report, columns in UNIQUE:
        key = columns.split(",")
        held = reports[report].dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        results.append(held.agg(F.array(result("unique", report, columns, F.count_if(F.col("_n") > 1))).alias("_tests")))
    by_line = {report: [] for report in reports}
    for report, columns in NOT_NULL.items():
        by_line[report] += [result("not_null", report, c, F.count_if(F.col(c).isNull())) for c in columns]
    for (report, column), prefix in prefixes.items():
        by_line[report].append(result("prefix", report, column, F.count_if(~F.col(column).startswith(prefix))))
    results += [reports[report].agg(F.array(*tests).alias("_tests")) for report, tests in by_line.items() if tests]
    roster = reports["worker_roster"].select(F.col("addetto_code").alias("_badge")).distinct()
    for report, column in BADGES.items():
        unknown = reports[report].join(roster, F.col(column) == F.col("_badge"), "left_anti")
        results.append(unknown.agg(F.array(result("relationships", report, column, F.count(F.lit(1)))).alias("_tests")))
    status = F.when(F.col("n_failed") > 0, "fail").otherwise("pass")
    return reduce(DataFrame.union, results).select(F.inline("_tests")).withColumn("status", status)


def public_report_tests(spark: SparkSession, landing: Landing, dest: str | None = None) -> DataFrame:
    """Load the tables, publish the four reports and test the published views."""
    tables = CurrentTables(use_utc(spark), dest or new_work_dir(spark, "tested-reports"))
    load_report_tables(tables, landing)
    return report_tests(publish_lasting_views(tables))
