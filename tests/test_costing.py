"""Labour costs, attendance and late messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loomline.plans import costing, costing_sql
from tests.oracle import assert_same

JOBS = [
    (costing.worker_badge_history, costing_sql.WORKER_BADGE_HISTORY_SQL),
    (costing.labour_by_badge_held, costing_sql.LABOUR_BY_BADGE_HELD_SQL),
    (costing.order_cost_sheet, costing_sql.ORDER_COST_SHEET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


def at(clock: str, day: int = 4) -> dt.datetime:
    return dt.datetime(2026, 5, day, *map(int, clock.split(":")))


def test_unbooked_time_of_a_worked_day(spark):
    signs = [
        (1, 7, "LOGIN", at("8:00")), (2, 7, "LOGIN", at("9:00")), (3, 7, "LOGOUT", at("12:00")),
        (4, 7, "LOGIN", at("13:00")), (5, 7, "LOGOUT", at("14:00")), (6, 7, "LOGIN", at("23:00")), (7, 7, "LOGOUT", at("1:00", 5)),
        (8, 8, "LOGIN", at("8:00")), (9, 8, "LOGOUT", at("8:00")), (10, 8, "SCAN", at("8:30")), (11, None, "LOGIN", at("8:00")),
    ]
    user_log = spark.createDataFrame(signs, "pk long, user_pk long, action_type string, creationdate_tstamp timestamp")
    booked = spark.createDataFrame(
        [
            (7, at("9:30"), at("10:00")), (7, at("9:45"), at("10:30")), (7, at("13:50"), dt.datetime(9999, 12, 31)),
            (7, at("22:00", 3), at("9:10")), (9, at("8:00"), at("9:00")),
        ],
        "user_pk long, start timestamp, end timestamp",
    )
    got = {tuple(r) for r in costing.unbooked(costing.signed_in_spans(user_log), booked).collect()}
    day = dt.date(2026, 5, 4)
    assert got == {(7, day, 2, 4 * 3600, (180 - 10 - 60 + 60 - 10) * 60), (8, day, 1, 0, 0)}


def test_report_shift_compares_line_by_line(spark):
    day, schema = dt.date(2026, 5, 4), "addetto long, codice_economia string, data_ date, tempo double"
    nightly = spark.createDataFrame([(1, None, day, 10.0), (2, "A", day, 5.0), (3, None, None, None)], schema)
    full = spark.createDataFrame([(1, None, day, 12.0), (2, "B", day, 4.0), (3, None, None, 1.0)], schema)
    got = {tuple(r) for r in costing.report_shift(nightly, full).collect()}
    assert got == {(day, 15.0, 16.0, 6.0, 5.0), (None, 0.0, 1.0, 1.0, 0.0)}


def test_late_messages_balance(spark, sf001):
    days = costing.late_message_impact(spark, sf001).collect()
    assert days
    for d in days:
        assert d.full_minutes - d.nightly_minutes == pytest.approx(d.missing_minutes - d.surplus_minutes, abs=1e-4)


def test_attendance_job_stays_within_its_spans(spark, odd):
    assert costing.unbooked_time(spark, odd).where(F.col("unbooked_seconds") > F.col("signed_in_seconds")).isEmpty()
