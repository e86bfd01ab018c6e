"""The labour ledger, garments in departments, column profiles and tests of published reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loomline.plans import garment_flow, garment_flow_sql, ledger, profiling, report_checks
from loomline.plans.loads import load_entity
from loomline.plans.reports import time_by_reason_report
from tests.oracle import assert_same

LINE = ("addetto", "codice_economia", "data_")


def test_postings_up_to_a_night_add_up_to_its_report(spark, sf0001, tmp_path):
    middle, last = dt.date(2026, 11, 20), dt.date(2027, 1, 9)
    posted = ledger.labour_cost_ledger(spark, sf0001, last_night=middle, dest=str(tmp_path)).collect()
    full = ledger.labour_cost_ledger(spark, sf0001, last_night=last, dest=str(tmp_path)).collect()
    again = ledger.labour_cost_ledger(spark, sf0001, last_night=last, dest=str(tmp_path)).collect()
    assert sorted(map(repr, full)) == sorted(map(repr, again))
    assert sorted(map(repr, posted)) == sorted(repr(r) for r in full if r.posted_on <= middle)
    assert len({(r.posted_on, *(r[c] for c in LINE)) for r in full}) == len(full)
    for night in (dt.date(2026, 10, 1), dt.date(2026, 10, 20), middle, last):
        as_of = dt.datetime.combine(night, dt.time(22))
        report = time_by_reason_report(*(load_entity(spark, sf0001, n, as_of) for n in ("work_log", "users"))).collect()
        minutes = {tuple(r[c] for c in LINE): r.tempo or 0.0 for r in report}
        total = {}
        for r in full:
            if r.posted_on <= night:
                key = tuple(r[c] for c in LINE)
                total[key] = total.get(key, 0.0) + r.minutes
        for key in minutes.keys() | total.keys():
            assert total.get(key, 0.0) == pytest.approx(minutes.get(key, 0.0), abs=1e-4)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_garment_flow_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(garment_flow.department_garment_flow(spark, path), garment_flow_sql.DEPARTMENT_GARMENT_FLOW_SQL, path)


def test_profile_of_odd_values(spark):
    at = dt.datetime(2026, 5, 4, 8)
    rows = [("b", 2**62 + 1, None, at), (" ", 2**62, 0.5, None), ("", None, 0.5, None), ("b", None, -1.0, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "t string, n long, x double, at timestamp")
    got = {r.column_name: tuple(r)[1:] for r in profiling.profile_columns(df).collect()}
    assert got == {
        "t": (5, 1, 3, 2, 2, 1, "", "b"),
        "n": (5, 3, 2, 1, 0, None, str(2**62), str(2**62 + 1)),
        "x": (5, 2, 2, 2, 0, None, "-1.0", "0.5"),
        "at": (5, 4, 1, 1, 0, None, "2026-05-04 08:00:00", "2026-05-04 08:00:00"),
    }
    assert {tuple(r)[1:] for r in profiling.profile_columns(df.limit(0)).collect()} == {(0, 0, 0, 0, 0, None, None, None)}


def test_report_tests_count_what_fails(spark):
    day = dt.date(2026, 5, 4)
    reports = {
        "worker_roster": spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "pk long, addetto_code long"),
        "time_by_reason": spark.createDataFrame([(10, None, 1.0), (12, day, None)], "addetto long, data_ date, tempo double"),
        "production_detail": spark.createDataFrame(
            [(10, day, 1.0, "E1", "CO1"), (11, day, 1.0, "", "co1"), (11, day, 1.0, None, " CO1")],
            "addetto_code long, data_rilevazione_date date, durata_effettiva_qty double, codice_economia_code string, pacco_commessa_code string",
        ),
        "daily_timesheet": spark.createDataFrame([(10, day), (10, day), (11, day)], "addetto_code long, data_ date"),
    }
    results = report_checks.report_tests(reports).collect()
    assert len(results) == 12
    assert all((r.status == "fail") == (r.n_failed > 0) for r in results)
    assert {(r.test, r.report, r.column_name): r.n_failed for r in results if r.n_failed} == {
        ("unique", "worker_roster", "addetto_code"): 1,
        ("unique", "daily_timesheet", "addetto_code,data_"): 1,
        ("not_null", "time_by_reason", "data_"): 1,
        ("not_null", "time_by_reason", "tempo"): 1,
        ("relationships", "time_by_reason", "addetto"): 1,
        ("prefix", "production_detail", "codice_economia_code"): 1,
        ("prefix", "production_detail", "pacco_commessa_code"): 2,
    }
    empty = report_checks.report_tests({name: df.limit(0) for name, df in reports.items()})
    assert empty.where(F.col("status") == "pass").count() == 12
