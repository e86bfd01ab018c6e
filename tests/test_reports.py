import datetime as dt

import pytest

from loomline.entities import INTERRUPTIONS, USERS, WORK_LOG, WORK_LOG_ROW
from loomline.plans import reports


# ------------------------------------------------------------- worked examples

DAY = dt.date(2024, 3, 4)


def t(hms):
    return None if hms is None else dt.datetime.combine(DAY, dt.time.fromisoformat(hms))


def frame(spark, ent, rows):
    cols = ent.columns
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ent.schema)


@pytest.fixture(scope="module")
def golden(spark):
    users = frame(spark, USERS, [{"pk": 1, "user_id": 100}, {"pk": 2}, {"pk": 3, "user_id": 100}])
    C = "COMPLETED"
    logs = [
        (10, 1, C, "08:00:50", "09:00:10", 3000, 3600, None, "A-B-C", "O1"),
        (11, 1, C, "10:00:00", "10:30:20", 1200, 1800, "E1", "A", "O2"),
        (12, 1, "RUNNING", "11:00:00", None, 60, 60, None, "A", "O2"),
        (13, 2, C, "08:00:00", "08:01:00", 60, 60, None, "A", "O2"),
        (14, 3, C, "23:50:00", None, 600, 900, None, None, None),
        (15, 9, C, "08:00:00", "08:01:00", 60, 60, None, "A", "O2"),
        (16, 1, C, None, None, 120, 180, "", "A--C-D", "O3"),
    ]
    work_log = frame(
        spark,
        WORK_LOG,
        [
            {
                "pk": pk, "userpk_code": u, "status_type": s, "startdate_tstamp": t(a), "enddate_tstamp": t(b),
                "actualtime_qty": float(act), "totaltime_qty": float(tot), "codicemotivoeconomia_code": r,
                "codiceoperazione_code": op, "ordercode_code": o,
            }
            for pk, u, s, a, b, act, tot, r, op, o in logs
        ],
    )
    rows = [
        (1, 10, C, "48", 1.0, 5.0, 600.0, "P10"),
        (2, 10, C, "48", 1.0, 7.0, 600.0, "P9"),
        (3, 10, C, "50", 1.0, 6.0, 1200.0, "P10"),
        (4, 10, "OPEN", "52", 1.0, 99.0, 9999.0, "P99"),
        (5, 14, C, "48", 1.0, 4.0, None, "P1"),
    ]
    work_log_row = frame(
        spark,
        WORK_LOG_ROW,
        [
            {
                "pk": pk, "log_lavorazione_pk": log, "status_type": s, "size_val": size, "progressive_num": serial,
                "tempimedi_qty": unit, "totaltime_qty": tot, "productcode_code": prod, "cuttingorder_code": "CO",
            }
            for pk, log, s, size, serial, unit, tot, prod in rows
        ],
    )
    breaks = [
        (1, "ORDINARIA", "09:00:50", "09:11:10"),
        (2, "ORDINARIA", "09:00:50", "09:11:10"),
        (3, "Pausa Ordinaria", "09:30:00", "09:35:00"),
        (4, "FAULT", "09:40:00", "09:50:00"),
        (5, "ORDINARIA", "12:00:00", None),
    ]
    interruptions = frame(
        spark,
        INTERRUPTIONS,
        [
            {"pk": pk, "userpk_code": 1, "type_name": ty, "startdate_tstamp": t(a), "enddate_tstamp": t(b)}
            for pk, ty, a, b in breaks
        ],
    )
    return users, work_log, work_log_row, interruptions


def test_roster_golden(golden):
    users, *_ = golden
    got = sorted((r.pk, r.addetto_code) for r in reports.worker_roster_report(users).collect())
    assert got == [(1, 100), (3, 100)]


def test_time_by_reason_golden(golden):
    users, work_log, *_ = golden
    got = {(r.addetto, r.codice_economia, r.data_): r.tempo for r in reports.time_by_reason_report(work_log, users).collect()}
    assert got == {(100, None, DAY): 60.0, (100, "E1", DAY): 20.0, (100, "", None): 2.0}


def test_production_detail_golden(golden):
    users, work_log, rows, _ = golden
    out = reports.production_detail_report(work_log, rows, users).collect()
    got = sorted(
        (
            r.operazione_code, r.barratura_code, r.asterisco_code, r.sku_code, r.tempo_unitario_qty,
            r.capi_prodotti_qty, r.tempo_totale_qty, r.economia_code, r.orario_time,
            r.durata_effettiva_qty, r.durata_totale_qty,
        )
        for r in out
    )
    expected = sorted(
        [
            ("A", "B", "C", "P9", 7.0, 2, 14.0, "", "08:00 - 09:00", 50.0, 40.0),
            ("A", "", "", None, 0.0, 0, 0.0, "S", "10:00 - 10:30", 20.0, 30.0),
            ("", "", "", "P1", 4.0, 0, 0.0, "", "23:50 - ", 10.0, 15.0),
            ("A", "", "C", None, 0.0, 0, 0.0, "S", None, 2.0, 3.0),
        ]
    )
    assert got == expected


def test_daily_timesheet_golden(golden):
    users, work_log, _, interruptions = golden
    fanned = reports.daily_timesheet_report(work_log, interruptions, users).collect()
    rows = sorted(
        (r.minuti_presenza_qty, r.minuti_lavorati_qty, r.minuti_pausa_qty, r.minuti_ecopure_qty) for r in fanned
    )
    assert rows == [(15.0, None, 0.0, 0.0)] + [(90.0, 150, 15.0, 60.0)] * 3
    one = reports.daily_timesheet_one_row_report(work_log, interruptions, users).collect()
    got = sorted((r.userpk_code, r.minuti_presenza_qty, r.minuti_lavorati_qty, r.minuti_pausa_qty, r.minuti_ecopure_qty) for r in one)
    assert got == [(1, 90.0, 150, 15.0, 20.0), (3, 15.0, None, 0.0, 0.0)]


def test_negative_duplicate_break(spark):
    users = frame(spark, USERS, [{"pk": 1, "user_id": 100}])
    work_log = frame(
        spark,
        WORK_LOG,
        [{"pk": 1, "userpk_code": 1, "status_type": "COMPLETED", "startdate_tstamp": t("08:00:00"), "enddate_tstamp": t("09:00:00"), "totaltime_qty": 60.0}],
    )
    interruptions = frame(
        spark,
        INTERRUPTIONS,
        [
            {"pk": pk, "userpk_code": 1, "type_name": "ORDINARIA", "startdate_tstamp": t("10:04:00"), "enddate_tstamp": t("10:00:00")}
            for pk in (1, 2)
        ],
    )
    (row,) = reports.daily_timesheet_one_row_report(work_log, interruptions, users).collect()
    assert row.minuti_pausa_qty == -12.0


def test_published_schemas(spark, sf0001):
    assert reports.worker_roster(spark, sf0001).columns == reports.ROSTER_COLUMNS
    assert reports.time_by_reason(spark, sf0001).columns == reports.TIME_BY_REASON_COLUMNS
    assert reports.production_detail(spark, sf0001).columns == reports.PRODUCTION_DETAIL_COLUMNS
    assert reports.daily_timesheet(spark, sf0001).columns == reports.DAILY_TIMESHEET_COLUMNS
    types = dict(reports.daily_timesheet(spark, sf0001).dtypes)
    assert types["minuti_lavorati_qty"] == "bigint" and types["minuti_pausa_qty"] == "double"
    assert spark.table("production_detail").columns == reports.PRODUCTION_DETAIL_COLUMNS
