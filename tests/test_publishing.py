"""Report views that later sessions read, against the report functions."""

import pytest

from loomline.entities import ENTITIES
from loomline.plans import publishing, reports
from loomline.plans.loads import load_entity
from tests.oracle import normalised


def expected(spark, landing, as_of=None):
    users, log, rows, breaks = (load_entity(spark, landing, n, as_of) for n in ("users", "work_log", "work_log_row", "interruptions"))
    return {
        "worker_roster": reports.worker_roster_report(users),
        "time_by_reason": reports.time_by_reason_report(log, users),
        "production_detail": reports.production_detail_report(log, rows, users),
        "daily_timesheet": reports.daily_timesheet_report(log, breaks, users),
    }


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_a_later_session_reads_current_reports(spark, folder, request):
    landing = request.getfixturevalue(folder)
    # The locations of one environment; work logs come from a catalog table.
    spark.read.parquet(f"{landing}/landing_work_log.parquet").createOrReplaceTempView("bus_work_log")
    places = {name: f"{landing}/landing_{name}.parquet" for name in ENTITIES} | {"work_log": "bus_work_log"}
    counts = {r.view_name: (r.rows_first, r.rows_second) for r in publishing.publish_lasting_reports(spark, places).collect()}
    now, before = expected(spark, landing), expected(spark, landing, publishing.FIRST_LOAD)
    assert counts == {name: (before[name].count(), now[name].count()) for name in publishing.REPORTS}
    reader = spark.newSession()
    for name, report in now.items():
        view = reader.table(f"gold_layer.{name}")
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in report.schema]
        assert normalised(view.collect()) == normalised(report.collect())
    labels = {r.key: r.value for r in reader.sql("SHOW TBLPROPERTIES gold_layer.worker_roster").collect()}
    assert labels["domain"] == "labour"
