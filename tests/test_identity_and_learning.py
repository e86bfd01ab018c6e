import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from loomline.entities import ENVELOPE_SCHEMA, USERS
from loomline.operators.graph import components
from loomline.plans import analytics, identity, identity_sql, learning, loads, refresh, schedule
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (identity.badge_identity_clusters, identity_sql.BADGE_IDENTITY_CLUSTERS_SQL),
        (schedule.break_schedule_adherence, identity_sql.BREAK_SCHEDULE_ADHERENCE_SQL),
    ],
    ids=["badge_identity_clusters", "break_schedule_adherence"],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_root

    path = f"{data_root()}/{folder}"
    assert_same(job(spark, path), sql, path)


def test_components_are_transitive(spark):
    # Made-up memberships: 1-2 share a badge, 2-3 an e-mail, 4 alone, 5-6 a badge.
    members = spark.createDataFrame(
        [(1, "b:9"), (2, "b:9"), (2, "e:x"), (3, "e:x"), (4, None), (5, "b:7"), (6, "b:7")],
        "node long, group string",
    )
    got = {r.node: r.component for r in components(members).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_identity_links_normalise_email(spark):
    # Made-up worker records: the same e-mail in different case and spacing links them.
    users = spark.createDataFrame(
        [(1, " Ann@X.example ", None), (2, "ann@x.example", None), (3, None, 5), (4, None, 5), (5, None, None)],
        "pk long, email_desc string, user_id long",
    )
    got = {r.node: r.component for r in components(identity.identity_links(users)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}


def test_clock_minute(spark):
    df = spark.createDataFrame([("10:15",), ("9:30:00",), (" 10.15",), ("25:00",), ("x",), (None,)], "t string")
    got = [r.m for r in df.select(schedule.clock_minute(F.col("t")).alias("m")).collect()]
    assert got == [615, 570, 615, None, None, None]


def test_audit_sample_is_stratified_and_reproducible(spark, sf001):
    first = analytics.sample_logs_for_audit(spark, sf001, per_department=5, seed=3)
    again = analytics.sample_logs_for_audit(spark, sf001, per_department=5, seed=3)
    assert sorted(first.collect()) == sorted(again.collect())
    logs = loads.load_work_log(spark, sf001).where((F.col("status_type") == "COMPLETED") & F.col("pk").isNotNull())
    hashed = logs.select("codicereparto_code", "pk", F.xxhash64(F.col("pk"), F.lit(3)).alias("h")).collect()
    expected = {}
    for r in sorted(hashed, key=lambda r: (r.h, r.pk)):
        expected.setdefault(r.codicereparto_code, [])
        if len(expected[r.codicereparto_code]) < 5:
            expected[r.codicereparto_code].append(r.pk)
    got = {}
    for r in sorted(first.collect(), key=lambda r: r.sample_rank):
        got.setdefault(r.codicereparto_code, []).append(r.pk)
    assert got == expected


def test_worker_clusters_cover_every_worker_once(spark, sf001):
    out = identity.worker_operation_clusters(spark, sf001, k=3).collect()
    workers = [r.userpk_code for r in out]
    assert len(workers) == len(set(workers)) > 0
    assert all(0 <= r.cluster < 3 for r in out)


def test_duration_model_beats_median_baseline(spark, sf001):
    (report,) = learning.duration_model_report(spark, sf001, model_dir=tempfile.mkdtemp(prefix="model-")).collect()
    assert report.n_test > 0
    assert report.model_mae <= 0.9 * report.baseline_mae


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, folder):
    from tests.conftest import data_root

    path = f"{data_root()}/{folder}"
    series = {(r.reparto_code, r.day): r.pieces for r in learning.daily_pieces_series(spark, path).collect()}
    forecast = learning.daily_pieces_forecast(spark, path).collect()
    assert all(r.forecast_pieces >= 0 for r in forecast)
    ours = sum(abs(r.forecast_pieces - series.get((r.reparto_code, r.day), 0.0)) for r in forecast)
    naive = sum(
        abs(series.get((r.reparto_code, r.day - dt.timedelta(days=7)), 0.0) - series.get((r.reparto_code, r.day), 0.0))
        for r in forecast
    )
    days = {r.day for r in forecast}
    assert days == {dt.date(2026, 12, 18) + dt.timedelta(days=i) for i in range(14)}
    assert ours <= naive


def test_nightly_refresh_loads_checks_and_publishes(spark, sf0001):
    dest = tempfile.mkdtemp(prefix="refresh-")
    first = {(r.step, r.name): r.n_rows for r in refresh.nightly_refresh(spark, sf0001, dest=dest, as_of="2026-12-30T22:00:00").collect()}
    assert {n for s, n in first if s == "table"} == {"users", "user_log", "work_log", "work_log_row", "interruptions", "pause_calendar"}
    assert {n for s, n in first if s == "view"} == {"worker_roster", "time_by_reason", "production_detail", "daily_timesheet"}
    second = {(r.step, r.name): r.n_rows for r in refresh.nightly_refresh(spark, sf0001, dest=dest, as_of="2026-12-31T22:00:00").collect()}
    direct = loads.incremental_load_work_log(spark, sf0001).count()
    assert second[("table", "work_log")] == direct
    assert spark.table("gold_layer.daily_timesheet").count() == second[("view", "daily_timesheet")]


def test_bad_value_fails_the_load(spark):
    # Made-up message with a key that does not cast to an integer.
    msgs = spark.createDataFrame(
        [('{"pk": "abc"}', "t", 0, 0, None, dt.datetime(2024, 3, 3), dt.datetime(2024, 3, 3))], ENVELOPE_SCHEMA
    )
    with pytest.raises(Exception, match="cannot cast"):
        loads.current_state(msgs, USERS).collect()
