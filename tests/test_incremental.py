import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from loomline.entities import USERS
from loomline.entities import entity
from loomline.plans import loads, loads_sql
from loomline.sources.tables import CurrentTables, day_folders
from tests.oracle import assert_same, normalised

INCREMENTAL = [
    (loads.incremental_load_users, loads_sql.INCREMENTAL_LOAD_USERS_SQL),
    (loads.incremental_load_user_log, loads_sql.INCREMENTAL_LOAD_USER_LOG_SQL),
    (loads.incremental_load_work_log, loads_sql.INCREMENTAL_LOAD_WORK_LOG_SQL),
    (loads.incremental_load_work_log_row, loads_sql.INCREMENTAL_LOAD_WORK_LOG_ROW_SQL),
    (loads.incremental_load_interruptions, loads_sql.INCREMENTAL_LOAD_INTERRUPTIONS_SQL),
    (loads.incremental_load_pause_calendar, loads_sql.INCREMENTAL_LOAD_PAUSE_CALENDAR_SQL),
    (loads.nightly_load_sequence_work_log, loads_sql.NIGHTLY_LOAD_SEQUENCE_WORK_LOG_SQL),
    (loads.incremental_gap_work_log, loads_sql.INCREMENTAL_GAP_WORK_LOG_SQL),
    (loads.late_message_backfill, loads_sql.LATE_MESSAGE_BACKFILL_SQL),
]


@pytest.mark.parametrize("job,sql", INCREMENTAL, ids=[j.__name__ for j, _ in INCREMENTAL])
def test_incremental_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", INCREMENTAL[6:], ids=[j.__name__ for j, _ in INCREMENTAL[6:]])
def test_history_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_replay_equals_night_by_night_runs(spark, sf0001):
    """The one-pass replay equals committing one version per night, with a stop and restart midway."""
    root = tempfile.mkdtemp(prefix="nightly-")
    store = CurrentTables(spark, root)
    first, middle, last = dt.datetime(2026, 12, 20, 22), dt.datetime(2026, 12, 24, 22), dt.datetime(2026, 12, 29, 22)
    loads.run_nightly(spark, sf0001, store, "work_log", first_run=first, last_run=middle)
    stepped = loads.run_nightly(spark, sf0001, store, "work_log", first_run=first, last_run=last)
    replayed = loads.replay_nightly(
        loads.landing_scan(spark, sf0001, loads.entity("work_log")), loads.entity("work_log"), first, last
    )
    assert normalised(stepped.collect()) == normalised(replayed.collect())
    logged = [r.as_of for r in store.runs("work_log").orderBy("as_of").collect()]
    assert logged == [first + dt.timedelta(days=i) for i in range(10)]


# ------------------------------------------------------- the load sequence by hand


def message(pk, inserted, partition="same", name="x"):
    payload = None if pk is False else ('{"name": "%s"}' % name if pk is None else '{"pk": %d, "name": "%s"}' % (pk, name))
    part = dt.datetime(inserted.year, inserted.month, inserted.day) if partition == "same" else partition
    return (payload, "users", 0, 0, None, inserted, part)


@pytest.fixture(scope="module")
def sequence(spark):
    m = dt.datetime
    msgs = [
        message(1, m(2024, 3, 3, 10), name="a"),
        message(1, m(2024, 3, 3, 11), name="b"),
        message(2, m(2024, 3, 3, 12), name="c"),
        message(None, m(2024, 3, 3, 13), name="d"),
        message(3, m(2024, 3, 3, 23), name="e"),
        message(1, m(2024, 3, 4, 9), name="f"),
        message(None, m(2024, 3, 4, 10), name="g"),
        message(4, m(2024, 3, 4, 21, 59), partition=None, name="h"),
    ]
    from loomline.entities import ENVELOPE_SCHEMA

    return spark.createDataFrame(msgs, ENVELOPE_SCHEMA)


def names(df):
    return sorted(r.name_ for r in df.collect())


def test_load_sequence(sequence):
    run1 = loads.current_state(sequence, USERS, dt.datetime(2024, 3, 3, 22))
    assert names(run1) == ["b", "c", "d"]
    run2 = loads.incremental_refresh(run1, sequence, USERS, dt.datetime(2024, 3, 4, 22))
    assert names(run2) == ["c", "d", "f", "g"]
    again = loads.incremental_refresh(run2, sequence, USERS, dt.datetime(2024, 3, 4, 22))
    assert names(again) == ["c", "d", "f", "g", "g"]
    wide = loads.incremental_refresh(run1, sequence, USERS, dt.datetime(2024, 3, 4, 22), lookback_days=2)
    assert names(wide) == ["c", "d", "e", "f", "g"]
    rebuild = loads.current_state(sequence, USERS, dt.datetime(2024, 3, 4, 22))
    assert names(rebuild) == ["c", "e", "f", "g"]


def test_older_batch_row_replaces_newer_target_row(spark, sequence):
    target = loads.current_state(sequence, USERS).where(F.col("pk") == 1)
    older = loads.current_state(sequence, USERS, dt.datetime(2024, 3, 3, 22)).where(F.col("pk") == 1)
    merged = loads.merge_upsert(target, older)
    assert names(merged) == ["b"]


def test_tie_on_inserttime_goes_to_greater_values(spark):
    from loomline.entities import ENVELOPE_SCHEMA

    t0 = dt.datetime(2024, 3, 3, 10)
    msgs = [message(7, t0, name="Anna"), message(7, t0, name="Bruno"), message(7, t0, name="Anna")]
    df = loads.current_state(spark.createDataFrame(msgs, ENVELOPE_SCHEMA), USERS)
    assert names(df) == ["Bruno"]


def test_moved_key_leaves_old_partition(spark, sequence):
    root = tempfile.mkdtemp(prefix="moved-")
    store = CurrentTables(spark, root)
    run1 = loads.current_state(sequence, USERS, dt.datetime(2024, 3, 3, 22))
    store.commit(run1, "users", dt.datetime(2024, 3, 3, 22), "full")
    run2 = loads.incremental_refresh(store.current("users"), sequence, USERS, dt.datetime(2024, 3, 4, 22))
    store.commit(run2, "users", dt.datetime(2024, 3, 4, 22), "incremental")
    current = store.current("users")
    by_day = {(r.pk, r.partitiontime.date()) for r in current.where(F.col("pk") == 1).collect()}
    assert by_day == {(1, dt.date(2024, 3, 4))}


def test_backfill_rewrites_only_changed_days(spark, sf001):
    store = CurrentTables(spark, tempfile.mkdtemp(prefix="backfill-"))
    first = dt.datetime(2026, 12, 15, 22)
    loads.run_nightly(spark, sf001, store, "work_log", first_run=first, last_run=dt.datetime(2026, 12, 19, 22))
    before = day_folders(store.current("work_log"))
    stored = loads.run_backfill(spark, sf001, store, "work_log", "2026-12-20", "2026-12-24")
    expected = loads.late_message_backfill(spark, sf001, first_run=first)
    assert normalised(stored.collect()) == normalised(expected.collect())
    after = day_folders(store.current("work_log"))
    rewritten = {day for day in after if after[day] != before.get(day)}
    assert rewritten and len(rewritten) < len(after) / 2
    assert {day_folders(store.previous("work_log"))[day] for day in before} == set(before.values())


def test_backfill_after_later_runs_takes_effect(spark, sf0001):
    """A backfill of past days changes the table even though later runs are logged, and keeps the schedule."""
    name, ent = "work_log", entity("work_log")
    store = CurrentTables(spark, tempfile.mkdtemp(prefix="backfill-"))
    late = dt.datetime(2026, 12, 30, 22)
    store.commit(spark.createDataFrame([], ent.schema), name, late, "full")
    stored = loads.run_backfill(spark, sf0001, store, name, "2026-12-20", "2026-12-24")
    assert stored.count() > 0
    assert store.last_run(name, ("full", "incremental"))["as_of"] == late
    assert normalised(store.current(name).collect()) == normalised(stored.collect())


def test_day_partitioned_landing_prunes_folders(spark, sf001):
    """A landing area stored in day folders gives the same run and reads only the window's folders."""
    from loomline.entities import ENVELOPE_SCHEMA

    folder = tempfile.mkdtemp(prefix="landing-days-")
    src = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{sf001}/landing_work_log.parquet")
    src.withColumn("partition_date", F.to_date("_partitiontime")).write.partitionBy("partition_date").parquet(
        f"{folder}/landing_work_log.parquet"
    )
    got = loads.incremental_load_work_log(spark, folder)
    want = loads.incremental_load_work_log(spark, sf001)
    assert normalised(got.collect()) == normalised(want.collect())
    ent = loads.entity("work_log")
    batch = loads.incremental_batch(loads.landing_scan(spark, folder, ent), ent, loads.THIS_RUN)
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_date" in plan and "partition_date#" in plan


def test_stopped_backfill_started_again_ends_the_same(spark, odd, tmp_path, monkeypatch):
    whole = loads.partition_rewrite_backfill(spark, odd).collect()
    days = {r.partition_day for r in whole if r.rewritten}
    assert days and len(days) < len(whole)

    dest, swap = str(tmp_path / "table"), CurrentTables._swap

    def die(self, table, schema, folder, held, run):
        if run[4] == "backfill":
            raise RuntimeError("died before the new table was in place")
        swap(self, table, schema, folder, held, run)

    monkeypatch.setattr(CurrentTables, "_swap", die)
    with pytest.raises(RuntimeError):
        loads.partition_rewrite_backfill(spark, odd, dest=dest)
    monkeypatch.undo()
    for _ in range(2):
        assert sorted(map(str, loads.partition_rewrite_backfill(spark, odd, dest=dest).collect())) == sorted(map(str, whole))
