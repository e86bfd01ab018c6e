import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loomline.entities import ENVELOPE_SCHEMA, WORK_LOG_ROW, entity
from loomline.plans import loads, reports
from loomline.sources.tables import CurrentTables
from loomline.streaming import boards, boards_sql, upsert
from tests.oracle import assert_same, normalised


def split_landing(spark, source_dir, name, parts, folder):
    """Write an entity's landing table as ``parts`` files; returns their paths in arrival order."""
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{source_dir}/landing_{name}.parquet")
    staging = tempfile.mkdtemp(prefix="staging-")
    df.repartition(parts).write.parquet(f"{staging}/x")
    files = sorted(f for f in os.listdir(f"{staging}/x") if f.endswith(".parquet"))
    os.makedirs(f"{folder}/landing_{name}.parquet", exist_ok=True)
    return [(f"{staging}/x/{f}", f"{folder}/landing_{name}.parquet/{i:03d}-{f}") for i, f in enumerate(files)]


@pytest.mark.parametrize("name", ["work_log", "interruptions", "users"])
def test_stream_with_restart_equals_full_load(spark, sf001, name):
    folder = tempfile.mkdtemp(prefix="landing-")
    files = split_landing(spark, sf001, name, 5, folder)
    root = tempfile.mkdtemp(prefix="stream-")
    store = CurrentTables(spark, f"{root}/tables")
    # First arrivals, then a stop; more files arrive; the stream restarts from its checkpoint.
    for src, dst in files[:2]:
        os.link(src, dst)
    upsert.run_stream_upsert(spark, folder, name, store, f"{root}/cp", max_files_per_trigger=1).awaitTermination()
    for src, dst in files[2:]:
        os.link(src, dst)
    upsert.run_stream_upsert(spark, folder, name, store, f"{root}/cp", max_files_per_trigger=1).awaitTermination()
    streamed = store.current(name)
    assert normalised(streamed.collect()) == normalised(loads.load_entity(spark, sf001, name).collect())
    assert store.runs(name).count() == len(files)


def test_replayed_and_reordered_batches_change_nothing(spark, sf001):
    ent = entity("work_log")
    landing = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{sf001}/landing_work_log.parquet")
    early = landing.where(F.col("kafka_inserttime") < F.lit("2026-11-15"))
    late = landing.where(F.col("kafka_inserttime") >= F.lit("2026-11-15"))
    store = CurrentTables(spark, tempfile.mkdtemp(prefix="replay-"))
    writer = upsert.CurrentStateWriter(store, ent)
    writer(late, 0)
    writer(early, 1)
    writer(early, 1)
    got = store.current("work_log")
    assert normalised(got.collect()) == normalised(loads.load_entity(spark, sf001, "work_log").collect())
    assert store.runs("work_log").count() == 2


def test_new_checkpoint_starts_its_own_versions(spark, sf0001):
    """A second stream into the same table merges its batches though their numbers were used before."""
    store = CurrentTables(spark, tempfile.mkdtemp(prefix="streams-"))
    for _ in range(2):
        checkpoint = tempfile.mkdtemp(prefix="checkpoint-")
        upsert.run_stream_upsert(spark, sf0001, "users", store, checkpoint).awaitTermination()
    assert store.runs("users").count() == 2
    assert store.runs("users").select("version").distinct().count() == 2


def test_replay_reports_the_rows_it_replaced(spark, sf0001):
    """After a crash between commit and board update the replay names the old rows again."""
    ent = entity("work_log")
    landing = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{sf0001}/landing_work_log.parquet")
    early, late = landing.where("kafka_inserttime < '2026-11-15'"), landing.where("kafka_inserttime >= '2026-11-15'")
    seen = []
    writer = upsert.CurrentStateWriter(
        CurrentTables(spark, tempfile.mkdtemp(prefix="replay-")), ent, lambda current, number, changed: seen.append(normalised(changed.collect()))
    )
    writer(early, 0)
    writer(late, 1)
    writer(late, 1)
    assert seen[1] == seen[2] and len(seen[1]) > 0


def test_stream_upsert_query(spark, sf0001):
    got = upsert.stream_upsert_pause_calendar(spark, sf0001)
    assert normalised(got.collect()) == normalised(loads.load_pause_calendar(spark, sf0001).collect())


def test_stream_time_by_reason_equals_batch(spark, sf0001):
    got = boards.stream_time_by_reason(spark, sf0001)
    assert normalised(got.collect()) == normalised(reports.time_by_reason(spark, sf0001).collect())


def test_boards_from_stream(spark, sf0001):
    work_log = loads.load_work_log(spark, sf0001)
    assert normalised(boards.stream_open_operations(spark, sf0001).collect()) == normalised(
        boards.open_operations_board(work_log).collect()
    )

BOARDS = [
    (boards.stream_open_operations, boards_sql.STREAM_OPEN_OPERATIONS_SQL),
    (boards.stream_pieces_by_hour, boards_sql.STREAM_PIECES_BY_HOUR_SQL),
    (boards.stream_workstation_sessions, boards_sql.STREAM_WORKSTATION_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", BOARDS, ids=[j.__name__ for j, _ in BOARDS])
def test_board_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", BOARDS, ids=[j.__name__ for j, _ in BOARDS])
def test_board_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_hourly_updates_rebuild_the_board(spark, sf001):
    """Applying each micro-batch's hour slices in order gives the board of the final state."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for src, dst in split_landing(spark, sf001, "work_log_row", 4, folder):
        os.link(src, dst)
    root = tempfile.mkdtemp(prefix="hours-")
    store = CurrentTables(spark, f"{root}/tables")
    updates = []

    def collect(current, batch_id, changed):
        updates.append(boards.pieces_by_hour_update(current, changed).collect())

    upsert.run_stream_upsert(
        spark, folder, "work_log_row", store, f"{root}/cp", max_files_per_trigger=1, after_commit=collect
    ).awaitTermination()
    assert len(updates) == 4
    board = {}
    for rows in updates:
        hours = {r.hour_start for r in rows}
        board = {k: v for k, v in board.items() if k[0] not in hours}
        board.update({(r.hour_start, r.productcode_code): (r.n_rows, r.n_pieces) for r in rows if r.n_rows > 0})
    final = boards.pieces_by_hour_board(loads.load_work_log_row(spark, sf001)).collect()
    expected = {(r.hour_start, r.productcode_code): (r.n_rows, r.n_pieces) for r in final}
    assert board == expected


def test_hourly_update_clears_an_emptied_hour(spark):
    # Made-up rows: garment 1 moves from 08:00 to 09:00 in the new state.
    old = spark.createDataFrame([(dt.datetime(2026, 10, 1, 8, 5), 1, "COMPLETED", "P1")], "creationdate_tstamp timestamp, pk long, status_type string, productcode_code string")
    cols = WORK_LOG_ROW.columns
    def full(df):
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t.dataType).alias(c) for c, t in zip(cols, WORK_LOG_ROW.schema.fields)])
    new_state = full(old.withColumn("creationdate_tstamp", F.lit(dt.datetime(2026, 10, 1, 9, 5))))
    changed = full(old).unionByName(new_state)
    rows = {(r.hour_start.hour, r.productcode_code, r.n_rows) for r in boards.pieces_by_hour_update(new_state, changed).collect()}
    assert rows == {(8, None, 0), (9, "P1", 1)}


def test_open_operations_update_clears_finished_workers(spark):
    # Made-up logs: worker 7 had one running log, which the new state completes.
    cols = entity("work_log").schema
    def full(rows):
        df = spark.createDataFrame(rows, "pk long, userpk_code long, status_type string, startdate_tstamp timestamp")
        return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in cols.fields])
    t = dt.datetime(2026, 10, 1, 8)
    new_state = full([(1, 7, "COMPLETED", t), (2, 8, "RUNNING", t)])
    changed = full([(1, 7, "RUNNING", t), (1, 7, "COMPLETED", t), (2, 8, "RUNNING", t)])
    got = {(r.userpk_code, r.n_running) for r in boards.open_operations_update(new_state, changed).collect()}
    assert got == {(7, 0), (8, 1)}


def test_session_updates_rebuild_the_board(spark, sf001):
    """Replacing each touched worker's sessions, batch after batch, gives the sessions of the final state."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for src, dst in split_landing(spark, sf001, "user_log", 3, folder):
        os.link(src, dst)
    root = tempfile.mkdtemp(prefix="sessions-")
    store = CurrentTables(spark, f"{root}/tables")
    board = {}

    def apply(current, batch_id, changed):
        rows = boards.workstation_sessions_update(current, changed).collect()
        touched = {r.user_pk for r in rows}
        for key in [k for k in board if k[0] in touched]:
            del board[key]
        board.update({(r.user_pk, r.session_start): (r.session_end, r.n_actions, r.n_stations) for r in rows if r.n_actions > 0})

    upsert.run_stream_upsert(
        spark, folder, "user_log", store, f"{root}/cp", max_files_per_trigger=1, after_commit=apply
    ).awaitTermination()
    final = boards.workstation_sessions_board(loads.load_user_log(spark, sf001)).collect()
    assert board == {(r.user_pk, r.session_start): (r.session_end, r.n_actions, r.n_stations) for r in final}


STREAM_QUERIES = [
    (upsert.stream_upsert_users, loads.load_users),
    (upsert.stream_upsert_user_log, loads.load_user_log),
    (upsert.stream_upsert_work_log, loads.load_work_log),
    (upsert.stream_upsert_work_log_row, loads.load_work_log_row),
    (upsert.stream_upsert_interruptions, loads.load_interruptions),
    (upsert.stream_upsert_pause_calendar, loads.load_pause_calendar),
]


@pytest.mark.parametrize("stream,batch", STREAM_QUERIES, ids=[s.__name__ for s, _ in STREAM_QUERIES])
def test_stream_upsert_equals_full_load_on_odd_rows(spark, odd, stream, batch):
    assert normalised(stream(spark, odd).collect()) == normalised(batch(spark, odd).collect())
