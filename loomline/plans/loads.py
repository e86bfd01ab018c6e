"""Current-state loads: full, incremental, point-in-time, nightly history and backfill.

A load reads one entity's landing table, keeps the messages inside its window,
extracts and casts the payload fields, keeps the latest version per ``pk`` and
(for incremental runs) merges that batch into the existing table.

Jobs (``load_users``, ``incremental_load_users`` ...) write their table through a
``CurrentTables`` and return it as stored.  Reports that only need the rows take the
lazy ``load_entity``, which writes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.entities import ENTITIES, Entity, entity
from loomline.operators.changelog import extract, latest_per_key, merge_upsert
from loomline.session import new_work_dir, use_utc
from loomline.sources.landing import (
    as_timestamp,
    day_range,
    full_load_window,
    incremental_days,
    inserted_by,
    landing_scan,
)
from loomline.sources.tables import PARTITION_COLUMN, SCHEDULED, CurrentTables, with_partition_day

# Default schedule of the nightly refresh: first run, last run and the run hour (UTC).
FIRST_RUN = dt.datetime(2026, 10, 1, 22, 0)
LAST_RUN = dt.datetime(2027, 1, 8, 22, 0)
RUN_HOUR = 22

# Defaults of a single incremental run: the previous run and this one.
PRIOR_RUN = dt.datetime(2026, 12, 30, 22, 0)
THIS_RUN = dt.datetime(2026, 12, 31, 22, 0)


# ---------------------------------------------------------------- full loads


def current_state(landing: DataFrame, ent: Entity, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Latest version per pk of every message with a landing day (inserted by ``as_of``)."""
    messages = landing.where(full_load_window() & inserted_by(as_of))
    return latest_per_key(extract(messages, ent))


def load_entity(spark: SparkSession, landing_dir: str, name: str, as_of=None) -> DataFrame:
    ent = entity(name)
    return current_state(landing_scan(spark, landing_dir, ent), ent, as_of)


def stored_load(spark: SparkSession, landing_dir: str, name: str, dest: str | None = None, as_of=None) -> DataFrame:
    """Full-load one entity into its day-partitioned table below ``dest`` and return the stored table.

    Without ``dest`` the table goes to a fresh folder below the shared work folder.
    """
    store = CurrentTables(spark, dest or new_work_dir(spark, "current-state"))
    stamp = as_timestamp(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = f"full-{uuid.uuid4().hex[:8]}"  # every load is a run of its own
    store.commit(load_entity(spark, landing_dir, name, as_of), name, stamp, "full", version)
    return store.current(name)


def load_users(spark: SparkSession, landing_dir: str, dest: str | None = None) -> DataFrame:
    """Workers: identity, plant and badge number, latest version per worker."""
    return stored_load(spark, landing_dir, "users", dest)


def load_user_log(spark: SparkSession, landing_dir: str, dest: str | None = None) -> DataFrame:
    """Workstation actions (login, scans, ...), latest version per action."""
    return stored_load(spark, landing_dir, "user_log", dest)


def load_work_log(spark: SparkSession, landing_dir: str, dest: str | None = None) -> DataFrame:
    """Operation logs: times, status, order, department and reason code."""
    return stored_load(spark, landing_dir, "work_log", dest)


def load_work_log_row(spark: SparkSession, landing_dir: str, dest: str | None = None) -> DataFrame:
    """Garment rows of each operation log."""
    return stored_load(spark, landing_dir, "work_log_row", dest)


def load_interruptions(spark: SparkSession, landing_dir: str, dest: str | None = None) -> DataFrame:
    """Breaks and stoppages with type, worker and log."""
    return stored_load(spark, landing_dir, "interruptions", dest)


def load_pause_calendar(spark: SparkSession, landing_dir: str, dest: str | None = None) -> DataFrame:
    """Scheduled breaks; clock strings stay text, validity bounds are timestamps."""
    return stored_load(spark, landing_dir, "pause_calendar", dest)


def work_log_as_of(spark: SparkSession, landing_dir: str, as_of="2026-11-15T00:00:00") -> DataFrame:
    """The work-log table as it stood at ``as_of``, rebuilt from the change log."""
    return load_entity(spark, landing_dir, "work_log", as_of=as_of)


# --------------------------------------------------------- incremental loads


def incremental_batch(landing: DataFrame, ent: Entity, as_of, lookback_days: int = 1) -> DataFrame:
    """Latest per pk of the messages inside one nightly run's window."""
    window = incremental_days(landing, as_of, lookback_days)
    return latest_per_key(extract(window.where(inserted_by(as_of)), ent))


def incremental_refresh(target: DataFrame, landing: DataFrame, ent: Entity, as_of, lookback_days: int = 1) -> DataFrame:
    """Merge one run's batch into an existing current-state table."""
    return merge_upsert(target, incremental_batch(landing, ent, as_of, lookback_days))


def incremental_load(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    prior=PRIOR_RUN,
    as_of=THIS_RUN,
    lookback_days: int = 1,
    dest: str | None = None,
) -> DataFrame:
    """One nightly run: merge its window into the stored table and return the table.

    A ``dest`` without the table first gets what the previous run (a full load
    at ``prior``) left.  Until the merge is complete, readers see the old table.
    """
    ent, store = entity(name), CurrentTables(spark, dest or new_work_dir(spark, "current-state"))
    landing = landing_scan(spark, landing_dir, ent)
    if store.last_run(name) is None:
        store.commit(current_state(landing, ent, prior), name, as_timestamp(prior), "full")
    batch = incremental_batch(landing, ent, as_of, lookback_days)
    merge_into_store(store, ent, batch, as_timestamp(as_of), "incremental")
    return store.current(name)


def incremental_load_users(spark, landing_dir, prior=PRIOR_RUN, as_of=THIS_RUN, lookback_days=1):
    return incremental_load(spark, landing_dir, "users", prior, as_of, lookback_days)


def incremental_load_user_log(spark, landing_dir, prior=PRIOR_RUN, as_of=THIS_RUN, lookback_days=1):
    return incremental_load(spark, landing_dir, "user_log", prior, as_of, lookback_days)


def incremental_load_work_log(spark, landing_dir, prior=PRIOR_RUN, as_of=THIS_RUN, lookback_days=1):
    return incremental_load(spark, landing_dir, "work_log", prior, as_of, lookback_days)


def incremental_load_work_log_row(spark, landing_dir, prior=PRIOR_RUN, as_of=THIS_RUN, lookback_days=1):
    return incremental_load(spark, landing_dir, "work_log_row", prior, as_of, lookback_days)


def incremental_load_interruptions(spark, landing_dir, prior=PRIOR_RUN, as_of=THIS_RUN, lookback_days=1):
    return incremental_load(spark, landing_dir, "interruptions", prior, as_of, lookback_days)


def incremental_load_pause_calendar(spark, landing_dir, prior=PRIOR_RUN, as_of=THIS_RUN, lookback_days=1):
    return incremental_load(spark, landing_dir, "pause_calendar", prior, as_of, lookback_days)


# --------------------------------------------------- merging into stored tables


def on_days(days: list[dt.date | None]) -> Column:
    """Rows whose partition day is one of ``days``, None standing for rows without one."""
    day = F.to_date("partitiontime")
    dated = day.isin([d for d in days if d is not None])
    return F.coalesce(dated, F.lit(None in days))


def merge_into_store(
    store: CurrentTables,
    ent: Entity,
    batch: DataFrame,
    as_of: dt.datetime,
    kind: str,
    version: str | None = None,
    latest_wins: bool = False,
) -> DataFrame:
    """Merge a batch (one row per key) into the stored table, rewriting only the days that change.

    With ``latest_wins=False`` the batch row replaces the table row and NULL
    keys are appended (the nightly merge); with ``latest_wins=True`` the later
    of the two rows per key stays, NULL key included (the streaming upsert).
    The days rewritten are those that gain or lose a row; a message delivered
    again unchanged rewrites nothing.

    Returns the changed rows: the batch rows and the previous rows of their
    keys (read from the previous, immutable folders), for consumers that
    update what depends on them.
    """
    name = ent.name
    batch = batch.select(*ent.columns)
    current = store.current(name)
    if current is None:
        store.commit(batch, name, as_of, kind, version)
        return batch
    if latest_wins:
        keys = batch.select(F.col("pk").alias("_key")).distinct()
        same_key = F.col("pk").eqNullSafe(F.col("_key"))
    else:
        keys = batch.where(F.col("pk").isNotNull()).select(F.col("pk").alias("_key")).distinct()
        same_key = F.col("pk") == F.col("_key")
    matched = current.join(keys, same_key, "left_semi")
    changed = batch.unionByName(matched)
    winners = latest_per_key(matched.unionByName(batch)) if latest_wins else batch
    copies = F.sum("_copies").alias("_copies")
    moved = (
        matched.withColumn("_copies", F.lit(-1))
        .unionByName(winners.withColumn("_copies", F.lit(1)))
        .groupBy(*ent.columns)
        .agg(copies)
        .where(F.col("_copies") != 0)
    )
    days = [r[0] for r in with_partition_day(moved).select(PARTITION_COLUMN).distinct().collect()]
    kept = store.current(name, days).join(keys, same_key, "left_anti")
    rows = kept.unionByName(winners.where(on_days(days)))
    store.commit_days(rows, days, name, as_of, kind, version)
    return changed


def run_backfill(
    spark: SparkSession,
    landing_dir: str,
    store: CurrentTables,
    name: str,
    from_day="2026-12-20",
    to_day="2026-12-24",
    run_id: str | None = None,
) -> DataFrame:
    """Re-merge the landing days ``[from_day, to_day]`` into the stored table, rewriting only changed days.

    Name a ``run_id`` to start a backfill again after a death: under the same
    name it is merged once, however often and wherever it was stopped.
    """
    ent = entity(name)
    start = dt.date.fromisoformat(str(from_day))
    end = dt.date.fromisoformat(str(to_day))
    until = dt.datetime(end.year, end.month, end.day, RUN_HOUR)
    landing = landing_scan(spark, landing_dir, ent)
    batch = latest_per_key(extract(day_range(landing, start, end).where(inserted_by(until)), ent))
    version = f"backfill-{start:%Y%m%d}-{end:%Y%m%d}-{run_id or uuid.uuid4().hex[:8]}"
    if not store.committed(name, version):
        merge_into_store(store, ent, batch, until, "backfill", version)
    return store.current(name)


# ------------------------------------------------------ nightly history replay


def first_run_day(inserttime: Column, run_hour: int) -> Column:
    """The UTC day of the first nightly run at ``run_hour`` that sees a message inserted at ``inserttime``."""
    day = F.to_date(inserttime)
    cutoff = F.to_timestamp(day) + F.make_dt_interval(F.lit(0), F.lit(run_hour))
    return F.when(inserttime <= cutoff, day).otherwise(F.date_add(day, 1))


def replay_nightly(
    landing: DataFrame,
    ent: Entity,
    first_run=FIRST_RUN,
    last_run=LAST_RUN,
    lookback_days: int = 1,
) -> DataFrame:
    """The table a nightly schedule holds after its last run, computed in one pass.

    The schedule is a full load at ``first_run`` followed by one incremental
    run per day at the same hour up to ``last_run``.  Run ``D`` sees a message
    when it was inserted by ``D``'s run time and its landing day is later than
    ``D - lookback_days``; so each message is inside the window of a contiguous
    range of nights ``[lo, hi]``.  Since a batch row always replaces the table
    row, a key ends up holding the latest of its messages seen by the last
    night that saw any of them, or the first run's row if no night did.  A
    NULL key never matches, so every run that sees NULL-key messages adds one
    more row.  This gives the same table as running the nights one after
    another (``run_nightly``) without 100 sequential jobs.
    """
    first_run, last_run = as_timestamp(first_run), as_timestamp(last_run)
    run_hour = first_run.hour
    first_night = first_run.date() + dt.timedelta(days=1)
    last_night = last_run.date()

    msgs = (
        extract(landing.where(full_load_window()), ent)
        .withColumn("_lo", F.greatest(first_run_day(F.col("inserttime_tstamp"), run_hour), F.lit(first_night)))
        .withColumn("_hi", F.least(F.date_add(F.to_date("partitiontime"), lookback_days - 1), F.lit(last_night)))
        .withColumn("_seen", F.col("_lo") <= F.col("_hi"))
        .withColumn("_in_first", F.col("inserttime_tstamp") <= F.lit(first_run))
    )
    columns = ent.columns

    # The last night that saw any message of a key decides; keys that no night saw keep the first run's row.
    night = F.when(F.col("_seen"), F.col("_hi")).alias("_night")
    rest = [c for c in columns if c not in ("pk", "inserttime_tstamp")]
    keyed = msgs.where(F.col("pk").isNotNull() & (F.col("_seen") | F.col("_in_first")))
    keyed_rows = latest_per_key(keyed.select("pk", night, "inserttime_tstamp", *rest), order="_night").select(*columns)

    nulls = msgs.where(F.col("pk").isNull())
    per_night = nulls.where("_seen").select(
        F.explode(F.sequence("_lo", "_hi")).alias("_run"), *columns
    )
    first = nulls.where("_in_first").select(F.lit(first_run.date()).alias("_run"), *columns)
    null_rows = latest_per_key(per_night.unionByName(first), key="_run").select(*columns)
    return keyed_rows.unionByName(null_rows)


def catch_up(
    spark: SparkSession,
    landing_dir: str,
    store: CurrentTables,
    name: str,
    first_run=FIRST_RUN,
    last_run=LAST_RUN,
) -> DataFrame:
    """Bring a stored table to where the nightly schedule stands after ``last_run``.

    A new table is built in one pass over the log, whatever the number of nights.
    A table that the schedule has already written goes on from its last run.
    """
    ent = entity(name)
    if store.last_run(name, SCHEDULED) is None:
        table = replay_nightly(landing_scan(spark, landing_dir, ent), ent, first_run, last_run)
        store.commit(table, name, as_timestamp(last_run), "incremental")
    return run_nightly(spark, landing_dir, store, name, first_run, last_run)


def nightly_load_sequence_work_log(spark: SparkSession, landing_dir: str, dest: str | None = None) -> DataFrame:
    """The work-log table the nightly 22:00 schedule holds after its last run, as stored."""
    return catch_up(spark, landing_dir, CurrentTables(spark, dest or new_work_dir(spark, "nightly")), "work_log")


def run_nightly(
    spark: SparkSession,
    landing_dir: str,
    store: CurrentTables,
    name: str,
    first_run=FIRST_RUN,
    last_run=LAST_RUN,
    lookback_days: int = 1,
) -> DataFrame:
    """Run the nightly schedule for one entity, one committed version per night.

    Each run merges its batch into the version the previous run committed,
    rewriting only the day partitions that change, and logs a run-log entry
    holding its ``as_of``.  After a stop it resumes at the night after the last
    scheduled run; backfills and streams in between do not shift the schedule.
    """
    ent = entity(name)
    landing = landing_scan(spark, landing_dir, ent)
    first_run, last_run = as_timestamp(first_run), as_timestamp(last_run)
    last = store.last_run(name, SCHEDULED)
    if last is None:
        store.commit(current_state(landing, ent, first_run), name, first_run, "full")
        done = first_run
    else:
        done = last["as_of"]
    as_of = done + dt.timedelta(days=1)
    while as_of <= last_run:
        merge_into_store(store, ent, incremental_batch(landing, ent, as_of, lookback_days), as_of, "incremental")
        as_of += dt.timedelta(days=1)
    return store.current(name)


def incremental_gap_work_log(spark: SparkSession, landing_dir: str, as_of=LAST_RUN) -> DataFrame:
    """Work logs whose nightly-maintained row differs from a full rebuild at the last run."""
    ent = entity("work_log")
    landing = landing_scan(spark, landing_dir, ent)
    nightly = replay_nightly(landing, ent, last_run=as_of).where(F.col("pk").isNotNull())
    full = current_state(landing, ent, as_of).where(F.col("pk").isNotNull())
    n = nightly.select(*[F.col(c).alias(f"n_{c}") for c in ent.columns]).withColumn("_n", F.lit(True))
    f = full.select(*[F.col(c).alias(f"f_{c}") for c in ent.columns]).withColumn("_f", F.lit(True))
    both = n.join(f, F.col("n_pk") == F.col("f_pk"), "full_outer")
    same = F.lit(True)
    for c in ent.columns:
        same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"f_{c}"))
    in_n = F.coalesce(F.col("_n"), F.lit(False))
    in_f = F.coalesce(F.col("_f"), F.lit(False))
    return both.where(~(in_n & in_f & same)).select(
        F.coalesce("n_pk", "f_pk").alias("pk"),
        in_n.alias("in_nightly"),
        in_f.alias("in_full"),
        F.col("n_inserttime_tstamp").alias("nightly_inserttime"),
        F.col("f_inserttime_tstamp").alias("full_inserttime"),
    )


def backfilled_store(
    spark: SparkSession, landing_dir: str, from_day, to_day, first_run=FIRST_RUN, dest: str | None = None
) -> CurrentTables:
    """A store whose work-log table was nightly kept until ``from_day`` and then backfilled to ``to_day``."""
    store = CurrentTables(spark, dest or new_work_dir(spark, "backfill"))
    start = dt.date.fromisoformat(str(from_day))
    prior_run = dt.datetime(start.year, start.month, start.day, RUN_HOUR) - dt.timedelta(days=1)
    if store.last_run("work_log") is None:
        catch_up(spark, landing_dir, store, "work_log", first_run, prior_run)
    run_backfill(spark, landing_dir, store, "work_log", from_day, to_day, run_id="outage")
    return store


def late_message_backfill(
    spark: SparkSession,
    landing_dir: str,
    from_day="2026-12-20",
    to_day="2026-12-24",
    first_run=FIRST_RUN,
    dest: str | None = None,
) -> DataFrame:
    """Re-merge the landing days ``[from_day, to_day]`` after an outage, without a full rebuild.

    The prior state is the nightly table as of the run before ``from_day``; the
    batch is every message landed on those days and inserted by ``to_day``'s
    run, reduced per key and merged as a nightly run would.
    """
    store = backfilled_store(spark, landing_dir, from_day, to_day, first_run, dest)
    return store.current("work_log")


def partition_rewrite_backfill(
    spark: SparkSession,
    landing_dir: str,
    from_day="2026-12-20",
    to_day="2026-12-24",
    first_run=FIRST_RUN,
    dest: str | None = None,
) -> DataFrame:
    """What a backfill does to each day partition: rows before, after, removed and added.

    A stopped job is started again with the same ``dest``: the table stays whole
    at every moment and ends the same, without a row lost or doubled.
    """
    store = backfilled_store(spark, landing_dir, from_day, to_day, first_run, dest)
    return partition_changes(store.previous("work_log"), store.current("work_log"))


def partition_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per partition day of two versions of a table, the rows that only one of them holds, copies counted."""
    rows = (
        before.withColumns({"_before": F.lit(1), "_after": F.lit(0)})
        .unionByName(after.withColumns({"_before": F.lit(0), "_after": F.lit(1)}))
        .groupBy(*before.columns)
        .agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    )
    none, more = F.lit(0).cast("long"), F.col("_after") - F.col("_before")
    return (
        rows.groupBy(F.to_date("partitiontime").alias("partition_day"))
        .agg(
            F.sum("_before").alias("rows_before"),
            F.sum("_after").alias("rows_after"),
            F.sum(F.greatest(-more, none)).alias("rows_removed"),
            F.sum(F.greatest(more, none)).alias("rows_added"),
        )
        .withColumn("rewritten", (F.col("rows_removed") > 0) | (F.col("rows_added") > 0))
    )


# ----------------------------------------------------------- writing loads


def run_full_loads(spark: SparkSession, landing_dir: str, store: CurrentTables, as_of=None) -> None:
    """Full-load all six entities into ``store``; each commits independently.

    A failing entity does not touch the tables the others wrote (nor its own
    previous version); the first error is raised after the other loads ran.
    """
    use_utc(spark)
    stamp = as_timestamp(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    errors = []
    for name in ENTITIES:
        try:
            store.commit(load_entity(spark, landing_dir, name, as_of), name, stamp, "full")
        except Exception as exc:  # keep loading the other entities
            errors.append((name, exc))
    if errors:
        name, exc = errors[0]
        raise RuntimeError(f"full load of {name} failed") from exc


def load_all_current_state(spark: SparkSession, landing_dir: str, dest: str | None = None) -> DataFrame:
    """Run the six full loads, write them, and report per entity what was written."""
    store = CurrentTables(spark, dest or new_work_dir(spark, "current-state"))
    run_full_loads(spark, landing_dir, store)
    reports = []
    for name, ent in ENTITIES.items():
        rows = store.current(name).select(F.lit(False).alias("_msg"), "pk", "inserttime_tstamp")
        messages = landing_scan(spark, landing_dir, ent).select(
            F.lit(True).alias("_msg"),
            F.lit(None).cast("bigint").alias("pk"),
            F.lit(None).cast("timestamp").alias("inserttime_tstamp"),
        )
        written = ~F.col("_msg")
        reports.append(
            rows.unionByName(messages).agg(
                F.lit(name).alias("entity"),
                F.count(F.when(F.col("_msg"), 1)).alias("n_messages"),
                F.count(F.when(written, 1)).alias("n_rows"),
                F.count(F.when(written & F.col("pk").isNull(), 1)).alias("n_null_pk"),
                F.max(F.when(written, F.col("inserttime_tstamp"))).alias("max_inserttime"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
