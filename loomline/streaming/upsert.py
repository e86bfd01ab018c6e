"""Keep current-state tables up to date as landing files arrive.

The landing folder is read as a file stream with the declared envelope
schema.  Each micro-batch is extracted like a full load, reduced to its latest
message per key, and upserted so that, per key, the latest message across the
table and the batch wins.  That makes a replayed or reordered micro-batch a
no-op, never lets an older message overwrite a newer one, and keeps late
messages (no watermark drops them).  After every micro-batch the day
partitions it changes are committed as a new version named by the stream's own
id and the batch id, so a replay after a crash finds its version already logged
and skips it, while a stream with a new checkpoint starts its own versions;
progress lives in the streaming checkpoint, so a restarted query continues
where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.entities import ENVELOPE_SCHEMA, Entity, entity
from loomline.operators.changelog import extract, latest_per_key
from loomline.plans.loads import merge_into_store
from loomline.session import new_work_dir, use_utc
from loomline.sources.landing import landing_path
from loomline.sources.tables import CurrentTables


def landing_stream(
    spark: SparkSession, landing_dir: str, ent: Entity, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The entity's landing files as a stream (a single file or a folder of arriving files)."""
    use_utc(spark)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path(landing_dir, ent) + "*")


def batch_state(messages: DataFrame, ent: Entity) -> DataFrame:
    """One micro-batch reduced to its latest message per key (NULL landing days ignored)."""
    return latest_per_key(extract(messages.where(F.col("_partitiontime").isNotNull()), ent))


class CurrentStateWriter:
    """``foreachBatch`` sink that upserts each micro-batch into a versioned table.

    ``after_commit`` (optional) receives the new current table, the batch id
    and the changed rows (the batch's rows and the rows they replaced), for
    boards derived from the table.  On a replay of an already committed batch
    the replaced rows come from the version before it, so a board that a crash
    left behind is corrected.  ``checkpoint`` is the stream's checkpoint folder,
    whose id names the versions.
    """

    def __init__(
        self,
        store: CurrentTables,
        ent: Entity,
        after_commit: Callable[[DataFrame, int, DataFrame], None] | None = None,
        checkpoint: str | None = None,
    ):
        self.store = store
        self.ent = ent
        self.after_commit = after_commit
        self.checkpoint = checkpoint

    @cached_property
    def stream_id(self) -> str:
        """The id that Spark gave the stream when its checkpoint was new."""
        if self.checkpoint is None:
            return "stream"
        return self.store.spark.read.json(f"{self.checkpoint}/metadata").first()["id"]

    def replaced(self, batch: DataFrame) -> DataFrame:
        """The rows of the batch's keys as they stood before the last run."""
        before = self.store.previous(self.ent.name)
        if before is None:
            return batch.limit(0)
        keys = batch.select(F.col("pk").alias("_key")).distinct()
        return before.join(keys, F.col("pk").eqNullSafe(F.col("_key")), "left_semi")

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        version = f"{self.stream_id}-batch-{batch_id:010d}"
        batch = batch_state(messages, self.ent).select(*self.ent.columns)
        if self.store.committed(self.ent.name, version):
            changed = batch.unionByName(self.replaced(batch))
        else:
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            changed = merge_into_store(self.store, self.ent, batch, now, "stream", version=version, latest_wins=True)
        if self.after_commit is not None:
            self.after_commit(self.store.current(self.ent.name), batch_id, changed)


def run_stream_upsert(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    store: CurrentTables,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    after_commit: Callable[[DataFrame, int, DataFrame], None] | None = None,
):
    """Start the upsert stream for one entity; with ``available_now`` it stops once caught up."""
    ent = entity(name)
    writer = CurrentStateWriter(store, ent, after_commit, checkpoint)
    query = (
        landing_stream(spark, landing_dir, ent, max_files_per_trigger)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .queryName(f"upsert_{name}_{checkpoint.rsplit('-', 1)[-1]}")
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def stream_upsert(spark: SparkSession, landing_dir: str, name: str, dest: str | None = None) -> DataFrame:
    """Bring one entity's current-state table up to date from its landing files and return it."""
    root = dest or new_work_dir(spark, f"stream-{name}")
    store = CurrentTables(spark, f"{root}/tables")
    run_stream_upsert(spark, landing_dir, name, store, f"{root}/checkpoint").awaitTermination()
    current = store.current(name)
    if current is None:
        return spark.createDataFrame([], entity(name).schema)
    return current


def stream_upsert_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    return stream_upsert(spark, landing_dir, "users")


def stream_upsert_user_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    return stream_upsert(spark, landing_dir, "user_log")


def stream_upsert_work_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    return stream_upsert(spark, landing_dir, "work_log")


def stream_upsert_work_log_row(spark: SparkSession, landing_dir: str) -> DataFrame:
    return stream_upsert(spark, landing_dir, "work_log_row")


def stream_upsert_interruptions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return stream_upsert(spark, landing_dir, "interruptions")


def stream_upsert_pause_calendar(spark: SparkSession, landing_dir: str) -> DataFrame:
    return stream_upsert(spark, landing_dir, "pause_calendar")
