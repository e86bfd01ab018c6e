"""Landing tables: one per message topic, read with a declared envelope schema.

A landing folder holds ``landing_<entity>.parquet`` for each entity (a file or a
folder of files, optionally partitioned by landing day).  Every read declares
the envelope schema, so nothing is inferred and a drifting writer cannot change
column types under the loads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.entities import ENVELOPE_SCHEMA, Entity
from loomline.session import use_utc


Landing = str | Mapping[str, str]

LANDING_TASKS = "spark.loomline.landing.tasks"


def landing_path(landing: Landing, ent: Entity) -> str:
    """Where an entity's landing table is: below one folder, or as a mapping from entity names says.

    A mapped location without a slash is a table of the catalog.
    """
    if isinstance(landing, str):
        return f"{landing.rstrip('/')}/{ent.landing_table}.parquet"
    return landing[ent.name]


def landing_scan(spark: SparkSession, landing: Landing, ent: Entity) -> DataFrame:
    """All envelope rows of one entity's landing table."""
    use_utc(spark)
    path = landing_path(landing, ent)
    if "/" not in path:
        return spark.table(path).select(*ENVELOPE_SCHEMA.names)
    return spread_rows(spark.read.schema(ENVELOPE_SCHEMA).parquet(path))


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal the rows over as many tasks as the setting ``spark.loomline.landing.tasks`` says, if it is set.

    Payloads are parsed in the scan's tasks.  A landing table of a few files, each one row
    group, is then parsed in as few tasks; dealing its rows out first costs a shuffle and
    uses all cores.  Large landing areas split well by themselves and need no setting.
    """
    tasks = df.sparkSession.conf.get(LANDING_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A UTC instant from a datetime, a date (midnight) or ISO text."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return as_timestamp(dt.datetime.fromisoformat(str(value).replace("Z", "+00:00")))


def inserted_by(as_of: dt.datetime | str | None) -> Column:
    """Messages the bus had delivered by ``as_of`` (all when None)."""
    if as_of is None:
        return F.lit(True)
    return F.col("kafka_inserttime") <= F.lit(as_timestamp(as_of))


def full_load_window() -> Column:
    """A full load reads every partition with a landing day; NULL partitions are ignored."""
    return F.col("_partitiontime").isNotNull()


LANDING_DAY = "partition_date"


def landing_days(landing: DataFrame, first_day: dt.date | None, last_day: dt.date | None = None) -> DataFrame:
    """Messages whose UTC landing day lies in ``[first_day, last_day]`` (either end open).

    The bound is put on the raw ``_partitiontime`` (pushed to Parquet row-group
    statistics) and, when the landing area is stored in ``partition_date=``
    day folders, on that column too, so folders outside the window are never
    listed or opened.  Messages without a landing day never pass.
    """
    cond = F.col("_partitiontime").isNotNull()
    if first_day is not None:
        cond = cond & (F.col("_partitiontime") >= F.lit(as_timestamp(first_day)))
    if last_day is not None:
        cond = cond & (F.col("_partitiontime") < F.lit(as_timestamp(last_day + dt.timedelta(days=1))))
    if LANDING_DAY in landing.columns:
        if first_day is not None:
            cond = cond & (F.col(LANDING_DAY) >= F.lit(first_day))
        if last_day is not None:
            cond = cond & (F.col(LANDING_DAY) <= F.lit(last_day))
    return landing.where(cond)


def incremental_days(landing: DataFrame, as_of: dt.datetime | str, lookback_days: int = 1) -> DataFrame:
    """Partitions whose UTC landing day is later than ``date(as_of) - lookback_days``.

    With ``lookback_days=1`` only the run's own UTC day passes: the nightly run
    sees today's partition and nothing earlier.
    """
    first = as_timestamp(as_of).date() - dt.timedelta(days=lookback_days - 1)
    return landing_days(landing, first)


def day_range(landing: DataFrame, from_day: dt.date | str, to_day: dt.date | str) -> DataFrame:
    """Partitions whose UTC landing day lies in ``[from_day, to_day]``."""
    return landing_days(landing, dt.date.fromisoformat(str(from_day)), dt.date.fromisoformat(str(to_day)))
