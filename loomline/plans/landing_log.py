"""Upkeep of the landing log: compaction, and erasure of workers' personal data.

Both write a new log beside the old one, stored by landing day, and never touch the old files.
Point the loads at the new log once it is complete; the loads read either alike.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.entities import ENTITIES, ENVELOPE_SCHEMA, entity
from loomline.functions.payload import parse_object
from loomline.operators.changelog import extract
from loomline.plans.loads import load_entity, stored_load
from loomline.session import new_work_dir
from loomline.sources.landing import Landing, landing_path, landing_scan
from loomline.sources.tables import write_partitioned

LOGS = ENTITIES | {"badge_changes": dataclasses.replace(entity("users"), name="badge_changes")}
# What an erased worker's messages still tell: who they are about, the plant and the badge.
KEPT_KEYS = ("pk", "placePk", "userId")


# -------------------------------------------------------------------- compaction


def without_redeliveries(messages: DataFrame) -> DataFrame:
    """One copy of every message, the one that landed last; messages differ if any other column does."""
    content = [c for c in ENVELOPE_SCHEMA.names if c != "_partitiontime"]
    return messages.groupBy(*content).agg(F.max("_partitiontime").alias("_partitiontime")).select(*ENVELOPE_SCHEMA.names)


def compact_landing_log(spark: SparkSession, landing: Landing, dest: str | None = None) -> DataFrame:
    """Write every landing table anew below ``dest``, without redeliveries and in few files a day.

    Returns the messages per landing table and landing day in the old and in the new log.
    """
    dest = dest or new_work_dir(spark, "landing-log")
    days = []
    for name, ent in LOGS.items():
        old, path = landing_scan(spark, landing, ent), landing_path(dest, ent)
        write_partitioned(without_redeliveries(old), path, "_partitiontime")
        new = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
        both = old.select("_partitiontime", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionAll(
            new.select("_partitiontime", F.lit(0), F.lit(1))
        )
        counts = both.groupBy(F.to_date("_partitiontime").alias("landing_date")).agg(
            F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after")
        )
        days.append(counts.select(F.lit(name).alias("entity"), "landing_date", "rows_before", "rows_after"))
    return reduce(DataFrame.union, days)


# ----------------------------------------------------------------------- erasure


def kept_payload(payload: Column) -> Column:
    """The payload with ``KEPT_KEYS`` only, values as sent; NULL unless it is a valid JSON object."""
    sent = F.try_parse_json(payload)
    parts = [
        F.concat(F.lit(f'"{key}":'), F.to_json(F.try_variant_get(sent, f"$.{key}", "variant"))) for key in KEPT_KEYS
    ]
    return F.when(parse_object(payload).isNotNull() & sent.isNotNull(), F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}")))


def erase_workers(messages: DataFrame, workers: DataFrame) -> DataFrame:
    """Worker messages in which those about ``workers`` (a column ``pk``) hold no personal data.

    A message is about a worker if its payload or its message key says so, so tombstones,
    unreadable payloads and payloads with a misspelt key are found too.
    """
    ent = entity("users")
    named = extract(messages, ent, columns=["pk"], keep=ENVELOPE_SCHEMA.names)
    keys = workers.where(F.col("pk").isNotNull()).select("pk").distinct()
    by_payload = keys.select("pk", F.lit(True).alias("_by_payload"))
    by_key = keys.select(F.col("pk").cast("string").alias("kafka_key"), F.lit(True).alias("_by_key"))
    marked = named.join(by_payload, "pk", "left").join(by_key, "kafka_key", "left")
    about = F.coalesce("_by_payload", "_by_key", F.lit(False))
    payload = F.when(about, kept_payload(F.col("payload"))).otherwise(F.col("payload"))
    return marked.withColumn("payload", payload).select(*ENVELOPE_SCHEMA.names)


def erase_worker_data(
    spark: SparkSession, landing: Landing, workers: Iterable[int] | None = None, dest: str | None = None
) -> DataFrame:
    """Write the worker log anew without the names and addresses of ``workers``, and the users table from it.

    By default every worker without a badge is erased.  Returns the new log's messages with the
    fields that the users load reads.  The old log and tables built from it still hold the erased
    values: remove them once readers have moved to the new ones.
    """
    ent, dest = entity("users"), dest or new_work_dir(spark, "erased-workers")
    if workers is None:
        erased = load_entity(spark, landing, "users").where(F.col("user_id").isNull()).select("pk")
    else:
        erased = spark.createDataFrame([(pk,) for pk in workers], "pk long")
    log = f"{dest}/landing"
    write_partitioned(erase_workers(landing_scan(spark, landing, ent), erased), landing_path(log, ent), "_partitiontime")
    stored_load(spark, log, "users", f"{dest}/tables")
    messages = landing_scan(spark, log, ent).withColumn("has_payload", F.col("payload").isNotNull())
    return extract(messages, ent, keep=("kafka_partition", "kafka_offset", "has_payload")).select(
        "kafka_partition", "kafka_offset", "has_payload", "pk", "email_desc", "name_", "surname", "username",
        "place_pk", "user_id", "inserttime_tstamp", "partitiontime",
    )
