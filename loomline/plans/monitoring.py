"""Landing-side monitoring: bad messages, payload keys, volumes.

These read the raw landing tables, before any dedup, because their job is to
describe what the message bus delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomline.entities import ENTITIES, Entity, entity
from loomline.functions.payload import is_json, parse_object, parse_payload, scalar_text, strict_cast
from loomline.session import new_work_dir
from loomline.sources.landing import landing_scan

LATE_AFTER_HOURS = 24


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def payload_keys(payload: Column) -> Column:
    """Top-level keys of a JSON object payload in sending order (NULL unless it is an object)."""
    return F.when(parse_object(payload).isNotNull(), F.json_object_keys(payload))


def last_value(entries: Column, key: str) -> Column:
    """Value of the last ``key`` entry of a map's entries (a repeated key keeps its last value)."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(-1))["value"]


def quarantine_reason(payload: Column, partitiontime: Column) -> Column:
    """Why a message cannot yield a keyed record, or NULL when it can; the first reason wins.

    One parse serves the usual message: the payload read as a map answers
    "is it an object" and "does it carry a pk".  Only a payload that is not an
    object is parsed again, to tell invalid JSON from another JSON value.
    """
    obj = parse_object(payload)
    pk = last_value(F.map_entries(obj), "pk")
    not_object = F.when(~is_json(payload), F.lit("unparsable")).otherwise(F.lit("not_object"))
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(obj.isNull(), not_object)
        .when(pk.isNull(), F.lit("no_pk"))
        .when(partitiontime.isNull(), F.lit("no_partition"))
    )


def quarantined(landing: DataFrame, name: str) -> DataFrame:
    reason = quarantine_reason(F.col("payload"), F.col("_partitiontime"))
    return landing.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        F.lit(name).alias("entity"),
        F.col("kafka_topic").alias("topic"),
        "kafka_partition",
        "kafka_offset",
        F.col("kafka_inserttime").alias("inserttime"),
        "reason",
        "payload",
    )


def quarantined_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landing message (redeliveries included) that cannot yield a keyed record, with the reason."""
    return _union([quarantined(landing_scan(spark, landing_dir, ent), name) for name, ent in ENTITIES.items()])


def landing_quarantine(spark: SparkSession, landing_dir: str, dest: str | None = None) -> DataFrame:
    """Write the quarantined messages to a table of their own, partitioned by entity, and return it.

    Each run writes the whole quarantine to a new folder ``dest``.  The loads keep
    reading every message: a quarantined one yields a NULL key or is outside
    every window, so it never blocks good messages.
    """
    messages = quarantined_messages(spark, landing_dir)
    folder = dest or new_work_dir(spark, "quarantine")
    messages.write.partitionBy("entity").parquet(folder)
    return spark.read.schema(messages.schema).parquet(folder).select(*messages.columns)


def _last_value_per_key(payload: Column) -> Column:
    """``(key, value)`` entries of a JSON object where a repeated key keeps its last value."""
    entries = F.reverse(F.map_entries(parse_object(payload)))
    keys = F.transform(entries, lambda e: e["key"])
    firsts = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.reverse(firsts)


def payload_shred(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per top-level key of every work-log payload object, value as text."""
    landing = landing_scan(spark, landing_dir, entity("work_log")).where(payload_keys(F.col("payload")).isNotNull())
    return landing.select(
        "kafka_partition", "kafka_offset", F.inline(_last_value_per_key(F.col("payload")))
    ).select("kafka_partition", "kafka_offset", F.col("key").alias("json_key"), F.col("value").alias("json_value"))


def key_drift(landing: DataFrame, ent: Entity) -> DataFrame:
    dated = landing.where(F.col("_partitiontime").isNotNull()).select(
        F.to_date("_partitiontime").alias("landing_date"), payload_keys(F.col("payload")).alias("_keys")
    )
    keys = dated.select("landing_date", F.explode(F.array_distinct("_keys")).alias("json_key"))
    declared = F.col("json_key").isin(*ent.declared_keys)
    return keys.groupBy("landing_date", "json_key").agg(F.count(F.lit(1)).alias("n_messages")).select(
        F.lit(ent.name).alias("entity"), "landing_date", "json_key", "n_messages", declared.alias("declared")
    )


def payload_key_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per entity, landing day and payload key: how many messages carry it and whether the load reads it."""
    return _union([key_drift(landing_scan(spark, landing_dir, ent), ent) for ent in ENTITIES.values()])


def event_time(landing: DataFrame, ent: Entity) -> Column:
    """The entity's event time from the payload (load rules), or NULL when it has none."""
    if ent.event_key is None:
        return F.lit(None).cast("timestamp")
    parsed = parse_payload(F.col("payload"), [ent.event_key])
    return strict_cast(scalar_text(parsed, F.col("payload"), ent.event_key), T.TimestampType(), f"{ent.name}.{ent.event_key}")


def volume(landing: DataFrame, ent: Entity) -> DataFrame:
    late = F.col("kafka_inserttime") > F.col("_event") + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
    rows = landing.select(
        F.to_date("_partitiontime").alias("landing_date"),
        "kafka_key",
        "kafka_topic",
        "kafka_partition",
        "kafka_offset",
        "kafka_inserttime",
        event_time(landing, ent).alias("_event"),
    )
    return rows.groupBy("landing_date").agg(
        F.lit(ent.name).alias("entity"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("kafka_key").alias("n_keys"),
        (F.count(F.lit(1)) - F.count_distinct("kafka_topic", "kafka_partition", "kafka_offset")).alias("n_redelivered"),
        F.count(F.when(F.col("_event").isNotNull() & late, 1)).alias("n_late"),
    ).select("entity", "landing_date", "n_rows", "n_keys", "n_redelivered", "n_late")


def landing_volume_by_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Messages, distinct keys, redeliveries and late arrivals per topic and landing day."""
    return _union([volume(landing_scan(spark, landing_dir, ent), ent) for ent in ENTITIES.values()])
