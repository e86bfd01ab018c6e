"""Change-log operators: typed extraction, latest version per key, merge.

These are generic over any keyed JSON change log described by an ``Entity``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.entities import INSERTTIME, PARTITIONTIME, Entity
from loomline.functions.payload import parse_payload, scalar_text, strict_cast

KEY = "pk"
ORDER = "inserttime_tstamp"


def extract(landing: DataFrame, ent: Entity, columns=None, keep=()) -> DataFrame:
    """One typed row per landing message, columns in the entity's output order.

    The payload is parsed once per message; every field is read from that one
    parse.  Envelope columns are copied.  ``columns`` limits the output to some
    columns (and the parse to their keys); ``keep`` adds raw landing columns.
    """
    fields = [f for f in ent.fields if columns is None or f.column in columns]
    parsed = landing.withColumn("_json", parse_payload(F.col("payload"), [f.key for f in fields if f.key]))
    cols = [F.col(k) for k in keep]
    for f in fields:
        if f.envelope == INSERTTIME:
            col = F.col("kafka_inserttime")
        elif f.envelope == PARTITIONTIME:
            col = F.col("_partitiontime")
        else:
            text = scalar_text(F.col("_json"), F.col("payload"), f.key)
            col = strict_cast(text, f.dtype, f"{ent.name}.{f.column}")
        cols.append(col.alias(f.column))
    return parsed.select(*cols)


def extract_key(landing: DataFrame, ent: Entity, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the ``pk`` of each message (same rules as ``extract``), plus envelope columns."""
    parsed = landing.withColumn("_json", parse_payload(F.col("payload"), ["pk"]))
    pk = strict_cast(scalar_text(F.col("_json"), F.col("payload"), "pk"), ent.field("pk").dtype, f"{ent.name}.pk")
    return parsed.select(pk.alias("pk"), *keep)


def latest_per_key(df: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """Keep the whole latest row per key.

    Recency is ``order`` (descending); ties go to greater values of the other
    columns in their order, NULL lowest.  NULL keys form one group.  It runs
    as a max over a struct, so each map task first reduces its own rows per
    key and a hot key (or the NULL key) never funnels all its versions into
    one task.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    latest = F.max(F.struct(order, *rest)).alias("_latest")
    picked = df.groupBy(key).agg(latest)
    return picked.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def merge_upsert(target: DataFrame, batch: DataFrame, key: str = KEY) -> DataFrame:
    """Replace matched rows, insert the rest, delete nothing.

    The batch row wins even when it is older.  NULL keys never match, so a
    NULL-key batch row is appended next to any NULL-key target row.
    """
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(key).where(F.col(key).isNotNull()), on=key, how="left_anti")
    return kept.select(*target.columns).unionByName(batch)


def upsert_latest(target: DataFrame, batch: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """Keep, per key, the latest row across table and batch.

    Unlike ``merge_upsert`` an older batch row never replaces a newer one, so
    replaying a batch, or applying batches out of order, changes nothing.
    """
    return latest_per_key(target.unionByName(batch.select(*target.columns)), key, order)
