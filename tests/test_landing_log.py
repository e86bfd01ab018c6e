"""Compaction of the landing log and erasure of workers' data."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from loomline.entities import ENVELOPE_SCHEMA, entity
from loomline.plans import landing_log
from loomline.plans.loads import load_entity
from tests.oracle import normalised

DAY = dt.datetime(2026, 11, 2)


def messages(spark, rows):
    """Made-up worker messages from (payload, key, offset, landing day)."""
    full = [(payload, "users", 0, offset, key, DAY, landed) for payload, key, offset, landed in rows]
    return spark.createDataFrame(full, ENVELOPE_SCHEMA)


def test_the_latest_landed_copy_of_a_message_stays(spark):
    later = DAY + dt.timedelta(days=1)
    log = messages(spark, [("{}", "1", 1, DAY), ("{}", "1", 1, later), ("{}", "1", 1, None), ("{ }", "1", 1, DAY), (None, None, 2, None), (None, None, 2, None)])
    got = Counter((r.payload, r.kafka_offset, r._partitiontime) for r in landing_log.without_redeliveries(log).collect())
    assert got == Counter([("{}", 1, later), ("{ }", 1, DAY), (None, 2, None)])


def test_loads_read_the_compacted_log_alike(spark, odd, tmp_path):
    days = landing_log.compact_landing_log(spark, odd, str(tmp_path)).collect()
    assert {d.entity for d in days} == set(landing_log.LOGS)
    for name in ("users", "interruptions"):
        before = spark.read.parquet(f"{odd}/landing_{name}.parquet")
        assert sum(d.rows_before for d in days if d.entity == name) == before.count()
        assert sum(d.rows_after for d in days if d.entity == name) == before.drop("_partitiontime").distinct().count()
        assert normalised(load_entity(spark, str(tmp_path), name).collect()) == normalised(load_entity(spark, odd, name).collect())


def test_erased_workers_keep_key_plant_and_badge(spark):
    # Made-up names; worker 7 is erased, worker 70 is not.
    log = messages(
        spark,
        [
            ('{"pk": "7", "name": "Ada", "placePk": 3, "userId": null}', "7", 1, DAY),
            ('{"PK": 7, "name": "Ada"}', "7", 2, DAY),
            ('{"pk": 7, "name": "Ada"}', None, 3, None),
            ('{"pk": 7, "surname": "Lo', "7", 4, DAY),
            (None, "7", 5, DAY),
            ('{"pk": 70, "name": "Eve"}', "70", 6, DAY),
            ('{"pk": 70, "surn', "70", 7, DAY),
        ],
    )
    workers = spark.createDataFrame([(7,), (7,), (None,)], "pk long")
    once = landing_log.erase_workers(log, workers)
    kept = {r.kafka_offset: r.payload for r in once.collect()}
    assert kept == {
        1: '{"pk":"7","placePk":3,"userId":null}', 2: "{}", 3: '{"pk":7}', 4: None, 5: None,
        6: '{"pk": 70, "name": "Eve"}', 7: '{"pk": 70, "surn',
    }
    assert normalised(landing_log.erase_workers(once, workers).collect()) == normalised(once.collect())


def test_the_new_log_and_table_hold_no_erased_names(spark, odd, tmp_path):
    got = landing_log.erase_worker_data(spark, odd, dest=str(tmp_path))
    assert got.count() == spark.read.parquet(f"{odd}/landing_{entity('users').name}.parquet").count()
    unbadged = load_entity(spark, odd, "users").where(F.col("user_id").isNull()).select("pk")
    table = load_entity(spark, f"{tmp_path}/landing", "users")
    for rows in (got, table):
        assert rows.join(unbadged, "pk").where("coalesce(email_desc, name_, surname, username) IS NOT NULL").isEmpty()
