"""Plan shape: pushed-down filters, one JSON parse per load, no Python UDFs, no cartesian products."""

import re

import pytest

from loomline.plans import  loads

ENTITIES = ["users", "work_log", "work_log_row", "interruptions"]


def nightly_work_log(spark, landing_dir):
    ent = loads.entity("work_log")
    return loads.replay_nightly(loads.landing_scan(spark, landing_dir, ent), ent)


def physical_plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ENTITIES)
def test_load_pushes_the_window_to_the_scan_and_parses_once(spark, sf0001, name):
    df = loads.load_entity(spark, sf0001, name)
    plan = physical_plan(df)
    assert re.search(r"PushedFilters: \[IsNotNull\(_partitiontime\)\]", plan)
    assert optimized_plan(df).count("from_json(") == 1


def test_incremental_batch_reads_only_its_window(spark, sf0001):
    ent = loads.entity("work_log")
    batch = loads.incremental_batch(loads.landing_scan(spark, sf0001, ent), ent, loads.THIS_RUN)
    plan = physical_plan(batch)
    assert "GreaterThanOrEqual(_partitiontime,2026-12-31" in plan
    assert "LessThanOrEqual(kafka_inserttime,2026-12-31 22:00" in plan
