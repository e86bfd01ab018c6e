import pytest

from loomline.entities import ENTITIES
from loomline.plans import loads, loads_sql
from loomline.sources import landing
from tests.oracle import assert_same

LOADS = [
    (loads.load_users, loads_sql.LOAD_USERS_SQL),
    (loads.load_user_log, loads_sql.LOAD_USER_LOG_SQL),
    (loads.load_work_log, loads_sql.LOAD_WORK_LOG_SQL),
    (loads.load_work_log_row, loads_sql.LOAD_WORK_LOG_ROW_SQL),
    (loads.load_interruptions, loads_sql.LOAD_INTERRUPTIONS_SQL),
    (loads.load_pause_calendar, loads_sql.LOAD_PAUSE_CALENDAR_SQL),
    (loads.work_log_as_of, loads_sql.WORK_LOG_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", LOADS, ids=[j.__name__ for j, _ in LOADS])
def test_load_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", LOADS[:6], ids=[j.__name__ for j, _ in LOADS[:6]])
def test_load_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_landing_rows_are_dealt_out_only_where_the_session_asks(spark, sf0001):
    entity = next(iter(ENTITIES.values()))
    plain = landing.landing_scan(spark, sf0001, entity)
    spark.conf.set(landing.LANDING_TASKS, "5")
    try:
        dealt = landing.landing_scan(spark, sf0001, entity)
    finally:
        spark.conf.unset(landing.LANDING_TASKS)
    assert dealt.rdd.getNumPartitions() == 5 != plain.rdd.getNumPartitions()
    assert dealt.exceptAll(plain).isEmpty() and plain.count() == dealt.count()
