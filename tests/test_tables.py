"""Current-state tables in the catalog: what other sessions see, and what a dying run leaves."""

import datetime as dt

import pytest

from loomline.entities import USERS, entity
from loomline.plans import loads
from loomline.sources.tables import CurrentTables

AT = dt.datetime(2026, 12, 1, 22)


def test_other_sessions_see_each_run_at_once(spark, odd, tmp_path):
    tables = CurrentTables(spark, str(tmp_path), labels={"brand": "ovation", "environment": "test"})
    other = spark.newSession()
    counts = []
    for at in (AT, dt.datetime(2027, 1, 9)):
        tables.commit(loads.load_entity(spark, odd, "work_log", at), "work_log", at, "full")
        counts.append((other.table(tables.name("work_log")).count(), loads.load_entity(spark, odd, "work_log", at).count()))
    assert counts[0][0] == counts[0][1] < counts[1][0] == counts[1][1]
    assert other.table(tables.name("work_log")).columns == entity("work_log").columns


def test_descriptions_and_labels_are_stored(spark, odd, tmp_path):
    tables = CurrentTables(spark, str(tmp_path), labels={"brand": "it's", "domain": "labour"})
    tables.commit(loads.load_entity(spark, odd, "users"), "users", AT, "full")
    for name in (tables.name("users"), tables.name("users", 0)):
        assert spark.catalog.getTable(name).description == USERS.description
        about = {c.name: c.description for c in spark.catalog.listColumns(name)}
        assert about["pk"] == "Payload field pk" and about["partitiontime"].startswith("UTC day")
        labels = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        assert (labels["brand"], labels["domain"]) == ("it's", "labour")


def test_a_run_that_dies_before_its_log_has_finished(spark, odd, tmp_path, monkeypatch):
    tables = CurrentTables(spark, str(tmp_path))
    users = loads.load_entity(spark, odd, "users")
    tables.commit(users, "users", AT, "full")

    def die(self, *rows, **options):
        raise RuntimeError("died after the view was replaced")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(type(spark.range(1).write), "saveAsTable", die)
        tables.commit(users.limit(3), "users", AT, "full", version="second")
    tables.commit(users.limit(5), "users", AT, "full", version="second")  # started again: nothing to do
    assert tables.current("users").count() == 3
    assert {r.version for r in tables.runs("users").collect()} == {"20261201T220000-full", "second"}
