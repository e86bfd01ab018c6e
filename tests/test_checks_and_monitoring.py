import pytest
from loomline.plans import  monitoring


def test_loads_and_quarantine_agree_on_odd_payloads(spark):
    """Payloads made up for the test: only the first is one JSON object."""
    import datetime as dt

    from loomline.entities import ENVELOPE_SCHEMA, USERS
    from loomline.plans import loads, monitoring

    texts = ['{"pk": 12}', '{"pk": 12} x', "{'pk': 12}", '{"pk": 12}{"pk": 13}', '{"pk": 12}] x', '{"pk": 12},{"pk": 13}', '{"pk": 1', ""]
    day = dt.datetime(2026, 12, 1)
    rows = [(text, "users", 0, i, None, day, day) for i, text in enumerate([*texts, "12", "[1]", "null", '"x"'])]
    landing = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    found = {r.kafka_offset: r.reason for r in monitoring.quarantined(landing, "users").collect()}
    assert found == dict.fromkeys(range(1, 8), "unparsable") | dict.fromkeys(range(8, 12), "not_object")
    keys = [r.pk for r in loads.extract(landing, USERS).select("pk").collect()]
    assert sorted(keys, key=str) == [12, *[None] * 11]
