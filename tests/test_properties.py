"""Properties of the change-log operators on generated message sets (made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loomline.entities import ENVELOPE_SCHEMA, USERS
from loomline.operators.changelog import latest_per_key, upsert_latest
from loomline.plans import loads
from tests.oracle import normalised

T0 = dt.datetime(2024, 3, 1)

message = st.tuples(
    st.one_of(st.none(), st.integers(min_value=1, max_value=6)),  # pk (NULL sometimes)
    st.integers(min_value=0, max_value=6 * 24 - 1),  # insert hour offset
    st.sampled_from(["Anna", "Bruno", "Carla", None]),  # name
    st.one_of(st.none(), st.integers(min_value=0, max_value=2)),  # landing day delay (NULL: no landing day)
)


def envelope_rows(msgs):
    rows = []
    for offset, (pk, hour, name, delay) in enumerate(msgs):
        body = {} if pk is None else {"pk": pk}
        if name is not None:
            body["name"] = name
        payload = "{" + ", ".join(f'"{k}": ' + (f'"{v}"' if isinstance(v, str) else str(v)) for k, v in body.items()) + "}"
        inserted = T0 + dt.timedelta(hours=hour)
        day = None if delay is None else dt.datetime(inserted.year, inserted.month, inserted.day) + dt.timedelta(days=delay)
        rows.append((payload, "users", 0, offset, None, inserted, day))
    return rows


common = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@common
@given(st.lists(message, min_size=1, max_size=25), st.randoms())
def test_dedup_ignores_input_order(spark, msgs, rnd):
    shuffled = list(msgs)
    rnd.shuffle(shuffled)
    a = loads.current_state(spark.createDataFrame(envelope_rows(msgs), ENVELOPE_SCHEMA), USERS)
    b = loads.current_state(spark.createDataFrame(envelope_rows(shuffled), ENVELOPE_SCHEMA).repartition(3), USERS)
    assert normalised(a.drop("partitiontime").collect()) == normalised(b.drop("partitiontime").collect())


@common
@given(st.lists(message, min_size=1, max_size=25), st.integers(min_value=1, max_value=24))
def test_upsert_is_idempotent_and_order_free(spark, msgs, cut):
    df = spark.createDataFrame(envelope_rows(msgs), ENVELOPE_SCHEMA)
    full = loads.current_state(df, USERS)
    first = loads.current_state(df.where(f"kafka_offset < {cut}"), USERS)
    second = loads.current_state(df.where(f"kafka_offset >= {cut}"), USERS)
    forward = upsert_latest(first, second)
    backward = upsert_latest(second, first)
    replayed = upsert_latest(forward, second)
    want = normalised(full.collect())
    assert normalised(forward.collect()) == want
    assert normalised(backward.collect()) == want
    assert normalised(replayed.collect()) == want
    assert normalised(latest_per_key(forward).collect()) == want


on_time = st.tuples(
    st.integers(min_value=1, max_value=6),
    st.integers(min_value=0, max_value=6 * 24 - 1),
    st.sampled_from(["Anna", "Bruno", "Carla", None]),
    st.just(0),
)


@common
@given(st.lists(on_time, min_size=1, max_size=25))
def test_nightly_runs_with_wide_window_equal_full_load(spark, msgs):
    """With keys present and every message landing on its insert day, nothing is missed.

    (A message landing days after its insert day is re-applied by a later
    night and then replaces newer rows, as the nightly merge does; that case is
    covered by the worked load sequence.)
    """
    df = spark.createDataFrame(envelope_rows(msgs), ENVELOPE_SCHEMA)
    first, last = dt.datetime(2024, 2, 29, 22), dt.datetime(2024, 3, 10, 22)
    replayed = loads.replay_nightly(df, USERS, first, last, lookback_days=4)
    full = loads.current_state(df, USERS, last)
    assert normalised(replayed.collect()) == normalised(full.collect())
