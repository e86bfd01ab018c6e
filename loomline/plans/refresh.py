"""The scheduled nightly refresh: load, check, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.entities import ENTITIES
from loomline.plans.checks import assert_current_state_keys
from loomline.plans.loads import LAST_RUN, current_state, incremental_batch, merge_into_store
from loomline.plans.publishing import PUBLIC_SCHEMA, publish_lasting_views
from loomline.plans.reports import DEFAULT_LABEL
from loomline.session import new_work_dir, use_utc
from loomline.sources.landing import as_timestamp, landing_scan
from loomline.sources.tables import CurrentTables


def refresh_tables(
    spark: SparkSession, landing_dir: str, store: CurrentTables, as_of=LAST_RUN, lookback_days: int = 1
) -> dict[str, DataFrame]:
    """Bring all six tables to ``as_of``: a full load the first time, an incremental merge afterwards."""
    use_utc(spark)
    at = as_timestamp(as_of)
    tables = {}
    for name, ent in ENTITIES.items():
        landing = landing_scan(spark, landing_dir, ent)
        if store.last_run(name) is None:
            store.commit(current_state(landing, ent, at), name, at, "full")
        else:
            merge_into_store(store, ent, incremental_batch(landing, ent, at, lookback_days), at, "incremental")
        tables[name] = store.current(name)
    return tables


def nightly_refresh(
    spark: SparkSession,
    landing_dir: str,
    dest: str | None = None,
    as_of=LAST_RUN,
    label: str = DEFAULT_LABEL,
    table_schema: str | None = None,
    public_schema: str = PUBLIC_SCHEMA,
) -> DataFrame:
    """Refresh the six tables, fail on a repeated key, then publish the reports for all sessions.

    Returns one row per table and per published view with its row count.
    """
    store = CurrentTables(spark, dest or new_work_dir(spark, "nightly"), table_schema)
    tables = refresh_tables(spark, landing_dir, store, as_of)
    assert_current_state_keys(tables)
    views = publish_lasting_views(store, public_schema, label)
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(kind).alias("step"), F.lit(name).alias("name"), "n_rows")
        for kind, group in (("table", tables), ("view", views))
        for name, df in group.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
