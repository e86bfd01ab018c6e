"""Current-state tables in Spark's catalog, and public views.

Every table has a schema (database) of its own choosing and is read through a view::

    <schema>.work_log          what readers use
    <schema>.work_log__7       the day-partitioned table that run 7 left
    <schema>.finished_runs     one row per finished run

A run writes the days whose rows change to a new folder.  Then it creates the next table, whose
partitions point at the new folders for those days and at the existing ones for all others, and
replaces the view.  So readers see the whole table before or the whole table after, and a run
that dies earlier changes nothing.  The table before the last run stays as well.

Tables outlive the Spark application if its catalog does (a metastore).  One job at a time may
write a table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomline.entities import ENTITIES

PARTITION_COLUMN = "partition_date"
SCHEDULED = ("full", "incremental")
NO_DAY = "__HIVE_DEFAULT_PARTITION__"

RUNS_SCHEMA = "table_name string, run long, version string, as_of timestamp, kind string"


def with_partition_day(df: DataFrame, dated_by: str = "partitiontime") -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date(dated_by))


def write_partitioned(df: DataFrame, path: str, dated_by: str = "partitiontime") -> None:
    """Write a table partitioned by the UTC day of ``dated_by``.

    The rebalance hint lets adaptive execution split a crowded day over several
    files and merge thin ones, so file sizes stay even whatever the day skew.
    """
    (
        with_partition_day(df.drop(PARTITION_COLUMN), dated_by)
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode("errorifexists")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def quoted(text: str) -> str:
    """``text`` as a SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def properties(values: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in values.items())


def day_folders(table: DataFrame) -> dict[str, str]:
    """The folder of every day partition that holds files."""
    folders = {unquote(file).rsplit("/", 1)[0] for file in table.inputFiles()}
    return {re.search(rf"{PARTITION_COLUMN}=([^/]*)$", folder)[1]: folder for folder in folders}


class CurrentTables:
    """Current-state tables whose files lie below ``root``.

    ``schema`` names their schema in the catalog; by default it is derived from ``root``, so
    the same root finds its tables again.  ``labels`` are stored with every table.  ``dated_by``
    names, per table, the column whose day a row is stored under; without it that is the landing day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        labels: Mapping[str, str] | None = None,
        dated_by: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema or f"tables_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        self.labels = dict(labels or {})
        self.dated_by = dict(dated_by or {})
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")

    def name(self, table: str, run: int | None = None) -> str:
        return f"{self.schema}.{table}" if run is None else f"{self.schema}.{table}__{run}"

    def _last(self, table: str) -> Row | None:
        """The run that the readers' view names, or None before the first."""
        if not self.spark.catalog.tableExists(self.name(table)):
            return None
        held = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}
        return Row(
            table_name=table,
            run=int(held["run"]),
            version=held["version"],
            as_of=dt.datetime.fromisoformat(held["as_of"]),
            kind=held["kind"],
        )

    def runs(self, table: str) -> DataFrame:
        """Every finished run of ``table``; one that died after replacing the view has finished too."""
        last = self._last(table)
        rows = self.spark.createDataFrame([last] if last else [], RUNS_SCHEMA)
        if self.spark.catalog.tableExists(self.name("finished_runs")):
            rows = self.spark.table(self.name("finished_runs")).where(F.col("table_name") == table).unionByName(rows)
        return rows.distinct()

    def last_run(self, table: str, kinds: Iterable[str] | None = None) -> Row | None:
        """The last finished run of ``table``, or the last of these kinds, or None."""
        last = self._last(table)
        if last is None or kinds is None or last.kind in kinds:
            return last
        rows = self.runs(table).where(F.col("kind").isin(*kinds)).orderBy(F.desc("run")).limit(1).collect()
        return rows[0] if rows else None

    def committed(self, table: str, version: str) -> bool:
        return not self.runs(table).where(F.col("version") == version).isEmpty()

    def commit(self, df: DataFrame, table: str, as_of: dt.datetime, kind: str, version: str | None = None) -> None:
        """Make ``df`` the whole new content of ``table``.  A ``version`` that has finished is not written again."""
        self.commit_days(df, None, table, as_of, kind, version)

    def commit_days(
        self,
        rows: DataFrame,
        days: Iterable[dt.date | None] | None,
        table: str,
        as_of: dt.datetime,
        kind: str,
        version: str | None = None,
    ) -> None:
        """Replace the listed day partitions of ``table``, or all of them, with ``rows``.

        ``rows`` must hold every row of those days in the new table (and no other day).  Other
        days keep their files.
        """
        version = version or f"{as_of:%Y%m%dT%H%M%S}-{kind}"
        if self.committed(table, version):
            return
        last = self._last(table)
        held = {} if last is None or days is None else day_folders(self.spark.table(self.name(table, last.run)))
        replaced = {str(day or NO_DAY) for day in days or ()}
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        if days is None or replaced:
            dated_by = self.dated_by.get(table, "partitiontime")
            write_partitioned(rows, folder, dated_by)
            written = self.spark.read.schema(with_partition_day(rows, dated_by).schema).parquet(folder)
            held = {day: at for day, at in held.items() if day not in replaced} | day_folders(written)
        self._swap(table, rows.schema, folder, held, Row(table, 0 if last is None else last.run + 1, version, as_of, kind))

    def _swap(self, table: str, schema: T.StructType, folder: str, held: dict[str, str], run: Row) -> None:
        """Create the table of a run over its day folders, and let the view name it."""
        described = ENTITIES.get(table)
        about = described.descriptions if described else {}
        comment = f"COMMENT {quoted(described.description)}" if described else ""
        columns = [(f"`{f.name}`", f.dataType.simpleString(), f" COMMENT {quoted(about[f.name])}" if f.name in about else "") for f in schema]
        new = self.name(table, run[1])
        self.spark.sql(f"DROP TABLE IF EXISTS {new}")  # left by a run that died here; its files stay
        self.spark.sql(
            f"CREATE TABLE {new} ({', '.join(f'{n} {t}{c}' for n, t, c in columns)}, {PARTITION_COLUMN} date) USING parquet "
            f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {quoted(folder)} {comment}"
            + (f" TBLPROPERTIES ({properties(self.labels)})" if self.labels else "")
        )
        if held:
            parts = [
                f"PARTITION ({PARTITION_COLUMN} = {'NULL' if day == NO_DAY else quoted(day)}) LOCATION {quoted(at)}"
                for day, at in held.items()
            ]
            self.spark.sql(f"ALTER TABLE {new} ADD {' '.join(parts)}")
        named = {"run": str(run[1]), "version": run[2], "as_of": run[3].isoformat(), "kind": run[4]}
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(table)} ({', '.join(n + c for n, _, c in columns)}) {comment} "
            f"TBLPROPERTIES ({properties(self.labels | named)}) AS SELECT {', '.join(n for n, _, _ in columns)} FROM {new}"
        )
        log = self.name("finished_runs")
        place = {} if self.spark.catalog.tableExists(log) else {"path": f"{self.root}/finished_runs"}
        self.spark.createDataFrame([run], RUNS_SCHEMA).coalesce(1).write.mode("append").saveAsTable(log, format="parquet", **place)
        if run[1] >= 2:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table, run[1] - 2)}")  # its files stay

    def current(self, table: str, days: Iterable[dt.date | None] | None = None) -> DataFrame | None:
        """The table, or some days of it, or None before the first run."""
        last = self._last(table)
        if last is None:
            return None
        rows = self.spark.table(self.name(table, last.run))
        if days is not None:
            days = list(days)
            dated = F.col(PARTITION_COLUMN).isin([d for d in days if d is not None])
            rows = rows.where(F.coalesce(dated, F.lit(None in days)))
        return rows.drop(PARTITION_COLUMN)

    def previous(self, table: str) -> DataFrame | None:
        """The table as it was before its last run, or None if that was the first."""
        last = self._last(table)
        return self.spark.table(self.name(table, last.run - 1)).drop(PARTITION_COLUMN) if last and last.run else None

    def changes(self, table: str, since_run: int | None) -> DataFrame | None:
        """Rows that ``table`` gained (``_copies`` above 0) or lost (below 0) after run ``since_run``.

        Only days with other files than before are read.  None if that run's table is no longer kept.
        """
        last = self._last(table)
        if last is None or since_run not in (last.run, last.run - 1):
            return None
        then, now = (self.spark.table(self.name(table, run)) for run in (since_run, last.run))
        before, after = day_folders(then), day_folders(now)
        moved = [day for day in before.keys() | after.keys() if before.get(day) != after.get(day)]
        days = F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit(NO_DAY)).isin(moved)
        return row_changes(then.where(days).drop(PARTITION_COLUMN), now.where(days).drop(PARTITION_COLUMN))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows held a different number of times in two versions of a table, with the difference ``_copies``."""
    versions = before.withColumn("_copies", F.lit(-1)).unionByName(after.withColumn("_copies", F.lit(1)))
    return versions.groupBy(*before.columns).agg(F.sum("_copies").alias("_copies")).where(F.col("_copies") != 0)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a report under a stable name in this session (a view over the lazy plan).

    The view reads the files that the report's tables had when it was made; see
    ``loomline.plans.publishing`` for views that other sessions read and that follow every load.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
