"""Full and differential table snapshots with an attempt log, alerts and a catalog.

Monitoring store layout (``MonitorStore.root``)::

    run_events/s=<log>-<seq>       attempt events: STARTED (seq 0), then SUCCEEDED or FAILED
    backup_alert/s=<alert>         one alert per failed attempt
    backup_catalog/s=<log>         one catalog row per copied table, written after all copies
    snapshot_tables/s=<log>        copied tables with their base copy and row counts

Copies go to ``<copies>/dataset=<d>/kind=<FULL|DIFFERENTIAL>/log_id=<n>/table=<t>``, a new
location per attempt that is never overwritten. A copy without catalog rows does not exist for
readers, so a failed attempt leaves nothing a restore could pick up.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.routing import max_id
from refinery.operators.runstates import fold_run_states, new_alerts
from refinery.operators.snapshots import (content_of, diff_multiset, diff_rows, repeated_keys,
                                          restore)
from refinery.sources import fs
from refinery.sources.layers import read_segments, segment_path, write_whole
from refinery.sources.schemas import (ALERT_COLUMNS, BACKUP_ALERT, BACKUP_CATALOG, RUN_EVENTS,
                                      SNAPSHOT_TABLES, VERIFIED_COPIES)

_NAME = re.compile(r"^[A-Za-z0-9_]+$")
# Catalog type codes of this library's own copies.
TYPE_CODES = {"FULL": "D", "DIFFERENTIAL": "I"}


class SnapshotError(RuntimeError):
    pass


@dataclass(frozen=True)
class MonitorStore:
    root: str
    copies: str | None = None

    @property
    def events(self) -> str:
        return f"{self.root}/run_events"

    @property
    def alerts(self) -> str:
        return f"{self.root}/backup_alert"

    @property
    def catalog(self) -> str:
        return f"{self.root}/backup_catalog"

    @property
    def tables(self) -> str:
        return f"{self.root}/snapshot_tables"

    @property
    def copy_root(self) -> str:
        return self.copies or f"{self.root}/snapshots"


@dataclass
class SnapshotResult:
    ok: bool
    log_id: int
    kind: str
    base_log_id: int | None = None
    error: str | None = None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_events(spark: SparkSession, store: MonitorStore) -> DataFrame:
    return read_segments(spark, store.events, RUN_EVENTS)


def read_backup_log(spark: SparkSession, store: MonitorStore) -> DataFrame:
    return fold_run_states(read_events(spark, store))


def read_alerts(spark: SparkSession, store: MonitorStore) -> DataFrame:
    return read_segments(spark, store.alerts, BACKUP_ALERT)


def read_catalog(spark: SparkSession, store: MonitorStore) -> DataFrame:
    return read_segments(spark, store.catalog, BACKUP_CATALOG)


def read_snapshot_tables(spark: SparkSession, store: MonitorStore) -> DataFrame:
    return read_segments(spark, store.tables, SNAPSHOT_TABLES)


def _event(spark, store, log_id, seq, dataset, kind, path, status, message, ts) -> None:
    df = spark.createDataFrame([(log_id, seq, dataset, kind, path, status, message, ts)],
                               RUN_EVENTS).coalesce(1)
    write_whole(df, segment_path(store.events, f"{log_id:012d}-{seq}"))


def _raise_alert(spark: SparkSession, store: MonitorStore, log_id: int) -> None:
    state = read_backup_log(spark, store).filter(F.col("log_id") == log_id)
    alerts = read_alerts(spark, store)
    fresh = new_alerts(state, alerts.filter(F.col("log_id") == log_id), max_id(alerts, "alert_id"))
    fresh = fresh.select(*ALERT_COLUMNS).coalesce(1)
    write_whole(fresh, segment_path(store.alerts, f"{log_id:012d}"))


def _check_names(*names: str) -> None:
    for n in names:
        if not _NAME.match(n):
            raise SnapshotError(f"invalid name {n!r}: letters, digits and '_' only")


def _location(store: MonitorStore, dataset: str, kind: str, log_id: int) -> str:
    return f"{store.copy_root}/dataset={dataset}/kind={kind}/log_id={log_id}"


def _attempt(spark: SparkSession, store: MonitorStore, dataset: str, kind: str,
             now: dt.datetime | None, work) -> SnapshotResult:
    clock = (lambda: now) if now is not None else _now
    log_id = max_id(read_events(spark, store), "log_id") + 1
    location = _location(store, dataset, kind, log_id)
    _event(spark, store, log_id, 0, dataset, kind, location, "STARTED", None, clock())
    try:
        started = clock()
        base_log_id, entries = work(log_id, location)
        finished = clock()
        last_set = max_id(read_catalog(spark, store), "set_id")
        catalog = [(last_set + i + 1, dataset, TYPE_CODES[kind], started,
                    finished, size, path, log_id)
                   for i, (name, path, size, *_) in enumerate(entries)]
        tables = [(log_id, base_log_id, dataset, name, path, *content)
                  for name, path, size, *content in entries]
        write_whole(spark.createDataFrame(tables, SNAPSHOT_TABLES).coalesce(1),
                    segment_path(store.tables, f"{log_id:012d}"))
        write_whole(spark.createDataFrame(catalog, BACKUP_CATALOG).coalesce(1),
                    segment_path(store.catalog, f"{log_id:012d}"))
        _event(spark, store, log_id, 1, dataset, kind, location, "SUCCEEDED", None, finished)
        return SnapshotResult(True, log_id, kind, base_log_id)
    except Exception as exc:  # a failed attempt is logged and alerted, not raised
        message = f"{type(exc).__name__}: {exc}"
        _event(spark, store, log_id, 1, dataset, kind, location, "FAILED", message, clock())
        _raise_alert(spark, store, log_id)
        return SnapshotResult(False, log_id, kind, None, message)


def full_snapshot(spark: SparkSession, store: MonitorStore, dataset: str,
                  tables: dict[str, DataFrame], now: dt.datetime | None = None
                  ) -> SnapshotResult:
    """Copy every table whole (duplicates kept), then record the copies in the catalog."""
    _check_names(dataset, *tables)

    def work(log_id: int, location: str):
        entries = []
        for name, df in tables.items():
            path = f"{location}/table={name}"
            df.write.mode("errorifexists").parquet(path)
            entries.append((name, path, fs.size_of(spark, path), *content_of(spark.read.parquet(path))))
        return None, entries

    return _attempt(spark, store, dataset, "FULL", now, work)


def last_full(spark: SparkSession, store: MonitorStore, dataset: str) -> int | None:
    """Log id of the newest successful full copy of ``dataset`` that reached the catalog."""
    ok = (read_backup_log(spark, store)
          .filter((F.col("dataset") == dataset) & (F.col("kind") == "FULL")
                  & (F.col("status") == "SUCCEEDED")))
    listed = read_catalog(spark, store).select("log_id").distinct()
    row = ok.join(listed, "log_id").agg(F.max_by("log_id", F.struct("finished_at", "log_id"))
                                        ).first()
    return int(row[0]) if row and row[0] is not None else None


def copy_path(spark: SparkSession, store: MonitorStore, log_id: int, table: str) -> str:
    row = (read_snapshot_tables(spark, store)
           .filter((F.col("log_id") == log_id) & (F.col("table_name") == table))
           .select("path").first())
    if row is None:
        raise SnapshotError(f"no copy of {table!r} in attempt {log_id}")
    return row[0]


def diff_snapshot(spark: SparkSession, store: MonitorStore, dataset: str,
                  tables: dict[str, DataFrame], keys: dict[str, list[str] | None],
                  now: dt.datetime | None = None) -> SnapshotResult:
    """Store, per table, every row changed since the last full copy (cumulative, never since
    an earlier differential). Keyed tables give I/U/D rows by key after checking the key is
    unique on both sides; keyless tables give multiset differences. Fails, with a logged
    failure and an alert, when no full copy exists."""
    _check_names(dataset, *tables)

    def work(log_id: int, location: str):
        base_id = last_full(spark, store, dataset)
        if base_id is None:
            raise SnapshotError(f"no full copy of {dataset!r} to take a differential from")
        entries = []
        for name, current in tables.items():
            base = spark.read.parquet(copy_path(spark, store, base_id, name))
            key = keys.get(name)
            if key:
                for side, df in (("base", base), ("current", current)):
                    if repeated_keys(df, key):
                        raise SnapshotError(f"key {key} of {name!r} is not unique ({side})")
                diff = diff_rows(base, current, key)
            else:
                diff = diff_multiset(base, current)
            path = f"{location}/table={name}"
            diff.write.mode("errorifexists").parquet(path)
            entries.append((name, path, fs.size_of(spark, path), *content_of(spark.read.parquet(path))))
        return base_id, entries

    return _attempt(spark, store, dataset, "DIFFERENTIAL", now, work)


def verify_copies(spark: SparkSession, store: MonitorStore, log_id: int) -> DataFrame:
    """Reads every copy of an attempt back and compares it with what was recorded when it was taken, not
    with its source, which may have changed since. States: 'unreadable', 'row_count_differs',
    'content_differs', 'intact'. Copies are only read, each by a job of its own."""
    found = []
    for copy in read_snapshot_tables(spark, store).filter(F.col("log_id") == log_id).collect():
        try:
            rows, content = content_of(spark.read.parquet(copy.path))
        except (PySparkException, Py4JJavaError):
            rows, state = None, "unreadable"
        else:
            state = ("row_count_differs" if rows != copy.row_count
                     else "content_differs" if content != copy.content else "intact")
        found.append((copy.table_name, copy.row_count, rows, state))
    return spark.createDataFrame(found, VERIFIED_COPIES)


def restore_table(spark: SparkSession, store: MonitorStore, dataset: str, table: str,
                  key: list[str]) -> DataFrame:
    """A keyed table rebuilt from its last full copy plus the newest differential on it."""
    base_id = last_full(spark, store, dataset)
    if base_id is None:
        raise SnapshotError(f"no full copy of {dataset!r}")
    base = spark.read.parquet(copy_path(spark, store, base_id, table))
    diffs = (read_snapshot_tables(spark, store)
             .filter((F.col("base_log_id") == base_id) & (F.col("table_name") == table))
             .join(read_catalog(spark, store).select("log_id").distinct(), "log_id")
             .join(read_backup_log(spark, store).filter(F.col("status") == "SUCCEEDED")
                   .select("log_id"), "log_id")
             .agg(F.max("log_id")).first()[0])
    if diffs is None:
        return base
    diff = spark.read.parquet(copy_path(spark, store, int(diffs), table))
    return restore(base, diff, key)
