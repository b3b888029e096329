"""Named snapshot-monitoring queries over a dataset root holding ``backup_log``,
``run_events``, ``backup_alert`` and ``backup_catalog``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators import monitoring as m
from refinery.operators.runstates import fold_run_states, new_alerts, upsert_backup_log
from refinery.operators.survival import finish_odds
from refinery.session import new_workspace
from refinery.sources.layers import read_segments, segment_path, version_path, write_whole
from refinery.sources.schemas import ALERT_COLUMNS, BACKUP_ALERT, BACKUP_LOG_COLUMNS
from refinery.sources.tables import read_table, table_path

# As-of time of the monitoring queries: the cut of the stored attempt history.
MONITOR_AS_OF = dt.datetime(2026, 6, 1)
# Dataset whose catalog entries are checked by default: the busiest one.
CATALOG_DATASET = "musteri_db"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backup_log")


def backup_summary(spark: SparkSession, root: str) -> DataFrame:
    return m.backup_summary(_log(spark, root))


def last_success(spark: SparkSession, root: str) -> DataFrame:
    return m.last_success(_log(spark, root))


def active_alerts(spark: SparkSession, root: str) -> DataFrame:
    return m.active_alerts(read_table(spark, root, "backup_alert"))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return m.status_counts(_log(spark, root))


def backup_log_listing(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root).orderBy(F.desc("log_id"))


def alert_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backup_alert").orderBy(F.desc("alert_id"))


def catalog_latest(spark: SparkSession, root: str) -> DataFrame:
    return m.catalog_latest(read_table(spark, root, "backup_catalog"), CATALOG_DATASET)


def backup_summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    return m.backup_summary_rollup(_log(spark, root))


def daily_backup_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return m.daily_backup_success_rate(_log(spark, root))


def backup_staleness(spark: SparkSession, root: str) -> DataFrame:
    return m.backup_staleness(_log(spark, root), MONITOR_AS_OF)


def stuck_attempts(spark: SparkSession, root: str) -> DataFrame:
    return m.stuck_attempts(_log(spark, root), MONITOR_AS_OF)


def backup_finish_odds(spark: SparkSession, root: str) -> DataFrame:
    """The chance of every running attempt to end within the next hour."""
    return finish_odds(_log(spark, root), MONITOR_AS_OF)


def backup_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return m.backup_duration_stats(_log(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return m.approx_duration_quantiles(_log(spark, root))


def duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return m.duration_anomalies(_log(spark, root))


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return m.failure_streaks(_log(spark, root))


def alert_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return m.alert_reconciliation(_log(spark, root), read_table(spark, root, "backup_alert"))


def catalog_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return m.catalog_log_reconciliation(_log(spark, root),
                                        read_table(spark, root, "backup_catalog"))


def top_failure_messages(spark: SparkSession, root: str) -> DataFrame:
    return m.top_failure_messages(_log(spark, root), 10)


def monthly_backup_volume(spark: SparkSession, root: str) -> DataFrame:
    return m.monthly_backup_volume(read_table(spark, root, "backup_catalog"))


def overlapping_attempts(spark: SparkSession, root: str) -> DataFrame:
    return m.overlapping_attempts(_log(spark, root), MONITOR_AS_OF)


def full_copy_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Longest time between consecutive successful full copies per dataset."""
    return m.full_copy_gaps(_log(spark, root))


def diff_chain_check(spark: SparkSession, root: str) -> DataFrame:
    return m.diff_chain_check(_log(spark, root))


def restore_point_chain(spark: SparkSession, root: str) -> DataFrame:
    return m.restore_point_chain(_log(spark, root), MONITOR_AS_OF)


def snapshot_retention(spark: SparkSession, root: str) -> DataFrame:
    """Which stored copies the last 30 days can do without."""
    return m.snapshot_retention(_log(spark, root), read_table(spark, root, "backup_catalog"),
                                MONITOR_AS_OF - dt.timedelta(days=30), MONITOR_AS_OF)


def backup_run_states(spark: SparkSession, root: str) -> DataFrame:
    """Current state per attempt folded from the event feed."""
    return fold_run_states(read_table(spark, root, "run_events"))


def backup_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored log merged with the folded events, written whole and read back."""
    merged = upsert_backup_log(_log(spark, root),
                               fold_run_states(read_table(spark, root, "run_events")))
    path = version_path(new_workspace(spark, "backup-log"), 1)
    write_whole(merged.select(*BACKUP_LOG_COLUMNS), path)
    return spark.read.parquet(path)


def raise_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for failed attempts that have none yet. The alert table is the stored alerts
    plus appended segments; the new alerts are appended as one segment and read back, and a
    second pass over the grown table raises nothing."""
    table = f"{new_workspace(spark, 'alerts')}/backup_alert"
    base = table_path(root, "backup_alert")
    alerts = read_segments(spark, table, BACKUP_ALERT, base=base)
    fresh = new_alerts(_log(spark, root), alerts)
    write_whole(fresh.select(*ALERT_COLUMNS), segment_path(table, "000000000001"))
    return spark.read.parquet(segment_path(table, "000000000001"))
