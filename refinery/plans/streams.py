"""Named streaming queries: each runs its stream over the stored table until every file is
read (an available-now trigger), then returns the published result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from refinery.session import new_workspace
from refinery.sources.tables import table_path
from refinery.streaming.customers import (current_staging, incremental_load_stream,
                                          read_clean_layer, staging_streams)
from refinery.streaming.run_states import (alert_stream, current_states,
                                           failure_window_stream, failure_windows, overdue_attempts,
                                           read_alerts, run_state_stream)

AS_OF = dt.datetime(2026, 7, 1)


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_run_states(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "stream-states")
    _finish(run_state_stream(spark, table_path(root, "run_events"), f"{ws}/states",
                             f"{ws}/checkpoint"))
    return current_states(spark, f"{ws}/states")


def stream_stuck_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Attempts on the live feed without an end after 24 hours, as of its latest event."""
    ws = new_workspace(spark, "stream-stuck")
    _finish(run_state_stream(spark, table_path(root, "run_events"), f"{ws}/states", f"{ws}/checkpoint"))
    return overdue_attempts(spark, f"{ws}/states")


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "stream-alerts")
    _finish(alert_stream(spark, table_path(root, "run_events"), f"{ws}/alerts",
                         f"{ws}/checkpoint"))
    return read_alerts(spark, f"{ws}/alerts")


def stream_failure_windows(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "stream-windows")
    _finish(failure_window_stream(spark, table_path(root, "run_events"), f"{ws}/windows",
                                  f"{ws}/checkpoint"))
    return failure_windows(spark, f"{ws}/windows")


def stream_staging(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "stream-staging")
    _finish(*staging_streams(spark, table_path(root, "customer_raw"), f"{ws}/staging",
                             f"{ws}/email_counts", f"{ws}/checkpoint"))
    return current_staging(spark, f"{ws}/staging", f"{ws}/email_counts")


def stream_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "stream-load")
    base = table_path(root, "customer_clean")
    _finish(incremental_load_stream(spark, table_path(root, "customer_raw"), f"{ws}/clean",
                                    f"{ws}/email_counts", f"{ws}/checkpoint",
                                    clean_base=base, now=AS_OF))
    return read_clean_layer(spark, f"{ws}/clean", base)
