"""Live attempt states, failure alerts and hourly failure counts from the event feed.

Every job reads the event table as a file stream, keeps its progress in a checkpoint folder,
and writes only what each micro-batch changed to a location named by the batch id, so a
restarted query that replays a batch rewrites exactly the same output; readers take the newest
row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.times import as_utc_instant, instant_as_utc_wall_clock
from refinery.operators.routing import max_id
from refinery.operators.runstates import fold_run_states, new_alerts
from refinery.sources.schemas import ALERT_COLUMNS, BACKUP_ALERT, BACKUP_LOG, RUN_EVENTS
from refinery.streaming.common import (COMPACT_EVERY, append_rows, file_stream, publish_changes,
                                       read_appended, read_current)

FAILED_ATTEMPTS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("log_id", T.LongType()),
])


def _start(df: DataFrame, checkpoint: str, fn, mode: str, once: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(fn))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def run_state_stream(spark: SparkSession, events: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     once: bool = True,
                     compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep one current state per attempt in ``target``. The fold is a streaming aggregate
    whose state holds one row per attempt; because it only takes minima and the highest-seq
    event, a repeated event changes nothing and a late start still sets the start time."""
    stream = file_stream(spark, events, RUN_EVENTS, max_files_per_trigger)
    states = fold_run_states(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_changes(spark, target, batch.select(*BACKUP_LOG.fieldNames()), batch_id,
                        ["log_id"], BACKUP_LOG, compact_every)

    return _start(states, checkpoint, publish, "update", once)


def current_states(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, ["log_id"], BACKUP_LOG)


def overdue_attempts(spark: SparkSession, target: str, hours: int = 24) -> DataFrame:
    """Attempts of :func:`run_state_stream` that started over ``hours`` before the feed's latest event and have no end yet.

    Read it at any time while the feed runs: an attempt is listed once it is overdue and no longer when its end
    arrives, however late. An end without a start is never listed."""
    states = current_states(spark, target)
    latest = states.agg(F.greatest(F.max("started_at"), F.max("finished_at"))).scalar()
    overdue_at = F.col("started_at") + F.make_dt_interval(hours=F.lit(hours))
    return (states.filter(F.col("finished_at").isNull()).withColumn("overdue_at", overdue_at)
            .filter(F.col("overdue_at") < latest)
            .select("log_id", "dataset", "kind", "path", "started_at", "overdue_at"))


def alert_stream(spark: SparkSession, events: str, alerts: str, checkpoint: str,
                 base_alerts: str | None = None, max_files_per_trigger: int | None = None,
                 once: bool = True) -> StreamingQuery:
    """Append one ACTIVE alert per failed attempt as failure events arrive. Each batch
    compares with the alerts of earlier batches (and a base table), so a failure delivered
    twice, in one batch or across batches and restarts, raises one alert."""
    stream = file_stream(spark, events, RUN_EVENTS, max_files_per_trigger)
    failures = stream.filter(F.col("status") == "FAILED")

    def publish(batch: DataFrame, batch_id: int) -> None:
        one = (batch.groupBy("log_id")
               .agg(F.min_by(F.struct("dataset", "kind", "message", "ts"), F.col("ts"))
                    .alias("e"))
               .select("log_id", F.col("e.dataset").alias("dataset"),
                       F.col("e.kind").alias("kind"), F.lit("FAILED").alias("status"),
                       F.col("e.message").alias("message"), F.col("e.ts").alias("finished_at")))
        earlier = read_appended(spark, alerts, BACKUP_ALERT, base_alerts, before=batch_id)
        fresh = new_alerts(one, earlier, max_id(earlier, "alert_id"))
        append_rows(spark, alerts, fresh.select(*ALERT_COLUMNS), batch_id)

    return _start(failures, checkpoint, publish, "append", once)


def read_alerts(spark: SparkSession, alerts: str, base_alerts: str | None = None) -> DataFrame:
    return read_appended(spark, alerts, BACKUP_ALERT, base_alerts)


def failure_window_stream(spark: SparkSession, events: str, target: str, checkpoint: str,
                          window: str = "1 hour", max_files_per_trigger: int | None = None,
                          once: bool = True,
                          compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Failed attempts with their dataset and event-time hour, each stored once however often its
    event comes. Nothing waits for a watermark, so an event counts however late it is."""
    stream = file_stream(spark, events, RUN_EVENTS, max_files_per_trigger)
    start = F.window(as_utc_instant(F.col("ts")), window)["start"]
    failed = (stream.filter(F.col("status") == "FAILED")
              .select("dataset", instant_as_utc_wall_clock(start).alias("window_start"), "log_id"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_changes(spark, target, batch.distinct(), batch_id, FAILED_ATTEMPTS.fieldNames(),
                        FAILED_ATTEMPTS, compact_every)

    return _start(failed, checkpoint, publish, "append", once)


def failure_windows(spark: SparkSession, target: str) -> DataFrame:
    """Distinct failed attempts per dataset and window."""
    attempts = read_current(spark, target, FAILED_ATTEMPTS.fieldNames(), FAILED_ATTEMPTS)
    return attempts.groupBy("dataset", "window_start").agg(F.count("log_id").alias("failures"))
