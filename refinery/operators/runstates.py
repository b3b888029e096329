"""Snapshot attempts as append-only events, folded into one current state per attempt.

An attempt writes a start event (``seq`` 0) and, when it ends, a finish event (``seq`` 1) with
its final status. Events may arrive twice or late; the fold is a per-attempt aggregate whose
result depends only on the set of events, never on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.ids import assign_ids
from refinery.operators.routing import max_id
from refinery.sources.schemas import ALERT_COLUMNS, BACKUP_LOG_COLUMNS

# Words used in alert descriptions for each snapshot kind.
KIND_WORDS = {"FULL": "Full", "DIFFERENTIAL": "Differential", "COPY_ONLY": "Copy-only"}
ALERT_TYPE = "BACKUP_FAILED"


def fold_run_states(events: DataFrame) -> DataFrame:
    """One row per ``log_id``: start time from the seq-0 event; status, message and finish
    time from the highest-seq event (STARTED while only the start is known)."""
    last = F.max_by(F.struct("seq", "status", "message", "ts"), F.col("seq"))
    folded = (events.groupBy("log_id")
              .agg(F.max("dataset").alias("dataset"), F.max("kind").alias("kind"),
                   F.max("path").alias("path"),
                   F.min(F.when(F.col("seq") == 0, F.col("ts"))).alias("started_at"),
                   last.alias("last")))
    started_only = F.col("last.seq") == 0
    return folded.select(
        "log_id", "dataset", "kind", "path",
        F.when(started_only, F.lit("STARTED")).otherwise(F.col("last.status")).alias("status"),
        F.col("last.message").alias("message"),
        "started_at",
        F.when(started_only, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("last.ts"))
        .alias("finished_at"))


def upsert_backup_log(log: DataFrame, states: DataFrame) -> DataFrame:
    """Merge folded states into the stored log by ``log_id``: ids only in the log stay; ids in
    the events take the folded state, keeping the log's dataset, kind and path where it has
    the id, and its start time when the events hold no start. Idempotent."""
    old = log.select(*[F.col(c).alias(f"o_{c}") for c in BACKUP_LOG_COLUMNS])
    new = states.select(*[F.col(c).alias(f"n_{c}") for c in BACKUP_LOG_COLUMNS])
    j = old.join(new, F.col("o_log_id") == F.col("n_log_id"), "full_outer")
    has_new = F.col("n_log_id").isNotNull()

    def pick(c: str, prefer_old: bool) -> Column:
        if prefer_old:
            return F.when(F.col("o_log_id").isNotNull(), F.col(f"o_{c}")).otherwise(
                F.col(f"n_{c}"))
        return F.when(has_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))

    return j.select(
        F.coalesce("o_log_id", "n_log_id").alias("log_id"),
        pick("dataset", True).alias("dataset"), pick("kind", True).alias("kind"),
        pick("path", True).alias("path"), pick("status", False).alias("status"),
        pick("message", False).alias("message"),
        F.when(has_new, F.coalesce("n_started_at", "o_started_at"))
        .otherwise(F.col("o_started_at")).alias("started_at"),
        pick("finished_at", False).alias("finished_at"))


def alert_description(kind: Column, message: Column) -> Column:
    word = None
    for k, w in KIND_WORDS.items():
        word = F.when(kind == k, w) if word is None else word.when(kind == k, w)
    return F.concat(word.otherwise(kind), F.lit(" snapshot failed: "),
                    F.coalesce(message, F.lit("unknown error")))


def new_alerts(log: DataFrame, alerts: DataFrame, start_after: int | None = None) -> DataFrame:
    """One ACTIVE alert per FAILED attempt whose log_id has no alert yet (in any status);
    ids continue the alert ids in log_id order. Rerunning after appending raises nothing."""
    if start_after is None:
        start_after = max_id(alerts, "alert_id")
    failed = (log.filter(F.col("status") == "FAILED")
              .join(alerts.filter(F.col("log_id").isNotNull()).select("log_id"), "log_id",
                    "left_anti"))
    return (assign_ids(failed, "log_id", "alert_id", start_after)
            .select("alert_id", "log_id", "dataset", F.lit(ALERT_TYPE).alias("alert_type"),
                    alert_description(F.col("kind"), F.col("message")).alias("description"),
                    F.col("finished_at").alias("raised_at"), F.lit("ACTIVE").alias("status"))
            .select(*ALERT_COLUMNS))
