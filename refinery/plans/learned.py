"""Named queries for clustering and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.identity import connected_components, link_keys
from refinery.operators.learning import (city_model, failure_risk_model, resolve_city_spellings,
                                         score_attempts)
from refinery.operators.runstates import fold_run_states
from refinery.operators.staging import build_staging
from refinery.session import checkpoint_root
from refinery.sources.tables import ensure_parallelism, read_table


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Records linked through shared e-mails or valid phones, as connected components."""
    checkpoint_root(spark)
    staged = build_staging(ensure_parallelism(read_table(spark, root, "customer_raw")))
    return connected_components(staged.select("raw_id"), link_keys(staged))


def backup_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of every attempt in the event feed (the attempts after the stored
    history), from a smoothed per-(dataset, kind) failure rate learned on that history. The
    attempt's current status is shown beside it, so finished ones double as a held-out check."""
    model = failure_risk_model(read_table(spark, root, "backup_log"))
    states = fold_run_states(read_table(spark, root, "run_events"))
    upcoming = states.select("log_id", "dataset", "kind", "started_at", "status")
    return score_attempts(model, upcoming).select("log_id", "dataset", "kind", "started_at",
                                                  "status", F.col("risk").alias("failure_risk"))


def city_spelling_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The city proposed for each spelling outside the alias list, learned from the corrections that
    clerks made by hand."""
    return resolve_city_spellings(read_table(spark, root, "customer_raw"),
                                  city_model(read_table(spark, root, "city_corrections")))
