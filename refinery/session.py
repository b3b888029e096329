"""Spark session and shared working-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "refinery", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    ``checkpoint_dir`` names the folder for intermediate tables (``spark.checkpoint.dir``); on a
    cluster it must be shared storage. It can only be set when the session is created.

    Timestamps are zone-less (``timestamp_ntz``) and the session zone is pinned to UTC, so date
    arithmetic does not depend on the machine. Adaptive execution re-plans joins and coalesces
    shuffle partitions at run time; skew-join splitting stays on as a second line of defence
    behind the explicit hot-key handling in :mod:`refinery.operators.skew`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, for intermediate tables and reliable
    checkpoints. Every executor must be able to reach it, so there is no fallback: a session
    without the setting raises an error."""
    path = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share "
                           "when the session is created")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's written tables."""
    root = checkpoint_root(spark)
    return f"{root}/refinery/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in a new folder of its own and read back: later steps neither
    repeat its work nor depend on the executors that did it."""
    path = f"{new_workspace(df.sparkSession, label)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with the os module."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


__all__ = ["build_session", "checkpoint_root", "new_workspace", "stored", "local_path", "is_local_fs"]
