"""Named snapshot queries over a dataset root (customer tables and the clean layer's last
full copy ``clean_at_full``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.snapshots import diff_multiset, restore_multiset
from refinery.plans.backup import (MonitorStore, copy_path, diff_snapshot as take_diff,
                                   full_snapshot as take_full, read_snapshot_tables,
                                   restore_table)
from refinery.session import new_workspace
from refinery.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1)
# The customer dataset: its tables and their keys.
CRM_DATASET = "crm"
CRM_TABLES = ["customer_raw", "customer_clean", "etl_log"]
CLEAN_KEY = ["customer_id"]


def full_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy every table of the customer dataset; report each copy's rows as read back."""
    store = MonitorStore(new_workspace(spark, "backup"))
    tables = {name: read_table(spark, root, name) for name in CRM_TABLES}
    result = take_full(spark, store, CRM_DATASET, tables, now=AS_OF)
    if not result.ok:
        raise RuntimeError(result.error)
    return (read_snapshot_tables(spark, store).filter(F.col("log_id") == result.log_id)
            .select("table_name", "row_count"))


def _clean_chain(spark: SparkSession, root: str):
    """A store whose last full copy of the clean layer is ``clean_at_full``, then a
    differential against the current ``customer_clean``."""
    store = MonitorStore(new_workspace(spark, "backup"))
    full = take_full(spark, store, CRM_DATASET,
                     {"customer_clean": read_table(spark, root, "clean_at_full")}, now=AS_OF)
    if not full.ok:
        raise RuntimeError(full.error)
    diff = take_diff(spark, store, CRM_DATASET,
                     {"customer_clean": read_table(spark, root, "customer_clean")},
                     {"customer_clean": CLEAN_KEY}, now=AS_OF)
    if not diff.ok:
        raise RuntimeError(diff.error)
    return store, diff


def diff_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the clean layer changed since its last full copy, as stored by the
    differential and read back."""
    store, diff = _clean_chain(spark, root)
    return spark.read.parquet(copy_path(spark, store, diff.log_id, "customer_clean"))


def diff_snapshot_keyless(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row multiset differences between the last full copy and the current layer."""
    return diff_multiset(read_table(spark, root, "clean_at_full"),
                         read_table(spark, root, "customer_clean"))


def snapshot_restore(spark: SparkSession, root: str) -> DataFrame:
    """The clean layer rebuilt from the full copy plus the newest differential."""
    store, _ = _clean_chain(spark, root)
    return restore_table(spark, store, CRM_DATASET, "customer_clean", CLEAN_KEY)


def snapshot_restore_keyless(spark: SparkSession, root: str) -> DataFrame:
    """The clean layer rebuilt, without using its key, from the full copy plus the stored
    multiset differential: proves a keyless differential restores exactly (duplicates too)."""
    store = MonitorStore(new_workspace(spark, "backup"))
    base = read_table(spark, root, "clean_at_full")
    full = take_full(spark, store, CRM_DATASET, {"customer_clean": base}, now=AS_OF)
    diff = take_diff(spark, store, CRM_DATASET,
                     {"customer_clean": read_table(spark, root, "customer_clean")},
                     {"customer_clean": None}, now=AS_OF)
    if not (full.ok and diff.ok):
        raise RuntimeError(full.error or diff.error)
    stored_base = spark.read.parquet(copy_path(spark, store, full.log_id, "customer_clean"))
    stored_diff = spark.read.parquet(copy_path(spark, store, diff.log_id, "customer_clean"))
    return restore_multiset(stored_base, stored_diff)
