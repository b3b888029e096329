"""Jobs that merge, update and erase customers after the cleansing run, and their named queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.times import wall_clock
from refinery.operators.history import customer_periods
from refinery.operators.ids import assign_ids
from refinery.operators.routing import max_id
from refinery.operators.staging import build_staging
from refinery.operators.upkeep import (erasure_requests, merged_duplicates, submissions_to_erase,
                                       updated_customers)
from refinery.plans.cleansing import AS_OF, cleansed
from refinery.plans.etl import EtlStore, publish_clean, read_clean, read_staging_judged
from refinery.session import new_workspace, stored
from refinery.sources.layers import segment_path, version_path, write_whole
from refinery.sources.schemas import CLEAN, CLEAN_COLUMNS, ETL_LOG
from refinery.sources.tables import ensure_parallelism, read_table


def merge_duplicates(spark: SparkSession, store: EtlStore, now: dt.datetime) -> DataFrame:
    """Appends one customer for each e-mail whose rejected copies agree, and returns all groups. Merged
    e-mails are clean from then on, so another call appends nothing."""
    clean = read_clean(spark, store)
    groups = stored(merged_duplicates(read_staging_judged(spark, store), clean), "duplicates")
    merged = assign_ids(groups.filter("state = 'merged'"), "source_raw_id", "customer_id",
                        max_id(clean, "customer_id"))
    publish_clean(spark, store, merged.withColumn("inserted_at", wall_clock(now)).select(*CLEAN_COLUMNS),
                  "merge_duplicates", now)
    conflicts = groups.filter("state = 'conflict'").withColumn("customer_id", F.lit(None).cast("long"))
    return merged.unionByName(conflicts).select(
        "email", "candidates", "state", "customer_id", "first_name", "last_name", "phone", "birth_date",
        "city", "source_raw_id")


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers rescued from submissions that a cleansing run rejected as copies of each other."""
    return merge_duplicates(spark, cleansed(spark, root, "merge"), AS_OF)


def update_customers(spark: SparkSession, staging: DataFrame, clean: DataFrame, work: str,
                     now: dt.datetime) -> DataFrame:
    """Writes the updated clean layer as one new version under ``work``, logs how many customers changed
    and returns the layer."""
    path = version_path(f"{work}/clean", 1)
    write_whole(updated_customers(staging, clean), path)
    changed = spark.read.parquet(path).filter("updated").count()
    write_whole(spark.createDataFrame([(1, "update_clean", "customers brought up to date", changed, now)],
                                      ETL_LOG).coalesce(1), segment_path(f"{work}/etl_log", "update"))
    return spark.read.schema(CLEAN).parquet(path)


def update_clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """The clean layer with every customer's latest valid submission taken over."""
    raw = ensure_parallelism(read_table(spark, root, "customer_raw"))
    return update_customers(spark, build_staging(raw), read_table(spark, root, "customer_clean"),
                            new_workspace(spark, "update"), AS_OF)


def erase_customers(raw: DataFrame, clean: DataFrame, full_copy: DataFrame, work: str) -> DataFrame:
    """Writes the raw table and the full copy anew under ``work``, without the customers deleted from the
    clean layer, and lists the erased records. The full copy, which names them, is written last: a rerun
    after a stop still knows whom to erase."""
    requests = stored(erasure_requests(full_copy, clean), "requests")
    erased = stored(submissions_to_erase(build_staging(raw), requests, clean), "erased")
    write_whole(raw.join(erased, "raw_id", "left_anti").select(*raw.columns),
                version_path(f"{work}/customer_raw", 1))
    write_whole(full_copy.join(requests, "customer_id", "left_anti").select(*full_copy.columns),
                version_path(f"{work}/full_copy", 1))
    return (requests.select(F.lit("clean_at_full").alias("table_name"), F.col("customer_id").alias("record_id"))
            .unionByName(erased.select(F.lit("customer_raw").alias("table_name"),
                                       F.col("raw_id").alias("record_id"))))


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """The records erased of customers that were deleted since the last full copy."""
    return erase_customers(ensure_parallelism(read_table(spark, root, "customer_raw")),
                           read_table(spark, root, "customer_clean"), read_table(spark, root, "clean_at_full"),
                           new_workspace(spark, "erase"))


def keep_history(staging: DataFrame, clean: DataFrame, path: str) -> DataFrame:
    """Writes every customer's details over time as the table ``path`` and returns it. It follows from the records alone,
    so a rerun writes the same rows again."""
    write_whole(customer_periods(staging, clean), path)
    return staging.sparkSession.read.parquet(path)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """What each clean customer's details were at any time."""
    raw = ensure_parallelism(read_table(spark, root, "customer_raw"))
    return keep_history(build_staging(raw, keep=["ingested_at"]), read_table(spark, root, "customer_clean"),
                        version_path(f"{new_workspace(spark, 'history')}/customer_history", 1))
