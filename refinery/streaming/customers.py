"""Customer records judged and loaded continuously as they land in the raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from refinery.functions import normalize_email
from refinery.operators.routing import new_customers
from refinery.operators.skew import HOT_KEY_MIN_ROWS
from refinery.operators.staging import STAGING_COLUMNS, build_staging
from refinery.operators.validate import email_counts, reason_column, with_copies
from refinery.profiles import CUSTOMER_PROFILE, CleansingProfile
from refinery.sources.layers import read_paths
from refinery.sources.schemas import CLEAN, RAW
from refinery.streaming.common import (COMPACT_EVERY, append_rows, batch_segment, file_stream,
                                       publish_changes, read_appended, read_current)

EMAIL_COUNTS = T.StructType([T.StructField("email", T.StringType()),
                             T.StructField("occurrences", T.LongType())])


def _base_reason(staged: DataFrame, profile: CleansingProfile) -> DataFrame:
    """Reason from the row's own fields only (every rule but the duplicate rule)."""
    return (staged.withColumn("copies", F.lit(None).cast("long"))
            .withColumn("base_reason", reason_column(profile)).drop("copies"))


def staging_streams(spark: SparkSession, raw: str, staging: str, counts: str,
                    checkpoint: str, profile: CleansingProfile = CUSTOMER_PROFILE,
                    max_files_per_trigger: int | None = None,
                    once: bool = True) -> list[StreamingQuery]:
    """Two queries over the raw stream: standardised rows with their own-field reason go to a
    Parquet file sink (exactly once through its commit log), and a streaming count per e-mail
    keeps the duplicate counts across batches in state, published per batch."""
    source = file_stream(spark, raw, RAW, max_files_per_trigger)
    rows = _base_reason(build_staging(source, profile), profile)
    q1 = (rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rows")
          .outputMode("append"))
    q1 = (q1.trigger(availableNow=True) if once else q1).start(staging)

    emails = (source.select(normalize_email(F.col("email")).alias("email"))
              .filter(F.col("email").isNotNull())
              .groupBy("email").agg(F.count(F.lit(1)).alias("occurrences")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_changes(spark, counts, batch, batch_id, ["email"], EMAIL_COUNTS)

    q2 = (emails.writeStream.outputMode("update")
          .option("checkpointLocation", f"{checkpoint}/emails").foreachBatch(publish))
    q2 = (q2.trigger(availableNow=True) if once else q2).start()
    return [q1, q2]


def current_staging(spark: SparkSession, staging: str, counts: str,
                    hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Staged rows with their reason as of everything read so far: the own-field reason, or
    'email_duplicate' once the e-mail has been seen more than once."""
    rows = spark.read.parquet(staging)
    copied = with_copies(rows, read_current(spark, counts, ["email"], EMAIL_COUNTS),
                         hot_min_rows)
    reason = F.coalesce(F.col("base_reason"), F.when(F.col("copies") > 1,
                                                     F.lit("email_duplicate")))
    return copied.select(*STAGING_COLUMNS, reason.alias("reason"))


def incremental_load_stream(spark: SparkSession, raw: str, clean: str, counts: str,
                            checkpoint: str, clean_base: str | None = None,
                            now: dt.datetime | None = None,
                            profile: CleansingProfile = CUSTOMER_PROFILE,
                            max_files_per_trigger: int | None = None,
                            once: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Load valid customers as raw rows arrive, each exactly once.

    A row is loaded when its own fields pass every rule, its e-mail has been seen exactly once
    so far (earlier batches plus this one), and no clean customer has the e-mail. A later copy
    does not unload it, as in the batch job. Each batch reads the e-mail counts and clean
    segments of earlier batches only and writes its own, so replaying a batch is idempotent. Both are
    compacted every ``compact_every`` batches.
    """
    source = file_stream(spark, raw, RAW, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            load_time = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            staged = build_staging(batch, profile)
            here = email_counts(staged)
            seen = (read_current(spark, counts, ["email"], EMAIL_COUNTS, before=batch_id)
                    .join(here.select("email"), "email", "left_semi"))
            totals = (here.unionByName(seen).groupBy("email")
                      .agg(F.sum("occurrences").cast("long").alias("occurrences")))
            publish_changes(spark, counts, totals, batch_id, ["email"], EMAIL_COUNTS, compact_every)
            totals = read_paths(spark, [batch_segment(counts, batch_id)], EMAIL_COUNTS)
            judged = with_copies(staged, totals).withColumn("reason", reason_column(profile))
            earlier = read_appended(spark, clean, CLEAN, clean_base, before=batch_id)
            append_rows(spark, clean, new_customers(judged, earlier, load_time), batch_id, compact_every)
        finally:
            batch.unpersist()

    writer = (source.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return (writer.trigger(availableNow=True) if once else writer).start()


def read_clean_layer(spark: SparkSession, clean: str, clean_base: str | None = None
                     ) -> DataFrame:
    return read_appended(spark, clean, CLEAN, clean_base)
