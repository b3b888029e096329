"""Data-quality reports over the raw, staging, clean and reject layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions import (date_shape_name, digit_shape, email_domain, email_invalid,
                                is_ascii_digits, phone_bad_length, phone_not_numeric)
from refinery.functions.rules import EMAIL_SHAPE
from refinery.functions.times import micros_between
from refinery.operators.scan import running_max
from refinery.operators.validate import duplicate_emails


def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))


def rejects_per_reason(reject: DataFrame) -> DataFrame:
    return (reject.groupBy("reason").agg(_rows().alias("rejects"))
            .orderBy(F.desc("rejects"), F.asc("reason")))


def customers_per_city(clean: DataFrame) -> DataFrame:
    """NULL and '' are separate groups; grouping is exact and case-sensitive."""
    return (clean.groupBy("city").agg(_rows().alias("customers"))
            .orderBy(F.desc("customers"), F.asc_nulls_last("city")))


def email_issue_count(staging: DataFrame, shape: str = EMAIL_SHAPE) -> DataFrame:
    e = F.col("email")
    return staging.agg(F.count_if(e.isNull() | email_invalid(e, shape)).alias("email_issues"))


def phone_issue_count(staging: DataFrame, length: int = 11) -> DataFrame:
    p = F.col("phone")
    return staging.agg(F.count_if(p.isNull() | phone_not_numeric(p) | phone_bad_length(p, length))
                       .alias("phone_issues"))


def date_issue_count(staging: DataFrame) -> DataFrame:
    return staging.agg(F.count_if(F.col("birth_date").isNull()).alias("date_issues"))


def _labelled_count(df: DataFrame, label: str) -> DataFrame:
    return df.agg(_rows().alias("row_count")).select(F.lit(label).alias("label"),
                                                            "row_count")


def layer_counts(raw: DataFrame, staging: DataFrame, clean: DataFrame,
                 reject: DataFrame) -> DataFrame:
    """One row of four counts: four one-row aggregates, unioned and pivoted into columns."""
    labels = ["raw_rows", "staging_rows", "clean_rows", "reject_rows"]
    counts = _labelled_count(raw, labels[0])
    for df, label in zip([staging, clean, reject], labels[1:]):
        counts = counts.unionByName(_labelled_count(df, label))
    return counts.groupBy().pivot("label", labels).agg(F.first("row_count")).select(*labels)


def before_after(raw: DataFrame, clean: DataFrame, reject: DataFrame) -> DataFrame:
    return (_labelled_count(raw, "raw").unionByName(_labelled_count(clean, "clean"))
            .unionByName(_labelled_count(reject, "reject")))


def reject_reason_by_city(judged: DataFrame) -> DataFrame:
    return (judged.filter(F.col("reason").isNotNull())
            .groupBy("city", "reason").agg(_rows().alias("rejects")))


def daily_quality_trend(judged: DataFrame) -> DataFrame:
    """Needs ``ingested_at`` carried through staging. Rows with NULL load time form one group."""
    return (judged.groupBy(F.to_date("ingested_at").alias("day"))
            .agg(_rows().alias("raw_rows"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected"))
            .withColumn("reject_rate", F.col("rejected").cast("double") / F.col("raw_rows")))


def duplicate_email_groups(staging: DataFrame) -> DataFrame:
    """One row per duplicated e-mail. Distinct counts are planned as a two-level aggregate
    (first by e-mail and value), so a very frequent address is still spread."""
    groups = (staging.filter(F.col("email").isNotNull())
              .groupBy("email")
              .agg(_rows().alias("occurrences"),
                   F.min("raw_id").alias("first_raw_id"),
                   F.max("raw_id").alias("last_raw_id"),
                   F.count_distinct("first_name").alias("first_names"),
                   F.count_distinct("phone").alias("phones")))
    return groups.filter(F.col("occurrences") > 1)


def top_duplicate_emails(staging: DataFrame, k: int = 20) -> DataFrame:
    """A top-k report: the ``k`` most repeated e-mails."""
    top = duplicate_emails(staging).orderBy(F.desc("occurrences"), F.asc("email")).limit(k)
    rank = Window.orderBy(F.desc("occurrences"), F.asc("email"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "email",
                      "occurrences")


def email_domain_quality(judged: DataFrame, shape: str = EMAIL_SHAPE) -> DataFrame:
    e = F.col("email")
    return (judged.filter(e.isNotNull())
            .groupBy(email_domain(e).alias("domain"))
            .agg(_rows().alias("rows"),
                 F.count_if(email_invalid(e, shape)).alias("invalid"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected")))


def phone_format_profile(staging: DataFrame, length: int = 11) -> DataFrame:
    """Shapes of the numbers as submitted (``src_phone``), and how many standardise to valid ones."""
    ok = is_ascii_digits(F.col("phone")) & (F.length("phone") == length)
    return (staging.groupBy(digit_shape(F.col("src_phone")).alias("shape"))
            .agg(_rows().alias("rows"), F.count_if(ok).alias("valid_after_standardising")))


def birth_date_format_profile(raw: DataFrame) -> DataFrame:
    return (raw.groupBy(date_shape_name(F.col("birth_date")).alias("format"))
            .agg(_rows().alias("rows")))


def exact_repeat_submissions(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Groups of identical text fields (NULL equals NULL in grouping). Partial aggregation
    keeps a very common record cheap."""
    return (raw.groupBy(*fields)
            .agg(F.min("raw_id").alias("first_raw_id"), F.max("raw_id").alias("last_raw_id"),
                 _rows().alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_raw_id", "last_raw_id", "copies"))


def age_band_distribution(clean: DataFrame, on: dt.date, width: int = 10) -> DataFrame:
    """Whole years completed on ``on`` (a birthday on that day counts), in bands of ``width``."""
    b = F.col("birth_date")
    day = F.lit(on)
    years = F.year(day) - F.year(b) - F.when(
        (F.month(b) > F.month(day)) | ((F.month(b) == F.month(day))
                                       & (F.dayofmonth(b) > F.dayofmonth(day))), 1).otherwise(0)
    band = (F.floor(years / width) * width).cast("int")
    return (clean.groupBy(F.when(b.isNotNull(), band).alias("band"))
            .agg(_rows().alias("customers")))


def etl_load_latency(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Hours from landing to loading per month of loading. ``raw_id`` is unique on the raw
    side, so this is a plain key join."""
    pairs = (clean.select("source_raw_id", "inserted_at")
             .join(raw.select(F.col("raw_id").alias("source_raw_id"), "ingested_at"),
                   "source_raw_id", "inner")
             .filter(F.col("inserted_at").isNotNull() & F.col("ingested_at").isNotNull()))
    hours = micros_between(F.col("ingested_at"), F.col("inserted_at")).cast("double") / F.lit(
        3_600_000_000.0)
    return (pairs.groupBy(F.trunc(F.to_date("inserted_at"), "month").alias("month"))
            .agg(_rows().alias("customers"), F.avg(hours).alias("mean_hours"),
                 F.max(hours).alias("max_hours")))


# Step-log rows per scan bucket when runs are rebuilt from the log.
LOG_BUCKET_ROWS = 1 << 16


def etl_run_history(log: DataFrame) -> DataFrame:
    """One row per run: a 'start' row and the rows after it up to the next 'start', by log_id.

    Each row's run is the largest 'start' log_id at or before it, found with an ordered running
    maximum cut into log_id buckets, so the log is never sorted in a single task.
    """
    step = F.col("step")
    tagged = running_max(log, F.when(step == "start", F.col("log_id")), [F.col("log_id")],
                         F.floor(F.col("log_id") / LOG_BUCKET_ROWS), "run_log_id")
    runs = tagged.filter(F.col("run_log_id").isNotNull())

    def count_of(name):
        return F.max(F.when(step == name, F.col("row_count")))

    return (runs.groupBy("run_log_id")
            .agg(F.max(F.when(F.col("log_id") == F.col("run_log_id"), F.col("logged_at")))
                 .alias("started_at"),
                 F.max("logged_at").alias("ended_at"),
                 F.max((step == "error").cast("int")).alias("has_error"),
                 F.max((step == "finish").cast("int")).alias("has_finish"),
                 count_of("load_staging").alias("raw_rows"),
                 count_of("load_reject").alias("rejected"),
                 count_of("load_clean").alias("loaded"))
            .select("run_log_id", "started_at", "ended_at",
                    F.when(F.col("has_error") == 1, "error")
                    .when(F.col("has_finish") == 1, "finished")
                    .otherwise("incomplete").alias("outcome"),
                    "raw_rows", "rejected", "loaded"))


def approx_distinct_emails(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct e-mails per city; sketches merge map-side, so memory
    per group is fixed whatever the volume. ``rsd`` 0.01 keeps estimates well inside 5%."""
    return (staging.filter(F.col("email").isNotNull())
            .groupBy("city")
            .agg(_rows().alias("rows"),
                 F.approx_count_distinct("email", rsd).cast("double").alias("approx_emails")))


def shared_phones(staging: DataFrame, length: int = 11) -> DataFrame:
    """Valid phones (``length`` ASCII digits) used under two or more distinct non-NULL e-mails:
    one number behind many addresses is a placeholder or a shared line worth checking. The
    distinct count is planned as a two-level aggregate, so a busy number is spread."""
    p = F.col("phone")
    valid = staging.filter(is_ascii_digits(p) & (F.length(p) == length))
    return (valid.groupBy("phone")
            .agg(_rows().alias("rows"), F.count_distinct("email").alias("emails"),
                 F.min("raw_id").alias("first_raw_id"), F.max("raw_id").alias("last_raw_id"))
            .filter(F.col("emails") >= 2))
