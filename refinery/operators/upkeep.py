"""Customers merged from their duplicates, brought up to date, or erased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.constraints import fits_widths
from refinery.operators.skew import hot_keys, salted_join
from refinery.operators.validate import email_counts, reason_column
from refinery.profiles import CUSTOMER_PROFILE, CleansingProfile


def given_fields(profile: CleansingProfile) -> dict[str, Column]:
    """When a submission says something about a field, rather than leaving it unknown."""
    return {"last_name": F.col("last_name") != profile.unknown_last_name,
            "birth_date": F.col("birth_date") != F.lit(profile.blank_date),
            "city": F.col("city") != ""}


def merged_duplicates(judged: DataFrame, clean: DataFrame,
                      profile: CleansingProfile = CUSTOMER_PROFILE) -> DataFrame:
    """One row per e-mail whose submissions were all rejected as copies of each other and that has no
    clean customer. ``state`` is 'merged' when they agree on the phone, with each field's latest given
    value; else 'conflict', as they may be several people.

    Every value is an aggregate of fixed size, so an address with very many copies is no burden, and
    the clean layer is looked up once per e-mail."""
    given = given_fields(profile)

    def latest(field: str) -> Column:
        return F.max_by(field, F.when(given[field], F.col("raw_id")))

    groups = (judged.filter((F.col("reason") == "email_duplicate") & fits_widths())
              .groupBy("email")
              .agg(F.count(F.lit(1)).alias("candidates"),
                   (F.min("phone") == F.max("phone")).alias("agree"),
                   F.max_by("first_name", "raw_id").alias("first_name"),
                   F.coalesce(latest("last_name"), F.lit(profile.unknown_last_name)).alias("last_name"),
                   F.max("phone").alias("phone"),
                   F.coalesce(latest("birth_date"), F.lit(profile.blank_date)).alias("birth_date"),
                   latest("city").alias("city"), F.max("raw_id").alias("source_raw_id"))
              .join(clean.select("email"), "email", "left_anti"))
    fields = ["first_name", "last_name", "phone", "birth_date", "city", "source_raw_id"]
    return groups.select("email", "candidates",
                         F.when(F.col("agree"), "merged").otherwise("conflict").alias("state"),
                         *[F.when(F.col("agree"), F.col(c)).alias(c) for c in fields])


def updated_customers(staging: DataFrame, clean: DataFrame,
                      profile: CleansingProfile = CUSTOMER_PROFILE) -> DataFrame:
    """The clean layer with each customer's latest valid submission taken over, if it is newer than the
    one they came from; ``updated`` tells which changed. What a submission leaves unknown stays."""
    given = given_fields(profile)
    fields = ["first_name", "last_name", "phone", "birth_date", "city"]
    valid = (staging.withColumn("copies", F.lit(None).cast("long"))
             .filter(reason_column(profile).isNull() & fits_widths()))
    values = [F.when(given.get(c, F.lit(True)), F.col(c)).alias(c) for c in fields]
    latest = valid.groupBy("email").agg(F.max_by(F.struct("raw_id", *values), "raw_id").alias("new"))
    newer = F.coalesce(F.col("new.raw_id") > F.col("source_raw_id"), F.lit(False))
    taken = {c: F.when(newer, F.coalesce(F.col(f"new.{c}"), F.col(c))).otherwise(F.col(c)) for c in fields}
    taken["source_raw_id"] = F.when(newer, F.col("new.raw_id")).otherwise(F.col("source_raw_id"))
    return clean.join(latest, "email", "left").select(
        *[taken.get(c, F.col(c)).alias(c) for c in clean.columns], newer.alias("updated"))


def erasure_requests(full_copy: DataFrame, clean: DataFrame) -> DataFrame:
    """Copied customers of whom the clean layer has neither the id nor the e-mail any more."""
    return (full_copy.join(clean.select("customer_id"), "customer_id", "left_anti")
            .join(clean.select("email"), "email", "left_anti")
            .select("customer_id", "email", "source_raw_id"))


def submissions_to_erase(staging: DataFrame, requests: DataFrame, clean: DataFrame) -> DataFrame:
    """``raw_id`` of the submissions under a requested e-mail, and of those that requested customers
    came from unless they are a clean customer's by now."""
    owners = (requests.select("email", F.lit(True).alias("erase"))
              .unionByName(clean.select("email", F.lit(False).alias("erase"))).distinct())
    rows = staging.select("raw_id", "email")
    owned = salted_join(rows, owners, "email", spread=["raw_id"],
                        hot=hot_keys(email_counts(rows), "email", count_col="occurrences"))
    sources = requests.select(F.col("source_raw_id").alias("raw_id"), F.lit(True).alias("source")).distinct()
    return (owned.join(sources, "raw_id", "left")
            .filter(F.coalesce("erase", "source", F.lit(False))).select("raw_id"))
