"""Every version of the details that customers submitted, with the time each held.

What a submission leaves unknown keeps its earlier value. Submissions are looked at day by day, and each day takes
over what held before it, so even a customer with very many submissions is spread over as many tasks as days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.times import epoch_micros
from refinery.operators.constraints import fits_widths
from refinery.operators.skew import hot_keys, salted_join
from refinery.operators.upkeep import given_fields
from refinery.operators.validate import email_counts, reason_column
from refinery.profiles import CUSTOMER_PROFILE, CleansingProfile
from refinery.session import stored

FIELDS = ["first_name", "last_name", "phone", "birth_date", "city"]


def customer_submissions(staging: DataFrame, clean: DataFrame, profile: CleansingProfile = CUSTOMER_PROFILE) -> DataFrame:
    """The valid submissions under each clean customer's e-mail, one for each moment: that with the largest
    ``raw_id``. ``staging`` also holds ``ingested_at``; submissions without it are left out."""
    valid = stored(staging.withColumn("copies", F.lit(None).cast("long"))
                   .filter(reason_column(profile).isNull() & fits_widths() & F.col("ingested_at").isNotNull())
                   .select("raw_id", "email", "ingested_at", *FIELDS), "valid")
    hot = hot_keys(email_counts(valid), "email", "occurrences")
    owned = salted_join(valid, clean.select("email", "customer_id"), "email", spread=["raw_id"], how="inner", hot=hot)
    latest = owned.groupBy("customer_id", "ingested_at").agg(F.max_by(F.struct(*FIELDS), "raw_id").alias("x"))
    return latest.select("customer_id", "ingested_at", "x.*")


def _as_said(field: str, given: Column) -> Column:
    """A value that compares larger than all that it replaces: those given win over the others, and the latest of
    them over earlier ones. Of values that say nothing the first counts."""
    at = epoch_micros(F.col("ingested_at"))
    return F.struct(given.alias("given"), F.when(given, at).otherwise(-at).alias("at"), F.col(field).alias("value"))


def detail_periods(submissions: DataFrame, profile: CleansingProfile = CUSTOMER_PROFILE) -> DataFrame:
    """``customer_id``, ``valid_from``, ``valid_to`` and the details that held between them, one row for each period in
    which none changed. The last period's ``valid_to`` is NULL. Every customer's moments must be unique."""
    given = given_fields(profile)
    said = submissions.select("customer_id", "ingested_at", F.to_date("ingested_at").alias("day"), *[
        _as_said(c, F.coalesce(given.get(c, F.lit(True)), F.lit(False))).alias(c) for c in FIELDS])
    days = Window.partitionBy("customer_id").orderBy("day")
    before = (said.groupBy("customer_id", "day").agg(*[F.max(c).alias(c) for c in FIELDS])
              .select("customer_id", "day", *[F.max(c).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias(f"before {c}") for c in FIELDS]))
    moments = Window.partitionBy("customer_id", "day").orderBy("ingested_at")
    so_far = moments.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = said.join(before, ["customer_id", "day"]).select(
        "customer_id", "day", "ingested_at",
        F.when(F.col("before phone").isNotNull(), F.struct(*[F.col(f"before {c}.value").alias(c) for c in FIELDS])).alias("before"),
        F.struct(*[F.greatest(F.max(c).over(so_far), f"before {c}")["value"].alias(c) for c in FIELDS]).alias("now"))
    changes = (held.withColumn("before", F.coalesce(F.lag("now").over(moments), "before"))
               .filter(~F.col("now").eqNullSafe(F.col("before"))))
    later = (changes.groupBy("customer_id", "day").agg(F.min("ingested_at").alias("first"))
             .select("customer_id", "day", F.lead("first").over(days).alias("later")))
    return changes.join(later, ["customer_id", "day"]).select(
        "customer_id", F.col("ingested_at").alias("valid_from"),
        F.coalesce(F.lead("ingested_at").over(moments), "later").alias("valid_to"), "now.*")


def customer_periods(staging: DataFrame, clean: DataFrame, profile: CleansingProfile = CUSTOMER_PROFILE) -> DataFrame:
    """:func:`detail_periods` of all clean customers. One without a valid submission has the clean layer's details
    since ``inserted_at``."""
    submissions = stored(customer_submissions(staging, clean, profile), "submissions")
    periods = detail_periods(submissions, profile)
    others = clean.join(submissions.select("customer_id").distinct(), "customer_id", "left_anti")
    return periods.unionByName(others.select("customer_id", F.col("inserted_at").alias("valid_from"),
                                             F.lit(None).cast("timestamp_ntz").alias("valid_to"), *FIELDS))
