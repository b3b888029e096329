"""Duplicate detection and rule evaluation over staging rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.rules import (REASONS, email_invalid, first_reason, phone_bad_length,
                                      phone_not_numeric)
from refinery.operators.skew import HOT_KEY_MIN_ROWS, hot_keys, salted_join
from refinery.profiles import CUSTOMER_PROFILE, CleansingProfile
from refinery.sources.tables import estimated_bytes

FLAG_COLUMNS = ["name_missing", "email_missing", "email_invalid", "phone_missing",
                "phone_not_numeric", "phone_bad_length", "date_invalid", "email_duplicate"]


#: Bits that mark the e-mails that may be repeated (8 MB of them). Many repeated e-mails only make more rows be looked up.
REPEAT_BITS = 1 << 26
#: Smaller inputs are shuffled as they are, which takes fewer steps.
SMALL_BYTES = 32 << 20


def email_counts(staging: DataFrame) -> DataFrame:
    """Rows per non-NULL e-mail (``email``, ``occurrences``). Partial aggregation runs before
    the shuffle, so a very frequent address costs one row per map task."""
    return (staging.filter(F.col("email").isNotNull())
            .groupBy("email").agg(F.count(F.lit(1)).alias("occurrences")))


def duplicate_emails(staging: DataFrame) -> DataFrame:
    """E-mails occurring in two or more rows, with how often. NULL is never a duplicate."""
    return email_counts(staging).filter(F.col("occurrences") > 1)


def _looked_up_copies(staging: DataFrame, counts: DataFrame, hot_min_rows: int) -> DataFrame:
    hot = hot_keys(counts, "email", count_col="occurrences", min_rows=hot_min_rows)
    lookup = counts.filter(F.col("occurrences") > 1).select("email", F.col("occurrences").alias("copies"))
    return (salted_join(staging, lookup, "email", spread=["raw_id"], how="left", hot=hot)
            .withColumn("copies", F.when(F.col("email").isNotNull(), F.coalesce("copies", F.lit(1)))))


def with_copies(staging: DataFrame, counts: DataFrame | None = None,
                hot_min_rows: int = HOT_KEY_MIN_ROWS, bits: int = REPEAT_BITS,
                small_bytes: int = SMALL_BYTES) -> DataFrame:
    """Add ``copies``: the row's e-mail occurrences (NULL for a NULL e-mail). ``counts`` may be given
    when they are known already. Only repeated e-mails are looked up, and the join spreads hot
    addresses and NULL e-mails over many tasks.

    Without ``counts``, in tables known to be over ``small_bytes``, e-mails are first counted by their hashes, and each
    hash that comes again sets one of ``bits`` bits. Rows whose bit isn't set have an e-mail of their own and stay where
    they are; only the others are shuffled and counted by the e-mail itself."""
    if counts is not None or (estimated_bytes(staging) or 0) <= small_bytes:
        return _looked_up_copies(staging, email_counts(staging) if counts is None else counts, hot_min_rows)
    again = (staging.filter(F.col("email").isNotNull()).groupBy(F.xxhash64("email").alias("hash")).count()
             .filter(F.col("count") > 1).select(F.pmod("hash", F.lit(bits)).alias("bit")))
    marks = F.broadcast(again.groupBy(F.shiftright("bit", 6).alias("__word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))).alias("__marks")))
    bit = F.pmod(F.xxhash64("email"), F.lit(bits))
    marked = (F.shiftright(bit, 6) == F.col("__word")) & (F.getbit("__marks", F.pmod(bit, F.lit(64)).cast("int")) == 1)
    repeated = staging.join(marks, marked, "left_semi")
    single = staging.join(marks, marked, "left_anti").withColumn("copies", F.when(F.col("email").isNotNull(), F.lit(1).cast("long")))
    return single.unionByName(_looked_up_copies(repeated, email_counts(repeated), hot_min_rows))


def rule_flags(profile: CleansingProfile = CUSTOMER_PROFILE) -> list[tuple[str, Column]]:
    """Every rule as (flag name, predicate) over a staging row with ``copies``, in rule order.
    Each predicate is false, never NULL, so the flags can be stored as booleans."""
    email = F.col("email")
    phone = F.col("phone")
    return [
        ("name_missing", F.col("first_name").isNull()),
        ("email_missing", email.isNull()),
        ("email_invalid", F.coalesce(email_invalid(email, profile.email_shape), F.lit(False))),
        ("phone_missing", F.coalesce(phone == "", F.lit(True))),
        ("phone_not_numeric", F.coalesce(phone_not_numeric(phone), F.lit(False))),
        ("phone_bad_length", F.coalesce(phone_bad_length(phone, profile.phone_length),
                                        F.lit(True))),
        ("date_invalid", F.col("birth_date").isNull()),
        ("email_duplicate", email.isNotNull() & F.coalesce(F.col("copies") > 1, F.lit(False))),
    ]


def validity_flags(copied: DataFrame, profile: CleansingProfile = CUSTOMER_PROFILE) -> DataFrame:
    """One boolean per rule, each tested on its own."""
    return copied.select("raw_id", *[flag.alias(name) for name, flag in rule_flags(profile)])


def reason_column(profile: CleansingProfile = CUSTOMER_PROFILE) -> Column:
    """The first failing rule's reason code, or NULL."""
    flags = rule_flags(profile)
    return first_reason([(reason, flag) for reason, (_, flag) in zip(REASONS, flags)])


def judge(staging: DataFrame, profile: CleansingProfile = CUSTOMER_PROFILE,
          counts: DataFrame | None = None, hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Staging rows with ``copies`` and ``reason``; every copy of a duplicated e-mail fails."""
    return (with_copies(staging, counts, hot_min_rows)
            .withColumn("reason", reason_column(profile)))
