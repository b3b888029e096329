"""Route judged rows: quarantine the bad ones, load new good ones, report the skipped ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.times import wall_clock
from refinery.operators.constraints import fits_widths
from refinery.operators.ids import assign_ids
from refinery.operators.skew import HOT_KEY_MIN_ROWS, hot_keys, salted_join
from refinery.operators.staging import ORIGINALS
from refinery.operators.validate import email_counts
from refinery.sources.schemas import CLEAN_COLUMNS, RAW_TEXT_FIELDS


def quarantine(judged: DataFrame, now: dt.datetime) -> DataFrame:
    """Rejected rows with their original raw values and reason; ``reject_id`` ranks raw_id. ``judged``
    carries the original values beside the standardised ones, so raw is not read again."""
    bad = judged.filter(F.col("reason").isNotNull()).select(
        "raw_id", *[F.col(o).alias(c) for c, o in zip(RAW_TEXT_FIELDS, ORIGINALS)], "reason")
    return (assign_ids(bad, "raw_id", "reject_id")
            .select("reject_id", "raw_id", *RAW_TEXT_FIELDS, "reason",
                    wall_clock(now).alias("rejected_at")))


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of an id column, 0 for an empty table (one small aggregate)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def load_candidates(judged: DataFrame, clean: DataFrame) -> DataFrame:
    """Valid rows whose e-mail is not yet in ``clean`` and whose texts fit its widths. Valid rows never
    share an e-mail (a shared one is a duplicate), so the anti join has no hot key on this side."""
    return (judged.filter(F.col("reason").isNull() & fits_widths())
            .join(clean.select("email"), "email", "left_anti"))


def new_customers(judged: DataFrame, clean: DataFrame, now: dt.datetime) -> DataFrame:
    """Clean rows for the load candidates, with ids continuing the clean ids."""
    return (assign_ids(load_candidates(judged, clean), "raw_id", "customer_id",
                       max_id(clean, "customer_id"))
            .select("customer_id", "first_name", "last_name", "email", "phone", "birth_date",
                    "city", F.col("raw_id").alias("source_raw_id"),
                    wall_clock(now).alias("inserted_at"))
            .select(*CLEAN_COLUMNS))


def skipped_rows(judged: DataFrame, clean: DataFrame) -> DataFrame:
    """Valid rows not loaded because their e-mail already belongs to a clean customer."""
    return (judged.filter(F.col("reason").isNull()).select("raw_id", "email")
            .join(clean.select("email", "customer_id", "source_raw_id"), "email", "inner")
            .select("raw_id", "email", "customer_id", "source_raw_id"))


CHANGEABLE = ["first_name", "last_name", "phone", "birth_date", "city"]


def skipped_changes(judged: DataFrame, clean: DataFrame) -> DataFrame:
    """What each skipped submission would have changed: one row per field in which it differs from
    a clean customer with its e-mail. NULL equals NULL only."""
    new = judged.filter(F.col("reason").isNull()).select(
        "raw_id", "email", *[F.col(c).cast("string").alias(f"new_{c}") for c in CHANGEABLE])
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("clean_value"),
                                F.col(f"new_{c}").alias("new_value")) for c in CHANGEABLE])
    changed = F.filter(fields, lambda x: ~x["clean_value"].eqNullSafe(x["new_value"]))
    return (new.join(clean.select("customer_id", "email", *CHANGEABLE), "email")
            .select("raw_id", "customer_id", F.inline(changed)))


def clean_reject_overlap(judged: DataFrame, clean: DataFrame, hot: DataFrame | None = None,
                         hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Clean customers whose e-mail is now rejected as a duplicate in the raw stream. Duplicate
    rows can pile up on one address, so the join spreads hot addresses. ``hot`` may be given
    from e-mail counts the caller already has (any address with many duplicate rows has many
    rows); by default it is computed from the duplicate rows."""
    dups = judged.filter(F.col("reason") == "email_duplicate").select("raw_id", "email")
    if hot is None:
        hot = hot_keys(email_counts(dups), "email", count_col="occurrences",
                       min_rows=hot_min_rows)
    return (salted_join(dups, clean.select("email", "customer_id"), "email", spread=["raw_id"],
                        how="inner", hot=hot)
            .select("customer_id", "raw_id", "email"))
