"""Standardise raw customer records into typed staging rows (one row out per row in)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions import (canonicalize_city, fill_missing, needs_padding, normalize_email,
                                pad_phone, parse_date, strip_phone, trim_to_null)
from refinery.profiles import CUSTOMER_PROFILE, CleansingProfile
from refinery.sources.schemas import RAW_TEXT_FIELDS

ORIGINALS = [f"src_{c}" for c in RAW_TEXT_FIELDS]

STAGING_COLUMNS = ["raw_id", "first_name", "last_name", "email", "phone", "birth_date", "city",
                   "phone_padded"]


def clean_names(raw: DataFrame, profile: CleansingProfile = CUSTOMER_PROFILE) -> DataFrame:
    return raw.select("raw_id",
                      trim_to_null(F.col("first_name")).alias("first_name"),
                      fill_missing(F.col("last_name"), profile.unknown_last_name)
                      .alias("last_name"))


def standardize_phones(raw: DataFrame, profile: CleansingProfile = CUSTOMER_PROFILE,
                       flag_col: str = "padded") -> DataFrame:
    stripped = strip_phone(F.col("phone"), profile.phone_chars)
    return raw.select("raw_id",
                      pad_phone(stripped, profile.pad_digits, profile.pad_prefix).alias("phone"),
                      needs_padding(stripped, profile.pad_digits).alias(flag_col))


def with_originals(raw: DataFrame) -> DataFrame:
    """Raw rows with a second copy of each text field (``src_`` prefix), to keep through staging."""
    return raw.select("*", *[F.col(c).alias(o) for c, o in zip(RAW_TEXT_FIELDS, ORIGINALS)])


def build_staging(raw: DataFrame, profile: CleansingProfile = CUSTOMER_PROFILE,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Apply every clean-up rule in one projection (no shuffle). ``keep`` passes extra raw
    columns through unchanged, for reports that need them next to the standardised values."""
    stripped = strip_phone(F.col("phone"), profile.phone_chars)
    return raw.select(
        "raw_id",
        trim_to_null(F.col("first_name")).alias("first_name"),
        fill_missing(F.col("last_name"), profile.unknown_last_name).alias("last_name"),
        normalize_email(F.col("email")).alias("email"),
        pad_phone(stripped, profile.pad_digits, profile.pad_prefix).alias("phone"),
        parse_date(F.col("birth_date"), profile.date_shapes, profile.blank_date)
        .alias("birth_date"),
        canonicalize_city(F.col("city"), profile.city_aliases).alias("city"),
        needs_padding(stripped, profile.pad_digits).alias("phone_padded"),
        *[F.col(c) for c in keep],
    )
