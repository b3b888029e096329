"""Validation predicates and the ordered reason codes of the customer rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason codes in the order they are checked; the first that holds names the row's reason.
REASONS = [
    "name_missing",
    "email_missing",
    "email_invalid",
    "phone_missing",
    "phone_not_numeric",
    "phone_bad_length",
    "birth_date_invalid",
    "email_duplicate",
]

# Loose e-mail shape: one or more characters, '@', one or more, '.', one or more.
EMAIL_SHAPE = "%_@_%._%"


def is_missing(c: Column) -> Column:
    """NULL or ''."""
    return F.coalesce(c, F.lit("")) == ""


def email_invalid(c: Column, shape: str = EMAIL_SHAPE) -> Column:
    """A non-NULL value that does not have the loose e-mail shape."""
    return c.isNotNull() & ~c.like(shape)


def phone_not_numeric(c: Column) -> Column:
    """Holds a character other than an ASCII digit."""
    return c.rlike("[^0-9]")


def phone_bad_length(c: Column, length: int = 11) -> Column:
    return F.length(c) != length


def first_reason(flags: list[tuple[str, Column]]) -> Column:
    """The name of the first flag that is true, or NULL when none is."""
    expr = None
    for name, flag in flags:
        expr = F.when(flag, F.lit(name)) if expr is None else expr.when(flag, F.lit(name))
    return expr
