"""Text clean-up expressions for names, e-mails and phone numbers.

Spark's ``trim`` removes only the space character U+0020; tabs and other white space stay, which
is the rule the cleansing profile wants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from phone numbers wherever they occur: brackets, dash, dot and space.
PHONE_PUNCTUATION = "()-. "


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.trim(c)


def trim_to_null(c: Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def fill_missing(c: Column, default: str) -> Column:
    """Trim spaces; NULL or empty becomes ``default``."""
    return F.coalesce(trim_to_null(c), F.lit(default))


def normalize_email(c: Column) -> Column:
    """Comparison form of an e-mail: trimmed, blank as NULL, dotted capital I folded to ``i``,
    then lower-cased. Folding U+0130 first keeps the result one code point per letter, which a
    plain lower-casing would not (it yields ``i`` plus a combining dot)."""
    return F.lower(F.translate(trim_to_null(c), "İ", "i"))


def strip_phone(c: Column, chars: str = PHONE_PUNCTUATION) -> Column:
    """NULL becomes ''; every character of ``chars`` is removed; anything else stays."""
    return F.translate(F.coalesce(c, F.lit("")), chars, "")


def is_ascii_digits(c: Column) -> Column:
    """True when every character is an ASCII digit 0-9 (also for ''). A regex ``^[0-9]+$``
    would accept a trailing newline, so the test looks for any non-digit instead."""
    return ~c.rlike("[^0-9]")


def needs_padding(c: Column, digits: int = 10) -> Column:
    """True for a value of exactly ``digits`` ASCII digits."""
    return is_ascii_digits(c) & (F.length(c) == digits)


def pad_phone(c: Column, digits: int = 10, prefix: str = "0") -> Column:
    """Put ``prefix`` in front of a value of exactly ``digits`` ASCII digits."""
    return F.when(needs_padding(c, digits), F.concat(F.lit(prefix), c)).otherwise(c)


def digit_shape(c: Column) -> Column:
    """The written shape of a value: every ASCII digit becomes '9', all else stays."""
    return F.translate(c, "0123456789", "9999999999")


def email_domain(c: Column) -> Column:
    """Text after the last '@'; NULL without '@'; '' when the value ends with '@'."""
    return F.when(F.instr(c, "@") > 0, F.substring_index(c, "@", -1))
