"""Column expressions used by the cleansing operators."""

from refinery.functions.cities import CITY_ALIASES, canonicalize_city, city_key
from refinery.functions.dates import DATE_SHAPES, date_shape_name, parse_date
from refinery.functions.rules import (EMAIL_SHAPE, REASONS, email_invalid, first_reason,
                                      is_missing, phone_bad_length, phone_not_numeric)
from refinery.functions.text import (PHONE_PUNCTUATION, digit_shape, email_domain, fill_missing,
                                     is_ascii_digits, needs_padding, normalize_email, pad_phone,
                                     strip_phone, trim_spaces, trim_to_null)

__all__ = [
    "CITY_ALIASES", "canonicalize_city", "city_key", "DATE_SHAPES", "date_shape_name",
    "parse_date", "EMAIL_SHAPE", "REASONS", "email_invalid", "first_reason", "is_missing",
    "phone_bad_length", "phone_not_numeric", "PHONE_PUNCTUATION", "digit_shape", "email_domain",
    "fill_missing", "is_ascii_digits", "needs_padding", "normalize_email", "pad_phone",
    "strip_phone", "trim_spaces", "trim_to_null",
]
