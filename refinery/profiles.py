"""Rule profiles: the parameters that turn the generic operators into one cleansing policy."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from refinery.functions.cities import CITY_ALIASES
from refinery.functions.dates import DATE_SHAPES
from refinery.functions.rules import EMAIL_SHAPE
from refinery.functions.text import PHONE_PUNCTUATION


@dataclass(frozen=True)
class CleansingProfile:
    """How customer records are standardised and judged."""

    # Word stored for a missing last name ("unknown").
    unknown_last_name: str = "Bilinmiyor"
    phone_chars: str = PHONE_PUNCTUATION
    pad_digits: int = 10
    pad_prefix: str = "0"
    phone_length: int = 11
    # A blank birth date is stored as this day rather than NULL, so it passes validation.
    blank_date: dt.date | None = dt.date(1900, 1, 1)
    date_shapes: tuple = tuple(DATE_SHAPES)
    city_aliases: dict = field(default_factory=lambda: dict(CITY_ALIASES))
    email_shape: str = EMAIL_SHAPE


CUSTOMER_PROFILE = CleansingProfile()
