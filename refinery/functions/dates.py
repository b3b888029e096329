"""Parsing of free-text dates written in several day-first and year-first shapes.

Each shape is a whole-value pattern with a four-digit year and one- or two-digit day, month and
time parts. A value matching a shape is rebuilt as ``yyyy-MM-dd`` and parsed, so impossible dates
such as 31 February give NULL and the next shape is tried. Patterns end with ``\\z`` because
``$`` would also match before a trailing newline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth-date shapes in the order they are tried: name, pattern, and the order of the captured
# year (y), month (m) and day (d) groups.
DATE_SHAPES: list[tuple[str, str, str]] = [
    ("y-M-d", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", "ymd"),
    ("y-M-d H:m:s", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z",
     "ymd"),
    ("d.M.y", r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z", "dmy"),
    ("d/M/y", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "dmy"),
    ("y/M/d", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z", "ymd"),
    ("yyyyMMdd", r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "ymd"),
    ("M/d/y", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "mdy"),
]


def shape_date(c: Column, pattern: str, order: str) -> Column:
    """The date a value denotes under one shape, or NULL when it does not match or is not a
    real calendar date."""
    part = {key: F.regexp_extract(c, pattern, i + 1) for i, key in enumerate(order)}
    iso = F.concat_ws("-", part["y"], F.lpad(part["m"], 2, "0"), F.lpad(part["d"], 2, "0"))
    return F.when(c.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_date(c: Column, shapes=DATE_SHAPES, blank_as: dt.date | None = None) -> Column:
    """First shape that yields a real date; NULL stays NULL; a blank value gives ``blank_as``."""
    t = F.trim(c)
    parsed = F.coalesce(*[shape_date(t, pattern, order) for _, pattern, order in shapes])
    blank = F.lit(blank_as) if blank_as is not None else F.lit(None).cast("date")
    return F.when(t.isNull(), F.lit(None).cast("date")).when(t == "", blank).otherwise(parsed)


def date_shape_name(c: Column, shapes=DATE_SHAPES) -> Column:
    """Which shape a value was parsed with: 'null', 'blank', a shape name, or 'invalid'."""
    t = F.trim(c)
    expr = F.when(t.isNull(), F.lit("null")).when(t == "", F.lit("blank"))
    for name, pattern, order in shapes:
        expr = expr.when(shape_date(t, pattern, order).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("invalid"))
