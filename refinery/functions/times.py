"""Arithmetic on zone-less timestamps that never passes through the session time zone.

Converting a ``timestamp_ntz`` to an instant uses the session zone, so a difference taken
that way is off by an hour across a daylight-saving change; Spark's ``timestamp_diff`` also
shifts wall-clock times that fall in a zone's spring-forward gap. These helpers compute from
the wall-clock fields only (days since 1970, hour, minute, second), treating the values as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_DAY = 86_400_000_000
_HOUR = 3_600_000_000
_MINUTE = 60_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, from its fields."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (days * F.lit(_DAY) + F.hour(ts).cast("long") * F.lit(_HOUR)
            + F.minute(ts).cast("long") * F.lit(_MINUTE)
            + (seconds * F.lit(1_000_000)).cast("long"))


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, microseconds kept."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(3_600_000_000)).cast("long")


def as_utc_instant(ts: Column) -> Column:
    """The instant a zone-less timestamp denotes when read as UTC (for event-time windows,
    which need an instant), independent of the session zone."""
    return F.timestamp_micros(epoch_micros(ts))


def from_epoch_micros(micros: Column) -> Column:
    """The zone-less timestamp ``micros`` microseconds after 1970-01-01 00:00:00."""
    days = F.floor(micros / F.lit(_DAY))
    rest = micros - days * F.lit(_DAY)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    secs = ((rest % F.lit(_MINUTE)).cast("decimal(16,0)") / F.lit(1_000_000)).cast(
        "decimal(16,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.floor(rest / F.lit(_HOUR)).cast("int"),
                                F.floor((rest % F.lit(_HOUR)) / F.lit(_MINUTE)).cast("int"),
                                secs)


def instant_as_utc_wall_clock(ts: Column) -> Column:
    """Back from an instant to the zone-less UTC wall-clock timestamp."""
    return from_epoch_micros(F.unix_micros(ts))


def wall_clock(value) -> Column:
    """A zone-less timestamp literal for a naive ``datetime``, built from its text so neither
    the Python process zone nor the session zone shifts it."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
