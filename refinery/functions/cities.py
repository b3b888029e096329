"""Canonical city names from many spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical names of the eight known cities, keyed by their folded spelling.
CITY_ALIASES: dict[str, str] = {
    "ANKARA": "Ankara",
    "ISTANBUL": "İstanbul",
    "IZMIR": "İzmir",
    "BURSA": "Bursa",
    "ANTALYA": "Antalya",
    "ADANA": "Adana",
    "KONYA": "Konya",
    "MERSIN": "Mersin",
}


def city_key(c: Column) -> Column:
    """Folded spelling: trimmed of spaces, dotted capital, dotless and dotted small i all made
    ``I``, then upper-cased. Plain upper-casing would turn 'İzmir' into 'İZMIR', matching no
    alias, so the i-folding comes first and does not depend on any locale."""
    return F.upper(F.translate(F.trim(c), "İıi", "III"))


def canonicalize_city(c: Column, aliases: dict[str, str] = CITY_ALIASES) -> Column:
    """The canonical name of a known city; any other value trimmed with its case kept."""
    key = city_key(c)
    expr = None
    for alias, name in aliases.items():
        expr = (F.when(key == alias, F.lit(name)) if expr is None
                else expr.when(key == alias, F.lit(name)))
    return expr.otherwise(F.trim(c)) if expr is not None else F.trim(c)
