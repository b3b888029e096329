"""Document fingerprints that add up: the sum of wide vectors hashed from the paragraphs.

A paragraph is a line, or a sentence of a longer line. Its vector has 120 places that are 0 or 1 by
the bits of two hashes. A fingerprint holds the number of paragraphs and the vectors' sum, a whole
number for each place. So the order of paragraphs doesn't matter, a text's fingerprint follows from
those of its parts, and paragraphs can be put in or taken out without reading the rest. All is done
with column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Four places are summed at once inside a long, over as many paragraphs as surely fit their bits.
PLACE_BITS = 15
PLACES = 4
SUMMED = (1 << PLACE_BITS) - 1
#: The lowest bit of each place.
LOW = sum(1 << PLACE_BITS * k for k in range(PLACES))
PARAGRAPH_END = r"\n+|(?<=[.!?]) +"


def _total(numbers: Column, part: Callable[[Column], Column]) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + part(x))


def _blocks(hashes: Column) -> Column:
    """The hashes in arrays of at most ``SUMMED``; there is always one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(SUMMED))
    return F.transform(starts, lambda start: F.slice(hashes, start, SUMMED))


def _sums(blocks: Column, shift: int) -> Column:
    return F.transform(blocks, lambda block: _total(block, lambda h: F.shiftright(h, shift).bitwiseAND(F.lit(LOW))))


def _places(sums: Column) -> Column:
    """The total of each place over all blocks; ``sums`` has an array of the blocks' sums for each shift."""
    return F.flatten(F.transform(sums, lambda blocks: F.array(
        *[_total(blocks, lambda x, k=k: F.shiftright(x, PLACE_BITS * k).bitwiseAND(F.lit(SUMMED))) for k in range(PLACES)])))


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with a fingerprint (array of long) of each text column: ``texts`` maps their names to the
    fingerprints' names. A NULL text counts as empty; an empty one has no paragraphs."""
    hashed = {}
    for text, name in texts.items():
        parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
        hashed[f"{name} 1"] = F.transform(parts, lambda p: F.xxhash64(p))
    rows = rows.withColumns(hashed)
    names = texts.values()
    rows = rows.withColumns({f"{name} 2": _blocks(F.col(f"{name} 1")) for name in names})
    rows = rows.withColumns({f"{name} 3": F.transform(f"{name} 2", lambda block: F.transform(block, lambda h: F.xxhash64(h))) for name in names})
    rows = rows.withColumns({f"{name} 4": F.array(*[_sums(F.col(f"{name} {k}"), s) for k in (2, 3) for s in range(PLACE_BITS)]) for name in names})
    made = {name: F.concat(F.array(F.size(f"{name} 1").cast("long")), _places(F.col(f"{name} 4"))) for name in names}
    return rows.withColumns(made).drop(*[f"{name} {k}" for name in names for k in (1, 2, 3, 4)])


def added(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of ``a`` and ``b`` together."""
    return F.zip_with(a, b, lambda x, y: x + y)


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` after the paragraphs of ``b`` were taken out."""
    return F.zip_with(a, b, lambda x, y: x - y)


def _balances(fingerprint: Column) -> Column:
    """Ones less zeros of each place."""
    places = F.slice(fingerprint, 2, 2 * PLACES * PLACE_BITS)
    return F.transform(places, lambda x: (2 * x - fingerprint[0]).cast("double"))


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with a column for each pair of fingerprints: about the share of paragraphs that both have, from
    0 to 1. It is 1 for equal fingerprints, two without paragraphs included."""
    used = sorted({name for pair in pairs.values() for name in pair})
    rows = rows.withColumns({f"{name} balance": _balances(F.col(name)) for name in used})
    rows = rows.withColumns({f"{name} square": _product(F.col(f"{name} balance"), F.col(f"{name} balance")) for name in used})
    made = {}
    for target, (a, b) in pairs.items():
        length = F.sqrt(F.col(f"{a} square") * F.col(f"{b} square"))
        cosine = _product(F.col(f"{a} balance"), F.col(f"{b} balance")) / F.when(length > 0, length)
        made[target] = F.when(F.col(a) == F.col(b), 1.0).otherwise(F.least(F.greatest(F.coalesce(cosine, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)))
    return rows.withColumns(made).drop(*[f"{name} {x}" for name in used for x in ("balance", "square")])


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), ".")


def version_likeness(versions: DataFrame) -> DataFrame:
    """Compares every document's ``text`` with its ``edited`` version and with the ``next`` document."""
    rows = with_fingerprints(versions, {"text": "own", "edited": "changed", "next": "following"})
    rows = with_likeness(rows, {"near_edited": ("own", "changed"), "near_next": ("own", "following")})
    return rows.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
                       as_text(F.col("changed")).alias("edited_fingerprint"), "near_edited", "near_next")
