"""Finds the combinations of values whose rows are rejected far more often than usual.

A combination can only be common if each of its values is. So single values are counted first, and
only common ones are combined. Every level of the search has at most ``1 / least_share`` common
combinations for each set of fields, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.session import stored


def _same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in zip(left, right)])


def reject_drivers(rows: DataFrame, fields: Sequence[str], rejected: Column, least_rows: int = 50,
                   least_share: float = 0.001, least_lift: float = 1.5) -> DataFrame:
    """``fields`` (names, comma-joined), the fixed values, ``rows``, ``rejected`` and ``reject_rate`` of every
    combination with at least ``least_rows`` rows, ``least_share`` of all rows and ``least_lift`` times the whole
    table's reject rate, unless fixing fewer of its values is enough for that. NULL is a value like
    any other; columns that are not fixed are NULL. An empty table has no combinations."""
    fields = list(fields)
    cells = stored(rows.groupBy(*fields).agg(F.count(F.lit(1)).alias("rows"), F.count_if(rejected).alias("rejected")), "cells")
    total, bad = cells.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("rejected"), F.lit(0))).first()
    common = (F.col("rows") >= least_rows) & (F.col("rows") / F.lit(total) >= least_share)
    usable = cells
    for k, field in enumerate(fields):
        # At most 1 / least_share values are common, so this side stays small.
        often = cells.groupBy(F.col(field).alias("value")).agg(F.sum("rows").alias("rows")).filter(common)
        often = F.broadcast(often.select("value", F.lit(1 << k).alias(f"bit {k}")))
        usable = usable.join(often, F.col(field).eqNullSafe(F.col("value")), "left").drop("value")
    bits = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"bit {k}"), F.lit(0)) for k in range(len(fields))])
    sets = F.filter(F.sequence(F.lit(1), F.lit((1 << len(fields)) - 1)), lambda s: s.bitwiseAND(bits) == s)
    fixed = lambda chosen, k: F.when(chosen.bitwiseAND(F.lit(1 << k)) != 0, F.col(fields[k])).alias(fields[k])
    combined = usable.select(*fields, "rows", "rejected", F.explode(sets).alias("set"))
    found = (combined.select("set", *[fixed(F.col("set"), k) for k in range(len(fields))], "rows", "rejected")
             .groupBy("set", *fields).agg(F.sum("rows").alias("rows"), F.sum("rejected").alias("rejected"))
             .filter(common & (F.col("rejected") * F.lit(float(total)) >= F.col("rows") * F.lit(least_lift * bad))))
    found = stored(found, "drivers")
    smaller = F.filter(F.sequence(F.lit(1), F.col("set")), lambda s: (s.bitwiseAND(F.col("set")) == s) & (s < F.col("set")))
    parts = found.select(F.struct("set", *fields).alias("whole"), *fields, F.explode(smaller).alias("part"))
    parts = parts.select("whole", "part", *[fixed(F.col("part"), k) for k in range(len(fields))])
    shorter = found.select(F.col("set").alias("part set"), *[F.col(f).alias(f"part {f}") for f in fields])
    covered = (parts.join(shorter, _same([F.col(c) for c in ["part", *fields]], [F.col(c) for c in ["part set", *[f"part {f}" for f in fields]]]),
                          "left_semi").select("whole").distinct())
    names = F.concat_ws(",", *[F.when(F.col("set").bitwiseAND(F.lit(1 << k)) != 0, F.lit(f)) for k, f in enumerate(fields)])
    whole = [F.col(f"whole.{c}") for c in ["set", *fields]]
    return (found.join(covered, _same([found[c] for c in ["set", *fields]], whole), "left_anti")
            .select(names.alias("fields"), *fields, "rows", "rejected", (F.col("rejected") / F.col("rows")).alias("reject_rate")))
