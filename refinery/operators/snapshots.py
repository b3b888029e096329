"""Row-level differences between a base copy and the current table, and restoring from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> int:
    """How many key values occur more than once (0 means the key is unique)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .count())


def content_of(df: DataFrame) -> tuple[int, str]:
    """Rows of ``df``, and a text that is the same for the same multiset of rows in any order and layout:
    two 64-bit hashes per row, each summed. NULLs are hashed by their place, as the hash skips them."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    places = [c.isNull() for c in columns]
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(seed), *columns, *places).cast("decimal(28,0)")), F.lit(0))
            for seed in (1, 2)]
    rows, content = df.agg(F.count(F.lit(1)), F.concat_ws(":", *[s.cast("string") for s in sums])).first()
    return rows, content


def diff_rows(base: DataFrame, current: DataFrame, keys: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key whose rows differ: 'I' only in current, 'D' only in base, 'U' when
    any column differs, comparing NULL-safely (NULL equals NULL, differs from ''). I and U
    rows carry current values, D rows base values. One full outer join on the key; columns
    are compared one by one, never through a hash (two different rows can share a hash)."""
    keys = list(keys)
    columns = list(columns or current.columns)
    values = [c for c in columns if c not in keys]
    b = base.select(*keys, F.struct(*values).alias("__b"), F.lit(True).alias("__in_b"))
    c = current.select(*keys, F.struct(*values).alias("__c"), F.lit(True).alias("__in_c"))
    j = b.join(c, keys, "full_outer")
    changed: Column = F.lit(False)
    for v in values:
        changed = changed | ~F.col(f"__b.{v}").eqNullSafe(F.col(f"__c.{v}"))
    op = (F.when(F.col("__in_b").isNull(), F.lit("I"))
          .when(F.col("__in_c").isNull(), F.lit("D"))
          .when(changed, F.lit("U")))
    picked = [F.when(F.col("op") == "D", F.col(f"__b.{v}")).otherwise(F.col(f"__c.{v}")).alias(v)
              for v in values]
    out = j.withColumn("op", op).filter(F.col("op").isNotNull())
    return out.select("op", *[F.col(k) for k in keys], *picked).select("op", *columns)


def diff_multiset(base: DataFrame, current: DataFrame,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-row differences for a table without a usable key, counted as a multiset.

    Both sides are unioned with weights +1 (current) and -1 (base) and summed per distinct
    row; grouping treats NULLs as equal, and partial aggregation keeps a row repeated many
    times cheap. A changed row appears once as 'D' (old) and once as 'I' (new)."""
    columns = list(columns or current.columns)
    signed = (current.select(*columns, F.lit(1).alias("__w"))
              .unionByName(base.select(*columns, F.lit(-1).alias("__w"))))
    d = signed.groupBy(*columns).agg(F.sum("__w").alias("__d")).filter(F.col("__d") != 0)
    return d.select(F.when(F.col("__d") > 0, F.lit("I")).otherwise(F.lit("D")).alias("op"),
                    F.abs(F.col("__d")).cast("long").alias("copies"), *columns)


def restore(base: DataFrame, diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table as of the differential: base rows whose key did not change, plus the
    inserted and updated rows of the differential."""
    keys = list(keys)
    kept = base.join(diff.select(*keys), keys, "left_anti")
    changed = diff.filter(F.col("op").isin("I", "U")).drop("op")
    return kept.unionByName(changed.select(*base.columns))


# Copies of one distinct row generated per task when a keyless table is restored.
COPIES_PER_CHUNK = 1_000_000


def restore_multiset(base: DataFrame, diff: DataFrame,
                     copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Keyless restore: per distinct row, the base count minus the 'D' copies plus the 'I'
    copies, expanded back into rows. Counting first keeps a heavily repeated row to one
    aggregate row; the expansion is cut into chunks of at most ``copies_per_chunk`` copies
    that are spread over tasks, so no task generates a huge group alone."""
    cols = list(base.columns)
    counts = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    delta = diff.select(*cols, F.when(F.col("op") == "I", F.col("copies"))
                        .otherwise(-F.col("copies")).alias("__n"))
    net = (counts.unionByName(delta).groupBy(*cols).agg(F.sum("__n").alias("__n"))
           .filter(F.col("__n") > 0))
    size = F.lit(copies_per_chunk)
    chunks = (net.withColumn("__chunk", F.explode(F.sequence(
                  F.lit(0), F.ceil(F.col("__n") / size).cast("long") - 1)))
              .withColumn("__take", F.least(size, F.col("__n") - F.col("__chunk") * size)))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("__chunk")))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), F.col("__take").cast("int")))
                         .alias("__i")).select(*cols)
