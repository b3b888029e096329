"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third of the table (or
the NULL key, which all hashes to one partition) stalls the stage. :func:`salted_join` spreads
the rows of each hot key over sub-keys, and replicates only the matching lookup row once per sub-key.

A key is hot when it holds more rows than an even share of a shuffle partition, and its sub-keys get
about one such share each. So there are always fewer hot keys than shuffle partitions, whatever the
data: the list is safe to broadcast, and lookup rows are replicated at most twice that many times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows are never worth spreading; any task handles them comfortably.
HOT_KEY_MIN_ROWS = 10_000

_FAN = "__fan"
_SALT = "__salt"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(counts: DataFrame, key: str | Sequence[str], count_col: str = "count",
             min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """The keys with more rows than an even share of a shuffle partition (and than ``min_rows``), with
    the number of sub-keys to spread each over in ``__fan``. ``counts`` holds one row per key with its
    row count."""
    rows = F.coalesce(counts.agg(F.sum(count_col)).scalar(), F.lit(0))
    share = F.greatest(F.lit(float(min_rows)), rows / _shuffle_partitions(counts))
    return (counts.filter(F.col(count_col) > share)
            .select(*_keys(key), F.ceil(F.col(count_col) / share).cast("int").alias(_FAN)))


def salted_join(big: DataFrame, lookup: DataFrame, key: str | Sequence[str],
                spread: Sequence[str], how: str = "left",
                hot: DataFrame | None = None) -> DataFrame:
    """Join ``big`` with ``lookup`` (at most one row per key) on ``key``.

    Rows of ``big`` whose key is hot get a salt from a hash of the ``spread`` columns
    (deterministic, so a recomputed task gives the same rows) below the key's fan-out; NULL
    keys never match and are spread over all shuffle partitions; all other rows get salt 0. The
    lookup rows of hot keys are replicated once per salt. ``how`` is any join type that keeps
    ``big`` on the left: left, inner, left_semi or left_anti. ``hot`` comes from :func:`hot_keys`.
    """
    keys = _keys(key)
    salts = _shuffle_partitions(big)
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    digest = F.xxhash64(*[F.col(c) for c in spread])
    if hot is None:
        tagged = big.withColumn(_SALT, F.when(key_null, F.pmod(digest, F.lit(salts)))
                                .otherwise(F.lit(0)).cast("int"))
        side = lookup.withColumn(_SALT, F.lit(0))
        return tagged.join(side, on=keys + [_SALT], how=how).drop(_SALT)

    hot_b = F.broadcast(hot.select(*[F.col(k).alias(f"__hot_{k}") for k in keys], _FAN))
    same = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"__hot_{k}"))
        same = cond if same is None else same & cond
    tagged = (big.join(hot_b, same, "left")
              .withColumn(_SALT, F.when(F.col(_FAN).isNotNull(), F.pmod(digest, F.col(_FAN)))
                          .when(key_null, F.pmod(digest, F.lit(salts)))
                          .otherwise(F.lit(0)).cast("int"))
              .drop(_FAN, *[f"__hot_{k}" for k in keys]))
    side_cond = None
    for k in keys:
        cond = F.col(k) == F.col(f"__hot_{k}")
        side_cond = cond if side_cond is None else side_cond & cond
    replicas = F.when(F.col(_FAN).isNotNull(), F.sequence(F.lit(0), F.col(_FAN) - 1)).otherwise(
        F.array(F.lit(0)))
    side = (lookup.join(hot_b, side_cond, "left")
            .withColumn(_SALT, F.explode(replicas))
            .drop(_FAN, *[f"__hot_{k}" for k in keys]))
    return tagged.join(side, on=keys + [_SALT], how=how).drop(_SALT)
