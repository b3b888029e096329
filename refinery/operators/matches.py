"""How likely two records are the same person, learned without labels.

Only the pattern of agreeing fields matters for a pair, and there are few patterns. How many pairs show each
follows from the sizes of groups with equal values, so the model sees all pairs though none is built. Pairs are
built only where their pattern makes a match likely.
"""

from __future__ import annotations

from functools import reduce
from math import prod
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.pairing import GROUP_ROWS, pairs_within
from refinery.operators.values import ONCE, numbered_values

ROUNDS = 50
FIRST_AGREEMENT = 0.9


def pattern_counts(records: DataFrame, fields: list[str]) -> list[int]:
    """How many pairs of ``records`` agree in exactly each set of ``fields``, by the set's number: field k is the
    bit k. A NULL agrees with nothing."""
    def agreeing(number: int) -> Column:
        chosen = [f for k, f in enumerate(fields) if number >> k & 1]
        key = [(F.col(f) if f in chosen else F.lit(None).cast(records.schema[f].dataType)).alias(f) for f in fields]
        return F.when(reduce(and_, [F.col(f).isNotNull() for f in chosen], F.lit(True)), F.struct(F.lit(number).alias("number"), *key))

    sets = F.array_compact(F.array(*[agreeing(number) for number in range(1 << len(fields))]))
    groups = records.select(F.inline(sets)).groupBy("number", *fields).agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("n"))
    pairs = groups.groupBy("number").agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("twice"))
    least = {row.number: int(row.twice) // 2 for row in pairs.collect()}
    exact = [least.get(number, 0) for number in range(1 << len(fields))]
    for k in range(len(fields)):  # take out the pairs that agree in one more field
        for number in range(len(exact)):
            if not number >> k & 1:
                exact[number] -= exact[number | 1 << k]
    return exact


def match_chances(counts: list[int], rows: int, rounds: int = ROUNDS) -> list[float]:
    """Each pattern's chance to be a match, by expectation-maximisation. Fields agree independently of each other in
    matches and in other pairs; at first a match is as rare as one in ``rows`` pairs."""
    total, size = sum(counts), len(counts).bit_length() - 1
    if not total:
        return [0.0] * len(counts)

    def share(k: int, weights: list[float]) -> float:
        whole = sum(weights)
        return sum(w for number, w in enumerate(weights) if number >> k & 1) / whole if whole else 0.0

    def chances() -> list[float]:
        made = []
        for number in range(len(counts)):
            yes, no = (start * prod(p if number >> k & 1 else 1 - p for k, p in enumerate(agree))
                       for start, agree in ((matching, same), (1 - matching, other)))
            made.append(yes / (yes + no) if yes + no else 0.0)
        return made

    matching, same, other = 1 / rows, [FIRST_AGREEMENT] * size, [share(k, counts) for k in range(size)]
    for _ in range(rounds):
        found = chances()
        yes, no = [n * p for n, p in zip(counts, found)], [n * (1 - p) for n, p in zip(counts, found)]
        matching, same, other = sum(yes) / total, [share(k, yes) for k in range(size)], [share(k, no) for k in range(size)]
    return chances()


def _smallest(likely: list[int]) -> list[int]:
    """The sets without another of them inside."""
    return [number for number in likely if not any(other != number and other & number == other for other in likely)]


def matching_pairs(records: DataFrame, fields: list[str], least: float = 0.5, rounds: int = ROUNDS,
                   group_rows: int = GROUP_ROWS) -> DataFrame:
    """(``a``, ``b``, ``probability``): all pairs of ``records`` whose chance to be a match is at least ``least``.

    ``records`` has a unique ``id`` and ``fields``, in which NULL agrees with nothing. The result depends on neither
    the rows' order nor how they are stored. Values that only one record has can't agree, so they are left out
    early, and numbers stand for the others.
    """
    numbers = numbered_values(records.select("id", *fields), fields)
    records = numbers.select("id", *[F.nullif(F.col(f), F.lit(ONCE)).alias(f) for f in fields])
    chances = match_chances(pattern_counts(records, fields), max(1, records.count()), rounds)
    likely = [number for number, chance in enumerate(chances) if chance >= least]
    keys = _smallest(likely)

    def group(number: int) -> Column:
        chosen = [F.col(f) for k, f in enumerate(fields) if number >> k & 1]
        known = F.lit(True)
        for field in chosen:
            known = known & field.isNotNull()
        return F.when(known, F.struct(F.lit(number).alias("key"), F.xxhash64(*chosen, F.lit(number)).alias("hash")))

    def pattern(a: str, b: str) -> Column:
        return sum((F.when(F.col(f"{a}.{f}") == F.col(f"{b}.{f}"), 1 << k).otherwise(0) for k, f in enumerate(fields)), F.lit(0))

    def fits(a: str, b: str) -> Column:
        """The pair is likely, and this is the first of its groups."""
        groups = [(F.lit(number), pattern(a, b).bitwiseAND(F.lit(number)) == number) for number in keys]
        first = F.coalesce(*[F.when(inside, number) for number, inside in groups])
        return pattern(a, b).isin(likely) & (first == F.col(f"{a}.group.key"))

    if not likely:
        return records.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("probability")).limit(0)
    grouped = records.select("id", *fields, F.explode(F.array_compact(F.array(*[group(number) for number in keys]))).alias("group"))
    return pairs_within(grouped, fits, group_rows).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.get(F.array(*map(F.lit, chances)), pattern("a", "b")).alias("probability"))
