"""Finds which columns of a table decide others, level by level.

Rules with one decider are judged first, all of them in one pass; then those with two, and so on. A
rule is left out as soon as fewer of its deciders are known to be enough. Rows are counted by value
before they are shuffled, so a very common value costs no more than a rare one. Short numbers stand for
the values, and a row is only looked at for rules whose deciders' values all occur in other rows too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.values import ONCE, numbered_values
from refinery.session import stored

#: Rows that one task judges, about.
TASK_ROWS = 100_000
_RESULT = "deciders string, decided string, rows long, exceptions long"


def _fine_columns(numbers: DataFrame, columns: Sequence[str]) -> tuple[list[str], int]:
    """The columns none of whose values fills more than a task's share of rows, finest first, and the number of tasks."""
    parts = max(int(numbers.sparkSession.conf.get("spark.sql.shuffle.partitions")), numbers.count() // TASK_ROWS)
    cells = F.array(*[F.struct(F.lit(k).alias("column"), F.col(c).alias("number")) for k, c in enumerate(columns)])
    largest = (numbers.select(F.inline(cells)).filter(F.col("number") != ONCE).groupBy("column", "number").count()
               .groupBy("column").agg(F.max("count").alias("rows")).filter(F.col("rows") <= TASK_ROWS))
    return [columns[row.column] for row in sorted(largest.collect(), key=lambda row: (row.rows, row.column))], parts


def _judged(numbers: DataFrame, rules: dict[int, tuple[tuple[str, ...], str]], by: str | None, parts: int) -> DataFrame:
    """``rule``, ``rows`` and ``exceptions`` of ``rules``, by their numbers. With ``by``, a decider of them all, each row
    is shuffled once and not once for every rule."""
    judged = F.array_compact(F.array(*[
        F.when(reduce(and_, [F.col(c) != ONCE for c in deciders], F.col(decided).isNotNull()),
               F.struct(F.lit(k).alias("rule"), F.array(*deciders).alias("key"), F.col(decided).alias("value")))
        for k, (deciders, decided) in rules.items()]))
    rows = numbers.filter(F.col(by) != ONCE).repartition(parts, by) if by else numbers
    near = [F.col(by).alias("by")] if by else []
    keys = ["by"] * bool(by) + ["rule", "key"]
    values = rows.select(*near, F.inline(judged)).groupBy(*keys, "value").count()
    most = F.max(F.when(F.col("value") == ONCE, 1).otherwise(F.col("count")))
    groups = values.groupBy(*keys).agg(F.sum("count").alias("rows"), most.alias("most")).filter("rows > 1")
    return groups.groupBy("rule").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("most")).alias("exceptions"))


def column_dependencies(table: DataFrame, columns: Sequence[str], most_exceptions: float = 0.1) -> DataFrame:
    """``deciders`` (comma-joined), ``decided``, ``rows`` and ``exceptions`` of every rule that holds.

    A rule is judged on the rows in which none of its columns is NULL and whose deciders' values occur in
    another such row. ``exceptions`` are the fewest rows to remove so that equal deciders always go with one
    decided value; a rule holds with at most ``most_exceptions`` of the rows. Rules that need only some of the
    deciders of another one replace it. There is one result row per rule, so the list is small.
    """
    texts = stored(table.select(*[F.col(c).cast("string").alias(c) for c in columns]), "texts")
    numbers = numbered_values(texts, columns)
    fine, parts = _fine_columns(numbers, columns)
    held: list[tuple[tuple[str, ...], str, int, int]] = []
    for size in range(1, len(columns)):
        rules = [(deciders, decided) for deciders in combinations(columns, size) for decided in columns
                 if decided not in deciders and not any(d == decided and set(some) < set(deciders) for some, d, *_ in held)]
        if not rules:
            break
        batches = defaultdict(list)
        for k, (deciders, _) in enumerate(rules):
            batches[next((c for c in fine if c in deciders), None)].append(k)
        sums = reduce(DataFrame.unionAll, [_judged(numbers, {k: rules[k] for k in some}, by, parts) for by, some in batches.items()])
        held += [(*rules[r.rule], r.rows, r.exceptions) for r in sums.collect() if r.exceptions / r.rows <= most_exceptions]
    return table.sparkSession.createDataFrame([(",".join(some), *rest) for some, *rest in held], _RESULT)
