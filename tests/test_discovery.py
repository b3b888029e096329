"""Dependencies and shifts against plain versions that try everything."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from math import log

import pytest

from refinery.operators import changes, dependencies
from refinery.plans import discovery


def plain_rules(rows, columns):
    held = {}
    for size in range(1, len(columns)):
        for some in combinations(range(len(columns)), size):
            for decided in set(range(len(columns))) - set(some):
                groups = defaultdict(Counter)
                for row in rows:
                    if row[decided] is not None and all(row[c] is not None for c in some):
                        groups[tuple(row[c] for c in some)][row[decided]] += 1
                shared = [g for g in groups.values() if g.total() > 1]
                total, odd = sum(g.total() for g in shared), sum(g.total() - max(g.values()) for g in shared)
                if total and 10 * odd <= total and not any(d == decided and set(s) < set(some) for s, d in held):
                    held[some, decided] = (total, odd)
    return sorted((",".join(columns[c] for c in some), columns[d], *found) for (some, d), found in held.items())


def test_rules_match_trying_all(spark):
    rng, columns = random.Random(4), ["a", "b", "c", "d"]
    rows = []
    for _ in range(400):
        a, b = rng.randrange(12), rng.randrange(12)
        made = [a, b, (a * b) % 7 if rng.random() > 0.03 else 9, a // 3 if rng.random() > 0.05 else 8]
        rows.append(tuple(None if rng.random() < 0.05 else str(x) for x in made))
    table = spark.createDataFrame(rows, "a string, b string, c string, d string")
    expected = plain_rules(rows, columns)
    assert {("a", "d"), ("a,b", "c")} <= {rule[:2] for rule in expected}
    assert sorted(map(tuple, dependencies.column_dependencies(table, columns).collect())) == expected
    assert dependencies.column_dependencies(table.limit(0), columns).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_rules_match_trying_all(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    staged = discovery.build_staging(spark.read.parquet(f"{root}/customer_raw.parquet")).select(*discovery.FIELDS).collect()
    rows = [tuple(None if x is None or str(x) in discovery.BLANKS else str(x) for x in row) for row in staged]
    assert sorted(map(tuple, discovery.column_dependencies(spark, root).collect())) == plain_rules(rows, discovery.FIELDS)


def plain_split(hits, rows):
    part = lambda k, n: k * log(k / n) if k else 0.0
    fit = lambda a, b: part(sum(hits[a:b]), sum(rows[a:b])) + part(sum(rows[a:b]) - sum(hits[a:b]), sum(rows[a:b]))
    splits = [(0, *cut) for size in range(len(rows)) for cut in combinations(range(1, len(rows)), size)]
    score = lambda s: sum(fit(a, b) for a, b in zip(s, (*s[1:], len(rows)))) - 2 * log(len(rows)) * (len(s) - 1)
    return list(max(splits, key=lambda s: (round(score(s), 7), -len(s))))


def test_periods_match_trying_all_splits():
    rng = random.Random(6)
    for _ in range(60):
        rows = [rng.randrange(1, 80) for _ in range(rng.randrange(1, 11))]
        shares = [rng.choice([0, 0.1, 0.5, 1]) if rng.random() < 0.3 else 0.3 for _ in rows]
        hits = [round(n * share) for n, share in zip(rows, shares)]
        assert changes.best_periods(hits, rows) == plain_split(hits, rows)
    assert changes.best_periods([2, 4, 6] * 300, [10, 20, 30] * 300) == [0]


def test_planted_shifts_are_found_to_the_day(spark):
    first = dt.datetime(2026, 1, 1, 12)
    rows = [(first + dt.timedelta(days=d), "late" if k < (20 if 30 <= d < 45 else 5) else "steady" if k > 89 else None)
            for d in range(90) for k in range(100)] + [(None, "late"), (None, "undated")]
    judged = spark.createDataFrame(rows, "ingested_at timestamp_ntz, reason string")
    found = changes.reject_rate_changes(judged).orderBy("reason", "first_day").collect()
    days = [(r.reason, (r.first_day - first.date()).days, (r.last_day - first.date()).days, r.raw_rows, r.reject_rate) for r in found]
    assert days == [("late", 0, 29, 3000, 0.05), ("late", 30, 44, 1500, 0.2), ("late", 45, 89, 4500, 0.05), ("steady", 0, 89, 9000, 0.1)]
    assert changes.reject_rate_changes(judged.limit(0)).collect() == []


def test_customer_periods_cover_all_days(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    dated = spark.read.parquet(f"{root}/customer_raw.parquet").filter("ingested_at IS NOT NULL").count()
    totals = Counter()
    for row in discovery.reject_rate_changes(spark, root).collect():
        totals[row.reason] += row.raw_rows
    assert totals and set(totals.values()) == {dated}
