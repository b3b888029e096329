"""Hard negatives against scoring every row."""

import math
import random

import pytest
from pyspark.sql import functions as F

from refinery.llm.negatives import hard_negatives

KIND = "vec_id long, embedding array<double>, label int, score double"


def plain(rows, positives=5, negatives=3, least=50, most=95):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    made = []
    for anchor, own, v in whole:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, label) for i, label, w in whole if i != anchor)
        for positive, near, _ in [x for x in scored if x[2] == own][:positives]:
            fits = [x for x in scored if x[2] != own and least * -positive <= 100 * -x[0] <= most * -positive]
            made += [(anchor, near, k + 1, i, -positive, -s) for k, (s, i, _) in enumerate(fits[:negatives])]
    return sorted(made)


@pytest.mark.parametrize("size", [1, 3, 70])
def test_all_rows_scored(spark, size):
    rng = random.Random(size)
    middles = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = []
    for k in range(400):
        middle = rng.choice(middles)
        rows.append((k, [x + rng.gauss(0, 0.7) for x in middle], rng.choice([0, 0, 0, 1, 2]), 0.5))
    rows += [(400 + k, rows[3][1], k % 3, 0.5) for k in range(40)]  # one vector many times
    rows += [(500, None, 1, 0.5), (505, [0.1] * size, None, 0.5), (None, [0.1] * size, 1, 0.5), (510, [float("nan")] * size, 1, None),
             (515, [None] * size, 1, 0.5), (520, [float("inf")] * size, 1, 0.5), (525, [0.0] * size, 1, 0.5), (530, [], 1, 0.5), (535, [0.3], 2, 0.5)]
    vectors = spark.createDataFrame(rows, KIND).repartition(3)
    expected = plain(rows)
    assert len(expected) > 100
    for numbers in (1 << 20, 50 * size):
        got = hard_negatives(vectors, F.col("vec_id") % 5 == 0, block_numbers=numbers)
        assert sorted(map(tuple, got.collect())) == expected


def test_no_rows(spark):
    none = spark.createDataFrame([], KIND)
    assert hard_negatives(none, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1, 0.0)], KIND)
    assert hard_negatives(one, F.lit(True)).collect() == []
    assert hard_negatives(one, F.lit(None).cast("boolean")).collect() == []
