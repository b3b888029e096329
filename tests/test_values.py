"""Numbers that stand for values agree exactly where the values do."""

import pytest

from refinery.operators import values
from refinery.operators.values import ONCE, numbered_values


@pytest.mark.parametrize("frequent", [1, 1_000])
def test_equal_numbers_mean_equal_values(spark, monkeypatch, frequent):
    monkeypatch.setattr(values, "FREQUENT", frequent)
    rows = [(k, ["x", "y", "y ", None][k % 4], f"v{k // 2}" if k < 30 else f"v{k}") for k in range(40)] + [(40, "z", None)]
    table = spark.createDataFrame(rows, "id long, value string, number string")
    found = sorted(map(tuple, numbered_values(table, ["value", "number"]).collect()))
    assert [row[0] for row in found] == list(range(41))
    for c in (1, 2):
        texts = [row[c] for row in rows]
        assert [row[c] is None for row in found] == [text is None for text in texts]
        assert [row[c] == ONCE for row in found] == [text is not None and texts.count(text) == 1 for text in texts]
        pairs = {(row[c], text) for row, text in zip(found, texts) if row[c] not in (None, ONCE)}
        assert len(pairs) == len({number for number, _ in pairs}) == len({text for _, text in pairs})
