"""Connected components on long chains, stars and odd links."""

import random

import pytest

from refinery.operators import components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        if start in found:
            continue
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


def chain(order):
    return list(zip(order, order[1:]))


@pytest.mark.parametrize("shape", ["shuffled", "smallest last", "star"])
def test_any_shape_settles_in_few_rounds(spark, monkeypatch, shape):
    order = list(range(2, 1001))
    random.Random(7).shuffle(order)
    links = {"shuffled": chain([1, *order]), "smallest last": chain([*range(2, 1001), 1]),
             "star": [(500, i) for i in range(1000) if i != 500]}[shape]
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda x: rounds.append(1) or step(x))
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == smallest_reachable(links)
    assert len(rounds) <= 20


def test_odd_links_change_nothing(spark):
    links = [(3, 2), (2, 3), (3, 2), (5, 5), (None, 4), (7, None), (2, 9)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == [(2, 2), (3, 2), (9, 2)]
    assert components.connected_components(
        spark.createDataFrame([], "a long, b long")).collect() == []
