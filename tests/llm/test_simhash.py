"""SimHash near-duplicates against comparing all pairs."""

import random

import numpy as np
import pytest
import xxhash

from refinery.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=4):
    names = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= distance and names[j] < names[i]:
                    names[i], changed = names[j], True
    return names


def test_documents_match_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", " \n\t", "One", "one", "a\u00a0b c", "\u00c4 \u0130 i", "x " * 3000, " ".join(base), " ".join(base).upper()]
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 400, 40)]
    texts += [" ".join(rng.sample(base, 30)) for _ in range(20)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == components(prints)
    assert len(got) == len(rows)


@pytest.mark.parametrize("compared", [3, 4096])
def test_links_connect_what_all_pairs_connect(spark, compared):
    rng = np.random.default_rng(5)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        one = int(rng.integers(2**63))
        for _ in range(12):
            prints.add(one)
            one ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False))
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.close_links(table, 4, compared).collect()]
    assert not [(a, b) for a, b in links if not 0 < (a ^ b).bit_count() <= 4]
    names = components({p: p for p in prints})
    found = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    assert found == names


def test_crowded_links_at_an_odd_distance(spark):
    one, two = 7 << 59, 7 << 50
    table = spark.createDataFrame([(0,), (one,), (two,)], "fingerprint long")
    assert {frozenset(link) for link in simhash.close_links(table, 3, compared=2).collect()} == {frozenset((0, one)), frozenset((0, two))}


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e", 1), (3, "a b c d e", 2), (None, "a b c d e", 3), (9, "quite other words stand in here", 4), (3, "a b c d e", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.component_id) for r in kept.collect())
    assert found in ([(3, 2), (9, 4)], [(3, 5), (9, 4)])
    unnamed = spark.createDataFrame([(None, t) for t in ("a b c d e", "A b c d e", "a b c d e", "other words stand here", None, "")], "doc_id long, text string")
    assert sorted((r.text or "").lower() for r in simhash.drop_near_duplicates(unnamed).collect()) == ["", "a b c d e", "other words stand here"]
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []


def test_other_texts_with_the_same_id_stay(spark):
    rows = [(1, "a b c d e"), (7, "a b c d e"), (7, "quite other words stand in here")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
