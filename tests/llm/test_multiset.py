"""Additive fingerprints: order, sums, and likeness against counted paragraphs."""

import random

from pyspark.sql import functions as F

from refinery.llm import multiset


def test_order_sums_and_odd_texts(spark):
    rows = [("a b.\nc d\ne f! g", "e f!\ng\n\nc d\na b.", "c d\ne f!", "a b. g"), (None, "", "", "\n\n"),
            ("x\n" * 40_000, "x\n" * 40_000, "x\n" * 25_000, "x\n" * 15_000)]
    docs = spark.createDataFrame(rows, "text string, other string, one string, rest string")
    made = multiset.with_fingerprints(docs, {k: f"f_{k}" for k in docs.columns})
    for row in made.select("f_text", "f_other", "f_one", "f_rest", multiset.added(F.col("f_one"), F.col("f_rest")).alias("sum"),
                           multiset.removed(F.col("f_text"), F.col("f_one")).alias("left")).collect():
        assert row.f_text == row.f_other == row.sum
        assert row.left == row.f_rest


def test_likeness_follows_shared_paragraphs(spark):
    rng = random.Random(1)
    rows = []
    for shared in (0, 10, 20, 30, 40):
        for k in range(20):
            both = [f"{k} {shared} both {i}" for i in range(shared)]
            a, b = (both + [f"{k} {shared} {side} {i}" for i in range(40 - shared)] for side in "ab")
            rng.shuffle(b)
            rows.append((shared, "\n".join(a), "\n".join(b)))
    made = multiset.with_fingerprints(spark.createDataFrame(rows, "shared int, a string, b string"), {"a": "fa", "b": "fb"})
    found = multiset.with_likeness(made, {"near": ("fa", "fb")}).select("shared", "near").collect()
    assert all(abs(r.near - r.shared / 40) < 0.4 for r in found)
    for shared in (0, 10, 20, 30, 40):
        own = [r.near for r in found if r.shared == shared]
        assert abs(sum(own) / len(own) - shared / 40) < 0.08


def test_lines_repeated_very_often(spark):
    rows = [("x\n" * 20_000, "x\n" * 15_000), ("x\n" * 70_000, "x\n" * 40_000), ("x\n" * 16_384, "y\n" * 16_384), ("x\n" * 32_768, "y\n" * 32_768)]
    made = multiset.with_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "fa", "b": "fb"})
    found = multiset.with_likeness(made, {"near": ("fa", "fb")}).select("fa", "fb", "near").collect()
    assert [r.near > 0.999 for r in found] == [True, True, False, False]
    assert not [r for r in found if r.fa == r.fb]
    assert {x for x in found[1].fa} == {0, 70_000}


def test_versions(spark):
    rows = [(1, "One. Two. Three. Four.", "One. Two. Three. New.", "Else."), (2, None, "", ""), (2, "a", "b", None)]
    got = multiset.version_likeness(spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")).collect()
    assert [r.n_chars for r in got] == [22, 0, 1]
    assert got[0].near_edited > 0.5 > got[0].near_next
    assert (got[1].near_edited, got[1].near_next) == (1.0, 1.0)
    assert got[2].fingerprint != got[2].edited_fingerprint
