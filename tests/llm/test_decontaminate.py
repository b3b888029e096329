"""Benchmark passages against a plain search, and the index against a scan."""

import random
import re

import numpy as np
import pytest

from refinery.llm import decontaminate
from refinery.llm.fmindex import FmIndex


def test_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(1)
    for size, top in ((0, 3), (1, 3), (300, 3), (2000, 40)):
        text = rng.integers(1, top, size)
        index = FmIndex(text)
        phrases = rng.integers(1, top + 1, (50, 4))
        lengths = rng.integers(1, 5, 50)
        low, high = index.search(phrases, lengths)
        for phrase, n, a, b in zip(phrases, lengths, low, high):
            places = [i for i in range(size - n + 1) if (text[i:i + n] == phrase[:n]).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == places


def plain(docs, items, window=13):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    made = {}
    for key, text in items:
        words = split(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            made.setdefault(tuple(words[i:i + n]), set()).add(key)
    sizes = {len(w) for w in made}
    result = []
    for key, text in docs:
        words, hit, found = split(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (owners := made.get(tuple(words[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= owners
        result.append((key, len(words), sorted(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("block", [1, 8 << 20])
def test_documents_match_a_plain_search(spark, block):
    rng = random.Random(4)
    some = lambda n: [f"{rng.choice(['Wa', 'wa', 'ü', '7'])}{rng.randrange(30)}" for _ in range(n)]
    texts = [some(n) for n in (40, 20, 13, 5, 60)]
    items = [(i, ", ".join(t)) for i, t in enumerate(texts)] + [(1, "Repeated id"), (None, "no id here"), (9, None), (10, "?!")]
    docs = [(1, None), (2, ""), (3, "--"), (4, " ".join(texts[2] + texts[2])), (4, " ".join(some(5) + texts[0][3:25] + some(9) + texts[3]))]
    docs += [(5, " ".join(texts[0][:9])), (6, " ".join(texts[0][9:20])), (7, "so repeated ID, no ID here"), (None, " ".join(texts[4] * 20))]
    docs += [(10 + i, " ".join(some(300) + texts[i % 5][:14] + some(i))) for i in range(20)]
    got = decontaminate.find_passages(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, spans string"),
        spark.createDataFrame(items, "item_id long, text string"), block_bytes=block).collect()
    assert sorted(((r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"]) for r in got), key=repr) == plain(docs, items)
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in got)


def test_one_block_is_held_at_a_time(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (2, "three"), (3, "four")], "item_id long, text string")
    found = decontaminate.find_passages(docs, items, block_bytes=1)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [(r.n_hit, r["items"]) for r in found.collect()] == [(2, ["1", "2"])]


def test_empty_tables_and_removal(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (1, "clean"), (2, passage + " other" * 400), (3, None), (None, passage)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(r.doc_id or 0 for r in decontaminate.drop_contaminated(docs, items).collect()) == [1, 2, 3]
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 5
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0
