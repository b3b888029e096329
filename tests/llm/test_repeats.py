"""Repeated word sequences against comparing all windows."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from refinery.llm import repeats


def plain(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    result = []
    for (key, _), words in zip(rows, split):
        gone = {k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for k in range(i, i + window)}
        result.append((key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(result, key=repr)


def corpus():
    rng = random.Random(6)
    some = lambda n, top=500: [f"w{rng.randrange(top)}" for _ in range(n)]
    passages = [some(n) for n in (35, 36, 34, 80, 300)]
    rows = [(None, None), (1, ""), (1, " \n "), (2, "a " * 35), (3, "a " * 36), (4, "b  b\t" * 60), (5, " ".join(some(60, 2)))]
    rows += [(6, "x y z " * 30), (7, "ü ß " + " ".join(passages[0])), (7, "ü ß " + " ".join(passages[0]))]
    for i in range(60):
        parts = [some(rng.randrange(40)), rng.choice(passages), some(rng.randrange(40), 4), rng.choice(passages)[rng.randrange(30):]]
        rows.append((10 + i, rng.choice([" ", "\n"]).join(w for p in parts for w in p)))
    rows.append((99, rows[-1][1]))
    return rows


@pytest.mark.parametrize("bits", [1 << 15, 1 << 22])
def test_documents_match_comparing_all_windows(spark, bits):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, window int").repartition(4)
    got = sorted(map(tuple, repeats.remove_repeats(docs, bits=bits).collect()), key=repr)
    assert got == plain(rows, 35)


def test_few_windows_need_comparing(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    table = repeats.repeated_symbols(docs)
    texts = [r.text for r in docs.select("text").collect()]
    made = repeats.Recompressed(repeats.Words(pa.array(texts)), 35, repeats.ROUNDS)
    assert made.may_repeat(table).mean() < 0.5


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
