"""Piece counts against taking the longest piece again and again."""

import os
import random
import re

import numpy as np

from refinery.llm import pieces


def plain(word, vocabulary, longest=200):
    count = 0
    while word:
        size = next((n for n in range(min(longest, len(word)), 0, -1) if word[:n] in vocabulary), None)
        if size is None:
            return 1
        word, count = word[size:], count + 1
    return count


def test_small_vocabularies():
    rng = random.Random(8)
    some = lambda n: bytes(rng.choice(b"abc") for _ in range(n))
    for _ in range(60):
        vocabulary = {some(rng.randrange(1, 6)) for _ in range(rng.randrange(12))}
        words = [some(rng.randrange(1, 15)) for _ in range(40)]
        sizes = np.array([len(w) for w in words])
        got = pieces.Automaton(vocabulary).counts(np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes)
        assert got.tolist() == [plain(w, vocabulary) for w in words]


def test_documents(spark, data_dir):
    vocabulary = pieces.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = set(vocabulary)
    odd = [(1, None, 0), (1, "", 0), (None, " \n", 0), (3, "q" * 3000 + " \U0001f600", 0)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, n_words int").select("doc_id", "text").unionAll(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").limit(60))
    rows = docs.collect()
    expected = []
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected.append((key, len(words), sum(plain(b" " + w.encode(), known) for w in words)))
    got = pieces.count_pieces(spark.createDataFrame(rows, docs.schema), vocabulary).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert pieces.count_pieces(docs.limit(0), vocabulary).collect() == []
