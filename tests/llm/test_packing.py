"""Packed sequences against tokenising every whole text."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from refinery.llm import packing


@pytest.mark.parametrize("length", [7, 2048])
def test_every_id_lies_in_one_piece(spark, data_dir, length):
    odd = ["", None, " \n", "<|endoftext|>a <|endoftext|> b", "It's we'll é ́x  y z İI 한글 \U0001f600", "q" * 5000, "a b c"]
    docs = spark.createDataFrame([(i % 6, t, "clash") for i, t in enumerate(odd)], "doc_id long, text string, ids string").repartition(3)
    docs = docs.select("doc_id", "text").unionAll(
        spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).selectExpr("doc_id + 100", "text"))
    pieces = packing.pack(docs, packing.word_tokenizer(), length).collect()
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    expected = sorted((r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.collect())
    rows, open_ = [], []
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        if r.start == 0:
            open_ = [r.doc_id]
            rows.append(open_)
        assert (r.doc_id, r.start, r.length) == (open_[0], len(open_) - 1, len(r.ids) // 4)
        open_.extend(np.frombuffer(r.ids, "<u4").tolist())
        assert r.doc_tokens >= len(open_) - 1
    assert sorted(map(tuple, rows)) == expected
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(filled) == list(range(len(filled)))
    assert all(n == length for s, n in filled.items() if s < len(filled) - 1)


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), packing.word_tokenizer()).collect() == []
