"""Aligned tokens against tokenising whole texts and comparing all tokens one by one."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from refinery.llm.alignment import align_tokens, aligned_documents

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def tokenised(text, first, second):
    """(start, end, id) of both tokenizers' tokens, or none if either loses bytes."""
    letters = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters)}
    sides = [[(k, bytes(byte_of[x] for x in first.id_to_token(k))) for k in first.encode(f" {text}", add_special_tokens=False).ids],
             [(k, bytes([int(name[3:5], 16)]) if second.is_byte(k) else name.replace("▁", " ").encode())
              for k in second.encode(text) for name in [second.id_to_piece(k)]]]
    made = []
    for side in sides:
        end, placed = 0, []
        for k, token in side:
            placed.append((end, end + len(token), k))
            end += len(token)
        made.append(placed)
    return made if all(b"".join(token for _, token in side) == f" {text}".encode() for side in sides) else ([], [])


def plain(rows):
    first, second = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    made, times = [], Counter()
    for key, text in rows:
        a, b = tokenised(text, first, second) if text else ([], [])
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        times.update(set(links))
        groups, begin = [], 0
        for end in sorted({x[1] for x in a} & {x[1] for x in b}):
            groups.append("|".join(",".join(str(x[2]) for x in side if begin <= x[0] < end) for side in (a, b)))
            begin = end
        made.append((key, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = {}
    for (x, _), n in times.items():
        best[x] = max(n, best.get(x, 0))
    return [(*row[:4], len(row[4]), row[5], sum(times[x] == best[x[0]] for x in row[4]), sum(times[x] for x in row[4])) for row in made]


def test_odd_texts(spark):
    rng = random.Random(6)
    parts = ["a", "b", " ", " ", "  ", "\n", "\t", " ", " ", "　", "é", "1", ".", "'s", "the", "梦", "\U0001f600"]
    texts = [None, "", " ", "   ", "\n", "a ", " a", "x    z", "▁ a", "a ▁b", "</s><s> <|endoftext|> <unk>", "\x00 \x01", "aa" * 200, "a b"]
    texts += ["".join(rng.choice(parts + ["▁"] * (k % 9 == 0)) for _ in range(rng.randrange(1, 40))) for k in range(300)]
    rows = [(k % 310 if k else None, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, n_a string")
    got = align_tokens(docs.repartition(3), A, B)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain(rows), key=repr)
    assert align_tokens(docs.limit(0), A, B).collect() == []


def test_documents(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    short = [row for row in rows if row.text is None or len(row.text) < 3000]
    got = align_tokens(spark.createDataFrame(short, "doc_id long, text string"), A, B).collect()
    assert sorted(map(tuple, got)) == sorted(plain(short))
    assert aligned_documents(spark, f"{data_dir}/sf0.001").count() == len(rows)
