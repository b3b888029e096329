"""The whole corpus pipeline on planted copies, benchmark text and secrets, some of them in rows without
an id. All texts, passwords and keys are made up for the test."""

import base64
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from refinery.llm import packing

WORDS = "river stone market winter garden letter music travel bridge summer doctor kitchen history silver forest window".split()


def prose(seed, count=120):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)} {rng.choice(WORDS)} near the {rng.choice(WORDS)}{rng.randrange(999)}." for _ in range(count // 5))


def key():
    """A private key in the traditional DSA form: a version and five numbers."""
    numbers = b"\2\1\0" + (b"\2\x10" + bytes(range(1, 17))) * 5
    return base64.b64encode(b"\x30" + bytes([len(numbers)]) + numbers).decode()


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    passage, copied = prose("benchmark", 60), prose("copied")
    good = {i: prose(i) for i in range(1, 41)}
    bad = {i: "$$$ ### " * 60 + str(i) for i in range(41, 61)}
    rows = [*good.items(), *bad.items(), (70, copied), (71, copied), (None, copied), (None, copied + " end"),
            (80, passage), (None, passage), (81, f"{prose(81)} password=abcdefgh1 and {key()} so"),
            (None, f"{prose(82)} token: zyxwvuts99 and {key()} so"), (None, None), (None, "")]
    docs = [(i, t, "en", None, len(t or "")) for i, t in rows]
    write = lambda made, kind, name: spark.createDataFrame(made, kind).write.parquet(f"{root}/{name}.parquet")
    write(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, int(i in good), 0) for i in [*good, *bad]], "doc_id long, quality int, toxic int", "labels")
    write([(1, passage)], "item_id long, text string", "benchmark")
    pieces = corpus_pipeline.run(spark, root).orderBy("sequence_id", "offset").collect()
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    return good, bad, copied, passage, pieces, tokenizer.decode(ids, skip_special_tokens=False).replace("</w>", "").replace(" ", "").lower()


def squeezed(text):
    return text.replace(" ", "").lower()


def test_clean_documents_stay_and_bad_ones_go(packed):
    good, bad, _, _, pieces, text = packed
    found = {r.doc_id for r in pieces}
    assert set(good) <= found
    assert not set(bad) & found
    assert all(squeezed(t)[:60] in text for t in good.values())


def test_one_of_each_group_of_copies_is_packed(packed):
    _, _, copied, _, pieces, text = packed
    assert text.count(squeezed(copied)[:60]) == 1
    assert {70, 71} & {r.doc_id for r in pieces} == {70}


def test_no_benchmark_text_or_secret_is_packed(packed):
    _, _, _, passage, pieces, text = packed
    assert squeezed(passage)[:60] not in text
    assert squeezed(prose(81))[:60] in text and squeezed(prose(82))[:60] in text
    for secret in ("abcdefgh1", "zyxwvuts99", key()[:20].lower()):
        assert secret not in text
    assert text.count("[secret]") == 4


def test_stages_take_empty_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    none = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, root).collect() == []
