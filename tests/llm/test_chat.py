"""Formatted conversations read back. All chat turns here are made up for the tests."""

import hashlib

import pyarrow as pa
import pytest

from refinery.llm import chat

ODD = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", r"<\|end|> <\\|x [\INST] <\/s>", "<", "\\", "<|", "<" * 5 + "|", "é\U0001f600 <s>", "", "a\nb", r"[\\\/INST]"]


def test_escapes_are_taken_back():
    texts = ODD + [a + b for a in ODD for b in ODD]
    made = chat.escaped(pa.array(texts)).to_pylist()
    assert [chat.unescaped(x) for x in made] == texts
    assert not [x for x in made if "<|" in x or "</s>" in x or "[INST]" in x]


@pytest.mark.parametrize("rows_at_once", ["2", "10000"])
def test_conversations_read_back(spark, rows_at_once):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    roles = ["user", "assistant", "odd|role%7C", None]
    rows = [(c, t, roles[(c + t) % 4], ODD[(3 * c + t) % len(ODD)], "clash") for c in range(9) for t in range(c * 3 + 1)]
    rows += [(-1, 0, "user", ODD[0], "x"), (-1, 1, "assistant", ODD[0], "x"), (50, 0, "assistant", None, "x")]
    rows += [(None, None, "user", "no conversation", "x"), (60, 1, "assistant", "twice", "x"), (60, 1, "assistant", "twice", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in chat.conversation_digests(chat.format_chats(turns)).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        own = sorted(((t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == key))
        learned = "".join(x for _, role, x in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        expected[key] = (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {k: v[:4] for k, v in got.items()} == expected


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_chats(turns)).collect() == []
