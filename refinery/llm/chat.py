"""Formats conversations for training, with a mask over what the model shall learn to say.

All turns of a batch are laid into one buffer at once: the lengths of marks and texts give every
segment's place, and their bytes are copied there by index. Strings that could be taken for marks
get a backslash inside the texts, which reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from refinery.llm.words import slices

#: Before and after a role, and after a text.
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
#: Marks of this template and of other common ones, from their second character on.
MARKS = r"(\||/?s>|/?INST\])"
ESCAPE = (r"([<\[])(\\*)" + MARKS, r"\1\2\\\3")
UNESCAPE = (r"([<\[])\\(\\*)" + MARKS, r"\1\2\3")
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
LOSS = "array<struct<start:long,end:long>>"


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, *ESCAPE)


def unescaped(text: str) -> str:
    return re.sub(*UNESCAPE, text)


def _escaped_roles(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "|", "%7C")


def assemble(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """All rows' segments one after another in one buffer, and where each segment begins."""
    arrays = [x.cast(pa.large_string()) for x in segments]
    bounds = [np.frombuffer(x.buffers()[1], np.int64)[x.offset:x.offset + len(x) + 1] for x in arrays]
    places = np.concatenate([[0], np.cumsum(np.column_stack([np.diff(b) for b in bounds]).ravel())])
    out = np.empty(places[-1], np.uint8)
    for k, (array, bound) in enumerate(zip(arrays, bounds)):
        if bound[-1] > bound[0]:
            source = np.frombuffer(array.buffers()[2], np.uint8)[bound[0]:bound[-1]]
            out[np.arange(len(source)) + np.repeat(places[k:-1:len(arrays)] - (bound[:-1] - bound[0]), np.diff(bound))] = source
    return out, places


def _format_batches(batches: Iterable[pa.RecordBatch], learned: str) -> Iterator[pa.RecordBatch]:
    piece = TaskContext.get().partitionId() << 33
    for batch in slices(batches):
        n = batch.num_rows
        roles = pc.fill_null(batch.column("role"), "")
        texts = escaped(pc.fill_null(batch.column("text"), ""))
        constant = lambda x: pa.repeat(pa.scalar(x, pa.string()), n)
        out, places = assemble([constant(OPEN), _escaped_roles(roles), constant(CLOSE), texts, constant(END)])
        keys = batch.column("conv_id").to_pylist()
        begins = np.array([k for k in range(n) if not k or keys[k] != keys[k - 1]])
        made = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(places[5 * begins], places[-1])), pa.py_buffer(out))
        chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])[places]
        learn = np.flatnonzero(pc.equal(roles, learned).to_numpy(zero_copy_only=False))
        base = chars[5 * begins[np.searchsorted(begins, learn, side="right") - 1]]
        loss = pa.ListArray.from_arrays(np.searchsorted(learn, np.append(begins, n)).astype(np.int32), pa.StructArray.from_arrays(
            [pa.array(chars[5 * learn + 3] - base), pa.array(chars[5 * learn + 4] - base)], ["start", "end"]))
        yield pa.record_batch([batch.column("conv_id").take(pa.array(begins)), pa.array(piece + np.arange(len(begins))),
                               made.cast(pa.string()), loss], ["conv_id", "piece", "text", "loss"])
        piece += len(begins)


def format_chats(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as formatted text, by conversation and turn.

    A conversation is one row, or several whose texts follow each other by ``piece`` if it is long: no
    task has to hold it whole. ``loss`` lists the ranges of the text, in code points, with the texts of
    the role ``learned``. NULL roles and texts are empty; equal turn numbers are in order of role and
    text; rows without ``conv_id`` are one conversation.
    """
    order = ["conv_id", "turn", "role", "text"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(partial(_format_batches, learned=learned), f"conv_id {kind}, piece long, text string, loss {LOSS}"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted text."""
    return [(m[1].replace("%7C", "|").replace("%25", "%"), unescaped(m[2])) for m in TURN.finditer(text)]


class _Conversation:
    """What was read of a conversation so far."""

    def __init__(self, key: int | None):
        self.key, self.turns, self.learned, self.chars = key, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: list[dict]) -> None:
        for role, said in read_turns(text):
            self.turns += 1
            self.all.update(f"{role}\n{said}\n".encode())
        for span in loss:
            learned = unescaped(text[span["start"]:span["end"]])
            self.learned += len(learned)
            self.loss.update(learned.encode())
        self.chars += len(text)

    def row(self) -> dict:
        return dict(zip(DIGESTS.names, (self.key, self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.chars)))


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in slices(batches):
        done = []
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now.key:
                done += [now.row()] if now else []
                now = _Conversation(row["conv_id"])
            now.add(row["text"], row["loss"])
        yield pa.RecordBatch.from_pylist(done, DIGESTS)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], DIGESTS)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, learned text and length of each."""
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(_digest_batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
