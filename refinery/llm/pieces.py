"""Counts the pieces into which greedy longest matching cuts words, in linear time.

The vocabulary is a trie. Where no piece goes on, a failure link leads to the node that what is
left of the word has reached after its first pieces are taken off, and the node knows how many
these are. So every byte is looked at once, and no piece is ever built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refinery.llm.words import Words, slices

ROOT, NONE = 0, -1


class Automaton:
    """``keys`` are node * 256 + byte in order, ``children`` the nodes they lead to. ``fail`` is ``NONE``
    where the rest of a word can't be cut into pieces."""

    def __init__(self, vocabulary: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in filter(None, vocabulary):
            node = ROOT
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = True
        fail, popped = [NONE] * len(children), [0] * len(children)
        level = [ROOT]
        while level:
            below = []
            for parent in level:
                for byte, node in children[parent].items():
                    below.append(node)
                    if whole[node]:
                        fail[node], popped[node] = ROOT, 1
                        continue
                    link, count = fail[parent], popped[parent]
                    while link != NONE and byte not in children[link]:
                        link, count = fail[link], count + popped[link]
                    if link != NONE:
                        fail[node], popped[node] = children[link][byte], count
            level = below
        edges = sorted((node * 256 + byte, child) for node, x in enumerate(children) for byte, child in x.items())
        self.keys = np.array([key for key, _ in edges] or [NONE], np.int64)
        self.children = np.array([child for _, child in edges] or [NONE], np.int64)
        self.fail, self.popped = np.array(fail), np.array(popped)

    def counts(self, data: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of pieces of each word ``data[begin:begin + size]``; all words move on together, a
        byte at a time. A word that can't be cut is one unknown piece."""
        order = np.argsort(-sizes, kind="stable")
        begin, ordered = begin[order], sizes[order]
        state, count = np.full(len(order), ROOT), np.zeros(len(order), np.int64)
        for place in range(int(ordered[0]) if len(ordered) else 0):
            todo = np.arange(np.searchsorted(-ordered, -place))
            todo = todo[state[todo] != NONE]
            byte = data[begin[todo] + place].astype(np.int64)
            while len(todo):
                key = state[todo] * 256 + byte
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                on = self.keys[at] == key
                state[todo[on]] = self.children[at[on]]
                todo, byte = todo[~on], byte[~on]
                count[todo] += self.popped[state[todo]]
                state[todo] = self.fail[state[todo]]
                going = state[todo] != NONE
                todo, byte = todo[going], byte[going]
        todo = np.flatnonzero(state > ROOT)
        while len(todo):
            count[todo] += self.popped[state[todo]]
            state[todo] = self.fail[state[todo]]
            todo = todo[state[todo] > ROOT]
        made = np.empty_like(count)
        made[order] = np.where(state == NONE, 1, count)
        return made


def _count_batches(batches: Iterable[pa.RecordBatch], automaton: Automaton) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        codes, different = words.coded()
        ends = np.frombuffer(different.buffers()[1], np.int64)[:len(different) + 1] if len(different) else np.zeros(1, np.int64)
        data = np.frombuffer(different.buffers()[2], np.uint8) if len(different) else np.empty(0, np.uint8)
        led = np.concatenate([[0x20], data]).astype(np.uint8)  # each word's space is that after the word before
        sizes = automaton.counts(led, ends[:-1], np.diff(ends))
        total = np.concatenate([[0], np.cumsum(sizes[codes])])[words.first]
        yield pa.record_batch([batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(np.diff(total))],
                              ["doc_id", "n_words", "n_tokens"])


def count_pieces(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_tokens``) for every row of ``docs``. Words are runs of other than ASCII
    white space; each is cut with one space before it. A NULL text has none."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_count_batches, automaton=Automaton(vocabulary)), f"doc_id {kind}, n_words long, n_tokens long")


def ranked_vocabulary(path: str) -> list[bytes]:
    """The pieces of a file with one base64 piece and its rank in each line."""
    return [base64.b64decode(line.split()[0]) for line in Path(path).read_bytes().splitlines() if line.strip()]


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many words and word pieces every document has."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_pieces(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
