"""Finds benchmark passages in training documents with an FM-index for each shard of documents.

Phrases are all windows of the benchmark items' words. A phrase can only lie in an unbroken run
of words that the benchmark has too, so a shard's index is built over such runs of sufficient
length. All phrases are searched backwards in it at once, their places are located, and the words
they cover are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.fmindex import FmIndex
from refinery.llm.rows import row_key
from refinery.llm.words import Words, byte_set, slices
from refinery.session import stored

#: All ASCII but letters and digits.
GAPS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
WINDOW = 13
#: Benchmark text that is sent to the tasks at once; a larger benchmark is searched for in turns.
BLOCK_BYTES = 8 << 20
BREAK = 1


@dataclass
class Phrases:
    """Different windows as rows of word numbers (from 2 on), and which items have each."""

    words: pa.Array
    rows: np.ndarray
    lengths: np.ndarray
    phrase: np.ndarray
    item: np.ndarray
    names: list[str | None]


def phrases(items: list[tuple], window: int = WINDOW) -> Phrases:
    """``items`` are (id, text) pairs; an item of fewer words than a window is one phrase."""
    words = Words(pa.array([text for _, text in items], pa.string()), GAPS, lower=True)
    codes, different = words.coded()
    lengths = np.minimum(words.counts, window)
    count = np.where(lengths, words.counts - lengths + 1, 0)
    owner = np.repeat(np.arange(len(items)), count)
    begin = np.arange(len(owner)) + np.repeat(words.first[:-1] - (np.cumsum(count) - count), count)
    inside = np.arange(window) < lengths[owner][:, None]
    rows = np.where(inside, codes[np.minimum(begin[:, None] + np.arange(window), max(len(codes) - 1, 0))] + 2, 0) \
        if len(owner) else np.zeros((0, window), np.int64)
    rows, back = np.unique(rows, axis=0, return_inverse=True)
    return Phrases(different, rows.astype(np.int64), (rows > 0).sum(1), back.ravel(), owner,
                   [None if name is None else str(name) for name, _ in items])


def _occurrences(words: Words, sought: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of every occurrence."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(sought.rows) or not len(words):
        return none
    codes, different = words.coded()
    number = pc.fill_null(pc.index_in(different, sought.words), -1).to_numpy().astype(np.int64)[codes]
    known = number >= 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    firsts = words.first[:-1][words.counts > 0]
    begins[firsts] = known[firsts]
    run = np.cumsum(begins) - 1
    sizes = np.bincount(run[known], minlength=run[-1] + 1) if begins.any() else np.empty(0, int)
    kept = np.flatnonzero(known)
    kept = kept[sizes[run[kept]] >= sought.lengths.min()]
    if not len(kept):
        return none
    new = np.flatnonzero(np.diff(run[kept])) + 1
    index = FmIndex(np.insert(number[kept] + 2, new, BREAK))
    low, high = index.search(sought.rows, sought.lengths)
    times = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(times)), times)
    suffix = np.arange(len(phrase)) + np.repeat(low - (np.cumsum(times) - times), times)
    return phrase, np.insert(kept, new, -1)[index.locate(suffix)]


def _search_batches(batches: Iterable[pa.RecordBatch], sought: Phrases, last: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"), GAPS, lower=True)
        phrase, place = _occurrences(words, sought)
        step = np.zeros(len(words) + 1, np.int64)
        np.add.at(step, place, 1)
        np.add.at(step, place + sought.lengths[phrase], -1)
        if "spans" in batch.schema.names:
            earlier = batch.column("spans")
            of = words.first[:-1][pc.list_parent_indices(earlier).to_numpy()]
            np.add.at(step, of + pc.struct_field(earlier.flatten(), "start").to_numpy(), 1)
            np.add.at(step, of + pc.struct_field(earlier.flatten(), "end").to_numpy(), -1)
        hit = np.concatenate([[False], np.cumsum(step[:-1]) > 0, [False]])
        total = np.concatenate([[0], np.cumsum(hit[1:-1])])
        edge = words.first[1:-1]
        begin = np.union1d(np.flatnonzero(hit[1:] & ~hit[:-1]), edge[hit[1:][edge]]).astype(np.int64)
        end = np.union1d(np.flatnonzero(~hit[1:] & hit[:-1]), edge[hit[:-1][edge]]).astype(np.int64)
        of = np.searchsorted(words.first, begin, side="right") - 1
        spans = pa.ListArray.from_arrays(
            np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32),
            pa.StructArray.from_arrays([pa.array(begin - words.first[of]), pa.array(end - words.first[of])], ["start", "end"]))
        items = [set(x) for x in batch.column("items").to_pylist()] if "items" in batch.schema.names else [set() for _ in range(batch.num_rows)]
        found = np.unique(np.column_stack([np.searchsorted(words.first, place, side="right") - 1, phrase]), axis=0)
        if len(found):
            order = np.argsort(sought.phrase, kind="stable")
            starts = np.searchsorted(sought.phrase[order], np.arange(len(sought.rows) + 1))
            for text, one in found.tolist():
                items[text].update(sought.names[k] for k in sought.item[order[starts[one]:starts[one + 1]]])
        columns = {"doc_id": batch.column("doc_id"), "text": None if last else batch.column("text"),
                   "n_words": pa.array(words.counts.astype(np.int64)), "n_hit": pa.array(np.diff(total[words.first])),
                   "spans": spans, "items": pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))}
        yield pa.record_batch({k: v for k, v in columns.items() if v is not None})


def _blocks(benchmark: DataFrame, most: int) -> Iterator[tuple[list[tuple], bool]]:
    """Blocks of items, and whether each is the last. A block is emptied when the next one is asked for."""
    block, size = [], 0
    for item in benchmark.select("item_id", "text").dropna(subset=["text"]).toLocalIterator():
        if size >= most:
            yield block, False
            block.clear()
            size = 0
        block.append(tuple(item))
        size += len(item.text)
    yield block, True


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items`` for every row of ``docs``.

    Words are runs of letters and digits, those outside ASCII included, with A-Z as a-z. A word is
    hit if it lies in any occurrence of a window. ``spans`` are the merged word ranges to remove
    (from 0, end exclusive), ``items`` the sorted ids of the items with an occurring window; an item
    without id marks words only. NULL texts have no words, and equal ids are one item. What was found is
    stored before the next block of a large benchmark is read, so only one is held at a time.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rest = "n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>"
    found = docs.select("doc_id", "text")
    for block, last in _blocks(benchmark, block_bytes):
        found = found.mapInArrow(partial(_search_batches, sought=phrases(block, window), last=last),
                                 f"doc_id {kind}, {'' if last else 'text string, '}{rest}")
        if not last:
            found = stored(found, "benchmark-block")
    return found


def is_contaminated(share: int = 20):
    """True where hit words are at least one in ``share``."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents of which benchmark passages are a twentieth or more. NULL texts
    stay; rows without ``doc_id`` are judged like all others."""
    found = find_passages(docs.select(row_key().alias("doc_id"), "text"), benchmark)
    bad = found.filter(is_contaminated()).select(F.col("doc_id").alias("row key")).distinct()
    return docs.join(bad, row_key() == bad["row key"], "left_anti").select(*docs.columns)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document benchmark passages are, and from which items they come."""
    found = find_passages(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
