"""Removes word sequences that occur more than once in a corpus, found by recompression.

Every text is shortened in rounds: first runs of one word, then again and again pairs of
neighbours, are replaced by one symbol. Which neighbours form a pair, and how the new symbol is
called, follows from the symbols alone, so equal word sequences turn into equal symbols wherever
they stand, but for a few at their ends, and no dictionary has to be exchanged. Spark counts the
symbols of the last round. A window of words can only occur twice if all symbols that are certain
inside it do, which leaves few windows besides the repeated ones; these are then compared by a
64-bit hash of their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.words import Words, slices

WINDOW = 35
ROUNDS = 6
#: Bits of the table of repeated symbols that all tasks get, whatever the size of the corpus. The
#: more symbols share a bit, the more windows are compared; none is lost.
TABLE_BITS = 1 << 27

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    x = a * _A + np.asarray(b, np.uint64) * _C
    x = (x ^ (x >> np.uint64(30))) * _B
    return x ^ (x >> np.uint64(27))


class Recompressed:
    """The symbols of all texts after the last round. For each window of ``window`` words, those
    from ``low`` to ``high`` (exclusive) follow from its words alone; there may be none."""

    def __init__(self, words: Words, window: int, rounds: int):
        self.hashes = words.hashes()
        head = np.zeros(len(words) + 1, bool)
        head[words.first] = True
        room = np.maximum(words.counts - window + 1, 0)
        self.starts = np.arange(room.sum()) + np.repeat(words.first[:-1] - (np.cumsum(room) - room), room)
        self.low, self.high = self.starts, self.starts + window
        self.symbols, self.head = self.hashes, head[:-1]
        self._name_runs()
        for number in range(rounds):
            self._name_pairs(number)

    def _name_runs(self) -> None:
        """A run at a window's edge may go on outside, so the first and last are uncertain."""
        first = self.head.copy()
        first[1:] |= self.symbols[1:] != self.symbols[:-1]
        run = np.cumsum(first) - 1
        begins = np.flatnonzero(first)
        sizes = np.diff(np.append(begins, len(first)))
        self.low, self.high = run[self.low] + 1, run[self.high - 1]
        names = self.symbols[begins]
        self.symbols = np.where(sizes > 1, _mixed(names, sizes), names)
        self.head = self.head[begins]

    def _name_pairs(self, number: int) -> None:
        """A symbol's name tells whether it can lead or follow in a pair, so at a window's edges only
        a symbol that could pair with one outside becomes uncertain."""
        if not len(self.symbols):
            return
        leads = _mixed(self.symbols, number + 1) >> np.uint64(63) == 1
        follows = np.zeros(len(leads), bool)
        follows[1:] = leads[:-1] & ~leads[1:] & ~self.head[1:]
        some = self.low < self.high
        low = self.low + (some & ~leads[np.minimum(self.low, len(leads) - 1)])
        some = low < self.high
        high = self.high - (some & leads[self.high - 1])
        place = np.concatenate([np.cumsum(~follows) - 1, [len(leads) - follows.sum()]])
        self.low, self.high = place[low], place[high]
        first = np.flatnonzero(~follows)
        paired = np.append(follows[1:], False)[first]
        names = self.symbols[first]
        names[paired] = _mixed(_mixed(names[paired], number + 1), self.symbols[first[paired] + 1])
        self.symbols, self.head = names, self.head[first]

    def may_repeat(self, table: np.ndarray) -> np.ndarray:
        """Windows without a certain symbol that occurs only once."""
        slot = self.symbols % np.uint64(8 * len(table))
        once = (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1) == 0
        before = np.concatenate([[0], np.cumsum(once)])
        return (self.low >= self.high) | (before[self.high] == before[np.minimum(self.low, self.high)])

    def window_hashes(self, which: np.ndarray, window: int) -> np.ndarray:
        n = len(self.hashes)
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _A)]))
        back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, np.uint64(pow(int(_A), -1, 1 << 64)))]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * powers[:-1])])
        begin = self.starts[which]
        return _mixed((sums[begin + window] - sums[begin]) * back[begin], 0)


def _symbol_batches(batches: Iterable[pa.RecordBatch], window: int, rounds: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        names, times = np.unique(Recompressed(Words(batch.column("text")), window, rounds).symbols, return_counts=True)
        yield pa.record_batch([pa.array(names.view(np.int64)), pa.array(times > 1)], ["symbol", "again"])


def _window_batches(batches: Iterable[pa.RecordBatch], window: int, rounds: int, table: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        made = Recompressed(words, window, rounds)
        which = np.flatnonzero(made.may_repeat(table.value))
        hashes, first, times = np.unique(made.window_hashes(which, window), return_index=True, return_counts=True)
        begin = made.starts[which[first]]
        text = np.searchsorted(words.first, begin, side="right") - 1
        yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(times > 1), batch.column("row").take(pa.array(text)),
                               pa.array((begin - words.first[text]).astype(np.int32))], ["window", "again", "row", "at"])


def _kept_batches(batches: Iterable[pa.RecordBatch], window: int, rounds: int, table: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        made = Recompressed(words, window, rounds)
        step = np.zeros(len(words) + 1, np.int64)
        begin = made.starts[made.may_repeat(table.value)]
        step[begin] += 1
        once = batch.column("once")
        sizes = np.diff(once.offsets.to_numpy()) if once.null_count < len(once) else np.zeros(len(once), int)
        step[once.flatten().to_numpy() + np.repeat(words.first[:-1], sizes)] -= 1
        cover = np.cumsum(step)
        cover[window:] -= np.cumsum(step)[:-window]
        keep = cover[:-1] == 0
        lengths = np.diff(words.at)
        data = words.data[np.repeat(keep, lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths * keep)])[words.first].tolist()
        kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
        texts = [data[a:max(a, b - 1)].decode() for a, b in zip(ends, ends[1:])]
        yield pa.record_batch([batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(words.counts - np.diff(kept)),
                               pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def repeated_symbols(docs: DataFrame, window: int = WINDOW, rounds: int = ROUNDS, bits: int = TABLE_BITS) -> np.ndarray:
    """A table of ``bits`` bits, a power of two, in which those of all symbols that occur twice or more are set."""
    names = docs.select("text").mapInArrow(partial(_symbol_batches, window=window, rounds=rounds), "symbol long, again boolean")
    slot = F.col("symbol").bitwiseAND(F.lit(bits - 1)) + 1
    shared = (names.repartition("symbol").groupBy("symbol").agg((F.count("*") > 1).alias("more"), F.max("again").alias("again"))
              .filter(F.col("more") | F.col("again")).select(slot.alias("slot")))
    parts = (shared.groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    table = np.zeros(bits // 8, np.uint8)
    for row in parts:
        piece = np.frombuffer(row.bits, np.uint8)
        begin = (row.part - 1) * len(piece)
        table[begin:begin + len(piece)] = piece[:len(table) - begin]
    return table


def remove_repeats(docs: DataFrame, window: int = WINDOW, rounds: int = ROUNDS, bits: int = TABLE_BITS) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_removed``, ``text``) for every row of ``docs``.

    Words are runs of other than ASCII white space. Each word goes that lies in a window of ``window``
    consecutive words whose sequence also starts elsewhere, in the same text or another; all windows
    are judged on the input. ``text`` has the kept words joined by one space. A NULL text has none.
    Rows that repeat a ``doc_id`` are texts of their own.
    """
    table = docs.sparkSession.sparkContext.broadcast(repeated_symbols(docs, window, rounds, bits))
    settings = {"window": window, "rounds": rounds, "table": table}
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    windows = keyed.select("text", "row").mapInArrow(partial(_window_batches, **settings), "window long, again boolean, row long, at int")
    once = (windows.repartition("window").groupBy("window")
            .agg(F.count("*").alias("times"), F.max("again").alias("again"), F.min("row").alias("row"), F.min("at").alias("at"))
            .filter((F.col("times") == 1) & ~F.col("again")).groupBy("row").agg(F.collect_list("at").alias("once")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(once, "row", "left").select("doc_id", "text", "once").mapInArrow(
        partial(_kept_batches, **settings), f"doc_id {kind}, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words every document loses because they repeat, and a digest of what it keeps."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
