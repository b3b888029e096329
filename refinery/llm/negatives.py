"""Hard negatives for contrastive training: near rows of another label, found through one-bit codes.

Vectors are rotated at random and each keeps a code of one bit a dimension with the vector's length along that
code. What the code leaves over gets a code of its own, and so on, since one alone leaves more than half of the
length. An anchor's rotated values are rounded to a few bits, so counting common bits gives its product with
each code. By the Cauchy-Schwarz inequality the true score lies within a fixed distance of the estimate. Only rows whose interval reaches what an anchor still looks for are scored, in
whole numbers, so the result is that of scoring all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.session import new_workspace, stored
from refinery.sources.tables import ensure_parallelism

#: A component x counts as the whole number floor(SCALE * x).
SCALE = 256
#: Numbers in a block of anchors; a block travels to every task.
BLOCK_NUMBERS = 1 << 20
#: Pairs of an anchor and a row that are looked at together.
PAIRS = 1 << 20
#: Numbers of rows that are gathered at once to be scored.
SCORED_NUMBERS = 1 << 21
#: Codes of a vector: each leaves about half of the length that the one before left.
LEVELS = 6
#: Bits to which an anchor's rotated values are rounded.
PLANES = 6
NONE = np.iinfo(np.int64).min


@lru_cache(maxsize=2)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    made = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1, bitorder="little")
    return made.view(np.uint64).reshape(len(bits), -1)


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows; short ones end in zeros."""
    offsets, flat = lists.offsets.to_numpy(), lists.flatten().to_numpy()
    lengths = np.diff(offsets)
    made = np.zeros((len(lists), size), flat.dtype)
    made[np.arange(size) < lengths[:, None]] = flat
    return made


def _coded_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _matrix(batch.column("values"), size).astype(float)
        left = values @ _rotation(size)
        codes, along = [], []
        for _ in range(LEVELS):
            codes.append(_packed(left >= 0))
            along.append(np.abs(left).sum(1) / np.sqrt(size))
            left -= np.where(left >= 0, along[-1][:, None], -along[-1][:, None]) / np.sqrt(size)
        codes = [row.tobytes() for row in np.stack(codes, 1)]
        along = [row.tobytes() for row in np.stack(along, 1)]
        rest = np.sqrt((left ** 2).sum(1))
        yield pa.record_batch([*batch.columns, pa.array(codes, pa.binary()), pa.array(along, pa.binary()), pa.array(rest)],
                              [*batch.schema.names, "code", "along", "rest"])


class Searched(NamedTuple):
    """A block of anchors, each with slots that look for the best scores from ``low`` to ``high``."""
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _Rounded:
    """Anchors as bit planes of their rotated values, each value rounded to ``first + step * level``."""

    def __init__(self, values: np.ndarray):
        turned = values.astype(float) @ _rotation(values.shape[1])
        self.size = values.shape[1]
        self.first = turned.min(1, keepdims=True)
        self.step = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-9) / ((1 << PLANES) - 1)
        levels = np.rint((turned - self.first) / self.step).astype(np.int64)
        self.planes = [_packed(levels >> k & 1 == 1) for k in range(PLANES)]
        self.levels = levels.sum(1, keepdims=True)
        self.off = np.abs(self.first + self.step * levels - turned).sum(1, keepdims=True) / np.sqrt(self.size)
        self.length = np.sqrt((turned ** 2).sum(1, keepdims=True))

    def bounds(self, codes: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each anchor can have with each row."""
        guess = np.zeros((len(self.levels), len(codes)))
        for level in range(codes.shape[1]):
            common = np.zeros(guess.shape, np.int32)
            for k, plane in enumerate(self.planes):
                for word in range(codes.shape[2]):
                    common += np.bitwise_count(plane[:, word, None] & codes[:, level, word]).astype(np.int32) << k
            ones = np.bitwise_count(codes[:, level]).sum(1, dtype=np.int64)
            product = self.first * (2 * ones - self.size) + self.step * (2 * common - self.levels)
            guess += along[:, level] / np.sqrt(self.size) * product
        total = along.sum(1)
        reach = total * self.off + rest * self.length
        reach += 1e-9 * self.length * (total + rest) + 1e-6  # rounding of these sums
        return guess - reach, guess + reach


class _Best:
    """The best ``most`` rows so far of every slot of some anchors."""

    def __init__(self, block: Searched, part: slice, most: int):
        self.ids, self.labels, self.values = block.ids[part], block.labels[part], block.values[part]
        self.rounded = _Rounded(self.values)
        self.low, self.high = block.low[part], block.high[part]
        self.scores = np.full((*self.low.shape, most), NONE)
        self.found = np.zeros_like(self.scores)

    def look_at(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, codes: np.ndarray, along: np.ndarray,
                rest: np.ndarray, same: bool) -> None:
        least, greatest = self.rounded.bounds(codes, along, rest)
        fits = ((self.labels[:, None] == labels) == same) & (self.ids[:, None] != ids)
        wanted = np.maximum(self.low, self.scores[:, :, -1])
        reached = np.zeros_like(fits)
        for slot in range(wanted.shape[1]):
            reached |= (greatest >= wanted[:, slot, None]) & (least <= self.high[:, slot, None])
        anchors, rows = np.nonzero(fits & reached)
        step = max(1, SCORED_NUMBERS // values.shape[1])
        for begin in range(0, len(anchors), step):
            self._take(anchors[begin:begin + step], rows[begin:begin + step], ids, values)

    def _take(self, anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, values: np.ndarray) -> None:
        scores = np.einsum("ij,ij->i", self.values[anchors], values[rows])
        wanted = np.maximum(self.low, self.scores[:, :, -1])[anchors]
        pair, slot = np.nonzero((scores[:, None] >= wanted) & (scores[:, None] <= self.high[anchors]))
        if not len(pair):
            return
        most = self.scores.shape[2]
        place = anchors[pair] * self.low.shape[1] + slot
        changed = np.unique(place)
        flat_scores, flat_found = self.scores.reshape(-1, most), self.found.reshape(-1, most)
        place = np.concatenate([place, np.repeat(changed, most)])
        score = np.concatenate([scores[pair], flat_scores[changed].ravel()])
        found = np.concatenate([ids[rows[pair]], flat_found[changed].ravel()])
        # The complement puts high scores first and empty places last.
        order = np.lexsort([found, ~score, place])
        place, score, found = place[order], score[order], found[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        kept = rank < most
        flat_scores[place[kept], rank[kept]] = score[kept]
        flat_found[place[kept], rank[kept]] = found[kept]


def _search_batches(batches: Iterable[pa.RecordBatch], block: Broadcast, same: bool, most: int) -> Iterator[pa.RecordBatch]:
    searched = block.value
    count, size = searched.values.shape
    step = 256
    parts = [_Best(searched, slice(k, k + step), most) for k in range(0, count, step)]
    for batch in batches:
        for begin in range(0, batch.num_rows, PAIRS // step):
            some = batch.slice(begin, PAIRS // step)
            codes = np.frombuffer(b"".join(some.column("code").to_pylist()), np.uint64).reshape(some.num_rows, LEVELS, -1)
            along = np.frombuffer(b"".join(some.column("along").to_pylist())).reshape(some.num_rows, LEVELS)
            values = _matrix(some.column("values"), size)
            ids, labels, rest = (some.column(c).to_numpy() for c in ("vec_id", "label", "rest"))
            for part in parts:
                part.look_at(ids, labels, values, codes, along, rest, same)
    for k, part in enumerate(parts):
        anchor, slot, rank = np.nonzero(part.scores != NONE)
        yield pa.record_batch([pa.array(anchor + k * step), pa.array(slot), pa.array(part.found[anchor, slot, rank]),
                               pa.array(part.scores[anchor, slot, rank])], ["anchor", "slot", "found", "score"])


def _best(rows: DataFrame, block: Searched, same: bool, most: int) -> DataFrame:
    """(``anchor``, ``slot``, ``rank``, ``found``, ``score``): the best rows of each slot, highest scores first, then
    smallest ids. Every task sends on at most ``most`` rows a slot."""
    sent = rows.sparkSession.sparkContext.broadcast(block)
    found = rows.mapInArrow(partial(_search_batches, block=sent, same=same, most=most), "anchor long, slot long, found long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``, a whole number. A score is the product of two vectors of
    whole numbers, which must fit in a long. For every row that ``is_anchor`` and each of its ``positives`` best rows of
    the same label, the ``negatives`` best rows of other labels are returned whose score is from ``least`` to ``most``
    percent of the positive's; ties go to smaller ids. Rows without id, label or vector, or with a component that is NULL
    or not finite, take no part. Short vectors count as if they ended in zeros. Rows that have an anchor's
    own id are never matched with it.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = ensure_parallelism(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), numbers.alias("values"),
                                            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    size = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)
    rows = stored(rows.mapInArrow(partial(_coded_batches, size=size),
                                  "vec_id long, label long, values array<long>, is_anchor boolean, code binary, along binary, rest double"), "codes")
    anchors = rows.filter("is_anchor").select("vec_id", "label", "values")
    blocks = -(-anchors.count() * size // block_numbers)
    out = f"{new_workspace(vectors.sparkSession, 'negatives')}/table"
    kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    vectors.sparkSession.createDataFrame([], kind).write.parquet(out)
    for number in range(blocks):
        table = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if table.num_rows:
            block = _block(table, size)
            _negatives(rows, block, positives, negatives, least, most).write.mode("append").parquet(out)
    return vectors.sparkSession.read.schema(kind).parquet(out)


def _block(table: pa.Table, size: int) -> Searched:
    """Anchors that look for any score in one slot."""
    ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
    anything = np.full((len(ids), 1), np.iinfo(np.int64).max)
    return Searched(ids, labels, _matrix(table.column("values").chunk(0), size), ~anything, anything)


def _negatives(rows: DataFrame, block: Searched, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    near = _best(rows, block, True, positives).toArrow()
    anchor, rank, found, score = (near.column(c).to_numpy() for c in ("anchor", "rank", "found", "score"))
    low, high = np.ones((len(block.ids), positives), np.int64), np.zeros((len(block.ids), positives), np.int64)
    low[anchor, rank - 1], high[anchor, rank - 1] = -(-least * score // 100), most * score // 100
    named = rows.sparkSession.createDataFrame(pa.table({
        "anchor": anchor, "slot": rank.astype(np.int64) - 1, "anchor_id": block.ids[anchor], "positive_id": found, "positive_score": score}))
    return (_best(rows, block._replace(low=low, high=high), False, negatives).join(named, ["anchor", "slot"])
            .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
