"""Document quality by a factorisation machine over words, structure and metadata.

The score is a logistic function of a bias, a weight for each feature and, for each two features,
the inner product of their short factor vectors. The sum over all pairs costs linear time, since
it is half the difference between the square of the sum and the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.words import Words, byte_set, slices

BUCKETS = 1 << 15
FACTORS = 8
#: Labelled documents that the model is fitted on at most; they are chosen by a hash of the id.
SAMPLE = 8192
#: Bytes of text whose features are worked out at once. They take many times the memory of the text.
SLICE_BYTES = 2 << 20

#: Byte classes whose shares of a text describe its structure.
CLASSES = {
    "upper": byte_set((65, 90)), "lower": byte_set((97, 122)), "digit": byte_set((48, 57)),
    "stop": byte_set((44, 44), (46, 46), (58, 59)), "loud": byte_set((33, 33), (63, 63)),
    "symbol": byte_set((35, 38), (42, 43), (47, 47), (60, 62), (64, 64), (91, 96), (123, 126)),
    "line": byte_set((10, 10)), "beyond ASCII": byte_set((128, 255)),
}


@dataclass
class Features:
    """Sparse rows: row k has the features ``at[first[k]:first[k + 1]]`` with their values; the
    dense columns follow the hashed words."""

    first: np.ndarray
    at: np.ndarray
    value: np.ndarray
    dense: np.ndarray


def features(batch: pa.RecordBatch, metadata: Sequence[str]) -> Features:
    words = Words(batch.column("text"), lower=True)
    texts = np.repeat(np.arange(batch.num_rows), words.counts)
    pairs, repeats = np.unique(texts * BUCKETS + (words.hashes() % BUCKETS).astype(np.int64), return_counts=True)
    first = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * BUCKETS)
    many = np.maximum(words.counts, 1)
    value = np.sqrt(repeats / many[pairs // BUCKETS])
    size = np.maximum(np.diff(words.bounds) - 1, 1)
    columns = [np.diff(np.concatenate([[0], np.cumsum(table[words.raw])])[words.bounds]) / size for table in CLASSES.values()]
    columns += [np.log1p(size), np.log1p(size / many), np.diff(first) / many]
    for name in metadata:
        number = batch.column(name).cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
        columns.append(np.log1p(np.maximum(np.nan_to_num(number), 0)))
    return Features(first, pairs % BUCKETS, value.astype(np.float32), np.column_stack(columns).astype(np.float32))


@dataclass
class Model:
    """Fitted weights. ``metadata`` names the numeric columns that are read beside the text."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def inputs(self, rows: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, feature, value) of every non-zero input, hashed words first."""
        dense = np.clip((rows.dense - self.centre) / self.spread, -4, 4)
        n, k = dense.shape
        return (np.concatenate([np.repeat(np.arange(n), np.diff(rows.first)), np.repeat(np.arange(n), k)]),
                np.concatenate([rows.at, np.tile(np.arange(BUCKETS, BUCKETS + k), n)]),
                np.concatenate([rows.value, dense.ravel()]).astype(np.float32))

    def margins(self, n: int, row: np.ndarray, at: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum before the logistic function, and the factors' weighted sums, of each row."""
        total = self.bias + np.bincount(row, self.weight[at] * value, n)
        sums = np.empty((n, self.factor.shape[1]))
        for k in range(sums.shape[1]):
            part = self.factor[at, k] * value
            sums[:, k] = np.bincount(row, part, n)
            total += (sums[:, k] ** 2 - np.bincount(row, part * part, n)) / 2
        return total, sums

    def scores(self, rows: Features) -> np.ndarray:
        return _logistic(self.margins(len(rows.dense), *self.inputs(rows))[0])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: Features, labels: np.ndarray, metadata: Sequence[str] = (), epochs: int = 12,
        rate: float = 0.1, decay: float = 1e-4, batch: int = 64, seed: int = 1) -> Model:
    """Fits by stochastic gradient steps with a step size of its own for each weight. Without
    rows every score is 0.5; with one label only, it is near that label."""
    n, k = rows.dense.shape
    rng = np.random.default_rng(seed)
    size = BUCKETS + k
    centre = rows.dense.mean(0) if n else np.zeros(k)
    spread = rows.dense.std(0) + 1e-3 if n else np.ones(k)
    share = (labels.sum() + 1) / (n + 2)
    model = Model(tuple(metadata), centre, spread, float(np.log(share / (1 - share))),
                  np.zeros(size, np.float32), rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32))
    row, at, value = model.inputs(rows)
    order = np.argsort(row, kind="stable")
    row, at, value = row[order], at[order], value[order]
    first = np.searchsorted(row, np.arange(n + 1))
    seen = np.full((size, 1 + FACTORS), 1e-2)
    for _ in range(epochs):
        mixed = rng.permutation(n)
        for begin in range(0, n, batch):
            some = mixed[begin:begin + batch]
            long = first[some + 1] - first[some]
            take = np.arange(long.sum()) + np.repeat(first[some] - (np.cumsum(long) - long), long)
            own, i, x = np.repeat(np.arange(len(some)), long), at[take], value[take]
            total, sums = model.margins(len(some), own, i, x)
            slope = (_logistic(total) - labels[some]) / len(some)
            model.bias -= rate * slope.sum()
            used, back = np.unique(i, return_inverse=True)
            push = slope[own] * x
            steps = np.column_stack([np.bincount(back, push, len(used))] + [
                np.bincount(back, push * (sums[own, f] - model.factor[i, f] * x), len(used)) for f in range(FACTORS)])
            steps += decay * np.column_stack([model.weight[used], model.factor[used]])
            seen[used] += steps ** 2
            steps *= rate / np.sqrt(seen[used])
            model.weight[used] -= steps[:, 0].astype(np.float32)
            model.factor[used] -= steps[:, 1:].astype(np.float32)
    return model


def _feature_batches(batches: Iterable[pa.RecordBatch], metadata: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SLICE_BYTES):
        rows = features(batch, metadata)
        cut = lambda x: [x[a:b].tobytes() for a, b in zip(rows.first, rows.first[1:])]
        yield pa.record_batch([pa.array(cut(rows.at.astype(np.uint16)), pa.binary()), pa.array(cut(rows.value), pa.binary()),
                               pa.array([x.tobytes() for x in rows.dense], pa.binary()), batch.column("label")],
                              ["at", "value", "dense", "label"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: Sequence[str] = ("n_chars",),
          sample: int = SAMPLE) -> Model:
    """Fits the model on at most ``sample`` of the rows of ``labels`` (``doc_id`` and the 0/1 column
    ``label``) that have a document. Rows whose id or label is NULL are left out. Only features
    of the chosen documents come to Spark's driver."""
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    texts = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "label")
    rows = texts.drop("doc_id").mapInArrow(partial(_feature_batches, metadata=metadata),
                                           "at binary, value binary, dense binary, label int").collect()
    read = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    first = np.concatenate([[0], np.cumsum([len(r["at"]) // 2 for r in rows], dtype=np.int64)])
    dense = read("dense", np.float32).reshape(len(rows), -1) if rows else np.zeros((0, len(CLASSES) + 3 + len(metadata)))
    found = Features(first, read("at", np.uint16).astype(np.int64), read("value", np.float32), dense)
    return fit(found, np.array([r["label"] for r in rows], float), metadata)


def _score_batches(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SLICE_BYTES):
        scores = pa.array(model.scores(features(batch, model.metadata)), pa.float64())
        yield pa.record_batch([batch.column("doc_id"), scores], ["doc_id", "score"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(``doc_id``, ``score``) for every row of ``docs``, from 0 to 1, higher for better. NULL and
    empty texts are scored by their structure alone."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *model.metadata).mapInArrow(
        partial(_score_batches, model=model), f"doc_id {kind}, score double")


def _kept_batches(batches: Iterable[pa.RecordBatch], model: Model, least: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SLICE_BYTES):
        yield batch.filter(pa.array(model.scores(features(batch, model.metadata)) >= least))


def keep_good(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all of their columns, that score ``least`` or more."""
    return docs.mapInArrow(partial(_kept_batches, model=model, least=least), docs.schema)


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
