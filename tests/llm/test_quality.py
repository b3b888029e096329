"""The quality classifier on held-out documents and on odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from refinery.llm import quality


def test_pairs_cost_linear_time_but_count_in_full():
    rng = np.random.default_rng(2)
    size = quality.BUCKETS + 1
    model = quality.Model((), np.zeros(1), np.ones(1), 0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    at, value = rng.choice(quality.BUCKETS, 9, replace=False), rng.normal(size=9)
    pairs = sum(model.factor[at[i]] @ model.factor[at[j]] * value[i] * value[j] for i in range(9) for j in range(i))
    total, _ = model.margins(1, np.zeros(9, int), at, value)
    assert np.isclose(total[0], 0.3 + model.weight[at] @ value + pairs)


def test_held_out_documents_are_told_apart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    scored = quality.quality_scores(spark, root).filter("held_out")
    rows = scored.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(1, "good words stand here", None, 1), (2, "", 0, 2), (None, None, -5, 3), (2, "BAD!!! %%% BAD!!!", 17, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score int")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (2, None), (None, 1), (77, 0)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    assert quality.score(docs, model).count() == 4
    assert quality.keep_good(docs, model, 0.0).columns == docs.columns
    assert quality.keep_good(docs, model, 0.0).count() == 4
    untaught = quality.train(docs, labels.filter(F.lit(False)))
    assert all(0 <= r.score <= 1 for r in quality.score(docs, untaught).collect())
    assert quality.score(docs.limit(0), model).collect() == []


def test_features_are_made_of_a_few_megabytes_at_once(monkeypatch):
    made = []

    def watched(batch, metadata, plain=quality.features):
        made.append(batch.column("text").nbytes)
        return plain(batch, metadata)

    texts = [f"word{k} " * 100_000 for k in range(9)]
    batch = pa.record_batch({"doc_id": pa.array(range(9)), "text": texts, "n_chars": pa.array(map(len, texts))})
    model = quality.fit(quality.features(batch.slice(0, 2), ["n_chars"]), np.array([0.0, 1.0]), ["n_chars"], epochs=1)
    whole = model.scores(quality.features(batch, ["n_chars"]))
    monkeypatch.setattr(quality, "features", watched)
    scored = pa.Table.from_batches(quality._score_batches([batch], model))
    assert scored.column("doc_id").to_pylist() == list(range(9)) and np.allclose(scored.column("score"), whole)
    assert len(made) > 1 and max(made) <= 2_200_000
