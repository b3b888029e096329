"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns those that go on, with the
columns of ``documents``; the last returns the packed pieces. Between stages the documents are
written as Parquet, so a lost executor never costs more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import decontaminate, packing, quality, secrets, simhash
from refinery.session import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that a classifier, learned from the labelled ones, rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~quality.held_out(F.col("doc_id")))
    return quality.keep_good(docs, quality.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def take_out_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Puts a mark in place of passwords, keys and tokens."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenises what is left and cuts it into sequences of one length."""
    return packing.pack(docs, packing.word_tokenizer())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("secret_scans", take_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all documents under ``root`` that pass every stage."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
