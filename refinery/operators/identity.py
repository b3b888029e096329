"""Identity clusters: raw records linked through shared e-mails or phones, directly or through
chains, grouped as connected components.

A key shared by n records is turned into n - 1 links to the smallest of them, never into all
pairs; :mod:`refinery.operators.components` then finds the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions import is_ascii_digits
from refinery.operators import components


def link_keys(staged: DataFrame, phone_length: int = 11) -> DataFrame:
    """(raw_id, key) pairs: the e-mail when present, the phone when it has the valid shape."""
    phone_ok = is_ascii_digits(F.col("phone")) & (F.length("phone") == phone_length)
    keys = F.array_compact(F.array(
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), F.col("email"))),
        F.when(phone_ok, F.concat(F.lit("p:"), F.col("phone")))))
    return staged.select("raw_id", F.explode(keys).alias("key"))


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``cluster_id`` = smallest ``raw_id`` of each record's component. ``nodes`` has one row
    per record (``raw_id``); ``pairs`` links records to keys."""
    shared = (pairs.groupBy("key").agg(F.min("raw_id").alias("first"), F.max("raw_id").alias("last"))
              .filter(F.col("first") != F.col("last")).select("key", "first"))
    found = components.connected_components(pairs.join(shared, "key").select("raw_id", "first"))
    return (nodes.join(found.withColumnRenamed("node", "raw_id"), "raw_id", "left")
            .select("raw_id", F.coalesce("component", "raw_id").alias("cluster_id")))
