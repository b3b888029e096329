"""Tells documents apart whose ``doc_id`` is the same or missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """``doc_id`` with a hash of the text, never NULL. Without ``doc_id`` the text alone decides, by a wider
    hash; such keys come after all others, so of several copies one with an id is the smallest."""
    alone = F.when(F.col("doc_id").isNull(), F.md5(F.coalesce("text", F.lit(""))))
    return F.struct(alone.alias("unnamed"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"))
