"""Tables published whole: a folder of sub-folders, each written by one Spark job.

A Spark write commits by renaming its task output into place and then creating ``_SUCCESS``;
readers here only ever read sub-folders that carry it. A stopped write therefore leaves nothing
visible, and writing the same sub-folder again (overwrite) makes a retried step idempotent.

- a *versioned* layer keeps one full copy per version (``v=<n>``); the current one is the
  newest version chosen by the caller;
- a *segmented* table is the union of append segments (``s=<name>``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from refinery.sources import fs


def version_path(layer: str, version: int) -> str:
    return f"{layer.rstrip('/')}/v={version:012d}"


def segment_path(table: str, name: str) -> str:
    return f"{table.rstrip('/')}/s={name}"


def write_whole(df: DataFrame, path: str) -> None:
    """Write ``df`` as one committed folder, replacing an earlier uncommitted attempt."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def committed_versions(spark: SparkSession, layer: str) -> list[int]:
    out = []
    for name in fs.list_dirs(spark, layer):
        if name.startswith("v=") and fs.is_committed(spark, f"{layer.rstrip('/')}/{name}"):
            out.append(int(name[2:]))
    return sorted(out)


def committed_segments(spark: SparkSession, table: str) -> list[str]:
    out = []
    for name in fs.list_dirs(spark, table):
        if name.startswith("s=") and fs.is_committed(spark, f"{table.rstrip('/')}/{name}"):
            out.append(name[2:])
    return sorted(out)


def read_paths(spark: SparkSession, paths: Iterable[str], schema: T.StructType) -> DataFrame:
    paths = list(paths)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_version(spark: SparkSession, layer: str, version: int | None,
                 schema: T.StructType) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(layer, version))


def read_segments(spark: SparkSession, table: str, schema: T.StructType,
                  names: Iterable[str] | None = None,
                  base: str | None = None) -> DataFrame:
    """Union of committed segments (all, or only ``names``), plus an optional read-only base
    table that predates the segments."""
    chosen = committed_segments(spark, table) if names is None else list(names)
    paths = ([base] if base else []) + [segment_path(table, n) for n in chosen]
    return read_paths(spark, paths, schema)
