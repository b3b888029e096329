"""Shared pieces of the streaming jobs: file sources and idempotent batch sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.sources import fs
from refinery.sources.layers import (committed_segments, read_paths, segment_path,
                                     write_whole)


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table in arrival order. A table stored as a single file
    is streamed from its folder with a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hfs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if hfs.exists(hpath) and hfs.getFileStatus(hpath).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# Change segments are folded into one compaction, and appended segments merged, every this many batches.
COMPACT_EVERY = 100


def batch_segment(table: str, batch_id: int) -> str:
    return segment_path(table, f"{batch_id:012d}")


def _appended_paths(spark: SparkSession, table: str, first: int, end: int | None) -> list[str]:
    """The fewest committed folders that hold what the batches from ``first`` up to ``end`` (exclusive)
    appended: merged ones where they fit, and segments of single batches."""
    folders = []
    for name in fs.list_dirs(spark, table):
        kind, _, batches = name.partition("=")
        if kind in ("m", "s") and batches.replace("-", "").isdigit():
            low, high = int(batches.split("-")[0]), int(batches.split("-")[-1])
            if low >= first and (end is None or high < end):
                folders.append((low, -high, f"{table.rstrip('/')}/{name}"))
    paths, done = [], -1
    for low, high, path in sorted(folders):
        if low > done and fs.is_committed(spark, path):
            paths.append(path)
            done = -high
    return paths


def append_rows(spark: SparkSession, table: str, rows: DataFrame, batch_id: int,
                merge_every: int = COMPACT_EVERY) -> None:
    """Append a batch's rows as its segment; replaying the batch rewrites it. Every ``merge_every`` batches
    the last segments are merged into one folder, as many such folders into a larger one, and so on:
    each row is copied a few times at most, and readers open few folders after any number of
    batches. Nothing is deleted."""
    write_whole(rows, batch_segment(table, batch_id))
    span, end = merge_every, batch_id + 1
    while end % span == 0:
        merged = f"{table.rstrip('/')}/m={end - span:012d}-{batch_id:012d}"
        if not fs.is_committed(spark, merged):
            write_whole(read_paths(spark, _appended_paths(spark, table, end - span, end), rows.schema), merged)
        span *= merge_every


def read_appended(spark: SparkSession, table: str, schema: T.StructType, base: str | None = None,
                  before: int | None = None) -> DataFrame:
    """What all batches, or those before ``before``, appended, and the rows of ``base``."""
    return read_paths(spark, ([base] if base else []) + _appended_paths(spark, table, 0, before), schema)


_BATCH = "__batch"


def append_changes(spark: SparkSession, table: str, changes: DataFrame, batch_id: int) -> None:
    """Record the rows a batch changed as the segment of that batch. Writing costs only the
    changed rows; replaying the batch rewrites the same segment."""
    write_whole(changes.withColumn(_BATCH, F.lit(batch_id).cast("long")),
                batch_segment(table, batch_id))


def _change_paths(spark: SparkSession, table: str, before: int | None) -> list[str]:
    """The newest compaction below ``before`` (if any) and the change segments after it."""
    paths = []
    folders = [(int(name[2:]), name) for name in fs.list_dirs(spark, table) if name[:2] in ("c=", "s=") and name[2:].isdigit()]
    newest_first = sorted(folders, key=lambda x: (-x[0], x[1]))
    for batch, name in newest_first:
        path = f"{table.rstrip('/')}/{name}"
        if (before is None or batch < before) and fs.is_committed(spark, path):
            paths.append(path)
            if name.startswith("c="):
                break
    return paths


def read_current(spark: SparkSession, table: str, keys: Sequence[str], schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """The newest row per key over the change segments (or those of batches before
    ``before``): one aggregate taking each key's row from its latest batch. A compaction,
    when present, stands in for every segment up to its batch."""
    keys = list(keys)
    stored = T.StructType(schema.fields + [T.StructField(_BATCH, T.LongType())])
    changes = read_paths(spark, _change_paths(spark, table, before), stored)
    values = [f.name for f in schema.fields if f.name not in keys]
    if not values:
        return changes.select(*keys).distinct()
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values, F.col(_BATCH)), F.col(_BATCH)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values]).select(
        *schema.fieldNames())


def compact_changes(spark: SparkSession, table: str, keys: Sequence[str],
                    schema: T.StructType) -> int | None:
    """Fold every change segment into one compaction holding the newest row per key (with
    its batch id), named by the newest batch it covers. Readers then read the compaction plus
    later segments only. Nothing is deleted. Returns the batch id covered, or None."""
    batches = [int(n) for n in committed_segments(spark, table) if n.isdigit()]
    if not batches:
        return None
    upto = max(batches)
    keys = list(keys)
    stored = T.StructType(schema.fields + [T.StructField(_BATCH, T.LongType())])
    changes = read_paths(spark, _change_paths(spark, table, upto + 1), stored)
    values = [f.name for f in stored.fields if f.name not in keys]
    latest = (changes.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col(_BATCH)).alias("__row"))
              .select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values])
              .select(*stored.fieldNames()))
    write_whole(latest, f"{table.rstrip('/')}/c={upto:012d}")
    return upto


def publish_changes(spark: SparkSession, table: str, changes: DataFrame, batch_id: int,
                    keys: Sequence[str], schema: T.StructType,
                    compact_every: int | None = COMPACT_EVERY) -> None:
    """Append a batch's changes and, every ``compact_every`` batches, compact the table so
    readers never scan an ever-growing list of segments. A replayed batch rewrites the same
    segment, which the compaction already covers identically."""
    append_changes(spark, table, changes, batch_id)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        compact_changes(spark, table, keys, schema)
