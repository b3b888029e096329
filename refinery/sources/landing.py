"""Landing submitted customer records into the raw table.

A batch is a folder of Parquet landing files holding exactly the six text fields. Files are
landed in name order and rows in file order; each record gets the next raw id and the load
time. The raw table is a read-only base plus one committed segment per landed batch, named by
the batch, so a re-sent batch is recognised and not landed twice.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.operators.ids import assign_ids
from refinery.operators.routing import max_id
from refinery.sources import fs
from refinery.sources.layers import read_segments, segment_path, write_whole
from refinery.sources.schemas import LANDING, RAW, RAW_TEXT_FIELDS
from refinery.sources.tables import apply_defaults


class LandingRejected(ValueError):
    """A landing file whose columns are not the six text fields."""


@dataclass
class LandResult:
    batch: str
    landed: int
    skipped: bool


def read_raw(spark: SparkSession, table: str, base: str | None = None) -> DataFrame:
    return read_segments(spark, table, RAW, base=base)


def _batch_name(batch_dir: str) -> str:
    name = batch_dir.rstrip("/").rsplit("/", 1)[-1]
    return re.sub(r"[^A-Za-z0-9_.=-]", "_", name)


def _landing_files(spark: SparkSession, batch_dir: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(batch_dir)
    hfs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for st in hfs.listStatus(path):
        n = st.getPath().getName()
        if st.isFile() and not n.startswith(("_", ".")):
            names.append(st.getPath().toString())
    return sorted(names)


def _check_columns(spark: SparkSession, files: list[str]) -> None:
    """Reject the batch if any file's columns differ from the six text fields.

    Spark merges the schemas of all files in parallel tasks, which shows any other column or type. A
    column that a file lacks is read as a mark instead of NULL. The mark sorts after all text, so
    files that have every column are skipped by their statistics. Files without rows may lack columns.
    """
    expected = sorted(RAW_TEXT_FIELDS)
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(*files).schema
    except Exception as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
        raise LandingRejected(f"the files' columns differ in type; expected text fields {expected}") from exc
    if sorted(merged.names) != expected or any(not isinstance(f.dataType, T.StringType) for f in merged.fields):
        raise LandingRejected(f"columns {merged.simpleString()} do not match text fields {expected}")
    mark = f"\U0010FFFF{uuid.uuid4().hex}"
    marked = T.StructType([T.StructField(name, T.StringType(), True, {"CURRENT_DEFAULT": f"'{mark}'", "EXISTS_DEFAULT": f"'{mark}'"})
                           for name in expected])
    absent = reduce(or_, [F.col(name) == mark for name in expected])
    found = spark.read.schema(marked).parquet(*files).filter(absent).select("*", "_metadata.file_path").first()
    if found:
        lacking = [name for name in expected if found[name] == mark]
        raise LandingRejected(f"{found.file_path}: lacks the columns {lacking}")


def land_batch(spark: SparkSession, batch_dir: str, table: str, base: str | None = None,
               start_after: int | None = None, now: dt.datetime | None = None) -> LandResult:
    """Append one landing batch to the raw table. Text is kept byte for byte (no trimming,
    case change or typing); NULL stays NULL and '' stays ''."""
    batch = _batch_name(batch_dir)
    target = segment_path(table, batch)
    if fs.is_committed(spark, target):
        return LandResult(batch, 0, True)
    files = _landing_files(spark, batch_dir)
    if not files:
        write_whole(spark.createDataFrame([], RAW), target)
        return LandResult(batch, 0, False)
    _check_columns(spark, files)
    if start_after is None:
        start_after = max_id(read_raw(spark, table, base), "raw_id")
    load_time = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = (spark.read.schema(LANDING).parquet(*files)
            .select(*RAW_TEXT_FIELDS, F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.row_index").alias("row_index")))
    numbered = assign_ids(rows, ["file_name", "row_index"], "raw_id", start_after).select(
        "raw_id", *RAW_TEXT_FIELDS)
    landed = apply_defaults(numbered, RAW, {"ingested_at": load_time})
    write_whole(landed, target)
    return LandResult(batch, spark.read.parquet(target).count(), False)
