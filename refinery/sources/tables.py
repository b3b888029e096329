"""Reading the stored tables of a dataset root with their fixed schemas.

A dataset root holds one Parquet table per name, stored as ``<root>/<name>.parquet`` (a file or
a folder of part files).
"""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from refinery.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


#: Inputs above this size are never shuffled just to be spread.
SPREAD_BYTES = 1 << 30


def estimated_bytes(df: DataFrame) -> int | None:
    """Spark's estimate of the size of ``df``. None if it has none: in a remote session, or for rows that don't come
    from files, for which it names a size that no table has."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except PySparkAttributeError:
        return None
    return size if size < 1 << 56 else None


def ensure_parallelism(df: DataFrame, most: int = SPREAD_BYTES) -> DataFrame:
    """Spread a small batch input over all cores when it arrives in fewer splits than there are (a small
    file, or one written as a single row group), so CPU-heavy projections do not run in one task.
    Inputs of over ``most`` bytes are left as they are: their scan is parallel by itself, and the
    extra shuffle stays small on a cluster of any size."""
    if df.isStreaming:
        return df
    try:
        if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > most:
            return df
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except PySparkAttributeError:  # a remote session exposes neither; leave the input as it is
        return df
    return df.repartition(cores) if splits < cores else df


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table under a name for SQL users (a temporary view) and return it by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def apply_defaults(df: DataFrame, schema: T.StructType, defaults: dict) -> DataFrame:
    """Shape ``df`` to ``schema``: columns it omits get their default from ``defaults`` (or
    NULL); columns it has keep their values, so an explicit NULL stays NULL."""
    import datetime as dt

    from pyspark.sql import functions as F

    from refinery.functions.times import wall_clock

    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            literal = (wall_clock(value) if isinstance(value, dt.datetime)
                       else F.lit(value).cast(field.dataType))
            cols.append(literal.alias(field.name))
    return df.select(*cols)
