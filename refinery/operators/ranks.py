"""Rank of each row inside its group without sorting a whole group in one task.

Rows are range-partitioned on (group, order), so a large group spans many partitions. The
partition assignment is fixed with a reliable checkpoint; then each (partition, group) piece
is counted, the pieces before it in the same group give its offset, and rows are numbered
inside their piece. The piece table has at most (groups + partitions) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.session import checkpoint_root

_PID = "__pid"
_N = "__piece_rows"
_BEFORE = "__before"


def group_ranks(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                rank_col: str = "rank", size_col: str = "group_rows",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (0-based position by ``order`` inside the group) and ``size_col``.
    ``order`` must be unique inside a group (add a key as the last column)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    groups, order = list(groups), list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *groups, *order)
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint())
    pieces = ranged.groupBy(_PID, *groups).agg(F.count(F.lit(1)).alias(_N))
    earlier = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(_PID, *groups,
                            F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE),
                            F.sum(_N).over(Window.partitionBy(*groups)).alias(size_col))
    local = Window.partitionBy(_PID, *groups).orderBy(*order)
    return (ranged.join(offsets, [_PID, *groups])
            .withColumn(rank_col, (F.col(_BEFORE) + F.row_number().over(local) - 1)
                        .cast("long"))
            .drop(_PID, _BEFORE))
