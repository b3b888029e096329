"""Dense surrogate ids in the order of unique columns, without a global sort in one task.

Rows are range-partitioned on the order columns and sorted inside each partition, so a task gets its
share of the rows however unevenly the values are spread. The partitions are stored with each row's
place; the rows in the partitions before it complete its id. Ids depend only on values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.session import stored

_PLACE = "__place"
_PART = "__part"
_BEFORE = "__before"

# monotonically_increasing_id holds the partition above these bits and the row's place below them.
_PLACE_BITS = 33


def assign_ids(df: DataFrame, order: str | list[str], id_col: str, start_after: int = 0) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + rank by ``order`` (1, 2, ...), whose values together must be
    unique and non-NULL."""
    order = [order] if isinstance(order, str) else list(order)
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(_PLACE, F.monotonically_increasing_id()), "ids")
    placed = placed.withColumn(_PART, F.shiftright(_PLACE, _PLACE_BITS))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so the window and the broadcast stay small.
    offsets = (placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
               .select(_PART, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(_BEFORE)))
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (placed.join(F.broadcast(offsets), _PART)
            .withColumn(id_col, (F.lit(start_after + 1) + F.col(_BEFORE) + place).cast("long"))
            .drop(_PLACE, _PART, _BEFORE))
