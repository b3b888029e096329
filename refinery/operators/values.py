"""Numbers in place of values, for work that only asks which rows agree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.skew import salted_join
from refinery.session import stored

#: The number of every value that only one row has.
ONCE = -1
#: So many of the most frequent values are looked up without a shuffle.
FREQUENT = 1_000


def numbered_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows``, stored, with a number in place of each value in ``columns``. Within a column, rows have equal numbers
    exactly when they have equal values, except that all values of a single row become ``ONCE``. NULL stays NULL.

    ``rows`` is read once for every column and should be stored. The numbers themselves differ from call to call.
    """
    for name in columns:
        repeated = stored(rows.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("__value")).agg(F.count(F.lit(1)).alias("__rows"))
                          .filter("__rows > 1").withColumn("__number", F.monotonically_increasing_id()), "values")
        often = repeated.orderBy(F.desc("__rows"), "__value").limit(FREQUENT).select(F.col("__value").alias(name), F.col("__number").alias("__often"))
        tagged = rows.join(F.broadcast(often), name, "left").select(
            *[c for c in rows.columns if c != name], "__often", F.col(name).isNotNull().alias("__known"),
            F.when(F.col("__often").isNull(), F.col(name)).alias("__value"))
        found = salted_join(tagged, repeated.drop("__rows"), "__value", spread=[c for c in rows.columns if c != name] + ["__often"])
        number = F.when(F.col("__known"), F.coalesce("__often", "__number", F.lit(ONCE)))
        rows = found.select(*[number.alias(c) if c == name else c for c in rows.columns])
    return stored(rows, "numbered")
