"""The chance that something still running ends soon, judging by how long others took.

Attempts still running count too: they have lasted at least as long as they have run. Of those that
reached a length, some ended at it; the product of the shares that went on is the chance to last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.times import micros_between, wall_clock
from refinery.operators.scan import running_sums

_GROUP = ["dataset", "kind"]
_MINUTE = 60_000_000


def finish_odds(log: DataFrame, now: dt.datetime, within: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """``log_id``, ``dataset``, ``kind``, ``running_s`` and ``finish_chance`` of every attempt running at ``now``: its chance to end
    ``within`` that time. Attempts are compared inside their dataset and kind, where NULL equals NULL. The chance is 0 where none of
    them ended at such a length. Attempts are counted by length, and lengths are summed by the minute, so no
    dataset has to fit into one task."""
    ahead = within // dt.timedelta(microseconds=1)
    clock = wall_clock(now)
    ended = (log.filter(F.col("status").isin("SUCCEEDED", "FAILED") & (F.col("finished_at") >= F.col("started_at")))
             .select(*_GROUP, micros_between(F.col("started_at"), F.col("finished_at")).alias("length")))
    running = (log.filter((F.col("status") == "STARTED") & (F.col("started_at") <= clock))
               .select("log_id", *_GROUP, micros_between(F.col("started_at"), clock).alias("length")))
    row = lambda df, length, ends, all_: df.select(*_GROUP, length.alias("length"), F.lit(ends).alias("ended"), F.lit(all_).alias("reached"))
    length = F.col("length")
    lengths = (row(ended, length, 1, 1).unionAll(row(running, length, 0, 1)).unionAll(row(running, length + ahead, 0, 0))
               .groupBy(*_GROUP, "length").agg(F.sum("ended").alias("ended"), F.sum("reached").alias("reached")))
    # From the longest down: how many reached each length.
    reached = running_sums(lengths.withColumn("back", -length), ["reached"], "back", F.floor(F.col("back") / _MINUTE), _GROUP)
    some = F.col("ended") > 0
    steps = reached.select(
        *_GROUP, "length", some.cast("long").alias("steps"), (some & (F.col("ended") == F.col("reached"))).cast("long").alias("last"),
        F.when(some & (F.col("ended") < F.col("reached")), F.log1p(-F.col("ended") / F.col("reached"))).otherwise(0.0).alias("lasting"))
    sums = running_sums(steps, ["steps", "last", "lasting"], "length", F.floor(length / _MINUTE), _GROUP)
    found = running
    for name, place in (("now", length), ("then", length + ahead)):
        side = sums.select(F.struct("steps", "last", "lasting").alias(name), *[F.col(c).alias(f"{name} {c}") for c in (*_GROUP, "length")])
        found = found.join(side, [F.col(c).eqNullSafe(F.col(f"{name} {c}")) for c in _GROUP] + [place == F.col(f"{name} length")])
    more = lambda c: F.col(f"then.{c}") - F.col(f"now.{c}")
    chance = F.when(more("steps") == 0, 0.0).when(more("last") > 0, 1.0).otherwise(-F.expm1(more("lasting")))
    return found.select("log_id", *_GROUP, (length / F.lit(1_000_000.0)).alias("running_s"), chance.alias("finish_chance"))
