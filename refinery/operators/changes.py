"""Finds the days on which a share shifted, by the best split of all days into periods."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import stored

_RESULT = "reason string, first_day date, last_day date, raw_rows long, rejected long, reject_rate double"
#: Scores closer than this are ties.
CLOSE = 1e-9


def _fit(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log-likelihood of ``hits`` among ``rows`` at their own share."""
    rest = rows - hits
    part = lambda n: np.where(n > 0, n * np.log(np.maximum(n, 1) / rows), 0.0)
    return part(hits) + part(rest)


def best_periods(hits: Sequence[int], rows: Sequence[int]) -> list[int]:
    """Where the periods of the best split begin. Each period but the first costs twice the logarithm of the
    number of days; of equally good splits, one with the fewest periods is taken. A beginning that
    has fallen behind can't catch up, as a split never fits worse than the whole, and is dropped."""
    days = len(rows)
    price = 2 * np.log(days)
    k, n = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (hits, rows))
    score, periods, back = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    begins = np.array([0])
    for end in range(1, days + 1):
        reached = score[begins] + _fit(k[end] - k[begins], n[end] - n[begins])
        best = reached.max()
        close = CLOSE * max(1.0, abs(best))
        near = begins[reached >= best - close]
        back[end] = near[np.argmin(periods[near])]
        periods[end], score[end] = periods[back[end]] + 1, best - price
        begins = np.append(begins[reached >= best - price - close], end)
    found, at = [], days
    while at:
        at = int(back[at])
        found.append(at)
    return found[::-1]


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    begins = best_periods(days["rejected"], days["raw_rows"])
    period = np.searchsorted(begins, np.arange(len(days)), side="right")
    made = days.groupby(period).agg(reason=("reason", "first"), first_day=("day", "first"), last_day=("day", "last"),
                                    raw_rows=("raw_rows", "sum"), rejected=("rejected", "sum"))
    return made.assign(reject_rate=made["rejected"] / made["raw_rows"])


def reject_rate_changes(judged: DataFrame, time: str = "ingested_at") -> DataFrame:
    """For every reject reason, the periods between which its share of the rows shifted. Rows without
    ``time`` are left out. Spark counts rows by day and reason; a task then gets one reason's days,
    a few thousand rows for decades of data."""
    counts = stored(judged.filter(F.col(time).isNotNull()).groupBy(F.to_date(time).alias("day"), "reason").count(), "daily")
    # The rules give only a handful of reasons.
    reasons = [r.reason for r in counts.select("reason").dropna().distinct().collect()]
    of = lambda reason: F.struct(F.lit(reason).alias("reason"), F.coalesce(F.sum(F.when(F.col("reason") == reason, F.col("count"))), F.lit(0)).alias("rejected"))
    listed = F.array(*map(of, reasons)) if reasons else F.array().cast("array<struct<reason:string,rejected:long>>")
    days = counts.groupBy("day").agg(F.sum("count").alias("raw_rows"), listed.alias("listed"))
    return days.select("day", "raw_rows", F.inline("listed")).groupBy("reason").applyInPandas(_periods, _RESULT)
