"""Reports over the snapshot attempt log, the alert table and the storage catalog."""

from __future__ import annotations

import math

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.times import epoch_micros, seconds_between, wall_clock, whole_hours
from refinery.operators.ranks import group_ranks
from refinery.operators.scan import running_max, running_sums
from refinery.operators.skew import hot_keys, salted_join
from refinery.session import stored

SUCCEEDED, FAILED, STARTED = "SUCCEEDED", "FAILED", "STARTED"
FULL, DIFFERENTIAL = "FULL", "DIFFERENTIAL"

# Catalog type codes and the labels reported for them; other codes are shown as they are.
TYPE_LABELS = {"D": "FULL", "I": "DIFFERENTIAL", "L": "LOG"}

# Overlapping attempts: how many starts are listed together, and about how many pairs one task makes.
BLOCK = 1024
PAIRS_PER_TASK = 20_000_000
_DAY_MICROS = 86_400_000_000


def _rows() -> Column:
    return F.count(F.lit(1))


def backup_summary(log: DataFrame) -> DataFrame:
    return (log.groupBy("dataset", "kind", "status").agg(_rows().alias("attempts"))
            .orderBy("dataset", "kind", "status"))


def last_success(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("status") == SUCCEEDED).groupBy("dataset", "kind")
            .agg(F.max("finished_at").alias("last_finished_at")).orderBy("dataset", "kind"))


def active_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.col("status") == "ACTIVE").orderBy(F.desc("alert_id"))


def status_counts(log: DataFrame) -> DataFrame:
    """Total, succeeded and failed. The sums are NULL on an empty log, as SQL sums are."""
    return log.agg(_rows().alias("total"),
                   F.sum(F.when(F.col("status") == SUCCEEDED, 1).otherwise(0)).cast("long")
                   .alias("succeeded"),
                   F.sum(F.when(F.col("status") == FAILED, 1).otherwise(0)).cast("long")
                   .alias("failed"))


def catalog_latest(catalog: DataFrame, dataset: str) -> DataFrame:
    code = F.col("type_code")
    label = None
    for c, name in TYPE_LABELS.items():
        label = F.when(code == c, name) if label is None else label.when(code == c, name)
    return (catalog.filter(F.col("dataset") == dataset)
            .groupBy("dataset", label.otherwise(code).alias("label"))
            .agg(F.max("finished_at").alias("last_finished_at"))
            .orderBy("label"))


def backup_summary_rollup(log: DataFrame) -> DataFrame:
    """Counts per (dataset, kind, status) with subtotals per dataset and kind, per dataset,
    and a grand total; ``level`` is the number of grouping columns kept."""
    return (log.rollup("dataset", "kind", "status")
            .agg(_rows().alias("attempts"), F.grouping_id().alias("gid"))
            .select("dataset", "kind", "status",
                    (F.lit(3) - F.bit_count("gid")).cast("int").alias("level"), "attempts"))


def daily_backup_success_rate(log: DataFrame) -> DataFrame:
    s = F.col("status")
    out = (log.groupBy("dataset", F.to_date("started_at").alias("day"))
           .agg(_rows().alias("attempts"), F.count_if(s == SUCCEEDED).alias("succeeded"),
                F.count_if(s == FAILED).alias("failed")))
    done = F.col("succeeded") + F.col("failed")
    return out.withColumn("success_rate", F.when(done > 0, F.col("succeeded").cast("double")
                                                 / done))


def backup_staleness(log: DataFrame, as_of: dt.datetime, limit_hours: int = 168) -> DataFrame:
    clock = wall_clock(as_of)
    fulls = (log.filter((F.col("status") == SUCCEEDED) & (F.col("kind") == FULL)
                        & (F.col("finished_at") <= clock))
             .groupBy("dataset").agg(F.max("finished_at").alias("last_full_at")))
    hours = whole_hours(F.col("last_full_at"), clock)
    return (log.select("dataset").distinct().join(fulls, "dataset", "left")
            .select("dataset", "last_full_at", hours.alias("hours_since"),
                    (F.col("last_full_at").isNull() | (hours > limit_hours)).alias("stale")))


def stuck_attempts(log: DataFrame, as_of: dt.datetime, older_than_hours: int = 24) -> DataFrame:
    clock = wall_clock(as_of)
    limit = wall_clock(as_of - dt.timedelta(hours=older_than_hours))
    return (log.filter((F.col("status") == STARTED) & (F.col("started_at") < limit))
            .select("log_id", "dataset", "kind", "started_at",
                    whole_hours(F.col("started_at"), clock).alias("hours_running")))


def successful_durations(log: DataFrame) -> DataFrame:
    ok = ((F.col("status") == SUCCEEDED) & F.col("finished_at").isNotNull()
          & (F.col("finished_at") >= F.col("started_at")))
    return log.filter(ok).select("log_id", "dataset", "kind", seconds_between(
        F.col("started_at"), F.col("finished_at")).alias("duration_s"))


def backup_duration_stats(log: DataFrame, quantiles=(0.5, 0.95)) -> DataFrame:
    """Exact count, mean, interpolated percentiles, min and max of successful durations.

    Each duration's position inside its (dataset, kind) comes from :func:`group_ranks`, which
    spreads a busy group over many tasks; only the two rows around each percentile position
    are kept, so no group is ever held in memory or sorted in one task.
    """
    d = successful_durations(log)
    keys = ["dataset", "kind"]
    ranked = group_ranks(d, keys, ["duration_s", "log_id"], "__pos", "__n")
    picks = []
    for p in quantiles:
        exact = (F.col("__n") - 1).cast("double") * F.lit(p)
        lo = F.floor(exact).cast("long")
        hi = F.ceil(exact).cast("long")
        picks.append((p, lo, hi, exact - lo))
    wanted = F.lit(False)
    for _, lo, hi, _ in picks:
        wanted = wanted | (F.col("__pos") == lo) | (F.col("__pos") == hi)
    near = ranked.filter(wanted)
    aggs = []
    for p, lo, hi, frac in picks:
        tag = str(p).replace("0.", "p").ljust(3, "0")
        lo_v = F.max(F.when(F.col("__pos") == lo, F.col("duration_s")))
        hi_v = F.max(F.when(F.col("__pos") == hi, F.col("duration_s")))
        aggs.append((lo_v + (hi_v - lo_v) * F.max(frac)).alias(f"{tag}_s"))
    pct = near.groupBy(*keys).agg(*aggs)
    basic = d.groupBy(*keys).agg(_rows().alias("attempts"), F.avg("duration_s").alias("mean_s"),
                                 F.min("duration_s").alias("min_s"),
                                 F.max("duration_s").alias("max_s"))
    return (basic.join(pct, keys, "left")
            .select("dataset", "kind", "attempts", "mean_s", "p50_s", "p95_s", "min_s", "max_s"))


def approx_duration_quantiles(log: DataFrame, step: float = 0.01) -> DataFrame:
    """Median and 95th percentile, interpolated, from counts of durations in buckets that each
    span ``step`` of their value; a duration of zero has its own. A group costs one row per
    bucket however many attempts it has, and a value is off by less than ``step``."""
    keys = ["dataset", "kind"]
    bucket = F.when(F.col("duration_s") > 0, F.floor(F.log("duration_s") / math.log1p(step)))
    counts = (successful_durations(log).groupBy(*keys, bucket.alias("bucket"))
              .agg(_rows().alias("n"), F.avg("duration_s").alias("mean")))
    group = Window.partitionBy(*keys)
    placed = (counts.withColumn("upto", F.sum("n").over(group.orderBy(F.asc_nulls_first("bucket"))))
              .withColumn("attempts", F.sum("n").over(group)))

    def quantile(share: float) -> Column:
        place = share * (F.col("attempts") - 1)
        at = [F.min(F.when(F.col("upto") > x, F.struct("upto", "mean")))["mean"]
              for x in (F.floor(place), F.ceil(place))]
        return at[0] + (at[1] - at[0]) * F.max(place - F.floor(place))

    return placed.groupBy(*keys).agg(F.max("attempts").alias("attempts"), quantile(0.5).alias("p50_s"),
                                     quantile(0.95).alias("p95_s"))


def duration_anomalies(log: DataFrame, threshold: float = 3.0) -> DataFrame:
    d = successful_durations(log)
    keys = ["dataset", "kind"]
    stats = (d.groupBy(*keys).agg(_rows().alias("n"), F.avg("duration_s").alias("mean"),
                                  F.stddev_samp("duration_s").alias("sd")))
    joined = salted_join(d, stats, keys, spread=["log_id"], how="inner",
                         hot=hot_keys(stats, keys, count_col="n"))
    z = (F.col("duration_s") - F.col("mean")) / F.col("sd")
    return (joined.filter((F.col("n") >= 2) & (F.col("sd") > 0))
            .select("log_id", "dataset", "kind", "duration_s", z.alias("z_score"))
            .filter(F.col("z_score") > threshold))


def failure_streaks(log: DataFrame) -> DataFrame:
    """Longest run of consecutive FAILED attempts per dataset (STARTED rows ignored).

    A failure's streak is named by the last success before it, found with an ordered running
    maximum cut into days of start time; so a busy dataset is spread over many tasks.
    """
    key = F.struct(F.col("started_at"), F.col("log_id"))
    done = log.filter(F.col("status").isin(SUCCEEDED, FAILED)).withColumn("__key", key)
    tagged = running_max(done, F.when(F.col("status") == SUCCEEDED, F.col("__key")),
                         [F.col("started_at"), F.col("log_id")], F.to_date("started_at"),
                         "__last_ok", by=["dataset"])
    streaks = (tagged.filter(F.col("status") == FAILED)
               .groupBy("dataset", "__last_ok")
               .agg(_rows().alias("len"), F.min("__key").alias("first"),
                    F.max("__key").alias("last")))
    best = (streaks.groupBy("dataset")
            .agg(F.max_by(F.struct("first", "last"),
                          F.struct(F.col("len"), F.struct(F.lit(0) - epoch_micros(
                              F.col("first.started_at")),
                              F.lit(0) - F.col("first.log_id")))).alias("pick"),
                 F.max("len").alias("longest")))
    datasets = log.select("dataset").distinct()
    return (datasets.join(best, "dataset", "left")
            .select("dataset", F.coalesce(F.col("longest"), F.lit(0)).cast("long")
                    .alias("longest_streak"),
                    F.col("pick.first.log_id").alias("streak_first_log_id"),
                    F.col("pick.last.log_id").alias("streak_last_log_id")))


def alert_reconciliation(log: DataFrame, alerts: DataFrame) -> DataFrame:
    linked = (alerts.filter(F.col("log_id").isNotNull()).groupBy("log_id")
              .agg(_rows().alias("alerts")))
    failed = log.filter(F.col("status") == FAILED).select("log_id")
    missing = (failed.join(linked, "log_id", "left_anti")
               .select("log_id", F.lit("missing_alert").alias("issue"),
                       F.lit(0).cast("long").alias("alerts")))
    duplicate = (linked.filter(F.col("alerts") >= 2)
                 .select("log_id", F.lit("duplicate_alert").alias("issue"), "alerts"))
    orphan = (linked.join(failed, "log_id", "left_anti")
              .select("log_id", F.lit("alert_without_failure").alias("issue"), "alerts"))
    return missing.unionByName(duplicate).unionByName(orphan)


def catalog_log_reconciliation(log: DataFrame, catalog: DataFrame) -> DataFrame:
    entries = catalog.filter(F.col("log_id").isNotNull())
    ok = log.filter(F.col("status") == SUCCEEDED).select("log_id")
    missing = (ok.join(entries.select("log_id"), "log_id", "left_anti")
               .select("log_id", F.lit("missing_in_catalog").alias("issue")))
    unknown = (entries.select("log_id").distinct().join(ok, "log_id", "left_anti")
               .select("log_id", F.lit("unknown_attempt").alias("issue")))
    mismatch = (entries.select("log_id", F.col("dataset").alias("cat_dataset"))
                .join(log.select("log_id", "dataset"), "log_id", "inner")
                .filter(F.col("cat_dataset") != F.col("dataset"))
                .select("log_id", F.lit("dataset_mismatch").alias("issue")).distinct())
    return missing.unionByName(unknown).unionByName(mismatch)


def top_failure_messages(log: DataFrame, k: int = 10) -> DataFrame:
    """A top-k report of failure messages; NULL is one group and sorts last."""
    order = [F.desc("failures"), F.asc_nulls_last("message")]
    top = (log.filter(F.col("status") == FAILED).groupBy("message")
           .agg(_rows().alias("failures"), F.count_distinct("dataset").alias("datasets"))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "message", "failures", "datasets")


def monthly_backup_volume(catalog: DataFrame) -> DataFrame:
    return (catalog.groupBy("dataset", F.trunc(F.to_date("finished_at"), "month").alias("month"),
                            "type_code")
            .agg(_rows().alias("copies"), F.sum("size_bytes").cast("long").alias("total_bytes")))


def diff_chain_check(log: DataFrame) -> DataFrame:
    """Successful differentials with no successful full copy of their dataset finished at or
    before their start. Only the earliest full per dataset matters, so no range join."""
    ok = F.col("status") == SUCCEEDED
    first_full = (log.filter(ok & (F.col("kind") == FULL) & F.col("finished_at").isNotNull())
                  .groupBy("dataset").agg(F.min("finished_at").alias("first_full")))
    diffs = log.filter(ok & (F.col("kind") == DIFFERENTIAL))
    return (_per_dataset_lookup(diffs, first_full, "left")
            .filter(F.col("first_full").isNull() | (F.col("first_full") > F.col("started_at")))
            .select("log_id", "dataset", "started_at"))


def _per_dataset_lookup(rows: DataFrame, per_dataset: DataFrame, how: str) -> DataFrame:
    """Join attempt rows with a one-row-per-dataset table, spreading busy datasets."""
    sizes = rows.groupBy("dataset").agg(_rows().alias("n"))
    return salted_join(rows, per_dataset, "dataset", spread=["log_id"], how=how,
                       hot=hot_keys(sizes, "dataset", count_col="n"))


def restore_point_chain(log: DataFrame, target: dt.datetime) -> DataFrame:
    """The full copy and the latest differential on top of it that restore each dataset to
    ``target``. One row per dataset; each pick is a max-by aggregate."""
    t = wall_clock(target)
    usable = (F.col("status") == SUCCEEDED) & F.col("finished_at").isNotNull() & (
        F.col("finished_at") <= t)
    order = F.struct("finished_at", "log_id")
    fulls = (log.filter(usable & (F.col("kind") == FULL)).groupBy("dataset")
             .agg(F.max_by(F.struct("log_id", "finished_at"), order).alias("full")))
    candidates = (log.filter(usable & (F.col("kind") == DIFFERENTIAL))
                  .select("dataset", "log_id", "started_at", "finished_at"))
    diffs = (_per_dataset_lookup(candidates, fulls, "inner")
             .filter(F.col("started_at") > F.col("full.finished_at"))
             .groupBy("dataset").agg(F.max_by(F.col("log_id"), order).alias("diff_log_id")))
    return (log.select("dataset").distinct().join(fulls, "dataset", "left")
            .join(diffs, "dataset", "left")
            .select("dataset", F.col("full.log_id").alias("full_log_id"), "diff_log_id"))


def snapshot_retention(log: DataFrame, catalog: DataFrame, start: dt.datetime,
                       end: dt.datetime) -> DataFrame:
    """Every successful copy with whether it must be kept (``keep``) so that each dataset stays
    restorable to any moment from ``start`` to ``end``, and the bytes it takes.

    What a restore uses (see :func:`restore_point_chain`) changes only when a copy finishes. So a copy
    is needed if a restore to ``start`` uses it, or one to the moment when it or a full copy finished."""
    copies = log.filter((F.col("status") == SUCCEEDED) & F.col("kind").isin(FULL, DIFFERENTIAL)).select(
        "log_id", "dataset", "kind", "started_at", "finished_at")
    is_full = F.col("kind") == FULL
    done = copies.filter(F.col("finished_at") <= wall_clock(end))
    # The newest full copy when each copy finished; a full copy counts from its own finish on.
    tagged = running_max(done, F.when(is_full, F.col("finished_at")), [F.col("finished_at"), ~is_full],
                         F.to_date("finished_at"), "last_full", by=["dataset"])
    in_window = tagged.filter((F.col("finished_at") > wall_clock(start))
                              & (is_full | (F.col("started_at") > F.col("last_full"))))
    finishing = in_window.groupBy("dataset", "kind", "finished_at").agg(F.max("log_id").alias("log_id"))
    # A differential whose clock ran backwards may start after a full copy that finished after it.
    days = F.sequence(F.to_date("finished_at"), F.to_date("started_at"))
    backwards = (done.filter(~is_full & (F.col("finished_at") < F.col("started_at")))
                 .select("dataset", "log_id", "started_at", "finished_at", F.explode(days).alias("day")))
    fulls = finishing.filter(is_full).select("dataset", F.col("finished_at").alias("full_at"),
                                             F.to_date("finished_at").alias("day"))
    at_fulls = (backwards.join(fulls, ["dataset", "day"])
                .filter((F.col("finished_at") <= F.col("full_at")) & (F.col("full_at") < F.col("started_at")))
                .groupBy("dataset", "full_at")
                .agg(F.max_by("log_id", F.struct("finished_at", "log_id")).alias("log_id")))
    at_start = restore_point_chain(log, start).select(
        F.explode(F.array("full_log_id", "diff_log_id")).alias("log_id"))
    needed = (at_start.unionByName(finishing.select("log_id")).unionByName(at_fulls.select("log_id"))
              .distinct().withColumn("needed", F.lit(True)))
    sizes = catalog.groupBy("log_id").agg(F.sum("size_bytes").alias("size_bytes"))
    later = F.coalesce(F.col("finished_at") > wall_clock(end), F.lit(False))
    return (copies.join(needed, "log_id", "left").join(sizes, "log_id", "left")
            .select("log_id", "dataset", "kind", (F.coalesce("needed", F.lit(False)) | later).alias("keep"),
                    "size_bytes"))


def overlapping_attempts(log: DataFrame, open_end: dt.datetime) -> DataFrame:
    """Pairs of attempts of one dataset whose intervals [start, end) overlap.

    A dataset's attempts are numbered by start. Each overlaps those numbered after it, up to the last
    that starts before its end, so pairs are ranges of numbers and no rows are compared. Ranges are cut at
    every ``BLOCK`` numbers: an attempt that runs for months is shuffled once per block, not per pair, and
    its pairs are spread over many tasks. Pairs come block by block, which lets files of them compress well.
    """
    ranges = stored(_later_starts(log, open_end), "overlaps")
    pairs = ranges.agg(F.sum(F.col("upto") - F.col("after"))).first()[0] or 0
    tasks = math.ceil((pairs + 1) / PAIRS_PER_TASK)
    blocks = (ranges.select("dataset", F.floor((F.col("place") - 1) / BLOCK).alias("block"), "place", "log_id")
              .repartition(tasks, "dataset", "block").groupBy("dataset", "block")
              .agg(F.sort_array(F.collect_list(F.struct("place", "log_id"))).getField("log_id").alias("ids")))
    first = F.greatest(F.col("after") - F.col("block") * BLOCK, F.lit(0))
    last = F.least(F.col("upto") - F.col("block") * BLOCK, F.lit(BLOCK))
    reached = (ranges.filter(F.col("upto") > F.col("after"))
               .select("dataset", "log_id", "after", "upto",
                       F.explode(F.sequence(F.floor(F.col("after") / BLOCK),
                                            F.floor((F.col("upto") - 1) / BLOCK))).alias("block"))
               .select("dataset", "block", "log_id", first.cast("int").alias("first"), last.cast("int").alias("last"))
               .repartition(tasks, "dataset", "block"))
    return (reached.join(blocks.hint("merge"), ["dataset", "block"])
            .select("dataset", "log_id", F.explode(F.slice("ids", F.col("first") + 1, F.col("last") - F.col("first")))
                    .alias("other"))
            .select("dataset", F.least("log_id", "other").alias("log_id_a"),
                    F.greatest("log_id", "other").alias("log_id_b")))


def _later_starts(log: DataFrame, open_end: dt.datetime) -> DataFrame:
    """Each attempt with its ``place`` by start in its dataset, and the places ``after`` (exclusive) to ``upto``
    (inclusive) of the later ones that start before its end. Repeated rows count as one start for each other."""
    end = F.coalesce(F.col("finished_at"), wall_clock(open_end))
    rows = (log.filter(F.col("dataset").isNotNull())
            .select("dataset", "log_id", epoch_micros(F.col("started_at")).alias("s"), epoch_micros(end).alias("e"))
            .filter(F.col("e") > F.col("s")))
    # An end comes before the starts of the same moment, since touching attempts don't overlap.
    moments = rows.select("dataset", "s", F.explode(F.array(
        F.struct(F.col("s").alias("t"), F.lit(1).alias("starts"), "log_id"),
        F.struct(F.col("e").alias("t"), F.lit(0).alias("starts"), "log_id"))).alias("at"))
    counted = running_sums(moments.withColumn("started", F.col("at.starts").cast("long")), ["started"], "at",
                           F.floor(F.col("at.t") / _DAY_MICROS), ["dataset"])
    is_start = F.col("at.starts") == 1
    return (counted.groupBy("dataset", "s", F.col("at.log_id").alias("log_id"))
            .agg(F.collect_list(F.when(is_start, F.col("started"))).alias("places"),
                 F.collect_list(F.when(~is_start, F.col("started"))).alias("ends"))
            .select("dataset", "log_id", F.array_max("places").alias("after"),
                    F.explode(F.arrays_zip("places", "ends")).alias("one"))
            .select("dataset", "log_id", F.col("one.places").alias("place"), "after", F.col("one.ends").alias("upto")))


def full_copy_gaps(log: DataFrame) -> DataFrame:
    """Per dataset: successful full copies, and the longest time between two consecutive ones
    (by finish time) with the log ids that bound it. Consecutive copies are found by ranking
    finish times with :func:`group_ranks` and joining rank r to r + 1 on the dataset, so no
    dataset is ordered in one task."""
    fulls = log.filter((F.col("status") == SUCCEEDED) & (F.col("kind") == FULL)
                       & F.col("finished_at").isNotNull()).select("dataset", "log_id",
                                                                  "finished_at")
    ranked = group_ranks(fulls, ["dataset"], ["finished_at", "log_id"], "r", "copies")
    nxt = ranked.select("dataset", (F.col("r") - 1).alias("r"),
                        F.col("log_id").alias("next_log_id"),
                        F.col("finished_at").alias("next_at"))
    gaps = (ranked.join(nxt, ["dataset", "r"], "inner")
            .withColumn("gap_hours", seconds_between(F.col("finished_at"), F.col("next_at"))
                        / F.lit(3600.0)))
    widest = (gaps.groupBy("dataset")
              .agg(F.max_by(F.struct("log_id", "next_log_id", "gap_hours"),
                            F.struct("gap_hours", F.lit(0) - F.col("log_id"))).alias("g")))
    counts = fulls.groupBy("dataset").agg(_rows().alias("full_copies"))
    return (counts.join(widest, "dataset", "left")
            .select("dataset", "full_copies", F.col("g.gap_hours").alias("max_gap_hours"),
                    F.col("g.log_id").alias("gap_from_log_id"),
                    F.col("g.next_log_id").alias("gap_to_log_id")))
