"""The customer cleansing run: standardise, judge, quarantine, load and log.

Layout of the folder the job owns (``EtlStore.work``)::

    staging/v=<run>      full staging layer written by run <run>, with each row's original
                         text, from which the reject layer is filtered without a join
    reject/v=<run>       full reject layer written by run <run>
    clean/s=<run>        clean rows appended by run <run>
    etl_log/s=<run>-a-start, s=<run>-b-finished | s=<run>-b-failed

A run is identified by the log id of its 'start' row. It writes its staging, reject and clean
parts first and its closing log segment last; that segment is the commit. Readers see the
staging and reject versions of the newest finished run and the clean segments of finished runs
only, so a run stopped at any point publishes nothing, and a restart recomputes the same rows
and ids (they depend only on published data). Base tables given as read-only paths (earlier
clean rows and log rows) are read together with the segments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.times import wall_clock
from refinery.operators.constraints import (CLEAN_CONTRACT, ConstraintViolation, check_append,
                                            fits_widths, violations_total)
from refinery.operators.routing import max_id, new_customers, quarantine
from refinery.operators.staging import ORIGINALS, build_staging, with_originals
from refinery.operators.validate import judge
from refinery.profiles import CUSTOMER_PROFILE, CleansingProfile
from refinery.sources import fs
from refinery.sources.layers import (committed_segments, read_segments, read_version,
                                     segment_path, version_path, write_whole)
from refinery.sources.schemas import CLEAN, ETL_LOG, RAW, REJECT, STAGING, STAGING_STORED
from refinery.sources.tables import ensure_parallelism

# Step names of a successful run, in order.
STEPS = ["start", "clear_staging", "clear_reject", "load_staging", "pad_phone", "validate",
         "load_reject", "insert_audit", "load_clean", "finish"]

STEP_DESCRIPTIONS = {
    "start": "cleansing run started",
    "restart": "previous run was interrupted; its unpublished output is ignored",
    "clear_staging": "staging layer replaced",
    "clear_reject": "reject layer replaced",
    "load_staging": "raw rows standardised into staging",
    "pad_phone": "ten-digit phones given a leading zero",
    "validate": "staging rows judged",
    "load_reject": "rejected rows quarantined with original values",
    "insert_audit": "rows appended to clean",
    "load_clean": "new valid rows loaded into clean",
    "finish": "cleansing run finished",
}


class RunStopped(BaseException):
    """Raised from an ``on_step`` callback to stop a run abruptly, as a crash would: nothing
    is logged and nothing is published."""


@dataclass(frozen=True)
class EtlStore:
    raw: str
    work: str
    clean_base: str | None = None
    log_base: str | None = None

    @property
    def staging(self) -> str:
        return f"{self.work}/staging"

    @property
    def reject(self) -> str:
        return f"{self.work}/reject"

    @property
    def clean(self) -> str:
        return f"{self.work}/clean"

    @property
    def log(self) -> str:
        return f"{self.work}/etl_log"


@dataclass
class EtlResult:
    ok: bool
    run_id: int
    counts: dict = field(default_factory=dict)
    error: str | None = None


def _run_of(segment: str) -> int:
    return int(segment.split("-", 1)[0])


def finished_runs(spark: SparkSession, store: EtlStore) -> list[int]:
    return sorted(_run_of(s) for s in committed_segments(spark, store.log)
                  if s.endswith("-b-finished"))


def interrupted_runs(spark: SparkSession, store: EtlStore) -> list[int]:
    """Runs that stopped without a closing row since the last run that has one."""
    segments = committed_segments(spark, store.log)
    closed = max((_run_of(s) for s in segments if "-b-" in s), default=-1)
    return sorted(_run_of(s) for s in segments if s.endswith("-a-start")
                  and _run_of(s) > closed)


def read_log(spark: SparkSession, store: EtlStore) -> DataFrame:
    return read_segments(spark, store.log, ETL_LOG, base=store.log_base)


def read_clean(spark: SparkSession, store: EtlStore, before: int | None = None) -> DataFrame:
    """The clean layer as of now, or as run ``before`` found it."""
    present = set(committed_segments(spark, store.clean))
    published = sorted(_run_of(s) for s in committed_segments(spark, store.log)
                       if s.endswith(("-b-finished", "-b-appended")))
    names = [f"{r:012d}" for r in published
             if f"{r:012d}" in present and (before is None or r < before)]
    return read_segments(spark, store.clean, CLEAN, names=names, base=store.clean_base)


def current_run(spark: SparkSession, store: EtlStore) -> int | None:
    runs = finished_runs(spark, store)
    return runs[-1] if runs else None


def superseded_versions(spark: SparkSession, store: EtlStore) -> list[str]:
    """Folders of staging and reject versions older than the newest finished run's. No reader needs them,
    so their owner may delete them; runs themselves never do. Versions of stopped runs count too."""
    current = current_run(spark, store)
    return [f"{layer}/{name}" for layer in (store.staging, store.reject) for name in fs.list_dirs(spark, layer)
            if current is not None and name.startswith("v=") and int(name[2:]) < current]


def read_staging(spark: SparkSession, store: EtlStore, run: int | None = None) -> DataFrame:
    run = current_run(spark, store) if run is None else run
    return read_version(spark, store.staging, run, STAGING_STORED).select(
        *STAGING.fieldNames())


def read_staging_judged(spark: SparkSession, store: EtlStore) -> DataFrame:
    """Staging of the newest finished run, with reasons and original text."""
    return read_version(spark, store.staging, current_run(spark, store), STAGING_STORED)


def read_reject(spark: SparkSession, store: EtlStore, run: int | None = None) -> DataFrame:
    run = current_run(spark, store) if run is None else run
    return read_version(spark, store.reject, run, REJECT)


def read_appended(spark: SparkSession, store: EtlStore, run: int) -> DataFrame:
    path = segment_path(store.clean, f"{run:012d}")
    if not fs.is_committed(spark, path):
        return spark.createDataFrame([], CLEAN)
    return spark.read.schema(CLEAN).parquet(path)


def _write_log(spark: SparkSession, store: EtlStore, name: str, rows: list[tuple]) -> None:
    df = spark.createDataFrame(rows, ETL_LOG).coalesce(1)
    write_whole(df, segment_path(store.log, name))


def publish_clean(spark: SparkSession, store: EtlStore, rows: DataFrame, step: str,
                  now: dt.datetime) -> int:
    """Append checked rows to the clean layer outside a cleansing run. The log row, written last, makes
    them visible. Returns how many there are."""
    run_id = max_id(read_log(spark, store), "log_id") + 1
    segment = segment_path(store.clean, f"{run_id:012d}")
    write_whole(rows, segment)
    appended = spark.read.schema(CLEAN).parquet(segment)
    if violations_total(check_append(read_clean(spark, store), appended, CLEAN_CONTRACT)):
        raise ConstraintViolation("clean layer would break its constraints; not published")
    count = appended.count()
    _write_log(spark, store, f"{run_id:012d}-b-appended",
               [(run_id, step, STEP_DESCRIPTIONS["insert_audit"], count, now)])
    return count


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_etl(spark: SparkSession, store: EtlStore, profile: CleansingProfile = CUSTOMER_PROFILE,
            now: dt.datetime | None = None, raise_on_error: bool = False,
            on_step: Callable[[str], None] | None = None) -> EtlResult:
    """Run the cleansing job once. With ``now`` fixed, every time stamp uses it; otherwise each
    log row gets the time of its step. Errors are logged as an 'error' row and reported in the
    result; earlier layers stay as they were."""
    clock = (lambda: now) if now is not None else _utc_now
    load_time = clock()
    run_id = max_id(read_log(spark, store), "log_id") + 1
    start_rows = [(run_id, "start", STEP_DESCRIPTIONS["start"], 0, clock())]
    stopped = interrupted_runs(spark, store)
    if stopped:
        start_rows.append((run_id + 1, "restart",
                           f"{STEP_DESCRIPTIONS['restart']} (run {stopped[-1]})", 0, clock()))
    _write_log(spark, store, f"{run_id:012d}-a-start", start_rows)
    next_id = run_id + len(start_rows)
    steps: list[tuple[str, int]] = []
    stamps: list[dt.datetime] = []

    def step(name: str, count: int) -> None:
        steps.append((name, int(count)))
        stamps.append(clock())
        if on_step is not None:
            on_step(name)

    def step_rows() -> list[tuple]:
        return [(next_id + i, name, STEP_DESCRIPTIONS[name], count, stamp)
                for i, ((name, count), stamp) in enumerate(zip(steps, stamps))]

    try:
        raw = ensure_parallelism(spark.read.schema(RAW).parquet(store.raw))
        previous = current_run(spark, store)
        step("clear_staging", read_staging(spark, store, previous).count()
             if previous is not None else 0)
        step("clear_reject", read_reject(spark, store, previous).count()
             if previous is not None else 0)

        staging = (judge(build_staging(with_originals(raw), profile, keep=ORIGINALS), profile)
                   .withColumn("loaded_at", wall_clock(load_time))
                   .select(*STAGING_STORED.fieldNames()))
        write_whole(staging, version_path(store.staging, run_id))
        stored = read_version(spark, store.staging, run_id, STAGING_STORED)
        staged = stored.select(*STAGING.fieldNames())
        stats = staged.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if("phone_padded").alias("padded"),
                           F.count("reason").alias("rejected")).first()
        step("load_staging", stats["n"])
        step("pad_phone", stats["padded"])
        step("validate", stats["n"])

        write_whole(quarantine(stored, load_time), version_path(store.reject, run_id))
        step("load_reject", stats["rejected"])

        clean = read_clean(spark, store)
        segment = segment_path(store.clean, f"{run_id:012d}")
        write_whole(new_customers(staged, clean, load_time), segment)
        appended = spark.read.schema(CLEAN).parquet(segment)
        report = check_append(clean, appended, CLEAN_CONTRACT)
        if violations_total(report):
            raise ConstraintViolation("clean layer would break its constraints; not published")
        inserted = appended.count()
        step("insert_audit", inserted)
        step("load_clean", inserted)
        step("finish", 0)
        _write_log(spark, store, f"{run_id:012d}-b-finished", step_rows())
        return EtlResult(True, run_id, dict(steps))
    except RunStopped:
        raise
    except Exception as exc:  # the run reports failure instead of raising unless asked
        message = f"{type(exc).__name__}: {exc}"
        _write_log(spark, store, f"{run_id:012d}-b-failed",
                   [*step_rows(), (next_id + len(steps), "error", message, 0, clock())])
        if raise_on_error:
            raise
        return EtlResult(False, run_id, dict(steps), message)


def run_outcomes(spark: SparkSession, store: EtlStore, run: int) -> DataFrame:
    """One row per raw row of a finished run: reason, outcome and the new customer id. Outcomes:
    'rejected' with a reason; 'skipped' when its e-mail already belonged to a clean customer;
    'too_wide' when a text exceeds the clean layer's widths; 'loaded' when the run appended it."""
    staged = read_version(spark, store.staging, run, STAGING_STORED)
    loaded = read_appended(spark, store, run).select(
        F.col("source_raw_id").alias("raw_id"), "customer_id", F.lit("loaded").alias("placed"))
    too_wide = (staged.filter(F.col("reason").isNull() & ~fits_widths())
                .join(read_clean(spark, store, before=run).select("email"), "email", "left_anti")
                .select("raw_id", F.lit(None).cast("long").alias("customer_id"),
                        F.lit("too_wide").alias("placed")))
    return (staged.select("raw_id", "reason").join(loaded.unionByName(too_wide), "raw_id", "left")
            .select("raw_id", "reason",
                    F.when(F.col("reason").isNotNull(), "rejected")
                    .otherwise(F.coalesce("placed", F.lit("skipped"))).alias("outcome"),
                    "customer_id"))
