"""Named cleansing queries: each takes a session and a dataset root and returns a DataFrame.

The root holds ``customer_raw``, ``customer_clean`` and ``etl_log`` (see
:mod:`refinery.sources.tables`). Queries that describe the state after a cleansing run perform
that run into a fresh folder under the session's checkpoint root and read its published layers.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions import canonicalize_city, normalize_email, parse_date
from refinery.operators import reports
from refinery.operators.constraints import CLEAN_CONTRACT, TABLE_CONTRACTS, check_constraints
from refinery.operators.routing import clean_reject_overlap as overlap_rows
from refinery.operators.routing import quarantine, skipped_changes, skipped_rows
from refinery.operators.skew import hot_keys
from refinery.operators.staging import ORIGINALS, build_staging as staging_rows
from refinery.operators.staging import (clean_names, standardize_phones as phone_rows,
                                        with_originals)
from refinery.operators.validate import (FLAG_COLUMNS, duplicate_emails as duplicate_rows,
                                         email_counts, judge, validity_flags as flag_rows,
                                         with_copies)
from refinery.plans.etl import (EtlStore, RunStopped, read_appended, read_clean, read_reject,
                                read_staging, run_etl, run_outcomes)
from refinery.profiles import CUSTOMER_PROFILE
from refinery.session import new_workspace, stored
from refinery.sources.layers import (committed_segments, read_segments, version_path,
                                     write_whole)
from refinery.sources.schemas import ETL_LOG, RAW_TEXT_FIELDS
from refinery.sources.tables import ensure_parallelism, read_table, register_view, table_path

# As-of time of the named queries: the end of the period the customer tables cover.
AS_OF = dt.datetime(2026, 7, 1)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, root, "customer_raw"))


def _staged(spark: SparkSession, root: str, keep=()) -> DataFrame:
    return staging_rows(_raw(spark, root), CUSTOMER_PROFILE, keep)


def _judged(spark: SparkSession, root: str, keep=()) -> DataFrame:
    return judge(_staged(spark, root, keep), CUSTOMER_PROFILE)


def _store(spark: SparkSession, root: str, label: str, raw: str | None = None) -> EtlStore:
    return EtlStore(raw=raw or table_path(root, "customer_raw"),
                    work=new_workspace(spark, label),
                    clean_base=table_path(root, "customer_clean"),
                    log_base=table_path(root, "etl_log"))


def _run(spark: SparkSession, root: str, label: str):
    store = _store(spark, root, label)
    result = run_etl(spark, store, CUSTOMER_PROFILE, now=AS_OF, raise_on_error=True)
    return store, result


def cleansed(spark: SparkSession, root: str, label: str) -> EtlStore:
    """The store of a cleansing run that has just finished."""
    return _run(spark, root, label)[0]


# Column-level clean-up, one row per raw row ------------------------------------------------

def normalize_emails(spark: SparkSession, root: str) -> DataFrame:
    """Comparison form of every raw e-mail."""
    return _raw(spark, root).select("raw_id", normalize_email(F.col("email")).alias("email"))


def standardize_phones(spark: SparkSession, root: str) -> DataFrame:
    """Punctuation-free phones; ten-digit numbers get a leading zero and ``padded``."""
    return phone_rows(_raw(spark, root), CUSTOMER_PROFILE)


def parse_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Free-text birth dates parsed with the fixed order of shapes."""
    return _raw(spark, root).select(
        "raw_id", parse_date(F.col("birth_date"), CUSTOMER_PROFILE.date_shapes,
                             CUSTOMER_PROFILE.blank_date).alias("birth_date"))


def canonicalize_cities(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names of the eight known cities; other values trimmed."""
    return _raw(spark, root).select("raw_id", canonicalize_city(F.col("city")).alias("city"))


def name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed names; a missing last name becomes the word for unknown."""
    return clean_names(_raw(spark, root), CUSTOMER_PROFILE)


def build_staging(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row standardised, written as a staging table and read back."""
    path = version_path(new_workspace(spark, "staging"), 1)
    write_whole(_staged(spark, root), path)
    return spark.read.parquet(path)


# Validation ---------------------------------------------------------------------------------

def assign_reason(spark: SparkSession, root: str) -> DataFrame:
    """The first failing rule per staged row, or NULL."""
    return _judged(spark, root).select("raw_id", "reason")


def validity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every rule evaluated on its own for every staged row."""
    return flag_rows(with_copies(_staged(spark, root)), CUSTOMER_PROFILE).select(
        "raw_id", *FLAG_COLUMNS)


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Normalised e-mails shared by two or more staged rows."""
    return duplicate_rows(_staged(spark, root))


def flag_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every staged row with whether its e-mail is duplicated and how often it occurs."""
    return with_copies(_staged(spark, root)).select(
        "raw_id", "email",
        F.coalesce(F.col("copies") > 1, F.lit(False)).alias("is_duplicate"), "copies")


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw rows with original values and reason, written whole and read back."""
    path = version_path(new_workspace(spark, "reject"), 1)
    staged = staging_rows(with_originals(_raw(spark, root)), CUSTOMER_PROFILE, ORIGINALS)
    write_whole(quarantine(judge(staged), AS_OF), path)
    return spark.read.parquet(path)


def reason_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per reason, largest first."""
    return reports.rejects_per_reason(_judged(spark, root).filter(F.col("reason").isNotNull()))


def email_issue_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.email_issue_count(_staged(spark, root))


def phone_issue_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.phone_issue_count(_staged(spark, root))


def date_issue_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_issue_count(_staged(spark, root))


def reject_reason_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per canonical city and reason."""
    return reports.reject_reason_by_city(_judged(spark, root))


def daily_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and reject share per day of arrival."""
    return reports.daily_quality_trend(_judged(spark, root, keep=["ingested_at"]))


def duplicate_email_groups(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_email_groups(_staged(spark, root))


def top_duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_duplicate_emails(_staged(spark, root), 20)


def email_domain_quality(spark: SparkSession, root: str) -> DataFrame:
    return reports.email_domain_quality(_judged(spark, root))


def phone_format_profile(spark: SparkSession, root: str) -> DataFrame:
    staged = staging_rows(with_originals(_raw(spark, root)), CUSTOMER_PROFILE, ["src_phone"])
    return reports.phone_format_profile(staged)


def shared_phones(spark: SparkSession, root: str) -> DataFrame:
    """Valid phone numbers standing behind two or more different e-mails."""
    return reports.shared_phones(_staged(spark, root))


def birth_date_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.birth_date_format_profile(_raw(spark, root))


def exact_repeat_submissions(spark: SparkSession, root: str) -> DataFrame:
    return reports.exact_repeat_submissions(_raw(spark, root), RAW_TEXT_FIELDS)


def approx_distinct_emails(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_emails(_staged(spark, root))


# Clean layer and step log -------------------------------------------------------------------

def age_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.age_band_distribution(read_table(spark, root, "customer_clean"), AS_OF.date())


def etl_load_latency(spark: SparkSession, root: str) -> DataFrame:
    return reports.etl_load_latency(read_table(spark, root, "customer_clean"), _raw(spark, root))


def etl_log_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "etl_log").orderBy("log_id")


def etl_run_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.etl_run_history(read_table(spark, root, "etl_log"))


def check_constraints_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the clean layer's declared constraints."""
    return check_constraints(read_table(spark, root, "customer_clean"), CLEAN_CONTRACT)


def declared_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the constraints declared for every other table. Nothing is cut or dropped."""
    staged = stored(judge(staging_rows(with_originals(_raw(spark, root)), CUSTOMER_PROFILE, ORIGINALS)),
                    "staging")
    tables = {"raw": read_table(spark, root, "customer_raw"), "staging": staged,
              "reject": quarantine(staged, AS_OF)}
    found = [check_constraints(tables[name] if name in tables else read_table(spark, root, name), contract)
             .select(F.lit(name).alias("table_name"), "constraint_name", "violations")
             for name, contract in TABLE_CONTRACTS.items()]
    return reduce(DataFrame.unionByName, found)


def already_loaded_skips(spark: SparkSession, root: str) -> DataFrame:
    return skipped_rows(_judged(spark, root), read_table(spark, root, "customer_clean"))


def skipped_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """The fields that skipped submissions would have changed in the clean layer."""
    return skipped_changes(_judged(spark, root), read_table(spark, root, "customer_clean"))


def raw_view(spark: SparkSession, root: str) -> DataFrame:
    """The submitted records through the view ``submitted_customers``, which stays for later SQL."""
    return register_view(read_table(spark, root, "customer_raw"), "submitted_customers")


def clean_reject_overlap(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(spark, root)
    counts = email_counts(staged)
    hot = hot_keys(counts, "email", count_col="occurrences")
    return overlap_rows(judge(staged, CUSTOMER_PROFILE, counts),
                        read_table(spark, root, "customer_clean"), hot=hot)


# Results of a cleansing run ----------------------------------------------------------------

def customer_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleansing job and report each raw row's reason, outcome and new id."""
    store, result = _run(spark, root, "etl")
    return run_outcomes(spark, store, result.run_id)


def load_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """The rows the cleansing run appended to the clean layer."""
    store, result = _run(spark, root, "etl")
    return read_appended(spark, store, result.run_id)


def clean_listing(spark: SparkSession, root: str) -> DataFrame:
    store, _ = _run(spark, root, "etl")
    return read_clean(spark, store).orderBy("customer_id")


def reject_listing(spark: SparkSession, root: str) -> DataFrame:
    store, _ = _run(spark, root, "etl")
    return read_reject(spark, store).orderBy("reject_id")


def layer_summary(spark: SparkSession, root: str) -> DataFrame:
    store, _ = _run(spark, root, "etl")
    return reports.layer_counts(_raw(spark, root), read_staging(spark, store),
                                read_clean(spark, store), read_reject(spark, store))


def city_distribution(spark: SparkSession, root: str) -> DataFrame:
    store, _ = _run(spark, root, "etl")
    return reports.customers_per_city(read_clean(spark, store))


def before_after(spark: SparkSession, root: str) -> DataFrame:
    store, _ = _run(spark, root, "etl")
    return reports.before_after(_raw(spark, root), read_clean(spark, store),
                                read_reject(spark, store))


def _run_log(spark: SparkSession, store: EtlStore, run: int) -> DataFrame:
    names = [f"{run:012d}-a-start", f"{run:012d}-b-finished", f"{run:012d}-b-failed"]
    present = set(committed_segments(spark, store.log))
    return read_segments(spark, store.log, ETL_LOG, names=[n for n in names if n in present])


def etl_step_log(spark: SparkSession, root: str) -> DataFrame:
    """The ten step rows a successful run appends, with affected-row counts."""
    store, result = _run(spark, root, "etl")
    return (_run_log(spark, store, result.run_id)
            .select("log_id", "step", "row_count", "logged_at").orderBy("log_id"))


def etl_failure_log(spark: SparkSession, root: str) -> DataFrame:
    """A run whose raw input is missing: the rows it logs ('start', then 'error')."""
    store = _store(spark, root, "etl-fail", raw=table_path(root, "customer_raw_missing"))
    result = run_etl(spark, store, CUSTOMER_PROFILE, now=AS_OF)
    if result.ok:
        raise RuntimeError("a run over a missing raw table unexpectedly succeeded")
    return (_run_log(spark, store, result.run_id)
            .select("log_id", "step", "row_count", "description").orderBy("log_id"))


def etl_restart_after_stop(spark: SparkSession, root: str,
                           stop_after: str = "insert_audit") -> DataFrame:
    """Stop a run after ``stop_after`` (by default once its clean rows are written but before
    they are published), restart it, then run once more: the clean layer holds exactly one
    run's rows."""
    store = _store(spark, root, "etl-restart")

    def stop(name: str) -> None:
        if name == stop_after:
            raise RunStopped(name)

    try:
        run_etl(spark, store, CUSTOMER_PROFILE, now=AS_OF, on_step=stop)
    except RunStopped:
        pass
    run_etl(spark, store, CUSTOMER_PROFILE, now=AS_OF, raise_on_error=True)
    run_etl(spark, store, CUSTOMER_PROFILE, now=AS_OF, raise_on_error=True)
    return read_clean(spark, store).orderBy("customer_id")

