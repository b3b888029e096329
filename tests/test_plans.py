"""Physical plans stay on the JVM and never pair rows blindly, and results do not depend on
how many shuffle partitions are used."""

import os

import pytest

from refinery.plans import cleansing, learned, monitoring, snapshots
from tests.oracle import rows_of

READ_ONLY = [
    cleansing.normalize_emails, cleansing.standardize_phones, cleansing.parse_birth_dates,
    cleansing.canonicalize_cities, cleansing.name_cleanup, cleansing.assign_reason,
    cleansing.validity_flags, cleansing.duplicate_emails, cleansing.flag_duplicate_rows,
    cleansing.reason_distribution, cleansing.email_issue_count, cleansing.phone_issue_count,
    cleansing.date_issue_count, cleansing.reject_reason_by_city, cleansing.daily_quality_trend,
    cleansing.duplicate_email_groups, cleansing.top_duplicate_emails,
    cleansing.email_domain_quality, cleansing.phone_format_profile,
    cleansing.birth_date_format_profile, cleansing.exact_repeat_submissions,
    cleansing.approx_distinct_emails, cleansing.age_band_distribution,
    cleansing.etl_load_latency, cleansing.etl_run_history, cleansing.check_constraints_report,
    cleansing.already_loaded_skips, cleansing.clean_reject_overlap,
    monitoring.backup_summary, monitoring.last_success, monitoring.status_counts,
    monitoring.catalog_latest, monitoring.backup_summary_rollup,
    monitoring.daily_backup_success_rate, monitoring.backup_staleness,
    monitoring.stuck_attempts, monitoring.approx_duration_quantiles,
    monitoring.duration_anomalies, monitoring.failure_streaks,
    monitoring.alert_reconciliation, monitoring.catalog_log_reconciliation,
    monitoring.top_failure_messages, monitoring.monthly_backup_volume,
    monitoring.overlapping_attempts, monitoring.diff_chain_check,
    monitoring.restore_point_chain, monitoring.backup_run_states,
    snapshots.diff_snapshot_keyless, learned.backup_failure_risk,
    learned.city_spelling_resolution,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("query", READ_ONLY, ids=[q.__name__ for q in READ_ONLY])
def test_plan_has_no_python_or_cross_products(spark, root, query):
    plan = query(spark, root)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node


@pytest.mark.parametrize("query", [cleansing.assign_reason, cleansing.duplicate_email_groups,
                                   monitoring.failure_streaks, monitoring.duration_anomalies,
                                   monitoring.backup_duration_stats,
                                   learned.customer_identity_clusters],
                         ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partitioning(spark, root, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(rows_of(query(spark, root).toPandas()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(rows_of(query(spark, root).toPandas()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
