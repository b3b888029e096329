"""Every query with reference SQL gives the same rows as DuckDB, on the smallest tables and on
the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from refinery.plans import (cleansing, cleansing_sql as cs, discovery, discovery_sql as ds, learned, learned_sql as ls,
                            monitoring, monitoring_sql as ms, snapshots, snapshots_sql as ss,
                            streams, upkeep, upkeep_sql as us)
from tests.oracle import assert_same, duckdb_over

CASES = [
    (cleansing.normalize_emails, cs.NORMALIZED_EMAILS_SQL),
    (cleansing.standardize_phones, cs.STANDARDIZED_PHONES_SQL),
    (cleansing.parse_birth_dates, cs.PARSED_BIRTH_DATES_SQL),
    (cleansing.canonicalize_cities, cs.CANONICAL_CITIES_SQL),
    (cleansing.name_cleanup, cs.CLEANED_NAMES_SQL),
    (cleansing.build_staging, cs.STAGING_ROWS_SQL),
    (cleansing.assign_reason, cs.REASONS_SQL),
    (cleansing.validity_flags, cs.VALIDITY_FLAGS_SQL),
    (cleansing.duplicate_emails, cs.DUPLICATE_EMAILS_SQL),
    (cleansing.flag_duplicate_rows, cs.DUPLICATE_ROW_FLAGS_SQL),
    (cleansing.quarantine_rejects, cs.QUARANTINED_ROWS_SQL),
    (cleansing.reason_distribution, cs.REJECTS_PER_REASON_SQL),
    (cleansing.email_issue_count, cs.EMAIL_ISSUES_SQL),
    (cleansing.phone_issue_count, cs.PHONE_ISSUES_SQL),
    (cleansing.date_issue_count, cs.DATE_ISSUES_SQL),
    (cleansing.reject_reason_by_city, cs.REJECTS_BY_CITY_AND_REASON_SQL),
    (cleansing.daily_quality_trend, cs.DAILY_REJECT_SHARE_SQL),
    (cleansing.duplicate_email_groups, cs.DUPLICATE_EMAIL_GROUPS_SQL),
    (cleansing.top_duplicate_emails, cs.TOP_DUPLICATE_EMAILS_SQL),
    (cleansing.email_domain_quality, cs.EMAIL_DOMAIN_QUALITY_SQL),
    (cleansing.phone_format_profile, cs.PHONE_SHAPES_SQL),
    (cleansing.birth_date_format_profile, cs.BIRTH_DATE_SHAPES_SQL),
    (cleansing.shared_phones, cs.SHARED_PHONES_SQL),
    (cleansing.exact_repeat_submissions, cs.EXACT_REPEATS_SQL),
    (cleansing.age_band_distribution, cs.AGE_BANDS_SQL),
    (cleansing.etl_load_latency, cs.LOAD_LATENCY_SQL),
    (cleansing.etl_log_listing, cs.STEP_LOG_ROWS_SQL),
    (cleansing.etl_run_history, cs.RUN_HISTORY_SQL),
    (cleansing.check_constraints_report, cs.CLEAN_CONSTRAINT_VIOLATIONS_SQL),
    (cleansing.already_loaded_skips, cs.ALREADY_LOADED_SKIPS_SQL),
    (cleansing.skipped_customer_changes, cs.SKIPPED_CHANGES_SQL),
    (cleansing.raw_view, cs.RAW_VIEW_SQL),
    (cleansing.clean_reject_overlap, cs.CLEAN_REJECT_OVERLAP_SQL),
    (cleansing.customer_etl_run, cs.RUN_OUTCOMES_SQL),
    (cleansing.load_new_customers, cs.LOADED_CUSTOMERS_SQL),
    (cleansing.clean_listing, cs.CLEAN_AFTER_RUN_SQL),
    (cleansing.reject_listing, cs.REJECT_LAYER_SQL),
    (cleansing.layer_summary, cs.LAYER_COUNTS_SQL),
    (cleansing.city_distribution, cs.CUSTOMERS_PER_CITY_SQL),
    (cleansing.before_after, cs.BEFORE_AFTER_SQL),
    (cleansing.etl_step_log, cs.STEP_ROWS_OF_RUN_SQL),
    (cleansing.etl_restart_after_stop, cs.CLEAN_AFTER_RUN_SQL),
    (monitoring.backup_summary, ms.ATTEMPTS_PER_STATUS_SQL),
    (monitoring.last_success, ms.LAST_SUCCESS_SQL),
    (monitoring.active_alerts, ms.ACTIVE_ALERTS_SQL),
    (monitoring.status_counts, ms.STATUS_COUNTS_SQL),
    (monitoring.backup_log_listing, ms.ATTEMPTS_NEWEST_FIRST_SQL),
    (monitoring.alert_listing, ms.ALERTS_NEWEST_FIRST_SQL),
    (monitoring.catalog_latest, ms.CATALOG_LATEST_SQL),
    (monitoring.backup_summary_rollup, ms.ATTEMPTS_ROLLUP_SQL),
    (monitoring.daily_backup_success_rate, ms.DAILY_SUCCESS_RATE_SQL),
    (monitoring.backup_staleness, ms.STALENESS_SQL),
    (monitoring.stuck_attempts, ms.STUCK_ATTEMPTS_SQL),
    (monitoring.backup_finish_odds, ms.FINISH_ODDS_SQL),
    (discovery.reject_drivers, ds.REJECT_DRIVERS_SQL),
    (monitoring.backup_duration_stats, ms.DURATION_STATS_SQL),
    (monitoring.duration_anomalies, ms.DURATION_ANOMALIES_SQL),
    (monitoring.failure_streaks, ms.FAILURE_STREAKS_SQL),
    (monitoring.alert_reconciliation, ms.ALERT_RECONCILIATION_SQL),
    (monitoring.catalog_log_reconciliation, ms.CATALOG_RECONCILIATION_SQL),
    (monitoring.top_failure_messages, ms.TOP_FAILURE_MESSAGES_SQL),
    (monitoring.monthly_backup_volume, ms.MONTHLY_VOLUME_SQL),
    (monitoring.overlapping_attempts, ms.OVERLAPPING_ATTEMPTS_SQL),
    (monitoring.diff_chain_check, ms.DIFF_WITHOUT_FULL_SQL),
    (monitoring.full_copy_gaps, ms.FULL_COPY_GAPS_SQL),
    (monitoring.restore_point_chain, ms.RESTORE_POINTS_SQL),
    (monitoring.snapshot_retention, ms.SNAPSHOT_RETENTION_SQL),
    (monitoring.backup_run_states, ms.RUN_STATES_SQL),
    (monitoring.backup_log_upsert, ms.UPSERTED_LOG_SQL),
    (monitoring.raise_alerts, ms.NEW_ALERTS_SQL),
    (snapshots.full_snapshot, ss.COPIED_ROW_COUNTS_SQL),
    (snapshots.diff_snapshot, ss.CHANGED_CUSTOMERS_SQL),
    (snapshots.diff_snapshot_keyless, ss.CHANGED_ROWS_MULTISET_SQL),
    (snapshots.snapshot_restore, ss.RESTORED_CLEAN_SQL),
    (snapshots.snapshot_restore_keyless, ss.RESTORED_CLEAN_SQL),
    (streams.stream_run_states, ms.RUN_STATES_SQL),
    (streams.stream_stuck_attempts, ms.OVERDUE_ATTEMPTS_SQL),
    (streams.stream_alerts, ms.STREAMED_ALERTS_SQL),
    (streams.stream_failure_windows, ms.FAILURE_WINDOWS_SQL),
    (streams.stream_staging, cs.STREAMED_STAGING_SQL),
    (learned.customer_identity_clusters, ls.IDENTITY_CLUSTERS_SQL),
    (upkeep.merge_duplicate_customers, us.MERGED_DUPLICATES_SQL),
    (upkeep.update_clean_customers, us.UPDATED_CUSTOMERS_SQL),
    (upkeep.erase_deleted_customers, us.ERASED_RECORDS_SQL),
    (upkeep.customer_history, us.CUSTOMER_PERIODS_SQL),
]

@pytest.fixture(scope="module")
def small(data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return root, duckdb_over(root)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small, query, sql):
    root, con = small
    assert_same(query(spark, root), con, sql)


@pytest.fixture(scope="module")
def odd(data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    return root, duckdb_over(root)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    root, con = odd
    assert_same(query(spark, root), con, sql)
