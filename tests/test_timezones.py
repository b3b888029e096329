"""Zone-less timestamps give the same answers whatever the session time zone."""

import os

import pytest

from refinery.plans import cleansing, cleansing_sql as cs, monitoring, monitoring_sql as ms
from refinery.plans import streams
from tests.oracle import assert_same, duckdb_over

CASES = [
    (monitoring.backup_duration_stats, ms.DURATION_STATS_SQL),
    (monitoring.stuck_attempts, ms.STUCK_ATTEMPTS_SQL),
    (monitoring.backup_staleness, ms.STALENESS_SQL),
    (monitoring.overlapping_attempts, ms.OVERLAPPING_ATTEMPTS_SQL),
    (monitoring.restore_point_chain, ms.RESTORE_POINTS_SQL),
    (monitoring.failure_streaks, ms.FAILURE_STREAKS_SQL),
    (cleansing.etl_load_latency, cs.LOAD_LATENCY_SQL),
    (cleansing.daily_quality_trend, cs.DAILY_REJECT_SHARE_SQL),
    (cleansing.load_new_customers, cs.LOADED_CUSTOMERS_SQL),
    (streams.stream_failure_windows, ms.FAILURE_WINDOWS_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_same_rows_in_other_session_zones(spark, data_dir, zone, query, sql):
    root = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert_same(query(spark, root), duckdb_over(root), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
