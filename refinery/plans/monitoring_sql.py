"""Reference SQL (DuckDB dialect) for the snapshot-monitoring queries, used by the tests."""

ATTEMPTS_PER_STATUS_SQL = """
SELECT dataset, kind, status, count(*) AS attempts FROM backup_log
GROUP BY dataset, kind, status ORDER BY dataset, kind, status"""

LAST_SUCCESS_SQL = """
SELECT dataset, kind, max(finished_at) AS last_finished_at FROM backup_log
WHERE status = 'SUCCEEDED' GROUP BY dataset, kind ORDER BY dataset, kind"""

ACTIVE_ALERTS_SQL = """
SELECT * FROM backup_alert WHERE status = 'ACTIVE' ORDER BY alert_id DESC"""

STATUS_COUNTS_SQL = """
SELECT count(*) AS total,
       CAST(sum(CASE WHEN status = 'SUCCEEDED' THEN 1 ELSE 0 END) AS BIGINT) AS succeeded,
       CAST(sum(CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END) AS BIGINT) AS failed
FROM backup_log"""

ATTEMPTS_NEWEST_FIRST_SQL = "SELECT * FROM backup_log ORDER BY log_id DESC"

ALERTS_NEWEST_FIRST_SQL = "SELECT * FROM backup_alert ORDER BY alert_id DESC"

CATALOG_LATEST_SQL = """
SELECT dataset,
       CASE type_code WHEN 'D' THEN 'FULL' WHEN 'I' THEN 'DIFFERENTIAL' WHEN 'L' THEN 'LOG'
            ELSE type_code END AS label,
       max(finished_at) AS last_finished_at
FROM backup_catalog WHERE dataset = 'musteri_db' GROUP BY 1, 2 ORDER BY label"""

ATTEMPTS_ROLLUP_SQL = """
SELECT dataset, kind, status,
       CAST(3 - (grouping(dataset) + grouping(kind) + grouping(status)) AS INTEGER) AS level,
       count(*) AS attempts
FROM backup_log GROUP BY ROLLUP (dataset, kind, status)"""

DAILY_SUCCESS_RATE_SQL = """
SELECT dataset, CAST(started_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CASE WHEN count(*) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED')) > 0
            THEN count(*) FILTER (WHERE status = 'SUCCEEDED')
                 / count(*) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED')) END AS success_rate
FROM backup_log GROUP BY 1, 2"""

STALENESS_SQL = """
WITH f AS (
  SELECT dataset, max(finished_at) AS last_full_at FROM backup_log
  WHERE status = 'SUCCEEDED' AND kind = 'FULL' AND finished_at <= TIMESTAMP '2026-06-01'
  GROUP BY dataset)
SELECT d.dataset, f.last_full_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-06-01') - epoch_us(f.last_full_at)) / 3600000000) AS BIGINT) AS hours_since,
       f.last_full_at IS NULL
       OR floor((epoch_us(TIMESTAMP '2026-06-01') - epoch_us(f.last_full_at)) / 3600000000) > 168 AS stale
FROM (SELECT DISTINCT dataset FROM backup_log) d LEFT JOIN f ON d.dataset = f.dataset"""

STUCK_ATTEMPTS_SQL = """
SELECT log_id, dataset, kind, started_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-06-01') - epoch_us(started_at)) / 3600000000) AS BIGINT) AS hours_running
FROM backup_log
WHERE status = 'STARTED' AND started_at < TIMESTAMP '2026-06-01' - INTERVAL 24 HOUR"""

_DURATIONS = """
WITH d AS (
  SELECT log_id, dataset, kind,
         (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS duration_s
  FROM backup_log
  WHERE status = 'SUCCEEDED' AND finished_at IS NOT NULL AND finished_at >= started_at)
"""

DURATION_STATS_SQL = _DURATIONS + """
SELECT dataset, kind, count(*) AS attempts, avg(duration_s) AS mean_s,
       quantile_cont(duration_s, 0.5) AS p50_s, quantile_cont(duration_s, 0.95) AS p95_s,
       min(duration_s) AS min_s, max(duration_s) AS max_s
FROM d GROUP BY dataset, kind"""

DURATION_ANOMALIES_SQL = _DURATIONS + """
, s AS (SELECT dataset, kind, count(*) AS n, avg(duration_s) AS mean,
               stddev_samp(duration_s) AS sd FROM d GROUP BY dataset, kind)
SELECT d.log_id, d.dataset, d.kind, d.duration_s, (d.duration_s - s.mean) / s.sd AS z_score
FROM d JOIN s USING (dataset, kind)
WHERE s.n >= 2 AND s.sd > 0 AND (d.duration_s - s.mean) / s.sd > 3"""

FAILURE_STREAKS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY started_at, log_id)
          - row_number() OVER (PARTITION BY dataset, status ORDER BY started_at, log_id) AS grp
  FROM backup_log WHERE status IN ('SUCCEEDED', 'FAILED')),
s AS (
  SELECT dataset, grp, count(*) AS len, min(started_at) AS first_at,
         arg_min(log_id, (started_at, log_id)) AS first_id,
         arg_max(log_id, (started_at, log_id)) AS last_id
  FROM r WHERE status = 'FAILED' GROUP BY dataset, grp),
b AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY len DESC, first_at, first_id) AS k
  FROM s)
SELECT d.dataset, coalesce(b.len, 0) AS longest_streak, b.first_id AS streak_first_log_id,
       b.last_id AS streak_last_log_id
FROM (SELECT DISTINCT dataset FROM backup_log) d LEFT JOIN b ON d.dataset = b.dataset AND b.k = 1"""

ALERT_RECONCILIATION_SQL = """
WITH a AS (SELECT log_id, count(*) AS alerts FROM backup_alert WHERE log_id IS NOT NULL
           GROUP BY log_id),
f AS (SELECT log_id FROM backup_log WHERE status = 'FAILED')
SELECT log_id, 'missing_alert' AS issue, CAST(0 AS BIGINT) AS alerts FROM f
WHERE log_id NOT IN (SELECT log_id FROM a)
UNION ALL SELECT log_id, 'duplicate_alert', alerts FROM a WHERE alerts >= 2
UNION ALL SELECT log_id, 'alert_without_failure', alerts FROM a
WHERE log_id NOT IN (SELECT log_id FROM f)"""

CATALOG_RECONCILIATION_SQL = """
WITH ok AS (SELECT log_id FROM backup_log WHERE status = 'SUCCEEDED'),
c AS (SELECT * FROM backup_catalog WHERE log_id IS NOT NULL)
SELECT log_id, 'missing_in_catalog' AS issue FROM ok WHERE log_id NOT IN (SELECT log_id FROM c)
UNION ALL SELECT DISTINCT log_id, 'unknown_attempt' FROM c WHERE log_id NOT IN (SELECT log_id FROM ok)
UNION ALL SELECT DISTINCT c.log_id, 'dataset_mismatch' FROM c JOIN backup_log l
  ON c.log_id = l.log_id WHERE c.dataset <> l.dataset"""

TOP_FAILURE_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY failures DESC, message NULLS LAST) AS INTEGER) AS rank,
       message, failures, datasets
FROM (SELECT message, count(*) AS failures, count(DISTINCT dataset) AS datasets
      FROM backup_log WHERE status = 'FAILED' GROUP BY message)
ORDER BY rank LIMIT 10"""

MONTHLY_VOLUME_SQL = """
SELECT dataset, CAST(date_trunc('month', finished_at) AS DATE) AS month, type_code,
       count(*) AS copies, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM backup_catalog GROUP BY 1, 2, 3"""

OVERLAPPING_ATTEMPTS_SQL = """
WITH i AS (SELECT dataset, log_id, started_at AS s,
                  coalesce(finished_at, TIMESTAMP '2026-06-01') AS e FROM backup_log)
SELECT a.dataset, a.log_id AS log_id_a, b.log_id AS log_id_b
FROM i a JOIN i b ON a.dataset = b.dataset AND a.log_id < b.log_id
WHERE a.e > a.s AND b.e > b.s AND a.s < b.e AND b.s < a.e"""

DIFF_WITHOUT_FULL_SQL = """
SELECT d.log_id, d.dataset, d.started_at FROM backup_log d
WHERE d.kind = 'DIFFERENTIAL' AND d.status = 'SUCCEEDED' AND NOT EXISTS (
  SELECT 1 FROM backup_log f WHERE f.dataset = d.dataset AND f.kind = 'FULL'
  AND f.status = 'SUCCEEDED' AND f.finished_at IS NOT NULL AND f.finished_at <= d.started_at)"""

RESTORE_POINTS_SQL = """
WITH ok AS (SELECT * FROM backup_log WHERE status = 'SUCCEEDED' AND finished_at IS NOT NULL
            AND finished_at <= TIMESTAMP '2026-06-01'),
f AS (SELECT dataset, arg_max(log_id, (finished_at, log_id)) AS full_log_id,
             max(finished_at) AS full_at FROM ok WHERE kind = 'FULL' GROUP BY dataset),
df AS (SELECT ok.dataset, arg_max(ok.log_id, (ok.finished_at, ok.log_id)) AS diff_log_id
       FROM ok JOIN f ON ok.dataset = f.dataset
       WHERE ok.kind = 'DIFFERENTIAL' AND ok.started_at > f.full_at GROUP BY ok.dataset)
SELECT d.dataset, f.full_log_id, df.diff_log_id
FROM (SELECT DISTINCT dataset FROM backup_log) d
LEFT JOIN f ON d.dataset = f.dataset LEFT JOIN df ON d.dataset = df.dataset"""

RUN_STATES_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
g AS (SELECT log_id, max(dataset) AS dataset, max(kind) AS kind, max(path) AS path,
             min(ts) FILTER (WHERE seq = 0) AS started_at, max(seq) AS top FROM e GROUP BY log_id)
SELECT g.log_id, g.dataset, g.kind, g.path,
       CASE WHEN g.top = 0 THEN 'STARTED' ELSE l.status END AS status, l.message,
       g.started_at, CASE WHEN g.top = 0 THEN NULL ELSE l.ts END AS finished_at
FROM g JOIN e l ON l.log_id = g.log_id AND l.seq = g.top"""

UPSERTED_LOG_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
g AS (SELECT log_id, max(dataset) AS dataset, max(kind) AS kind, max(path) AS path,
             min(ts) FILTER (WHERE seq = 0) AS started_at, max(seq) AS top FROM e GROUP BY log_id),
s AS (SELECT g.log_id, g.dataset, g.kind, g.path,
             CASE WHEN g.top = 0 THEN 'STARTED' ELSE l.status END AS status, l.message,
             g.started_at, CASE WHEN g.top = 0 THEN NULL ELSE l.ts END AS finished_at
      FROM g JOIN e l ON l.log_id = g.log_id AND l.seq = g.top)
SELECT coalesce(o.log_id, s.log_id) AS log_id,
       CASE WHEN o.log_id IS NOT NULL THEN o.dataset ELSE s.dataset END AS dataset,
       CASE WHEN o.log_id IS NOT NULL THEN o.kind ELSE s.kind END AS kind,
       CASE WHEN o.log_id IS NOT NULL THEN o.path ELSE s.path END AS path,
       CASE WHEN s.log_id IS NOT NULL THEN s.status ELSE o.status END AS status,
       CASE WHEN s.log_id IS NOT NULL THEN s.message ELSE o.message END AS message,
       CASE WHEN s.log_id IS NOT NULL THEN coalesce(s.started_at, o.started_at)
            ELSE o.started_at END AS started_at,
       CASE WHEN s.log_id IS NOT NULL THEN s.finished_at ELSE o.finished_at END AS finished_at
FROM backup_log o FULL OUTER JOIN s ON o.log_id = s.log_id"""

NEW_ALERTS_SQL = """
SELECT (SELECT coalesce(max(alert_id), 0) FROM backup_alert)
         + row_number() OVER (ORDER BY l.log_id) AS alert_id,
       l.log_id, l.dataset, 'BACKUP_FAILED' AS alert_type,
       CASE l.kind WHEN 'FULL' THEN 'Full' WHEN 'DIFFERENTIAL' THEN 'Differential'
                   WHEN 'COPY_ONLY' THEN 'Copy-only' ELSE l.kind END
         || ' snapshot failed: ' || coalesce(l.message, 'unknown error') AS description,
       l.finished_at AS raised_at, 'ACTIVE' AS status
FROM backup_log l
WHERE l.status = 'FAILED'
  AND l.log_id NOT IN (SELECT log_id FROM backup_alert WHERE log_id IS NOT NULL)"""

FAILURE_WINDOWS_SQL = """
SELECT dataset, date_trunc('hour', ts) AS window_start, count(DISTINCT log_id) AS failures
FROM run_events WHERE status = 'FAILED' GROUP BY 1, 2"""

OVERDUE_ATTEMPTS_SQL = """
SELECT log_id, any_value(dataset) AS dataset, any_value(kind) AS kind, any_value(path) AS path, min(ts) AS started_at,
       min(ts) + INTERVAL 24 HOURS AS overdue_at
FROM run_events GROUP BY log_id
HAVING max(seq) = 0 AND min(ts) + INTERVAL 24 HOURS < (SELECT max(ts) FROM run_events)"""

STREAMED_ALERTS_SQL = """
WITH f AS (SELECT log_id, arg_min(dataset, ts) AS dataset, arg_min(kind, ts) AS kind,
                  arg_min(message, ts) AS message, min(ts) AS ts
           FROM run_events WHERE status = 'FAILED' GROUP BY log_id)
SELECT row_number() OVER (ORDER BY log_id) AS alert_id, log_id, dataset,
       'BACKUP_FAILED' AS alert_type,
       CASE kind WHEN 'FULL' THEN 'Full' WHEN 'DIFFERENTIAL' THEN 'Differential'
                 WHEN 'COPY_ONLY' THEN 'Copy-only' ELSE kind END
         || ' snapshot failed: ' || coalesce(message, 'unknown error') AS description,
       ts AS raised_at, 'ACTIVE' AS status
FROM f"""

FULL_COPY_GAPS_SQL = """
WITH f AS (
  SELECT dataset, log_id, finished_at,
         lead(log_id) OVER (PARTITION BY dataset ORDER BY finished_at, log_id) AS next_log_id,
         lead(finished_at) OVER (PARTITION BY dataset ORDER BY finished_at, log_id) AS next_at
  FROM backup_log
  WHERE status = 'SUCCEEDED' AND kind = 'FULL' AND finished_at IS NOT NULL),
g AS (
  SELECT dataset, log_id, next_log_id,
         (epoch_us(next_at) - epoch_us(finished_at)) / 3600000000.0 AS gap_hours
  FROM f WHERE next_log_id IS NOT NULL),
w AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY gap_hours DESC, log_id) AS k
  FROM g)
SELECT c.dataset, c.full_copies, w.gap_hours AS max_gap_hours, w.log_id AS gap_from_log_id,
       w.next_log_id AS gap_to_log_id
FROM (SELECT dataset, count(*) AS full_copies FROM f GROUP BY dataset) c
LEFT JOIN w ON c.dataset = w.dataset AND w.k = 1"""

SNAPSHOT_RETENTION_SQL = """
WITH ok AS (SELECT * FROM backup_log WHERE status = 'SUCCEEDED' AND kind IN ('FULL', 'DIFFERENTIAL')),
moments AS (
  SELECT dataset, finished_at AS t FROM ok
  WHERE finished_at BETWEEN TIMESTAMP '2026-05-02' AND TIMESTAMP '2026-06-01'
  UNION SELECT dataset, TIMESTAMP '2026-05-02' FROM ok),
fulls AS (
  SELECT m.dataset, m.t, f.log_id, f.finished_at
  FROM moments m JOIN ok f ON f.dataset = m.dataset AND f.kind = 'FULL' AND f.finished_at <= m.t
  QUALIFY row_number() OVER (PARTITION BY m.dataset, m.t ORDER BY f.finished_at DESC, f.log_id DESC) = 1),
diffs AS (
  SELECT d.log_id
  FROM fulls f JOIN ok d ON d.dataset = f.dataset AND d.kind = 'DIFFERENTIAL' AND d.finished_at <= f.t
                         AND d.started_at > f.finished_at
  QUALIFY row_number() OVER (PARTITION BY f.dataset, f.t ORDER BY d.finished_at DESC, d.log_id DESC) = 1)
SELECT log_id, dataset, kind,
       log_id IN (SELECT log_id FROM fulls UNION SELECT log_id FROM diffs)
       OR coalesce(finished_at > TIMESTAMP '2026-06-01', false) AS keep,
       (SELECT CAST(sum(size_bytes) AS BIGINT) FROM backup_catalog c WHERE c.log_id = ok.log_id) AS size_bytes
FROM ok"""

# Each running attempt beside every length at which others ended within the hour after its own.
FINISH_ODDS_SQL = """
WITH ended AS (
  SELECT dataset, kind, epoch_us(finished_at) - epoch_us(started_at) AS len FROM backup_log
  WHERE status IN ('SUCCEEDED', 'FAILED') AND finished_at >= started_at
), running AS (
  SELECT log_id, dataset, kind, epoch_us(TIMESTAMP '2026-06-01') - epoch_us(started_at) AS len FROM backup_log
  WHERE status = 'STARTED' AND started_at <= TIMESTAMP '2026-06-01'
), lengths AS (
  SELECT dataset, kind, len, sum(done) AS e,
         sum(count(*)) OVER (PARTITION BY dataset, kind ORDER BY len DESC) AS r
  FROM (SELECT *, 1 AS done FROM ended UNION ALL SELECT dataset, kind, len, 0 FROM running)
  GROUP BY dataset, kind, len
)
SELECT log_id, dataset, kind, CAST(len AS DOUBLE) / 1000000 AS running_s, 1 - coalesce((
  SELECT product(1 - e / r) FROM lengths b
  WHERE a.dataset IS NOT DISTINCT FROM b.dataset AND a.kind IS NOT DISTINCT FROM b.kind
    AND b.e > 0 AND b.len > a.len AND b.len <= a.len + 3600000000), 1) AS finish_chance
FROM running a"""
