"""Reference SQL (DuckDB dialect) for the clustering query, used by the tests."""

from refinery.plans.cleansing_sql import JUDGED_CTE

# Connected components by a recursive walk over star edges (each record to the smallest record
# sharing its e-mail or valid phone, and back); the cluster is the smallest label reached.
IDENTITY_CLUSTERS_SQL = JUDGED_CTE.replace("WITH prepared AS", "WITH RECURSIVE prepared AS",
                                           1) + """
, pairs AS (
  SELECT raw_id, 'e:' || email AS key FROM staged WHERE email IS NOT NULL
  UNION ALL
  SELECT raw_id, 'p:' || phone FROM staged WHERE regexp_full_match(phone, '[0-9]{11}')
), hubs AS (SELECT key, min(raw_id) AS hub FROM pairs GROUP BY key),
edges AS (
  SELECT p.raw_id AS a, h.hub AS b FROM pairs p JOIN hubs h USING (key)
  UNION SELECT h.hub, p.raw_id FROM pairs p JOIN hubs h USING (key)
), walk(node, label) AS (
  SELECT raw_id, raw_id FROM customer_raw
  UNION
  SELECT e.b, w.label FROM walk w JOIN edges e ON e.a = w.node
)
SELECT node AS raw_id, min(label) AS cluster_id FROM walk GROUP BY node"""
