"""Reference SQL (DuckDB dialect) for the discovery queries, used by the tests."""

from refinery.plans.cleansing_sql import JUDGED_CTE

# Every combination counted by a cube; one that holds a smaller qualifying combination is left out.
REJECT_DRIVERS_SQL = JUDGED_CTE + """
, described AS (
  SELECT CASE WHEN contains(j.email, '@') THEN split_part(j.email, '@', -1) END AS domain, j.city,
         translate(r.phone, '0123456789', '9999999999') AS phone_shape, CAST(r.ingested_at AS DATE) AS day, j.reason
  FROM judged j JOIN customer_raw r USING (raw_id)
), cubed AS (
  SELECT 15 - grouping(domain, city, phone_shape, day) AS fixed, domain, city, phone_shape, day,
         count(*) AS n, count(reason) AS bad
  FROM described GROUP BY CUBE (domain, city, phone_shape, day)
), whole AS (SELECT n AS all_n, bad AS all_bad FROM cubed WHERE fixed = 0),
found AS (
  SELECT cubed.* FROM cubed, whole
  WHERE fixed > 0 AND n >= 50 AND n * 1000 >= all_n AND 2 * bad * all_n >= 3 * all_bad * n
)
SELECT concat_ws(',', CASE WHEN fixed & 8 > 0 THEN 'domain' END, CASE WHEN fixed & 4 > 0 THEN 'city' END,
                 CASE WHEN fixed & 2 > 0 THEN 'phone_shape' END, CASE WHEN fixed & 1 > 0 THEN 'day' END) AS fields,
       domain, city, phone_shape, day, n AS rows, bad AS rejected, bad / n AS reject_rate
FROM found f WHERE NOT EXISTS (
  SELECT 1 FROM found g WHERE g.fixed < f.fixed AND g.fixed & f.fixed = g.fixed
    AND (g.fixed & 8 = 0 OR g.domain IS NOT DISTINCT FROM f.domain) AND (g.fixed & 4 = 0 OR g.city IS NOT DISTINCT FROM f.city)
    AND (g.fixed & 2 = 0 OR g.phone_shape IS NOT DISTINCT FROM f.phone_shape) AND (g.fixed & 1 = 0 OR g.day IS NOT DISTINCT FROM f.day))"""
