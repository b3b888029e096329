"""Reference SQL (DuckDB dialect) for merged, updated and erased customers, used by the tests."""

from refinery.plans.cleansing_sql import JUDGED_CTE

_FITS = """NOT coalesce(length(first_name) > 50 OR length(last_name) > 50 OR length(city) > 50
                        OR length(email) > 100, false)"""

MERGED_DUPLICATES_SQL = JUDGED_CTE + f"""
, c AS (
  SELECT email, count(*) AS candidates, count(DISTINCT phone) = 1 AS agree,
         arg_max(first_name, raw_id) AS first_name,
         coalesce(arg_max(last_name, raw_id) FILTER (WHERE last_name <> 'Bilinmiyor'), 'Bilinmiyor') AS last_name,
         min(phone) AS phone,
         coalesce(arg_max(birth_date, raw_id) FILTER (WHERE birth_date <> DATE '1900-01-01'),
                  DATE '1900-01-01') AS birth_date,
         arg_max(city, raw_id) FILTER (WHERE city <> '') AS city, max(raw_id) AS source_raw_id
  FROM judged WHERE reason = 'email_duplicate' AND {_FITS}
    AND email NOT IN (SELECT email FROM customer_clean)
  GROUP BY email)
SELECT email, candidates, 'merged' AS state,
       (SELECT max(customer_id) FROM clean_after) + row_number() OVER (ORDER BY source_raw_id) AS customer_id,
       first_name, last_name, phone, birth_date, city, source_raw_id
FROM c WHERE agree
UNION ALL SELECT email, candidates, 'conflict', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM c WHERE NOT agree"""

UPDATED_CUSTOMERS_SQL = JUDGED_CTE + f"""
, u AS (SELECT * FROM judged WHERE (reason IS NULL OR reason = 'email_duplicate') AND {_FITS}
        QUALIFY row_number() OVER (PARTITION BY email ORDER BY raw_id DESC) = 1)
SELECT c.customer_id, coalesce(u.first_name, c.first_name) AS first_name,
       coalesce(nullif(u.last_name, 'Bilinmiyor'), c.last_name) AS last_name, c.email,
       coalesce(u.phone, c.phone) AS phone,
       coalesce(nullif(u.birth_date, DATE '1900-01-01'), c.birth_date) AS birth_date,
       coalesce(nullif(u.city, ''), c.city) AS city, coalesce(u.raw_id, c.source_raw_id) AS source_raw_id,
       c.inserted_at
FROM customer_clean c LEFT JOIN u ON u.email = c.email AND u.raw_id > c.source_raw_id"""

ERASED_RECORDS_SQL = JUDGED_CTE + """
, gone AS (SELECT * FROM clean_at_full WHERE customer_id NOT IN (SELECT customer_id FROM customer_clean)
           AND email NOT IN (SELECT email FROM customer_clean))
SELECT 'clean_at_full' AS table_name, customer_id AS record_id FROM gone
UNION ALL
SELECT 'customer_raw', raw_id FROM staged
WHERE coalesce(email IN (SELECT email FROM gone), false)
   OR (raw_id IN (SELECT source_raw_id FROM gone)
       AND NOT coalesce(email IN (SELECT email FROM customer_clean), false))"""

CUSTOMER_PERIODS_SQL = JUDGED_CTE + f"""
, valid AS (
  SELECT * FROM judged WHERE (reason IS NULL OR reason = 'email_duplicate') AND {_FITS} AND ingested_at IS NOT NULL
), sent AS (
  SELECT c.customer_id, j.ingested_at AS valid_from, j.first_name, j.last_name, j.phone, j.birth_date, j.city
  FROM valid j JOIN customer_clean c ON c.email = j.email
  QUALIFY row_number() OVER (PARTITION BY c.customer_id, j.ingested_at ORDER BY j.raw_id DESC) = 1
), held AS (
  SELECT customer_id, valid_from, first_name,
    coalesce(last_value(nullif(last_name, 'Bilinmiyor') IGNORE NULLS) OVER w, 'Bilinmiyor') AS last_name, phone,
    coalesce(last_value(nullif(birth_date, DATE '1900-01-01') IGNORE NULLS) OVER w, DATE '1900-01-01') AS birth_date,
    coalesce(last_value(nullif(city, '') IGNORE NULLS) OVER w, first_value(city) OVER w) AS city
  FROM sent WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from ROWS UNBOUNDED PRECEDING)
), changed AS (
  SELECT * FROM held WINDOW o AS (PARTITION BY customer_id ORDER BY valid_from)
  QUALIFY row_number() OVER o = 1 OR first_name <> lag(first_name) OVER o OR last_name <> lag(last_name) OVER o
    OR phone <> lag(phone) OVER o OR birth_date <> lag(birth_date) OVER o OR city IS DISTINCT FROM lag(city) OVER o
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       first_name, last_name, phone, birth_date, city FROM changed
UNION ALL
SELECT customer_id, inserted_at, NULL, first_name, last_name, phone, birth_date, city FROM customer_clean
WHERE customer_id NOT IN (SELECT customer_id FROM sent)"""
