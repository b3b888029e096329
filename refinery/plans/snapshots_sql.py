"""Reference SQL (DuckDB dialect) for the snapshot queries, used by the tests."""

COPIED_ROW_COUNTS_SQL = """
SELECT 'customer_raw' AS table_name, count(*) AS row_count FROM customer_raw
UNION ALL SELECT 'customer_clean', count(*) FROM customer_clean
UNION ALL SELECT 'etl_log', count(*) FROM etl_log"""

CHANGED_CUSTOMERS_SQL = """
SELECT CASE WHEN b.customer_id IS NULL THEN 'I' WHEN c.customer_id IS NULL THEN 'D' ELSE 'U' END AS op,
       coalesce(c.customer_id, b.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN b.first_name ELSE c.first_name END AS first_name,
       CASE WHEN c.customer_id IS NULL THEN b.last_name ELSE c.last_name END AS last_name,
       CASE WHEN c.customer_id IS NULL THEN b.email ELSE c.email END AS email,
       CASE WHEN c.customer_id IS NULL THEN b.phone ELSE c.phone END AS phone,
       CASE WHEN c.customer_id IS NULL THEN b.birth_date ELSE c.birth_date END AS birth_date,
       CASE WHEN c.customer_id IS NULL THEN b.city ELSE c.city END AS city,
       CASE WHEN c.customer_id IS NULL THEN b.source_raw_id ELSE c.source_raw_id END AS source_raw_id,
       CASE WHEN c.customer_id IS NULL THEN b.inserted_at ELSE c.inserted_at END AS inserted_at
FROM clean_at_full b FULL OUTER JOIN customer_clean c ON b.customer_id = c.customer_id
WHERE b.customer_id IS NULL OR c.customer_id IS NULL
   OR b.first_name IS DISTINCT FROM c.first_name OR b.last_name IS DISTINCT FROM c.last_name
   OR b.email IS DISTINCT FROM c.email OR b.phone IS DISTINCT FROM c.phone
   OR b.birth_date IS DISTINCT FROM c.birth_date OR b.city IS DISTINCT FROM c.city
   OR b.source_raw_id IS DISTINCT FROM c.source_raw_id
   OR b.inserted_at IS DISTINCT FROM c.inserted_at"""

CHANGED_ROWS_MULTISET_SQL = """
WITH w AS (SELECT *, 1 AS w FROM customer_clean UNION ALL SELECT *, -1 FROM clean_at_full),
d AS (SELECT customer_id, first_name, last_name, email, phone, birth_date, city,
             source_raw_id, inserted_at, sum(w) AS d
      FROM w GROUP BY ALL)
SELECT CASE WHEN d > 0 THEN 'I' ELSE 'D' END AS op, CAST(abs(d) AS BIGINT) AS copies,
       customer_id, first_name, last_name, email, phone, birth_date, city, source_raw_id,
       inserted_at
FROM d WHERE d <> 0"""

RESTORED_CLEAN_SQL = "SELECT * FROM customer_clean"
