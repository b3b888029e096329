"""Reference SQL (DuckDB dialect) for the cleansing queries, used by the tests as an oracle.

Each constant is a complete query over views named like the stored tables (``customer_raw``,
``customer_clean``, ``etl_log``). The SQL states the rules independently of the Spark code.
"""

# Staging rows and their reasons, shared by the queries below.
JUDGED_CTE = r"""
WITH prepared AS (
  SELECT *, regexp_replace(coalesce(phone, ''), '[()\-. ]', '', 'g') AS phone0,
         trim(birth_date, ' ') AS bd
  FROM customer_raw
), staged AS (
  SELECT raw_id, ingested_at,
    nullif(trim(first_name, ' '), '') AS first_name,
    coalesce(nullif(trim(last_name, ' '), ''), 'Bilinmiyor') AS last_name,
    lower(replace(nullif(trim(email, ' '), ''), 'İ', 'i')) AS email,
    CASE WHEN regexp_full_match(phone0, '[0-9]{10}') THEN '0' || phone0 ELSE phone0 END AS phone,
    regexp_full_match(phone0, '[0-9]{10}') AS phone_padded,
    CASE WHEN bd IS NULL THEN NULL
         WHEN bd = '' THEN DATE '1900-01-01'
         ELSE coalesce(
           CASE WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
                THEN try_strptime(regexp_extract(bd, '^([0-9]{4})-', 1) || '-'
                     || lpad(regexp_extract(bd, '^[0-9]{4}-([0-9]{1,2})-', 1), 2, '0') || '-'
                     || lpad(regexp_extract(bd, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), 2, '0'),
                     '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(bd, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                THEN try_strptime(regexp_extract(bd, '([0-9]{4})$', 1) || '-'
                     || lpad(regexp_extract(bd, '\.([0-9]{1,2})\.', 1), 2, '0') || '-'
                     || lpad(regexp_extract(bd, '^([0-9]{1,2})\.', 1), 2, '0'),
                     '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(bd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(regexp_extract(bd, '([0-9]{4})$', 1) || '-'
                     || lpad(regexp_extract(bd, '/([0-9]{1,2})/', 1), 2, '0') || '-'
                     || lpad(regexp_extract(bd, '^([0-9]{1,2})/', 1), 2, '0'),
                     '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(bd, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                THEN try_strptime(regexp_extract(bd, '^([0-9]{4})/', 1) || '-'
                     || lpad(regexp_extract(bd, '/([0-9]{1,2})/', 1), 2, '0') || '-'
                     || lpad(regexp_extract(bd, '/([0-9]{1,2})$', 1), 2, '0'),
                     '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(bd, '[0-9]{8}')
                THEN try_strptime(substr(bd, 1, 4) || '-' || substr(bd, 5, 2) || '-'
                     || substr(bd, 7, 2), '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(bd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(regexp_extract(bd, '([0-9]{4})$', 1) || '-'
                     || lpad(regexp_extract(bd, '^([0-9]{1,2})/', 1), 2, '0') || '-'
                     || lpad(regexp_extract(bd, '/([0-9]{1,2})/', 1), 2, '0'),
                     '%Y-%m-%d')::DATE END)
    END AS birth_date,
    CASE upper(translate(trim(city, ' '), 'İıi', 'III'))
      WHEN 'ANKARA' THEN 'Ankara' WHEN 'ISTANBUL' THEN 'İstanbul' WHEN 'IZMIR' THEN 'İzmir'
      WHEN 'BURSA' THEN 'Bursa' WHEN 'ANTALYA' THEN 'Antalya' WHEN 'ADANA' THEN 'Adana'
      WHEN 'KONYA' THEN 'Konya' WHEN 'MERSIN' THEN 'Mersin'
      ELSE trim(city, ' ') END AS city
  FROM prepared
), counted AS (
  SELECT *, CASE WHEN email IS NULL THEN NULL
                 ELSE count(*) OVER (PARTITION BY email) END AS copies
  FROM staged
), judged AS (
  SELECT *,
    CASE WHEN first_name IS NULL THEN 'name_missing'
         WHEN email IS NULL THEN 'email_missing'
         WHEN NOT (email LIKE '%_@_%._%') THEN 'email_invalid'
         WHEN phone = '' THEN 'phone_missing'
         WHEN regexp_matches(phone, '[^0-9]') THEN 'phone_not_numeric'
         WHEN length(phone) <> 11 THEN 'phone_bad_length'
         WHEN birth_date IS NULL THEN 'birth_date_invalid'
         WHEN copies > 1 THEN 'email_duplicate' END AS reason
  FROM counted
), new_rows AS (
  SELECT j.*, (SELECT coalesce(max(customer_id), 0) FROM customer_clean)
              + row_number() OVER (ORDER BY raw_id) AS customer_id
  FROM judged j
  WHERE reason IS NULL AND email NOT IN (SELECT email FROM customer_clean)
    AND NOT coalesce(greatest(length(first_name), length(last_name), length(city)) > 50
                     OR length(email) > 100, false)
), clean_after AS (
  SELECT customer_id, first_name, last_name, email, phone, birth_date, city, source_raw_id,
         inserted_at FROM customer_clean
  UNION ALL
  SELECT customer_id, first_name, last_name, email, phone, birth_date, city,
         raw_id AS source_raw_id, TIMESTAMP '2026-07-01 00:00:00' AS inserted_at FROM new_rows
), rejects AS (
  SELECT row_number() OVER (ORDER BY r.raw_id) AS reject_id, r.raw_id, r.first_name,
         r.last_name, r.email, r.phone, r.birth_date, r.city, j.reason,
         TIMESTAMP '2026-07-01 00:00:00' AS rejected_at
  FROM customer_raw r JOIN judged j ON r.raw_id = j.raw_id
  WHERE j.reason IS NOT NULL
)
"""

NORMALIZED_EMAILS_SQL = JUDGED_CTE + "SELECT raw_id, email FROM staged"

STANDARDIZED_PHONES_SQL = JUDGED_CTE + "SELECT raw_id, phone, phone_padded AS padded FROM staged"

PARSED_BIRTH_DATES_SQL = JUDGED_CTE + "SELECT raw_id, birth_date FROM staged"

CANONICAL_CITIES_SQL = JUDGED_CTE + "SELECT raw_id, city FROM staged"

CLEANED_NAMES_SQL = JUDGED_CTE + "SELECT raw_id, first_name, last_name FROM staged"

STAGING_ROWS_SQL = JUDGED_CTE + """
SELECT raw_id, first_name, last_name, email, phone, birth_date, city, phone_padded FROM staged"""

REASONS_SQL = JUDGED_CTE + "SELECT raw_id, reason FROM judged"

VALIDITY_FLAGS_SQL = JUDGED_CTE + """
SELECT raw_id,
  first_name IS NULL AS name_missing,
  email IS NULL AS email_missing,
  coalesce(email IS NOT NULL AND NOT (email LIKE '%_@_%._%'), false) AS email_invalid,
  phone = '' AS phone_missing,
  regexp_matches(phone, '[^0-9]') AS phone_not_numeric,
  length(phone) <> 11 AS phone_bad_length,
  birth_date IS NULL AS date_invalid,
  coalesce(email IS NOT NULL AND copies > 1, false) AS email_duplicate
FROM judged"""

DUPLICATE_EMAILS_SQL = JUDGED_CTE + """
SELECT email, count(*) AS occurrences FROM staged WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1"""

DUPLICATE_ROW_FLAGS_SQL = JUDGED_CTE + """
SELECT raw_id, email, coalesce(copies > 1, false) AS is_duplicate, copies FROM counted"""

QUARANTINED_ROWS_SQL = JUDGED_CTE + "SELECT * FROM rejects"

REJECTS_PER_REASON_SQL = JUDGED_CTE + """
SELECT reason, count(*) AS rejects FROM judged WHERE reason IS NOT NULL GROUP BY reason
ORDER BY rejects DESC, reason"""

EMAIL_ISSUES_SQL = JUDGED_CTE + """
SELECT count(*) AS email_issues FROM staged
WHERE email IS NULL OR NOT (email LIKE '%_@_%._%')"""

PHONE_ISSUES_SQL = JUDGED_CTE + """
SELECT count(*) AS phone_issues FROM staged
WHERE phone IS NULL OR regexp_matches(phone, '[^0-9]') OR length(phone) <> 11"""

DATE_ISSUES_SQL = JUDGED_CTE + """
SELECT count(*) AS date_issues FROM staged WHERE birth_date IS NULL"""

REJECTS_BY_CITY_AND_REASON_SQL = JUDGED_CTE + """
SELECT city, reason, count(*) AS rejects FROM judged WHERE reason IS NOT NULL
GROUP BY city, reason"""

DAILY_REJECT_SHARE_SQL = JUDGED_CTE + """
SELECT CAST(ingested_at AS DATE) AS day, count(*) AS raw_rows,
       count(reason) AS rejected, count(reason) / count(*) AS reject_rate
FROM judged GROUP BY 1"""

DUPLICATE_EMAIL_GROUPS_SQL = JUDGED_CTE + """
SELECT email, count(*) AS occurrences, min(raw_id) AS first_raw_id, max(raw_id) AS last_raw_id,
       count(DISTINCT first_name) AS first_names, count(DISTINCT phone) AS phones
FROM staged WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""

TOP_DUPLICATE_EMAILS_SQL = JUDGED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, email) AS INTEGER) AS rank,
       email, occurrences
FROM (SELECT email, count(*) AS occurrences FROM staged WHERE email IS NOT NULL
      GROUP BY email HAVING count(*) > 1)
ORDER BY occurrences DESC, email LIMIT 20"""

EMAIL_DOMAIN_QUALITY_SQL = JUDGED_CTE + """
SELECT CASE WHEN strpos(email, '@') > 0 THEN regexp_extract(email, '@([^@]*)$', 1) END AS domain,
       count(*) AS rows,
       count(*) FILTER (WHERE NOT (email LIKE '%_@_%._%')) AS invalid,
       count(reason) AS rejected
FROM judged WHERE email IS NOT NULL GROUP BY 1"""

PHONE_SHAPES_SQL = JUDGED_CTE + """
SELECT translate(r.phone, '0123456789', '9999999999') AS shape, count(*) AS rows,
       count(*) FILTER (WHERE regexp_full_match(s.phone, '[0-9]{11}')) AS valid_after_standardising
FROM customer_raw r JOIN staged s ON r.raw_id = s.raw_id GROUP BY 1"""

BIRTH_DATE_SHAPES_SQL = r"""
WITH t AS (SELECT trim(birth_date, ' ') AS bd FROM customer_raw),
named AS (
  SELECT CASE
    WHEN bd IS NULL THEN 'null'
    WHEN bd = '' THEN 'blank'
    WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         AND try_strptime(regexp_extract(bd, '^([0-9]{4})', 1) || '-'
             || lpad(regexp_extract(bd, '^[0-9]{4}-([0-9]{1,2})', 1), 2, '0') || '-'
             || lpad(regexp_extract(bd, '-([0-9]{1,2})$', 1), 2, '0'), '%Y-%m-%d') IS NOT NULL
      THEN 'y-M-d'
    WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         AND try_strptime(regexp_extract(bd, '^([0-9]{4})', 1) || '-'
             || lpad(regexp_extract(bd, '^[0-9]{4}-([0-9]{1,2})', 1), 2, '0') || '-'
             || lpad(regexp_extract(bd, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), 2, '0'),
             '%Y-%m-%d') IS NOT NULL
      THEN 'y-M-d H:m:s'
    WHEN regexp_full_match(bd, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
         AND try_strptime(regexp_extract(bd, '([0-9]{4})$', 1) || '-'
             || lpad(regexp_extract(bd, '\.([0-9]{1,2})\.', 1), 2, '0') || '-'
             || lpad(regexp_extract(bd, '^([0-9]{1,2})', 1), 2, '0'), '%Y-%m-%d') IS NOT NULL
      THEN 'd.M.y'
    WHEN regexp_full_match(bd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         AND try_strptime(regexp_extract(bd, '([0-9]{4})$', 1) || '-'
             || lpad(regexp_extract(bd, '/([0-9]{1,2})/', 1), 2, '0') || '-'
             || lpad(regexp_extract(bd, '^([0-9]{1,2})', 1), 2, '0'), '%Y-%m-%d') IS NOT NULL
      THEN 'd/M/y'
    WHEN regexp_full_match(bd, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
         AND try_strptime(regexp_extract(bd, '^([0-9]{4})', 1) || '-'
             || lpad(regexp_extract(bd, '/([0-9]{1,2})/', 1), 2, '0') || '-'
             || lpad(regexp_extract(bd, '/([0-9]{1,2})$', 1), 2, '0'), '%Y-%m-%d') IS NOT NULL
      THEN 'y/M/d'
    WHEN regexp_full_match(bd, '[0-9]{8}')
         AND try_strptime(substr(bd, 1, 4) || '-' || substr(bd, 5, 2) || '-' || substr(bd, 7, 2),
             '%Y-%m-%d') IS NOT NULL
      THEN 'yyyyMMdd'
    WHEN regexp_full_match(bd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         AND try_strptime(regexp_extract(bd, '([0-9]{4})$', 1) || '-'
             || lpad(regexp_extract(bd, '^([0-9]{1,2})', 1), 2, '0') || '-'
             || lpad(regexp_extract(bd, '/([0-9]{1,2})/', 1), 2, '0'), '%Y-%m-%d') IS NOT NULL
      THEN 'M/d/y'
    ELSE 'invalid' END AS format
  FROM t)
SELECT format, count(*) AS rows FROM named GROUP BY format"""

EXACT_REPEATS_SQL = """
SELECT min(raw_id) AS first_raw_id, max(raw_id) AS last_raw_id, count(*) AS copies
FROM customer_raw GROUP BY first_name, last_name, email, phone, birth_date, city
HAVING count(*) >= 2"""

AGE_BANDS_SQL = """
SELECT CASE WHEN birth_date IS NULL THEN NULL ELSE CAST(floor((
         year(DATE '2026-07-01') - year(birth_date)
         - CASE WHEN month(birth_date) > 7 OR (month(birth_date) = 7 AND day(birth_date) > 1)
                THEN 1 ELSE 0 END) / 10) * 10 AS INTEGER) END AS band,
       count(*) AS customers
FROM customer_clean GROUP BY 1"""

LOAD_LATENCY_SQL = """
SELECT CAST(date_trunc('month', c.inserted_at) AS DATE) AS month, count(*) AS customers,
       avg(epoch_us(c.inserted_at) - epoch_us(r.ingested_at)) / 3600000000.0 AS mean_hours,
       max(epoch_us(c.inserted_at) - epoch_us(r.ingested_at)) / 3600000000.0 AS max_hours
FROM customer_clean c JOIN customer_raw r ON r.raw_id = c.source_raw_id
WHERE c.inserted_at IS NOT NULL AND r.ingested_at IS NOT NULL
GROUP BY 1"""

STEP_LOG_ROWS_SQL = "SELECT * FROM etl_log ORDER BY log_id"

RUN_HISTORY_SQL = """
WITH tagged AS (
  SELECT *, max(CASE WHEN step = 'start' THEN log_id END)
            OVER (ORDER BY log_id ROWS UNBOUNDED PRECEDING) AS run_log_id
  FROM etl_log)
SELECT run_log_id,
       max(CASE WHEN log_id = run_log_id THEN logged_at END) AS started_at,
       max(logged_at) AS ended_at,
       CASE WHEN bool_or(step = 'error') THEN 'error'
            WHEN bool_or(step = 'finish') THEN 'finished' ELSE 'incomplete' END AS outcome,
       max(CASE WHEN step = 'load_staging' THEN row_count END) AS raw_rows,
       max(CASE WHEN step = 'load_reject' THEN row_count END) AS rejected,
       max(CASE WHEN step = 'load_clean' THEN row_count END) AS loaded
FROM tagged WHERE run_log_id IS NOT NULL GROUP BY run_log_id"""

CLEAN_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'customer_id_not_null' AS constraint_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customer_clean
UNION ALL SELECT 'customer_id_unique', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM customer_clean WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'first_name_not_null', count(*) FILTER (WHERE first_name IS NULL) FROM customer_clean
UNION ALL SELECT 'last_name_not_null', count(*) FILTER (WHERE last_name IS NULL) FROM customer_clean
UNION ALL SELECT 'email_not_null', count(*) FILTER (WHERE email IS NULL) FROM customer_clean
UNION ALL SELECT 'phone_not_null', count(*) FILTER (WHERE phone IS NULL) FROM customer_clean
UNION ALL SELECT 'source_raw_id_not_null', count(*) FILTER (WHERE source_raw_id IS NULL) FROM customer_clean
UNION ALL SELECT 'email_unique', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM customer_clean WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'first_name_width_50', count(*) FILTER (WHERE length(first_name) > 50) FROM customer_clean
UNION ALL SELECT 'last_name_width_50', count(*) FILTER (WHERE length(last_name) > 50) FROM customer_clean
UNION ALL SELECT 'email_width_100', count(*) FILTER (WHERE length(email) > 100) FROM customer_clean
UNION ALL SELECT 'city_width_50', count(*) FILTER (WHERE length(city) > 50) FROM customer_clean"""

ALREADY_LOADED_SKIPS_SQL = JUDGED_CTE + """
SELECT j.raw_id, j.email, c.customer_id, c.source_raw_id
FROM judged j JOIN customer_clean c ON j.email = c.email WHERE j.reason IS NULL"""

SKIPPED_CHANGES_SQL = JUDGED_CTE + """
, pairs AS (SELECT j.raw_id, c.customer_id, UNNEST([
    {'field': 'first_name', 'clean_value': c.first_name, 'new_value': j.first_name},
    {'field': 'last_name', 'clean_value': c.last_name, 'new_value': j.last_name},
    {'field': 'phone', 'clean_value': c.phone, 'new_value': j.phone},
    {'field': 'birth_date', 'clean_value': CAST(c.birth_date AS VARCHAR), 'new_value': CAST(j.birth_date AS VARCHAR)},
    {'field': 'city', 'clean_value': c.city, 'new_value': j.city}]) AS x
  FROM judged j JOIN customer_clean c ON j.email = c.email WHERE j.reason IS NULL)
SELECT raw_id, customer_id, x.field, x.clean_value, x.new_value
FROM pairs WHERE x.clean_value IS DISTINCT FROM x.new_value"""

RAW_VIEW_SQL = "SELECT * FROM customer_raw"

CLEAN_REJECT_OVERLAP_SQL = JUDGED_CTE + """
SELECT c.customer_id, j.raw_id, j.email
FROM judged j JOIN customer_clean c ON j.email = c.email WHERE j.reason = 'email_duplicate'"""

RUN_OUTCOMES_SQL = JUDGED_CTE + """
SELECT j.raw_id, j.reason,
       CASE WHEN j.reason IS NOT NULL THEN 'rejected'
            WHEN j.email IN (SELECT email FROM customer_clean) THEN 'skipped'
            WHEN n.customer_id IS NULL THEN 'too_wide' ELSE 'loaded' END AS outcome,
       n.customer_id
FROM judged j LEFT JOIN new_rows n ON j.raw_id = n.raw_id"""

LOADED_CUSTOMERS_SQL = JUDGED_CTE + """
SELECT customer_id, first_name, last_name, email, phone, birth_date, city,
       raw_id AS source_raw_id, TIMESTAMP '2026-07-01 00:00:00' AS inserted_at FROM new_rows"""

CLEAN_AFTER_RUN_SQL = JUDGED_CTE + "SELECT * FROM clean_after ORDER BY customer_id"

REJECT_LAYER_SQL = JUDGED_CTE + "SELECT * FROM rejects ORDER BY reject_id"

LAYER_COUNTS_SQL = JUDGED_CTE + """
SELECT (SELECT count(*) FROM customer_raw) AS raw_rows,
       (SELECT count(*) FROM staged) AS staging_rows,
       (SELECT count(*) FROM clean_after) AS clean_rows,
       (SELECT count(*) FROM rejects) AS reject_rows"""

CUSTOMERS_PER_CITY_SQL = JUDGED_CTE + """
SELECT city, count(*) AS customers FROM clean_after GROUP BY city
ORDER BY customers DESC, city NULLS LAST"""

BEFORE_AFTER_SQL = JUDGED_CTE + """
SELECT 'raw' AS label, count(*) AS row_count FROM customer_raw
UNION ALL SELECT 'clean', count(*) FROM clean_after
UNION ALL SELECT 'reject', count(*) FROM rejects"""

STEP_ROWS_OF_RUN_SQL = JUDGED_CTE + """
, counts AS (
  SELECT (SELECT count(*) FROM staged) AS n,
         (SELECT count(*) FROM staged WHERE phone_padded) AS padded,
         (SELECT count(*) FROM rejects) AS rejected,
         (SELECT count(*) FROM new_rows) AS loaded,
         (SELECT coalesce(max(log_id), 0) FROM etl_log) AS last_id)
SELECT last_id + pos AS log_id, step, row_count, TIMESTAMP '2026-07-01 00:00:00' AS logged_at
FROM counts, (VALUES (1, 'start'), (2, 'clear_staging'), (3, 'clear_reject'),
                     (4, 'load_staging'), (5, 'pad_phone'), (6, 'validate'),
                     (7, 'load_reject'), (8, 'insert_audit'), (9, 'load_clean'),
                     (10, 'finish')) AS s(pos, step),
LATERAL (SELECT CASE step WHEN 'load_staging' THEN n WHEN 'pad_phone' THEN padded
                          WHEN 'validate' THEN n WHEN 'load_reject' THEN rejected
                          WHEN 'insert_audit' THEN loaded WHEN 'load_clean' THEN loaded
                          ELSE 0 END AS row_count)
ORDER BY log_id"""

STREAMED_STAGING_SQL = JUDGED_CTE + """
SELECT raw_id, first_name, last_name, email, phone, birth_date, city, phone_padded, reason
FROM judged"""

SHARED_PHONES_SQL = JUDGED_CTE + """
SELECT phone, count(*) AS rows, count(DISTINCT email) AS emails, min(raw_id) AS first_raw_id,
       max(raw_id) AS last_raw_id
FROM staged WHERE regexp_full_match(phone, '[0-9]{11}')
GROUP BY phone HAVING count(DISTINCT email) >= 2"""
