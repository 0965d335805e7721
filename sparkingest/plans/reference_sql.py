"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes the same result as the Spark job of the same name,
over the source tables registered as views under their own names.  They are
used as independent checks of the Spark jobs.
"""

from __future__ import annotations

# Usable responses, their data elements, and the elements accepted under the
# users schema (id an integral JSON number within signed 64 bits; name, email,
# gender and status JSON strings; keys matched exactly).
_API_RECORDS = """
WITH usable AS (
  SELECT response_id, source_name, url, fetched_at, body
  FROM api_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY'
),
elems AS (
  SELECT u.response_id, u.source_name, u.url, u.fetched_at, i AS pos,
         json_extract(u.body, '$.data[' || i || ']') AS elem
  FROM usable u, range(CAST(json_array_length(u.body, '$.data') AS BIGINT)) t(i)
),
typed AS (
  SELECT *,
    json_type(elem) AS kind,
    json_type(elem, '$.id') AS id_kind,
    CASE WHEN json_type(elem, '$.id') = 'BIGINT' THEN CAST(json_extract(elem, '$.id') AS BIGINT)
         WHEN json_type(elem, '$.id') = 'DOUBLE'
              AND CAST(json_extract(elem, '$.id') AS DOUBLE) = round(CAST(json_extract(elem, '$.id') AS DOUBLE))
              AND abs(CAST(json_extract(elem, '$.id') AS DOUBLE)) < 9.2e18
         THEN CAST(CAST(json_extract(elem, '$.id') AS DOUBLE) AS BIGINT)
         WHEN json_type(elem, '$.id') = 'UBIGINT'
              AND CAST(json_extract(elem, '$.id') AS UBIGINT) <= 9223372036854775807
         THEN CAST(CAST(json_extract(elem, '$.id') AS UBIGINT) AS BIGINT)
    END AS id
  FROM elems
),
accepted AS (
  SELECT response_id, source_name, url, fetched_at, pos, id,
         json_extract_string(elem, '$.name') AS name,
         json_extract_string(elem, '$.email') AS email,
         json_extract_string(elem, '$.gender') AS gender,
         json_extract_string(elem, '$.status') AS status
  FROM typed
  WHERE kind = 'OBJECT' AND id IS NOT NULL
    AND json_type(elem, '$.name') = 'VARCHAR' AND json_type(elem, '$.email') = 'VARCHAR'
    AND json_type(elem, '$.gender') = 'VARCHAR' AND json_type(elem, '$.status') = 'VARCHAR'
),
current_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
    FROM accepted
  ) WHERE rn = 1
)
"""

JSON_ENVELOPE_EXPLODE_SQL = _API_RECORDS + """
SELECT response_id, CAST(pos AS INTEGER) AS pos,
       CASE kind WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                 WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS elem_kind,
       CASE WHEN kind = 'OBJECT' THEN id END AS id,
       NULL AS error
FROM typed
UNION ALL
SELECT response_id, NULL, NULL, NULL, 'bad_body'
FROM api_responses
WHERE status = 200 AND response_id NOT IN (SELECT response_id FROM usable)
"""

API_FETCH_HEALTH_SQL = _API_RECORDS + """,
per_response AS (
  SELECT r.response_id, r.source_name, CAST(timezone('UTC', r.fetched_at) AS DATE) AS fetch_date, r.status,
         u.response_id IS NOT NULL AS usable,
         coalesce(e.n, 0) AS n_records, coalesce(a.n, 0) AS n_accepted
  FROM api_responses r
  LEFT JOIN usable u USING (response_id)
  LEFT JOIN (SELECT response_id, count(*) AS n FROM elems GROUP BY 1) e USING (response_id)
  LEFT JOIN (SELECT response_id, count(*) AS n FROM accepted GROUP BY 1) a USING (response_id)
)
SELECT source_name, fetch_date, count(*) AS n_fetches,
       count(*) FILTER (WHERE status <> 200) AS n_failed,
       count(*) FILTER (WHERE status = 200 AND NOT usable) AS n_bad_body,
       count(*) FILTER (WHERE usable AND n_records = 0) AS n_empty,
       CAST(sum(CASE WHEN usable THEN n_records ELSE 0 END) AS BIGINT) AS n_records,
       CAST(sum(CASE WHEN usable THEN n_records - n_accepted ELSE 0 END) AS BIGINT) AS n_rejected
FROM per_response GROUP BY 1, 2
"""

CRM_SYNC_UPSERT_SQL = _API_RECORDS + """
SELECT coalesce(c.id, m.user_id) AS user_id,
       CASE WHEN c.id IS NOT NULL THEN c.name ELSE m.full_name END AS full_name,
       CASE WHEN c.id IS NOT NULL THEN regexp_replace(c.email, '^\\s+|\\s+$', '', 'g') ELSE m.email END AS email,
       CASE WHEN c.id IS NOT NULL THEN upper(substr(c.gender, 1, 1)) ELSE m.gender END AS gender,
       CASE WHEN c.id IS NOT NULL THEN lower(c.status) ELSE m.status END AS status,
       CASE WHEN c.id IS NOT NULL THEN coalesce(m.created_at, c.fetched_at) ELSE m.created_at END AS created_at,
       CASE WHEN c.id IS NOT NULL THEN c.fetched_at ELSE m.updated_at END AS updated_at
FROM current_users c FULL OUTER JOIN crm_users m ON c.id = m.user_id
"""

RECONCILE_API_CRM_SQL = _API_RECORDS + """,
api AS (
  SELECT id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e, upper(substr(gender, 1, 1)) AS g,
         name AS n, lower(status) AS s
  FROM current_users
),
crm AS (
  SELECT user_id AS id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e, gender AS g,
         full_name AS n, lower(status) AS s
  FROM crm_users
),
both_sides AS (
  SELECT coalesce(a.id, c.id) AS id, a.id IS NOT NULL AS in_api, c.id IS NOT NULL AS in_crm,
         concat_ws(',',
           CASE WHEN a.e IS DISTINCT FROM c.e THEN 'email' END,
           CASE WHEN a.g IS DISTINCT FROM c.g THEN 'gender' END,
           CASE WHEN a.n IS DISTINCT FROM c.n THEN 'name' END,
           CASE WHEN a.s IS DISTINCT FROM c.s THEN 'status' END) AS diffs
  FROM api a FULL OUTER JOIN crm c ON a.id = c.id
)
SELECT id,
       CASE WHEN NOT in_crm THEN 'api_only' WHEN NOT in_api THEN 'crm_only'
            WHEN diffs = '' THEN 'match' ELSE 'differs' END AS category,
       CASE WHEN in_api AND in_crm AND diffs <> '' THEN diffs END AS diff_fields
FROM both_sides
"""

LOAD_API_USERS_SQL = _API_RECORDS + """
SELECT id, name, email, gender, status FROM accepted WHERE source_name = 'users_main'
"""

USER_STATUS_HISTORY_SQL = _API_RECORDS + """
SELECT id, response_id, changed_at, old_status, new_status FROM (
  SELECT id, response_id, fetched_at AS changed_at, status AS new_status,
         lag(status) OVER (PARTITION BY id ORDER BY fetched_at, response_id, pos) AS old_status,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, pos) AS rn
  FROM accepted
) WHERE rn > 1 AND old_status IS DISTINCT FROM new_status
"""

LOAD_API_USERS_REPLACE_SQL = _API_RECORDS + """
SELECT a.id, a.name, a.email, a.gender, a.status
FROM accepted a
JOIN (
  SELECT url, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM usable WHERE source_name = 'users_main' GROUP BY url
) c ON a.response_id = c.response_id
"""

TABLE_APPEND_SQL = _API_RECORDS + """
SELECT id, name, email, gender, status FROM accepted WHERE source_name = 'users_main'
UNION ALL
SELECT id, name, email, gender, status FROM accepted WHERE source_name = 'users_alt'
UNION ALL
SELECT id, name, email, gender, status FROM accepted WHERE source_name = 'users_main'
"""

PROJECT_BY_SCHEMA_SQL = _API_RECORDS + """
SELECT id, name, email, gender, status FROM accepted
"""

TABLE_TRUNCATE_LOAD_SQL = _API_RECORDS + """
SELECT id, name, email, gender, status FROM accepted WHERE status = 'active'
"""

UPSERT_USERS_FROM_API_SQL = _API_RECORDS + """
SELECT id, name, email, gender, status, response_id AS last_response_id, fetched_at AS last_fetched_at
FROM current_users
"""

USERS_BY_GENDER_STATUS_SQL = _API_RECORDS + """
SELECT gender, status, count(*) AS n_users, min(id) AS min_id, max(id) AS max_id
FROM current_users GROUP BY gender, status
"""

EMAIL_DOMAIN_COUNTS_SQL = _API_RECORDS + """
SELECT CASE WHEN e LIKE '%@%' AND regexp_extract(e, '@([^@]*)$', 1) <> ''
            THEN regexp_extract(e, '@([^@]*)$', 1) END AS domain,
       count(*) AS n_users
FROM (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e FROM current_users)
GROUP BY 1
"""

DUPLICATE_IDS_ACROSS_URLS_SQL = _API_RECORDS + """
SELECT id, count(DISTINCT url) AS n_urls, count(*) AS n_records
FROM accepted GROUP BY id HAVING count(DISTINCT url) >= 2
"""

PAGE_RECORD_COUNTS_SQL = """
SELECT response_id, url, CAST(json_array_length(body, '$.data') AS INTEGER) AS n_records
FROM api_responses
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
"""

MESSAGE_LATE_ARRIVALS_SQL = """
SELECT DISTINCT message_id, received_at, delivery_attempt, subscription, publish_time,
       (epoch_us(received_at) - epoch_us(publish_time)) / 1e6 AS delay_seconds
FROM messages
WHERE epoch_us(received_at) - epoch_us(publish_time) > 3600000000
"""

MESSAGE_DEDUP_SQL = """
SELECT message_id, publish_time, received_at AS first_received_at, n_deliveries, max_attempt, message
FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, message) AS rn,
         count(*) OVER (PARTITION BY message_id) AS n_deliveries,
         max(delivery_attempt) OVER (PARTITION BY message_id) AS max_attempt
  FROM messages
) WHERE rn = 1
"""

ARCHIVE_MESSAGES_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', publish_time) AS DATE) AS publish_date,
       count(*) AS n_rows, count(DISTINCT message_id) AS n_messages
FROM messages GROUP BY 1
"""

JDBC_QUERY_SOURCE_SQL = """
SELECT user_id, full_name, email, status, updated_at FROM crm_users WHERE lower(status) = 'active'
"""

JDBC_CATALOG_LISTING_SQL = """
SELECT table_schem, table_name, table_type,
       coalesce(table_name, 'null') || ', ' || coalesce(table_type, 'null') AS line
FROM db_tables
"""

CRM_INCREMENTAL_EXTRACT_SQL = """
SELECT user_id, full_name, email, gender, status, created_at, updated_at FROM crm_users
"""

TEXT_SOURCE_SQL = """
SELECT file_name, regexp_replace(line, '\\r$', '') AS line FROM survey_lines
"""

SURVEY_DUPLICATE_LINES_SQL = """
SELECT file_name, line, count(*) AS n, min(line_no) AS first_line_no
FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM survey_lines)
WHERE line <> ''
GROUP BY file_name, line
HAVING count(*) >= 2
"""
