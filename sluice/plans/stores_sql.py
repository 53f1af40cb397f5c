"""DuckDB statements of what the delivery and snapshot jobs compute, used to test them."""

from sluice.plans.feed_sql import VALID_READINGS_CTE

LATEST_JSON_CTE = VALID_READINGS_CTE + """
, latest AS (
  SELECT id AS key, arg_max(CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR), line_id)
           AS value
  FROM readings GROUP BY id)
"""

LATEST_KV_SET_SQL = LATEST_JSON_CTE + "SELECT key, value FROM latest"

LATEST_KV_HASH_SQL = LATEST_JSON_CTE + """
SELECT '0726' AS hash_name, key AS field, value FROM latest
"""

INDEX_BY_SENSOR_SQL = LATEST_JSON_CTE + """
SELECT 'sensor' AS "index", key AS doc_id, value AS source FROM latest
"""

INDEX_CONSTANT_ID_SQL = VALID_READINGS_CTE + """
SELECT 'sensor' AS "index", '1001' AS doc_id,
       arg_max(CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR), line_id) AS source
FROM readings
"""

READINGS_ROWS_SQL = VALID_READINGS_CTE + "SELECT id, ts, vc FROM readings"

TOPIC_JSON_SQL = VALID_READINGS_CTE + """
SELECT line_id, CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR) AS value FROM readings
"""

KV_SNAPSHOT_UPSERT_SQL = LATEST_JSON_CTE + """
SELECT coalesce(l.key, s.key) AS key, coalesce(l.value, s.value) AS value,
       l.value IS NOT NULL AS updated
FROM kv_snapshot s FULL OUTER JOIN latest l ON s.key = l.key
"""

KV_SNAPSHOT_CHANGED_SQL = LATEST_JSON_CTE + """
SELECT l.key, s.value AS old_value, l.value AS new_value
FROM latest l LEFT JOIN kv_snapshot s ON l.key = s.key
WHERE s.value IS NULL OR s.value <> l.value
"""

TOPIC_RETRY_DUPLICATES_SQL = """
SELECT partition, "offset", prev_offset FROM (
  SELECT partition, "offset", key, value,
         lag("offset") OVER w AS prev_offset, lag(key) OVER w AS pk, lag(value) OVER w AS pv
  FROM topic_records WINDOW w AS (PARTITION BY partition ORDER BY "offset"))
WHERE prev_offset IS NOT NULL AND key IS NOT DISTINCT FROM pk AND value IS NOT DISTINCT FROM pv
"""

TOPIC_PARTITION_AUDIT_SQL = """
WITH r AS (
  SELECT partition, "offset", key, value,
         lag("offset") OVER w AS prev_offset, lag(key) OVER w AS pk, lag(value) OVER w AS pv
  FROM topic_records WINDOW w AS (PARTITION BY partition ORDER BY "offset")
), t AS (
  -- Casting the bytes to text writes non-ASCII bytes as backslash-x codes,
  -- which hold no commas and are never digits only, so a value is valid
  -- exactly when it is valid after decoding with replacement characters.
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 ELSE string_split(rtrim(CAST(value AS VARCHAR), ','), ',') END AS f
  FROM r
)
SELECT partition, CAST(count(*) AS BIGINT) AS n_records, min("offset") AS first_offset,
       max("offset") AS last_offset,
       CAST(count(*) FILTER (WHERE key IS NOT NULL) AS BIGINT) AS n_keyed,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null_values,
       CAST(count(*) FILTER (WHERE len(f) >= 3
             AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
             AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
            AS BIGINT) AS n_readings,
       CAST(count(*) FILTER (WHERE prev_offset IS NOT NULL AND key IS NOT DISTINCT FROM pk
                             AND value IS NOT DISTINCT FROM pv) AS BIGINT) AS n_retries
FROM t GROUP BY partition
"""
