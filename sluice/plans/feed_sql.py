"""DuckDB statements of what the sensor feed jobs compute, used to test them.

Each statement runs over views named after the input tables.  The shared
prefix states the reading rules once: split at commas after dropping
trailing empty fields, at least three fields, strict integers in range.
"""

VALID_READINGS_CTE = """
WITH parsed AS (
  SELECT *, string_split(rtrim(value, ','), ',') AS f FROM sensor_feed
), checked AS (
  SELECT *,
    CASE WHEN len(f) < 3 THEN 'missing_field'
         WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL
           THEN 'bad_ts'
         WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL
           THEN 'bad_vc'
    END AS reason
  FROM parsed
), readings AS (
  SELECT line_id, file_name, line_no, received_at, f[1] AS id,
         CAST(f[2] AS BIGINT) AS ts, CAST(f[3] AS INTEGER) AS vc
  FROM checked WHERE reason IS NULL
)
"""

FEED_INGEST_SQL = VALID_READINGS_CTE + """
SELECT line_id, file_name, line_no, id, ts, vc FROM readings
"""

FEED_REJECTS_SQL = VALID_READINGS_CTE + """
SELECT line_id, value, reason FROM checked WHERE reason IS NOT NULL
"""

FEED_VALIDATION_REPORT_SQL = VALID_READINGS_CTE + """
SELECT s.status, CAST(count(c.line_id) AS BIGINT) AS n_lines
FROM (VALUES ('valid'), ('missing_field'), ('bad_ts'), ('bad_vc')) s(status)
LEFT JOIN checked c ON coalesce(c.reason, 'valid') = s.status
GROUP BY s.status
"""

FEED_FILE_AUDIT_SQL = VALID_READINGS_CTE + """
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_valid,
       min(received_at) AS first_received, max(received_at) AS last_received,
       max(line_no) AS max_line_no
FROM checked GROUP BY file_name
"""

SENSOR_VC_TOTAL_SQL = VALID_READINGS_CTE + """
SELECT id, CAST(count(*) AS BIGINT) AS n_readings, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM readings GROUP BY id
"""

FINAL_PER_SENSOR_SQL = VALID_READINGS_CTE + """
SELECT id, CAST(count(*) AS BIGINT) AS n_readings, CAST(sum(vc) AS BIGINT) AS sum_vc,
       max(vc) AS max_vc, arg_min(ts, line_id) AS first_ts, max(line_id) AS last_line_id,
       arg_max(ts, line_id) AS last_ts, arg_max(vc, line_id) AS last_vc
FROM readings GROUP BY id
"""

DEDUPE_REPLAYS_SQL = VALID_READINGS_CTE + """
SELECT id, ts, vc, min(line_id) AS line_id, CAST(count(*) AS BIGINT) AS copies
FROM readings GROUP BY id, ts, vc
"""

OUT_OF_ORDER_SQL = VALID_READINGS_CTE + """
SELECT line_id, id, ts, max_prev_ts, max_prev_ts - ts AS lag_ms FROM (
  SELECT line_id, id, ts,
         max(ts) OVER (PARTITION BY id ORDER BY line_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prev_ts
  FROM readings)
WHERE ts < max_prev_ts
"""

RUNNING_SUM_SQL = VALID_READINGS_CTE + """
SELECT line_id, id, vc,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS sum_vc
FROM readings
"""

RUNNING_MAX_SQL = VALID_READINGS_CTE + """
SELECT line_id, id,
       first_value(ts) OVER w AS ts, max(vc) OVER w AS vc
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING)
"""

RUNNING_MAX_BY_FIRST_SQL = VALID_READINGS_CTE + """
SELECT line_id, id, b.l AS src_line_id, b.t AS ts, b.v AS vc FROM (
  SELECT line_id, id,
         max({'v': vc, 'o': -line_id, 'l': line_id, 't': ts})
           OVER (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS b
  FROM readings)
"""

RUNNING_MAX_BY_LAST_SQL = VALID_READINGS_CTE + """
SELECT line_id, id, b.l AS src_line_id, b.t AS ts, b.v AS vc FROM (
  SELECT line_id, id,
         max({'v': vc, 'o': line_id, 'l': line_id, 't': ts})
           OVER (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS b
  FROM readings)
"""

RUNNING_REDUCE_SQL = VALID_READINGS_CTE + """
SELECT line_id, id, first_value(ts) OVER w AS ts, CAST(sum(vc) OVER w AS BIGINT) AS vc
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING)
"""

JSON_EXPORT_SQL = VALID_READINGS_CTE + """
SELECT line_id, CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR) AS json FROM readings
"""

PRINT_TEXT_SQL = VALID_READINGS_CTE + """
SELECT line_id, 'WaterSensor(id=' || id || ', ts=' || ts || ', vc=' || vc || ')' AS record
FROM readings
"""

MAX_FAN_OUT_SQL = VALID_READINGS_CTE + """
, w AS (
  SELECT line_id, id,
         first_value(ts) OVER w AS first_ts, max(vc) OVER w AS max_vc,
         max({'v': vc, 'o': -line_id, 'l': line_id, 't': ts}) OVER w AS bf,
         max({'v': vc, 'o': line_id, 'l': line_id, 't': ts}) OVER w AS bl
  FROM readings
  WINDOW w AS (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING))
SELECT 'max' AS branch, line_id, id, CAST(NULL AS BIGINT) AS src_line_id, first_ts AS ts,
       max_vc AS vc FROM w
UNION ALL SELECT 'maxby_first', line_id, id, bf.l, bf.t, bf.v FROM w
UNION ALL SELECT 'maxby_last', line_id, id, bl.l, bl.t, bl.v FROM w
"""
