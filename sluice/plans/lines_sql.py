"""DuckDB statements of what the line-feed and sensor-table jobs compute, used to test them."""

from sluice.plans.feed_sql import VALID_READINGS_CTE

NUMBER_PARSE_SQL = """
SELECT line_id, value,
       CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS n
FROM number_lines
"""

EVEN_NUMBERS_SQL = """
SELECT line_id, value FROM number_lines
WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) % 2 = 0
"""

CONNECT_SQL = """
SELECT value || '-' AS value FROM word_lines
UNION ALL
SELECT CAST(vc AS VARCHAR) || '+' AS value FROM sensor_rows
"""

UNION_FEEDS_SQL = """
SELECT 'sensor_feed' AS feed, value FROM sensor_feed
UNION ALL SELECT 'word_lines', value FROM word_lines
UNION ALL SELECT 'number_lines', value FROM number_lines
"""

SENSOR_TABLE_DUPLICATES_SQL = """
SELECT id, ts, vc, CAST(count(*) AS BIGINT) AS copies FROM sensor_rows
GROUP BY id, ts, vc HAVING count(*) > 1
"""

SENSOR_TABLE_DISTINCT_SQL = """
SELECT DISTINCT id, ts, vc FROM sensor_rows
"""

SENSOR_TABLE_MISSING_SQL = VALID_READINGS_CTE + """
, fed AS (SELECT id, ts, vc, count(*) AS n FROM readings GROUP BY id, ts, vc)
, stored AS (SELECT id, ts, vc, count(*) AS n FROM sensor_rows
             WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY id, ts, vc)
SELECT f.id, f.ts, f.vc, CAST(f.n - coalesce(s.n, 0) AS BIGINT) AS missing
FROM fed f LEFT JOIN stored s ON f.id = s.id AND f.ts = s.ts AND f.vc = s.vc
WHERE f.n > coalesce(s.n, 0)
"""
