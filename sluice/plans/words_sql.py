"""DuckDB statements of what the word jobs compute, used to test them."""

TOKENS_CTE = """
WITH toks AS (
  SELECT line_id, file_name,
    CASE WHEN value = '' THEN ['']
         WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM word_lines
), words AS (
  SELECT line_id, file_name, unnest(range(len(t))) AS pos, unnest(t) AS word FROM toks
)
"""

WORD_COUNT_SQL = TOKENS_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = TOKENS_CTE + """
SELECT file_name, word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY file_name, word
"""

WORDS_FLAT_MAP_SQL = TOKENS_CTE + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM words
"""

WORD_PAIRS_SQL = TOKENS_CTE + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word, 1 AS one FROM words
"""

TOP_WORDS_SQL = TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM (
  SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY word)
QUALIFY rank <= 100
"""

RUNNING_WORD_COUNT_SQL = TOKENS_CTE + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING)
            AS BIGINT) AS cnt
FROM words
"""
