"""Pieces shared by the DuckDB statements that restate the jobs' results
(used by the tests to cross-check Spark's answers on real tables)."""

from newsflow.functions.text import ENGLISH_STOP_WORDS

STOP_WORDS_SQL_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

# Decoded parsed-topic messages whose content is an array, one row per offset.
PARSED_WITH_CONTENT_SQL = """
    SELECT msg_offset, ingest_ts, json_extract_string(value, '$.title') AS title,
           array_to_string(json_extract_string(value, '$.content[*]'), '') AS text
    FROM (SELECT DISTINCT msg_offset, value, ingest_ts FROM parsed_news)
    WHERE (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
      AND json_type(value, '$.content') = 'ARRAY'
"""

TOKENS_SQL = f"""
    SELECT msg_offset, ingest_ts, title, w.word AS word
    FROM ({PARSED_WITH_CONTENT_SQL}) p, unnest(string_split(p.text, ' ')) AS w(word)
    WHERE lower(w.word) NOT IN ({STOP_WORDS_SQL_LIST})
"""
