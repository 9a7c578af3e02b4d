"""Counting jobs over the ``documents`` table (``doc_id``, ``text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import text
from contrail.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct whole line across all documents."""
    return text.line_count(_docs(spark, data_dir))


_LINES_SQL = """WITH lines AS (
  SELECT unnest(string_split(regexp_replace(text, '\\n$', ''), chr(10))) AS line
  FROM documents WHERE text IS NOT NULL
)"""

LINE_COUNT_SQL = _LINES_SQL + "\nSELECT line, count(*)::BIGINT AS count FROM lines GROUP BY line"


def alphanumeric_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of lines of letters and digits holding at least one digit."""
    return text.alphanumeric_count(_docs(spark, data_dir))


ALPHANUMERIC_COUNT_SQL = _LINES_SQL + """
SELECT line, count(*)::BIGINT AS count FROM lines
WHERE regexp_full_match(line, '[\\p{L}\\p{Nd}]+') AND regexp_matches(line, '\\p{Nd}')
GROUP BY line"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated token, case and punctuation kept."""
    return text.word_count(_docs(spark, data_dir))


_TOKENS_SQL = """WITH tokens AS (
  SELECT doc_id, unnest(list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda t: t <> '')) AS token
  FROM documents WHERE text IS NOT NULL
)"""

WORD_COUNT_SQL = _TOKENS_SQL + "\nSELECT token, count(*)::BIGINT AS count FROM tokens GROUP BY token"


def first_letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences by lower-cased first character."""
    return text.first_letter_count(_docs(spark, data_dir))


FIRST_LETTER_COUNT_SQL = _TOKENS_SQL + """
SELECT lower(substring(token, 1, 1)) AS letter, count(*)::BIGINT AS count FROM tokens GROUP BY 1"""


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its position in the document."""
    return text.flat_map_tokens(_docs(spark, data_dir))


FLAT_MAP_TOKENS_SQL = """
SELECT doc_id, CAST(pos - 1 AS INTEGER) AS position, token FROM (
  SELECT doc_id, unnest(list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda t: t <> '')) AS token,
         unnest(range(1, 1 + len(list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda t: t <> ''))))
           AS pos
  FROM documents WHERE text IS NOT NULL)"""


def text_line_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of each document with its starting byte offset."""
    return text.line_offsets(_docs(spark, data_dir))


TEXT_LINE_OFFSETS_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(regexp_replace(text, '\\n$', ''), chr(10))) AS line,
         unnest(range(len(string_split(regexp_replace(text, '\\n$', ''), chr(10))))) AS line_no
  FROM documents WHERE text IS NOT NULL
)
SELECT doc_id,
  coalesce(sum(strlen(line) + 1) OVER (PARTITION BY doc_id ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS "offset", line
FROM lines"""
