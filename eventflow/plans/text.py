"""Jobs over the received text lines table ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import text
from eventflow.session import fresh_dir
from eventflow.sources.files import read_lines, write_counts_text
from eventflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line: line_id, pos, token."""
    return text.tokenize(_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    return text.word_count(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent tokens: rank, word, count."""
    return text.top_words(text.word_count(_lines(spark, data_dir)), 100)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token total and approximate vocabulary size."""
    return text.approx_distinct_words(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 100 heaviest tokens with estimated counts, in bounded memory per task."""
    return text.approx_top_words(_lines(spark, data_dir), 100)


def word_count_to_text(spark: SparkSession, input_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: text files in, '(word,count)' lines out, written to a new folder.

    Fails without writing when ``out_dir`` exists. Tokens are written unescaped, so the
    token 'a,' gives '(a,,1)' and the empty token '(,1)'. Returns the written lines.
    """
    out_dir = out_dir or fresh_dir(spark, "word-counts")
    write_counts_text(text.word_count(read_lines(spark, input_dir)), out_dir)
    return spark.read.text(out_dir).withColumnRenamed("value", "line")


# ----------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB), used by the tests to state what the jobs above return.

_TOKENS_SQL = """
SELECT line_id,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS toks
FROM text_lines WHERE line IS NOT NULL
"""

TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM ({_TOKENS_SQL})
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(toks) AS word FROM ({_TOKENS_SQL}))
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""

WORD_COUNT_TO_TEXT_SQL = f"""
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM ({WORD_COUNT_SQL})
"""
