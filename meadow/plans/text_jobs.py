"""Word-statistics jobs over the ``doc_lines`` corpus (one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadow.functions.words import DUCKDB_SPLIT_WORDS
from meadow.operators import search_index, text_stats
from meadow.session import job_folder
from meadow.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_lines")


def word_length_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide token count, letter count and mean token length."""
    return text_stats.word_length_stats(_lines(spark, data_dir).select("line"))


def word_length_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same totals gathered as named job metrics in one pass over the corpus."""
    words, letters = text_stats.observed_word_totals(
        _lines(spark, data_dir).select("line"), name="word_length_counters"
    )
    mean = letters / words if words else None
    return spark.createDataFrame(
        [(words, letters, mean)], "words bigint, letters bigint, avg_word_length double"
    )


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its document, line and 0-based position."""
    return text_stats.tokenize(_lines(spark, data_dir), keep=("doc_name", "line_no")).select(
        "doc_name", "line_no", F.col("position").cast("int").alias("position"), "word"
    )


def document_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold a word, how often, and its TF-IDF weight in each."""
    return search_index.search_index(
        _lines(spark, data_dir), "doc_name", "line", job_folder(spark, "document_search_index")
    )


def word_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and characters contributed by each distinct token."""
    return text_stats.word_totals(_lines(spark, data_dir).select("line"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent tokens with their counts."""
    return text_stats.top_words(_lines(spark, data_dir).select("line"), k=20)


def top_words_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tokens of each document with their counts."""
    return text_stats.top_words_by_group(_lines(spark, data_dir).select("doc_name", "line"), ("doc_name",), k=10)


def word_length_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, letter count and mean token length per document."""
    return text_stats.word_length_stats(_lines(spark, data_dir), by=("doc_name",))


def distinct_word_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct tokens."""
    return text_stats.distinct_word_estimate(_lines(spark, data_dir).select("line"))


def frequent_words_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens making up at least one percent of all tokens, with counts."""
    return text_stats.frequent_words(_lines(spark, data_dir).select("line"), support=0.01)


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each length and their share of the corpus."""
    return text_stats.length_distribution(_lines(spark, data_dir).select("line"))


_TOKENS = f"SELECT doc_name, line_no, unnest({DUCKDB_SPLIT_WORDS}) AS word FROM doc_lines"

# DuckDB statements stating what the word jobs return, over a view named doc_lines.
WORD_LENGTH_AVERAGE_SQL = f"""
SELECT CAST(count(word) AS BIGINT) AS words,
       CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS letters,
       CASE WHEN count(word) > 0 THEN sum(length(word)) / count(word) END AS avg_word_length
FROM ({_TOKENS})
"""

DOCUMENT_SEARCH_INDEX_SQL = f"""
WITH w AS (
  SELECT doc_name, word, CAST(count(*) AS BIGINT) AS occurrences
  FROM (SELECT doc_name, unnest({DUCKDB_SPLIT_WORDS}) AS word FROM doc_lines) WHERE word <> '' GROUP BY ALL
), d AS (SELECT word, count(*) AS documents FROM w GROUP BY word)
SELECT doc_name, w.word, occurrences,
       occurrences * ln(((SELECT count(DISTINCT doc_name) FROM doc_lines) + 1.0::DOUBLE) / (documents + 1)) AS weight
FROM w JOIN d ON w.word = d.word
"""

WORD_TOKENS_SQL = f"""
SELECT doc_name, line_no, CAST(position - 1 AS INTEGER) AS position, word
FROM (SELECT doc_name, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS position
      FROM (SELECT doc_name, line_no, {DUCKDB_SPLIT_WORDS} AS words FROM doc_lines))
"""

WORD_LENGTH_TOTALS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(sum(length(word)) AS BIGINT) AS total_length
FROM ({_TOKENS}) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM ({_TOKENS}) GROUP BY word)
ORDER BY occurrences DESC, word LIMIT 20
"""

TOP_WORDS_BY_DOCUMENT_SQL = f"""
SELECT doc_name, rank, word, occurrences FROM (
  SELECT doc_name, word, occurrences,
         CAST(row_number() OVER (PARTITION BY doc_name ORDER BY occurrences DESC, word) AS INTEGER) AS rank
  FROM (SELECT doc_name, word, CAST(count(*) AS BIGINT) AS occurrences FROM ({_TOKENS}) GROUP BY doc_name, word))
WHERE rank <= 10
"""

WORD_LENGTH_BY_DOCUMENT_SQL = f"""
SELECT d.doc_name, CAST(count(t.word) AS BIGINT) AS words,
       CAST(coalesce(sum(length(t.word)), 0) AS BIGINT) AS letters,
       CASE WHEN count(t.word) > 0 THEN sum(length(t.word)) / count(t.word) END AS avg_word_length
FROM (SELECT DISTINCT doc_name FROM doc_lines) d
LEFT JOIN ({_TOKENS}) t ON t.doc_name = d.doc_name
GROUP BY d.doc_name
"""

WORD_LENGTH_DISTRIBUTION_SQL = f"""
SELECT CAST(length(word) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS tokens,
       count(*) / sum(count(*)) OVER () AS share
FROM ({_TOKENS}) GROUP BY length(word)
"""
