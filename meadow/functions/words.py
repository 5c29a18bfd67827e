"""Word splitting with the semantics of JVM ``String.split(" ")``.

A line is split on the single space character. Leading and interior empty
tokens are kept and trailing empty tokens are dropped, so an empty line gives
one empty token and a line of only spaces gives none. Tabs, punctuation and
case stay inside tokens. Lengths count Unicode code points.

Spark's own ``split`` keeps trailing empty tokens, so the expression trims
trailing spaces first and handles the two degenerate lines explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column | str) -> Column:
    """Array of tokens of ``line``; null for a null line."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_count(line: Column | str) -> Column:
    """Number of tokens of ``line`` without building them.

    After trailing spaces are trimmed, every remaining space separates two
    tokens, so the count is the number of spaces plus one; an empty line has
    one (empty) token and a line of only spaces has none.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return (
        F.when(line == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(spaces + 1)
        .cast("bigint")
    )


def letter_count(line: Column | str) -> Column:
    """Total code-point length of the tokens of ``line``: every character but the spaces."""
    line = F.col(line) if isinstance(line, str) else line
    return F.length(F.replace(line, F.lit(" "), F.lit(""))).cast("bigint")


# DuckDB spelling of the same tokenizer, for SQL checks of the word jobs.
DUCKDB_SPLIT_WORDS = (
    "CASE WHEN line = '' THEN [''] "
    "WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
