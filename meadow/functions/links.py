"""Splitting crawled link lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters that separate fields (those of the regex class \s).
WHITESPACE = " \t\n\r\f\u000b"


def link_fields(line: Column) -> Column:
    """Maximal runs of non-whitespace in ``line``; surrounding whitespace ignored."""
    return F.split(F.trim(line, F.lit(WHITESPACE)), r"[ \t\n\r\f\x0B]+")


def field_count(line: Column) -> Column:
    """Number of fields in ``line``: 0 for a null or blank line."""
    trimmed = F.trim(line, F.lit(WHITESPACE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0)).otherwise(F.size(link_fields(line)))
