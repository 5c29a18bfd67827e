"""Reading numbers out of text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional sign, fraction and exponent, surrounded by
# optional spaces. Narrower than Spark's cast, which also accepts "5d",
# "NaN" and "Infinity".
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def is_number(cell: Column) -> Column:
    """True when the text cell spells a decimal number."""
    return cell.rlike(NUMBER_PATTERN)


def parse_double(cell: Column) -> Column:
    """The number a text cell spells, or null for empty and unreadable cells."""
    return F.when(is_number(cell), F.trim(cell).cast("double"))
