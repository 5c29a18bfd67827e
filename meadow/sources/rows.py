"""Tables from rows plus a schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def rebuild_from_rows(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rebuild a table from its distributed rows and ``schema``.

    Columns are matched by name and take the order, types and nullability of
    ``schema``; the rows never leave the JVM.
    """
    return rows.to(schema)


def table_from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A distributed table from a small collection of literal rows and a schema."""
    return spark.createDataFrame(list(rows), schema)
