"""Text files as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``file_name`` and ``line``.

    Lines are split on line terminators as Hadoop text input does; a file's
    lines keep their order within the file's partitions.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
