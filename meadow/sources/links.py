"""Link lists: one ``SOURCE DST [extra fields]`` edge per text line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadow.functions.links import field_count, link_fields


def parse_links(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Split each line into ``src`` (field 1) and ``dst`` (field 2); further fields are ignored.

    Fields are maximal runs of non-whitespace. A line with fewer than two
    fields fails the job rather than producing a half edge.
    """
    fields = link_fields(F.col(line_col))
    dst = F.when(
        F.size(fields) >= 2, fields[1]
    ).otherwise(F.raise_error(F.concat(F.lit("link line has fewer than two fields: "), F.col(line_col))))
    return lines.select(*keep, fields[0].alias("src"), dst.alias("dst"))


def short_link_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Lines with fewer than two fields, which :func:`parse_links` refuses.

    Returns the ``keep`` columns, the ``line`` and its number of ``fields``
    (0 for a null or blank line). A filter within the scan stage: no shuffle.
    """
    counted = lines.select(*keep, F.col(line_col).alias("line"), field_count(F.col(line_col)).alias("fields"))
    return counted.where(F.col("fields") < 2)


def read_link_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of link lines into ``src`` and ``dst`` columns."""
    return parse_links(spark.read.text(path), line_col="value")
