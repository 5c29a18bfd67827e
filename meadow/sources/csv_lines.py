"""CSV intake: typed tables from CSV files or from a table of CSV lines.

A table of lines (``file_name``, ``line_no``, ``line``) holds CSV files one
line per row; line 1 of each file is its header. Cells are split by Spark's
own CSV parser (``from_csv``): fields are comma-separated and a double-quoted
field may contain commas and loses its quotes. Short lines get nulls for the
missing fields and fields beyond the schema are ignored.

Numbers are read only from cells that spell a decimal number (surrounding
spaces allowed); empty and unreadable cells (``NA``, ``oops``, ``?``...)
become nulls rather than failures. Text cells keep their exact text, and an
empty text cell is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meadow.functions.numbers import INTEGER_PATTERN, is_number, parse_double

_NUMERIC = {"double", "int", "bigint"}


def split_cells(line: Column, width: int) -> Column:
    """Struct of ``width`` text cells ``c0``..``c<width-1>`` of a CSV line."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    return F.from_csv(line, schema, {"mode": "PERMISSIVE"})


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _typed_cell(cell: Column, data_type: str) -> Column:
    if data_type == "double":
        return parse_double(cell)
    if data_type in ("int", "bigint"):
        return F.when(cell.rlike(INTEGER_PATTERN), F.trim(cell).try_cast(data_type))
    return F.when(cell != "", cell)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header line."""
    return lines.where(F.col("line_no") > 1)


def read_typed_lines(
    lines: DataFrame, columns: Sequence[tuple[str, str]], keep: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """Parse data lines with a declared schema bound by position; header names are ignored."""
    cells = data_lines(lines).select(*keep, split_cells(F.col("line"), len(columns)).alias("cells"))
    return cells.select(
        *keep,
        *[_typed_cell(F.col(f"cells.c{i}"), t).alias(name) for i, (name, t) in enumerate(columns)],
    )


def header_names(lines: DataFrame) -> list[str]:
    """Column names from the header line (line 1) of the files."""
    header = lines.where(F.col("line_no") == 1).select("line").limit(1).first()
    if header is None:
        raise ValueError("no header line")
    width = int(lines.sparkSession.range(1).select(field_count(F.lit(header.line))).first()[0])
    cells = lines.sparkSession.range(1).select(split_cells(F.lit(header.line), width).alias("h")).first().h
    return [c.strip() if c is not None else f"_c{i}" for i, c in enumerate(cells)]


def infer_types(lines: DataFrame, width: int) -> list[str]:
    """SQL type of each of ``width`` columns from all data cells, empty cells ignored.

    ``int`` if every cell is a 32-bit integer, ``bigint`` if a 64-bit one,
    ``double`` if every cell is a number, otherwise ``string``. One
    aggregation over all lines; only the per-column counts reach the driver.
    """
    cells = data_lines(lines).select(split_cells(F.col("line"), width).alias("cells"))
    aggs = []
    for i in range(width):
        c = F.col(f"cells.c{i}")
        present = c.isNotNull() & (c != "")
        integer = c.rlike(INTEGER_PATTERN)
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & integer & F.trim(c).try_cast("int").isNotNull()).alias(f"i{i}"),
            F.count_if(present & integer & F.trim(c).try_cast("bigint").isNotNull()).alias(f"l{i}"),
            F.count_if(present & is_number(c)).alias(f"d{i}"),
        ]
    row = cells.agg(*aggs).first()
    types = []
    for i in range(width):
        n = row[f"n{i}"]
        if n > 0 and row[f"i{i}"] == n:
            types.append("int")
        elif n > 0 and row[f"l{i}"] == n:
            types.append("bigint")
        elif n > 0 and row[f"d{i}"] == n:
            types.append("double")
        else:
            types.append("string")
    return types


def read_inferred_lines(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Parse data lines with header names and types inferred from the data."""
    names = header_names(lines)
    types = infer_types(lines, len(names))
    return read_typed_lines(lines, list(zip(names, types)), keep)


def quality_report(lines: DataFrame, columns: Sequence[tuple[str, str]], by: str = "file_name") -> DataFrame:
    """Per file: data lines, short and long lines, and bad cells per column.

    A numeric column's cell is bad when missing, empty or not a number; a text
    column counts lines whose cell is missing or empty.
    """
    width = len(columns)
    checked = data_lines(lines).select(
        by, field_count(F.col("line")).alias("fields"), split_cells(F.col("line"), width).alias("cells")
    )
    aggs = [
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("fields") < width).alias("short_lines"),
        F.count_if(F.col("fields") > width).alias("long_lines"),
    ]
    for i, (name, data_type) in enumerate(columns):
        c = F.col(f"cells.c{i}")
        if data_type in _NUMERIC:
            aggs.append(F.count_if(c.isNull() | ~is_number(c)).alias(f"bad_{name}"))
        else:
            aggs.append(F.count_if(c.isNull() | (c == "")).alias(f"null_{name}"))
    return checked.groupBy(by).agg(*aggs)


def cell_rejects(
    lines: DataFrame, columns: Sequence[tuple[str, str]], keep: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """Every cell the typed load turns into a null, with its column, raw text and problem.

    Cells are judged as in :func:`quality_report`: a numeric cell is
    ``missing`` (short line), ``empty`` (blank) or ``not a number``; a text
    cell is ``missing`` or ``empty``. Each line's bad cells are picked out of
    one array before it is flattened, so good cells are never materialised as
    rows; everything stays inside the scan stage, with no shuffle.
    """
    width = len(columns)
    cells = data_lines(lines).select(
        *keep, field_count(F.col("line")).alias("fields"), split_cells(F.col("line"), width).alias("cells")
    )
    judged = []
    for i, (name, data_type) in enumerate(columns):
        # The CSV parser reads an empty field as null; only a short line leaves a field missing.
        present = F.col("fields") > i
        c = F.when(present, F.coalesce(F.col(f"cells.c{i}"), F.lit("")))
        problem = F.when(~present, "missing")
        if data_type in _NUMERIC:
            problem = problem.when(F.trim(c) == "", "empty").when(~is_number(c), "not a number")
        else:
            problem = problem.when(c == "", "empty")
        judged.append(F.struct(F.lit(name).alias("column_name"), c.alias("cell"), problem.alias("problem")))
    bad = F.filter(F.array(*judged), lambda cell: cell["problem"].isNotNull())
    return cells.select(*keep, F.inline(bad))


def read_csv_files(
    spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",", mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read CSV files with a header: declared ``schema`` bound by position, or inferred types."""
    reader = spark.read.option("header", True).option("sep", sep).option("mode", mode)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)
