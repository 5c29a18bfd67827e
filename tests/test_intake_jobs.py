"""CSV intake jobs against a brute-force reading with Python's csv module."""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meadow.plans import intake_jobs as jobs
from meadow.sources import csv_lines
from meadow.tables import table_path

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _lines(data_dir):
    table = pq.read_table(table_path(data_dir, "specimen_csv")).to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in table]


def _cells(line):
    return next(csv.reader([line]))


def _number(cell):
    return float(cell.strip()) if cell is not None and NUMBER.match(cell) else None


def _expected_typed(data_dir):
    rows = {}
    for file_name, line_no, line in _lines(data_dir):
        if line_no == 1:
            continue
        cells = (_cells(line) + [None] * 5)[:5]
        species = cells[4] if cells[4] not in (None, "") else None
        rows[(file_name, line_no)] = tuple(_number(c) for c in cells[:4]) + (species,)
    return rows


def test_typed_load_matches_python_csv(spark, odd_dir):
    expected = _expected_typed(odd_dir)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in jobs.specimen_csv_load_typed(spark, odd_dir).collect()}
    assert got == expected


def test_inferred_load(spark, odd_dir):
    df = jobs.specimen_csv_load_inferred(spark, odd_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("file_name", "string"), ("line_no", "int"), ("sepal_length", "double"), ("sepal_width", "string"),
        ("petal_length", "double"), ("petal_width", "string"), ("species", "string"),
    ]
    expected = {}
    for file_name, line_no, line in _lines(odd_dir):
        if line_no > 1:
            cells = [c if c != "" else None for c in (_cells(line) + [None] * 5)[:5]]
            expected[(file_name, line_no)] = (_number(cells[0]), cells[1], _number(cells[2]), cells[3], cells[4])
    assert {(r.file_name, r.line_no): tuple(r)[2:] for r in df.collect()} == expected


def test_quality_report(spark, odd_dir):
    expected = {}
    for file_name, line_no, line in _lines(odd_dir):
        if line_no == 1:
            continue
        cells = _cells(line)
        padded = (cells + [None] * 5)[:5]
        counts = expected.setdefault(file_name, [0] * 8)
        flags = [1, len(cells) < 5, len(cells) > 5] + [
            padded[i] is None or not NUMBER.match(padded[i]) for i in range(4)
        ] + [padded[4] in (None, "")]
        for i, flag in enumerate(flags):
            counts[i] += int(flag)
    got = {r.file_name: list(tuple(r)[1:]) for r in jobs.specimen_csv_quality_report(spark, odd_dir).collect()}
    assert got == expected



def _problem(cell, numeric):
    if cell is None:
        return "missing"
    if (cell.strip() if numeric else cell) == "":
        return "empty"
    if numeric and not NUMBER.match(cell):
        return "not a number"
    return None


def test_cell_rejects_match_plain_reading(spark, odd_dir):
    names = [name for name, _ in jobs.SPECIMEN_COLUMNS]
    expected = []
    for file_name, line_no, line in _lines(odd_dir):
        if line_no == 1:
            continue
        cells = (_cells(line) + [None] * 5)[:5]
        for i, cell in enumerate(cells):
            problem = _problem(cell, i < 4)
            if problem:
                expected.append((file_name, line_no, names[i], cell, problem))
    got = [tuple(r) for r in jobs.specimen_csv_cell_rejects(spark, odd_dir).collect()]
    assert expected and sorted(got, key=str) == sorted(expected, key=str)


def test_cell_rejects_add_up_to_quality_report(spark, odd_dir):
    rejects = jobs.specimen_csv_cell_rejects(spark, odd_dir).groupBy("file_name", "column_name").count().collect()
    counted = {(r.file_name, r.column_name): r["count"] for r in rejects}
    for row in jobs.specimen_csv_quality_report(spark, odd_dir).collect():
        for name, _ in jobs.SPECIMEN_COLUMNS:
            reported = row[f"null_{name}"] if name == "species" else row[f"bad_{name}"]
            assert counted.get((row.file_name, name), 0) == reported

def test_cells_from_invented_lines(spark):
    # made-up intake lines covering quoting, short and long lines and junk cells
    lines = spark.createDataFrame(
        [
            ("f", 1, "a,b,c,d,e"),
            ("f", 2, '4, 5.5,oops,,"lutea, var"'),
            ("f", 3, "1,2"),
            ("f", 4, "1,2,3,4,x,extra"),
            ("f", 5, "1e2,-3,.5,5d,"),
        ],
        "file_name string, line_no int, line string",
    )
    rows = csv_lines.read_typed_lines(lines, jobs.SPECIMEN_COLUMNS).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (4.0, 5.5, None, None, "lutea, var"),
        (1.0, 2.0, None, None, None),
        (1.0, 2.0, 3.0, 4.0, "x"),
        (100.0, -3.0, 0.5, None, None),
    ]
    counts = csv_lines.quality_report(lines, jobs.SPECIMEN_COLUMNS).first()
    assert (counts.data_lines, counts.short_lines, counts.long_lines) == (4, 1, 1)
    assert (counts.bad_petal_length, counts.bad_petal_width, counts.null_species) == (2, 3, 2)


def test_csv_files_round_trip(spark, tmp_path):
    # made-up CSV file written by the test
    path = tmp_path / "intake.csv"
    path.write_text('sepal_length,sepal_width,petal_length,petal_width,species\n5.1,oops,1.4,0.2,"a, b"\n6,3,4\n')
    schema = ", ".join(f"{n} {t}" for n, t in jobs.SPECIMEN_COLUMNS)
    rows = csv_lines.read_csv_files(spark, str(path), schema=schema).collect()
    assert [tuple(r) for r in rows] == [(5.1, None, 1.4, 0.2, "a, b"), (6.0, 3.0, 4.0, None, None)]
    inferred = csv_lines.read_csv_files(spark, str(path))
    assert inferred.schema["sepal_length"].dataType.simpleString() == "double"


def test_csv_tree_classifier_quality(spark, small_dir):
    scored = jobs.csv_tree_classifier(spark, small_dir)
    accuracy = scored.agg(F.avg((F.col("species") == F.col("predicted_species")).cast("double"))).first()[0]
    assert accuracy >= 0.8


def test_csv_kmeans_assigns_complete_rows(spark, odd_dir):
    assigned = jobs.csv_kmeans_clustering(spark, odd_dir)
    expected = sum(1 for row in _expected_typed(odd_dir).values() if all(v is not None for v in row))
    assert assigned.count() == expected
    assert {r.cluster for r in assigned.select("cluster").distinct().collect()} == {0, 1, 2}
