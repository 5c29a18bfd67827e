"""Exploration and profiling jobs over specimens, checked against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from meadow.operators import profiling
from meadow.plans import specimen_jobs as jobs
from meadow.tables import SOURCE_TABLES, table_path
from tests.oracle import assert_same_rows, duckdb_rows

CHECKED = [
    ("table_row_counts", jobs.TABLE_ROW_COUNTS_SQL),
    ("specimen_table_profile", jobs.SPECIMEN_TABLE_PROFILE_SQL),
    ("sepal_length_mean", jobs.SEPAL_LENGTH_MEAN_SQL),
    ("distinct_species", jobs.DISTINCT_SPECIES_SQL),
    ("sepal_width_describe", jobs.SEPAL_WIDTH_DESCRIBE_SQL),
    ("measurement_correlations", jobs.MEASUREMENT_CORRELATIONS_SQL),
    ("species_counts", jobs.SPECIES_COUNTS_SQL),
    ("widest_sepals_top20", jobs.WIDEST_SEPALS_TOP20_SQL),
    ("species_sql_projection", jobs.SPECIES_SQL_PROJECTION_SQL),
    ("wide_petal_filter", jobs.WIDE_PETAL_FILTER_SQL),
    ("specimens_rebuilt_from_rows", jobs.SPECIMENS_REBUILT_FROM_ROWS_SQL),
    ("describe_by_species", jobs.DESCRIBE_BY_SPECIES_SQL),
    ("distinct_measurements", jobs.DISTINCT_MEASUREMENTS_SQL),
    ("all_tables_profile", jobs.ALL_TABLES_PROFILE_SQL),
]


@pytest.mark.parametrize("name, sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_duckdb(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", ["species_counts", "widest_sepals_top20", "specimens_by_sepal_width"])
def test_order_matches_duckdb(spark, odd_dir, name):
    sql = getattr(jobs, f"{name.upper()}_SQL")
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, ordered=True)


def test_rebuilt_keeps_schema(spark, odd_dir):
    original = spark.read.parquet(table_path(odd_dir, "specimens"))
    assert jobs.specimens_rebuilt_from_rows(spark, odd_dir).schema == original.schema


def test_sample_rows_are_table_rows(spark, odd_dir):
    sample = jobs.specimen_sample_rows(spark, odd_dir)
    original = spark.read.parquet(table_path(odd_dir, "specimens"))
    assert sample.count() == 10
    assert sample.subtract(original).count() == 0
    assert sample.select("specimen_id").distinct().count() == 10


def test_all_tables_profile(spark, odd_dir):
    rows = {(r.table_name, r.column_name): r for r in jobs.all_tables_profile(spark, odd_dir).collect()}
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        rel = con.sql(f"SELECT * FROM read_parquet('{table_path(odd_dir, name)}')")
        for position, column in enumerate(rel.columns, start=1):
            n, nulls, distinct = con.sql(
                f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM rel"
            ).fetchall()[0]
            row = rows[(name, column)]
            assert (row.position, row.rows, row.nulls, row.distinct_values) == (position, n, nulls, distinct)
    assert {r.data_type for r in rows.values()} == {"bigint", "int", "double", "string", "timestamp"}


def test_quantiles_within_rank_error(spark, small_dir):
    rows = jobs.measurement_quantiles_estimate(spark, small_dir).collect()
    for row in rows:
        values = sorted(v for (v,) in duckdb_rows(f"SELECT {row.measure} FROM specimens WHERE {row.measure} IS NOT NULL", small_dir))
        n = len(values)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert q in values
            low = values.index(q) + 1
            high = n - values[::-1].index(q)
            assert low - 0.01 * n <= p * n <= high + 0.01 * n


def test_describe_single_value_and_empty_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("b", None)], "species string, x double")
    rows = {r.species: r for r in profiling.describe(df, ["x"], by=("species",)).collect()}
    assert (rows["a"]["count"], rows["a"].mean, rows["a"].stddev) == (1, 1.0, None)
    assert (rows["b"]["count"], rows["b"].mean, rows["b"].min) == (0, None, None)


def test_profile_counts_nan_as_value(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "x double")
    row = profiling.column_profile(df, distinct=True).first()
    assert (row.rows, row.nulls, row.distinct_values, row.data_type) == (3, 1, 2, "double")


def test_rows_rebuild_keeps_nulls_and_types(spark):
    from meadow.sources.rows import rebuild_from_rows, table_from_rows

    schema = "id bigint, x double, label string, n int"
    rows = [(1, None, "a", 3), (2, float("nan"), None, None), (3, 1.5, "", 0)]
    original = table_from_rows(spark, rows, schema)
    rebuilt = rebuild_from_rows(original.repartition(2), original.schema)
    assert rebuilt.schema == original.schema
    got = sorted(rebuilt.collect(), key=lambda r: r.id)
    assert [(r.id, r.label, r.n) for r in got] == [(1, "a", 3), (2, None, None), (3, "", 0)]
    assert got[0].x is None and got[1].x != got[1].x and got[2].x == 1.5
