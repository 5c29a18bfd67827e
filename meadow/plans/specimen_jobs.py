"""Exploration jobs over the ``specimens`` table and the profile of all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadow.operators import drift, profiling, quantiles, repair
from meadow.session import job_folder
from meadow.sources.rows import rebuild_from_rows
from meadow.tables import SOURCE_TABLES, read_table

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def _specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the six source tables."""
    return profiling.row_counts({name: read_table(spark, data_dir, name) for name in SOURCE_TABLES})


def specimen_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of ``specimens`` with its type, row count and null count."""
    return profiling.column_profile(_specimens(spark, data_dir))


def all_tables_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row, null and distinct-value counts of every column of every source table."""
    result = None
    for name in SOURCE_TABLES:
        part = profiling.column_profile(read_table(spark, data_dir, name), distinct=True)
        part = part.select(F.lit(name).alias("table_name"), "*")
        result = part if result is None else result.unionByName(part)
    return result


def sepal_length_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sepal length over all non-null values, with their number."""
    return _specimens(spark, data_dir).agg(
        F.count("sepal_length").alias("n"), F.avg("sepal_length").alias("sepal_length_mean")
    )


def distinct_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species labels, compared exactly; null is one value."""
    return _specimens(spark, data_dir).select("species").distinct()


def sepal_width_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of sepal width."""
    return profiling.describe(_specimens(spark, data_dir), ["sepal_width"]).drop("measure")


def measurement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of the four measurements, with the rows it rests on."""
    return profiling.correlations(_specimens(spark, data_dir), MEASURES)


def specimen_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements more than three quartile distances outside the middle half of their species."""
    return quantiles.outliers(
        _specimens(spark, data_dir), ["specimen_id"], "species", MEASURES, job_folder(spark, "specimen_outliers")
    )


def specimen_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The specimens with millimetres turned into centimetres and one spelling of each species, written as a table."""
    folder = job_folder(spark, "specimen_table_repair")
    repaired = repair.repair_units(_specimens(spark, data_dir), MEASURES, "species", f"{folder}/dealt")
    repaired.write.parquet(f"{folder}/specimens")
    return spark.read.parquet(f"{folder}/specimens")


def measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's measurements have moved from all earlier ones, from 0 to 1."""
    return drift.weekly_drift(_specimens(spark, data_dir), "measured_at", MEASURES, job_folder(spark, "measurement_drift"))


def species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens per species label, most frequent first, ties by label, null last."""
    return profiling.value_counts(_specimens(spark, data_dir), "species")


def specimens_by_sepal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table sorted by sepal width (nulls first), ties by specimen id."""
    return _specimens(spark, data_dir).orderBy(F.asc_nulls_first("sepal_width"), F.asc("specimen_id"))


def widest_sepals_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty specimens with the widest sepals; ties go to smaller ids."""
    return (
        _specimens(spark, data_dir)
        .orderBy(F.desc_nulls_last("sepal_width"), F.asc("specimen_id"))
        .limit(20)
    )


def specimen_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows for a quick look; no order is promised."""
    return _specimens(spark, data_dir).limit(10)


def species_sql_projection(spark: SparkSession, data_dir: str, species: str = "alpina") -> DataFrame:
    """Sepal and petal length of every specimen of one species, through a named view and SQL."""
    _specimens(spark, data_dir).createOrReplaceTempView("specimens")
    return spark.sql(
        "SELECT sepal_length, petal_length, species FROM specimens WHERE species = :species",
        args={"species": species},
    )


def wide_petal_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens whose petal width is strictly greater than 0.5."""
    return _specimens(spark, data_dir).where("petal_width > 0.5")


def specimens_rebuilt_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table from its distributed rows and its schema.

    The rows travel as Arrow batches and the table is built again from them
    with the original schema: names, order, types and nullability.
    """
    specimens = _specimens(spark, data_dir)
    return rebuild_from_rows(specimens, specimens.schema)


def describe_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each measurement per species label (null is a group)."""
    return profiling.describe(_specimens(spark, data_dir), MEASURES, by=("species",))


def measurement_quantiles_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the four measurements."""
    return profiling.approx_quantiles(_specimens(spark, data_dir), MEASURES, (0.25, 0.5, 0.75))


def distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct combinations of the measurements and species with their frequency."""
    return profiling.distinct_with_counts(_specimens(spark, data_dir), (*MEASURES, "species"))


_ALL_COLUMNS = "specimen_id, sepal_length, sepal_width, petal_length, petal_width, bloom_count, species, measured_at"
_SPECIMEN_TYPES = (
    ("specimen_id", "bigint"),
    ("sepal_length", "double"),
    ("sepal_width", "double"),
    ("petal_length", "double"),
    ("petal_width", "double"),
    ("bloom_count", "int"),
    ("species", "string"),
    ("measured_at", "timestamp"),
)

# DuckDB statements stating what the specimen jobs return, over views named after the tables.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in SOURCE_TABLES
)

SPECIMEN_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM specimens"
    for i, (c, t) in enumerate(_SPECIMEN_TYPES)
)

SEPAL_LENGTH_MEAN_SQL = "SELECT CAST(count(sepal_length) AS BIGINT) AS n, avg(sepal_length) AS sepal_length_mean FROM specimens"

DISTINCT_SPECIES_SQL = "SELECT DISTINCT species FROM specimens"

MEASUREMENT_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, "
    f"CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS rows, "
    f"corr({a}, {b}) AS correlation FROM specimens"
    for i, a in enumerate(MEASURES)
    for b in MEASURES[i + 1 :]
)

SEPAL_WIDTH_DESCRIBE_SQL = """
SELECT CAST(count(sepal_width) AS BIGINT) AS count, avg(sepal_width) AS mean,
       stddev_samp(sepal_width) AS stddev, min(sepal_width) AS min, max(sepal_width) AS max
FROM specimens
"""

SPECIMEN_OUTLIERS_SQL = f"""
WITH v AS (
  SELECT specimen_id, species, measure, value
  FROM (UNPIVOT (SELECT specimen_id, species, {", ".join(MEASURES)} FROM specimens)
        ON {", ".join(MEASURES)} INTO NAME measure VALUE value)
  WHERE isfinite(value)
), q AS (
  SELECT species, measure, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75 FROM v GROUP BY ALL
)
SELECT v.specimen_id, v.species, v.measure, v.value, q.q25, q.q75
FROM v JOIN q ON v.species IS NOT DISTINCT FROM q.species AND v.measure = q.measure
WHERE value < q25 - 3 * (q75 - q25) - 1e-6 OR value > q75 + 3 * (q75 - q25) + 1e-6
"""

_USABLE = ", ".join(f"CASE WHEN isfinite({m}) AND {m} > 0 THEN {m} END AS {m}" for m in MEASURES)
_EXCESS = ", ".join(f"ln(t.{m} / typical.{m})" for m in MEASURES)
SPECIMEN_TABLE_REPAIR_SQL = f"""
WITH t AS (
  SELECT specimen_id, {_USABLE}, bloom_count, measured_at,
         nullif(regexp_replace(lower(species), '^\\s+|\\s+$', '', 'g'), '') AS species
  FROM specimens
), typical AS (
  SELECT species, {", ".join(f"median({m}) AS {m}" for m in MEASURES)} FROM t GROUP BY species
), judged AS (
  SELECT t.*, coalesce(list_avg([{_EXCESS}]) > ln(10) / 2, false) AS in_mm
  FROM t JOIN typical ON t.species IS NOT DISTINCT FROM typical.species
)
SELECT specimen_id, {", ".join(f"CASE WHEN in_mm THEN {m} / 10 ELSE {m} END AS {m}" for m in MEASURES)},
       bloom_count, species, measured_at, in_mm
FROM judged
"""

MEASUREMENT_DRIFT_SQL = f"""
WITH v AS (
  SELECT date_trunc('week', measured_at)::DATE AS week_start, measure, CASE WHEN isfinite(value) THEN value END AS value
  FROM (UNPIVOT (SELECT measured_at, {", ".join(MEASURES)} FROM specimens)
        ON {", ".join(MEASURES)} INTO NAME measure VALUE value)
), weeks AS (
  SELECT w.week_start, m.measure, count(v.value) AS measured
  FROM (SELECT DISTINCT date_trunc('week', measured_at)::DATE AS week_start FROM specimens WHERE measured_at IS NOT NULL) w
  CROSS JOIN (SELECT unnest({list(MEASURES)}) AS measure) m
  LEFT JOIN v ON v.week_start = w.week_start AND v.measure = m.measure
  GROUP BY ALL
), counts AS (
  SELECT week_start, measure, value, count(*) AS times FROM v WHERE value IS NOT NULL GROUP BY ALL
), own AS (
  SELECT w.week_start, w.measure, w.measured, x.value,
         sum(coalesce(times, 0)) OVER (PARTITION BY w.week_start, w.measure ORDER BY x.value) AS up_to
  FROM weeks w JOIN (SELECT DISTINCT measure, value FROM counts) x ON w.measure = x.measure
  LEFT JOIN counts c ON c.week_start = w.week_start AND c.measure = w.measure AND c.value = x.value
), both_sides AS (
  SELECT week_start, measure, measured, up_to,
         sum(up_to) OVER earlier AS earlier_up_to, sum(measured) OVER earlier AS earlier_measured
  FROM own
  WINDOW earlier AS (PARTITION BY measure, value ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), gaps AS (
  SELECT week_start, measure, max(abs(up_to / measured - earlier_up_to / earlier_measured)) AS drift
  FROM both_sides WHERE measured > 0 AND earlier_measured > 0 GROUP BY ALL
)
SELECT week_start, measure, measured, drift FROM weeks LEFT JOIN gaps USING (week_start, measure)
"""

SPECIES_COUNTS_SQL = """
SELECT species, CAST(count(*) AS BIGINT) AS count FROM specimens
GROUP BY species ORDER BY count DESC, species ASC NULLS LAST
"""

SPECIMENS_BY_SEPAL_WIDTH_SQL = f"SELECT {_ALL_COLUMNS} FROM specimens ORDER BY sepal_width ASC NULLS FIRST, specimen_id"

WIDEST_SEPALS_TOP20_SQL = f"""
SELECT {_ALL_COLUMNS} FROM specimens ORDER BY sepal_width DESC NULLS LAST, specimen_id LIMIT 20
"""

SPECIES_SQL_PROJECTION_SQL = "SELECT sepal_length, petal_length, species FROM specimens WHERE species = 'alpina'"

WIDE_PETAL_FILTER_SQL = f"SELECT {_ALL_COLUMNS} FROM specimens WHERE petal_width > 0.5"

SPECIMENS_REBUILT_FROM_ROWS_SQL = f"SELECT {_ALL_COLUMNS} FROM specimens"

DESCRIBE_BY_SPECIES_SQL = " UNION ALL ".join(
    f"SELECT species, '{m}' AS measure, CAST(count({m}) AS BIGINT) AS count, avg({m}) AS mean, "
    f"stddev_samp({m}) AS stddev, min({m}) AS min, max({m}) AS max FROM specimens GROUP BY species"
    for m in MEASURES
)

DISTINCT_MEASUREMENTS_SQL = f"""
SELECT {', '.join(MEASURES)}, species, CAST(count(*) AS BIGINT) AS rows
FROM specimens GROUP BY {', '.join(MEASURES)}, species
"""

# Column types of the six source tables, in table order, for the profile statement.
_SOURCE_TYPES = {
    "specimens": _SPECIMEN_TYPES,
    "specimen_csv": (("file_name", "string"), ("line_no", "int"), ("line", "string")),
    "doc_lines": (("doc_name", "string"), ("line_no", "bigint"), ("line", "string")),
    "link_lines": (("file_name", "string"), ("line_no", "bigint"), ("line", "string")),
    "site_directory": (("site_name", "string"), ("url", "string")),
    "site_requests": (
        ("request_id", "bigint"),
        ("site_name", "string"),
        ("path", "string"),
        ("bytes", "bigint"),
        ("requested_at", "timestamp"),
        ("logged_at", "timestamp"),
    ),
}

ALL_TABLES_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS position, '{c}' AS column_name, '{ty}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {t}"
    for t, columns in _SOURCE_TYPES.items()
    for i, (c, ty) in enumerate(columns)
)
