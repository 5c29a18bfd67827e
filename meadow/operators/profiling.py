"""Profiling and exploration operators: counts, completeness, summary statistics.

Everything here is a single aggregation whose result has one row per column,
measure or group, so the work is done by Spark's partial aggregation on the
executors; wide results are turned into rows only after aggregating.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (repeated rows included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def column_profile(df: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per column: position, name, SQL type, row count, null count.

    With ``distinct`` the row also carries ``distinct_values``, the exact
    number of distinct non-null values. NaN counts as a value, not a null.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(fields):
        aggs.append((F.count(F.lit(1)) - F.count(F.col(field.name))).alias(f"nulls_{i}"))
        if distinct:
            aggs.append(F.count_distinct(F.col(field.name)).alias(f"distinct_{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, field in enumerate(fields):
        members = [
            F.lit(i + 1).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("rows"),
            F.col(f"nulls_{i}").cast("bigint").alias("nulls"),
        ]
        if distinct:
            members.append(F.col(f"distinct_{i}").cast("bigint").alias("distinct_values"))
        entries.append(F.struct(*members))
    return wide.select(F.inline(F.array(*entries)))


def describe(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measure.

    One row per group and measure. Each measure skips only its own nulls;
    ``stddev`` is null below two values and the others are null with none.
    Statistics are aggregated per group first and unpivoted afterwards, so
    rows are never multiplied before the shuffle.
    """
    aggs = []
    for i, m in enumerate(measures):
        aggs += [
            F.count(m).alias(f"count_{i}"),
            F.avg(m).alias(f"mean_{i}"),
            F.stddev_samp(m).alias(f"stddev_{i}"),
            F.min(m).cast("double").alias(f"min_{i}"),
            F.max(m).cast("double").alias(f"max_{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"count_{i}").alias("count"),
            F.col(f"mean_{i}").alias("mean"),
            F.col(f"stddev_{i}").alias("stddev"),
            F.col(f"min_{i}").alias("min"),
            F.col(f"max_{i}").alias("max"),
        )
        for i, m in enumerate(measures)
    ]
    return wide.select(*by, F.inline(F.array(*entries)))


def correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pearson correlation of each pair of ``measures``, over the rows where both are present.

    One aggregation computes every pair (partial aggregation on each task),
    and the wide row is unpivoted afterwards. A pair with fewer than two rows
    or a constant side has no defined correlation.
    """
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [
            F.corr(a, b).alias(f"corr_{i}"),
            F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"rows_{i}"),
        ]
    entries = [
        F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.col(f"rows_{i}").alias("rows"),
            F.col(f"corr_{i}").alias("correlation"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value (null is its own value), most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last(column))
    )


def distinct_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (nulls equal) with how often each occurs."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))


def approx_quantiles(
    df: DataFrame, measures: Sequence[str], probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of each measure in bounded memory.

    Uses Spark's Greenwald-Khanna based ``percentile_approx``: each reported
    value is a value of the column whose rank is within ``n / accuracy`` of the
    exact rank. One row per measure with one column per probability.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(*[F.percentile_approx(m, probs, accuracy).alias(f"q_{i}") for i, m in enumerate(measures)])
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    entries = [
        F.struct(
            F.lit(m).alias("measure"),
            *[F.col(f"q_{i}")[j].cast("double").alias(name) for j, name in enumerate(names)],
        )
        for i, m in enumerate(measures)
    ]
    return wide.select(F.inline(F.array(*entries)))
