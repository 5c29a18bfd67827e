"""Exact quantiles per group, with the values of large groups spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _equal(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition under which nulls equal each other."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def exact_quantiles(rows: DataFrame, by: Sequence[str], value: str, shares: dict[str, float], folder: str) -> DataFrame:
    """Quantiles of the finite ``value`` of each group: the ``by`` columns and one column for each of ``shares``.

    A quantile p is the value at position p * (n - 1) of the n ascending values, counted
    from 0 and interpolated between neighbours. Null is a group of its own; groups without
    a finite value have no row.

    Equal values are counted first. The distinct ones are then dealt to tasks in order, so a
    group of any size fills as many tasks as it needs; each task only has to know how many
    values of the group lie in tasks before it. ``folder`` takes the dealt values.
    """
    spark = rows.sparkSession
    finite = F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    (
        rows.where(finite)
        .groupBy(*by, F.col(value).alias("value"))
        .agg(F.count(F.lit(1)).alias("times"))
        .repartitionByRange(*by, "value")
        .withColumn("part", F.spark_partition_id())
        .write.parquet(folder)
    )
    dealt = spark.read.parquet(folder)
    parts = dealt.groupBy("part", *by).agg(F.sum("times").alias("in_part"))
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = parts.select(
        "part", *by, F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("offset"), F.sum("in_part").over(whole).alias("n")
    )
    inside = Window.partitionBy("part", *by).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("up_to", F.sum("times").over(inside))
    ranked = placed.join(offsets, (placed["part"] == offsets["part"]) & _equal(placed, offsets, by)).select(
        *[placed[c] for c in by], "value", "n", (F.col("offset") + F.col("up_to")).alias("end"), "times"
    )

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("end") > rank) & (F.col("end") - F.col("times") <= rank), F.col("value")))

    found, quantiles = [], []
    for name, share in shares.items():
        position = F.lit(share) * (F.col("n") - 1)
        found += [
            at(F.floor(position)).alias(f"{name} low"),
            at(F.ceil(position)).alias(f"{name} high"),
            F.max(position - F.floor(position)).alias(f"{name} part"),
        ]
        low, high = F.col(f"`{name} low`"), F.col(f"`{name} high`")
        quantiles.append((low + (high - low) * F.col(f"`{name} part`")).alias(name))
    return ranked.groupBy(*by).agg(*found).select(*by, *quantiles)


def outliers(
    rows: DataFrame, keep: Sequence[str], group: str, measures: Sequence[str], folder: str, reach: float = 3.0, slack: float = 1e-6
) -> DataFrame:
    """Finite measurements that lie far outside the middle half of their group.

    One row for each ``measure`` of a row whose ``value`` lies more than ``reach`` times the
    distance between the group's quartiles below ``q25`` or above ``q75``. Values within
    ``slack`` of a limit count as inside.
    """
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    long = rows.select(*keep, group, F.inline(F.array(*pairs)))
    quartiles = exact_quantiles(long, [group, "measure"], "value", {"q25": 0.25, "q75": 0.75}, folder)
    margin = reach * (F.col("q75") - F.col("q25")) + slack
    finite = ~F.isnan("value") & (F.abs("value") != float("inf"))
    return (
        long.where(finite)
        .join(quartiles, _equal(long, quartiles, [group, "measure"]))
        .where((F.col("value") < F.col("q25") - margin) | (F.col("value") > F.col("q75") + margin))
        .select(*[long[c] for c in (*keep, group, "measure")], "value", "q25", "q75")
    )
