"""Estimates for missing measurements, from whatever else is known of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meadow.operators.features import assembler, label_indexer

# Stands for an unknown measurement; far below any known one, so that a tree can part the two.
UNKNOWN = -1e9


def _finite(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def estimate_missing(rows: DataFrame, key: str, measures: Sequence[str], label: str, seed: int, max_depth: int = 8) -> DataFrame:
    """One row for each null among the ``measures``: ``key``, ``measure`` and its ``estimate``.

    A regression tree for each measure learns from the rows that have it, with the other
    measures and the ``label`` to go by. It sees each of these rows twice, the second time
    with some of them hidden at random, so it also learns what to answer when little or
    nothing else is known. Estimates lie within the known values; they are null if a
    measure has none. NaN and infinite values are neither known nor missing.
    """
    clean = rows.select(key, *[_finite(m).alias(m) for m in measures], *[F.col(m).isNull().alias(f"{m} missing") for m in measures], label)
    known = clean.agg(*[f(m).alias(f"{name} {m}") for m in measures for name, f in (("least", F.min), ("most", F.max))]).first()
    index = label_indexer(label, "label_index", handle_invalid="keep").fit(clean.where(F.col(label).isNotNull()))
    bins = max(32, len(index.labels) + 2)
    found = None
    for number, measure in enumerate(measures):
        gaps = clean.where(F.col(f"{measure} missing"))
        least, most = known[f"least {measure}"], known[f"most {measure}"]
        if least is None:
            estimated = gaps.select(key, F.lit(measure).alias("measure"), F.lit(None).cast("double").alias("estimate"))
        else:
            others = [m for m in measures if m != measure]

            def hidden(place: int) -> Column:
                bits = F.xxhash64(F.lit(seed + number), F.col(key))
                return F.col("again") & (F.shiftright(bits, place).bitwiseAND(1) == 1)

            taught = clean.where(F.col(measure).isNotNull()).withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
            taught = taught.select(
                F.col(measure).alias("truth"),
                *[F.when(~hidden(i), F.col(m)).alias(m) for i, m in enumerate(others)],
                F.when(~hidden(len(others)), F.col(label)).alias(label),
            ).fillna(UNKNOWN, others)
            tree = DecisionTreeRegressor(
                featuresCol="known", labelCol="truth", predictionCol="estimate", maxDepth=max_depth, maxBins=bins, seed=seed
            )
            model = Pipeline(stages=[index, assembler([*others, "label_index"], "known"), tree]).fit(taught)
            estimate = F.greatest(F.lit(least), F.least(F.lit(most), F.col("estimate")))
            estimated = model.transform(gaps.fillna(UNKNOWN, others)).select(
                key, F.lit(measure).alias("measure"), estimate.alias("estimate")
            )
        found = estimated if found is None else found.unionByName(estimated)
    return found
