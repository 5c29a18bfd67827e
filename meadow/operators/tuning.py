"""Choosing a tree's settings by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meadow.operators.features import assembler, hash_split, label_indexer


def cross_validated_accuracy(
    train: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    impurities: Sequence[str],
    depths: Sequence[int],
    folds: int = 3,
    seed: int = 42,
    max_categories: int = 4,
) -> list[tuple[str, int, float]]:
    """Impurity, depth and mean accuracy over the folds for every setting of a decision tree.

    A row's fold is fixed by a hash of its ``keys``, so all settings are tried on the same
    folds, however the rows are spread over tasks.
    """
    sides = [str(i) for i in range(folds)]
    # Another seed than the split into training and test rows, which uses the same keys.
    rows = hash_split(train, keys, weights=[1.0] * folds, seed=seed + 1, sides=sides)
    prepared = Pipeline(
        stages=[
            label_indexer(label, "label_index", handle_invalid="skip"),
            assembler(features, "features"),
            VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=max_categories, handleInvalid="keep"),
        ]
    )
    rows = prepared.fit(rows).transform(rows).select("label_index", "indexed_features", F.col("side").cast("int").alias("fold"))
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    tree = DecisionTreeClassifier(labelCol="label_index", featuresCol="indexed_features", maxBins=32, seed=seed)
    grid = ParamGridBuilder().addGrid(tree.impurity, list(impurities)).addGrid(tree.maxDepth, list(depths)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", metricName="accuracy")
    search = CrossValidator(
        estimator=tree, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds, foldCol="fold", seed=seed, parallelism=4
    )
    try:
        accuracies = search.fit(rows).avgMetrics
    finally:
        rows.unpersist()
    return [(setting[tree.impurity], setting[tree.maxDepth], float(a)) for setting, a in zip(grid, accuracies)]
