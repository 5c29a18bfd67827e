"""Feature, classification and clustering jobs over ``specimens``.

Classification uses specimens with all four measurements and a species,
split 70/30 by a hash of the specimen id with seed 42. Clustering uses the
same complete rows, with the species index deliberately included as the
fifth vector slot, as the project's clustering job has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadow.operators import classification, clustering, estimates, features, label_checks, persistence, tuning
from meadow.session import input_folder, input_version, job_folder
from meadow.tables import read_table, table_path

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
CLUSTER_FEATURES = (*MEASURES, "species_index")
SEED = 42


def _specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every specimen in a repeatable 70/30 split."""
    return features.hash_split(_specimens(spark, data_dir).select("specimen_id"), ["specimen_id"], seed=SEED)


def feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measurements of every complete specimen as one dense vector."""
    complete = features.complete_rows(_specimens(spark, data_dir), MEASURES)
    return features.assemble_array(complete, MEASURES).select("specimen_id", "species", "features")


def feature_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete specimen's measurement vector and its unit-length scaling."""
    complete = features.complete_rows(_specimens(spark, data_dir), MEASURES)
    return features.normalize_array(complete, MEASURES).select("specimen_id", "features", "normalized")


def species_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species labels numbered by falling frequency over all rows."""
    return features.label_index_table(spark, _specimens(spark, data_dir).select("species"), "species")


def categorical_feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical slots among the measurements and bloom count, with their codes."""
    return features.categorical_slots(spark, _specimens(spark, data_dir), (*MEASURES, "bloom_count"))


def split_usable(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test specimens: complete, labelled rows split 70/30 by id."""
    usable = features.complete_rows(_specimens(spark, data_dir), (*MEASURES, "species"))
    sided = features.hash_split(usable, ["specimen_id"], seed=SEED)
    train = sided.where(F.col("side") == "train").drop("side")
    test = sided.where(F.col("side") == "test").drop("side")
    return train, test


def fit_species_classifier(spark: SparkSession, data_dir: str, algorithm: str):
    """Fit the tree or forest on training specimens; returns it and its scored test rows."""
    train, test = split_usable(spark, data_dir)
    fitted = classification.fit_classifier(train, MEASURES, "species", algorithm=algorithm, seed=SEED)
    scored = fitted.score(fitted.index_labels(test))
    return fitted, scored


_SCORED_COLUMNS = ("specimen_id", "species", "label_index", "prediction", "predicted_species", "probability")


def _classify(spark: SparkSession, data_dir: str, algorithm: str, job: str) -> DataFrame:
    _, scored = fit_species_classifier(spark, data_dir, algorithm)
    return written(spark, scored.select(*_SCORED_COLUMNS), job_folder(spark, job))


def species_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-tree predictions for held-out specimens, written as a table."""
    return _classify(spark, data_dir, "tree", "species_tree_classifier")


def species_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-tree random-forest predictions for held-out specimens, written as a table."""
    return _classify(spark, data_dir, "forest", "species_forest_classifier")


def tree_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted F1, precision and recall of the tree on held-out specimens."""
    _, scored = fit_species_classifier(spark, data_dir, "tree")
    return classification.classification_metrics(scored)


def forest_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same four metrics for the ten-tree forest."""
    _, scored = fit_species_classifier(spark, data_dir, "forest")
    return classification.classification_metrics(scored)


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and forest metrics side by side on one split and label index."""
    train, test = split_usable(spark, data_dir)
    tree = classification.fit_classifier(train, MEASURES, "species", algorithm="tree", seed=SEED)
    forest = classification.fit_classifier(
        train, MEASURES, "species", algorithm="forest", seed=SEED, label_model=tree.label_model
    )
    indexed = tree.index_labels(test)
    rows = []
    for name, fitted in (("decision_tree", tree), ("random_forest", forest)):
        metrics = classification.classification_metrics(fitted.score(indexed))
        rows.append(metrics.select(F.lit(name).alias("model"), "*"))
    return rows[0].unionByName(rows[1])


def species_tree_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of six tree settings; the best one is refitted, tested and saved.

    Of equally accurate settings the shallower one is chosen, then ``gini``. Only the chosen
    setting has a ``test_accuracy``.
    """
    train, test = split_usable(spark, data_dir)
    settings = tuning.cross_validated_accuracy(
        train, ["specimen_id"], MEASURES, "species", impurities=("gini", "entropy"), depths=(2, 5, 8), seed=SEED
    )
    impurity, depth, _ = min(settings, key=lambda s: (-s[2], s[1], s[0] != "gini"))
    fitted = classification.fit_classifier(train, MEASURES, "species", seed=SEED, max_depth=depth, impurity=impurity)
    persistence.save(fitted.scorer, f"{job_folder(spark, 'species_tree_tuning')}/model")
    accuracy = classification.classification_metrics(fitted.score(fitted.index_labels(test))).first().accuracy
    rows = [(i, d, a, (i, d) == (impurity, depth), accuracy if (i, d) == (impurity, depth) else None) for i, d, a in settings]
    return spark.createDataFrame(
        rows, "impurity string, max_depth int, cv_accuracy double, chosen boolean, test_accuracy double"
    )


def missing_measurement_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate for every missing measurement, from what else is known of the specimen."""
    return estimates.estimate_missing(_specimens(spark, data_dir), "specimen_id", MEASURES, "species", seed=SEED)


def suspect_species_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens whose measurements speak for another species than their label."""
    return label_checks.doubtful_labels(_specimens(spark, data_dir), "specimen_id", MEASURES, "species", seed=SEED)


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the tree's impurity reduction owed to each measurement."""
    train, _ = split_usable(spark, data_dir)
    fitted = classification.fit_classifier(train, MEASURES, "species", algorithm="tree", seed=SEED)
    return classification.feature_importances(spark, fitted)


def tree_leaf_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf reached by held-out specimens, with its rule and size."""
    fitted, scored = fit_species_classifier(spark, data_dir, "tree")
    segments = classification.leaf_segments(spark, fitted, scored)
    return segments.withColumnRenamed("predicted_label", "predicted_species")


def tree_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the fitted tree scorer for the specimens in ``data_dir`` is saved."""
    version = input_version(spark, table_path(data_dir, "specimens"))
    return f"{input_folder(spark, 'species_tree_model', data_dir, version)}/model"


def save_tree_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the tree scorer on the training specimens and save it; returns its path."""
    fitted, _ = fit_species_classifier(spark, data_dir, "tree")
    return persistence.save(fitted.scorer, tree_model_path(spark, data_dir), overwrite=True)


def tree_model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted tree scorer, load it back and score every complete specimen."""
    scorer = persistence.load_model(save_tree_model(spark, data_dir))
    complete = features.complete_rows(_specimens(spark, data_dir), MEASURES)
    scored = scorer.transform(complete).select("specimen_id", "prediction", "predicted_species")
    return written(spark, scored, job_folder(spark, "tree_model_batch_scoring"))


def cluster_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens with all four measurements and a species: the rows clustering uses."""
    return features.complete_rows(_specimens(spark, data_dir), (*MEASURES, "species"))


def _fit_rows(rows: DataFrame) -> DataFrame:
    return clustering.dealt_out(rows, (*MEASURES, "species"))


def _assign(fitted, rows: DataFrame) -> DataFrame:
    return fitted.transform(rows).select("specimen_id", "species", F.col("cluster").cast("int").alias("cluster"))


def fit_species_clusters(spark: SparkSession, data_dir: str):
    """The fitted label-index, normalise and k-means pipeline, and its input rows.

    It is fitted once for the same specimen files and then loaded, since another fit
    may number or place the clusters differently; so all reports describe the same clusters.
    """
    rows = cluster_input(spark, data_dir)
    version = input_version(spark, table_path(data_dir, "specimens"))
    path = f"{input_folder(spark, 'species_clusters', data_dir, version)}/model"
    if not persistence.is_saved(spark, path):
        persistence.save(clustering.kmeans_pipeline(MEASURES, label="species").fit(_fit_rows(rows)), path, overwrite=True)
    return persistence.load_model(path), rows


def specimen_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete, labelled specimen assigned to one of three k-means clusters."""
    fitted, rows = fit_species_clusters(spark, data_dir)
    return written(spark, _assign(fitted, rows), job_folder(spark, "specimen_kmeans"))


def kmeans_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of the three centres in the normalised five-slot space."""
    fitted, _ = fit_species_clusters(spark, data_dir)
    return clustering.cluster_centers(spark, fitted, CLUSTER_FEATURES)


def kmeans_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens assigned to each cluster."""
    fitted, rows = fit_species_clusters(spark, data_dir)
    return clustering.cluster_sizes(_assign(fitted, rows))


def kmeans_species_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters cross-tabulated against species labels."""
    fitted, rows = fit_species_clusters(spark, data_dir)
    return clustering.contingency(_assign(fitted, rows), "species")


def kmeans_without_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering job with the species index left out of the vector.

    Clusters then come from the four measurements alone, so comparing them
    with species says how well the measurements separate the species.
    """
    rows = cluster_input(spark, data_dir)
    fitted = clustering.kmeans_pipeline(MEASURES, label="species", include_label=False).fit(_fit_rows(rows))
    return _assign(fitted, rows)


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster cost of the clustering job for k from 2 to 6.

    The same normalise-then-k-means job, refitted for each k; where the cost
    stops falling steeply suggests how many clusters suit the specimens.
    """
    pipeline = clustering.kmeans_pipeline(MEASURES, label="species")
    return clustering.cost_by_k(_fit_rows(cluster_input(spark, data_dir)), pipeline, range(2, 7), job_folder(spark, "kmeans_cost_by_k"))


def kmeans_definition_save_reload_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the unfitted pipeline, refuse a plain second save, overwrite, reload and fit."""
    folder = job_folder(spark, "kmeans_definition")
    path = f"{folder}/pipeline"
    definition = clustering.kmeans_pipeline(MEASURES, label="species")
    persistence.save(definition, path)
    try:
        persistence.save(definition, path)
    except Exception as refused:  # MLlib refuses to replace a saved stage without overwrite
        if "overwrite" not in str(refused).lower() and "exists" not in str(refused).lower():
            raise
    else:
        raise RuntimeError(f"saving twice to {path} did not fail")
    persistence.save(definition, path, overwrite=True)
    rows = cluster_input(spark, data_dir)
    fitted = persistence.load_pipeline(path).fit(_fit_rows(rows))
    return written(spark, _assign(fitted, rows), f"{folder}/assignments")


def kmeans_model_reload_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted k-means pipeline, load it back and score the specimens."""
    fitted, rows = fit_species_clusters(spark, data_dir)
    folder = job_folder(spark, "kmeans_model")
    persistence.save(fitted, f"{folder}/model")
    reloaded = persistence.load_model(f"{folder}/model")
    return written(spark, _assign(reloaded, rows), f"{folder}/assignments")


_COMPLETE = " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)
_NORM = "sqrt(" + " + ".join(f"{m} * {m}" for m in MEASURES) + ")"

# DuckDB statements stating what the feature jobs return.
FEATURE_ASSEMBLY_SQL = f"""
SELECT specimen_id, species, [{', '.join(MEASURES)}]::DOUBLE[] AS features FROM specimens WHERE {_COMPLETE}
"""

FEATURE_NORMALIZATION_SQL = f"""
SELECT specimen_id, [{', '.join(MEASURES)}]::DOUBLE[] AS features,
       CASE WHEN {_NORM} = 0 THEN [{', '.join(MEASURES)}]::DOUBLE[]
            ELSE [{', '.join(f'{m} / {_NORM}' for m in MEASURES)}]::DOUBLE[] END AS normalized
FROM specimens WHERE {_COMPLETE}
"""

SPECIES_LABEL_INDEX_SQL = """
SELECT species AS label, CAST(count(*) AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS label_index
FROM specimens WHERE species IS NOT NULL GROUP BY species
"""
