"""Jobs that start from the raw CSV intake lines in ``specimen_csv``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadow.operators import classification, clustering, features, persistence
from meadow.plans.model_jobs import MEASURES, SEED, written
from meadow.session import job_folder
from meadow.sources import csv_lines
from meadow.tables import read_table

# Declared intake schema, bound by position.
SPECIMEN_COLUMNS = (
    ("sepal_length", "double"),
    ("sepal_width", "double"),
    ("petal_length", "double"),
    ("petal_width", "double"),
    ("species", "string"),
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimen_csv")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.read_typed_lines(_lines(spark, data_dir), SPECIMEN_COLUMNS)


def specimen_csv_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the intake files with the declared schema and write the typed table."""
    return written(spark, _typed(spark, data_dir), job_folder(spark, "specimen_csv_typed"))


def specimen_csv_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the intake files with header names and inferred column types."""
    return csv_lines.read_inferred_lines(_lines(spark, data_dir))


def specimen_csv_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intake file: data, short and long lines, and unreadable or empty cells per column."""
    return csv_lines.quality_report(_lines(spark, data_dir), SPECIMEN_COLUMNS)


def specimen_csv_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intake cell the typed load turns into a null: file, line, column, raw text and problem."""
    return csv_lines.cell_rejects(_lines(spark, data_dir), SPECIMEN_COLUMNS)


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, labelled rows, parsed once and kept for the passes of a model fit."""
    rows = features.complete_rows(_typed(spark, data_dir), (*MEASURES, "species"))
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def csv_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classification job from raw intake lines.

    Loads the CSV lines, splits 70/30 by a hash of (file, line), fits the
    label index and a decision tree on the training rows, writes the scored
    test rows and the four metrics, and returns the scored rows.
    """
    rows = _usable(spark, data_dir)
    sided = features.hash_split(rows, ["file_name", "line_no"], seed=SEED)
    train = sided.where(F.col("side") == "train").drop("side")
    test = sided.where(F.col("side") == "test").drop("side")
    fitted = classification.fit_classifier(train, MEASURES, "species", algorithm="tree", seed=SEED)
    scored = fitted.score(fitted.index_labels(test))
    folder = job_folder(spark, "csv_tree_classifier")
    result = written(
        spark, scored.select("file_name", "line_no", "species", "predicted_species", "label_index", "prediction"),
        f"{folder}/scored",
    )
    written(spark, classification.classification_metrics(result), f"{folder}/metrics")
    rows.unpersist()
    return result.drop("label_index", "prediction")


def csv_kmeans_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering job from raw intake lines.

    Loads the CSV lines with the declared schema, saves the unfitted
    label-index, normalise and k-means pipeline, fits it, saves the fitted
    pipeline and writes the cluster of every complete, labelled row.
    """
    rows = _usable(spark, data_dir)
    folder = job_folder(spark, "csv_kmeans_clustering")
    definition = clustering.kmeans_pipeline(MEASURES, label="species")
    persistence.save(definition, f"{folder}/pipeline", overwrite=True)
    fitted = definition.fit(clustering.dealt_out(rows, (*MEASURES, "species")))
    persistence.save(fitted, f"{folder}/model", overwrite=True)
    assigned = fitted.transform(rows).select(
        "file_name", "line_no", "species", F.col("cluster").cast("int").alias("cluster")
    )
    result = written(spark, assigned, f"{folder}/assignments")
    rows.unpersist()
    return result
