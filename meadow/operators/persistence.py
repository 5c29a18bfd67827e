"""Saving and loading pipelines and fitted models.

Saving to an existing path fails unless ``overwrite`` is asked for, as MLlib
does; loading returns the same stages with all their settings.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import SparkSession


def save(stage: Pipeline | PipelineModel, path: str, overwrite: bool = False) -> str:
    writer = stage.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_pipeline(path: str) -> Pipeline:
    return Pipeline.load(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether an MLlib stage has been saved at ``path`` (its metadata is readable)."""
    try:
        spark.read.text(f"{path}/metadata").limit(1).collect()
    except AnalysisException:
        return False
    return True
