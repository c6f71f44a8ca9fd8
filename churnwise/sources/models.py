"""Saving and restoring fitted pipelines."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def save_model(model: PipelineModel, uri: str) -> None:
    """Store a fitted pipeline at ``uri``, replacing any earlier one."""
    model.write().overwrite().save(uri)


def load_model(uri: str) -> PipelineModel:
    """Restore a fitted pipeline for scoring."""
    return PipelineModel.load(uri)



def model_exists(spark: SparkSession, uri: str) -> bool:
    """True when a saved pipeline is present at ``uri`` (its metadata can be read)."""
    try:
        spark.read.text(f"{uri.rstrip('/')}/metadata")
        return True
    except AnalysisException:
        return False
