"""Model jobs: split, encode, train, tune, compare and score churn classifiers.

``train_model`` and ``score_feature_table`` are the batch jobs (feature
table path and model path in). The ``(spark, tables_dir)`` functions run
them on the feature table of a folder's log, keeping the table and the
model in the session's shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.models import encoding, scoring, training
from churnwise.plans.feature_jobs import stored_features
from churnwise.sources.features import read_features
from churnwise.sources.log import table_path
from churnwise.sources.models import load_model, model_exists, save_model
from churnwise.sources.storage import job_folder


def train_model(spark: SparkSession, feature_path: str, model_path: str) -> DataFrame:
    """Read and check the stored feature table, fit on the training split, save the model.

    Returns the metrics of every split; an earlier model at ``model_path``
    is replaced.
    """
    trained = training.train_churn_model(read_features(spark, feature_path))
    save_model(trained.model, model_path)
    return trained.metrics


def score_feature_table(spark: SparkSession, feature_path: str, model_path: str) -> DataFrame:
    """Score every user of a stored feature table with a saved model."""
    return scoring.score_users(load_model(model_path), read_features(spark, feature_path))


def _feature_path(spark: SparkSession, tables_dir: str) -> str:
    stored_features(spark, tables_dir)
    return job_folder(spark, "features", table_path(tables_dir, "listen_events"))


def _model_path(spark: SparkSession, tables_dir: str) -> str:
    return job_folder(spark, "churn_model", table_path(tables_dir, "listen_events"))


def stored_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved churn model of a folder's log, trained first if there is none."""
    path = _model_path(spark, tables_dir)
    if not model_exists(spark, path):
        train_model(spark, _feature_path(spark, tables_dir), path)
    return load_model(path)


def split_users(spark: SparkSession, tables_dir: str, seed: int = encoding.SPLIT_SEED) -> DataFrame:
    return encoding.split_users(stored_features(spark, tables_dir), seed)


def category_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = encoding.with_split(stored_features(spark, tables_dir))
    return encoding.category_indices(users.where(F.col("split") == "train"))


def model_input_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.model_input_vectors(stored_features(spark, tables_dir))


def train_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_model(spark, _feature_path(spark, tables_dir), _model_path(spark, tables_dir))


def score_user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_users(stored_model(spark, tables_dir), stored_features(spark, tables_dir))


def score_form_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = spark.read.parquet(table_path(tables_dir, "score_requests"))
    return scoring.score_form_requests(stored_model(spark, tables_dir), requests)


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.compare_classifiers(stored_features(spark, tables_dir))


def tune_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    tuned = training.tune_gbt(stored_features(spark, tables_dir))
    save_model(tuned.model, job_folder(spark, "tuned_model", table_path(tables_dir, "listen_events")))
    return tuned.grid


def main(argv: list[str] | None = None) -> None:
    """Command line: train (FEATURES MODEL) or score (FEATURES MODEL OUT)."""
    parser = argparse.ArgumentParser(description="Train or apply the churn model.")
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train", help="fit on the training split and save the model")
    train.add_argument("feature_path")
    train.add_argument("model_path")
    score = sub.add_parser("score", help="score every user of a feature table")
    score.add_argument("feature_path")
    score.add_argument("model_path")
    score.add_argument("out_path")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("churnwise-model").getOrCreate()
    if args.command == "train":
        train_model(spark, args.feature_path, args.model_path).show(truncate=False)
    else:
        score_feature_table(spark, args.feature_path, args.model_path).write.mode("overwrite").parquet(args.out_path)


if __name__ == "__main__":
    main()
