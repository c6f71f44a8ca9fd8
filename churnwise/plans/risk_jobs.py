"""Jobs that warn before users leave, and that watch the churn model's inputs.

Snapshots and models of a folder's log are stored in the session's shared
folder and built first if there are none.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from churnwise.models import early_warning, inputs, training
from churnwise.operators import clustering
from churnwise.operators import early_warning as snapshots
from churnwise.plans.feature_jobs import stored_features
from churnwise.plans.model_jobs import stored_model
from churnwise.sources.log import read_table_log, table_path
from churnwise.sources.models import load_model, model_exists, save_model
from churnwise.sources.storage import job_folder, table_exists
from churnwise.sources.tasks import enough_tasks


def _folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    return job_folder(spark, name, table_path(tables_dir, "listen_events"))


def early_warning_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly snapshots of the log's users, labelled with what followed."""
    return snapshots.early_warning_features(read_table_log(spark, tables_dir))


def _stored_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _folder(spark, tables_dir, "snapshots")
    if not table_exists(spark, path):
        log = read_table_log(spark, tables_dir)
        with enough_tasks(log):
            snapshots.early_warning_features(log).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_early_warning_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the early-warning model; metrics of its training and test rows."""
    trained = early_warning.train_early_warning_model(_stored_snapshots(spark, tables_dir))
    save_model(trained.model, _folder(spark, tables_dir, "early_warning_model"))
    return trained.metrics


def _early_warning_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    path = _folder(spark, tables_dir, "early_warning_model")
    if not model_exists(spark, path):
        train_early_warning_model(spark, tables_dir)
    return load_model(path)


def users_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact list of a retention campaign, most endangered users first."""
    users = stored_features(spark, tables_dir)
    return early_warning.users_at_risk(_early_warning_model(spark, tables_dir), users, read_table_log(spark, tables_dir))


def risk_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What raises the risk of each user in the contact list, so that an offer can address it."""
    users = stored_features(spark, tables_dir)
    return inputs.risk_reasons(_early_warning_model(spark, tables_dir), users, read_table_log(spark, tables_dir))


def campaign_gain_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users about to leave that campaigns of ten sizes would have reached."""
    return early_warning.campaign_gain(_early_warning_model(spark, tables_dir), _stored_snapshots(spark, tables_dir))


def churn_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inputs of the churn model by what they contribute on held-out users."""
    return inputs.churn_drivers(stored_model(spark, tables_dir), stored_features(spark, tables_dir))


def form_post_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between posted scoring forms and the churn model's training users."""
    requests = spark.read.parquet(table_path(tables_dir, "score_requests"))
    return inputs.form_post_drift(requests, stored_features(spark, tables_dir))


def train_with_taste_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the churn model with and without taste groups as an input."""
    clusters = clustering.cluster_play_matrix(read_table_log(spark, tables_dir))
    return training.compare_taste_groups(stored_features(spark, tables_dir), clusters)
