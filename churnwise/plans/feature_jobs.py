"""The feature-table job and the reports built on the stored table.

``build_feature_table`` is the batch job: log path in, feature table out.
The ``(spark, tables_dir)`` functions run it into the session's shared
folder and read the stored table back, so every report below works from
the same materialised table instead of recomputing features from events.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import reports
from churnwise.operators.features import user_features
from churnwise.sources.features import read_features, write_features
from churnwise.sources.log import read_log, read_log_json, table_path
from churnwise.sources.storage import job_folder, table_exists
from churnwise.sources.tasks import enough_tasks


def build_feature_table(spark: SparkSession, log_path: str, out_path: str, chart_size: int = 100) -> DataFrame:
    """Read the log (JSON lines or Parquet) with its declared schema and store the features.

    Anonymous events (NULL or '' user id) are dropped by the feature
    builder; the stored table is replaced, never appended to.
    """
    is_json = log_path.rstrip("/").endswith((".json", ".jsonl", ".json.gz"))
    log = read_log_json(spark, log_path) if is_json else read_log(spark, log_path)
    with enough_tasks(log):
        write_features(user_features(log, chart_size), out_path)
    return read_features(spark, out_path)


def stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of ``tables_dir``'s log, built once per session folder."""
    log_path = table_path(tables_dir, "listen_events")
    out = job_folder(spark, "features", log_path)
    if table_exists(spark, out):
        return read_features(spark, out)
    return build_feature_table(spark, log_path, out)


def build_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the feature table for ``tables_dir`` and return it."""
    log_path = table_path(tables_dir, "listen_events")
    return build_feature_table(spark, log_path, job_folder(spark, "features", log_path))


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_rate(stored_features(spark, tables_dir))


def dashboard_churn_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_churn_shares(stored_features(spark, tables_dir))


def dashboard_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_box_stats(stored_features(spark, tables_dir))


def feature_stats_by_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feature_stats_by_churn(stored_features(spark, tables_dir))


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_counts(stored_features(spark, tables_dir))


def churn_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_state(stored_features(spark, tables_dir))


def churn_by_tenure_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_tenure_band(stored_features(spark, tables_dir))


def churn_by_os_and_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_os_and_level(stored_features(spark, tables_dir))


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m churnwise.plans.feature_jobs LOG OUT``."""
    parser = argparse.ArgumentParser(description="Build the 34-column churn feature table from an activity log.")
    parser.add_argument("log_path", help="activity log: JSON lines or Parquet")
    parser.add_argument("out_path", help="where to store the feature table (Parquet, replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("churnwise-features").getOrCreate()
    build_feature_table(spark, args.log_path, args.out_path)


if __name__ == "__main__":
    main()
