"""Jobs that maintain stored tables: ingest, late-event merge and feature refresh."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources import event_store, ingest
from churnwise.operators.features import feature_changes
from churnwise.plans import feature_store
from churnwise.plans.feature_jobs import stored_features
from churnwise.sources.features import read_features
from churnwise.sources.log import read_log, read_log_json, table_path
from churnwise.sources.storage import job_folder


def ingest_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest a folder's log: valid rows stored by day, invalid rows quarantined."""
    log_path = table_path(tables_dir, "listen_events")
    folder = job_folder(spark, "ingest", log_path)
    return ingest.ingest_event_log(spark, log_path, f"{folder}/events", f"{folder}/quarantine")


def merged_event_store(spark: SparkSession, tables_dir: str) -> str:
    """Store a folder's log (distinct events by day), merge its late delivery, return the path."""
    log_path = table_path(tables_dir, "listen_events")
    path = f"{job_folder(spark, 'event_store', log_path)}/events"
    if not event_store.store_exists(spark, path):
        event_store.store_event_log(read_log(spark, log_path), path)
    delivery = read_log(spark, table_path(tables_dir, "late_listen_events"))
    event_store.merge_late_events(spark, delivery, path)
    return path


def merge_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log after merging the late delivery: each distinct event once."""
    return event_store.read_event_store(spark, merged_event_store(spark, tables_dir))


def refresh_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of the log, refreshed incrementally after the late delivery.

    The store is created from ``listen_events`` (distinct events, feature
    parts, charts and features), then ``late_listen_events`` is folded in:
    only its new events are aggregated, and only changed users are upserted.
    """
    log_path = table_path(tables_dir, "listen_events")
    folder = f"{job_folder(spark, 'feature_store', log_path)}/store"
    feature_store.create_feature_store(spark, read_log(spark, log_path), folder)
    feature_store.refresh_feature_store(spark, read_log(spark, table_path(tables_dir, "late_listen_events")), folder)
    return read_features(spark, f"{folder}/features")


def feature_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the late delivery changed in the feature table, to be looked at before new scores are used."""
    return feature_changes(stored_features(spark, tables_dir), refresh_user_features(spark, tables_dir))


def main(argv: list[str] | None = None) -> None:
    """Command line for the stored-table jobs.

    ``ingest LOG STORE QUARANTINE``, ``store LOG STORE``, ``merge STORE DELIVERY``, ``compact STORE``,
    ``create-features LOG FOLDER`` and ``refresh-features FOLDER DELIVERY``.
    Logs may be JSON lines or Parquet.
    """
    parser = argparse.ArgumentParser(description="Maintain the stored event log and feature store.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, args in {
        "ingest": ["log_path", "store_path", "quarantine_path"],
        "store": ["log_path", "store_path"],
        "merge": ["store_path", "delivery_path"],
        "compact": ["store_path"],
        "create-features": ["log_path", "folder"],
        "refresh-features": ["folder", "delivery_path"],
    }.items():
        command = sub.add_parser(name)
        for arg in args:
            command.add_argument(arg)
    opts = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"churnwise-{opts.command}").getOrCreate()
    if opts.command == "ingest":
        ingest.ingest_event_log(spark, opts.log_path, opts.store_path, opts.quarantine_path)
    elif opts.command == "store":
        event_store.store_event_log(_read_any(spark, opts.log_path), opts.store_path)
    elif opts.command == "merge":
        added = event_store.merge_late_events(spark, _read_any(spark, opts.delivery_path), opts.store_path)
        print(f"events added: {added}")
    elif opts.command == "compact":
        event_store.compact(spark, opts.store_path).orderBy(event_store.DAY).show(truncate=False)
    elif opts.command == "create-features":
        feature_store.create_feature_store(spark, _read_any(spark, opts.log_path), opts.folder)
    else:
        changed = feature_store.refresh_feature_store(spark, _read_any(spark, opts.delivery_path), opts.folder)
        print(f"users changed: {changed}")


def _read_any(spark: SparkSession, path: str) -> DataFrame:
    is_json = path.rstrip("/").endswith((".json", ".jsonl", ".json.gz"))
    return read_log_json(spark, path) if is_json else read_log(spark, path)


if __name__ == "__main__":
    main()
