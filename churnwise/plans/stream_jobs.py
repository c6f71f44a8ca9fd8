"""Streaming reports over a folder's log files, kept in the session's shared folder.

Each function streams the folder's ``listen_events`` file(s) (and for
deduplication also ``late_listen_events``) through its streaming query
and returns the maintained result. Reruns resume from the checkpoint.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources import event_store
from churnwise.sources.log import table_path
from churnwise.sources.storage import stream_folder
from churnwise.streaming import reports
from churnwise.streaming.sources import log_stream


LOG = "listen_events.parquet"
LOG_AND_LATE = "{listen_events,late_listen_events}.parquet"


def _folder(spark: SparkSession, tables_dir: str, report, pattern: str) -> str:
    return stream_folder(spark, f"stream-{report.__name__}", table_path(tables_dir, pattern))


def _run(spark: SparkSession, tables_dir: str, report, pattern: str = LOG) -> DataFrame:
    return report(log_stream(spark, tables_dir, pattern), _folder(spark, tables_dir, report, pattern))


def stream_session_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, reports.stream_session_spans)


def stream_weekly_song_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, reports.stream_weekly_song_counts)


def stream_user_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, reports.stream_user_action_counts)


def stream_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, reports.stream_cancellations)


def stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, reports.stream_daily_active_users)


def stream_deduplicated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, reports.stream_deduplicated_events, LOG_AND_LATE)


def compact_event_store(spark: SparkSession, tables_dir: str, target_bytes: int = event_store.TARGET_BYTES) -> DataFrame:
    """Merge the small files that streamed deliveries left in the store of distinct events; files of each day."""
    stream_deduplicated_events(spark, tables_dir)
    folder = _folder(spark, tables_dir, reports.stream_deduplicated_events, LOG_AND_LATE)
    return event_store.compact(spark, reports.deduplicated_store(folder), target_bytes)


def stream_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, reports.stream_user_features)


REPORTS = {
    "session_spans": reports.stream_session_spans,
    "weekly_song_counts": reports.stream_weekly_song_counts,
    "user_action_counts": reports.stream_user_action_counts,
    "cancellations": reports.stream_cancellations,
    "daily_active_users": reports.stream_daily_active_users,
    "deduplicated_events": reports.stream_deduplicated_events,
    "user_features": reports.stream_user_features,
}


def main(argv: list[str] | None = None) -> None:
    """Command line: ``REPORT SOURCE_DIR STATE_DIR [--pattern GLOB] [--files-per-batch N]``.

    Processes every log file that arrived in SOURCE_DIR since the last run
    of the report (its checkpoint and result table live in STATE_DIR), then
    stops; schedule it, or call it in a loop, to keep the report current.
    """
    parser = argparse.ArgumentParser(description="Bring a streaming churn report up to date.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("source_dir")
    parser.add_argument("state_dir")
    parser.add_argument("--pattern", default="*.parquet", help="file name pattern of log files")
    parser.add_argument("--files-per-batch", type=int, help="most files that a micro-batch takes; all by default")
    opts = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"churnwise-stream-{opts.report}").getOrCreate()
    REPORTS[opts.report](log_stream(spark, opts.source_dir, opts.pattern, opts.files_per_batch), opts.state_dir)


if __name__ == "__main__":
    main()
