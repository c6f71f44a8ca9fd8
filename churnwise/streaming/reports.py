"""Streaming versions of the activity reports.

Every function takes a streaming log DataFrame and a folder for the
query's checkpoint and result table, runs the query until the available
input is consumed (``availableNow``), and returns the result table.
Calling it again later resumes from the checkpoint and folds in only the
files that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import MS_PER_HOUR, is_cancellation, is_play, signed_in, utc_date
from churnwise.operators import features as feature_parts
from churnwise.operators.charts import with_week
from churnwise.schema import ACTION_PAGES, LOG_COLUMNS
from churnwise.sources.event_store import read_event_store
from churnwise.sources.features import read_features, upsert_features, write_features
from churnwise.sources.storage import table_exists
from churnwise.streaming.sinks import (
    BATCH,
    append_sink,
    distinct_event_sink,
    last_batch,
    latest_rows,
    merge_batches,
    read_updates,
)


def run_until_caught_up(
    updates: DataFrame, folder: str, sink: Callable[[DataFrame, int], None], name: str, mode: str = "update"
) -> None:
    """Run a streaming query over all available input, then stop."""
    query = (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/{name}/_checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .queryName(f"{name}_{abs(hash(folder)) % 10**8}")
        .start()
    )
    query.awaitTermination()


def _updates_path(folder: str, name: str) -> str:
    return f"{folder}/{name}/updates"


def _aggregate(stream: DataFrame, folder: str, name: str, keys: Sequence[str], aggregated: DataFrame) -> DataFrame:
    """Run one streaming aggregation and return its current rows, one for each key."""
    path = _updates_path(folder, name)
    run_until_caught_up(aggregated, folder, append_sink(path), name)
    merge_batches(stream.sparkSession, path, aggregated.schema, keys)
    return latest_rows(read_updates(stream.sparkSession, path, aggregated.schema), keys)


def stream_session_spans(stream: DataFrame, folder: str) -> DataFrame:
    """Per-session event counts and time spans, late events included."""
    spans = stream.where(signed_in()).groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")
    )
    table = _aggregate(stream, folder, "session_spans", ["user_id", "session_id"], spans)
    return table.withColumn("hours", (F.col("last_ts_ms") - F.col("first_ts_ms")) / F.lit(float(MS_PER_HOUR)))


def stream_weekly_song_counts(stream: DataFrame, folder: str) -> DataFrame:
    """Running plays per (UTC ISO week, song title)."""
    plays = with_week(stream.where(signed_in() & is_play() & F.col("song").isNotNull()))
    counts = plays.groupBy("iso_year", "iso_week", "song").agg(F.count(F.lit(1)).alias("plays"))
    return _aggregate(stream, folder, "weekly_song_counts", ["iso_year", "iso_week", "song"], counts)


def stream_user_action_counts(stream: DataFrame, folder: str) -> DataFrame:
    """Running per-user plays, the nine action page counts and the latest event time."""
    counts = stream.where(signed_in()).groupBy("user_id").agg(
        F.count_if(is_play()).alias("plays"),
        *[F.count_if(F.col("page") == page).alias(name) for name, page in ACTION_PAGES.items()],
        F.max("ts_ms").alias("last_ts_ms"),
    )
    return _aggregate(stream, folder, "user_action_counts", ["user_id"], counts)


def stream_cancellations(stream: DataFrame, folder: str) -> DataFrame:
    """Users who cancelled: earliest cancellation, count, and the level on the earliest."""
    cancels = stream.where(signed_in() & is_cancellation()).groupBy("user_id").agg(
        F.min("ts_ms").alias("first_cancel_ts_ms"),
        F.count(F.lit(1)).alias("cancel_events"),
        # Earliest time first; among equal times the larger position, then the larger level.
        F.max(F.struct((-F.col("ts_ms")).alias("t"), "item_in_session", "level")).getField("level").alias("level"),
    )
    return _aggregate(stream, folder, "cancellations", ["user_id"], cancels)


def stream_daily_active_users(stream: DataFrame, folder: str) -> DataFrame:
    """Daily active users, events and plays per UTC day and level.

    The stream keeps one row per (day, level, user); the report counts
    those rows, which gives exact distinct users without a distinct
    aggregate in the stream.
    """
    per_user = stream.where(signed_in()).groupBy(utc_date("ts_ms").alias("day"), "level", "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_play()).alias("plays")
    )
    table = _aggregate(stream, folder, "daily_user_activity", ["day", "level", "user_id"], per_user)
    return table.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("users"), F.sum("events").cast("long").alias("events"),
        F.sum("plays").cast("long").alias("plays"),
    )


def deduplicated_store(folder: str) -> str:
    """Where the stream of distinct events keeps its event store."""
    return f"{folder}/deduplicated_events/table"


def stream_deduplicated_events(stream: DataFrame, folder: str) -> DataFrame:
    """Store each distinct event once, however far apart its copies arrive.

    Copies are removed against the store itself, of which a batch reads the
    days that it has events of, so no per-event streaming state is kept.
    """
    path = deduplicated_store(folder)
    run_until_caught_up(stream.select(LOG_COLUMNS), folder, distinct_event_sink(path), "deduplicated_events", "append")
    return read_event_store(stream.sparkSession, path)


FEATURE_PARTS = ("feature_session_details", "feature_artists", "feature_songs")


def _touched_since(spark, folder: str, progress: dict[str, int]) -> DataFrame:
    """Users whose parts were updated by batches after the last feature refresh."""
    user = T.StructType([T.StructField("user_id", T.StringType())])
    frames = []
    for name in FEATURE_PARTS:
        updates = read_updates(spark, _updates_path(folder, name), user)
        frames.append(updates.where(F.col(BATCH) > progress.get(name, -1)).select("user_id"))
    return reduce(DataFrame.unionByName, frames).distinct()


def _last_batches(spark, folder: str) -> dict[str, int]:
    return {name: last_batch(spark, _updates_path(folder, name)) for name in FEATURE_PARTS}


def stream_user_features(stream: DataFrame, folder: str, chart_size: int = 100) -> DataFrame:
    """Keep the 34-column feature table current as events stream in.

    Three streams maintain chart-independent parts: per-session totals,
    per-user artist plays and per-user weekly title counts. After they catch up, the charts
    are recounted from the parts. If a chart moved, every user's features
    are rebuilt from the parts (chart hits may change for anyone);
    otherwise only the users touched since the last refresh are. Changed
    rows are upserted, and the refresh records the batches it covered, so
    a crash before that record only repeats an idempotent upsert.
    """
    spark = stream.sparkSession
    details = _aggregate(
        stream, folder, "feature_session_details", [*feature_parts.SESSION, *feature_parts.CHANGING],
        feature_parts.session_details(stream.where(signed_in())),
    )
    sessions = feature_parts.sessions_from_details(details)
    artists = _aggregate(
        stream, folder, "feature_artists", ["user_id", "artist"], feature_parts.artist_plays(stream)
    )
    songs = _aggregate(
        stream, folder, "feature_songs", ["user_id", "iso_year", "iso_week", "song"],
        feature_parts.song_rows(stream),
    )
    base = f"{folder}/user_features"
    path, charts_path, progress_path = f"{base}/table", f"{base}/charts", f"{base}/progress"
    progress = (
        {r.part: r.batch_id for r in spark.read.parquet(progress_path).collect()}
        if table_exists(spark, progress_path)
        else {}
    )
    new_charts = [c.checkpoint(eager=True) for c in feature_parts.charts_from_parts(artists, songs, chart_size)]
    moved = True
    if table_exists(spark, path) and table_exists(spark, f"{charts_path}/artists"):
        old = (spark.read.parquet(f"{charts_path}/artists"), spark.read.parquet(f"{charts_path}/songs"))
        moved = not all(n.exceptAll(o).isEmpty() and o.exceptAll(n).isEmpty() for n, o in zip(new_charts, old))
    touched = None if moved else _touched_since(spark, folder, progress)
    if touched is not None:
        sessions, artists, songs = (t.join(touched, "user_id", "left_semi") for t in (sessions, artists, songs))
    users = feature_parts.features_from_parts(sessions, artists, songs, chart_size, charts=tuple(new_charts))
    if table_exists(spark, path):
        upsert_features(spark, users, path)
    else:
        write_features(users, path)
    if moved:
        new_charts[0].write.mode("overwrite").parquet(f"{charts_path}/artists")
        new_charts[1].write.mode("overwrite").parquet(f"{charts_path}/songs")
    covered = _last_batches(spark, folder)
    spark.createDataFrame(list(covered.items()), "part string, batch_id long").write.mode("overwrite").parquet(
        progress_path
    )
    return read_features(spark, path)


# Reference SQL (DuckDB dialect): the final results equal these batch queries.
WEEKLY_SONG_COUNTS_SQL = """
WITH p AS (SELECT song, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS d FROM listen_events
           WHERE user_id IS NOT NULL AND user_id <> '' AND artist IS NOT NULL AND artist <> '' AND song IS NOT NULL)
SELECT CAST(isoyear(d) AS INTEGER) AS iso_year, lpad(CAST(week(d) AS VARCHAR), 2, '0') AS iso_week, song,
       count(*) AS plays
FROM p GROUP BY 1, 2, 3
"""

USER_ACTION_COUNTS_SQL = (
    "SELECT user_id, count(*) FILTER (WHERE artist IS NOT NULL AND artist <> '') AS plays, "
    + ", ".join(f"count(*) FILTER (WHERE page = '{p}') AS {n}" for n, p in ACTION_PAGES.items())
    + ", max(ts_ms) AS last_ts_ms FROM listen_events WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id"
)

CANCELLATIONS_SQL = """
SELECT user_id, min(ts_ms) AS first_cancel_ts_ms, count(*) AS cancel_events,
       arg_max(level, (-ts_ms, item_in_session, level)) AS level
FROM listen_events
WHERE user_id IS NOT NULL AND user_id <> '' AND page = 'Cancellation Confirmation'
GROUP BY user_id
"""
