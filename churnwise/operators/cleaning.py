"""Cleaning and slicing the raw log: anonymous rows, blanks, repeats, samples."""

from __future__ import annotations

import math
from decimal import Decimal

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import MS_PER_HOUR, hash_bucket, is_anonymous, is_play, signed_in
from churnwise.sources.tasks import tasks_for


def drop_anonymous(log: DataFrame) -> DataFrame:
    """Keep events of signed-in users; the id must be neither NULL nor ''."""
    return log.where(signed_in())


def play_events(log: DataFrame) -> DataFrame:
    """Keep plays: events whose artist is neither NULL nor ''."""
    return log.where(is_play())


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Give missing values one form: '' in strings and NaN in doubles become NULL."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c != "", c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(field.name))
    return df.select(out)


def dedupe_events(log: DataFrame) -> DataFrame:
    """One row per distinct event; NULL equals NULL and NaN equals NaN.

    Copies meet in a task by session and hour, so even a heavy account's events
    spread over all tasks. Few rows are copies, so nothing is gained by looking
    for them before the shuffle, where a task would hold all rows that it reads.
    """
    tasks = max(tasks_for(log), log.sparkSession.sparkContext.defaultParallelism)
    place = F.xxhash64("user_id", "session_id", F.floor(F.col("ts_ms") / MS_PER_HOUR))
    return log.withColumn("_place", place).repartition(tasks, "_place").distinct().drop("_place")


def event_class() -> F.Column:
    """'anonymous', 'play' or 'signed_in_other' for each event."""
    return (
        F.when(is_anonymous(), F.lit("anonymous"))
        .when(is_play(), F.lit("play"))
        .otherwise(F.lit("signed_in_other"))
    )


def classify_events(log: DataFrame) -> DataFrame:
    """Rows, users and pages of each event class."""
    return (
        log.select(event_class().alias("event_class"), "user_id", "page")
        .groupBy("event_class")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("page").alias("n_pages"),
        )
    )


def user_timeline(log: DataFrame, user_ids: Sequence[str], page: str | None = None) -> DataFrame:
    """Chosen columns of chosen users' events, optionally of one page only."""
    chosen = log.where(F.col("user_id").isin(list(user_ids)))
    if page is not None:
        chosen = chosen.where(F.col("page") == F.lit(page))
    return chosen.select("user_id", "ts_ms", "session_id", "item_in_session", "page", "level", "artist", "song")


PROFILE_COLUMNS = ["user_id", "first_name", "last_name", "gender", "location", "user_agent", "registration_ms"]


def complete_profiles(log: DataFrame) -> DataFrame:
    """Distinct user attribute combinations with no NULL among them."""
    return log.select(PROFILE_COLUMNS).dropna(how="any").distinct()


def mini_log_sample(log: DataFrame, fraction: float = 0.01, seed: int = 41) -> DataFrame:
    """Every event of a repeatable, hash-chosen share of user ids.

    A user is kept when the md5 bucket of ``'<seed>:<user_id>'`` is below
    ``fraction * 10000``, so a kept user's events are all kept and a larger
    fraction only adds users. NULL ids are dropped.
    """
    # Decimal keeps fractions such as 0.07 from rounding up to one bucket more.
    buckets = math.ceil(Decimal(str(fraction)) * 10_000)
    return log.where(hash_bucket("user_id", seed) < buckets)


# Reference SQL (DuckDB dialect) over a view named listen_events.
DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"

BLANKS_TO_NULL_SQL = """
SELECT nullif(artist, '') AS artist, nullif(auth, '') AS auth, nullif(first_name, '') AS first_name,
       nullif(gender, '') AS gender, item_in_session, nullif(last_name, '') AS last_name,
       CASE WHEN isnan(length) THEN NULL ELSE length END AS length, nullif(level, '') AS level,
       nullif(location, '') AS location, nullif(method, '') AS method, nullif(page, '') AS page,
       registration_ms, session_id, nullif(song, '') AS song, status, ts_ms,
       nullif(user_agent, '') AS user_agent, nullif(user_id, '') AS user_id
FROM listen_events
"""

CLASSIFY_EVENTS_SQL = """
SELECT CASE WHEN user_id IS NULL OR user_id = '' THEN 'anonymous'
            WHEN artist IS NOT NULL AND artist <> '' THEN 'play' ELSE 'signed_in_other' END AS event_class,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT page) AS n_pages
FROM listen_events GROUP BY 1
"""

COMPLETE_PROFILES_SQL = """
SELECT DISTINCT user_id, first_name, last_name, gender, location, user_agent, registration_ms
FROM listen_events
WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND gender IS NOT NULL
  AND location IS NOT NULL AND user_agent IS NOT NULL AND registration_ms IS NOT NULL
"""

MINI_LOG_SAMPLE_SQL = """
SELECT * FROM listen_events
WHERE ('0x' || substr(md5('41:' || user_id), 1, 8))::BIGINT % 10000 < 100
"""

USER_TIMELINE_SQL = """
SELECT user_id, ts_ms, session_id, item_in_session, page, level, artist, song
FROM listen_events WHERE user_id IN ('777')
"""
