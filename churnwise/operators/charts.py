"""Popularity charts: the all-time top artists and each week's top songs.

Charts are small by construction (k rows, or k rows per ISO week), so they
are safe to broadcast onto the event stream when flagging chart hits.
Ranks break ties by name in code-point order, so charts are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import is_play, iso_week, iso_year, signed_in, utc_date


def top_artists(log: DataFrame, k: int = 100) -> DataFrame:
    """The k most played artists among signed-in plays: rank, artist, plays."""
    counts = (
        log.where(signed_in() & is_play())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    # A global top-k: Spark keeps k rows per partition, then k overall.
    top = counts.orderBy(F.desc("plays"), F.asc("artist")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("artist")))
    return top.select(rank.cast("int").alias("rank"), "artist", "plays")


def with_week(log: DataFrame) -> DataFrame:
    """Add the UTC ISO week-year and week of each event."""
    day = utc_date("ts_ms")
    return log.withColumns({"iso_year": iso_year(day), "iso_week": iso_week(day)})


def weekly_top_songs(log: DataFrame, k: int = 100) -> DataFrame:
    """The k most played song titles of each UTC ISO week.

    Titles are counted across artists; NULL titles never chart.
    """
    plays = with_week(log.where(signed_in() & is_play() & F.col("song").isNotNull()))
    counts = plays.groupBy("iso_year", "iso_week", "song").agg(F.count(F.lit(1)).alias("plays"))
    week = Window.partitionBy("iso_year", "iso_week").orderBy(F.desc("plays"), F.asc("song"))
    # row_number with a limit lets Spark prune each week to k rows before the final sort.
    ranked = counts.withColumn("rank", F.row_number().over(week)).where(F.col("rank") <= k)
    return ranked.select("iso_year", "iso_week", F.col("rank").cast("int").alias("rank"), "song", "plays")


def flag_top_artists(events: DataFrame, artists: DataFrame) -> DataFrame:
    """Add ``top_artist``: 1 if the event's artist is in the chart, else 0 (NULL artist included).

    The chart holds at most k rows, so it is broadcast and flagging is a
    map-side lookup with no shuffle of the events.
    """
    hits = F.broadcast(artists.select("artist", F.lit(1).alias("_artist_hit")))
    return events.join(hits, "artist", "left").withColumn(
        "top_artist", F.coalesce("_artist_hit", F.lit(0))
    ).drop("_artist_hit")


def flag_weekly_top_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Add ``top_song``: 1 if the title charts in the event's own ISO week, else 0.

    Events must carry iso_year and iso_week. The chart holds at most k rows
    per week and is broadcast.
    """
    hits = F.broadcast(songs.select("iso_year", "iso_week", "song", F.lit(1).alias("_song_hit")))
    return events.join(hits, ["iso_year", "iso_week", "song"], "left").withColumn(
        "top_song", F.coalesce("_song_hit", F.lit(0))
    ).drop("_song_hit")


def flag_chart_hits(events: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Add both chart flags to events that carry iso_year and iso_week."""
    return flag_weekly_top_songs(flag_top_artists(events, artists), songs)


TOP_ARTISTS_SQL = """
WITH counts AS (
  SELECT artist, count(*) AS plays FROM listen_events
  WHERE user_id IS NOT NULL AND user_id <> '' AND artist IS NOT NULL AND artist <> ''
  GROUP BY artist)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays
  FROM counts) WHERE rank <= 100
"""

WEEKLY_TOP_SONGS_SQL = """
WITH plays AS (
  SELECT song, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS d FROM listen_events
  WHERE user_id IS NOT NULL AND user_id <> '' AND artist IS NOT NULL AND artist <> '' AND song IS NOT NULL),
counts AS (
  SELECT CAST(isoyear(d) AS INTEGER) AS iso_year, lpad(CAST(week(d) AS VARCHAR), 2, '0') AS iso_week,
         song, count(*) AS plays
  FROM plays GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT iso_year, iso_week,
         CAST(row_number() OVER (PARTITION BY iso_year, iso_week ORDER BY plays DESC, song) AS INTEGER) AS rank,
         song, plays
  FROM counts) WHERE rank <= 100
"""
