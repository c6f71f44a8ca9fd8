"""Per-event enrichment: client OS, state, event time and calendar parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import (
    is_cancellation,
    iso_week,
    iso_year,
    os_of_agent,
    signed_in,
    state_of_location,
    utc_date,
    utc_timestamp,
)
from churnwise.operators.charts import flag_chart_hits, top_artists, weekly_top_songs
from churnwise.operators.joins import join_lookup
from churnwise.schema import LOG_COLUMNS


def with_os(log: DataFrame) -> DataFrame:
    """Add ``os``, the operating system token of the client agent."""
    return log.withColumn("os", os_of_agent("user_agent"))


def with_state(log: DataFrame) -> DataFrame:
    """Add ``state``, the first state of the location's last comma part."""
    return log.withColumn("state", state_of_location("location"))


def with_event_time(log: DataFrame) -> DataFrame:
    """Add ``event_time``, the event's epoch milliseconds as a timestamp."""
    return log.withColumn("event_time", utc_timestamp("ts_ms"))


def with_calendar(log: DataFrame) -> DataFrame:
    """Add event time and the UTC ISO week-year, week, month and year."""
    day = utc_date("ts_ms")
    return log.withColumns(
        {
            "event_time": utc_timestamp("ts_ms"),
            "iso_year": iso_year(day),
            "iso_week": iso_week(day),
            "month": F.lpad(F.month(day).cast("string"), 2, "0"),
            "year": F.year(day).cast("string"),
        }
    )


def enriched_event_log(log: DataFrame, chart_size: int = 100) -> DataFrame:
    """Every signed-in event with OS, state, time, calendar parts, churn and chart flags.

    The user's churn flag comes from a per-user aggregate joined back on
    ``user_id``; chart flags are broadcast lookups of the bounded charts.
    """
    events = log.where(signed_in())
    churners = (
        events.where(is_cancellation())
        .select("user_id")
        .distinct()
        .withColumn("churn", F.lit(1))
    )
    enriched = with_calendar(with_state(with_os(events)))
    flagged = flag_chart_hits(enriched, top_artists(log, chart_size), weekly_top_songs(log, chart_size))
    labelled = join_lookup(flagged, churners, "user_id", "left").withColumn("churn", F.coalesce("churn", F.lit(0)))
    return labelled.select(
        *LOG_COLUMNS, "os", "state", "event_time", "iso_year", "iso_week", "month", "year",
        "churn", F.col("top_artist").cast("int").alias("top_artist"), F.col("top_song").cast("int").alias("top_song"),
    )


def location_suffixes(log: DataFrame) -> DataFrame:
    """Distinct last two characters of locations, with event and user counts.

    The suffix names the last state listed in a location. Anonymous rows
    count as events; only real user ids count as users.
    """
    rows = log.where(F.col("location").isNotNull()).select(
        F.substring("location", -2, 2).alias("suffix"),
        F.when(signed_in(), F.col("user_id")).alias("user_id"),
    )
    return rows.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )


# Python-compatible white space and word classes, written for DuckDB's RE2.
WS_CLASS = r"\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}"
OS_SQL_EXPR = (
    "regexp_replace(list_extract(regexp_extract_all(user_agent, '[^" + WS_CLASS + "]+'), 2), "
    "'[^\\p{L}\\p{N}_]', '', 'g')"
)
STATE_SQL_EXPR = (
    "regexp_replace(split_part(regexp_extract(location, '[^,]*$'), '-', 1), "
    "'^[" + WS_CLASS + "]+|[" + WS_CLASS + "]+$', '', 'g')"
)

LOCATION_SUFFIXES_SQL = """
SELECT CASE WHEN length(location) >= 2 THEN substr(location, length(location) - 1, 2) ELSE location END AS suffix,
       count(*) AS n_events,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS n_users
FROM listen_events WHERE location IS NOT NULL GROUP BY 1
"""

ENRICHED_EVENT_LOG_SQL = f"""
WITH e AS (SELECT *, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS d
           FROM listen_events WHERE user_id IS NOT NULL AND user_id <> ''),
w AS (SELECT *, CAST(isoyear(d) AS INTEGER) AS iso_year, lpad(CAST(week(d) AS VARCHAR), 2, '0') AS iso_week FROM e),
ac AS (SELECT artist, count(*) AS plays FROM e WHERE artist IS NOT NULL AND artist <> '' GROUP BY artist),
ta AS (SELECT artist FROM (SELECT artist, row_number() OVER (ORDER BY plays DESC, artist) AS rk FROM ac) WHERE rk <= 100),
sc AS (SELECT iso_year, iso_week, song, count(*) AS plays FROM w
       WHERE artist IS NOT NULL AND artist <> '' AND song IS NOT NULL GROUP BY 1, 2, 3),
ts AS (SELECT iso_year, iso_week, song FROM (
         SELECT *, row_number() OVER (PARTITION BY iso_year, iso_week ORDER BY plays DESC, song) AS rk FROM sc)
       WHERE rk <= 100),
ch AS (SELECT DISTINCT user_id FROM e WHERE page = 'Cancellation Confirmation')
SELECT w.artist, w.auth, w.first_name, w.gender, w.item_in_session, w.last_name, w.length, w.level, w.location,
       w.method, w.page, w.registration_ms, w.session_id, w.song, w.status, w.ts_ms, w.user_agent, w.user_id,
       {OS_SQL_EXPR.replace("user_agent", "w.user_agent")} AS os,
       {STATE_SQL_EXPR.replace("location", "w.location")} AS state,
       make_timestamp(w.ts_ms * 1000) AS event_time, w.iso_year, w.iso_week,
       strftime(w.d, '%m') AS month, strftime(w.d, '%Y') AS year,
       (ch.user_id IS NOT NULL)::INTEGER AS churn, (ta.artist IS NOT NULL)::INTEGER AS top_artist,
       (ts.song IS NOT NULL)::INTEGER AS top_song
FROM w LEFT JOIN ta ON w.artist = ta.artist
LEFT JOIN ts ON w.iso_year = ts.iso_year AND w.iso_week = ts.iso_week AND w.song = ts.song
LEFT JOIN ch ON w.user_id = ch.user_id
"""
