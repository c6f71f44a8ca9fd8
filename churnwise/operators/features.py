"""The 34-column user feature table.

One row per signed-in user who has at least one complete event (gender,
OS and state all known), built in a single pass over the events:

1. Flag chart hits with two broadcast lookups (the charts are bounded).
2. Aggregate by (user, session): counts, first and last time, chart hits,
   action pages, churn, and the latest level and latest complete profile.
   Agents and locations are read once for each session that has them, not
   for each event.
3. Aggregate sessions by user; session time is summed per session first.
4. Derive hours, days and per-day rates with the table's rounding rules.

All aggregations combine map-side, so a user with a large share of the
events is reduced before any shuffle, and there is no user-sized join.
Scores built on these features are retrospective: tenure and totals span
the user's whole history, up to a cancellation when there is one.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import (
    hours_from_ms,
    is_cancellation,
    is_play,
    os_of_agent,
    round_hours,
    signed_in,
    state_of_location,
)
from churnwise.operators.charts import flag_chart_hits, top_artists, weekly_top_songs, with_week
from churnwise.operators.enrich import OS_SQL_EXPR, STATE_SQL_EXPR
from churnwise.schema import ACTION_PAGES, FEATURE_COLUMNS, FEATURE_SCHEMA, RATE_COLUMNS

_NEEDED = [
    "user_id", "session_id", "ts_ms", "item_in_session", "level", "page",
    "artist", "song", "gender", "user_agent", "location",
]
SESSION = ("user_id", "session_id")
CHANGING = ("level", "gender", "user_agent", "location")
# More than the positions that an event can have in its session, and a number below them all for a missing one.
_ITEMS = Decimal(2**65)
_NO_ITEM = Decimal(-(2**63) - 1)


def session_details(events: DataFrame, keys: Sequence[str] = SESSION, flags: dict[str, str] | None = None) -> DataFrame:
    """Totals of signed-in events by session and by what may change during one: level, gender, agent and location.

    All totals are numbers, so Spark adds them up in a hash table of groups.
    Keeping the latest texts of a session here would make it sort all events
    of a task instead. ``place`` is the time and position of the group's
    latest event in one number. ``flags`` maps columns to add up to the
    names of their sums.
    """
    item = F.coalesce(F.col("item_in_session").cast("decimal(20,0)"), F.lit(_NO_ITEM))
    return events.groupBy(*keys, *CHANGING).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        *[F.sum(flag).alias(name) for flag, name in (flags or {}).items()],
        *[F.count_if(F.col("page") == page).alias(name) for name, page in ACTION_PAGES.items()],
        F.max(is_cancellation().cast("int")).alias("churn"),
        F.max(F.col("ts_ms").cast("decimal(19,0)") * F.lit(_ITEMS) + item).alias("place"),
    )


def sessions_from_details(details: DataFrame, keys: Sequence[str] = SESSION, sums: Sequence[str] = ()) -> DataFrame:
    """Per-session totals, with the latest level and the latest complete profile."""
    item = F.col("place") - F.col("last_ts_ms").cast("decimal(19,0)") * F.lit(_ITEMS)
    known = details.withColumns(
        {
            "os": os_of_agent("user_agent"),
            "state": state_of_location("location"),
            "item_in_session": F.when(item != F.lit(_NO_ITEM), item).cast("long"),
        }
    )
    complete = F.col("gender").isNotNull() & F.col("os").isNotNull() & F.col("state").isNotNull()
    place = [F.col("last_ts_ms").alias("ts_ms"), "item_in_session"]
    return known.groupBy(*keys).agg(
        F.sum("n_events").alias("n_events"),
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max("last_ts_ms").alias("last_ts_ms"),
        *[F.sum(name).alias(name) for name in (*sums, *ACTION_PAGES)],
        F.max("churn").alias("churn"),
        F.max(F.struct(*place, "level")).alias("latest"),
        F.max(F.when(complete, F.struct(*place, "gender", "os", "state"))).alias("profile"),
    )


def session_totals(events: DataFrame, keys: Sequence[str] = SESSION, flags: dict[str, str] | None = None) -> DataFrame:
    """Per-session totals of signed-in events; ``flags`` as in :func:`session_details`."""
    return sessions_from_details(session_details(events, keys, flags), keys, list((flags or {}).values()))


def user_rollup(sessions: DataFrame) -> DataFrame:
    """Per-user totals from session rows; keeps users with a complete event."""
    totals = sessions.groupBy("user_id").agg(
        F.count("session_id").alias("n_sessions"),
        F.sum("n_events").alias("n_events"),
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max("last_ts_ms").alias("last_ts_ms"),
        F.sum(hours_from_ms(F.col("last_ts_ms") - F.col("first_ts_ms"))).alias("_session_hours"),
        F.sum("n_top_artist").alias("n_top_artist"),
        F.sum("n_top_song").alias("n_top_song"),
        *[F.sum(name).alias(name) for name in ACTION_PAGES],
        F.max("churn").alias("churn"),
        F.max("latest").alias("latest"),
        F.max("profile").alias("profile"),
    )
    return totals.where(F.col("profile").isNotNull())


def hours_to_days(users: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add day columns from already rounded hour columns: hours / 24, rounded to 2 places.

    ``columns`` maps each hour column to the day column it gives.
    """
    return users.withColumns({day: F.round(F.col(hours) / 24, 2) for hours, day in columns.items()})


def daily_rates(users: DataFrame, rates: dict[str, str] | None = None, days: str = "tenure_days") -> DataFrame:
    """Add per-day rates of totals, rounded to 2 places; NULL when days is 0."""
    rates = rates or RATE_COLUMNS
    return users.withColumns(
        {rate: F.round(F.try_divide(F.col(total).cast("double"), F.col(days)), 2) for total, rate in rates.items()}
    )


def derive_features(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Hours, days and per-day rates; gives the ``keys`` and the 34 columns in stored order."""
    staged = totals.withColumns(
        {
            "gender": F.col("profile.gender"),
            "os": F.col("profile.os"),
            "state": F.col("profile.state"),
            "last_level": F.col("latest.level"),
            "tenure_hours": round_hours(F.col("last_ts_ms") - F.col("first_ts_ms")),
            "session_hours": F.round("_session_hours", 2),
        }
    )
    staged = hours_to_days(staged, {"session_hours": "session_days", "tenure_hours": "tenure_days"})
    typed = daily_rates(staged).withColumns(
        {
            "churn": F.col("churn").cast("int"),
            "n_sessions": F.col("n_sessions").cast("long"),
            "n_top_artist": F.col("n_top_artist").cast("long"),
            "n_top_song": F.col("n_top_song").cast("long"),
        }
    )
    return typed.select(*keys, *FEATURE_COLUMNS)


def user_tenure(log: DataFrame) -> DataFrame:
    """Hours from each signed-in user's first event to their last, rounded to 2 places."""
    return log.where(signed_in()).groupBy("user_id").agg(
        round_hours(F.max("ts_ms") - F.min("ts_ms")).alias("tenure_hours")
    )


def action_counts(log: DataFrame, pages: dict[str, str] | None = None) -> DataFrame:
    """Per-user counts of the action pages (0 when a user has none)."""
    pages = pages or ACTION_PAGES
    return log.where(signed_in()).groupBy("user_id").agg(
        *[F.count_if(F.col("page") == page).alias(name) for name, page in pages.items()]
    )


def user_features(log: DataFrame, chart_size: int = 100) -> DataFrame:
    """Raw activity log to one row of 34 churn features per signed-in user."""
    events = with_week(log.where(signed_in()).select(_NEEDED))
    flagged = flag_chart_hits(events, top_artists(log, chart_size), weekly_top_songs(log, chart_size))
    hits = {"top_artist": "n_top_artist", "top_song": "n_top_song"}
    return derive_features(user_rollup(session_totals(flagged, flags=hits)))


def session_parts(events: DataFrame) -> DataFrame:
    """Per (user, session) totals that do not depend on the charts.

    Together with :func:`artist_plays` and :func:`song_rows` these parts are
    enough to rebuild the feature table, so they can be maintained
    incrementally (for example by a stream) and the charts recounted later.
    """
    return session_totals(events.where(signed_in()))


def artist_plays(events: DataFrame) -> DataFrame:
    """Plays per (user, artist) among signed-in plays."""
    return (
        events.where(signed_in() & is_play())
        .groupBy("user_id", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def song_rows(events: DataFrame) -> DataFrame:
    """Rows and plays per (user, UTC ISO week, song title) among signed-in events with a title."""
    titled = with_week(events.where(signed_in() & F.col("song").isNotNull()))
    return titled.groupBy("user_id", "iso_year", "iso_week", "song").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_play()).alias("plays")
    )


def charts_from_parts(artists: DataFrame, songs: DataFrame, chart_size: int = 100) -> tuple[DataFrame, DataFrame]:
    """The all-time artist chart and the weekly title charts, recounted from the parts."""
    artist_counts = artists.groupBy("artist").agg(F.sum("plays").alias("plays"))
    top_artist = artist_counts.orderBy(F.desc("plays"), F.asc("artist")).limit(chart_size).select("artist")
    song_counts = songs.where(F.col("plays") > 0).groupBy("iso_year", "iso_week", "song").agg(
        F.sum("plays").alias("plays")
    )
    week = Window.partitionBy("iso_year", "iso_week").orderBy(F.desc("plays"), F.asc("song"))
    top_song = (
        song_counts.withColumn("_r", F.row_number().over(week))
        .where(F.col("_r") <= chart_size)
        .select("iso_year", "iso_week", "song")
    )
    return top_artist, top_song


def features_from_parts(
    sessions: DataFrame,
    artists: DataFrame,
    songs: DataFrame,
    chart_size: int = 100,
    charts: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """The feature table from session parts and per-user artist and song counts.

    Charts are recounted from the parts unless given (they must then come
    from all users' parts, while the parts passed here may be a subset of
    users). Each user's chart hits are summed with broadcast lookups of the
    bounded charts.
    """
    top_artist, top_song = charts if charts is not None else charts_from_parts(artists, songs, chart_size)
    artist_hits = artists.join(F.broadcast(top_artist), "artist", "left_semi").groupBy("user_id").agg(
        F.sum("plays").alias("_ta")
    )
    song_hits = songs.join(F.broadcast(top_song), ["iso_year", "iso_week", "song"], "left_semi").groupBy(
        "user_id"
    ).agg(F.sum("rows").alias("_ts"))
    totals = sessions.groupBy("user_id").agg(
        F.count("session_id").alias("n_sessions"),
        F.sum("n_events").alias("n_events"),
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max("last_ts_ms").alias("last_ts_ms"),
        F.sum(hours_from_ms(F.col("last_ts_ms") - F.col("first_ts_ms"))).alias("_session_hours"),
        *[F.sum(name).alias(name) for name in ACTION_PAGES],
        F.max("churn").alias("churn"),
        F.max("latest").alias("latest"),
        F.max("profile").alias("profile"),
    ).where(F.col("profile").isNotNull())
    with_hits = (
        totals.join(artist_hits, "user_id", "left")
        .join(song_hits, "user_id", "left")
        .withColumn("n_top_artist", F.coalesce("_ta", F.lit(0)))
        .withColumn("n_top_song", F.coalesce("_ts", F.lit(0)))
    )
    return derive_features(with_hits)


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every feature whose value differs between two feature tables, with its old and new value.

    Numbers and texts have columns of their own. NULL equals NULL; a user whom
    the earlier table lacks has NULL for every old value.
    """
    old = before.select("user_id", F.struct(*before.columns).alias("_old"))
    entries = []
    for field in FEATURE_SCHEMA.fields[1:]:
        was, now = F.col("_old")[field.name], F.col(field.name)
        kept, other = ("text", "number") if field.dataType.simpleString() == "string" else ("number", "text")
        values = {f"old_{kept}": was, f"new_{kept}": now, f"old_{other}": F.lit(None), f"new_{other}": F.lit(None)}
        entries.append(
            F.struct(
                F.lit(field.name).alias("feature"), (~was.eqNullSafe(now)).alias("_differs"),
                *[values[c].cast("double").alias(c) for c in ("old_number", "new_number")],
                *[values[c].cast("string").alias(c) for c in ("old_text", "new_text")],
            )
        )
    compared = after.join(old, "user_id", "left").select("user_id", F.inline(F.array(*entries)))
    return compared.where("_differs").drop("_differs")



def _round_half_up(expr: str) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DOUBLE)"


def _float_hours(ms: str) -> str:
    return f"CAST(CAST(({ms}) / 3600000.0 AS FLOAT) AS DOUBLE)"


_ACTIONS_SQL = ",\n    ".join(f"count(*) FILTER (WHERE page = '{p}') AS {n}" for n, p in ACTION_PAGES.items())
_RATES_SQL = ",\n  ".join(
    f"CASE WHEN tenure_days = 0 THEN NULL ELSE {_round_half_up(f'{t} / tenure_days')} END AS {r}"
    for t, r in RATE_COLUMNS.items()
)

USER_FEATURES_SQL = f"""
WITH ev AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS d,
         {OS_SQL_EXPR} AS os, {STATE_SQL_EXPR} AS state
  FROM listen_events WHERE user_id IS NOT NULL AND user_id <> ''),
wk AS (SELECT *, CAST(isoyear(d) AS INTEGER) AS iso_year, lpad(CAST(week(d) AS VARCHAR), 2, '0') AS iso_week FROM ev),
ac AS (
  SELECT artist, count(*) AS plays FROM ev WHERE artist IS NOT NULL AND artist <> '' GROUP BY artist),
ta AS (
  SELECT artist FROM (SELECT artist, row_number() OVER (ORDER BY plays DESC, artist) AS rk FROM ac) WHERE rk <= 100),
sc AS (
  SELECT iso_year, iso_week, song, count(*) AS plays FROM wk
  WHERE artist IS NOT NULL AND artist <> '' AND song IS NOT NULL GROUP BY iso_year, iso_week, song),
ts AS (
  SELECT iso_year, iso_week, song FROM (
    SELECT iso_year, iso_week, song,
           row_number() OVER (PARTITION BY iso_year, iso_week ORDER BY plays DESC, song) AS rk FROM sc)
  WHERE rk <= 100),
fl AS (
  SELECT wk.*, (ta.artist IS NOT NULL)::INT AS top_artist, (ts.song IS NOT NULL)::INT AS top_song
  FROM wk LEFT JOIN ta ON wk.artist = ta.artist
  LEFT JOIN ts ON wk.iso_year = ts.iso_year AND wk.iso_week = ts.iso_week AND wk.song = ts.song),
sess AS (
  SELECT user_id, session_id, max(ts_ms) - min(ts_ms) AS span FROM ev GROUP BY user_id, session_id),
sh AS (SELECT user_id, sum({_float_hours('span')}) AS sh FROM sess GROUP BY user_id),
prof AS (
  SELECT user_id, arg_max(gender, (ts_ms, item_in_session, gender, os, state)) AS gender,
         arg_max(os, (ts_ms, item_in_session, gender, os, state)) AS os,
         arg_max(state, (ts_ms, item_in_session, gender, os, state)) AS state
  FROM ev WHERE gender IS NOT NULL AND os IS NOT NULL AND state IS NOT NULL GROUP BY user_id),
agg AS (
  SELECT user_id,
    max((page = 'Cancellation Confirmation')::INT) AS churn,
    count(DISTINCT session_id) AS n_sessions,
    count(*) AS n_events,
    {_round_half_up(_float_hours('max(ts_ms) - min(ts_ms)'))} AS tenure_hours,
    CAST(sum(top_artist) AS BIGINT) AS n_top_artist,
    CAST(sum(top_song) AS BIGINT) AS n_top_song,
    {_ACTIONS_SQL},
    arg_max(level, (ts_ms, item_in_session, level)) AS last_level
  FROM fl GROUP BY user_id),
base AS (
  SELECT agg.*, prof.gender, prof.os, prof.state, {_round_half_up('sh.sh')} AS session_hours
  FROM agg JOIN prof USING (user_id) JOIN sh USING (user_id)),
days AS (
  SELECT *, {_round_half_up('session_hours / 24')} AS session_days,
         {_round_half_up('tenure_hours / 24')} AS tenure_days FROM base)
SELECT user_id, gender, churn, os, state, n_sessions, n_events, tenure_hours, n_top_artist, n_top_song,
  {", ".join(ACTION_PAGES)}, last_level, session_hours, session_days, tenure_days,
  {_RATES_SQL}
FROM days
"""

REFRESHED_FEATURES_SQL = USER_FEATURES_SQL.replace(
    "FROM listen_events WHERE",
    "FROM (SELECT DISTINCT * FROM (SELECT * FROM listen_events UNION ALL SELECT * FROM late_listen_events)) WHERE",
)

_TEXTS = ["gender", "os", "state", "last_level"]
FEATURE_CHANGES_SQL = f"WITH a AS ({USER_FEATURES_SQL}), b AS ({REFRESHED_FEATURES_SQL})" + " UNION ALL ".join(
    f"SELECT b.user_id, '{c}' AS feature, "
    + (f"NULL::DOUBLE AS old_number, NULL::DOUBLE AS new_number, a.{c} AS old_text, b.{c} AS new_text" if c in _TEXTS
       else f"a.{c}::DOUBLE AS old_number, b.{c}::DOUBLE AS new_number, NULL AS old_text, NULL AS new_text")
    + f" FROM b LEFT JOIN a USING (user_id) WHERE a.{c} IS DISTINCT FROM b.{c}"
    for c in FEATURE_COLUMNS[1:]
)
