"""Activity summaries of signed-in users: sessions, labels, daily and weekly counts.

Each operator takes the raw log (all rows) and applies the signed-in rule
itself: an event belongs to a user when ``user_id`` is neither NULL nor
''. Ids are compared exactly, untrimmed. Repeated rows count as delivered.

User-level labels (churn) are attached to pre-aggregated rows rather than
to raw events wherever possible, so joins see one row per user and key
instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import (
    MS_PER_HOUR,
    hours_from_ms,
    MS_PER_WEEK,
    is_anonymous,
    is_cancellation,
    is_play,
    os_of_agent,
    signed_in,
    utc_date,
)
from churnwise.operators.enrich import OS_SQL_EXPR
from churnwise.operators.charts import flag_chart_hits, top_artists, weekly_top_songs, with_week
from churnwise.operators.joins import join_lookup
from churnwise.operators.ordering import exact_quantiles, previous_row, running_totals, with_global_position


def signed_in_events(log: DataFrame) -> DataFrame:
    """Events of signed-in users (the id is neither NULL nor '')."""
    return log.where(signed_in())


def user_churn(log: DataFrame) -> DataFrame:
    """One row per signed-in user: ``churn`` is 1 after a cancellation page."""
    return signed_in_events(log).groupBy("user_id").agg(
        F.max(is_cancellation().cast("int")).alias("churn")
    )


def users_with_event(log: DataFrame, predicate: F.Column) -> DataFrame:
    """Distinct signed-in users with at least one event matching ``predicate``."""
    return signed_in_events(log).where(predicate).select("user_id").distinct()


def label_churn(log: DataFrame, predicate: F.Column | None = None) -> DataFrame:
    """Signed-in events with ``churn``: 1 on every event of a user with a matching event.

    The default predicate is the cancellation page. Users are found with
    one aggregate and joined back as a size-checked lookup.
    """
    predicate = is_cancellation() if predicate is None else predicate
    churners = users_with_event(log, predicate).withColumn("churn", F.lit(1))
    events = signed_in_events(log)
    return join_lookup(events, churners, "user_id", "left").withColumn("churn", F.coalesce("churn", F.lit(0)))


def label_churn_by_auth(log: DataFrame) -> DataFrame:
    """Signed-in events with ``churn`` from the auth state: any 'Cancelled' event marks the user."""
    return label_churn(log, F.col("auth") == "Cancelled")


def session_spans(log: DataFrame) -> DataFrame:
    """One row per (user, session): event count, first and last time, hours between."""
    spans = signed_in_events(log).groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
    return spans.withColumn(
        "hours", (F.col("last_ts_ms") - F.col("first_ts_ms")) / F.lit(float(MS_PER_HOUR))
    )


def total_session_hours(spans: DataFrame) -> DataFrame:
    """Per user, the sum of unrounded session hours (through single precision), rounded to 2 places."""
    return spans.groupBy("user_id").agg(
        F.round(F.sum(hours_from_ms(F.col("last_ts_ms") - F.col("first_ts_ms"))), 2).alias("session_hours")
    )


def last_level(log: DataFrame) -> DataFrame:
    """Each signed-in user's level at their latest event (time, then position, then level)."""
    return signed_in_events(log).groupBy("user_id").agg(
        F.max(F.struct("ts_ms", "item_in_session", "level")).getField("level").alias("last_level")
    )


def with_user_totals(log: DataFrame) -> DataFrame:
    """Signed-in events with the user's session count, event count, first and last time and last level.

    The totals are one aggregate per user joined back as a size-checked
    lookup, which gives what a whole-partition window per user gives
    without buffering a heavy user's events in one task.
    """
    events = signed_in_events(log)
    totals = events.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("n_sessions"),
        F.count("item_in_session").alias("n_events"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.max(F.struct("ts_ms", "item_in_session", "level")).getField("level").alias("last_level"),
    )
    return join_lookup(events, totals, "user_id")


def session_counts(log: DataFrame) -> DataFrame:
    """Distinct sessions and the highest session id of every signed-in user."""
    sessions = signed_in_events(log).select("user_id", "session_id").distinct()
    return sessions.groupBy("user_id").agg(
        F.count("session_id").alias("n_sessions"), F.max("session_id").alias("max_session_id")
    )


def churn_labels(log: DataFrame) -> DataFrame:
    """Page-based and auth-based churn labels, cancellation time and events after it."""
    events = signed_in_events(log).select("user_id", "ts_ms", "page", "auth")
    labels = events.groupBy("user_id").agg(
        F.max(is_cancellation().cast("int")).alias("churn_page"),
        F.max((F.col("auth") == "Cancelled").cast("int")).alias("churn_auth"),
        F.min(F.when(is_cancellation(), F.col("ts_ms"))).alias("first_cancel_ts_ms"),
    )
    # Only churners need a second look at their events; the join sees per-user rows.
    cancels = labels.where(F.col("first_cancel_ts_ms").isNotNull()).select("user_id", "first_cancel_ts_ms")
    after = (
        join_lookup(events, cancels, "user_id")
        .where(F.col("ts_ms") > F.col("first_cancel_ts_ms"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events_after_cancel"))
    )
    return labels.join(after, "user_id", "left").select(
        "user_id",
        F.col("churn_page").cast("int").alias("churn_page"),
        F.col("churn_auth").cast("int").alias("churn_auth"),
        "first_cancel_ts_ms",
        F.coalesce("events_after_cancel", F.lit(0)).alias("events_after_cancel"),
    )


def users_with_page(log: DataFrame, page: str = "Submit Downgrade") -> DataFrame:
    """Signed-in users with at least one event of ``page``: count and time range."""
    return (
        signed_in_events(log)
        .where(F.col("page") == F.lit(page))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )


def active_weeks(log: DataFrame) -> DataFrame:
    """UTC ISO weeks with signed-in activity, with event and user counts."""
    return (
        with_week(signed_in_events(log).select("user_id", "ts_ms"))
        .groupBy("iso_year", "iso_week")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"))
    )


def artist_play_counts(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners of every artist, most played first."""
    return (
        signed_in_events(log)
        .where(is_play())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
        .orderBy(F.desc("plays"), "artist")
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct users, events and plays per UTC day and subscription level."""
    events = signed_in_events(log).select(
        "user_id", "level", utc_date("ts_ms").alias("day"), is_play().cast("int").alias("_play")
    )
    return events.groupBy("day", "level").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.sum("_play").cast("long").alias("plays"),
    )


def hourly_listening_profile(log: DataFrame) -> DataFrame:
    """Plays and listeners by UTC ISO weekday (1 = Monday) and hour of day."""
    plays = signed_in_events(log).where(is_play()).select(
        "user_id",
        ((F.dayofweek(utc_date("ts_ms")) + 5) % 7 + 1).alias("weekday"),
        (F.floor(F.pmod(F.col("ts_ms"), F.lit(86_400_000)) / MS_PER_HOUR)).cast("int").alias("hour"),
    )
    return plays.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def anonymous_traffic_daily(log: DataFrame) -> DataFrame:
    """Anonymous events, sessions and guest events per UTC day and page."""
    anon = log.where(is_anonymous()).select(
        utc_date("ts_ms").alias("day"), "page", "session_id", (F.col("auth") == "Guest").cast("int").alias("_g")
    )
    return anon.groupBy("day", "page").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(F.sum("_g"), F.lit(0)).cast("long").alias("guest_events"),
    )


def advert_exposure_by_level(log: DataFrame) -> DataFrame:
    """Adverts served per hundred plays, by subscription level."""
    per_level = signed_in_events(log).groupBy("level").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(is_play()).alias("plays"),
        F.count_if(F.col("page") == "Roll Advert").alias("adverts"),
    )
    return per_level.withColumn(
        "adverts_per_100_plays", F.try_divide(F.col("adverts") * 100.0, F.col("plays").cast("double"))
    )


def session_length_quartiles_by_level(log: DataFrame) -> DataFrame:
    """Exact quartiles and mean of session hours by the level in force at session end."""
    sessions = signed_in_events(log).groupBy("user_id", "session_id").agg(
        ((F.max("ts_ms") - F.min("ts_ms")) / F.lit(float(MS_PER_HOUR))).alias("hours"),
        F.max(F.struct("ts_ms", "item_in_session", "level")).getField("level").alias("level"),
    )
    quartiles = exact_quantiles(sessions, ["level"], "hours", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    means = sessions.groupBy("level").agg(F.avg("hours").alias("mean_hours"))
    return quartiles.join(means, "level").select(
        "level", F.col("n").alias("sessions"), "q1", "median", "q3", "mean_hours"
    )


def song_title_collisions(log: DataFrame) -> DataFrame:
    """Song titles played under two or more distinct artists."""
    return (
        signed_in_events(log)
        .where(is_play() & F.col("song").isNotNull())
        .groupBy("song")
        .agg(F.count_distinct("artist").alias("n_artists"), F.count(F.lit(1)).alias("plays"))
        .where(F.col("n_artists") >= 2)
    )


def level_transitions(log: DataFrame) -> DataFrame:
    """Every change of a user's level between consecutive distinct events.

    Events are ordered by time, position in session and level. The previous
    event is looked up day by day, so a user with a large share of the log
    is spread over many tasks instead of one window partition.
    """
    steps = signed_in_events(log).select("user_id", "ts_ms", "item_in_session", "level").distinct()
    with_prev = previous_row(steps, ["user_id"], ["ts_ms", "item_in_session", "level"], ["level"], utc_date("ts_ms"))
    return with_prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))).select(
        "user_id", "ts_ms", "item_in_session", F.col("prev_level").alias("from_level"), F.col("level").alias("to_level")
    )


def session_gaps(log: DataFrame) -> DataFrame:
    """Idle time between each user's consecutive sessions, with the user's churn flag.

    Sessions are ordered by start time (then session id); a gap is the
    next session's first event minus the previous session's last event,
    in hours, and can be negative when sessions overlap. One row per user
    with a session: sessions, gaps, mean, max and last gap (NULL without a
    gap). The previous session is looked up day by day, so a user
    with very many sessions is not a single task.
    """
    events = signed_in_events(log)
    sessions = events.groupBy("user_id", "session_id").agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms")
    )
    ordered = previous_row(sessions, ["user_id"], ["start_ms", "session_id"], ["end_ms"], utc_date("start_ms"))
    gap = (F.col("start_ms") - F.col("prev_end_ms")) / F.lit(float(MS_PER_HOUR))
    per_user = ordered.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("prev_end_ms").alias("gaps"),
        F.avg(gap).alias("mean_gap_hours"),
        F.max(gap).alias("max_gap_hours"),
        F.max_by(gap, F.struct("start_ms", "session_id")).alias("last_gap_hours"),
    )
    churn = events.groupBy("user_id").agg(F.max(is_cancellation().cast("int")).alias("churn"))
    return per_user.join(churn, "user_id").select(
        "user_id", "churn", "sessions", "gaps", "mean_gap_hours", "max_gap_hours", "last_gap_hours"
    )


def pre_cancel_activity(log: DataFrame) -> DataFrame:
    """Churners' events in the week before cancelling, next to their earlier weekly rate."""
    events = signed_in_events(log).select("user_id", "ts_ms", is_play().alias("_play"), is_cancellation().alias("_c"))
    firsts = events.groupBy("user_id").agg(
        F.min(F.when(F.col("_c"), F.col("ts_ms"))).alias("cancel_ts_ms"),
        F.min("ts_ms").alias("_first_ts"),
    ).where(F.col("cancel_ts_ms").isNotNull())
    start = F.col("cancel_ts_ms") - F.lit(MS_PER_WEEK)
    in_window = (F.col("ts_ms") >= start) & (F.col("ts_ms") < F.col("cancel_ts_ms"))
    counted = (
        join_lookup(events, firsts, "user_id")
        .groupBy("user_id", "cancel_ts_ms", "_first_ts")
        .agg(
            F.count_if(in_window).alias("last7_events"),
            F.count_if(in_window & F.col("_play")).alias("last7_plays"),
            F.count_if(F.col("ts_ms") < start).alias("prior_events"),
        )
    )
    prior_weeks = (start - F.col("_first_ts")) / F.lit(float(MS_PER_WEEK))
    return counted.withColumn("prior_weeks", F.when(prior_weeks > 0, prior_weeks)).select(
        "user_id",
        "cancel_ts_ms",
        "last7_events",
        "last7_plays",
        "prior_events",
        "prior_weeks",
        (F.col("prior_events") / F.col("prior_weeks")).alias("prior_events_per_week"),
    )


def weekly_engagement_by_churn(log: DataFrame) -> DataFrame:
    """Weekly active users, plays, thumbs and adverts of churners against the rest."""
    events = with_week(signed_in_events(log).select("user_id", "ts_ms", "artist", "page"))
    per_user_week = events.groupBy("user_id", "iso_year", "iso_week").agg(
        F.count_if(is_play()).alias("plays"),
        F.count_if(F.col("page") == "Thumbs Up").alias("thumbs_up"),
        F.count_if(F.col("page") == "Thumbs Down").alias("thumbs_down"),
        F.count_if(F.col("page") == "Roll Advert").alias("adverts"),
        F.max(is_cancellation().cast("int")).alias("_c"),
    )
    churn = per_user_week.groupBy("user_id").agg(F.max("_c").alias("churn"))
    return (
        per_user_week.join(churn, "user_id")
        .groupBy("iso_year", "iso_week", "churn")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("plays").alias("plays"),
            F.sum("thumbs_up").alias("thumbs_up"),
            F.sum("thumbs_down").alias("thumbs_down"),
            F.sum("adverts").alias("adverts"),
        )
        .select(
            "iso_year", "iso_week", F.col("churn").cast("int").alias("churn"), "users", "plays",
            "thumbs_up", "thumbs_down", "adverts",
        )
    )


def error_rate_by_os(log: DataFrame) -> DataFrame:
    """Events, error pages, error share and users per client operating system."""
    events = signed_in_events(log).select("user_id", "page", os_of_agent("user_agent").alias("os"))
    return events.groupBy("os").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "Error").alias("errors"),
        F.count_distinct("user_id").alias("users"),
    ).select("os", "events", "errors", (F.col("errors") / F.col("events")).alias("error_share"), "users")


def events_with_user_totals(log: DataFrame, chart_size: int = 100) -> DataFrame:
    """Every signed-in event with its user's totals: sessions, events, time range, chart hits."""
    events = with_week(
        signed_in_events(log).select("user_id", "ts_ms", "session_id", "item_in_session", "page", "artist", "song")
    )
    flagged = flag_chart_hits(events, top_artists(log, chart_size), weekly_top_songs(log, chart_size))
    per_session = flagged.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.sum("top_artist").alias("n_top_artist"),
        F.sum("top_song").alias("n_top_song"),
    )
    totals = per_session.groupBy("user_id").agg(
        F.count("session_id").alias("n_sessions"),
        F.sum("n_events").alias("n_events"),
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max("last_ts_ms").alias("last_ts_ms"),
        F.sum("n_top_artist").cast("long").alias("n_top_artist"),
        F.sum("n_top_song").cast("long").alias("n_top_song"),
    )
    # One row per user on the lookup side: broadcast when small, else a shuffle
    # join in which adaptive execution splits a heavy user's events.
    return join_lookup(events.select("user_id", "ts_ms", "session_id", "item_in_session", "page"), totals, "user_id")


def top_artists_by_churn_group(log: DataFrame, k: int = 20) -> DataFrame:
    """The k most played artists among churners and among retained users."""
    plays = (
        signed_in_events(log)
        .groupBy("user_id", "artist")
        .agg(F.count_if(is_play()).alias("plays"), F.max(is_cancellation().cast("int")).alias("_c"))
    )
    churn = plays.groupBy("user_id").agg(F.max("_c").alias("churn"))
    per_artist = (
        plays.where(F.col("plays") > 0)
        .join(churn, "user_id")
        .groupBy("churn", "artist")
        .agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"))
    )
    ranked = per_artist.withColumn(
        "rank", F.row_number().over(Window.partitionBy("churn").orderBy(F.desc("plays"), "artist"))
    ).where(F.col("rank") <= k)
    return ranked.select(
        F.col("churn").cast("int").alias("churn"), F.col("rank").cast("int").alias("rank"), "artist", "plays", "listeners"
    )


def artist_fans(log: DataFrame, artist: str | None = None, min_plays: int = 2) -> DataFrame:
    """Users with at least ``min_plays`` plays of an artist, ranked by plays.

    Without an artist, the rank-1 artist of the all-time chart is used; it
    is joined in, never pulled to the driver. Ranks come from a global sort,
    since a top artist's fans can be a large share of all users.
    """
    plays = signed_in_events(log).where(is_play())
    if artist is None:
        target = top_artists(log, 1).select("artist")
    else:
        target = plays.sparkSession.range(1).select(F.lit(artist).alias("artist"))
    fans = (
        plays.join(F.broadcast(target), "artist", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays"))
        .where(F.col("plays") >= min_plays)
    )
    ranked = with_global_position(fans, [F.desc("plays"), F.asc("user_id")], "_pos")
    return ranked.select("user_id", "plays", (F.col("_pos") + 1).cast("int").alias("rank"))


def churn_by_last_level(log: DataFrame) -> DataFrame:
    """Users, churners and churn share by the level at each user's latest event."""
    users = signed_in_events(log).groupBy("user_id").agg(
        F.max(F.struct("ts_ms", "item_in_session", "level")).getField("level").alias("last_level"),
        F.max(is_cancellation().cast("int")).alias("churn"),
    )
    return users.groupBy("last_level").agg(
        F.count(F.lit(1)).alias("users"), F.sum("churn").cast("long").alias("churners")
    ).withColumn("churn_share", F.col("churners") / F.col("users"))


def shared_accounts(log: DataFrame) -> DataFrame:
    """Users with two or more sessions open at the same time, who may be several people.

    A session is open from its first event up to its last. Running totals of
    openings less closings give the sessions open after each change; they are
    spread over many tasks, however many sessions an account has. Time with
    enough sessions open is the sum of the times at which that ends less those
    at which it begins.
    """
    spans = session_spans(log)
    lasting = (F.col("last_ts_ms") > F.col("first_ts_ms")).cast("int")
    opened = spans.select("user_id", F.col("first_ts_ms").alias("ts_ms"), lasting.alias("change"), F.lit(1).alias("n"))
    closed = spans.select("user_id", F.col("last_ts_ms").alias("ts_ms"), (-lasting).alias("change"), F.lit(0).alias("n"))
    changes = opened.unionByName(closed).groupBy("user_id", "ts_ms").agg(F.sum("change").alias("change"), F.sum("n").alias("n"))
    moments = running_totals(changes, ["user_id"], ["ts_ms"], {"change": "open"})
    before = F.col("open") - F.col("change")

    def hours(sessions: int) -> F.Column:
        ends = (before >= sessions).cast("int") - (F.col("open") >= sessions).cast("int")
        return F.sum(F.col("ts_ms").cast("decimal(20,0)") * ends).cast("double") / float(MS_PER_HOUR)

    users = moments.groupBy("user_id").agg(
        F.sum("n").alias("sessions"), F.max("open").alias("max_open"),
        hours(1).alias("open_hours"), hours(2).alias("overlap_hours"),
    )
    return users.where("max_open >= 2").withColumn("overlap_share", F.col("overlap_hours") / F.col("open_hours"))


# Reference SQL (DuckDB dialect) stating what each report returns, over a
# view named listen_events. Used to test the Spark operators above.
_SIGNED = "user_id IS NOT NULL AND user_id <> ''"
_PLAY = "artist IS NOT NULL AND artist <> ''"
_DAY = "(DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER))"

SESSION_SPANS_SQL = f"""
SELECT user_id, session_id, count(*) AS n_events, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       (max(ts_ms) - min(ts_ms)) / 3600000.0 AS hours
FROM listen_events WHERE {_SIGNED} GROUP BY user_id, session_id
"""

SESSION_COUNTS_SQL = f"""
SELECT user_id, count(DISTINCT session_id) AS n_sessions, max(session_id) AS max_session_id
FROM listen_events WHERE {_SIGNED} GROUP BY user_id
"""

CHURN_LABELS_SQL = f"""
WITH u AS (
  SELECT user_id,
         max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END)::INTEGER AS churn_page,
         max(CASE WHEN auth = 'Cancelled' THEN 1 ELSE 0 END)::INTEGER AS churn_auth,
         min(CASE WHEN page = 'Cancellation Confirmation' THEN ts_ms END) AS first_cancel_ts_ms
  FROM listen_events WHERE {_SIGNED} GROUP BY user_id)
SELECT u.user_id, churn_page, churn_auth, first_cancel_ts_ms,
       (SELECT count(*) FROM listen_events e WHERE e.user_id = u.user_id AND e.ts_ms > u.first_cancel_ts_ms)
         AS events_after_cancel
FROM u
"""

USERS_WITH_PAGE_SQL = f"""
SELECT user_id, count(*) AS n_events, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM listen_events WHERE {_SIGNED} AND page = 'Submit Downgrade' GROUP BY user_id
"""

ACTIVE_WEEKS_SQL = f"""
SELECT CAST(isoyear({_DAY}) AS INTEGER) AS iso_year, lpad(CAST(week({_DAY}) AS VARCHAR), 2, '0') AS iso_week,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM listen_events WHERE {_SIGNED} GROUP BY 1, 2
"""

ARTIST_PLAY_COUNTS_SQL = f"""
SELECT artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM listen_events WHERE {_SIGNED} AND {_PLAY} GROUP BY artist
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, level, count(DISTINCT user_id) AS users, count(*) AS events,
       count(*) FILTER (WHERE {_PLAY}) AS plays
FROM listen_events WHERE {_SIGNED} GROUP BY 1, 2
"""

HOURLY_LISTENING_PROFILE_SQL = f"""
SELECT CAST(isodow({_DAY}) AS INTEGER) AS weekday, CAST(floor((ts_ms % 86400000) / 3600000) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM listen_events WHERE {_SIGNED} AND {_PLAY} GROUP BY 1, 2
"""

ANONYMOUS_TRAFFIC_DAILY_SQL = f"""
SELECT {_DAY} AS day, page, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE auth = 'Guest') AS guest_events
FROM listen_events WHERE user_id IS NULL OR user_id = '' GROUP BY 1, 2
"""

ADVERT_EXPOSURE_BY_LEVEL_SQL = f"""
SELECT level, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE {_PLAY}) AS plays,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       CASE WHEN count(*) FILTER (WHERE {_PLAY}) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE page = 'Roll Advert') / count(*) FILTER (WHERE {_PLAY}) END
         AS adverts_per_100_plays
FROM listen_events WHERE {_SIGNED} GROUP BY level
"""

SESSION_LENGTH_QUARTILES_BY_LEVEL_SQL = f"""
WITH s AS (
  SELECT user_id, session_id, (max(ts_ms) - min(ts_ms)) / 3600000.0 AS hours,
         arg_max(level, (ts_ms, item_in_session, level)) AS level
  FROM listen_events WHERE {_SIGNED} GROUP BY user_id, session_id)
SELECT level, count(*) AS sessions, quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.5) AS median,
       quantile_cont(hours, 0.75) AS q3, avg(hours) AS mean_hours
FROM s GROUP BY level
"""

SONG_TITLE_COLLISIONS_SQL = f"""
SELECT song, count(DISTINCT artist) AS n_artists, count(*) AS plays
FROM listen_events WHERE {_SIGNED} AND {_PLAY} AND song IS NOT NULL
GROUP BY song HAVING count(DISTINCT artist) >= 2
"""

LEVEL_TRANSITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, ts_ms, item_in_session, level FROM listen_events WHERE {_SIGNED}),
o AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts_ms, item_in_session, level) AS prev FROM d)
SELECT user_id, ts_ms, item_in_session, prev AS from_level, level AS to_level
FROM o WHERE prev IS NOT NULL AND prev <> level
"""

PRE_CANCEL_ACTIVITY_SQL = f"""
WITH e AS (SELECT * FROM listen_events WHERE {_SIGNED}),
c AS (
  SELECT user_id, min(CASE WHEN page = 'Cancellation Confirmation' THEN ts_ms END) AS cancel_ts_ms,
         min(ts_ms) AS first_ts
  FROM e GROUP BY user_id HAVING cancel_ts_ms IS NOT NULL),
a AS (
  SELECT c.user_id, c.cancel_ts_ms, c.first_ts,
    count(*) FILTER (WHERE e.ts_ms >= c.cancel_ts_ms - 604800000 AND e.ts_ms < c.cancel_ts_ms) AS last7_events,
    count(*) FILTER (WHERE e.ts_ms >= c.cancel_ts_ms - 604800000 AND e.ts_ms < c.cancel_ts_ms
                     AND e.artist IS NOT NULL AND e.artist <> '') AS last7_plays,
    count(*) FILTER (WHERE e.ts_ms < c.cancel_ts_ms - 604800000) AS prior_events
  FROM c JOIN e USING (user_id) GROUP BY ALL),
w AS (
  SELECT *, CASE WHEN cancel_ts_ms - 604800000 - first_ts > 0
                 THEN (cancel_ts_ms - 604800000 - first_ts) / 604800000.0 END AS prior_weeks FROM a)
SELECT user_id, cancel_ts_ms, last7_events, last7_plays, prior_events, prior_weeks,
       prior_events / prior_weeks AS prior_events_per_week
FROM w
"""

WEEKLY_ENGAGEMENT_BY_CHURN_SQL = f"""
WITH e AS (SELECT *, CAST(isoyear({_DAY}) AS INTEGER) AS iso_year, lpad(CAST(week({_DAY}) AS VARCHAR), 2, '0') AS iso_week
           FROM listen_events WHERE {_SIGNED}),
c AS (SELECT user_id, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END)::INTEGER AS churn
      FROM e GROUP BY user_id)
SELECT iso_year, iso_week, churn, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE {_PLAY}) AS plays,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts
FROM e JOIN c USING (user_id) GROUP BY 1, 2, 3
"""

TOP_ARTISTS_BY_CHURN_GROUP_SQL = f"""
WITH e AS (SELECT * FROM listen_events WHERE {_SIGNED}),
c AS (SELECT user_id, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END)::INTEGER AS churn
      FROM e GROUP BY user_id),
p AS (SELECT churn, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM e JOIN c USING (user_id) WHERE {_PLAY} GROUP BY churn, artist),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY churn ORDER BY plays DESC, artist) AS INTEGER) AS rank FROM p)
SELECT churn, rank, artist, plays, listeners FROM r WHERE rank <= 20
"""

ARTIST_FANS_SQL = f"""
WITH p AS (SELECT * FROM listen_events WHERE {_SIGNED} AND {_PLAY}),
top AS (SELECT artist FROM p GROUP BY artist ORDER BY count(*) DESC, artist LIMIT 1),
f AS (SELECT user_id, count(*) AS plays FROM p WHERE artist = (SELECT artist FROM top)
      GROUP BY user_id HAVING count(*) >= 2)
SELECT user_id, plays, CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS INTEGER) AS rank FROM f
"""

CHURN_BY_LAST_LEVEL_SQL = f"""
WITH u AS (
  SELECT user_id, arg_max(level, (ts_ms, item_in_session, level)) AS last_level,
         max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn
  FROM listen_events WHERE {_SIGNED} GROUP BY user_id)
SELECT last_level, count(*) AS users, CAST(sum(churn) AS BIGINT) AS churners, sum(churn) / count(*) AS churn_share
FROM u GROUP BY last_level
"""

ERROR_RATE_BY_OS_SQL = """
WITH e AS (SELECT *, {os} AS os FROM listen_events WHERE user_id IS NOT NULL AND user_id <> '')
SELECT os, count(*) AS events, count(*) FILTER (WHERE page = 'Error') AS errors,
       count(*) FILTER (WHERE page = 'Error') / count(*) AS error_share, count(DISTINCT user_id) AS users
FROM e GROUP BY os
""".replace("{os}", OS_SQL_EXPR)

EVENTS_WITH_USER_TOTALS_SQL = f"""
WITH e AS (SELECT *, {_DAY} AS d FROM listen_events WHERE {_SIGNED}),
w AS (SELECT *, CAST(isoyear(d) AS INTEGER) AS iso_year, lpad(CAST(week(d) AS VARCHAR), 2, '0') AS iso_week FROM e),
ac AS (SELECT artist, count(*) AS plays FROM e WHERE {_PLAY} GROUP BY artist),
ta AS (SELECT artist FROM (SELECT artist, row_number() OVER (ORDER BY plays DESC, artist) AS rk FROM ac) WHERE rk <= 100),
sc AS (SELECT iso_year, iso_week, song, count(*) AS plays FROM w WHERE {_PLAY} AND song IS NOT NULL GROUP BY 1, 2, 3),
ts AS (SELECT iso_year, iso_week, song FROM (
         SELECT *, row_number() OVER (PARTITION BY iso_year, iso_week ORDER BY plays DESC, song) AS rk FROM sc)
       WHERE rk <= 100),
f AS (SELECT w.*, (ta.artist IS NOT NULL)::INT AS ha, (ts.song IS NOT NULL)::INT AS hs
      FROM w LEFT JOIN ta ON w.artist = ta.artist
      LEFT JOIN ts ON w.iso_year = ts.iso_year AND w.iso_week = ts.iso_week AND w.song = ts.song),
t AS (SELECT user_id, count(DISTINCT session_id) AS n_sessions, count(*) AS n_events, min(ts_ms) AS first_ts_ms,
             max(ts_ms) AS last_ts_ms, CAST(sum(ha) AS BIGINT) AS n_top_artist, CAST(sum(hs) AS BIGINT) AS n_top_song
      FROM f GROUP BY user_id)
SELECT e.user_id, e.ts_ms, e.session_id, e.item_in_session, e.page, t.n_sessions, t.n_events, t.first_ts_ms,
       t.last_ts_ms, t.n_top_artist, t.n_top_song
FROM e JOIN t USING (user_id)
"""

SESSION_GAPS_SQL = f"""
WITH e AS (SELECT * FROM listen_events WHERE {_SIGNED}),
s AS (SELECT user_id, session_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms FROM e GROUP BY 1, 2),
g AS (SELECT *, (start_ms - lag(end_ms) OVER (PARTITION BY user_id ORDER BY start_ms, session_id)) / 3600000.0 AS gap
      FROM s),
u AS (SELECT user_id, count(*) AS sessions, count(gap) AS gaps, avg(gap) AS mean_gap_hours, max(gap) AS max_gap_hours,
             arg_max(gap, (start_ms, session_id)) AS last_gap_hours FROM g GROUP BY user_id),
c AS (SELECT user_id, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END)::INTEGER AS churn
      FROM e GROUP BY user_id)
SELECT u.user_id, c.churn, sessions, gaps, mean_gap_hours, max_gap_hours, last_gap_hours FROM u JOIN c USING (user_id)
"""

# Counts the sessions open in each stretch between two changes.
SHARED_ACCOUNTS_SQL = f"""
WITH s AS (SELECT user_id, session_id, min(ts_ms) AS a, max(ts_ms) AS b, count(*) OVER (PARTITION BY user_id) AS sessions
           FROM listen_events WHERE {_SIGNED} GROUP BY user_id, session_id),
t AS (SELECT DISTINCT user_id, unnest([a, b]) AS t FROM s),
g AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) - t AS ms FROM t),
o AS (SELECT g.user_id, t, ms, sessions, count(*) AS n
      FROM g JOIN s ON s.user_id = g.user_id AND a <= t AND t < b GROUP BY 1, 2, 3, 4)
SELECT user_id, sessions, max(n) AS max_open, sum(ms) / 3600000 AS open_hours,
       sum(ms) FILTER (WHERE n >= 2) / 3600000 AS overlap_hours, sum(ms) FILTER (WHERE n >= 2) / sum(ms) AS overlap_share
FROM o GROUP BY user_id, sessions HAVING max(n) >= 2
"""
