"""What was known about each user at the start of past weeks, and who left soon after.

A model that warns before users leave must learn from features as they stood
at the time. Each Monday of the log is such a time, a cutoff. Building the
feature table once for each cutoff would read the log as often, so it is read
once:

1. Events are totalled by user, session and week. Running totals over a
   user's weeks give the state at the end of each, which holds at all cutoffs
   until the user is active again.
2. Weekly charts are final at every later cutoff. The chart of artists is
   ranked anew for each cutoff from running totals of plays.
3. A user's plays of an artist count from the cutoff at which both have
   happened, the plays and the artist's entry into the chart, and until the
   artist leaves it. Each such change is one row, and running totals over the
   changes give the count at every cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import MS_PER_DAY, hours_from_ms, is_play, signed_in
from churnwise.operators.charts import flag_weekly_top_songs, weekly_top_songs, with_week
from churnwise.operators.features import derive_features, session_totals
from churnwise.schema import ACTION_PAGES, FEATURE_COLUMNS

HORIZON_WEEKS = 2
SNAPSHOT_COLUMNS = ["user_id", "cutoff", "label", "idle_days"] + [c for c in FEATURE_COLUMNS if c not in ("user_id", "churn")]
_COUNTS = ["n_sessions", "n_events", "_session_hours", "n_top_song", *ACTION_PAGES]


def monday(ts_ms: str = "ts_ms") -> Column:
    """Day number of the Monday that starts an event's UTC week."""
    day = F.floor(F.col(ts_ms) / MS_PER_DAY)
    return (day - F.pmod(day + 3, F.lit(7))).cast("int")


def _cutoffs(events: DataFrame) -> list[int]:
    """Mondays of active weeks that end long enough before the log does."""
    weeks = events.groupBy("week").agg(F.max("ts_ms").alias("last")).collect()  # one row for each week
    last = max((w.last for w in weeks), default=0)
    return sorted(w.week for w in weeks if (w.week + 7 * HORIZON_WEEKS) * MS_PER_DAY <= last)


def _weekly_totals(events: DataFrame) -> DataFrame:
    """Per user and week: what is added to counts, and the week's latest level and profile."""
    sessions = session_totals(events, ["user_id", "session_id", "week"], {"top_song": "n_top_song"})
    # A session that runs over midnight on Sunday grows in the next week.
    of_session = Window.partitionBy("user_id", "session_id").orderBy("week")
    span = hours_from_ms(F.max("last_ts_ms").over(of_session) - F.min("first_ts_ms").over(of_session))
    grown = sessions.withColumn("_hours", span).withColumns(
        {
            "_session_hours": F.col("_hours") - F.lag("_hours", 1, 0.0).over(of_session),
            "n_sessions": (F.row_number().over(of_session) == 1).cast("long"),
        }
    )
    return grown.groupBy("user_id", "week").agg(
        *[F.sum(c).alias(c) for c in _COUNTS],
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max("last_ts_ms").alias("last_ts_ms"),
        F.max("churn").alias("cancelled"),
        F.max("latest").alias("latest"),
        F.max("profile").alias("profile"),
    )


def _lasting(rows: DataFrame, key: str, cutoffs: int) -> DataFrame:
    """Repeat each row of ``key`` for the cutoffs from its own ``turn`` until the next row's."""
    until = F.lead("turn", 1, cutoffs).over(Window.partitionBy(key).orderBy("turn")) - 1
    lasting = rows.withColumn("_until", until).where(F.col("turn") <= F.col("_until"))
    return lasting.withColumn("turn", F.explode(F.sequence("turn", "_until"))).drop("_until")


def _chart_plays(played: DataFrame, cutoffs: int, chart_size: int) -> DataFrame:
    """Changes of each user's plays of charted artists: user_id, turn, change.

    Only plays of artists that enter a chart are grouped by user.
    """
    so_far = Window.partitionBy("artist").orderBy("turn")
    totals = played.groupBy("artist", "turn").agg(F.count(F.lit(1)).alias("_n")).withColumn("_total", F.sum("_n").over(so_far))
    order = Window.partitionBy("turn").orderBy(F.desc("_total"), F.asc("artist"))
    charted = _lasting(totals, "artist", cutoffs).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= chart_size)
    # Cutoffs in a row differ from their row number by the same amount.
    stay = F.col("turn") - F.row_number().over(so_far)
    stays = charted.withColumn("_stay", stay).groupBy("artist", "_stay").agg(
        F.min("turn").alias("since"), F.max("turn").alias("until")
    )
    # At most chart_size rows for each cutoff.
    charted_plays = played.join(F.broadcast(stays), "artist").where(F.col("until") >= F.col("turn"))
    counted = charted_plays.groupBy("user_id", "turn", "since", "until").agg(F.count(F.lit(1)).alias("plays"))
    changes = F.array(
        F.struct(F.greatest("turn", "since").alias("turn"), F.col("plays").alias("change")),
        F.struct((F.col("until") + 1).alias("turn"), (-F.col("plays")).alias("change")),
    )
    return counted.select("user_id", F.inline(changes)).groupBy("user_id", "turn").agg(F.sum("change").alias("change"))


def early_warning_features(log: DataFrame, chart_size: int = 100) -> DataFrame:
    """One row per user and cutoff: features of the time, and whether the user left within 14 days.

    A user has rows from the first complete event on, and none after
    cancelling. ``label`` is 1 if the user cancels within 14 days from the
    cutoff; ``idle_days`` is the time since the user's latest event.
    """
    spark = log.sparkSession
    events = log.where(signed_in()).withColumn("week", monday())
    cutoffs = _cutoffs(events)
    weeks = [r.week for r in events.select("week").distinct().collect()]  # one row for each week
    # The first cutoff that sees a week, by its place.
    turns = F.broadcast(
        spark.createDataFrame([(w, sum(c <= w for c in cutoffs)) for w in weeks], "week int, turn int")
    )
    totals = _weekly_totals(flag_weekly_top_songs(with_week(events), weekly_top_songs(log, chart_size)))
    so_far, of_user = Window.partitionBy("user_id").orderBy("week"), Window.partitionBy("user_id")
    state = totals.select(
        "user_id", "week",
        *[F.sum(c).over(so_far).alias(c) for c in _COUNTS],
        F.min("first_ts_ms").over(so_far).alias("first_ts_ms"),
        *[F.max(c).over(so_far).alias(c) for c in ("last_ts_ms", "latest", "profile")],
        F.min(F.when(F.col("cancelled") == 1, F.col("week"))).over(of_user).alias("cancel_week"),
    )
    # Weeks between the same two cutoffs: the last one holds.
    last = F.row_number().over(Window.partitionBy("user_id", "turn").orderBy(F.desc("week")))
    seen = state.join(turns, "week").withColumn("_last", last).where(F.col("_last") == 1)
    played = events.where(is_play()).join(turns, "week").select("user_id", "artist", "turn")
    days = spark.createDataFrame(list(enumerate(cutoffs)), "turn int, day int")  # one row for each cutoff
    snapshots = (
        _lasting(seen, "user_id", len(cutoffs))
        .join(_chart_plays(played, len(cutoffs), chart_size), ["user_id", "turn"], "left")
        .withColumn("n_top_artist", F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("user_id").orderBy("turn")))
        .join(F.broadcast(days), "turn")
        .where(F.col("profile").isNotNull() & (F.col("cancel_week").isNull() | (F.col("cancel_week") >= F.col("day"))))
        .withColumns(
            {
                "churn": F.lit(0),
                "cutoff": F.date_from_unix_date("day"),
                "label": F.coalesce((F.col("cancel_week") < F.col("day") + 7 * HORIZON_WEEKS).cast("int"), F.lit(0)),
                "idle_days": (F.col("day").cast("long") * MS_PER_DAY - F.col("last_ts_ms")) / F.lit(float(MS_PER_DAY)),
            }
        )
    )
    return derive_features(snapshots, ["cutoff", "label", "idle_days"]).select(SNAPSHOT_COLUMNS)
