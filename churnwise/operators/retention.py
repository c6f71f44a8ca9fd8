"""Who stays and who leaves: by session, sign-up week, artist and calendar week.

Events are first reduced to one row per user and key, so that joins with the
churn flag see users rather than events. Repeated rows change no user count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import MS_PER_DAY, is_cancellation, is_play, signed_in
from churnwise.operators.activity import signed_in_events, user_churn
from churnwise.operators.charts import with_week

WEEK = ["iso_year", "iso_week"]


def churn_by_session(log: DataFrame) -> DataFrame:
    """Share of each session's events that come from churners; anonymous events count as retained."""
    counts = log.groupBy("session_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    churners = log.where(signed_in() & is_cancellation()).select("user_id", F.lit(1).alias("churn")).distinct()
    return (
        counts.join(churners, "user_id", "left")
        .groupBy("session_id")
        .agg(
            F.sum("n").alias("events"),
            F.coalesce(F.sum(F.when(F.col("churn") == 1, F.col("n"))), F.lit(0)).alias("churned_events"),
        )
        .withColumn("churn_share", F.col("churned_events") / F.col("events"))
    )


def weekly_churn_cohorts(log: DataFrame) -> DataFrame:
    """Users, churners and churn share by the ISO week of each user's first event."""
    users = signed_in_events(log).groupBy("user_id").agg(
        F.min("ts_ms").alias("ts_ms"), F.max(is_cancellation().cast("int")).alias("churn")
    )
    return (
        with_week(users)
        .groupBy(*WEEK)
        .agg(F.count(F.lit(1)).alias("users"), F.sum("churn").alias("churners"))
        .withColumn("churn_share", F.col("churners") / F.col("users"))
    )


def artist_churn_lift(log: DataFrame) -> DataFrame:
    """Churn share of each artist's listeners, and its ratio to the share of all signed-in users.

    The ratio is NULL if nobody churned.
    """
    users = user_churn(log)
    overall = users.agg(F.avg("churn")).scalar()
    listeners = log.where(signed_in() & is_play()).select("user_id", "artist").distinct()
    return (
        listeners.join(users, "user_id")
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("listeners"), F.sum("churn").alias("churners"))
        .withColumn("churn_share", F.col("churners") / F.col("listeners"))
        .withColumn("lift", F.try_divide("churn_share", overall))
    )


def weekly_user_movement(log: DataFrame) -> DataFrame:
    """Opening, joining, cancelling and closing users of each week with a signed-in event.

    A user joins with their first event and leaves with their first
    cancellation. ``churn_rate`` is the share of opening users who leave in the
    week, NULL when there are none.
    """
    events = signed_in_events(log)
    users = events.groupBy("user_id").agg(
        F.min("ts_ms").alias("joined_ms"), F.min(F.when(is_cancellation(), F.col("ts_ms"))).alias("left_ms")
    )
    joins = with_week(users.withColumn("ts_ms", F.col("joined_ms"))).select(
        *WEEK, F.lit(1).alias("joined"), F.lit(0).alias("cancelled"), F.lit(0).alias("lost")
    )
    leavers = with_week(users.where(F.col("left_ms").isNotNull()).withColumn("ts_ms", F.col("left_ms")))
    first = with_week(leavers.select(F.col("joined_ms").alias("ts_ms"), *[F.col(c).alias(f"left_{c}") for c in WEEK]))
    earlier = (F.col("iso_year") != F.col("left_iso_year")) | (F.col("iso_week") != F.col("left_iso_week"))
    leaves = first.select(
        F.col("left_iso_year").alias("iso_year"), F.col("left_iso_week").alias("iso_week"),
        F.lit(0).alias("joined"), F.lit(1).alias("cancelled"), earlier.cast("int").alias("lost"),
    )
    active = with_week(events.select("ts_ms")).select(*WEEK).distinct()
    quiet = active.select(*WEEK, F.lit(0).alias("joined"), F.lit(0).alias("cancelled"), F.lit(0).alias("lost"))
    weeks = joins.unionByName(leaves).unionByName(quiet).groupBy(*WEEK).agg(
        *[F.sum(c).alias(c) for c in ("joined", "cancelled", "lost")]
    )
    # One row per week from here on.
    before = Window.orderBy(*WEEK).rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("joined") - F.col("cancelled")).over(before), F.lit(0))
    return weeks.withColumn("opening", opening).select(
        *WEEK, "opening", "joined", "cancelled",
        (F.col("opening") + F.col("joined") - F.col("cancelled")).alias("closing"),
        F.try_divide("lost", "opening").alias("churn_rate"),
    )


def retention_curve(log: DataFrame) -> DataFrame:
    """Estimated share of users still subscribed after each number of days, by last level.

    Users who haven't cancelled count only for as long as they were observed:
    up to the log's latest signed-in event. ``at_risk`` users reached the day;
    of these, ``cancelled`` left on it and ``still_subscribed`` were last seen on
    it. ``survival`` multiplies the daily shares of those who stayed
    (Kaplan-Meier).
    """
    events = signed_in_events(log)
    users = events.groupBy("user_id").agg(
        F.max(F.struct("ts_ms", "item_in_session", "level")).getField("level").alias("last_level"),
        F.min("ts_ms").alias("joined_ms"),
        F.min(F.when(is_cancellation(), F.col("ts_ms"))).alias("left_ms"),
    )
    end = F.coalesce("left_ms", events.agg(F.max("ts_ms")).scalar())
    counts = users.groupBy("last_level", F.floor((end - F.col("joined_ms")) / MS_PER_DAY).cast("int").alias("day")).agg(
        F.count("left_ms").alias("cancelled"), F.count_if(F.col("left_ms").isNull()).alias("still_subscribed")
    )
    # At most one row per level and day from here on.
    days = counts.groupBy("last_level").agg(F.max("day").alias("_longest"))
    quiet = days.select(
        "last_level", F.explode(F.sequence(F.lit(0), "_longest")).alias("day"),
        F.lit(0).cast("long").alias("cancelled"), F.lit(0).cast("long").alias("still_subscribed"),
    )
    every_day = counts.unionByName(quiet).groupBy("last_level", "day").agg(
        F.sum("cancelled").alias("cancelled"), F.sum("still_subscribed").alias("still_subscribed")
    )
    onwards = Window.partitionBy("last_level").orderBy(F.desc("day"))
    so_far = Window.partitionBy("last_level").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = every_day.withColumn("at_risk", F.sum(F.col("cancelled") + F.col("still_subscribed")).over(onwards))
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(so_far)
    return at_risk.select("last_level", "day", "at_risk", "cancelled", "still_subscribed", survival.alias("survival"))


# Reference SQL (DuckDB dialect) over a view named listen_events.
_SIGNED_IN = "user_id IS NOT NULL AND user_id <> ''"
_USERS = f"""u AS (SELECT user_id, min(ts_ms) AS joined_ms,
                  min(ts_ms) FILTER (WHERE page = 'Cancellation Confirmation') AS left_ms
           FROM listen_events WHERE {_SIGNED_IN} GROUP BY user_id)"""


def _week(ms: str) -> str:
    day = f"CAST(make_timestamp({ms} * 1000) AS DATE)"
    return f"CAST(isoyear({day}) AS INTEGER) AS iso_year, lpad(CAST(week({day}) AS VARCHAR), 2, '0') AS iso_week"


CHURN_BY_SESSION_SQL = f"""WITH {_USERS}
SELECT e.session_id, count(*) AS events, count(u.left_ms) AS churned_events, count(u.left_ms) / count(*) AS churn_share
FROM listen_events e LEFT JOIN u ON e.user_id = u.user_id GROUP BY e.session_id"""

WEEKLY_CHURN_COHORTS_SQL = f"""WITH {_USERS}, w AS (SELECT {_week("joined_ms")}, left_ms FROM u)
SELECT iso_year, iso_week, count(*) AS users, count(left_ms) AS churners, count(left_ms) / count(*) AS churn_share
FROM w GROUP BY 1, 2"""

ARTIST_CHURN_LIFT_SQL = f"""WITH {_USERS},
p AS (SELECT DISTINCT user_id, artist FROM listen_events WHERE {_SIGNED_IN} AND artist <> '')
SELECT artist, count(*) AS listeners, count(left_ms) AS churners, count(left_ms) / count(*) AS churn_share,
       count(left_ms) / count(*) / nullif((SELECT count(left_ms) / count(*) FROM u), 0) AS lift
FROM p JOIN u USING (user_id) GROUP BY artist"""

WEEKLY_USER_MOVEMENT_SQL = f"""WITH {_USERS},
w AS (SELECT DISTINCT {_week("ts_ms")} FROM listen_events WHERE {_SIGNED_IN}),
j AS (SELECT {_week("joined_ms")}, user_id FROM u),
l AS (SELECT {_week("left_ms")}, user_id FROM u WHERE left_ms IS NOT NULL),
m AS (SELECT j.iso_year || j.iso_week AS j, l.iso_year || l.iso_week AS l FROM j LEFT JOIN l USING (user_id)),
c AS (SELECT w.iso_year, w.iso_week, count(*) FILTER (WHERE j < w.iso_year || w.iso_week
                                                        AND (l IS NULL OR l >= w.iso_year || w.iso_week)) AS opening,
             count(*) FILTER (WHERE j = w.iso_year || w.iso_week) AS joined,
             count(*) FILTER (WHERE l = w.iso_year || w.iso_week) AS cancelled,
             count(*) FILTER (WHERE l = w.iso_year || w.iso_week AND j < l) AS lost
      FROM w, m GROUP BY 1, 2)
SELECT iso_year, iso_week, opening, joined, cancelled, opening + joined - cancelled AS closing,
       lost / nullif(opening, 0) AS churn_rate FROM c"""

RETENTION_CURVE_SQL = f"""WITH u AS (
  SELECT user_id, arg_max(level, (ts_ms, item_in_session, level)) AS last_level, min(ts_ms) AS joined_ms,
         min(ts_ms) FILTER (WHERE page = 'Cancellation Confirmation') AS left_ms
  FROM listen_events WHERE {_SIGNED_IN} GROUP BY user_id),
d AS (SELECT last_level, left_ms,
             (coalesce(left_ms, (SELECT max(ts_ms) FROM listen_events WHERE {_SIGNED_IN})) - joined_ms) // 86400000 AS days
      FROM u),
g AS (SELECT last_level, CAST(unnest(range(0, max(days) + 1)) AS INTEGER) AS day FROM d GROUP BY last_level),
r AS (SELECT g.last_level, g.day, count(*) AS at_risk, count(left_ms) FILTER (WHERE days = day) AS cancelled,
             count(*) FILTER (WHERE days = day AND left_ms IS NULL) AS still_subscribed
      FROM g JOIN d ON g.last_level IS NOT DISTINCT FROM d.last_level AND days >= day GROUP BY 1, 2)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY last_level ORDER BY day) AS survival FROM r"""
