"""Churn reports over the user feature table (and one over raw events).

All reports aggregate first and reshape afterwards, so the table is read
once per report and no user row is duplicated across dimensions before
the counts are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import is_cancellation, signed_in
from churnwise.operators.joins import join_lookup
from churnwise.operators.ordering import exact_quantiles
from churnwise.schema import FEATURE_COLUMNS


def churn_rate(users: DataFrame) -> DataFrame:
    """Users, churners and the share who churned."""
    return users.agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("churn"), F.lit(0)).cast("long").alias("churners")
    ).withColumn("churn_rate", F.try_divide(F.col("churners").cast("double"), F.col("users")))


def _two_classes(counts: DataFrame, keys: list[str], n0: str, n1: str, count_name: str) -> DataFrame:
    total = F.col(n0) + F.col(n1)
    rows = F.array(
        F.struct(F.lit(0).alias("churn"), F.col(n0).alias(count_name), (F.col(n0) / total).alias("share")),
        F.struct(F.lit(1).alias("churn"), F.col(n1).alias(count_name), (F.col(n1) / total).alias("share")),
    )
    return counts.select(*keys, F.inline(rows))


def dashboard_churn_shares(users: DataFrame, dimensions: tuple[str, ...] = ("gender", "os", "last_level")) -> DataFrame:
    """Share of users who stay (0) or churn (1) within each value of each dimension."""
    combos = users.groupBy(*dimensions, "churn").agg(F.count(F.lit(1)).alias("_n"))
    long = combos.unpivot(["churn", "_n"], list(dimensions), "dimension", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value").agg(
        F.coalesce(F.sum(F.when(F.col("churn") == 0, F.col("_n"))), F.lit(0)).cast("long").alias("_n0"),
        F.coalesce(F.sum(F.when(F.col("churn") == 1, F.col("_n"))), F.lit(0)).cast("long").alias("_n1"),
    )
    return _two_classes(counts, ["dimension", "value"], "_n0", "_n1", "users")


BOX_MEASURES = ("tenure_days", "top_artist_per_day", "top_song_per_day")


def _measures_long(users: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    return users.select(
        F.col("churn").cast("int").alias("churn"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures])).alias("_m"),
    ).select("_m.measure", "churn", "_m.x").where(F.col("x").isNotNull())


def dashboard_box_stats(users: DataFrame, measures: tuple[str, ...] = BOX_MEASURES) -> DataFrame:
    """Exact quartiles, 1.5 x IQR fences, whiskers and outlier counts by churn class."""
    values = _measures_long(users, measures)
    quartiles = exact_quantiles(values, ["measure", "churn"], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.withColumns(
        {"lower_fence": F.col("q1") - 1.5 * iqr, "upper_fence": F.col("q3") + 1.5 * iqr}
    )
    inside = (F.col("x") >= F.col("lower_fence")) & (F.col("x") <= F.col("upper_fence"))
    # Fences are one row per (measure, class): a bounded table joined to the values.
    spread = (
        values.join(F.broadcast(fences.select("measure", "churn", "lower_fence", "upper_fence")), ["measure", "churn"])
        .groupBy("measure", "churn")
        .agg(
            F.min("x").alias("min"),
            F.max("x").alias("max"),
            F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
            F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
            F.count_if(~inside).alias("n_outliers"),
        )
    )
    return fences.join(spread, ["measure", "churn"]).select(
        "measure", "churn", "n", "min", "q1", "median", "q3", "max",
        "lower_fence", "upper_fence", "whisker_low", "whisker_high", "n_outliers",
    )


# The 28 numeric feature columns, n_sessions through top_song_per_day.
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS[FEATURE_COLUMNS.index("n_sessions"):] if c != "last_level"]


def feature_stats_by_churn(users: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation of each numeric feature by churn.

    A class without users has its rows too, with a count of 0.
    """
    stats = users.groupBy(F.col("churn").cast("int").alias("churn")).agg(
        *[
            agg
            for c in NUMERIC_FEATURES
            for agg in (
                F.count(c).alias(f"{c}|n"),
                F.avg(F.col(c).cast("double")).alias(f"{c}|mean"),
                F.stddev_samp(F.col(c).cast("double")).alias(f"{c}|sd"),
            )
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.coalesce(F.col(f"`{c}|n`"), F.lit(0)).alias("n"),
                F.col(f"`{c}|mean`").alias("mean"),
                F.when(F.col(f"`{c}|n`") >= 2, F.col(f"`{c}|sd`")).alias("stddev"),
            )
            for c in NUMERIC_FEATURES
        ]
    )
    classes = users.sparkSession.range(2).select(F.col("id").cast("int").alias("churn"))
    both = classes.join(stats, "churn", "left")
    return both.select("churn", F.inline(rows)).select("feature", "churn", "n", "mean", "stddev")


def segment_counts(users: DataFrame) -> DataFrame:
    """User counts by (churn, os) and by (churn, last level, gender)."""
    by_os = users.groupBy("churn", "os").agg(F.count(F.lit(1)).alias("users")).select(
        F.lit("churn_os").alias("grouping"), "churn", "os",
        F.lit(None).cast("string").alias("last_level"), F.lit(None).cast("string").alias("gender"), "users",
    )
    by_level = users.groupBy("churn", "last_level", "gender").agg(F.count(F.lit(1)).alias("users")).select(
        F.lit("churn_level_gender").alias("grouping"), "churn", F.lit(None).cast("string").alias("os"),
        "last_level", "gender", "users",
    )
    return by_os.unionByName(by_level).withColumn("churn", F.col("churn").cast("int"))


def churn_by_state(users: DataFrame) -> DataFrame:
    """Users, churners and churn share by state."""
    return users.groupBy("state").agg(
        F.count(F.lit(1)).alias("users"), F.sum("churn").cast("long").alias("churners")
    ).withColumn("churn_share", F.col("churners") / F.col("users"))


def churn_by_os_and_level(users: DataFrame) -> DataFrame:
    """Users, churners and churn share by client OS and last subscription level."""
    return users.groupBy("os", "last_level").agg(
        F.count(F.lit(1)).alias("users"), F.sum("churn").cast("long").alias("churners")
    ).withColumn("churn_share", F.col("churners") / F.col("users"))


TENURE_BANDS = [("0-7", 0, 7), ("7-14", 7, 14), ("14-28", 14, 28), ("28-56", 28, 56), ("56+", 56, None)]


def churn_by_tenure_band(users: DataFrame) -> DataFrame:
    """Churn share and mean sessions per day by band of tenure days."""
    band = None
    for name, lo, hi in TENURE_BANDS:
        test = F.col("tenure_days") >= lo
        if hi is not None:
            test = test & (F.col("tenure_days") < hi)
        band = F.when(test, F.lit(name)) if band is None else band.when(test, F.lit(name))
    return (
        users.withColumn("band", band)
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("churn").cast("long").alias("churners"),
            F.avg("sessions_per_day").alias("mean_sessions_per_day"),
        )
        .select("band", "users", "churners", (F.col("churners") / F.col("users")).alias("churn_share"), "mean_sessions_per_day")
    )


def churn_by_event_segment(log: DataFrame, dimensions: tuple[str, ...] = ("level", "gender")) -> DataFrame:
    """Share of events from churners by level and by gender, weighting events.

    Events are first counted per (user, level, gender), then the per-user
    churn flag is joined to those counts, so the join sees user-grain rows.
    Anonymous events count as churn 0.
    """
    counts = log.groupBy("user_id", *dimensions).agg(
        F.count(F.lit(1)).alias("_n"), F.max(is_cancellation().cast("int")).alias("_c")
    )
    churners = (
        counts.where(signed_in())
        .groupBy("user_id")
        .agg(F.max("_c").alias("churn"))
        .where(F.col("churn") == 1)
    )
    labelled = join_lookup(counts, churners, "user_id", "left").withColumn("churn", F.coalesce("churn", F.lit(0)))
    labelled = labelled.withColumns({d: F.col(d).cast("string") for d in dimensions})
    long = labelled.unpivot(["churn", "_n"], list(dimensions), "dimension", "value").where(F.col("value").isNotNull())
    per_value = long.groupBy("dimension", "value").agg(
        F.coalesce(F.sum(F.when(F.col("churn") == 0, F.col("_n"))), F.lit(0)).cast("long").alias("_n0"),
        F.coalesce(F.sum(F.when(F.col("churn") == 1, F.col("_n"))), F.lit(0)).cast("long").alias("_n1"),
    )
    return _two_classes(per_value, ["dimension", "value"], "_n0", "_n1", "events")




# Reference SQL (DuckDB dialect). Feature-table reports read the feature
# table through the feature builder's own reference SQL.
def _over_features(body: str) -> str:
    from churnwise.operators.features import USER_FEATURES_SQL

    # A body that starts with ',' adds common table expressions after ``users``.
    joiner = "" if body.startswith(",") else "\n"
    return f"WITH users AS ({USER_FEATURES_SQL}){joiner}{body}"


CHURN_RATE_SQL = _over_features(
    "SELECT count(*) AS users, CAST(sum(churn) AS BIGINT) AS churners, sum(churn) / count(*) AS churn_rate FROM users"
)

DASHBOARD_CHURN_SHARES_SQL = _over_features(
    """, l AS (SELECT 'gender' AS dimension, gender AS value, churn FROM users
          UNION ALL SELECT 'os', os, churn FROM users
          UNION ALL SELECT 'last_level', last_level, churn FROM users),
v AS (SELECT dimension, value, count(*) AS total FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
c AS (SELECT v.dimension, v.value, k.churn, v.total FROM v, (VALUES (0), (1)) k(churn))
SELECT c.dimension, c.value, c.churn,
       (SELECT count(*) FROM l WHERE l.dimension = c.dimension AND l.value = c.value AND l.churn = c.churn) AS users,
       (SELECT count(*) FROM l WHERE l.dimension = c.dimension AND l.value = c.value AND l.churn = c.churn) / c.total
         AS share
FROM c"""
)

DASHBOARD_BOX_STATS_SQL = _over_features(
    """, m AS (SELECT 'tenure_days' AS measure, churn, tenure_days AS x FROM users
          UNION ALL SELECT 'top_artist_per_day', churn, top_artist_per_day FROM users
          UNION ALL SELECT 'top_song_per_day', churn, top_song_per_day FROM users),
q AS (SELECT measure, churn, count(x) AS n, min(x) AS min, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
      FROM m WHERE x IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.measure, f.churn, f.n, f.min, f.q1, f.median, f.q3, f.max, f.lower_fence, f.upper_fence,
       min(m.x) FILTER (WHERE m.x >= f.lower_fence AND m.x <= f.upper_fence) AS whisker_low,
       max(m.x) FILTER (WHERE m.x >= f.lower_fence AND m.x <= f.upper_fence) AS whisker_high,
       count(*) FILTER (WHERE m.x < f.lower_fence OR m.x > f.upper_fence) AS n_outliers
FROM f JOIN m ON f.measure = m.measure AND f.churn = m.churn AND m.x IS NOT NULL
GROUP BY ALL"""
)

FEATURE_STATS_BY_CHURN_SQL = _over_features(
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS feature, k.churn, count({c}) AS n, avg({c}) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev "
        "FROM (VALUES (0), (1)) k(churn) LEFT JOIN users USING (churn) GROUP BY k.churn"
        for c in NUMERIC_FEATURES
    )
)

SEGMENT_COUNTS_SQL = _over_features(
    """SELECT 'churn_os' AS grouping, churn, os, NULL::VARCHAR AS last_level, NULL::VARCHAR AS gender, count(*) AS users
FROM users GROUP BY churn, os
UNION ALL
SELECT 'churn_level_gender', churn, NULL::VARCHAR, last_level, gender, count(*) FROM users GROUP BY churn, last_level, gender"""
)

CHURN_BY_STATE_SQL = _over_features(
    "SELECT state, count(*) AS users, CAST(sum(churn) AS BIGINT) AS churners, sum(churn) / count(*) AS churn_share "
    "FROM users GROUP BY state"
)

CHURN_BY_TENURE_BAND_SQL = _over_features(
    """, b AS (SELECT *, CASE WHEN tenure_days >= 0 AND tenure_days < 7 THEN '0-7'
                       WHEN tenure_days >= 7 AND tenure_days < 14 THEN '7-14'
                       WHEN tenure_days >= 14 AND tenure_days < 28 THEN '14-28'
                       WHEN tenure_days >= 28 AND tenure_days < 56 THEN '28-56'
                       WHEN tenure_days >= 56 THEN '56+' END AS band FROM users)
SELECT band, count(*) AS users, CAST(sum(churn) AS BIGINT) AS churners, sum(churn) / count(*) AS churn_share,
       avg(sessions_per_day) AS mean_sessions_per_day
FROM b WHERE band IS NOT NULL GROUP BY band"""
)

CHURN_BY_EVENT_SEGMENT_SQL = """
WITH ch AS (SELECT DISTINCT user_id FROM listen_events
            WHERE user_id IS NOT NULL AND user_id <> '' AND page = 'Cancellation Confirmation'),
e AS (SELECT l.level, l.gender, (ch.user_id IS NOT NULL)::INTEGER AS churn
      FROM listen_events l LEFT JOIN ch ON l.user_id = ch.user_id),
d AS (SELECT 'level' AS dimension, level AS value, churn FROM e UNION ALL SELECT 'gender', gender, churn FROM e),
v AS (SELECT dimension, value, count(*) AS total FROM d WHERE value IS NOT NULL GROUP BY 1, 2),
c AS (SELECT v.*, k.churn FROM v, (VALUES (0), (1)) k(churn)),
n AS (SELECT dimension, value, churn, count(*) AS events FROM d WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.dimension, c.value, c.churn, coalesce(n.events, 0) AS events, coalesce(n.events, 0) / c.total AS share
FROM c LEFT JOIN n USING (dimension, value, churn)
"""

CHURN_BY_OS_AND_LEVEL_SQL = _over_features(
    "SELECT os, last_level, count(*) AS users, CAST(sum(churn) AS BIGINT) AS churners, "
    "sum(churn) / count(*) AS churn_share FROM users GROUP BY os, last_level"
)
