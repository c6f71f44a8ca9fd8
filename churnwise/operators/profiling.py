"""Profiles of the raw log: missing values, null patterns, vocabularies, cardinalities.

Each profile is one aggregation pass; results are reshaped into long
tables only after aggregating, so no row of the log is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import signed_in, utc_date
from churnwise.operators.cleaning import event_class


def log_missing_profile(log: DataFrame) -> DataFrame:
    """Rows and NULL, NaN and '' counts per column, for all rows and signed-in rows."""
    stages = {"raw": F.lit(True), "signed_in": signed_in()}
    aggs = []
    for stage, keep in stages.items():
        aggs.append(F.count_if(keep).alias(f"{stage}|rows"))
        for field in log.schema.fields:
            c = F.col(field.name)
            aggs.append(F.count_if(keep & c.isNull()).alias(f"{stage}|{field.name}|null"))
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                aggs.append(F.count_if(keep & F.isnan(c)).alias(f"{stage}|{field.name}|nan"))
            if isinstance(field.dataType, T.StringType):
                aggs.append(F.count_if(keep & (c == "")).alias(f"{stage}|{field.name}|empty"))
    counts = log.agg(*aggs)
    entries = []
    for stage in stages:
        for field in log.schema.fields:
            name = field.name

            def pick(kind: str) -> F.Column:
                key = f"{stage}|{name}|{kind}"
                return F.col(f"`{key}`") if key in counts.columns else F.lit(0).cast("long")

            entries.append(
                F.struct(
                    F.lit(stage).alias("stage"),
                    F.lit(name).alias("column_name"),
                    F.col(f"`{stage}|rows`").alias("n_rows"),
                    pick("null").alias("n_null"),
                    pick("nan").alias("n_nan"),
                    pick("empty").alias("n_empty"),
                )
            )
    return counts.select(F.inline(F.array(*entries)))


def _with_share(counts: DataFrame, total_rows: int) -> DataFrame:
    """Add each row's share of all rows (a row count taken beforehand)."""
    return counts.withColumn("share", F.col("n_rows") / F.lit(float(total_rows)) if total_rows else F.lit(None))


def null_patterns(log: DataFrame) -> DataFrame:
    """How often each combination of NULL columns occurs, with its share of rows."""
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in log.columns])
    counts = log.select(pattern.alias("pattern")).groupBy("pattern").agg(F.count(F.lit(1)).alias("n_rows"))
    return _with_share(counts, log.count())


DOMAIN_COLUMNS = ["auth", "gender", "level", "method", "page", "status"]


def value_domains(log: DataFrame) -> DataFrame:
    """Distinct values with row counts of the categorical columns, per event class."""
    as_text = log.select(
        event_class().alias("event_class"), *[F.col(c).cast("string").alias(c) for c in DOMAIN_COLUMNS]
    )
    # Partial counts per class and value combination first, then reshaped.
    combos = as_text.groupBy("event_class", *DOMAIN_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    long = combos.unpivot(["event_class", "_n"], DOMAIN_COLUMNS, "column_name", "value")
    return long.groupBy("event_class", "column_name", "value").agg(F.sum("_n").cast("long").alias("n_rows"))


def value_counts(log: DataFrame, column: str = "auth") -> DataFrame:
    """Count and share of each value of one column; NULL is a value of its own."""
    counts = log.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return _with_share(counts, log.count())


CARDINALITY_COLUMNS = ["user_id", "session_id", "registration_ms", "location", "user_agent", "artist", "song", "page"]


def column_cardinalities(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column, and whether it holds a NULL."""
    columns = columns or CARDINALITY_COLUMNS
    counts = log.agg(
        *[F.count_distinct(c).alias(f"{c}|n") for c in columns],
        *[F.max(F.col(c).isNull()).alias(f"{c}|null") for c in columns],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}|n`").alias("n_distinct"),
            F.coalesce(F.col(f"`{c}|null`"), F.lit(False)).alias("has_null"),
        )
        for c in columns
    ]
    return counts.select(F.inline(F.array(*entries)))


def repeated_event_counts(log: DataFrame) -> DataFrame:
    """Delivered rows, distinct rows and extra copies per UTC day."""
    copies = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(utc_date("ts_ms").alias("day"))
        .agg(F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
    )


# Reference SQL (DuckDB dialect) over a view named listen_events.
_LOG_TYPES = [
    ("artist", "s"), ("auth", "s"), ("first_name", "s"), ("gender", "s"), ("item_in_session", "l"),
    ("last_name", "s"), ("length", "d"), ("level", "s"), ("location", "s"), ("method", "s"), ("page", "s"),
    ("registration_ms", "l"), ("session_id", "l"), ("song", "s"), ("status", "l"), ("ts_ms", "l"),
    ("user_agent", "s"), ("user_id", "s"),
]


def _missing_sql(stage: str, where: str) -> str:
    parts = []
    for name, kind in _LOG_TYPES:
        nan = f"count(*) FILTER (WHERE isnan({name}))" if kind == "d" else "0::BIGINT"
        empty = f"count(*) FILTER (WHERE {name} = '')" if kind == "s" else "0::BIGINT"
        parts.append(
            f"SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, {nan} AS n_nan, {empty} AS n_empty "
            f"FROM listen_events WHERE {where}"
        )
    return "\nUNION ALL ".join(parts)


LOG_MISSING_PROFILE_SQL = (
    _missing_sql("raw", "TRUE") + "\nUNION ALL " + _missing_sql("signed_in", "user_id IS NOT NULL AND user_id <> ''")
)

NULL_PATTERNS_SQL = (
    "WITH p AS (SELECT concat_ws(',', "
    + ", ".join(f"CASE WHEN {n} IS NULL THEN '{n}' END" for n, _ in _LOG_TYPES)
    + ") AS pattern FROM listen_events)\n"
    "SELECT pattern, count(*) AS n_rows, count(*) / (SELECT count(*) FROM listen_events) AS share "
    "FROM p GROUP BY pattern"
)

VALUE_DOMAINS_SQL = (
    "WITH c AS (SELECT *, CASE WHEN user_id IS NULL OR user_id = '' THEN 'anonymous' "
    "WHEN artist IS NOT NULL AND artist <> '' THEN 'play' ELSE 'signed_in_other' END AS event_class "
    "FROM listen_events)\n"
    + "\nUNION ALL ".join(
        f"SELECT event_class, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows "
        f"FROM c GROUP BY 1, 2, 3"
        for c in DOMAIN_COLUMNS
    )
)

VALUE_COUNTS_SQL = """
SELECT auth AS value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM listen_events) AS share
FROM listen_events GROUP BY auth
"""

COLUMN_CARDINALITIES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, bool_or({c} IS NULL) AS has_null "
    f"FROM listen_events"
    for c in CARDINALITY_COLUMNS
)

REPEATED_EVENT_COUNTS_SQL = """
WITH g AS (SELECT DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day, count(*) AS copies
           FROM listen_events GROUP BY ALL)
SELECT day, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS extra_copies
FROM g GROUP BY day
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(n for n, _ in _LOG_TYPES))
