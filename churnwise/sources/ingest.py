"""Ingesting the raw activity log: check rows, quarantine the invalid, store by day.

A row is invalid, with the first reason that applies, when its user id is
NULL (``null_user_id``), its time is NULL (``null_ts``), or its page is
not one the client can send (``unknown_page``). Anonymous rows (user id
'') are valid. Valid rows are stored partitioned by UTC day with
repeats kept; invalid rows go to a quarantine table with their reason.
Both outputs are replaced on every run, so a rerun stores the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import utc_date
from churnwise.schema import KNOWN_PAGES, LOG_COLUMNS, LOG_SCHEMA
from churnwise.sources.log import read_log, read_log_json
from churnwise.sources.table_store import write_partitioned

REASON = "reject_reason"


def reject_reason() -> F.Column:
    """The first reason a log row is invalid, or NULL."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("ts_ms").isNull(), F.lit("null_ts"))
        .when(F.col("page").isNull() | ~F.col("page").isin(KNOWN_PAGES), F.lit("unknown_page"))
    )


def ingest_log(log: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Split a log into valid rows (stored by day) and rejected rows (quarantined)."""
    checked = log.select(LOG_COLUMNS).withColumn(REASON, reject_reason())
    valid = checked.where(F.col(REASON).isNull()).drop(REASON).withColumn("event_date", utc_date("ts_ms"))
    write_partitioned(valid, store_path, "event_date")
    checked.where(F.col(REASON).isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def read_ingested(spark: SparkSession, store_path: str) -> DataFrame:
    """Valid stored rows: the 18 log columns and ``event_date``."""
    schema = T.StructType([*LOG_SCHEMA.fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(store_path)


def ingest_event_log(spark: SparkSession, log_path: str, store_path: str, quarantine_path: str) -> DataFrame:
    """Read a log (JSON lines or Parquet) with its declared schema, ingest it, return the valid rows."""
    is_json = log_path.rstrip("/").endswith((".json", ".jsonl", ".json.gz"))
    log = read_log_json(spark, log_path) if is_json else read_log(spark, log_path)
    ingest_log(log, store_path, quarantine_path)
    return read_ingested(spark, store_path)


# Reference SQL (DuckDB dialect): the valid rows with their UTC day.
INGEST_EVENT_LOG_SQL = """
SELECT *, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS event_date FROM listen_events
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL AND page IN ({pages})
""".format(pages=", ".join("'" + p + "'" for p in KNOWN_PAGES))
