"""Scanning the activity log with a declared schema.

The raw log is JSON lines with camel-case field names; stored copies are
Parquet with the snake-case names of :data:`churnwise.schema.LOG_SCHEMA`.
Both are read with a declared schema, which saves Spark an inference pass
over the data and keeps the column types fixed whatever the input holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.schema import LOG_COLUMNS, LOG_SCHEMA, RAW_LOG_FIELDS

_RAW_SCHEMA = T.StructType(
    [
        T.StructField(raw, LOG_SCHEMA[name].dataType)
        for raw, name in RAW_LOG_FIELDS.items()
    ]
)


def read_log_json(spark: SparkSession, uri: str) -> DataFrame:
    """Scan a JSON-lines activity log from any path or URL Spark can read."""
    raw = spark.read.schema(_RAW_SCHEMA).json(uri)
    return raw.select([F.col(raw_name).alias(name) for raw_name, name in RAW_LOG_FIELDS.items()]).select(
        LOG_COLUMNS
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored activity log (Parquet) with the declared 18-column schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table_log(spark: SparkSession, tables_dir: str, name: str = "listen_events") -> DataFrame:
    """The activity log stored as ``<name>.parquet`` in a folder of tables."""
    return read_log(spark, table_path(tables_dir, name))
