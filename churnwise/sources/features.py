"""Storing and reading the user feature table (Parquet, bucketed by user id).

The table is partitioned by a hash bucket of ``user_id`` so that a
refresh can replace the rows of changed users by rewriting only their
buckets. Readers see the 34 feature columns; the bucket is storage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.schema import FEATURE_COLUMNS, FEATURE_SCHEMA
from churnwise.sources.storage import table_exists
from churnwise.sources.table_store import BUCKET, finish_writes, key_bucket, upsert, write_partitioned

# Buckets of the stored table; each refresh rewrites only buckets with a changed user.
FEATURE_BUCKETS = 64


def check_feature_schema(users: DataFrame) -> None:
    """Fail unless the table has the 34 feature columns, in order, with their types."""
    got = [(f.name, f.dataType.simpleString()) for f in users.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in FEATURE_SCHEMA.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise ValueError(f"feature table does not match its schema; missing {missing}, unexpected {extra}")


def _bucketed(users: DataFrame, buckets: int) -> DataFrame:
    return users.withColumn(BUCKET, key_bucket(["user_id"], buckets))


def write_features(users: DataFrame, uri: str, buckets: int = FEATURE_BUCKETS) -> None:
    """Replace the stored feature table at ``uri`` with ``users``."""
    check_feature_schema(users)
    write_partitioned(_bucketed(users, buckets), uri, BUCKET)


def upsert_features(spark: SparkSession, users: DataFrame, uri: str, buckets: int = FEATURE_BUCKETS) -> int:
    """Insert new users and replace changed ones; unchanged buckets stay as they are."""
    check_feature_schema(users)
    return upsert(spark, _bucketed(users, buckets), uri, ["user_id"], BUCKET)


def read_features(spark: SparkSession, uri: str) -> DataFrame:
    """Scan a stored feature table and check its 34 columns and types."""
    finish_writes(spark, uri)
    if not table_exists(spark, uri):
        # A table without users has no files to read a schema from.
        return spark.read.schema(FEATURE_SCHEMA).parquet(uri)
    users = spark.read.parquet(uri)
    users = users.select(*[c for c in users.columns if c != BUCKET])
    check_feature_schema(users)
    return users.select(FEATURE_COLUMNS)
