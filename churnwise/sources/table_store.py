"""Parquet tables that are updated in place, one partition at a time.

Tables are partitioned, mostly by a hash bucket of their key, and an
update rewrites only the partitions that hold changed rows, using Spark's
dynamic partition overwrite. Reapplying the same update finds no changed rows
and writes nothing, which makes updates idempotent.

Spark deletes what it overwrites before the new files are in place, so a job
that stops then would lose rows. Therefore new content is written whole to a
folder next to the table first, ``<table>.pending``. Whoever reads or writes the
table next finds it there and finishes the write. A table has one writer at a
time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.storage import file_names, remove_folder, table_exists

BUCKET = "_bucket"
DONE = "_done"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Hash bucket (0..buckets-1) of a row's key columns."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _cluster_by(df: DataFrame, partition: str) -> DataFrame:
    """Range-partition rows by the table partition, then by a row hash.

    Each write task covers a contiguous range, so a partition value gets
    few files, and a value holding a large share of the rows is split
    over several tasks instead of one.
    """
    return df.repartitionByRange(partition, F.xxhash64(*df.columns))


def _write(df: DataFrame, path: str, partition: str, mode: str) -> None:
    """Overwrite the whole table (``static``) or the partitions that ``df`` has rows of (``dynamic``)."""
    writer = _cluster_by(df, partition).write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(partition).parquet(path)


def _write_aside_first(df: DataFrame, path: str, partition: str, mode: str) -> None:
    aside = f"{path.rstrip('/')}.pending/{mode}-{partition}-{uuid.uuid4().hex}"
    df.write.parquet(aside)
    _write(df.sparkSession.read.schema(df.schema).parquet(aside), path, partition, mode)
    remove_folder(df.sparkSession, aside)


def finish_writes(spark: SparkSession, path: str) -> None:
    """Finish a write that an earlier job has prepared in full but not completed."""
    pending = f"{path.rstrip('/')}.pending"
    for name in file_names(spark, pending):
        files = file_names(spark, f"{pending}/{name}")
        if "_SUCCESS" in files and DONE not in files:
            mode, partition, _ = name.split("-")
            _write(spark.read.parquet(f"{pending}/{name}"), path, partition, mode)
            spark.range(1).write.parquet(f"{pending}/{name}/{DONE}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table, after any write that has stopped half-way is finished."""
    finish_writes(spark, path)
    return spark.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition: str) -> None:
    """Replace the table at ``path``, partitioned by the ``partition`` column."""
    finish_writes(df.sparkSession, path)
    write = _write_aside_first if table_exists(df.sparkSession, path) else _write
    write(df, path, partition, "static")


def _same_row(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def replace_partitions(new_content: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the partitions present in ``new_content``, which may read the table itself."""
    _write_aside_first(new_content, path, partition, "dynamic")


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str], partition: str) -> int:
    """Insert new keys and replace changed rows of a partitioned table.

    ``updates`` carries the partition column. Rows equal to the stored row
    of their key are ignored; partitions without a changed row are not
    touched. Returns the number of changed rows.
    """
    current = read_table(spark, path)
    columns = updates.columns
    changed = updates.join(current, _same_row(updates, current, columns), "left_anti").persist()
    try:
        n_changed = changed.count()
        if n_changed == 0:
            return 0
        touched = changed.select(partition).distinct()
        kept = current.join(F.broadcast(touched), partition, "left_semi").join(
            changed.select(*keys), list(keys), "left_anti"
        )
        replace_partitions(kept.select(columns).unionByName(changed), path, partition)
        return n_changed
    finally:
        changed.unpersist()
