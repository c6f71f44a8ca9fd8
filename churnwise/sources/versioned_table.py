"""Parquet tables whose readers never lose a file: each write makes a new version.

A write adds a folder of its own, ``<table>/write=<id>``, with one folder per
partition below it. A version is a small Parquet list of the partition folders
that make up the table, kept in ``<table>.versions``. It counts once Spark has
marked it as complete, so a reader sees all of a write or nothing of it, and a
write that stops at any moment changes nothing.

Files of earlier versions stay where they are, since readers may be using them;
remove folders that recent versions don't list by a retention rule of the
storage. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.storage import file_names

MERGED = "merged"


def _latest(spark: SparkSession, path: str) -> str | None:
    """The newest complete version; names start with a number of fixed width."""
    folder = f"{path.rstrip('/')}.versions"
    complete = (v for v in reversed(file_names(spark, folder)) if "_SUCCESS" in file_names(spark, f"{folder}/{v}"))
    return next(complete, None)


def has_version(spark: SparkSession, path: str) -> bool:
    """True once a first write is complete."""
    return _latest(spark, path) is not None


def live_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders of the latest version, relative to the table."""
    version = _latest(spark, path)
    if version is None:
        return []
    return [r.folder for r in spark.read.schema("folder string").parquet(f"{path.rstrip('/')}.versions/{version}").collect()]


def _publish(spark: SparkSession, path: str, folders: list[str]) -> None:
    latest = _latest(spark, path)
    number = int(latest.split("-")[0]) + 1 if latest else 0
    listed = spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1)
    listed.write.parquet(f"{path.rstrip('/')}.versions/{number:012d}-{uuid.uuid4().hex}")


def _store(df: DataFrame, path: str, partition: str, kind: str, order: Sequence[str]) -> list[str]:
    """Write rows to a new folder that no version lists yet; return its partition folders.

    Files are sorted by ``order``. Rows that have much in common then lie
    together and take less space, in the files and when they are shuffled again.
    """
    write = f"write={kind}-{uuid.uuid4().hex}"
    df.sortWithinPartitions(partition, *order).write.partitionBy(partition).parquet(f"{path}/{write}")
    return [f"{write}/{f}" for f in file_names(df.sparkSession, f"{path}/{write}") if f.startswith(f"{partition}=")]


def _by_partition(df: DataFrame, partition: str) -> DataFrame:
    """Range-partition by table partition, then row hash: few files each, and a hot one over several tasks."""
    return df.repartitionByRange(partition, F.xxhash64(*df.columns))


def replace_rows(df: DataFrame, path: str, partition: str, placed: bool = False, order: Sequence[str] = ()) -> None:
    """Make ``df`` the table's whole content, in a new version.

    ``placed`` says that rows of a table partition lie together in few tasks
    already, so they are written without another shuffle.
    """
    rows = df if placed else _by_partition(df, partition)
    _publish(df.sparkSession, path, _store(rows, path, partition, "rows", order))


def add_rows(df: DataFrame, path: str, partition: str, order: Sequence[str] = ()) -> None:
    """Add rows in a new version. No stored row is read or moved."""
    spark = df.sparkSession
    added = _store(_by_partition(df, partition), path, partition, "rows", order)
    _publish(spark, path, live_folders(spark, path) + added)


def _read(spark: SparkSession, path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{f}" for f in folders])


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest version's rows; later writes don't disturb the reader."""
    return _read(spark, path, schema, live_folders(spark, path)).select(schema.names)


def partition_files(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> DataFrame:
    """Rows, data files and their bytes for each partition of the latest version."""
    folders = live_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], T.StructType([schema[partition]])).select(
            partition, *[F.lit(0).cast("long").alias(c) for c in ("n_rows", "n_files", "n_bytes")]
        )
    stored = _read(spark, path, schema, folders).select(partition, "_metadata.file_path", "_metadata.file_size")
    files = stored.groupBy(partition, "file_path", "file_size").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(partition).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.sum("file_size").alias("n_bytes")
    )


def merge_files(
    spark: SparkSession, path: str, schema: T.StructType, partition: str, target_bytes: int, order: Sequence[str] = ()
) -> None:
    """Merge the files of each partition (a date or a number) into files of ``target_bytes`` up to twice that, in a new version.

    A partition below ``target_bytes`` gets one file. One that has received no
    row since it was last merged stays as it is, so merging again changes
    nothing. Only partitions with more files than they need are read and
    rewritten.
    """
    live = live_folders(spark, path)
    merged = f"write={MERGED}-"
    fresh = {f.split("/")[1] for f in live if not f.startswith(merged)}
    candidates = [f for f in live if f.split("/")[1] in fresh]
    if not candidates:
        return
    files = _read(spark, path, schema, candidates).select(partition, "_metadata.file_path", "_metadata.file_size")
    sizes = files.distinct().groupBy(partition).agg(
        F.count(F.lit(1)).alias("_files"), F.greatest(F.lit(1), F.floor(F.sum("file_size") / target_bytes)).alias("_wanted")
    )
    # One row per partition of the table.
    due = sizes.where("_files > _wanted").checkpoint()
    slices = due.agg(F.sum("_wanted")).first()[0]
    if not slices:
        return
    names = {_folder_name(partition, r[0]) for r in due.select(F.col(partition).cast("string")).collect()}
    old = [f for f in candidates if f.split("/")[1] in names]
    rows = _read(spark, path, schema, old).select(schema.names)
    same: Column = rows[partition].eqNullSafe(due[partition])
    sliced = rows.join(F.broadcast(due), same).select(
        *[rows[c] for c in schema.names], F.pmod(F.xxhash64(*[rows[c] for c in schema.names]), "_wanted").alias("_slice")
    )
    # A slice lies in one task, which writes one file for each partition it holds.
    placed = sliced.repartition(int(slices), partition, "_slice").drop("_slice")
    gone = set(old)
    _publish(spark, path, [f for f in live if f not in gone] + _store(placed, path, partition, MERGED, order))


def _folder_name(partition: str, value: str | None) -> str:
    return f"{partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
