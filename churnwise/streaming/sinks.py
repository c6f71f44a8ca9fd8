"""Idempotent micro-batch sinks for streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.event_store import merge_late_events
from churnwise.sources.storage import file_names, folder_bytes

BATCH = "batch_id"


def append_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores each batch's updated rows in a folder of their own.

    A batch costs what its own rows cost, however large the result has grown.
    A batch that runs again after a failure replaces its folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def distinct_event_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that adds each batch's events the store does not hold yet."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_late_events(batch.sparkSession, batch, path)

    return write


def _runs(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """Folders that together hold each batch once, oldest first, with the batches they cover.

    Merged folders come before the batches that they stand for.
    """
    found = [(int(n.split("=")[1]), int(n.split("=")[1]), f"{path}/{n}") for n in file_names(spark, path) if BATCH in n]
    for name in file_names(spark, f"{path}.merged"):
        first, last, _ = name.split("-")
        found.append((int(first), int(last), f"{path}.merged/{name}"))
    runs, reached = [], -1
    for first, last, folder in sorted(found, key=lambda run: (run[0], -run[1])):
        if first > reached and "_SUCCESS" in file_names(spark, folder):
            runs.append((first, last, folder))
            reached = last
    return runs


def _read_runs(spark: SparkSession, path: str, schema: T.StructType, runs: list[tuple[int, int, str]]) -> DataFrame:
    declared = T.StructType([*[f for f in schema.fields if f.name != BATCH], T.StructField(BATCH, T.LongType())])
    rows = spark.createDataFrame([], declared)
    batches = [folder for *_, folder in runs if folder.startswith(f"{path}/")]
    merged = [folder for *_, folder in runs if not folder.startswith(f"{path}/")]
    if batches:
        rows = rows.unionByName(spark.read.schema(declared).option("basePath", path).parquet(*batches))
    return rows.unionByName(spark.read.schema(declared).parquet(*merged)) if merged else rows


def read_updates(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that batches have stored, with the batch of each; none before the first batch.

    Of batches that have been merged, only the latest row of each key is left.
    """
    return _read_runs(spark, path, schema, _runs(spark, path))


def last_batch(spark: SparkSession, path: str) -> int:
    """The latest batch that has stored its rows; -1 before the first."""
    return max((last for _, last, _ in _runs(spark, path)), default=-1)


def _latest(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in updates.columns if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return latest.select(*keys, "_row.*").select(updates.columns)


def latest_rows(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row that the latest batch stored for each key."""
    return _latest(updates, keys).drop(BATCH)


def merge_batches(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """Merge the newest batches into one folder once they outweigh the folder before them.

    So each folder is larger than all newer ones together: a read opens few
    folders and costs at most about twice the result, however many updates
    there were, and a row is rewritten only as often as the table doubles.
    Merged batches stay where they are, since readers may be using them; a
    retention rule of the storage may remove them later.
    """
    runs = _runs(spark, path)
    sizes = [folder_bytes(spark, folder) for *_, folder in runs]
    due = next((i for i in range(len(runs) - 1) if sizes[i] <= sum(sizes[i + 1 :])), None)
    if due is not None:
        name = f"{runs[due][0]:012d}-{runs[-1][1]:012d}-{uuid.uuid4().hex}"
        _latest(_read_runs(spark, path, schema, runs[due:]), keys).write.parquet(f"{path}.merged/{name}")
