"""Streaming reads of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.schema import LOG_SCHEMA


def log_stream(spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """Parquet log files arriving in ``folder`` (those matching ``pattern``), as a stream.

    What matches may be a file, or a folder that part files arrive in. A
    micro-batch takes all files that wait, or ``files_per_batch`` at most.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Braces make a plain name a pattern too, and only patterns may match a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}" if "{" not in pattern else f"{folder.rstrip('/')}/{pattern}")
