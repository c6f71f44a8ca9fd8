"""Shuffles with as many tasks as their rows need.

The session's number of shuffle partitions is fixed, so the rows of one task
grow with the log until they no longer fit into memory and are spilled. Jobs
that store tables raise the number while they write. Spark joins partitions
that turn out small, so more of them cost little.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000
PARTITIONS = "spark.sql.shuffle.partitions"


def tasks_for(rows: DataFrame) -> int:
    """Tasks that together hold ``rows``. Counting a Parquet table reads the ends of its files only."""
    return -(-rows.count() // ROWS_PER_TASK)


@contextmanager
def enough_tasks(rows: DataFrame) -> Iterator[None]:
    """Let the jobs that run inside shuffle with enough partitions for ``rows``; never fewer than the session's own."""
    conf = rows.sparkSession.conf
    before = conf.get(PARTITIONS)
    conf.set(PARTITIONS, str(max(int(before), tasks_for(rows))))
    try:
        yield
    finally:
        conf.set(PARTITIONS, before)
