"""Intermediate tables of one job, kept in the cluster's shared folder.

A written table cuts the lineage, so a lost executor costs one read instead
of a recomputation, and values that depend on the partitioning stay fixed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.storage import shared_root


class Workspace:
    """A new folder for one job's tables; on exit all but the kept ones are removed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{shared_root(spark)}/churnwise/{name}-{uuid.uuid4().hex}"
        self._count = 0
        self._made: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back; the table goes when the job ends."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = path
        return table

    def result(self, df: DataFrame) -> DataFrame:
        """Write a table that outlives the job, because the caller reads it later."""
        path = f"{self.folder}/result"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Remove a table made by ``store`` that nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(id(table)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error) -> None:
        for key, name in list(self._made.items()):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            del self._made[key]
