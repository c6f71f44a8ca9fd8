"""From raw documents to balanced shards of training text.

Each stage takes the documents that the one before has kept. Its result is
written as Parquet and read again, so a lost executor repeats one stage at most.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

reads ``documents``, ``labels`` and ``benchmark`` (each ``.parquet``) from FOLDER.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from churnwise.llm import decontamination, mixing, near_dedup, sharding, toxicity
from churnwise.llm.workspace import Workspace


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that a classifier chain finds toxic."""
    return toxicity.drop_toxic(docs, _read(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold benchmark items."""
    return decontamination.drop_contaminated(docs, _read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources by weight; documents of scarce sources are repeated."""
    return mixing.take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.with_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = _read(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as work:
        for name, stage in STAGES[:-1]:
            kept = work.store(stage(spark, docs, sf_dir))
            if name != STAGES[0][0]:
                work.drop(docs)
            docs = kept
        return work.result(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.partitionBy("shard").parquet(sys.argv[2])
