"""Contiguous shards of near equal size, cut from global prefix sums of bytes.

Documents are taken in ascending ``doc_id`` order (missing ids first). Their
sizes are added up over all partitions, and the line of bytes is cut at equal
targets: a document belongs to the shard in which its middle byte falls, so a
shard misses its target by at most one document.

Empty tables give empty results. A missing text has no bytes but still takes
the overhead of a record. Repeated rows are placed one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.running_totals import with_running_totals
from churnwise.llm.workspace import Workspace

RECORD_BYTES = 8  # length prefix and checksum of a stored record


def stored_bytes(text: str = "text") -> Column:
    """Bytes that a document takes in a shard file."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + RECORD_BYTES


def shard_of(middle: Column, total: int, shards: int) -> Column:
    """Shard of a document whose middle lies ``middle`` half bytes into ``total`` bytes.

    Whole numbers, which stay exact up to 10**17 bytes.
    """
    return F.call_function("div", middle * shards, F.lit(2 * total)).cast("int")


def shard_positions(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, shard, slot.

    ``slot`` counts the documents of a shard from 0 without gaps.
    """
    sizes = docs.select(
        "doc_id", stored_bytes().alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    ).withColumn("one", F.lit(1).cast("long"))
    with Workspace(docs.sparkSession, "shards") as work:
        placed = work.store(
            with_running_totals(
                work, sizes, ["doc_id", "text_crc32", "size"], {"size": "bytes_to", "one": "rows_to"}
            )
        )
        total = placed.agg(F.max("bytes_to")).first()[0] or 1
        middle = F.col("bytes_to") * 2 - F.col("size")
        sharded = placed.withColumn("shard", shard_of(middle, total, shards))
        # One row for each shard.
        starts = sharded.groupBy(F.col("shard").alias("of_shard")).agg(F.min("rows_to").alias("first_row"))
        return work.result(
            sharded.join(F.broadcast(starts), F.col("shard") == F.col("of_shard")).select(
                "doc_id", "size", "text_crc32", "shard", (F.col("rows_to") - F.col("first_row")).alias("slot")
            )
        )


def with_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Add the column ``shard`` (replacing one of that name) to whole documents.

    The cuts are one ``doc_id`` for each shard, so texts are read once and not
    moved. Rows that share a ``doc_id`` go to the same shard.
    """
    cuts = (
        shard_positions(docs, shards).where("doc_id IS NOT NULL").groupBy("shard").agg(F.min("doc_id").alias("first_id"))
    )
    shard = F.lit(0)
    for row in sorted(cuts.collect()):  # at most one row for each shard
        shard = F.when(F.col("doc_id") >= row.first_id, row.shard).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))
