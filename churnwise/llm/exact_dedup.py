"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by a hash of their first characters,
and only groups that still have several members get a hash of the full text.
Texts are equal when they are identical after each run of ASCII white space
has become one space. A missing text equals an empty one. Of equal texts, the
row with the smallest ``doc_id`` stays.

The surviving groups are handed to the last step as a bitmap of fixed size.
Where two groups share a bit, a few texts more are hashed; none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.workspace import Workspace

PREFIX_CHARS = 256
BITMAP_BITS = 1 << 26  # 8 MB in all, whatever the number of documents
ROW_SHIFT = 15  # a row of bitmap_construct_agg holds 2**15 bits


def normalised_text(text: str = "text") -> Column:
    # Single spaces, which most runs are, need no replacement.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), runs, " ")


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hexadecimal digits."""
    return F.sha2(normalised_text(text).cast("binary"), 256)


def copy_groups(docs: DataFrame) -> DataFrame:
    """Groups of two or more equal texts: text_sha256, keep_id, group_size."""
    with Workspace(docs.sparkSession, "copies") as work:
        text = normalised_text()
        sizes = docs.select(F.length(text).alias("n"), F.substring(text, 1, PREFIX_CHARS).alias("head"))
        group = F.xxhash64("n", "head").bitwiseAND(BITMAP_BITS - 1)
        counted = work.store(
            sizes.select("n", group.alias("bit")).groupBy("n", "bit").agg(F.count(F.lit(1)).alias("members"))
        )
        place = F.col("bit").bitwiseAND((1 << ROW_SHIFT) - 1)
        lengths = counted.groupBy("n").agg(F.sum("members").alias("of_length")).where("of_length > 1")
        crowded = counted.where("members > 1").join(lengths, "n", "left_semi")
        bitmap = work.store(
            crowded.groupBy(F.shiftright("bit", ROW_SHIFT).alias("bitmap_row")).agg(
                F.bitmap_construct_agg(place).alias("bits")
            )
        )
        octet = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_crowded = F.getbit(octet, (place % 8).cast("int")) == 1
        survivors = (
            docs.select("doc_id", text.alias("text"))
            .withColumn("bit", F.xxhash64(F.length("text"), F.substring("text", 1, PREFIX_CHARS)).bitwiseAND(BITMAP_BITS - 1))
            .withColumn("bitmap_row", F.shiftright("bit", ROW_SHIFT))
            .join(F.broadcast(bitmap), "bitmap_row")
            .where(is_crowded)
        )
        return work.result(
            survivors.groupBy(F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1")
        )


def exact_copies(docs: DataFrame) -> DataFrame:
    """Every document with its group: doc_id, keep_id, group_size, kept, text_sha256."""
    groups = copy_groups(docs)
    digests = docs.select("doc_id", text_digest().alias("text_sha256"))
    keep = F.coalesce(F.col("keep_id"), F.col("doc_id"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
