"""Telling rows apart by a table of keys, without moving the rows.

The keys become a bitmap, whose size grows with their number up to a bound, so
it can be sent to all tasks. Every row with one of the keys is marked, and a few
others by chance. Only marked rows, which are often few, need to take part in a
join with the keys that settles it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
BITMAP_BITS = 20, 29  # smallest and largest size as powers of two, 64 MB at most
ROW_SHIFT = 15  # a row of bitmap_construct_agg holds 2**15 bits


def split_by_mark(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be in ``keys`` (one column), and rows whose key is not; all columns stay."""
    (name,) = keys.columns
    wanted = keys.count() * BITS_PER_KEY
    bits = 1 << min(max(wanted.bit_length(), BITMAP_BITS[0]), BITMAP_BITS[1])

    def bit(of: Column) -> Column:
        return F.xxhash64(of).bitwiseAND(bits - 1)

    def row_and_place(of: Column) -> tuple[Column, Column]:
        return F.shiftright(bit(of), ROW_SHIFT), bit(of).bitwiseAND((1 << ROW_SHIFT) - 1)

    row, place = row_and_place(F.col(name))
    bitmap = keys.groupBy(row.alias("bitmap_row")).agg(F.bitmap_construct_agg(place).alias("bits"))
    # The columns are packed together, so that names can't clash.
    row, place = row_and_place(F.col("row").getField(key))
    octet = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.select(F.struct("*").alias("row")).join(F.broadcast(bitmap), row == F.col("bitmap_row"), "left")
    marked = F.col("bits").isNotNull() & (F.getbit(octet, (place % 8).cast("int")) == 1)
    return found.where(marked).select("row.*"), found.where(~marked).select("row.*")
