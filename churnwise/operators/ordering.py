"""Global order statistics without funnelling a group into one task.

A window over a whole group (or over the whole table) sends all of its
rows to one task. When one user, level or class can hold a third of the
rows, that task becomes the job. Ranks and quantiles here come from Spark's
range-partitioned sort, which spreads a hot key over many partitions, and
from per-partition counts. Previous rows are looked up slice by slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.sources.storage import shared_root

_PID = "_part"
_MID = "_row_id"


def with_global_position(df: DataFrame, order: Sequence[Column | str], pos_col: str = "pos") -> DataFrame:
    """Add ``pos``, the 0-based position of each row in a total order.

    The sorted rows are checkpointed to reliable storage so that partition
    numbers and row ids stay fixed while the position is derived, even if
    an executor is lost and work is recomputed.
    """
    shared_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per non-empty partition: at most spark.sql.shuffle.partitions rows.
    starts = (
        ordered.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_start",
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(_PID, F.coalesce("_start", F.lit(0)).alias("_start"))
    )
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        ordered.join(F.broadcast(starts), _PID)
        .withColumn(pos_col, F.col("_start") + local_index)
        .drop(_PID, _MID, "_start")
    )


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str], totals: dict[str, str]) -> DataFrame:
    """Add running totals of whole-number columns over each group's rows in ``order``.

    ``totals`` maps a summed column to the name of its running total, which
    includes the row itself. Rows are sorted over many partitions; what a
    group has in earlier partitions is added from one row for each.
    """
    shared_root(df.sparkSession)
    ordered = df.orderBy(*groups, *order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    sums = ordered.groupBy(*groups, _PID).agg(*[F.sum(c).alias(f"_sum_{c}") for c in totals])
    earlier = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(g).alias(f"_of_{g}") for g in groups], F.col(_PID).alias("_of"),
        *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_start_{c}") for c in totals],
    )
    same = F.col(_PID) == F.col("_of")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    within = Window.partitionBy(*groups, _PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ordered.withColumns({name: F.sum(c).over(within) for c, name in totals.items()})
        .join(starts, same)
        .select(*df.columns, *[(F.col(name) + F.col(f"_start_{c}")).alias(name) for c, name in totals.items()])
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """Exact quantiles of ``value`` per group, by linear interpolation.

    A quantile p of n sorted values is the interpolation at 0-based
    position p*(n-1). Rows with a NULL value are ignored; groups without
    values give no row. Returns the group columns, ``n`` and one column per
    entry of ``probs``.

    Equal values are counted before they are sorted, so a value that most
    rows share is one row. Running counts over the sorted values then say
    which positions each value takes.
    """
    groups = list(groups)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    shared_root(df.sparkSession)
    ordered = counts.orderBy(*groups, "_v").withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    # Running counts within a sorted partition, then the total of the group's earlier partitions.
    part = Window.partitionBy(*groups, _PID)
    totals = ordered.groupBy(*groups, _PID).agg(F.sum("_n").alias("_total"))
    of_group = Window.partitionBy(*groups)
    earlier = of_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(g).alias(f"_of_{g}") for g in groups], F.col(_PID).alias("_of"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"), F.sum("_total").over(of_group).alias("n"),
    )
    same = F.col(_PID) == F.col("_of")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    placed = (
        ordered.withColumn("_upto", F.sum("_n").over(part.orderBy("_v")))
        .join(starts, same)
        .select(*groups, "n", "_v", (F.col("_start") + F.col("_upto") - F.col("_n")).alias("_first"),
                (F.col("_start") + F.col("_upto") - 1).alias("_last"))
    )

    def at(position: Column) -> Column:
        return F.max(F.when(position.between(F.col("_first"), F.col("_last")), F.col("_v")))

    found = placed.groupBy(*groups, "n").agg(
        *[
            at(nearest(F.lit(p) * (F.col("n") - 1))).alias(f"_{side}_{name}")
            for name, p in probs.items()
            for side, nearest in (("low", F.floor), ("high", F.ceil))
        ]
    )

    def between(name: str, p: float) -> Column:
        position = F.lit(p) * (F.col("n") - 1)
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        return (low + (high - low) * (position - F.floor(position))).alias(name)

    return found.select(*groups, "n", *[between(name, p) for name, p in probs.items()])


def previous_row(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Attach columns of the previous row within each partition key.

    Equivalent to ``lag(col).over(partitionBy(partition).orderBy(order))``
    for every column in ``carry`` (named ``prev_<col>``). The first row of
    each key gets NULLs.

    ``slice_by`` cuts a key's rows into consecutive slices, such as days, and
    must not fall while ``order`` rises. Rows look back within their slice;
    the first of a slice takes the last row of the slice before. So a busy
    key is spread over as many tasks as it has slices.
    """
    keys = [*partition, "_slice"]
    sliced = df.withColumn("_slice", slice_by)
    within = Window.partitionBy(*keys).orderBy(*order)
    lasts = sliced.groupBy(*keys).agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_end"))
    before = lasts.select(*keys, F.lag("_end").over(Window.partitionBy(*partition).orderBy("_slice")).alias("_before"))
    found = F.coalesce("_previous", "_before")
    return (
        sliced.withColumn("_previous", F.lag(F.struct(*carry)).over(within))
        .join(before, keys, "left")
        .select(*df.columns, *[found.getField(c).alias(f"prev_{c}") for c in carry])
    )
