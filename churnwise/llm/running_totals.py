"""Running totals over a global order, without one task per group.

The rows are dealt to partitions by range, so a group that holds a third of
all rows spreads over many of them. Each partition adds up its own rows; the
totals of the partitions before it, one row for each partition and group,
complete the sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.workspace import Workspace


def with_running_totals(
    work: Workspace, rows: DataFrame, order: Sequence[str], totals: dict[str, str], group: Sequence[str] = ()
) -> DataFrame:
    """Add running totals of whole-number columns, this row included.

    ``totals`` maps a summed column to the name of its running total. Rows
    are taken in ``order`` within each ``group`` (NULL is a group like any
    other). The names ``_part`` and ``_before_*`` are used in between.
    """
    group = list(group)
    dealt = work.store(rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # As many rows as there are partitions, plus one for each further group.
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("_part", *group).agg(*[F.sum(c).alias(f"_sum_{c}") for c in totals])
    before = work.store(
        sums.select(
            F.col("_part").alias("_p"),
            *[F.col(g).alias(f"_group_{g}") for g in group],
            *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in totals],
        )
    )
    same = F.col("_part") == F.col("_p")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    local = dealt.select("*", *[F.sum(c).over(within).alias(name) for c, name in totals.items()])
    return local.join(before, same).select(
        *rows.columns, *[(F.col(name) + F.col(f"_before_{c}")).alias(name) for c, name in totals.items()]
    )
