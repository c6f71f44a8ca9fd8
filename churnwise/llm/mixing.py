"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order. A document's virtual
finish time is the number of words its source has sent by then, divided by
the source's target. Sorted by that time over all sources, the stream holds
the sources in their target proportions at every point, and it is cut where
the word budget is spent. A source that is smaller than its target sends its
documents again, up to ``MAX_EPOCHS`` times in all.

A missing text has no words; its document takes nothing from the budget. A
missing source is a source of its own. Repeated rows count as often as they
occur. Reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.running_totals import with_running_totals
from churnwise.llm.workspace import Workspace

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words that each source shall give: source, source_size, target.

    Sources in code-point order, a missing one last, take the ``weights`` in
    turn. Together they give as many words as there are. No source gives more
    than ``max_epochs`` times its size; what is cut goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows hold one row for each source, not one for each document.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs)
    # Sources fill up in the order of most/weight. One is full if an even share
    # of what the sources before it leave would be more than it can give.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(upto), F.lit(0))
    level = left / F.sum("weight").over(after)
    full = F.col("most") / F.col("weight") <= F.col("level")
    leveled = ranked.withColumn("level", level).withColumn("full", full)
    open_level = F.min_by("level", F.when(~F.col("full"), F.col("most") / F.col("weight"))).over(everything)
    return leveled.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("most").cast("double")).otherwise(open_level * F.col("weight")).alias("target"),
    )


@dataclass
class _Queue:
    """Documents in the order in which their sources send them, and the time at which the budget is spent."""

    rows: DataFrame
    last: float

    def is_taken(self, epoch: int) -> Column:
        """Whether the mix takes a document when it is sent for the time ``epoch``, counted from 0."""
        return (F.col("size") > 0) & (_finish(F.lit(epoch)) <= self.last)


def _finish(epoch: Column) -> Column:
    return F.try_divide(F.col("sent") + F.col("source_size") * epoch, F.col("target"))


def _turn(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def _send(work: Workspace, docs: DataFrame, weights: Sequence[int], max_epochs: int, seed: int) -> _Queue:
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    shuffled = work.store(sizes.withColumn("turn", _turn(seed)))
    targets = work.store(source_targets(shuffled, weights, max_epochs))
    of_source = targets.select(F.col("source").alias("of"), "source_size", "target")
    sent = with_running_totals(work, shuffled, ["turn", "doc_id", "size"], {"size": "sent"}, ["source"])
    queue = work.store(sent.join(of_source, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    budget = queue.agg(F.sum("size")).first()[0] or 0
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    sendings = queue.where("size > 0").select("doc_id", "size", F.explode(F.transform(epochs, _finish)).alias("finish"))
    stream = with_running_totals(work, sendings, ["finish", "doc_id", "size"], {"size": "spent"})
    return _Queue(queue, stream.where(F.col("spent") <= budget).agg(F.max("finish")).first()[0] or 0.0)


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, taken, source, copies."""
    with Workspace(docs.sparkSession, "mix") as work:
        queue = _send(work, docs, weights, max_epochs, seed)
        copies = sum((queue.is_taken(e).cast("int") for e in range(max_epochs)), F.lit(0))
        return work.result(
            queue.rows.withColumn("copies", F.coalesce(copies, F.lit(0))).select(
                "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
            )
        )


def take_mix(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17
) -> DataFrame:
    """The mixed documents themselves, repeated as often as the mix takes them.

    A source sends its documents in a fixed order, so where the budget ends is
    one place in that order for each source and repetition. Documents are
    compared with these places where they lie. Rows that share a ``doc_id`` are
    taken equally often, and those without words never.
    """
    with Workspace(docs.sparkSession, "mix") as work:
        queue = _send(work, docs, weights, max_epochs, seed)
        place = F.struct("turn", "doc_id")
        ends = [F.max(F.when(queue.is_taken(e), place)).alias(f"end{e}") for e in range(max_epochs)]
        # One row for each source. Spark knows the table's size, and sends it to the documents unless it is large.
        ends = work.result(queue.rows.groupBy(F.col("source").alias("of")).agg(*ends))
    # The columns are packed together, so that names can't clash.
    packed = docs.select(F.struct("*").alias("doc"), "source", F.struct(_turn(seed).alias("turn"), "doc_id").alias("place"))
    taken = [F.coalesce((F.col("place") <= F.col(f"end{e}")).cast("int"), F.lit(0)) for e in range(max_epochs)]
    has_words = F.btrim(F.coalesce("doc.text", F.lit("")), F.lit(WHITE_SPACE)) != ""
    return (
        packed.join(ends, F.col("source").eqNullSafe(F.col("of")))
        .where(has_words)
        .select("doc", F.explode(F.array_repeat(F.lit(0), sum(taken, F.lit(0)))))
        .select("doc.*")
    )
