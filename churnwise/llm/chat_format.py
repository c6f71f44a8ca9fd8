"""Chat transcripts rendered for training, without logged snapshots of longer ones.

Chat services often log a conversation again after each turn. A rolling hash
over the turns identifies such snapshots: a conversation whose last hash is
an inner hash of another one is a beginning of it. An anti-join leaves the
maximal conversations, and of equal ones that with the smallest ``conv_id``.

The rolling hash is a running sum of turn hashes that include the turn's
place, so a conversation of any length spreads over many tasks. Turns are
taken in the order of ``turn`` (missing last), then by role and text. A turn
that is repeated with the same role and text counts once. A missing role reads
``unknown`` and a missing text is empty. Turns without ``conv_id`` form one
conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.running_totals import with_running_totals
from churnwise.llm.workspace import Workspace

TURNS_PER_PART = 512
LOW_HALF = 0xFFFFFFFF


def _numbered(work: Workspace, turns: DataFrame) -> DataFrame:
    """Distinct turns with their place in the conversation, from 1: conv_id, turn, content, place."""
    content = F.xxhash64(F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit("")))
    distinct = turns.select("conv_id", F.coalesce("turn", F.lit(2**62)).alias("turn"), content.alias("content")).distinct()
    return work.store(
        with_running_totals(
            work, distinct.withColumn("one", F.lit(1).cast("long")), ["turn", "content"], {"one": "place"}, ["conv_id"]
        )
    )


def _maximal(work: Workspace, numbered: DataFrame) -> DataFrame:
    # Halves of two hashes: sums of 32-bit numbers stay within a long.
    hashes = [F.xxhash64("place", "content"), F.xxhash64("content", "place", F.lit(1))]
    halves = {
        f"h{i}": (F.shiftrightunsigned(h, 32) if high else h.bitwiseAND(LOW_HALF))
        for i, (h, high) in enumerate((h, high) for h in hashes for high in (False, True))
    }
    rolling = work.store(
        with_running_totals(
            work,
            numbered.select("conv_id", "place", *[v.alias(k) for k, v in halves.items()]),
            ["place"],
            {k: f"sum_{k}" for k in halves},
            ["conv_id"],
        ).select("conv_id", "place", F.struct(*[f"sum_{k}" for k in halves]).alias("prefix"))
    )
    lengths = numbered.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    of = lengths.select(F.col("conv_id").alias("of"), "n_turns")
    marked = work.store(rolling.join(of, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of"))
    whole = marked.where("place = n_turns").groupBy("prefix", "n_turns").agg(F.min("conv_id").alias("conv_id"))
    inner = marked.where("place < n_turns").select("prefix").distinct()
    return whole.join(inner, "prefix", "left_anti").select("conv_id", "n_turns")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are no beginning of another one: conv_id, n_turns."""
    with Workspace(turns.sparkSession, "chats") as work:
        return work.result(_maximal(work, _numbered(work, turns)))


def _parts(turns: DataFrame) -> DataFrame:
    """Parts of maximal conversations: one row for a short one, one for each turn of a long one."""
    with Workspace(turns.sparkSession, "chats") as work:
        numbered = _numbered(work, turns)
        kept = work.store(_maximal(work, numbered).select(F.col("conv_id").alias("kept_id"), "n_turns"))
        none = F.lit(None).cast("long")
        short = kept.where(F.col("n_turns") <= TURNS_PER_PART).select(
            "kept_id", "n_turns", none.alias("at"), none.alias("of"), F.lit(0).cast("long").alias("part")
        )
        long = kept.where(F.col("n_turns") > TURNS_PER_PART).join(numbered, F.col("conv_id").eqNullSafe(F.col("kept_id")))
        part = F.floor((F.col("place") - 1) / TURNS_PER_PART).alias("part")
        return work.result(short.union(long.select("kept_id", "n_turns", "turn", "content", part)))


def render_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations as training text: conv_id, part, n_turns, text.

    Turns read ``<|role|>``, the text and ``<|end|>`` on lines of their own.
    A conversation of more than ``TURNS_PER_PART`` distinct turns continues in
    further parts, whatever its turn numbers, so that no row grows without bound.
    """
    parts = _parts(turns)
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    lines = turns.select(
        "conv_id",
        F.struct(
            F.coalesce("turn", F.lit(2**62)).alias("turn"),
            F.xxhash64(role, text).alias("content"),
            F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>\n")).alias("line"),
        ).alias("said"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("kept_id"))
    same_turn = same & (F.col("said.turn") == F.col("at")) & (F.col("said.content") == F.col("of"))
    short = lines.join(parts.where("at IS NULL"), same)
    return (
        short.union(lines.join(parts.where("at IS NOT NULL"), same_turn))
        .groupBy("conv_id", "part", "n_turns")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_set("said")), lambda s: s["line"]), "").alias("text"))
    )
