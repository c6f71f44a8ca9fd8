"""What the churn model's inputs are worth, and whether scoring forms still resemble what it learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.models.early_warning import churn_chance, present_users
from churnwise.models.encoding import SPLIT_SEED, model_inputs, with_split
from churnwise.models.metrics import area_under_curve
from churnwise.models.scoring import typed_requests
from churnwise.operators.ordering import running_totals, with_global_position
from churnwise.schema import CATEGORY_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS

UNCHANGED = ""


def _each_input(numbers: Sequence[str] = NUMERIC_INPUTS) -> Column:
    """One (input, word, number) entry for each category and each of ``numbers``."""
    none = {True: F.lit(None).cast("double"), False: F.lit(None).cast("string")}
    return F.array(
        *[
            F.struct(
                F.lit(c).alias("input"),
                (F.col(c) if c in CATEGORY_INPUTS else none[False]).alias("word"),
                (F.col(c) if c in numbers else none[True]).alias("number"),
            )
            for c in [*CATEGORY_INPUTS, *numbers]
        ]
    )


def churn_drivers(model: PipelineModel, users: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """How much worse the model tells held-out churners apart when one input's values are shuffled among users.

    Each input has its own repeatable shuffle: the user at a place in the order
    of ids gets the value of the user at the same place in a hashed order. Both
    orders are made by distributed sorts.
    """
    held_out = model_inputs(with_split(users).where(F.col("split") != "train"))
    placed = with_global_position(held_out.select("user_id", "churn", *MODEL_INPUTS), ["user_id"], "place")
    n = placed.count()
    values = placed.select("user_id", F.inline(_each_input()))
    turn = F.xxhash64("user_id", "input", F.lit(seed))
    # Each input has n values, so the place among them is what remains of the place among all.
    shuffled = with_global_position(values.withColumn("_turn", turn), ["input", "_turn", "user_id"], "_at").select(
        F.col("input"), F.pmod("_at", F.lit(max(n, 1))).alias("place"), "word", "number"
    )
    changed = placed.join(shuffled, "place").select(
        "churn", "input",
        *[
            F.when(F.col("input") == c, F.col("word" if c in CATEGORY_INPUTS else "number")).otherwise(F.col(c)).alias(c)
            for c in MODEL_INPUTS
        ],
    )
    scored = model.transform(changed.unionByName(placed.select("churn", F.lit(UNCHANGED).alias("input"), *MODEL_INPUTS)))
    areas = area_under_curve(scored.select("input", "churn", churn_chance(scored).alias("chance")), ["input"], "churn", "chance")
    found = {r.input: r.auc for r in areas.collect()}  # one row for each input
    base = found.get(UNCHANGED)
    rows = [(c, base, found.get(c), None if base is None else base - found[c]) for c in MODEL_INPUTS]
    rows.sort(key=lambda r: (-(r[3] or 0), r[0]))
    return users.sparkSession.createDataFrame(
        [(*r, i) for i, r in enumerate(rows, 1)],
        "input string, base_auc double, shuffled_auc double, importance double, rank int",
    )


def form_post_drift(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Distance of each model input between accepted form posts and the users the model learned from.

    For numbers it is the largest difference between the two running shares,
    for categories half the summed difference of each value's shares.
    """
    posts = typed_requests(requests).where(F.col("reject_reason").isNull())
    learned = model_inputs(with_split(users).where(F.col("split") == "train"))
    sides = [posts.select(F.inline(_each_input())).withColumns({"_post": F.lit(1), "_user": F.lit(0)})]
    sides.append(learned.select(F.inline(_each_input())).withColumns({"_post": F.lit(0), "_user": F.lit(1)}))
    counts = sides[0].unionByName(sides[1]).groupBy("input", "word", "number").agg(
        F.sum("_post").alias("posts"), F.sum("_user").alias("users")
    )
    upto = running_totals(counts, ["input"], ["number", "word"], {"posts": "posts_upto", "users": "users_upto"})
    totals = counts.groupBy("input").agg(F.sum("posts").alias("n_posts"), F.sum("users").alias("n_users"))

    def difference(posts: str, users: str) -> Column:
        return F.abs(F.try_divide(posts, "n_posts") - F.try_divide(users, "n_users"))

    distances = upto.join(totals, "input").groupBy("input", "n_posts", "n_users").agg(
        F.max(difference("posts_upto", "users_upto")).alias("_number"), (F.sum(difference("posts", "users")) / 2).alias("_word")
    )
    inputs = users.sparkSession.createDataFrame([(c,) for c in MODEL_INPUTS], "input string")
    return inputs.join(distances, "input", "left").select(
        "input", F.coalesce("n_posts", F.lit(0)).alias("n_posts"), F.coalesce("n_users", F.lit(0)).alias("n_users"),
        F.when(F.col("input").isin(CATEGORY_INPUTS), F.col("_word")).otherwise(F.col("_number")).alias("distance"),
    )


def typical_values(users: DataFrame, numbers: Sequence[str]) -> dict[str, str | float]:
    """The median of each number (the lower middle value) and the most frequent value of each category.

    Equal values are counted first, so the median comes from running counts
    and no input's values meet in one task.
    """
    counts = users.select(F.inline(_each_input(numbers))).groupBy("input", "word", "number").agg(F.count(F.lit(1)).alias("n"))
    upto = running_totals(counts, ["input"], ["number", "word"], {"n": "upto"})
    middle = upto.join(counts.groupBy("input").agg(F.sum("n").alias("all")), "input").groupBy("input").agg(
        F.min(F.when(2 * F.col("upto") >= F.col("all"), F.col("number"))).alias("number"),
        F.min(F.struct((-F.col("n")).alias("n"), "word")).getField("word").alias("word"),
    )
    return {r.input: r.word if r.input in CATEGORY_INPUTS else r.number for r in middle.collect()}  # a row for each input


def risk_reasons(model: PipelineModel, users: DataFrame, log: DataFrame, most: int = 3) -> DataFrame:
    """The inputs that raise each present user's risk of cancelling most, compared with a typical user.

    ``effect`` is what the early-warning model's probability loses when the input
    alone takes its typical value. Inputs without a positive effect are left
    out, so a user may have fewer than ``most`` rows, or none.
    """
    numbers = [*NUMERIC_INPUTS, "idle_days"]
    inputs = [*CATEGORY_INPUTS, *numbers]
    present = present_users(users, log).select("user_id", *inputs)
    typical = typical_values(present, numbers)
    variants = present.withColumn("_changed", F.explode(F.array(*[F.lit(c) for c in [UNCHANGED, *inputs]])))
    changed = {c: F.when(F.col("_changed") == c, F.lit(typical.get(c))).otherwise(F.col(c)) for c in inputs}
    scored = model.transform(variants.withColumns(changed))
    chances = scored.select("user_id", "_changed", churn_chance(scored).alias("chance")).groupBy("user_id").agg(
        F.max(F.when(F.col("_changed") == UNCHANGED, F.col("chance"))).alias("now"),
        F.collect_list(F.struct("_changed", "chance")).alias("without"),  # one entry for each input
    )
    # Falling effect is rising chance without the input.
    effects = F.transform("without", lambda w: F.struct((w["chance"] - F.col("now")).alias("rise"), w["_changed"].alias("input")))
    raising = F.filter(effects, lambda e: e["rise"] < 0)
    ranked = chances.select("user_id", F.posexplode(F.slice(F.array_sort(raising), 1, most)).alias("place", "reason"))
    return ranked.select("user_id", (F.col("place") + 1).alias("rank"), "reason.input", (-F.col("reason.rise")).alias("effect"))
