"""Finding users who are about to leave, with a model of past snapshots.

The model learns from snapshots that are old enough for their outcome to be
known before the latest one begins, and is tested on the latest. So it never
sees a cancellation that would still lie ahead when it is used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import MS_PER_DAY, signed_in
from churnwise.models.encoding import feature_stages, model_inputs
from churnwise.models.metrics import area_under_curve, metrics_table, split_counts
from churnwise.models.training import TrainedModel, gbt
from churnwise.operators.ordering import with_global_position
from churnwise.schema import NUMERIC_INPUTS

GAP_DAYS = 14
SPLITS = ["train", "test"]


def churn_chance(scored: DataFrame) -> Column:
    """The model's probability of churn, unrounded."""
    return vector_to_array(scored["probability"])[1]


def split_by_time(snapshots: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Add ``split``: 'test' at the latest cutoff, 'train' at least ``gap_days`` before it; drop rows between."""
    latest = snapshots.agg(F.max("cutoff")).first()[0]
    split = F.when(F.col("cutoff") == F.lit(latest), "test").when(F.col("cutoff") <= F.date_sub(F.lit(latest), gap_days), "train")
    return snapshots.withColumn("split", split).where(F.col("split").isNotNull())


def train_early_warning_model(snapshots: DataFrame) -> TrainedModel:
    """Fit the churn classifier on past snapshots; metrics of both splits, with AUC."""
    data = model_inputs(split_by_time(snapshots)).withColumn("label", F.col("label").cast("double")).persist()
    try:
        train = data.where(F.col("split") == "train")
        if train.isEmpty():
            raise ValueError("the log must hold snapshots at least two weeks apart to learn from the earlier ones")
        stages = feature_stages(numbers=[*NUMERIC_INPUTS, "idle_days"])
        model = Pipeline(stages=[*stages, gbt(label="label")]).fit(train)
        scored = model.transform(data)
        scored = scored.select("split", "label", "prediction", churn_chance(scored).alias("chance"))
        metrics = metrics_table(data, split_counts(scored, SPLITS, "label"))
        areas = area_under_curve(scored, ["split"], "label", "chance")
        return TrainedModel(
            model,
            metrics.join(areas, "split", "left").select(
                "split", F.col("n_users").alias("n_rows"), F.col("n_churners").alias("n_positives"), "tp", "fp", "fn", "tn",
                F.col("churn_precision").alias("precision"), F.col("churn_recall").alias("recall"),
                F.col("churn_f1").alias("f1"), "auc",
            ),
        )
    finally:
        data.unpersist()


def present_users(users: DataFrame, log: DataFrame) -> DataFrame:
    """Model inputs, as of now, of the feature table's users who haven't cancelled.

    ``idle_days`` counts from each user's latest event to the latest of all.
    """
    seen = log.where(signed_in()).groupBy("user_id").agg(F.max("ts_ms").alias("_last"))
    now = seen.agg(F.max("_last")).first()[0]
    present = users.where(F.col("churn") == 0).join(seen, "user_id").withColumn(
        "idle_days", (F.lit(now) - F.col("_last")) / F.lit(float(MS_PER_DAY))
    )
    return model_inputs(present)


def users_at_risk(model: PipelineModel, users: DataFrame, log: DataFrame) -> DataFrame:
    """Users of the feature table who haven't cancelled, by falling probability that they will."""
    scored = model.transform(present_users(users, log))
    listed = scored.select("user_id", "last_level", "idle_days", churn_chance(scored).alias("cancel_probability"))
    placed = with_global_position(listed, [F.desc("cancel_probability"), F.asc("user_id")], "_place")
    return placed.withColumn("rank", F.col("_place") + 1).drop("_place")


def campaign_gain(model: PipelineModel, snapshots: DataFrame, groups: int = 10) -> DataFrame:
    """What a campaign reaches that contacts the users of the latest snapshot by falling risk, in equal groups."""
    scored = model.transform(model_inputs(split_by_time(snapshots).where(F.col("split") == "test")))
    ranked = with_global_position(
        scored.select("user_id", F.col("label").cast("long").alias("label"), churn_chance(scored).alias("chance")),
        [F.desc("chance"), F.asc("user_id")], "_place",
    )
    n = ranked.count()
    size, larger = divmod(n, groups)  # the first groups hold one user more
    in_larger = larger * (size + 1)
    group = F.when(F.col("_place") < in_larger, F.floor(F.col("_place") / (size + 1))).otherwise(
        larger + F.floor((F.col("_place") - in_larger) / max(size, 1))
    )
    of_group = ranked.groupBy((group + 1).cast("int").alias("group_no")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("label").alias("churners"), F.min("chance").alias("min_probability")
    )
    upto, all_groups = Window.orderBy("group_no"), Window.partitionBy()  # one row for each group
    totals = of_group.withColumns(
        {
            "users_reached": F.sum("users").over(upto),
            "churners_reached": F.sum("churners").over(upto),
            "_churners": F.sum("churners").over(all_groups),
        }
    )
    precision = F.col("churners_reached") / F.col("users_reached")
    return totals.select(
        "group_no", "users", "churners", "min_probability", "users_reached", "churners_reached",
        precision.alias("precision"),
        F.try_divide("churners_reached", "_churners").alias("recall"),
        # Both shares from whole numbers, so that the last row is exactly 1.
        F.try_divide(F.col("churners_reached") * n, F.col("users_reached") * F.col("_churners")).alias("lift"),
    )
