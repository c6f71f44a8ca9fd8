"""Fitting, comparing and tuning churn classifiers.

Every fit uses training users only (see :mod:`churnwise.models.encoding`)
and sets its seed, so reruns give the same model. The user table is kept
in memory while models are fitted and released afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import hash_bucket
from churnwise.models.encoding import feature_stages, model_inputs, with_split
from churnwise.models.metrics import metrics_table, split_counts
from churnwise.schema import CATEGORY_INPUTS

MODEL_SEED = 41
METRICS = [
    "n_users", "n_churners", "tp", "fp", "fn", "tn", "accuracy", "weighted_f1", "churn_precision", "churn_recall", "churn_f1",
]


def gbt(max_bins: int = 28, max_depth: int = 4, features: str = "features", label: str = "churn") -> GBTClassifier:
    """The shipped classifier: gradient-boosted trees, 5 rounds."""
    return GBTClassifier(
        labelCol=label, featuresCol=features, maxIter=5, maxDepth=max_depth, maxBins=max_bins, seed=MODEL_SEED
    )


def candidates(features: str) -> dict:
    """The five candidate classifiers, keyed by their report name."""
    return {
        "gbt": gbt(features=features),
        "random_forest": RandomForestClassifier(
            labelCol="churn", featuresCol=features, numTrees=20, maxDepth=5, seed=MODEL_SEED
        ),
        "logistic": LogisticRegression(labelCol="churn", featuresCol=features, maxIter=5, threshold=0.3),
        "linear_svc": LinearSVC(labelCol="churn", featuresCol=features, threshold=0.4),
        "naive_bayes": NaiveBayes(labelCol="churn", featuresCol=features, modelType="multinomial", smoothing=1.0),
    }


def _labelled(users: DataFrame) -> DataFrame:
    return model_inputs(with_split(users)).withColumn("churn", F.col("churn").cast("double"))


def _require_classes(train: DataFrame) -> None:
    classes = train.agg(F.count_distinct("churn").alias("k")).first()["k"]
    if classes < 2:
        raise ValueError("the training split holds a single churn class; more users are needed to fit a model")


def fit_churn_model(train: DataFrame) -> PipelineModel:
    """Fit encoders, scaler and the shipped classifier on training rows."""
    return Pipeline(stages=[*feature_stages(scaled=True), gbt()]).fit(train)


@dataclass
class TrainedModel:
    model: PipelineModel
    metrics: DataFrame


def train_churn_model(users: DataFrame) -> TrainedModel:
    """Split users, fit on the training share and report metrics for every split."""
    data = _labelled(users).persist()
    try:
        train = data.where(F.col("split") == "train")
        _require_classes(train)
        model = fit_churn_model(train)
        metrics = metrics_table(data, split_counts(model.transform(data)))
        return TrainedModel(model, metrics.select("split", *METRICS))
    finally:
        data.unpersist()


def compare_classifiers(users: DataFrame, parallelism: int = 4) -> DataFrame:
    """Fit five candidates with and without min-max scaling; metrics per split.

    Naive Bayes needs non-negative inputs and is fitted on the unscaled
    vector only. Returns one row per (model, scaled, split).
    """
    data = _labelled(users)
    train = data.where(F.col("split") == "train")
    _require_classes(train)
    encoder = Pipeline(stages=feature_stages(scaled=True)).fit(train)
    encoded = encoder.transform(data).select("split", "churn", "raw_features", "features").persist()
    try:
        fitted_train = encoded.where(F.col("split") == "train")
        specs = [
            (name, scaled, estimator)
            for scaled in (True, False)
            for name, estimator in candidates("features" if scaled else "raw_features").items()
            if not (name == "naive_bayes" and scaled)
        ]

        def evaluate(spec):
            name, scaled, estimator = spec
            model = estimator.fit(fitted_train)
            return [{"model": name, "scaled": scaled} | counts for counts in split_counts(model.transform(encoded))]

        # Fits are independent Spark jobs; submitting a few at once keeps executors busy.
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            counts = [row for rows in pool.map(evaluate, specs) for row in rows]
        return metrics_table(encoded, counts).select(
            "model", "scaled", "split", "n_users", "accuracy", "weighted_f1", "churn_precision", "churn_recall", "churn_f1"
        )
    finally:
        encoded.unpersist()


def compare_taste_groups(users: DataFrame, clusters: DataFrame) -> DataFrame:
    """Metrics of the shipped classifier with and without each listener's taste group as a category.

    ``clusters`` has user_id and cluster. Users without a cluster stay; they
    count as being in none.
    """
    cluster = clusters.select("user_id", F.col("cluster").cast("string").alias("cluster"))
    data = _labelled(users).join(cluster, "user_id", "left").persist()
    try:
        train = data.where(F.col("split") == "train")
        _require_classes(train)
        counts = []
        for name, categories in (("base", CATEGORY_INPUTS), ("with_cluster", [*CATEGORY_INPUTS, "cluster"])):
            model = Pipeline(stages=[*feature_stages(categories=categories), gbt()]).fit(train)
            counts += [{"inputs": name} | row for row in split_counts(model.transform(data))]
        return metrics_table(data, counts).select("inputs", "split", *METRICS)
    finally:
        data.unpersist()


GRID_BINS = (28, 32)
GRID_DEPTHS = (4, 5)
FOLDS = 3


@dataclass
class TunedModel:
    model: PipelineModel
    grid: DataFrame


def tune_gbt(users: DataFrame) -> TunedModel:
    """Three-fold cross-validation of bins x depth on weighted F1, then a refit of the best.

    Folds are a hash of the user id, disjoint and the same for every grid
    point. The best point has the highest mean weighted F1; ties go to
    fewer bins, then smaller depth. The refit covers all training rows.
    """
    data = _labelled(users)
    train = data.where(F.col("split") == "train")
    _require_classes(train)
    encoder = Pipeline(stages=feature_stages(scaled=True)).fit(train)
    folded = (
        encoder.transform(train)
        .withColumn("fold", hash_bucket("user_id", "fold", FOLDS))
        .select("user_id", "churn", "features", "fold")
        .persist()
    )
    try:
        estimator = gbt()
        grid = (
            ParamGridBuilder()
            .addGrid(estimator.maxBins, list(GRID_BINS))
            .addGrid(estimator.maxDepth, list(GRID_DEPTHS))
            .build()
        )
        evaluator = MulticlassClassificationEvaluator(labelCol="churn", metricName="f1")
        cv = CrossValidator(
            estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold", numFolds=FOLDS,
            parallelism=4, seed=MODEL_SEED,
        )
        fitted = cv.fit(folded)
        points = [
            (int(p[estimator.maxBins]), int(p[estimator.maxDepth]), float(m))
            for p, m in zip(grid, fitted.avgMetrics)
        ]
        best = sorted(points, key=lambda t: (-t[2], t[0], t[1]))[0]
        schema = T.StructType(
            [
                T.StructField("max_bins", T.IntegerType()),
                T.StructField("max_depth", T.IntegerType()),
                T.StructField("mean_weighted_f1", T.DoubleType()),
                T.StructField("is_best", T.BooleanType()),
            ]
        )
        # The grid table holds one row per grid point (four), built from the fitted metrics.
        table = users.sparkSession.createDataFrame(
            [(b, d, m, (b, d) == best[:2]) for b, d, m in points], schema
        )
        # The cross-validator picks the first best point in grid order, which is the tie rule
        # above, and has refitted it on all of its rows.
        return TunedModel(PipelineModel([*encoder.stages, fitted.bestModel]), table)
    finally:
        folded.unpersist()
