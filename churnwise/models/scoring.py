"""Scoring users and typed-in form posts with a fitted churn pipeline."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions import strip_ws
from churnwise.models.encoding import model_inputs
from churnwise.schema import CATEGORY_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS

# A number: optional sign, ASCII digits, optional decimal fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _decision_columns(scored: DataFrame) -> list[Column]:
    return [
        F.when(F.col("prediction") == 1.0, F.lit("YES")).otherwise(F.lit("NO")).alias("decision"),
        F.round(vector_to_array("probability")[1], 2).alias("churn_probability"),
    ]


def score_users(model: PipelineModel, users: DataFrame) -> DataFrame:
    """YES/NO decision and churn probability (2 places) for every user of the table."""
    scored = model.transform(model_inputs(users))
    return scored.select("user_id", F.col("churn").cast("int").alias("churn"), *_decision_columns(scored))


def _valid_number(text: Column) -> Column:
    trimmed = strip_ws(text)
    value = trimmed.try_cast("double")
    # Spark orders NaN above infinity, so this one test rejects both.
    finite = F.abs(value) < F.lit(float("inf"))
    return text.isNotNull() & trimmed.rlike(NUMBER_PATTERN) & value.isNotNull() & finite


def _valid_category(text: Column) -> Column:
    return text.isNotNull() & (strip_ws(text) != "")


def typed_requests(raw: DataFrame) -> DataFrame:
    """Check form posts field by field; keep a reason for the first invalid field.

    Categories are used exactly as typed (an unseen spelling scores with an
    all-zero block); numbers are parsed after trimming white space.
    """
    reason = None
    for field in MODEL_INPUTS:
        ok = _valid_category(F.col(field)) if field in CATEGORY_INPUTS else _valid_number(F.col(field))
        reason = F.when(~ok, F.lit(field)) if reason is None else reason.when(~ok, F.lit(field))
    numbers = {field: strip_ws(F.col(field)).try_cast("double") for field in NUMERIC_INPUTS}
    return raw.withColumn("reject_reason", reason).withColumns(numbers)


def score_form_requests(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """One row per request: reject_reason, or a decision and churn probability.

    Rejected posts go through the model with placeholder inputs and have
    their outputs blanked, so the requests are scored in one pass with no
    join back to the posts.
    """
    typed = typed_requests(raw)
    placeholders = typed.fillna(0.0, subset=NUMERIC_INPUTS).fillna("", subset=CATEGORY_INPUTS)
    scored = model.transform(placeholders.select("request_id", "reject_reason", *MODEL_INPUTS))
    accepted = F.col("reject_reason").isNull()
    return scored.select(
        "request_id",
        "reject_reason",
        F.when(accepted, F.when(F.col("prediction") == 1.0, F.lit("YES")).otherwise(F.lit("NO"))).alias("decision"),
        F.when(accepted, F.round(vector_to_array("probability")[1], 2)).alias("churn_probability"),
    )
