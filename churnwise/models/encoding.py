"""Splitting users and turning feature rows into model input vectors.

The split is a hash of the user id, so it does not depend on row order,
partitioning or the Spark version. Encoders and the scaler are fitted on
training users only; categories unseen in training encode as an all-zero
block, and NULL rates are read as 0 at the model's input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import hash_bucket
from churnwise.schema import CATEGORY_INPUTS, NUMERIC_INPUTS

SPLIT_SEED = 41
TRAIN_CUT = 7000
TEST_CUT = 8500


def with_split(users: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``bucket`` (0-9999) and ``split`` ('train' 70%, 'test' 15%, 'validation' 15%)."""
    bucket = hash_bucket("user_id", seed)
    split = (
        F.when(F.col("bucket") < TRAIN_CUT, F.lit("train"))
        .when(F.col("bucket") < TEST_CUT, F.lit("test"))
        .otherwise(F.lit("validation"))
    )
    return users.withColumn("bucket", bucket).withColumn("split", split)


def split_users(users: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per user: user_id, bucket, split."""
    return with_split(users, seed).select("user_id", "bucket", "split")


def category_indices(train: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Index of each category among training users: most frequent first, ties by value."""
    columns = columns or CATEGORY_INPUTS
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    ).select("col.column_name", "col.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_users")
    )
    # One partition per category column; each holds that column's distinct values only.
    order = Window.partitionBy("column_name").orderBy(F.desc("n_users"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def model_inputs(users: DataFrame) -> DataFrame:
    """Feature rows with the twelve numeric inputs' NULLs read as 0."""
    return users.fillna(0.0, subset=NUMERIC_INPUTS)


def feature_stages(
    scaled: bool = True, categories: Sequence[str] = CATEGORY_INPUTS, numbers: Sequence[str] = NUMERIC_INPUTS
) -> list:
    """Indexers, one-hot encoders, assembler and (optionally) min-max scaler.

    Category values are prefixed with '=' before indexing: the prefix keeps
    their order and lets an empty category (a location ending in a comma)
    name its one-hot slot. The indexers put unseen values in one extra,
    last index, which the encoders drop: each block has one slot per
    training category, and an unseen or missing value encodes as all zeros.
    """
    keyed = [f"{c}_key" for c in categories]
    indexed = [f"{c}_idx" for c in categories]
    onehot = [f"{c}_vec" for c in categories]
    prefix = ", ".join(f"concat('=', `{c}`) AS `{k}`" for c, k in zip(categories, keyed))
    stages = [
        SQLTransformer(statement=f"SELECT *, {prefix} FROM __THIS__"),
        StringIndexer(
            inputCols=keyed, outputCols=indexed, stringOrderType="frequencyDesc", handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True),
        VectorAssembler(inputCols=[*onehot, *numbers], outputCol="raw_features"),
    ]
    if scaled:
        stages.append(MinMaxScaler(inputCol="raw_features", outputCol="features"))
    return stages


def fit_feature_pipeline(train: DataFrame, scaled: bool = True):
    """Fit the encoding stages on training rows only."""
    return Pipeline(stages=feature_stages(scaled)).fit(model_inputs(train))


def model_input_vectors(users: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Each user's raw and min-max scaled input vector, as arrays of doubles."""
    split = with_split(users, seed)
    train = split.where(F.col("split") == "train")
    encoder = fit_feature_pipeline(train, scaled=True)
    encoded = encoder.transform(model_inputs(split))
    return encoded.select(
        "user_id",
        "split",
        vector_to_array("raw_features").alias("raw_features"),
        vector_to_array("features").alias("features"),
    )


# Reference SQL (DuckDB dialect) over the feature builder's reference SQL.
def _split_sql() -> str:
    from churnwise.operators.features import USER_FEATURES_SQL

    return f"""WITH users AS ({USER_FEATURES_SQL}),
s AS (SELECT *, CAST(('0x' || substr(md5('41:' || user_id), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket FROM users),
t AS (SELECT *, CASE WHEN bucket < 7000 THEN 'train' WHEN bucket < 8500 THEN 'test' ELSE 'validation' END AS split
      FROM s)"""


SPLIT_USERS_SQL = _split_sql() + "\nSELECT user_id, bucket, split FROM t"

CATEGORY_INDICES_SQL = (
    _split_sql()
    + """,
l AS (SELECT 'gender' AS column_name, gender AS value FROM t WHERE split = 'train'
      UNION ALL SELECT 'last_level', last_level FROM t WHERE split = 'train'
      UNION ALL SELECT 'state', state FROM t WHERE split = 'train'),
c AS (SELECT column_name, value, count(*) AS n_users FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n_users,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_users DESC, value) - 1 AS INTEGER) AS idx
FROM c"""
)

_SLOTS = " || ".join(
    f"""(SELECT list(CASE WHEN t.{c} = i.value THEN 1.0 ELSE 0.0 END ORDER BY i.idx)
         FROM idx i WHERE i.column_name = '{c}')"""
    for c in CATEGORY_INPUTS
)
_NUMBERS = ", ".join(f"coalesce({c}, 0.0)" for c in NUMERIC_INPUTS)

MODEL_INPUT_VECTORS_SQL = (
    CATEGORY_INDICES_SQL.replace("\nSELECT column_name, value, n_users,", ",\nidx AS (SELECT column_name, value, n_users,", 1)
    + f"""),
r AS (SELECT t.user_id, t.split, {_SLOTS} || [{_NUMBERS}] AS raw_features FROM t),
x AS (SELECT user_id, split, unnest(raw_features) AS v, generate_subscripts(raw_features, 1) AS pos FROM r),
b AS (SELECT pos, min(v) AS lo, max(v) AS hi FROM x WHERE split = 'train' GROUP BY pos),
f AS (SELECT x.user_id, list(CASE WHEN b.hi = b.lo THEN 0.5 ELSE (x.v - b.lo) / (b.hi - b.lo) END ORDER BY x.pos)
             AS features
      FROM x JOIN b USING (pos) GROUP BY x.user_id)
SELECT r.user_id, r.split, r.raw_features, f.features FROM r JOIN f USING (user_id)"""
)
