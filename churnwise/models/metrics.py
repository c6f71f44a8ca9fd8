"""Confusion counts, classification metrics and exact AUC of scored rows, with churn as positive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ordering import running_totals

SPLITS = ["train", "test", "validation"]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def confusion_counts(scored: DataFrame, by: list[str], label: str = "churn", prediction: str = "prediction") -> DataFrame:
    """Users, churners and tp/fp/fn/tn per group."""
    y = F.col(label).cast("int") == 1
    p = F.col(prediction).cast("int") == 1
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(y).alias("n_churners"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, weighted F1 and churn precision, recall and F1; empty denominators give 0."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n_users"))
    churn_p, churn_r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    stay_p, stay_r = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    churn_f1, stay_f1 = _f1(churn_p, churn_r), _f1(stay_p, stay_r)
    weighted = _ratio((tp + fn) * churn_f1 + (tn + fp) * stay_f1, n)
    return counts.withColumns(
        {
            "accuracy": _ratio(tp + tn, n),
            "weighted_f1": weighted,
            "churn_precision": churn_p,
            "churn_recall": churn_r,
            "churn_f1": churn_f1,
        }
    )


def classification_metrics(scored: DataFrame, by: list[str], label: str = "churn") -> DataFrame:
    """Confusion counts and metrics per group of scored rows."""
    return with_metrics(confusion_counts(scored, by, label))


def split_counts(scored: DataFrame, splits: Sequence[str] = SPLITS, label: str = "churn") -> list[dict]:
    """Confusion counts of each split, with zeros for one that has no rows."""
    found = {r["split"]: r.asDict() for r in confusion_counts(scored, ["split"], label).collect()}  # one row for each split
    none = dict.fromkeys(("n_users", "n_churners", "tp", "fp", "fn", "tn"), 0)
    return [found.get(split, {"split": split} | none) for split in splits]


def metrics_table(scored: DataFrame, counts: list[dict]) -> DataFrame:
    """Confusion counts with their metrics; the counts' other values come first."""
    keys = [c for c in counts[0] if c not in ("n_users", "n_churners", "tp", "fp", "fn", "tn")]
    types = {str: "string", bool: "boolean"}
    schema = [f"{c} {types[type(counts[0][c])]}" for c in keys] + [
        f"{c} long" for c in ("n_users", "n_churners", "tp", "fp", "fn", "tn")
    ]
    rows = [tuple(c[name.split()[0]] for name in schema) for c in counts]
    return with_metrics(scored.sparkSession.createDataFrame(rows, ", ".join(schema)))


def area_under_curve(scored: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """The chance that a random positive row outscores a random negative one, ties counting half: by, auc.

    Rows are counted by score first, so running counts over the different
    scores are enough. NULL where a group has no positive or no negative row.
    """
    positive = F.col(label).cast("int") == 1
    counts = scored.groupBy(*by, F.col(score).alias("_score")).agg(
        F.count_if(positive).alias("_positives"), F.count_if(~positive).alias("_negatives")
    )
    ranked = running_totals(counts, by, ["_score"], {"_negatives": "_upto"})
    # Twice the number of pairs that each score wins, as whole numbers of any size.
    won = F.col("_positives").cast("decimal(19,0)") * (2 * F.col("_upto") - F.col("_negatives"))
    pairs = F.sum("_positives").cast("double") * F.sum("_negatives")
    return ranked.groupBy(*by).agg(F.try_divide(F.sum(won).cast("double"), 2 * pairs).alias("auc"))
