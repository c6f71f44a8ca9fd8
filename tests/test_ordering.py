"""Global positions, exact quantiles and previous rows against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from churnwise.operators.ordering import exact_quantiles, previous_row, with_global_position


def skewed_rows(n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows belong to one hot key.
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(500), float(rng.randrange(1000)) / 7, rng.choice(["free", "paid"])))
    rows.append(("lonely", 1, 2.0, "paid"))
    return rows


def test_positions_are_a_permutation_in_order(spark):
    df = spark.createDataFrame(skewed_rows(), "k string, t long, v double, level string").repartition(6)
    got = with_global_position(df, ["k", "t", "v", "level"]).toPandas().sort_values("pos")
    assert list(got["pos"]) == list(range(len(got)))
    want = got.sort_values(["k", "t", "v", "level"], kind="stable")
    assert list(zip(got.k, got.t, got.v)) == list(zip(want.k, want.t, want.v))


def test_exact_quantiles_match_numpy(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "k string, t long, v double, level string")
    got = exact_quantiles(df, ["k"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).toPandas().set_index("k")
    frame = pd.DataFrame(rows, columns=["k", "t", "v", "level"])
    for key, part in frame.groupby("k"):
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert np.isclose(got.loc[key, name], np.quantile(part.v, p)), (key, name)
        assert got.loc[key, "n"] == len(part)


def test_previous_row_matches_a_lag(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "k string, t long, v double, level string").distinct()
    got = previous_row(df, ["k"], ["t", "v", "level"], ["level"], F.floor(F.col("t") / 60)).toPandas()
    frame = df.toPandas().sort_values(["k", "t", "v", "level"])
    frame["prev_level"] = frame.groupby("k")["level"].shift(1)
    merged = got.merge(frame, on=["k", "t", "v", "level"], suffixes=("", "_want"))
    assert len(merged) == len(frame)
    assert (merged.prev_level.fillna("-") == merged.prev_level_want.fillna("-")).all()


def test_quantiles_of_a_value_that_most_rows_share(spark):
    rows = [("a", 3.0)] * 2000 + [("a", float(i)) for i in range(400)] + [(None, 1.0), (None, 2.0), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", {"low": 0.1, "high": 0.97}).collect()}
    values = [v for k, v in rows if k == "a"]
    assert set(got) == {"a", None}
    assert np.isclose(got["a"].low, np.quantile(values, 0.1)) and np.isclose(got["a"].high, np.quantile(values, 0.97))
    assert got[None].n == 2 and np.isclose(got[None].low, 1.1)
