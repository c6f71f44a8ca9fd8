"""Model invariants: splits, encodings, metrics, training, saving and scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnwise.models import encoding, scoring, training
from churnwise.models.metrics import classification_metrics
from churnwise.plans.feature_jobs import stored_features
from churnwise.schema import CATEGORY_INPUTS, NUMERIC_INPUTS
from churnwise.sources.models import load_model, save_model


@pytest.fixture(scope="module")
def users(spark, sf01):
    return stored_features(spark, sf01)


@pytest.fixture(scope="module")
def trained(users):
    return training.train_churn_model(users)


def test_metrics_of_a_worked_confusion_matrix(spark):
    rows = [(1, 1)] * 2 + [(0, 1)] * 1 + [(1, 0)] * 3 + [(0, 0)] * 14
    scored = spark.createDataFrame([("s", y, float(p)) for y, p in rows], "split string, churn int, prediction double")
    m = classification_metrics(scored, ["split"]).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 3, 14)
    assert math.isclose(m.accuracy, 0.8)
    assert math.isclose(m.churn_precision, 2 / 3)
    assert math.isclose(m.churn_recall, 0.4)
    assert math.isclose(m.churn_f1, 0.5)
    stay_f1 = 2 * (14 / 17) * (14 / 15) / (14 / 17 + 14 / 15)
    assert math.isclose(m.weighted_f1, (5 * 0.5 + 15 * stay_f1) / 20)


def test_empty_denominators_give_zero(spark):
    scored = spark.createDataFrame([("s", 0, 0.0)], "split string, churn int, prediction double")
    m = classification_metrics(scored, ["split"]).first()
    assert m.churn_precision == 0.0 and m.churn_recall == 0.0 and m.churn_f1 == 0.0


def test_splits_are_disjoint_complete_and_stable(users):
    split = encoding.split_users(users)
    assert split.count() == users.count() == split.select("user_id").distinct().count()
    again = encoding.split_users(users.repartition(7).orderBy(F.rand(3)))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    shares = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert set(shares) == {"train", "test", "validation"}


def test_input_vectors(users):
    vectors = encoding.model_input_vectors(users)
    rows = vectors.collect()
    assert len(rows) == users.count()
    widths = {len(r.raw_features) for r in rows} | {len(r.features) for r in rows}
    assert len(widths) == 1
    for r in rows:
        if r.split == "train":
            assert all(-1e-12 <= x <= 1 + 1e-12 for x in r.features)
    indices = encoding.category_indices(encoding.with_split(users).where("split = 'train'"))
    n_slots = indices.count()
    assert widths.pop() == n_slots + len(NUMERIC_INPUTS)


def test_unseen_category_encodes_as_zero_block(spark, users, trained):
    probe = users.limit(1).withColumn("state", F.lit("no such state"))
    encoder = trained.model.stages[-1]
    scored = trained.model.transform(encoding.model_inputs(probe)).first()
    assert scored.prediction in (0.0, 1.0) and encoder is not None
    state_block = scored["state_vec"]
    assert state_block.numNonzeros() == 0


def test_training_metrics_obey_their_laws(trained, users):
    rows = {r.split: r for r in trained.metrics.collect()}
    assert set(rows) == {"train", "test", "validation"}
    assert sum(r.n_users for r in rows.values()) == users.count()
    for r in rows.values():
        assert r.tp + r.fp + r.fn + r.tn == r.n_users
        assert r.tp + r.fn == r.n_churners
        for metric in ("accuracy", "weighted_f1", "churn_precision", "churn_recall", "churn_f1"):
            assert 0.0 <= r[metric] <= 1.0


def test_scores_survive_save_and_load(tmp_path, trained, users):
    path = str(tmp_path / "model")
    save_model(trained.model, path)
    before = sorted(map(tuple, scoring.score_users(trained.model, users).collect()))
    after = sorted(map(tuple, scoring.score_users(load_model(path), users.repartition(3)).collect()))
    assert before == after
    assert len(before) == users.count()
    assert all(0.0 <= r[3] <= 1.0 and r[2] in ("YES", "NO") for r in before)


def test_form_posts_are_checked_in_field_order(spark, trained):
    # Made-up form posts for the test: one valid, the rest with typed-in mistakes.
    fields = CATEGORY_INPUTS + NUMERIC_INPUTS
    good = ["F", "paid", "CA"] + ["1.5"] * len(NUMERIC_INPUTS)
    posts = [
        (1, *good),
        (2, *(["  "] + good[1:])),
        (3, *(good[:3] + ["abc"] + good[4:])),
        (4, *(good[:3] + ["1.5", "NaN"] + good[5:])),
        (5, *(good[:3] + [" 1.25 ", "1e-2", "-3", "+7", "\t2\t"] + good[8:])),
        (6, *(good[:3] + ["１.５"] + good[4:])),
        (7, *(good[:3] + ["Infinity"] + good[4:])),
        (8, *(good[:3] + ["0x1A"] + good[4:])),
        (9, *(good[:3] + ["12.5.1"] + good[4:])),
        (10, *(["f", " free", "ZZ"] + good[3:])),
        (11, *(good[:2] + [None] + good[3:])),
        (12, *(good[:14] + ["1,5"])),
        (13, *good),
    ]
    raw = spark.createDataFrame(posts, ", ".join(["request_id long"] + [f"{f} string" for f in fields]))
    got = {r.request_id: r for r in scoring.score_form_requests(trained.model, raw).collect()}
    reasons = {k: v.reject_reason for k, v in got.items()}
    assert reasons == {
        1: None, 2: "gender", 3: "tenure_days", 4: "sessions_per_day", 5: None, 6: "tenure_days",
        7: "tenure_days", 8: "tenure_days", 9: "tenure_days", 10: None, 11: "state",
        12: "top_song_per_day", 13: None,
    }
    for k, r in got.items():
        if r.reject_reason is None:
            assert r.decision in ("YES", "NO") and 0.0 <= r.churn_probability <= 1.0
        else:
            assert r.decision is None and r.churn_probability is None
    assert (got[1].decision, got[1].churn_probability) == (got[13].decision, got[13].churn_probability)


def test_every_candidate_learns_a_separable_table(spark):
    from churnwise.schema import FEATURE_SCHEMA

    # Made-up users: churners have many errors a day, everyone else none.
    rows = []
    for i in range(400):
        churn = 1 if i % 4 == 0 else 0
        values = {f.name: None for f in FEATURE_SCHEMA.fields}
        values.update(
            user_id=f"user{i}", gender="MF"[i % 2], churn=churn, os="X11", state="CA", last_level="free",
            tenure_days=10.0 + i % 7, errors_per_day=5.0 + i % 3 if churn else 0.0,
        )
        for f in FEATURE_SCHEMA.fields:
            if values[f.name] is None and f.dataType.simpleString() in ("double", "bigint"):
                values[f.name] = 0.0 if f.dataType.simpleString() == "double" else 0
        rows.append(tuple(values[f.name] for f in FEATURE_SCHEMA.fields))
    users = spark.createDataFrame(rows, FEATURE_SCHEMA)
    table = training.compare_classifiers(users).where("split = 'train'").collect()
    assert len(table) == 9
    for r in table:
        assert r.accuracy >= 0.9, (r.model, r.scaled, r.accuracy)


def test_tuning_reports_the_grid_and_keeps_the_best_model(users, tmp_path):
    tuned = training.tune_gbt(users)
    rows = tuned.grid.collect()
    assert {(r.max_bins, r.max_depth) for r in rows} == {(28, 4), (28, 5), (32, 4), (32, 5)}
    best = min(rows, key=lambda r: (-r.mean_weighted_f1, r.max_bins, r.max_depth))
    assert [r for r in rows if r.is_best] == [best]
    save_model(tuned.model, str(tmp_path / "tuned"))
    loaded = load_model(str(tmp_path / "tuned"))
    assert (loaded.stages[-1].getMaxBins(), loaded.stages[-1].getMaxDepth()) == (best.max_bins, best.max_depth)
    assert scoring.score_users(loaded, users).count() == users.count()


def test_models_leave_no_cached_table(spark, users):
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    training.train_churn_model(users).metrics.collect()
    assert training.compare_classifiers(users).count() == 27
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == cached
