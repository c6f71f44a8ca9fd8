"""Early warning, campaign sizes, drivers and drift against plain computation."""

from __future__ import annotations

import datetime
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.models import inputs, metrics, training
from churnwise.models.early_warning import churn_chance, present_users, split_by_time
from churnwise.models.encoding import model_inputs, with_split
from churnwise.plans import model_jobs, risk_jobs
from churnwise.plans.feature_jobs import stored_features
from churnwise.schema import CATEGORY_INPUTS, MODEL_INPUTS
from churnwise.sources import tasks
from churnwise.sources.log import read_table_log


def auc(labels, scores) -> float | None:
    wins = [(p > n) + (p == n) / 2 for p, n in itertools.product(scores[labels == 1], scores[labels == 0])]
    return float(np.mean(wins)) if wins else None


def test_area_under_curve_counts_ties_half(spark):
    rng = np.random.default_rng(1)
    rows = [(g, int(rng.random() < 0.3), float(rng.integers(0, 8))) for g in "ab" for _ in range(200)] + [("c", 1, 0.5)]
    scored = spark.createDataFrame(rows, "g string, y int, p double").repartition(5)
    got = {r.g: r.auc for r in metrics.area_under_curve(scored, ["g"], "y", "p").collect()}
    for g in "abc":
        own = np.array([r[1:] for r in rows if r[0] == g])
        assert got[g] == pytest.approx(auc(own[:, 0], own[:, 1]))


@pytest.fixture(scope="module")
def snapshots(spark, sf01):
    return risk_jobs.early_warning_features(spark, sf01)


def test_training_ends_before_the_test_begins(snapshots):
    cutoffs = {}
    for r in split_by_time(snapshots).select("split", "cutoff").distinct().collect():
        cutoffs.setdefault(r.split, set()).add(r.cutoff)
    assert len(cutoffs["test"]) == 1
    assert max(cutoffs["train"]) + datetime.timedelta(14) <= max(cutoffs["test"])


def test_early_warning_model_and_campaign(spark, sf01, snapshots):
    rows = {r.split: r for r in risk_jobs.train_early_warning_model(spark, sf01).collect()}
    assert rows.keys() == {"train", "test"}
    assert all(r.tp + r.fp + r.fn + r.tn == r.n_rows and r.tp + r.fn == r.n_positives for r in rows.values())
    scored = risk_jobs._early_warning_model(spark, sf01).transform(model_inputs(split_by_time(snapshots)))
    users = scored.where("split = 'test'").select("user_id", "label", churn_chance(scored).alias("p")).toPandas()
    assert rows["test"].auc == pytest.approx(auc(users.label.to_numpy(), users.p.to_numpy()))

    users = users.sort_values(["p", "user_id"], ascending=[False, True])
    table = sorted(risk_jobs.campaign_gain_table(spark, sf01).collect())
    reached = caught = 0
    for row, own in zip(table, np.array_split(np.arange(len(users)), 10), strict=True):
        group = users.iloc[own]
        reached, caught = reached + len(group), caught + group.label.sum()
        assert (row.users, row.churners, row.users_reached, row.churners_reached) == (len(group), group.label.sum(), reached, caught)
        assert row.min_probability == group.p.min() and row.precision == pytest.approx(caught / reached)
        assert row.recall == pytest.approx(caught / users.label.sum())
    assert table[-1].recall == table[-1].lift == 1


def test_reasons_are_the_inputs_whose_typical_value_lowers_the_risk_most(spark, sf01):
    model, log = risk_jobs._early_warning_model(spark, sf01), read_table_log(spark, sf01)
    names = [*MODEL_INPUTS, "idle_days"]
    users = present_users(stored_features(spark, sf01), log).select("user_id", *names).toPandas()

    def chances(frame):
        scored = model.transform(spark.createDataFrame(frame))
        return scored.select("user_id", churn_chance(scored).alias("p")).toPandas().set_index("user_id").p

    now, effects = chances(users), {}
    for name in names:
        if name in CATEGORY_INPUTS:
            typical = min(users[name].value_counts().items(), key=lambda v: (-v[1], v[0]))[0]
        else:
            typical = sorted(users[name])[(len(users) - 1) // 2]
        for user, effect in (now - chances(users.assign(**{name: typical}))).items():
            effects.setdefault(user, []).append((-effect, name))
    want = {
        (user, rank): (name, pytest.approx(-fall))
        for user, found in effects.items()
        for rank, (fall, name) in enumerate(sorted(f for f in found if f[0] < 0)[:3], 1)
    }
    got = {(r.user_id, r.rank): (r.input, r.effect) for r in risk_jobs.risk_reasons(spark, sf01).collect()}
    assert got == want and len({name for name, _ in got.values()}) > 3


def test_every_remaining_user_is_ranked(spark, sf01):
    listed = sorted(risk_jobs.users_at_risk(spark, sf01).collect(), key=lambda r: r.rank)
    remaining = {r.user_id for r in stored_features(spark, sf01).where("churn = 0").collect()}
    assert {r.user_id for r in listed} == remaining and [r.rank for r in listed] == list(range(1, len(remaining) + 1))
    assert [(-r.cancel_probability, r.user_id) for r in listed] == sorted((-r.cancel_probability, r.user_id) for r in listed)
    assert min(r.idle_days for r in listed) >= 0


def test_drivers(spark, sf01):
    users, model = stored_features(spark, sf01), model_jobs.stored_model(spark, sf01)
    rows = inputs.churn_drivers(model, users).collect()
    assert sorted(r.input for r in rows) == sorted(MODEL_INPUTS) and [r.rank for r in rows] == list(range(1, 16))
    scored = model.transform(model_inputs(with_split(users).where("split <> 'train'")))
    held = scored.select("churn", churn_chance(scored).alias("p")).toPandas()
    assert {r.base_auc for r in rows} == {rows[0].base_auc}
    assert rows[0].base_auc == pytest.approx(auc(held.churn.to_numpy(), held.p.to_numpy()))
    used = model.stages[-1].featureImportances.indices
    names = [a["name"] for kind in held_attributes(scored) for a in kind]
    for r in rows:
        if not any(r.input in names[i] for i in used):
            assert r.importance == 0
    assert sorted(rows) == sorted(inputs.churn_drivers(model, users.repartition(5)).collect())
    one_class = inputs.churn_drivers(model, users.where("churn = 0")).collect()
    assert {(r.base_auc, r.importance) for r in one_class} == {(None, None)}


def held_attributes(scored):
    """Names of the model's vector slots, in order."""
    attributes = scored.schema["raw_features"].metadata["ml_attr"]["attrs"]
    return [sorted((a for kind in attributes.values() for a in kind), key=lambda a: a["idx"])]


def test_drift(spark, sf01):
    requests, users = spark.read.parquet(f"{sf01}/score_requests.parquet"), stored_features(spark, sf01)
    got = {r.input: r for r in inputs.form_post_drift(requests, users).collect()}
    accepted = inputs.typed_requests(requests).where("reject_reason IS NULL").toPandas()
    learned = model_inputs(with_split(users).where("split = 'train'")).toPandas()
    for c in MODEL_INPUTS:
        a, b = accepted[c], learned[c]
        values = sorted(set(a) | set(b))
        if c in CATEGORY_INPUTS:
            want = sum(abs((a == v).mean() - (b == v).mean()) for v in values) / 2
        else:
            want = max(abs((a <= v).mean() - (b <= v).mean()) for v in values)
        assert (got[c].n_posts, got[c].n_users) == (len(a), len(b))
        assert got[c].distance == pytest.approx(want)
    none = inputs.form_post_drift(requests.limit(0), users).collect()
    assert len(none) == 15 and all(r.n_posts == 0 and r.n_users == len(learned) and r.distance is None for r in none)


def test_taste_groups_leave_the_base_model_as_it_is(spark, sf01):
    users = stored_features(spark, sf01)
    clusters = users.where("gender = 'F'").select("user_id", F.pmod(F.hash("user_id"), F.lit(3)).alias("cluster"))
    rows = training.compare_taste_groups(users, clusters).collect()
    assert [(r.inputs, r.split) for r in rows] == list(itertools.product(("base", "with_cluster"), ("train", "test", "validation")))
    base = [tuple(r)[1:] for r in rows if r.inputs == "base"]
    assert base == [tuple(r) for r in training.train_churn_model(users).metrics.collect()]
    assert [r.n_users for r in rows[:3]] == [r.n_users for r in rows[3:]]


def test_a_split_without_users_has_a_row_of_zeros(spark, sf01):
    users = with_split(stored_features(spark, sf01)).where("split <> 'validation'").drop("bucket", "split")
    last = training.train_churn_model(users).metrics.collect()[2]
    assert last.split == "validation" and set(last[1:]) == {0}


def test_snapshots_of_larger_logs_are_built_in_more_tasks(spark, sf001, tmp_path, monkeypatch):
    log, used = read_table_log(spark, sf001), []
    log.write.parquet(str(tmp_path / "listen_events.parquet"))

    def build(log):
        used.append(int(spark.conf.get(tasks.PARTITIONS)))
        return log.select("user_id")

    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(risk_jobs.snapshots, "early_warning_features", build)
    assert risk_jobs._stored_snapshots(spark, str(tmp_path)).count() == log.count()
    assert used == [tasks.tasks_for(log)]
