"""Physical plans stay JVM-side, prune and push down, and never pair rows wholesale."""

from __future__ import annotations

import contextlib
import io

import pytest

from churnwise.operators import activity, enrich, features, profiling, reports
from churnwise.sources.log import read_table_log


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def log(spark, sf001):
    return read_table_log(spark, sf001)


@pytest.mark.parametrize(
    "build",
    [
        features.user_features,
        enrich.enriched_event_log,
        activity.events_with_user_totals,
        activity.churn_by_last_level,
        profiling.log_missing_profile,
        reports.churn_by_event_segment,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_and_no_cartesian_product(log, build):
    text = plan_text(build(log))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_scan_is_pruned_and_filtered(log):
    text = plan_text(activity.session_counts(log))
    assert "PushedFilters: [IsNotNull(user_id), Not(EqualTo(user_id,))]" in text
    assert "ReadSchema: struct<session_id:bigint,user_id:string>" in text


def test_charts_are_top_k_not_full_sorts(log):
    from churnwise.operators.charts import top_artists, weekly_top_songs

    assert "TakeOrderedAndProject" in plan_text(top_artists(log))
    assert "WindowGroupLimit" in plan_text(weekly_top_songs(log))


def test_helpers_agree_with_the_feature_table(log):
    users = {r.user_id: r for r in features.user_features(log).collect()}
    tenure = {r.user_id: r.tenure_hours for r in features.user_tenure(log).collect()}
    actions = {r.user_id: r for r in features.action_counts(log).collect()}
    for user, row in users.items():
        assert tenure[user] == row.tenure_hours
        assert actions[user].n_thumbs_up == row.n_thumbs_up and actions[user].n_logouts == row.n_logouts
    labelled = activity.label_churn(log).groupBy("user_id").agg({"churn": "max"}).collect()
    for r in labelled:
        if r.user_id in users:
            assert r["max(churn)"] == users[r.user_id].churn
    by_auth = activity.label_churn_by_auth(log).where("churn = 1").select("user_id").distinct().count()
    assert by_auth == log.where("auth = 'Cancelled' AND user_id <> ''").select("user_id").distinct().count()


def test_event_level_totals_match_windows(log):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    got = activity.with_user_totals(log)
    w = Window.partitionBy("user_id")
    want = (
        log.where("user_id IS NOT NULL AND user_id <> ''")
        .withColumn("n_sessions", F.size(F.collect_set("session_id").over(w)))
        .withColumn("n_events", F.count("item_in_session").over(w))
        .withColumn("first_ts_ms", F.min("ts_ms").over(w))
        .withColumn("last_ts_ms", F.max("ts_ms").over(w))
    )
    cols = ["user_id", "ts_ms", "page", "n_sessions", "n_events", "first_ts_ms", "last_ts_ms"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
    levels = {r.user_id: r.last_level for r in activity.last_level(log).collect()}
    assert {r.user_id: r.last_level for r in got.select("user_id", "last_level").distinct().collect()} == levels
    spans = activity.session_spans(log)
    hours = {r.user_id: r.session_hours for r in activity.total_session_hours(spans).collect()}
    users = {r.user_id: r.session_hours for r in features.user_features(log).collect()}
    assert all(hours[u] == h for u, h in users.items())


def test_events_are_totalled_in_hash_tables(log):
    """Sorting all events of a task would take memory that grows with them."""
    from churnwise.operators.early_warning import early_warning_features

    for build in (features.user_features, features.session_parts, early_warning_features):
        scans = [node for node in plan_text(build(log)).split("\n\n") if "ts_ms" in node and "partial_count(1)" in node]
        assert scans and all("HashAggregate" in node for node in scans), build.__name__
