"""Laws the reports must obey on real-shaped data (shares, sums, ranges, idempotence)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnwise.operators import activity, cleaning, profiling, reports
from churnwise.plans.feature_jobs import stored_features
from churnwise.sources import tasks
from churnwise.sources.log import read_table_log


@pytest.fixture(scope="module")
def log(spark, odd):
    return read_table_log(spark, odd)


def shares_by(df, keys):
    out = {}
    for r in df.collect():
        key = tuple(r[k] for k in keys)
        out[key] = out.get(key, 0.0) + r.share
    return out


def test_shares_sum_to_one(spark, log, odd):
    users = stored_features(spark, odd)
    for key, total in shares_by(reports.dashboard_churn_shares(users), ["dimension", "value"]).items():
        assert math.isclose(total, 1.0), key
    for key, total in shares_by(reports.churn_by_event_segment(log), ["dimension", "value"]).items():
        assert math.isclose(total, 1.0), key
    assert math.isclose(sum(r.share for r in profiling.null_patterns(log).collect()), 1.0)
    assert math.isclose(sum(r.share for r in profiling.value_counts(log, "level").collect()), 1.0)


def test_counts_add_up(log):
    total = log.count()
    assert sum(r.n_events for r in cleaning.classify_events(log).collect()) == total
    signed = log.where("user_id IS NOT NULL AND user_id <> ''").count()
    assert sum(r.n_events for r in activity.session_spans(log).collect()) == signed
    for r in profiling.log_missing_profile(log).collect():
        assert r.n_null + r.n_nan + r.n_empty <= r.n_rows


def test_segment_groupings_cover_every_user(spark, odd):
    users = stored_features(spark, odd)
    n = users.count()
    totals = {}
    for r in reports.segment_counts(users).collect():
        totals[r.grouping] = totals.get(r.grouping, 0) + r.users
    assert totals == {"churn_os": n, "churn_level_gender": n}


def test_dedupe_and_blanks_are_idempotent(log):
    once = cleaning.dedupe_events(log)
    assert once.count() == cleaning.dedupe_events(once).count()
    blanked = cleaning.blanks_to_null(log)
    again = cleaning.blanks_to_null(blanked)
    assert blanked.exceptAll(again).isEmpty() and again.exceptAll(blanked).isEmpty()
    strings = [f.name for f in log.schema.fields if f.dataType.simpleString() == "string"]
    assert blanked.where(" OR ".join(f"{c} = ''" for c in strings)).isEmpty()
    assert blanked.where(F.isnan("length")).isEmpty()


def test_mini_sample_keeps_whole_users_and_grows(log):
    small = cleaning.mini_log_sample(log, 0.2)
    large = cleaning.mini_log_sample(log, 0.5)
    kept = {r.user_id for r in small.select("user_id").distinct().collect()}
    assert kept <= {r.user_id for r in large.select("user_id").distinct().collect()}
    per_user = log.where(F.col("user_id").isin(list(kept))).count()
    assert small.count() == per_user


def test_sample_fractions_keep_exactly_their_share_of_buckets(spark):
    from churnwise.functions import hash_bucket
    from churnwise.operators.cleaning import mini_log_sample

    users = spark.range(60_000).selectExpr("cast(id AS string) AS user_id")
    for fraction, buckets in ((0.07, 700), (0.29, 2900)):
        kept = mini_log_sample(users, fraction).select(hash_bucket("user_id", 41).alias("b")).agg({"b": "max"}).first()[0]
        assert kept < buckets


def test_churn_share_by_session(spark, sf001):
    from churnwise.operators.reports import churn_by_event_segment
    from churnwise.sources.log import read_table_log

    log = read_table_log(spark, sf001)
    got = churn_by_event_segment(log, ("session_id",)).collect()
    assert len(got) == 2 * log.select("session_id").distinct().count()  # churners and others


def test_repeated_events_are_removed_in_tasks_of_bounded_size(log, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    assert cleaning.dedupe_events(log).rdd.getNumPartitions() == -(-log.count() // 50)
