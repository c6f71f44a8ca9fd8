"""Snapshots of past weeks against the feature table of the log as it was then."""

from __future__ import annotations

import datetime
import re

import pytest

from churnwise.operators.early_warning import early_warning_features
from churnwise.operators.features import USER_FEATURES_SQL
from churnwise.sources.log import read_table_log
from tests.conftest import duck, frame_rows, tables_dir

DAY = 86_400_000


def expected(con) -> list[tuple]:
    """The feature table built once for each cutoff, from the events before it."""
    own = "FROM listen_events WHERE user_id IS NOT NULL AND user_id <> ''"
    last, weeks = con.sql(
        f"SELECT max(ts_ms), list(DISTINCT ts_ms // {DAY} - (ts_ms // {DAY} + 3) % 7) {own}"
    ).fetchall()[0]
    found = []
    for day in sorted(weeks):
        cutoff = int(day) * DAY
        if cutoff + 14 * DAY > last:
            continue
        before = USER_FEATURES_SQL.replace("FROM listen_events WHERE", f"FROM listen_events WHERE ts_ms < {cutoff} AND")
        found += frame_rows(
            con.sql(f"""
            WITH f AS ({before})
            SELECT f.user_id, DATE '{datetime.date(1970, 1, 1) + datetime.timedelta(int(day))}' AS cutoff,
                   (SELECT count(*) > 0 FROM listen_events c WHERE c.user_id = f.user_id
                    AND page = 'Cancellation Confirmation' AND ts_ms >= {cutoff} AND ts_ms < {cutoff + 14 * DAY})::INT AS label,
                   ({cutoff} - (SELECT max(ts_ms) FROM listen_events c WHERE c.user_id = f.user_id AND ts_ms < {cutoff}))
                   / {DAY}.0 AS idle_days,
                   f.* EXCLUDE (user_id, churn)
            FROM f WHERE churn = 0""").df()
        )
    return sorted(found, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshots_equal_the_features_of_the_time(spark, folder):
    got = early_warning_features(read_table_log(spark, tables_dir(folder)))
    want = expected(duck(tables_dir(folder)))
    assert want and sorted(frame_rows(got.toPandas()), key=str) == want


def test_small_charts_that_artists_enter_and_leave(spark):
    week = 7 * DAY
    monday = 4 * DAY  # 1970-01-05
    plays = [(0, "u", "a"), (0, "u", "b"), (1, "v", "b"), (1, "v", "b"), (3, "v", "a"), (3, "u", "a"), (3, "u", "a"), (6, "u", "a")]
    log = [
        (u, 1, monday + w * week + i, i, "free", "NextSong", a, a, "F", "x (y)", "c, S") for i, (w, u, a) in enumerate(plays)
    ]
    columns = "user_id string, session_id long, ts_ms long, item_in_session long, level string, page string, artist string, song string, gender string, user_agent string, location string"
    found = early_warning_features(spark.createDataFrame(log, columns), chart_size=1)
    got = {(r.user_id, (r.cutoff - datetime.date(1970, 1, 5)).days // 7): r.n_top_artist for r in found.collect()}
    # Cutoffs are weeks with events. Artist b leads at week 3; the log ends too early for a cutoff at week 6.
    assert got == {("u", 1): 1, ("u", 3): 1, ("v", 3): 2}
    assert early_warning_features(spark.createDataFrame([], columns)).count() == 0


def test_plays_are_not_grouped_by_listener_and_artist(spark, sf001):
    plan = early_warning_features(read_table_log(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(artist#\d+", plan)
    assert not re.search(r"hashpartitioning\(user_id#\d+, artist#\d+", plan)
