"""The feature table on a small hand-checkable log."""

from __future__ import annotations

import math

import pytest

from churnwise.operators.features import artist_plays, features_from_parts, session_parts, song_rows, user_features
from churnwise.schema import FEATURE_COLUMNS, LOG_SCHEMA

MONDAY = 1_704_067_200_000  # 2024-01-01 00:00 UTC
AGENT = "Mozilla/5.0 (X11; Linux x86_64)"

# (user, minute, session, page, level, artist, song)
EVENTS = [
    ("a", 0, 1, "NextSong", "free", "X", "s1"),
    ("a", 30, 1, "Thumbs Up", "free", None, None),
    ("a", 2820, 2, "NextSong", "paid", "X", "s1"),
    ("a", 2880, 2, "Cancellation Confirmation", "paid", None, None),
    ("b", 0, 1, "NextSong", "free", "Y", "s2"),
    ("b", 10080, 3, "NextSong", "free", "X", "s3"),
    ("b", 10095, 3, "NextSong", "free", "Y", "s2"),
    ("c", 5, 4, "NextSong", "free", "Z", "s1"),
    ("", 6, 5, "Home", "free", None, None),
]


@pytest.fixture(scope="module")
def small_log(spark):
    rows = []
    for i, (user, minute, session, page, level, artist, song) in enumerate(EVENTS):
        anonymous = user == ""
        rows.append(
            (
                artist, "Logged Out" if anonymous else "Logged In", None if anonymous else "N",
                None if anonymous else ("F" if user == "b" else "M"), i, None if anonymous else "L",
                200.0 if artist else None, level, None if anonymous else "Town, CA", "PUT", page,
                None if anonymous else 1_700_000_000_000, session, song, 200, MONDAY + 60_000 * minute,
                None if anonymous else AGENT, user,
            )
        )
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_hand_worked_features(small_log):
    got = {r.user_id: r for r in user_features(small_log, chart_size=1).collect()}
    assert sorted(got) == ["a", "b", "c"]
    want = {
        "a": dict(churn=1, n_sessions=2, n_events=4, tenure_hours=48.0, tenure_days=2.0, session_hours=1.5,
                  last_level="paid", n_top_artist=2, n_top_song=2, events_per_day=2.0, n_thumbs_up=1),
        "b": dict(churn=0, n_sessions=2, n_events=3, tenure_hours=168.25, tenure_days=7.01, session_hours=0.25,
                  last_level="free", n_top_artist=1, n_top_song=1, events_per_day=0.43, n_thumbs_up=0),
        "c": dict(churn=0, n_sessions=1, n_events=1, tenure_hours=0.0, tenure_days=0.0, session_hours=0.0,
                  last_level="free", n_top_artist=0, n_top_song=1, events_per_day=None, n_thumbs_up=0),
    }
    for user, expected in want.items():
        for column, value in expected.items():
            assert getattr(got[user], column) == value, (user, column)
    assert got["a"].os == "X11" and got["a"].state == "CA"


def test_parts_give_the_same_table(small_log):
    direct = sorted(map(tuple, user_features(small_log, 1).collect()))
    parts = features_from_parts(session_parts(small_log), artist_plays(small_log), song_rows(small_log), 1)
    assert list(parts.columns) == FEATURE_COLUMNS
    assert sorted(map(tuple, parts.collect())) == direct


def test_features_ignore_row_order_and_partitioning(spark, small_log):
    shuffled = small_log.repartition(5).orderBy("song")
    assert sorted(map(tuple, user_features(shuffled, 1).collect())) == sorted(map(tuple, user_features(small_log, 1).collect()))


def test_one_row_per_user_when_attributes_vary(spark, small_log):
    # Two levels at the same last time and a second agent for user a.
    extra = small_log.where("user_id = 'a' and page = 'Cancellation Confirmation'").selectExpr(
        *[c if c not in ("level", "user_agent") else
          ("'free' AS level" if c == "level" else "'Mozilla/5.0 (Macintosh; Intel)' AS user_agent") for c in small_log.columns]
    )
    got = user_features(small_log.unionByName(extra), 1).where("user_id = 'a'").collect()
    assert len(got) == 1 and got[0].last_level == "paid" and got[0].os == "X11"
