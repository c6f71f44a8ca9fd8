"""Hand-worked cases of the shared column expressions."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from churnwise.functions import (
    hash_bucket,
    is_play,
    iso_week,
    iso_year,
    os_of_agent,
    round_hours,
    signed_in,
    state_of_location,
    utc_date,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_os_token(spark):
    agents = ["  A   (X11; Linux", "curl/8", "A ();", "A (Müller_1;", None, "", "Mozilla/5.0 (Windows NT 10.0; Win64)"]
    assert one_column(spark, agents, os_of_agent) == ["X11", None, "", "Müller_1", None, None, "Windows"]


def test_os_splits_on_tabs_and_wide_spaces(spark):
    assert one_column(spark, ["a\tb-c", "a　(Mac"], os_of_agent) == ["bc", "Mac"]


def test_state(spark):
    places = ["Aa-Bb, NY-NJ-PA", "Winston-Salem", "X,", "Springfield,  IL ", None, "A, B, TX-OK"]
    assert one_column(spark, places, state_of_location) == ["NY", "Winston", "", "IL", None, "TX"]


def test_signed_in_and_play(spark):
    rows = spark.createDataFrame([("", "a"), (None, ""), (" ", None), ("7", "b")], "user_id string, artist string")
    got = rows.select(signed_in().alias("s"), is_play().alias("p")).collect()
    assert [(r.s, r.p) for r in got] == [(False, True), (False, False), (True, False), (True, True)]


def test_iso_calendar(spark):
    # 2024-12-30 is in ISO week 1 of 2025; 2025-12-29 in week 1 of 2026.
    ms = [
        int(datetime.datetime(2024, 12, 30, 12, tzinfo=datetime.timezone.utc).timestamp() * 1000),
        int(datetime.datetime(2025, 12, 29, 0, tzinfo=datetime.timezone.utc).timestamp() * 1000),
        int(datetime.datetime(2025, 11, 3, 23, 59, tzinfo=datetime.timezone.utc).timestamp() * 1000),
    ]
    df = spark.createDataFrame([(m,) for m in ms], "ts_ms long").select(utc_date("ts_ms").alias("d"))
    got = df.select("d", iso_year(F.col("d")).alias("y"), iso_week(F.col("d")).alias("w")).collect()
    assert [(r.d, r.y, r.w) for r in got] == [
        (datetime.date(2024, 12, 30), 2025, "01"),
        (datetime.date(2025, 12, 29), 2026, "01"),
        (datetime.date(2025, 11, 3), 2025, "45"),
    ]


def test_hours_round_half_up_through_float(spark):
    # 0.6 hours is 0.025 days on paper but 0.024999... in binary, so 0.02.
    ms = [int(0.6 * 3_600_000), 0, 605 * 36_000 // 10, 3_600_000 * 48]
    df = spark.createDataFrame([(m,) for m in ms], "ms long")
    hours = [r[0] for r in df.select(round_hours("ms")).collect()]
    days = [r[0] for r in df.select(F.round(round_hours("ms") / 24, 2)).collect()]
    assert hours[0] == 0.6 and days[0] == 0.02
    assert hours[1] == 0.0 and hours[3] == 48.0


def test_hash_bucket_is_md5_prefix(spark):
    import hashlib

    ids = ["777", " 12", "", "1804"]
    got = one_column(spark, ids, lambda c: hash_bucket(c, 41))
    want = [int(hashlib.md5(f"41:{i}".encode()).hexdigest()[:8], 16) % 10_000 for i in ids]
    assert got == want


def test_os_and_state_agree_with_plain_python_on_random_text(spark):
    import random
    import re

    rng = random.Random(7)
    # Letters of several scripts, digits, marks, punctuation and many kinds of white space.
    alphabet = list("aZ09_()/;.,-é森ü²") + ["́", " ", "\t", "\xa0", "　", " ", "\n", "\x1f", "\x85"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 14))) for _ in range(400)]

    def python_os(text):
        tokens = text.split()
        return re.sub(r"[^\w]", "", tokens[1]) if len(tokens) >= 2 else None

    def python_state(text):
        return text.split(",")[-1].split("-")[0].strip()

    got_os = one_column(spark, texts, os_of_agent)
    got_state = one_column(spark, texts, state_of_location)
    assert got_os == [python_os(t) for t in texts]
    assert got_state == [python_state(t) for t in texts]
