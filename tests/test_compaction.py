"""Merging a store's small files changes no row, under readers and after stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.schema import LOG_COLUMNS, LOG_SCHEMA
from churnwise.sources import event_store, versioned_table
from churnwise.sources.log import read_table_log


def rows(df):
    return sorted(tuple("NaN" if v != v else str(v) for v in r) for r in df.collect())


def by_day(report):
    return {r.event_date: (r.n_events, r.files_before, r.files_after) for r in report.collect()}


@pytest.fixture
def log(spark, sf001):
    # Made-up odd rows: an event without a time, one far in the past.
    log = read_table_log(spark, sf001)
    base = log.first().asDict()
    odd = [dict(base, ts_ms=None), dict(base, ts_ms=-5)]
    return log.unionByName(spark.createDataFrame([tuple(r[c] for c in LOG_COLUMNS) for r in odd], LOG_SCHEMA))


@pytest.fixture
def store(spark, tmp_path, log):
    """A store that five deliveries have left; each but the first repeats the one before."""
    path = str(tmp_path / "events")
    part = F.pmod(F.xxhash64("ts_ms", "user_id"), F.lit(5))
    for i in range(5):
        event_store.merge_late_events(spark, log.where(part.isin(i, i - 1)), path)
    return path


def test_each_day_ends_in_one_file_and_keeps_its_rows(spark, store, log):
    want = rows(log.distinct())
    assert rows(event_store.read_event_store(spark, store)) == want
    report = by_day(event_store.compact(spark, store))
    events = event_store.with_event_date(log.distinct()).groupBy("event_date").count()
    assert {d: n for d, (n, _, _) in report.items()} == {r[0]: r[1] for r in events.collect()}
    assert max(before for _, before, _ in report.values()) >= 5
    assert {after for _, _, after in report.values()} == {1}
    assert rows(event_store.read_event_store(spark, store)) == want
    folders = versioned_table.live_folders(spark, store)
    again = by_day(event_store.compact(spark, store))
    assert all(before == after == 1 for _, before, after in again.values())
    assert versioned_table.live_folders(spark, store) == folders


def test_large_days_keep_several_files(spark, store, log):
    want = rows(log.distinct())
    report = by_day(event_store.compact(spark, store, target_bytes=12_000))
    assert any(1 < after < before for _, before, after in report.values())
    assert all(1 <= after <= before for _, before, after in report.values())
    assert rows(event_store.read_event_store(spark, store)) == want
    folders = versioned_table.live_folders(spark, store)
    event_store.compact(spark, store, target_bytes=12_000)
    assert versioned_table.live_folders(spark, store) == folders


def test_readers_that_began_before_see_every_row_once(spark, store, log):
    reader = event_store.read_event_store(spark, store)
    event_store.compact(spark, store)
    extra = log.limit(1).withColumn("ts_ms", F.lit(7).cast("long"))
    assert event_store.merge_late_events(spark, extra, store) == 1
    assert rows(reader) == rows(log.distinct())
    assert event_store.read_event_store(spark, store).count() == log.distinct().count() + 1


def test_a_compaction_that_stops_changes_nothing(spark, store, log, monkeypatch):
    want, folders = rows(log.distinct()), versioned_table.live_folders(spark, store)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(versioned_table, "_publish", stop)
        with pytest.raises(InterruptedError):
            event_store.compact(spark, store)
    assert versioned_table.live_folders(spark, store) == folders
    assert rows(event_store.read_event_store(spark, store)) == want
    assert {after for _, _, after in by_day(event_store.compact(spark, store)).values()} == {1}
    assert rows(event_store.read_event_store(spark, store)) == want


def test_an_empty_store(spark, tmp_path, log):
    path = str(tmp_path / "events")
    assert event_store.compact(spark, path).count() == 0
    event_store.store_event_log(log.limit(0), path)
    assert event_store.compact(spark, path).count() == event_store.read_event_store(spark, path).count() == 0


def test_files_keep_a_users_events_together(spark, store):
    """Before and after compaction, so that neither files nor shuffles repeat what describes a user."""

    def runs_and_users():
        files = [f"{store}/{folder}" for folder in versioned_table.live_folders(spark, store)]
        stored = spark.read.parquet(*files).select("user_id", F.input_file_name().alias("file"))
        held = [(r.file, r.user_id) for r in stored.collect()]
        return sum(a != b for a, b in zip(held, [None, *held])), len(set(held))

    runs, users = runs_and_users()
    assert runs == users
    event_store.compact(spark, store)
    runs, users = runs_and_users()
    assert runs == users
