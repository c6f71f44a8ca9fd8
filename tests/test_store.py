"""Ingest, late merges and feature refreshes are idempotent and partition-local."""

from __future__ import annotations

import os
import pathlib
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.features import user_features
from churnwise.plans import feature_jobs, feature_store
from churnwise.schema import LOG_COLUMNS, LOG_SCHEMA
from churnwise.sources import event_store, ingest, table_store, tasks, versioned_table
from churnwise.sources.features import read_features, upsert_features, write_features
from churnwise.sources.log import read_table_log


def files_by_partition(path):
    out = {}
    for part in sorted(os.listdir(path)):
        full = os.path.join(path, part)
        if os.path.isdir(full):
            out[part] = {f: os.stat(os.path.join(full, f)).st_mtime_ns for f in os.listdir(full)}
    return out


def rows(df):
    """Rows as a sorted list; NaN is spelt out so that equal rows compare equal."""
    values = [tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()]
    return sorted(values, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def log(spark, sf001):
    return read_table_log(spark, sf001)


def test_ingest_quarantines_and_reruns_the_same(spark, tmp_path, log):
    # Made-up broken rows: no user id, no time, an unknown page, no page.
    base = dict(log.limit(1).collect()[0].asDict(), item_in_session=-1)
    broken = [dict(base, user_id=None), dict(base, ts_ms=None), dict(base, page="Jump"), dict(base, page=None)]
    source = log.unionByName(spark.createDataFrame([tuple(b[c] for c in LOG_COLUMNS) for b in broken], LOG_SCHEMA))
    store, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    ingest.ingest_log(source, store, quarantine)
    first = rows(ingest.read_ingested(spark, store))
    rejected = spark.read.parquet(quarantine)
    reasons = sorted(r.reject_reason for r in rejected.where("item_in_session = -1").collect())
    assert reasons == ["null_ts", "null_user_id", "unknown_page", "unknown_page"]
    assert rejected.where("item_in_session <> -1 AND user_id IS NOT NULL").count() == 0
    assert len(first) + rejected.count() == source.count()
    ingest.ingest_log(source, store, quarantine)
    assert rows(ingest.read_ingested(spark, store)) == first


def test_merge_adds_only_new_events_and_touches_only_their_days(spark, tmp_path, log):
    path = str(tmp_path / "store")
    dated = event_store.with_event_date(log)
    last_day = dated.agg(F.max("event_date")).first()[0]
    event_store.store_event_log(dated.where(F.col("event_date") < last_day).drop("event_date"), path)
    before = files_by_partition(path)
    delivery = dated.where(F.col("event_date") == last_day).drop("event_date")
    delivery = delivery.unionByName(delivery)
    added = event_store.merge_late_events(spark, delivery, path)
    assert added == delivery.distinct().count()
    after = files_by_partition(path)
    assert all(after[p] == files for p, files in before.items())
    assert event_store.merge_late_events(spark, delivery, path) == 0
    assert files_by_partition(path) == after
    assert rows(event_store.read_event_store(spark, path)) == rows(log.distinct())


def test_feature_upsert_replaces_only_changed_users(spark, tmp_path, log):
    path = str(tmp_path / "features")
    users = user_features(log)
    write_features(users, path)
    before = files_by_partition(path)
    changed_user = users.orderBy("user_id").first().user_id
    update = users.withColumn("n_errors", F.when(F.col("user_id") == changed_user, F.col("n_errors") + 1).otherwise(F.col("n_errors")))
    assert upsert_features(spark, update, path) == 1
    after = files_by_partition(path)
    assert sum(before[p] != after.get(p) for p in before) == 1
    assert upsert_features(spark, update, path) == 0
    assert rows(read_features(spark, path)) == rows(update)


def test_incremental_refresh_equals_a_full_rebuild(spark, tmp_path, sf001):
    from churnwise.plans import feature_store

    log = read_table_log(spark, sf001)
    late = read_table_log(spark, sf001, "late_listen_events")
    folder = str(tmp_path / "store")
    feature_store.create_feature_store(spark, log, folder)
    assert feature_store.refresh_feature_store(spark, late, folder) > 0
    want = user_features(log.unionByName(late).distinct())
    assert rows(read_features(spark, f"{folder}/features")) == rows(want)
    # The same delivery again finds no new event and changes nothing.
    before = files_by_partition(f"{folder}/features")
    assert feature_store.refresh_feature_store(spark, late, folder) == 0
    assert files_by_partition(f"{folder}/features") == before


def test_refresh_of_touched_users_only_when_charts_stay(spark, tmp_path, sf001):
    from churnwise.plans import feature_store

    log = read_table_log(spark, sf001)
    folder = str(tmp_path / "store")
    feature_store.create_feature_store(spark, log, folder)
    # A made-up late event: one extra 'Thumbs Up' for one user, which cannot move a chart.
    users = user_features(log).select("user_id")
    row = log.where("page = 'Thumbs Up'").join(users, "user_id", "left_semi").orderBy("user_id", "ts_ms").first().asDict()
    extra = spark.createDataFrame([tuple(dict(row, ts_ms=row["ts_ms"] + 1)[c] for c in LOG_COLUMNS)], LOG_SCHEMA)
    assert feature_store.refresh_feature_store(spark, extra, folder) == 1
    got = {r.user_id: r for r in read_features(spark, f"{folder}/features").collect()}
    want = {r.user_id: r for r in user_features(log.distinct().unionByName(extra)).collect()}
    assert got == want


def test_a_refresh_that_stops_is_finished_by_the_next(spark, tmp_path, sf001, monkeypatch):
    from churnwise.plans import feature_store

    log = read_table_log(spark, sf001)
    late = read_table_log(spark, sf001, "late_listen_events")
    want = rows(user_features(log.unionByName(late).distinct()))
    for step in ("merge_late_events", "upsert_features", "_write_charts", "_set_ready"):
        folder = str(tmp_path / step)
        feature_store.create_feature_store(spark, log, folder)
        with monkeypatch.context() as patch:

            def stop(*args, step=step):
                raise InterruptedError(step)

            patch.setattr(feature_store, step, stop)
            with pytest.raises(InterruptedError):
                feature_store.refresh_feature_store(spark, late, folder)
        feature_store.refresh_feature_store(spark, late, folder)
        assert rows(read_features(spark, f"{folder}/features")) == want


def test_features_of_a_log_without_complete_users(spark, tmp_path, sf001):
    users = user_features(read_table_log(spark, sf001).where("user_id = ''"))
    write_features(users, str(tmp_path / "features"))
    assert read_features(spark, str(tmp_path / "features")).count() == 0


class Stopped(Exception):
    """Stands for the end of a job in the middle of a write."""


@pytest.mark.parametrize("change", ["all users", "some users"])
def test_a_write_that_stops_half_way_loses_no_row(spark, sf001, tmp_path, monkeypatch, change):
    path = str(tmp_path / "features")
    users = user_features(read_table_log(spark, sf001)).checkpoint()
    write_features(users, path, buckets=4)
    changed = users.withColumn("n_events", F.col("n_events") + 1)
    if change == "some users":
        changed = changed.where("gender = 'F'")
    write = table_store._write

    def stop(df, path, partition, mode):
        # What was there is deleted, and only one of the new partitions has arrived.
        new = {f"_bucket={r[0]}" for r in df.select("_bucket").distinct().collect()}
        for part in pathlib.Path(path).glob("_bucket=*"):
            if mode == "static" or part.name in new:
                shutil.rmtree(part)
        write(df.where("_bucket = 0"), path, partition, "dynamic")
        raise Stopped

    monkeypatch.setattr(table_store, "_write", stop)
    with pytest.raises(Stopped):
        write_features(changed, path) if change == "all users" else upsert_features(spark, changed, path, buckets=4)
    monkeypatch.setattr(table_store, "_write", write)
    want = changed.union(users.join(changed, "user_id", "left_anti").select(users.columns))
    for _ in range(2):  # it is finished once
        assert sorted(read_features(spark, path).collect(), key=str) == sorted(want.collect(), key=str)
        monkeypatch.setattr(table_store, "_write", stop)


def test_events_that_differ_only_in_which_field_is_missing_are_told_apart(spark, tmp_path):
    # Events made up for this test: the same text stands in one of two fields, the other is NULL.
    base = {"auth": "Logged In", "item_in_session": 1, "level": "paid", "method": "PUT", "page": "Home",
            "session_id": 7, "status": 200, "ts_ms": 1_762_200_000_000, "user_id": "5"}
    rows = [base | {"artist": "x"}, base | {"song": "x"}, base | {"artist": "x", "song": ""}]
    events = spark.createDataFrame([[r.get(c) for c in LOG_SCHEMA.names] for r in rows], nullable_log_schema())
    digests = event_store.with_digest(events).select("_digest0", "_digest1").distinct()
    assert digests.count() == 3
    path = str(tmp_path / "events")
    event_store.store_event_log(events.where("artist = 'x' AND song IS NULL"), path)
    assert event_store.merge_late_events(spark, events.unionByName(events), path) == 2
    assert event_store.merge_late_events(spark, events, path) == 0
    assert event_store.read_event_store(spark, path).count() == 3


def nullable_log_schema():
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in LOG_SCHEMA.fields])


def test_larger_logs_are_shuffled_in_more_tasks(spark, sf001, tmp_path, monkeypatch):
    log = read_table_log(spark, sf001)
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    wanted, before = tasks.tasks_for(log), spark.conf.get(tasks.PARTITIONS)
    assert wanted == -(-log.count() // 50) > int(before)
    with tasks.enough_tasks(log):
        assert spark.conf.get(tasks.PARTITIONS) == str(wanted)
    assert spark.conf.get(tasks.PARTITIONS) == before
    event_store.store_event_log(log, str(tmp_path / "events"))
    assert rows(event_store.read_event_store(spark, str(tmp_path / "events"))) == rows(log.distinct())


def test_a_delivery_adds_to_the_stored_parts_without_rewriting_them(spark, sf001, tmp_path):
    folder = str(tmp_path / "store")
    feature_store.create_feature_store(spark, read_table_log(spark, sf001), folder)
    parts = {name: versioned_table.live_folders(spark, f"{folder}/parts/{name}") for name in feature_store.PARTS}
    feature_store.refresh_feature_store(spark, read_table_log(spark, sf001, "late_listen_events"), folder)
    for name, stored in parts.items():
        now = versioned_table.live_folders(spark, f"{folder}/parts/{name}")
        assert now[: len(stored)] == stored and len(now) == len(stored) + 1


def test_features_of_larger_logs_are_built_in_more_tasks(spark, sf001, tmp_path, monkeypatch):
    log, used = read_table_log(spark, sf001), []

    def write(users, path):
        used.append(int(spark.conf.get(tasks.PARTITIONS)))
        write_features(users, path)

    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(feature_jobs, "write_features", write)
    built = feature_jobs.build_feature_table(spark, f"{sf001}/listen_events.parquet", str(tmp_path / "features"))
    assert used == [tasks.tasks_for(log)]
    assert rows(built) == rows(user_features(log))
