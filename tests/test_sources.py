"""Readers and writers: JSON log round trip, feature table checks, command lines."""

from __future__ import annotations

import json

import pytest

from churnwise.plans import feature_jobs, model_jobs
from churnwise.schema import FEATURE_COLUMNS, RAW_LOG_FIELDS
from churnwise.sources.features import read_features
from churnwise.sources.log import read_log_json, read_table_log


def test_json_log_round_trip(spark, tmp_path, sf001):
    log = read_table_log(spark, sf001)
    rows = log.limit(200).collect()
    path = tmp_path / "log.json"
    with open(path, "w", encoding="utf-8") as out:
        for r in rows:
            record = {raw: r[name] for raw, name in RAW_LOG_FIELDS.items()}
            out.write(json.dumps(record, ensure_ascii=False) + "\n")
        # A line with a field of the wrong type: the declared schema keeps the row, with a NULL.
        out.write(json.dumps({"userId": "x", "ts": "not a number", "page": "Home"}) + "\n")
    back = read_log_json(spark, str(path))
    assert back.columns == log.columns
    got = back.collect()
    assert len(got) == len(rows) + 1
    assert sorted(map(repr, got[:-1])) == sorted(map(repr, rows))


def test_feature_table_schema_is_checked(spark, tmp_path):
    bad = spark.createDataFrame([("u", 1)], "user_id string, churn int")
    bad.write.parquet(str(tmp_path / "bad"))
    with pytest.raises(ValueError):
        read_features(spark, str(tmp_path / "bad"))


def test_command_lines_build_train_and_score(spark, tmp_path, sf01):
    features, model, scores = (str(tmp_path / n) for n in ("features", "model", "scores"))
    feature_jobs.main([f"{sf01}/listen_events.parquet", features])
    table = read_features(spark, features)
    assert table.columns == FEATURE_COLUMNS and table.count() > 0
    model_jobs.main(["train", features, model])
    model_jobs.main(["score", features, model, scores])
    scored = spark.read.parquet(scores)
    assert scored.count() == table.count()
    assert scored.columns == ["user_id", "churn", "decision", "churn_probability"]


def test_store_command_lines(spark, tmp_path, sf001):
    from churnwise.plans import store_jobs
    from churnwise.sources import event_store

    log, late = f"{sf001}/listen_events.parquet", f"{sf001}/late_listen_events.parquet"
    store, folder = str(tmp_path / "events"), str(tmp_path / "features")
    store_jobs.main(["store", log, store])
    store_jobs.main(["merge", store, late])
    merged = event_store.read_event_store(spark, store)
    union = spark.read.parquet(log).unionByName(spark.read.parquet(late)).distinct()
    assert merged.count() == union.count()
    store_jobs.main(["create-features", log, folder])
    store_jobs.main(["refresh-features", folder, late])
    assert read_features(spark, f"{folder}/features").count() > 0
    store_jobs.main(["ingest", log, str(tmp_path / "valid"), str(tmp_path / "quarantine")])
    assert spark.read.parquet(str(tmp_path / "valid")).count() + spark.read.parquet(str(tmp_path / "quarantine")).count() == spark.read.parquet(log).count()
