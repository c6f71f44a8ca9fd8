"""Streaming reports resume from their checkpoints and end equal to the batch reports."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnwise.operators import activity, features
from churnwise.plans import stream_jobs
from churnwise.schema import LOG_SCHEMA
from churnwise.sources.log import read_log, read_table_log
from churnwise.streaming import reports, sinks
from churnwise.streaming.sources import log_stream


def rows(df):
    """Rows as a sorted list; NaN is spelt out so that equal rows compare equal."""
    values = [tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()]
    return sorted(values, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def parts(spark, sf001):
    """The log cut in two deliveries; the second holds rows older than the first's."""
    log = read_table_log(spark, sf001).toPandas()
    cut = log["ts_ms"].quantile(0.6)
    late = log[log.ts_ms <= cut].sample(frac=0.2, random_state=3)
    first = log.drop(late.index)
    return log, first, late


def write(frame, path):
    schema = pa.schema([pa.field(f.name, pa.string() if f.dataType.simpleString() == "string" else
                                  (pa.float64() if f.dataType.simpleString() == "double" else pa.int64()))
                        for f in LOG_SCHEMA.fields])
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)


CASES = [
    (reports.stream_session_spans, activity.session_spans),
    (reports.stream_daily_active_users, activity.daily_active_users),
    (reports.stream_user_features, features.user_features),
]


@pytest.mark.parametrize("report,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_resume_and_match_batch(spark, tmp_path, parts, report, batch):
    log, first, late = parts
    source, state = tmp_path / "in", str(tmp_path / "state")
    source.mkdir()
    write(first, str(source / "a.parquet"))
    report(log_stream(spark, str(source)), state)
    write(late, str(source / "b.parquet"))
    result = report(log_stream(spark, str(source)), state)
    want = batch(read_log(spark, str(source)))
    assert rows(result.select(want.columns)) == rows(want)
    # Nothing new: a restart changes nothing.
    again = report(log_stream(spark, str(source)), state)
    assert rows(again.select(want.columns)) == rows(want)


def test_deduplicated_store_holds_each_event_once(spark, tmp_path, parts):
    log, first, late = parts
    source, state = tmp_path / "in", str(tmp_path / "state")
    source.mkdir()
    write(log, str(source / "a.parquet"))
    reports.stream_deduplicated_events(log_stream(spark, str(source)), state)
    write(late, str(source / "b.parquet"))
    result = reports.stream_deduplicated_events(log_stream(spark, str(source)), state)
    assert rows(result) == rows(read_log(spark, str(source)).distinct())


def test_feature_stream_updates_a_touched_user_when_charts_stay(spark, tmp_path, parts):
    log, first, late = parts
    source, state = tmp_path / "in", str(tmp_path / "state")
    source.mkdir()
    write(log, str(source / "a.parquet"))
    reports.stream_user_features(log_stream(spark, str(source)), state)
    # A made-up extra 'Thumbs Up' for one user, too small to move any chart.
    users = features.user_features(read_log(spark, str(source))).select("user_id")
    pick = read_log(spark, str(source)).where("page = 'Thumbs Up'").join(users, "user_id", "left_semi")
    extra = pick.orderBy("user_id", "ts_ms").limit(1).toPandas()
    extra["ts_ms"] = extra["ts_ms"] + 1
    write(extra, str(source / "b.parquet"))
    result = reports.stream_user_features(log_stream(spark, str(source)), state)
    want = features.user_features(read_log(spark, str(source)))
    assert rows(result) == rows(want)


def test_stream_command_line(spark, tmp_path, parts):
    from churnwise.plans import stream_jobs

    log, first, late = parts
    source, state = tmp_path / "in", str(tmp_path / "state")
    source.mkdir()
    write(first, str(source / "a.parquet"))
    stream_jobs.main(["cancellations", str(source), state])
    write(late, str(source / "b.parquet"))
    stream_jobs.main(["cancellations", str(source), state])
    got = reports.stream_cancellations(log_stream(spark, str(source)), state)
    want = read_log(spark, str(source)).where("user_id <> '' AND page = 'Cancellation Confirmation'")
    assert got.count() == want.select("user_id").distinct().count()
    assert got.agg({"cancel_events": "sum"}).first()[0] == want.count()


def test_a_log_without_cancellations_gives_an_empty_table(spark, tmp_path, parts):
    log = parts[0]
    source, state = tmp_path / "in", str(tmp_path / "state")
    source.mkdir()
    write(log[log.page != "Cancellation Confirmation"], str(source / "a.parquet"))
    result = reports.stream_cancellations(log_stream(spark, str(source)), state)
    assert result.count() == 0 and result.columns == ["user_id", "first_cancel_ts_ms", "cancel_events", "level"]


def test_files_taken_one_by_one_give_the_same_result(spark, tmp_path, parts):
    log, first, late = parts
    source, state = tmp_path / "in", str(tmp_path / "state")
    source.mkdir()
    write(first, str(source / "a.parquet"))
    write(late, str(source / "b.parquet"))
    result = reports.stream_session_spans(log_stream(spark, str(source), files_per_batch=1), state)
    assert rows(result) == rows(activity.session_spans(read_log(spark, str(source))))


def test_merged_batches_keep_reads_small(spark, tmp_path):
    """Ten batches that update the same keys: a read opens few rows, and the latest batch wins."""
    path = str(tmp_path / "updates")
    sink, schema = sinks.append_sink(path), spark.range(1).selectExpr("id AS k", "id AS v").schema
    for batch in range(10):
        sink(spark.range(40, numPartitions=1).selectExpr("id AS k", f"id + {batch} AS v"), batch)
        began = sinks.read_updates(spark, path, schema)
        sinks.merge_batches(spark, path, schema, ["k"])
        assert began.where("batch_id = " + str(batch)).count() == 40  # readers keep their files
        left = sinks.read_updates(spark, path, schema)
        assert left.count() <= 2 * 40 and left.agg({"batch_id": "max"}).first()[0] == batch
        assert sorted(map(tuple, sinks.latest_rows(left, ["k"]).collect())) == [(k, k + batch) for k in range(40)]
    # A made-up folder of a merge that stopped: it isn't read.
    (tmp_path / "updates.merged" / "000000000000-000000000099-stopped").mkdir()
    assert sinks.last_batch(spark, path) == 9 and sinks.read_updates(spark, path, schema).count() == left.count()


@pytest.mark.parametrize("job", [stream_jobs.stream_session_spans, stream_jobs.stream_deduplicated_events])
def test_tables_stored_as_folders_of_parts(spark, tmp_path, parts, job):
    """The log as a single file and as a folder of part files give the same result, a restart included."""
    log, first, late = parts
    file, folder = tmp_path / "file", tmp_path / "folder"
    file.mkdir()
    (folder / "listen_events.parquet").mkdir(parents=True)
    write(log, str(file / "listen_events.parquet"))
    write(late, str(file / "late_listen_events.parquet"))
    write(first, str(folder / "listen_events.parquet" / "part-0.parquet"))
    write(late, str(folder / "late_listen_events.parquet"))
    want = rows(job(spark, str(file)))
    assert rows(job(spark, str(folder)))
    write(late, str(folder / "listen_events.parquet" / "part-1.parquet"))
    assert rows(job(spark, str(folder))) == want
