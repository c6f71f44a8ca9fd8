"""An incrementally refreshed feature table.

The store keeps, next to the 34-column feature table, three
chart-independent parts of it: per-session totals, per-user artist plays
and per-user weekly title counts. All part columns are sums, minima or
maxima, so a late delivery's new events are aggregated alone and their
rows are added to the parts; no stored part is read or moved for that. A
session, artist or title may then have several rows, whose values merge
when features are built. The features are rebuilt from the parts, not from
the events: for the touched users only when the charts did not move, for
every user when a chart changed (chart hits may then change for anyone).
Unchanged users' rows and buckets are left as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import signed_in
from churnwise.operators.features import (
    SESSION,
    artist_plays,
    charts_from_parts,
    features_from_parts,
    session_parts,
    song_rows,
)
from churnwise.schema import ACTION_PAGES, LOG_SCHEMA
from churnwise.sources import event_store, versioned_table
from churnwise.sources.event_store import merge_late_events
from churnwise.sources.features import read_features, upsert_features, write_features
from churnwise.sources.storage import table_exists
from churnwise.sources.tasks import enough_tasks

# The delivery that a row of a part comes from; the log is the first.
DELIVERY = "delivery"
LOG = "log"

# How the totals of a session merge.
_SESSION_MERGES = {
    "n_events": F.sum, "first_ts_ms": F.min, "last_ts_ms": F.max,
    **{name: F.sum for name in ACTION_PAGES},
    "churn": F.max, "latest": F.max, "profile": F.max,
}
PARTS = {"sessions": session_parts, "artists": artist_plays, "songs": song_rows}


def _read_part(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A part's rows of all deliveries, several for a key that more than one of them has."""
    columns = PARTS[name](spark.createDataFrame([], LOG_SCHEMA)).schema
    stored = T.StructType([*columns.fields, T.StructField(DELIVERY, T.StringType())])
    return versioned_table.read_rows(spark, f"{folder}/parts/{name}", stored).drop(DELIVERY)


def _merged_sessions(sessions: DataFrame) -> DataFrame:
    """One row for each session. Plays of artists and titles need no such step, as they are only added up."""
    return sessions.groupBy(*SESSION).agg(*[merge(c).alias(c) for c, merge in _SESSION_MERGES.items()])


def _charts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{folder}/charts/artists"), spark.read.parquet(f"{folder}/charts/songs")


def _write_charts(folder: str, charts: tuple[DataFrame, DataFrame]) -> None:
    """Replace the stored charts; the charts given must not read the stored ones."""
    artists, songs = charts
    artists.write.mode("overwrite").parquet(f"{folder}/charts/artists")
    songs.write.mode("overwrite").parquet(f"{folder}/charts/songs")


def create_feature_store(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Store the distinct events of ``log``, their parts, charts and features below ``folder``."""
    _set_ready(spark, folder, False)
    event_store.store_event_log(log, f"{folder}/events")
    events = event_store.read_event_store(spark, f"{folder}/events")
    with enough_tasks(events):
        for name, part_of in PARTS.items():
            rows = part_of(events).withColumn(DELIVERY, F.lit(LOG))
            versioned_table.replace_rows(rows, f"{folder}/parts/{name}", DELIVERY, placed=True)
        parts = {name: _read_part(spark, folder, name) for name in PARTS}
        _write_charts(folder, charts_from_parts(parts["artists"], parts["songs"]))
        users = features_from_parts(parts["sessions"], parts["artists"], parts["songs"], charts=_charts(spark, folder))
        write_features(users, f"{folder}/features")
    return read_features(spark, f"{folder}/features")


def _add_part(spark: SparkSession, folder: str, name: str, delivery: str) -> None:
    """Add a prepared delivery's rows to a part, unless they are there already."""
    path = f"{folder}/parts/{name}"
    if not any(stored.endswith(f"{DELIVERY}={delivery}") for stored in versioned_table.live_folders(spark, path)):
        rows = spark.read.parquet(f"{folder}/pending/{name}").withColumn(DELIVERY, F.lit(delivery))
        versioned_table.add_rows(rows, path, DELIVERY)


def _set_ready(spark: SparkSession, folder: str, ready: bool, delivery: str = "") -> None:
    state = spark.createDataFrame([(ready, delivery)], "ready boolean, delivery string")
    state.write.mode("overwrite").parquet(f"{folder}/pending/state")


def _waiting(spark: SparkSession, folder: str) -> str | None:
    """The prepared delivery that waits, if any. A state that was being replaced reads as none, which is safe:
    at those times either nothing or everything of the delivery is applied."""
    state = f"{folder}/pending/state"
    found = spark.read.parquet(state).where("ready").collect() if table_exists(spark, state) else []
    return found[0].delivery if found else None


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def refresh_feature_store(spark: SparkSession, delivery: DataFrame, folder: str) -> int:
    """Fold a late delivery into the store; returns the number of feature rows changed.

    Events already stored are ignored, so refreshing with the same delivery
    again changes nothing. A refresh may stop at any point: the delivery's
    effect is prepared aside and then applied in steps that each replace
    their own output, and the next refresh finishes what it finds prepared.
    """
    waiting = _waiting(spark, folder)
    changed = _apply_pending(spark, folder, waiting) if waiting else 0
    fresh = event_store.events_not_stored(spark, delivery, f"{folder}/events")
    if fresh.isEmpty():
        return changed
    fresh.write.mode("overwrite").parquet(f"{folder}/pending/events")
    for name, part_of in PARTS.items():
        part_of(fresh.drop(event_store.DAY)).write.mode("overwrite").parquet(f"{folder}/pending/{name}")
    delivery = uuid.uuid4().hex
    _set_ready(spark, folder, True, delivery)
    return changed + _apply_pending(spark, folder, delivery)


def _apply_pending(spark: SparkSession, folder: str, delivery: str) -> int:
    """Apply the prepared delivery; doing so again gives the same store."""
    fresh = spark.read.parquet(f"{folder}/pending/events")
    for name in PARTS:
        _add_part(spark, folder, name, delivery)
    merge_late_events(spark, fresh, f"{folder}/events")
    with enough_tasks(event_store.read_event_store(spark, f"{folder}/events")):
        parts = {name: _read_part(spark, folder, name) for name in PARTS}
        new_charts = [c.checkpoint(eager=True) for c in charts_from_parts(parts["artists"], parts["songs"])]
        moved = not all(table_exists(spark, f"{folder}/charts/{c}") for c in ("artists", "songs")) or not all(
            _same_rows(n, o) for n, o in zip(new_charts, _charts(spark, folder))
        )
        scope = parts
        if not moved:
            touched = fresh.where(signed_in()).select("user_id").distinct()
            scope = {name: part.join(touched, "user_id", "left_semi") for name, part in parts.items()}
        users = features_from_parts(_merged_sessions(scope["sessions"]), scope["artists"], scope["songs"], charts=tuple(new_charts))
        changed = upsert_features(spark, users, f"{folder}/features")
    if moved:
        # After the features: until then the old charts show that all users are due.
        _write_charts(folder, tuple(new_charts))
    _set_ready(spark, folder, False)
    return changed
