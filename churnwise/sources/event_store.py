"""The stored event log: distinct events partitioned by UTC day.

``store_event_log`` writes a log once; ``merge_late_events`` adds the events of
a late delivery that the store does not hold yet, without moving stored ones.
Merging the same delivery again finds nothing new and writes nothing. Many
deliveries leave many small files; ``compact`` merges them while readers keep
using the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import utc_date
from churnwise.schema import LOG_COLUMNS, LOG_SCHEMA
from churnwise.sources import versioned_table
from churnwise.sources.storage import shared_root
from churnwise.sources.tasks import PARTITIONS, enough_tasks

DAY = "event_date"
STORE_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField(DAY, T.DateType())])
TARGET_BYTES = 128 * 1024 * 1024
# Order of events in a file: what describes a user is repeated from row to row.
FILE_ORDER = ("user_id", "session_id", "item_in_session")
# Slices over which a day's events are spread at least when a log is stored.
DAY_SLICES = 8


def with_event_date(log: DataFrame) -> DataFrame:
    """Add the UTC date of each event, the store's partition column."""
    return log.withColumn(DAY, utc_date("ts_ms"))


def store_exists(spark: SparkSession, path: str) -> bool:
    """True once a log has been stored at ``path`` in full."""
    return versioned_table.has_version(spark, path)


def store_event_log(log: DataFrame, path: str) -> None:
    """Replace the store at ``path`` with the distinct events of ``log``.

    Events are shuffled once: copies meet in a slice of their day, which is
    written where it lies. A session's events share a slice, as what describes
    the user is then repeated from row to row and takes little space.
    """
    with enough_tasks(log):
        slices = max(DAY_SLICES, int(log.sparkSession.conf.get(PARTITIONS)) // 16)
        of_session = F.pmod(F.xxhash64("user_id", "session_id"), F.lit(slices))
        sliced = with_event_date(log.select(LOG_COLUMNS)).withColumn("_slice", of_session)
        distinct = sliced.repartition(DAY, "_slice").distinct().drop("_slice")
        versioned_table.replace_rows(distinct, path, DAY, placed=True, order=FILE_ORDER)


def with_digest(events: DataFrame) -> DataFrame:
    """Add 128 bits that tell events apart by all their log columns, NULLs included."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in LOG_COLUMNS])
    return events.withColumns({f"_digest{i}": F.xxhash64(F.lit(i), nulls, *LOG_COLUMNS) for i in range(2)})


def read_event_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored events with the 18 log columns."""
    return versioned_table.read_rows(spark, path, STORE_SCHEMA).select(LOG_COLUMNS)


def events_not_stored(spark: SparkSession, delivery: DataFrame, path: str) -> DataFrame:
    """Distinct events of ``delivery``, with their day, that the store does not hold.

    Only days that the delivery has events of are read, and only digests of
    their events are shuffled. The result is checkpointed: it must not be recomputed once the store has changed, or
    the events just added would no longer count as new.
    """
    shared_root(spark)
    rows = with_event_date(delivery.select(LOG_COLUMNS)).distinct()
    days = [r[0] for r in rows.select(DAY).distinct().collect()]  # a few thousand at most
    touched = F.col(DAY).isin([d for d in days if d is not None])
    stored = versioned_table.read_rows(spark, path, STORE_SCHEMA)
    stored = stored.where(touched | F.col(DAY).isNull() if None in days else touched)
    digests = with_digest(stored).select("_digest0", "_digest1")
    fresh = with_digest(rows).join(digests, ["_digest0", "_digest1"], "left_anti")
    return fresh.select(rows.columns).checkpoint(eager=True)


def merge_late_events(spark: SparkSession, delivery: DataFrame, path: str) -> int:
    """Fold a late delivery into the store; returns the number of events added."""
    if not store_exists(spark, path):
        store_event_log(delivery, path)
        return read_event_store(spark, path).count()
    fresh = events_not_stored(spark, delivery, path)
    added = fresh.count()
    if added:
        versioned_table.add_rows(fresh, path, DAY, FILE_ORDER)
    return added


def compact(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge each day's small files; the rows stay the same, each once.

    Returns one row for each stored day: ``event_date``, ``n_events``, and the data
    files that a reader opened before and opens now (``files_before``,
    ``files_after``). A day below ``target_bytes`` has one file afterwards, larger
    days have files of that size up to twice as large. Readers that have begun
    keep their files. An empty store gives no row.
    """
    shared_root(spark)

    def files(name: str) -> DataFrame:
        found = versioned_table.partition_files(spark, path, STORE_SCHEMA, DAY)
        return found.select(DAY, F.col("n_rows").alias("n_events"), F.col("n_files").alias(name))

    before = files("files_before").checkpoint()
    versioned_table.merge_files(spark, path, STORE_SCHEMA, DAY, target_bytes, FILE_ORDER)
    after = files("files_after").withColumnRenamed(DAY, "_day").drop("n_events")
    return before.join(after, F.col(DAY).eqNullSafe(F.col("_day"))).drop("_day")


# Reference SQL (DuckDB dialect): the merged store holds each distinct event once.
MERGE_LATE_EVENTS_SQL = "SELECT DISTINCT * FROM (SELECT * FROM listen_events UNION ALL SELECT * FROM late_listen_events)"
