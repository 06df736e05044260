"""Lifecycle of calls and stored data: keyed snapshot, expiry, retention, migration.

* The keyed call table is rebuilt from the feed as a snapshot: events of a key
  apply in ``seq`` order, the last one wins, and a ``REMOVE`` deletes. The
  merge is an aggregation (last event by ``seq``), so it is map-side combined
  and a snapshot can be merged with later changes incrementally.
* Retention is a split of stored partitions by age; nothing is deleted.
* The log of the earlier writer is migrated to a table where each row sits in
  its own day and exact repeats are removed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import dates
from auditlake.operators import feed, rows
from auditlake.operators.sizing import ROWS_PER_FILE, file_of_day
from auditlake.sources.schemas import LOG_COLUMNS, PARTITION_COLUMNS

SNAPSHOT_COLUMNS = ["id", "start_time", "end_time", "call_type", "model", "ttl", "last_seq", "last_event"]

# Retention age in days by kind of stored data.
RETENTION_DAYS = {"logs": 90, "rejects": 180, "results": 7}

_DAY_SECONDS = 86_400
# Day numbers (since 1970-01-01) of 0001-01-01 and 9999-12-31, the date range.
_MIN_DAY, _MAX_DAY = -719_162, 2_932_896


def change_events(changes: DataFrame, *extra: Column) -> DataFrame:
    """Feed rows as keyed events: key from the ``keys`` column, values from the image.

    Rows whose key id is '' (or NULL) or whose key start time is absent are
    ignored. ``extra`` columns (named expressions over the feed row) are
    added after the standard ones.
    """
    key_id = F.coalesce(F.col("keys.id.S"), F.lit(""))
    key_start = F.col("keys.startTime.S")
    return changes.where((key_id != "") & key_start.isNotNull()).select(
        key_id.alias("id"), key_start.alias("start_time"),
        F.col("seq").alias("last_seq"), F.col("event_name").alias("last_event"),
        feed.attribute_text("endTime").alias("end_time"),
        feed.attribute_text("call_type").alias("call_type"),
        feed.attribute_text("model").alias("model"),
        feed.attribute_long("ttl").alias("ttl"),
        *extra,
    )


def merge_snapshot(changes: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """The keyed table after applying ``changes`` (feed rows) on top of ``snapshot``.

    Per key, the event with the greatest ``seq`` wins (a repeated ``seq`` is a
    copy and applies once); a key whose last event is not an upsert has no row.
    Merging a feed in two parts, split at any ``seq``, gives the same table as
    merging it whole.
    """
    events = change_events(changes)
    if snapshot is not None:
        events = snapshot.select(*events.columns).unionByName(events)
    last = rows.latest_versions(events, keys=("id", "start_time"), order=("last_seq",),
                                cols=SNAPSHOT_COLUMNS)
    return last.where(F.col("last_event").isin(*feed.UPSERT_EVENTS)).select(*SNAPSHOT_COLUMNS)


def epoch_seconds(instant: _dt.datetime) -> int:
    """Unix seconds of an instant; a naive datetime is taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    return int(instant.timestamp())


def expire_items(snapshot: DataFrame, as_of: _dt.datetime | int) -> DataFrame:
    """Items still alive at ``as_of``: no ``ttl``, or a ``ttl`` after it."""
    cutoff = as_of if isinstance(as_of, int) else epoch_seconds(as_of)
    return snapshot.where(F.col("ttl").isNull() | (F.col("ttl") > F.lit(cutoff)))


def has_expired(ttl: Column, clock: Column) -> Column:
    """Whether ``clock``, a UTC time without a zone, has reached ``ttl`` in Unix seconds; false without either."""
    return F.coalesce(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), clock) >= ttl, F.lit(False))


def ttl_date(ttl: Column) -> Column:
    """UTC calendar date of a Unix-seconds instant, independent of the session zone."""
    day = ((ttl - F.pmod(ttl, F.lit(_DAY_SECONDS))) / _DAY_SECONDS).cast("long")
    return F.when(day.between(_MIN_DAY, _MAX_DAY), F.date_from_unix_date(day.cast("int")))


def items_expiring_by_day(snapshot: DataFrame) -> DataFrame:
    with_ttl = snapshot.where(F.col("ttl").isNotNull())
    return with_ttl.groupBy(ttl_date(F.col("ttl")).alias("expiry_date")).agg(F.count(F.lit(1)).alias("items"))


def partition_ages(df: DataFrame, kind: str, as_of: str) -> DataFrame:
    """Stored rows per day partition with the partition's age and retention verdict."""
    counted = df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
    day = dates.date_of_parts(F.col("year"), F.col("month"), F.col("day"))
    age = F.datediff(F.lit(as_of).cast("date"), day)
    limit = RETENTION_DAYS[kind]
    return counted.select(
        F.lit(kind).alias("kind"), *PARTITION_COLUMNS, "row_count",
        age.cast("int").alias("age_days"),
        F.coalesce(age >= limit, F.lit(False)).alias("expired"),
    )


def result_ages(results: DataFrame, as_of: str) -> DataFrame:
    """Adds ``age_days`` and ``expired`` to rows that carry the ``export_date`` of a stored search result."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("export_date"))
    return results.withColumn("age_days", age).withColumn("expired", age >= RETENTION_DAYS["results"])


def apply_retention(df: DataFrame, kind: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    """``(kept, expired)`` rows by the age of their day partition; deletes nothing."""
    day = dates.date_of_parts(F.col("year"), F.col("month"), F.col("day"))
    expired = F.coalesce(F.datediff(F.lit(as_of).cast("date"), day) >= RETENTION_DAYS[kind], F.lit(False))
    flagged = df.withColumn("_expired", expired)
    return (flagged.where(~F.col("_expired")).drop("_expired"),
            flagged.where(F.col("_expired")).drop("_expired"))


def refile_by_start_day(log: DataFrame) -> DataFrame:
    """Move each row to the day of its start time; rows without a valid date stay."""
    parsed = dates.date_prefix(F.col("start_time"))
    out = log
    for part, fmt in zip(PARTITION_COLUMNS, ("yyyy", "MM", "dd")):
        out = out.withColumn(part, F.when(parsed.isNotNull(), F.date_format(parsed, fmt)).otherwise(F.col(part)))
    return out


def migrate_legacy_log(log: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The legacy log with every row in its own day and exact repeats removed.

    Rows are hash-partitioned by day and a file number derived from the row's
    fingerprint, so a busy day is spread over several tasks, other days become
    one file each, and the deduplication needs no second shuffle.
    """
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    refiled = refile_by_start_day(log.select(*LOG_COLUMNS))
    fp = rows.fingerprint(refiled, LOG_COLUMNS)
    filed = refiled.withColumn("_file", file_of_day(refiled, PARTITION_COLUMNS, fp["h1"], rows_per_file))
    spread = filed.repartition(n, *PARTITION_COLUMNS, "_file")
    return spread.dropDuplicates([*PARTITION_COLUMNS, "_file", *LOG_COLUMNS]).select(*LOG_COLUMNS)
