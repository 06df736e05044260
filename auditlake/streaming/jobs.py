"""Streaming ingest and running aggregates over the change feed.

All jobs read the feed with ``readStream`` and a declared schema and keep
their progress in a checkpoint, so they can be stopped and restarted at any
point. Records may arrive in any order and more than once. The ingest asks a
ledger of written ``seq``s, and the running aggregates keep every ``seq`` in their state.

Sinks are idempotent. Each micro-batch writes into its own ``run`` (ingest)
or ``batch`` (aggregates) partition with dynamic partition overwrite, so a
micro-batch that runs again after a failure replaces its own output instead
of adding to it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from auditlake.functions import text
from auditlake.operators import feed, ingest, lifecycle
from auditlake.sources import schemas as S

BATCH_COLUMN = "batch"


def run_to_end(query) -> None:
    """Wait for a query started with ``availableNow`` to finish, then release it."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(S.CHANGE_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop re-delivered records (same ``seq``), however late they or their first copies arrive.

    Every ``seq`` stays in the state. A bound by arrival time would drop first deliveries of a slow shard or a backfill.
    """
    return stream.dropDuplicates(["seq"])


def _start(query_df: DataFrame, checkpoint: str, sink, mode: str = "append",
           trigger: dict | None = None, name: str | None = None):
    writer = query_df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _replace_partitions(df: DataFrame, folder: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(folder)


def checkpoint_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave to a checkpoint when a query first used it."""
    return json.loads(spark.read.text(os.path.join(checkpoint, "metadata")).first().value)["id"]


def ingest_stream(spark: SparkSession, source: str, root: str, checkpoint: str, run_name: str = "stream",
                  fallback_date: str = ingest.DEFAULT_FALLBACK_DATE, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None, fmt: str = "parquet"):
    """Start the streaming ingest of the feed's Parquet files under ``source``; see ``ingest_changes``."""
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    return ingest_changes(stream, root, checkpoint, run_name, fallback_date, trigger, fmt)


def ingest_changes(stream: DataFrame, root: str, checkpoint: str, run_name: str = "stream",
                   fallback_date: str = ingest.DEFAULT_FALLBACK_DATE, trigger: dict | None = None, fmt: str = "parquet"):
    """Start the streaming ingest of change records into ``root``; returns the query.

    Each micro-batch applies the batch rules to its records and writes its log
    rows and rejects into ``run=<run_name>-<checkpoint id>-<batch id>`` partitions,
    unless another batch has written them, plus one row of counts under
    ``root/stats``. A query that starts with a new checkpoint therefore adds to
    the rows of earlier ones. The default trigger processes what is available
    and stops; pass ``{"processingTime": "60 seconds"}`` to run continuously.
    """
    spark, names = stream.sparkSession, []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not names:
            names.append(checkpoint_name(spark, checkpoint))
        run = f"{run_name}-{names[0]}-{batch_id}"
        batch.persist()
        try:
            if batch.isEmpty():
                # A micro-batch without rows has nothing to write.
                stats = ingest.IngestStats(0, 0)
            else:
                stats = ingest.ingest_new(batch, root, run, fallback_date, fmt)
            counts = spark.createDataFrame(
                [(int(batch_id), stats.processed, stats.errors)],
                "batch_id long, processed long, errors long",
            ).withColumn("run", F.lit(run))
            _replace_partitions(counts, os.path.join(root, "stats"), "run")
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, write_batch, trigger=trigger, name=None)


def _keyed_updates_sink(spark: SparkSession, folder: str):
    """foreachBatch sink that stores each micro-batch's updated rows in its own partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _replace_partitions(batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id))), folder, BATCH_COLUMN)

    return write


def read_latest(spark: SparkSession, folder: str, keys: list[str], schema: str) -> DataFrame:
    """Current value per key of a keyed-updates folder: the row of the latest micro-batch."""
    if not ingest._exists(spark, folder):
        return spark.createDataFrame([], schema)
    updates = spark.read.schema(f"{schema}, {BATCH_COLUMN} long").parquet(folder)
    value_cols = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    best = F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("_v")
    return updates.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def partition_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            fallback_date: str = ingest.DEFAULT_FALLBACK_DATE,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Running number of log rows per day partition, updated every micro-batch."""
    stream = deduplicated(read_feed_stream(spark, source, max_files_per_trigger))
    valid, _ = feed.split_valid(feed.keep_upserts(stream))
    dated = feed.with_partition_columns(valid, feed.attribute_text("startTime"), fallback_date)
    counts = dated.groupBy(*S.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
    return _start(counts, checkpoint, _keyed_updates_sink(spark, out), mode="update", trigger=trigger)


def reject_monitor_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Delivery batches that produced rejects, with their running reject count."""
    stream = deduplicated(read_feed_stream(spark, source, max_files_per_trigger))
    _, invalid = feed.split_valid(feed.keep_upserts(stream))
    counts = invalid.groupBy("batch_id").agg(F.count(F.lit(1)).alias("errors"))
    return _start(counts, checkpoint, _keyed_updates_sink(spark, out), mode="update", trigger=trigger)


_VERSION_STATE = "seq long, model string, total_tokens long"
_DELTA_SCHEMA = "model string, calls long, total_tokens long"


def _replace_versions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # Keeps the current version of one call key; emits -1/+1 deltas per model
    # when a record with a greater seq replaces it.
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    newest = rows.loc[rows["seq"].idxmax()]
    if state.exists:
        seq, model, tokens = state.get
        if int(newest["seq"]) <= seq:
            return
        out = [(model, -1, -int(tokens)), (newest["model"], 1, int(newest["total_tokens"]))]
    else:
        out = [(newest["model"], 1, int(newest["total_tokens"]))]
    state.update((int(newest["seq"]), newest["model"], int(newest["total_tokens"])))
    yield pd.DataFrame(out, columns=["model", "calls", "total_tokens"])


def live_usage_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Live calls and tokens per model, counting each call key by its current version.

    A keyed state per ``(id, start_time)`` holds the latest version; when a
    later ``MODIFY`` replaces it, the state emits a retraction of the old
    version and the new one, and a streaming aggregation sums these per model.
    """
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    valid, _ = feed.split_valid(feed.keep_upserts(stream))
    usage = F.coalesce(valid["new_image"]["usage"]["S"], F.lit(""))
    versions = valid.select(
        feed.attribute_text("id").alias("id"), feed.attribute_text("startTime").alias("start_time"),
        "seq", feed.attribute_text("model").alias("model"),
        text.token_count(usage, "total_tokens", True).alias("total_tokens"),
    )
    deltas = versions.groupBy("id", "start_time").applyInPandasWithState(
        _replace_versions, _DELTA_SCHEMA, _VERSION_STATE, "append", GroupStateTimeout.NoTimeout
    )
    totals = deltas.groupBy("model").agg(
        F.sum("calls").cast("long").alias("calls"), F.sum("total_tokens").cast("long").alias("total_tokens")
    )
    return _start(totals, checkpoint, _keyed_updates_sink(spark, out), mode="update", trigger=trigger)


_ITEM_SCHEMA = "id string, start_time string, ttl long, removed_at timestamp_ntz"
_CLOCK_SCHEMA = f"clock timestamp_ntz, {BATCH_COLUMN} long"


def _stored_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder) if ingest._exists(spark, folder) else spark.createDataFrame([], schema)


def _live_folder(root: str, batch_id: int) -> str:
    # Each micro-batch reads what the one before wrote, and replaces what that one read.
    return os.path.join(root, "live", str(batch_id % 2))


def _last_batch(spark: SparkSession, root: str, before: int | None = None):
    """The row ``(clock, batch)`` of the newest finished micro-batch, or None."""
    clocks = _stored_or_empty(spark, os.path.join(root, "clock"), _CLOCK_SCHEMA)
    return (clocks if before is None else clocks.where(F.col(BATCH_COLUMN) < before)).orderBy(F.desc(BATCH_COLUMN)).first()


def item_expiry_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Keep the live items of the keyed call table under ``root``, and log those that leave it.

    The clock is the latest arrival of any record so far. The stream's state
    has each key's newest item and event, so records may come late and more than once. Every
    micro-batch applies the keys that changed to the live items, then moves out
    all whose ``ttl`` the clock has reached, whether or not a record of theirs came.
    """
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    keyed = (F.coalesce(F.col("keys.id.S"), F.lit("")) != "") & F.col("keys.startTime.S").isNotNull()
    upsert = F.col("event_name").isin(*feed.UPSERT_EVENTS)
    # Records without a key share one group, as they move the clock too.
    newest = stream.groupBy(F.when(keyed, F.col("keys.id.S")).alias("id"), F.when(keyed, F.col("keys.startTime.S")).alias("start_time")).agg(
        F.max(F.when(upsert, F.struct("seq", feed.attribute_long("ttl").alias("ttl")))).alias("item"),
        F.max(F.struct("seq", F.when(~upsert, F.col("approx_arrival")).alias("removed_at"))).alias("event"),
        F.max("approx_arrival").alias("seen"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = _last_batch(spark, root, batch_id)
            times = [t for t in (batch.agg(F.max("seen")).first()[0], before and before.clock) if t]
            clock = max(times) if times else None
            live = _stored_or_empty(spark, _live_folder(root, before[BATCH_COLUMN]), _ITEM_SCHEMA) if before else spark.createDataFrame([], _ITEM_SCHEMA)
            changed = batch.where("id is not null").select("id", "start_time", "item.ttl", "event.removed_at")
            items = live.join(changed, ["id", "start_time"], "left_anti").unionByName(changed)
            alive = F.col("removed_at").isNull() & ~lifecycle.has_expired(F.col("ttl"), F.lit(clock).cast("timestamp_ntz"))
            _replace_partitions(items.where(~alive).withColumn(BATCH_COLUMN, F.lit(int(batch_id))), os.path.join(root, "left"), BATCH_COLUMN)
            items.where(alive).write.mode("overwrite").parquet(_live_folder(root, batch_id))
            done = spark.createDataFrame([(clock, int(batch_id))], _CLOCK_SCHEMA)
            _replace_partitions(done, os.path.join(root, "clock"), BATCH_COLUMN)
        finally:
            batch.unpersist()

    return _start(newest, checkpoint, apply, mode="update", trigger=trigger)


def read_live_items(spark: SparkSession, root: str) -> DataFrame:
    """``(id, start_time, ttl)`` of the items that are live after the newest micro-batch."""
    last = _last_batch(spark, root)
    live = _stored_or_empty(spark, _live_folder(root, last[BATCH_COLUMN]), _ITEM_SCHEMA) if last else spark.createDataFrame([], _ITEM_SCHEMA)
    return live.drop("removed_at")


def read_gone_items(spark: SparkSession, root: str) -> DataFrame:
    """Items that have left the live ones and not come back: whether their time has passed, and when they were removed."""
    last = _last_batch(spark, root)
    gone = read_latest(spark, os.path.join(root, "left"), ["id", "start_time"], _ITEM_SCHEMA)
    clock = F.lit(last and last.clock).cast("timestamp_ntz")
    return gone.join(read_live_items(spark, root), ["id", "start_time"], "left_anti").select(
        "id", "start_time", "ttl", lifecycle.has_expired(F.col("ttl"), clock).alias("expired"), "removed_at")
