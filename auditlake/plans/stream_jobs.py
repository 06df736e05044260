"""Streaming jobs run to completion over the current feed (``availableNow``).

Each job starts its query with a checkpoint under a fresh work folder,
processes everything available, and returns the table its sink maintains.
The same functions in :mod:`auditlake.streaming.jobs` run continuously when
given a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import ingest
from auditlake.plans.workspace import Tables, work_dir
from auditlake.sources import tables
from auditlake.streaming import jobs


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a fresh log; returns the log once the feed is consumed."""
    root = work_dir(spark, "ingest-stream")
    source = Tables(spark, data_dir).feed_glob()
    jobs.run_to_end(jobs.ingest_stream(spark, source, root, os.path.join(root, "_checkpoint")))
    return ingest.read_log(spark, root)


def ingest_trigger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered JSON envelopes into a fresh log; returns the log once all are consumed."""
    root = work_dir(spark, "ingest-triggers")
    envelopes = tables.read_trigger_events(spark, Tables(spark, data_dir).stream_source("trigger_events"), streaming=True)
    jobs.run_to_end(jobs.ingest_changes(tables.envelope_records(envelopes, "body"), root, os.path.join(root, "_checkpoint")))
    return ingest.read_log(spark, root)


def stream_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running log rows per day partition, as maintained by the stream."""
    root = work_dir(spark, "partition-counts")
    out = os.path.join(root, "counts")
    source = Tables(spark, data_dir).feed_glob()
    jobs.run_to_end(jobs.partition_counts_stream(spark, source, out, os.path.join(root, "_checkpoint")))
    return jobs.read_latest(spark, out, ["year", "month", "day"],
                            "year string, month string, day string, row_count long")


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery batches with rejects and their reject counts, as maintained by the stream."""
    root = work_dir(spark, "reject-monitor")
    out = os.path.join(root, "alerts")
    source = Tables(spark, data_dir).feed_glob()
    jobs.run_to_end(jobs.reject_monitor_stream(spark, source, out, os.path.join(root, "_checkpoint")))
    return jobs.read_latest(spark, out, ["batch_id"], "batch_id long, errors long")


def stream_live_usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live calls and tokens per model over current call versions."""
    root = work_dir(spark, "live-usage")
    out = os.path.join(root, "totals")
    source = Tables(spark, data_dir).feed_glob()
    jobs.run_to_end(jobs.live_usage_stream(spark, source, out, os.path.join(root, "_checkpoint")))
    latest = jobs.read_latest(spark, out, ["model"], "model string, calls long, total_tokens long")
    return latest.where(F.col("calls") > 0)


def stream_item_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the keyed call table that expired or were removed, as logged by the stream that keeps the live ones."""
    root = work_dir(spark, "item-expiry")
    source = Tables(spark, data_dir).feed_glob()
    jobs.run_to_end(jobs.item_expiry_stream(spark, source, root, os.path.join(root, "_checkpoint")))
    return jobs.read_gone_items(spark, root)
