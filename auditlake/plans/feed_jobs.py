"""Jobs over the change feed: decoding, extraction, validation, ingest and the keyed snapshot.

Extraction jobs work on the upsert records that carry an image, one row per
distinct ``seq``. They project the one attribute they read. The regex
extractions run first and then drop re-delivered copies, so that shuffle
carries a few short columns instead of the payload texts; the literal
decoders drop copies first, so each text goes to Python only once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import extract, feed, history, ingest, lifecycle, reports
from auditlake.plans.workspace import Tables, work_dir
from auditlake.sources import tables
from auditlake.sources.schemas import LOG_COLUMNS

FALLBACK_DATE = ingest.DEFAULT_FALLBACK_DATE
# 2026-04-20 00:00:00 UTC, the instant items are checked against for expiry.
EXPIRY_AS_OF = _dt.datetime(2026, 4, 20, tzinfo=_dt.timezone.utc)


def _upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.with_image(Tables(spark, data_dir).change_records())


def _items(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    items = feed.decode_items(_upserts(spark, data_dir))
    return items.select("seq", *columns)


def decode_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its image flattened into plain item columns."""
    return feed.decode_items(Tables(spark, data_dir).change_records())


def extract_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five token counts of each upsert record."""
    out = extract.extract_usage(_items(spark, data_dir, "usage")).drop("usage")
    return feed.one_per_seq(out)


def extract_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish reason and reply preview of each upsert record."""
    out = extract.extract_response(_items(spark, data_dir, "response")).drop("response")
    return feed.one_per_seq(out)


def extract_tool_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tool names and the tool flag of each upsert record."""
    out = extract.extract_tool_calls(_items(spark, data_dir, "response")).drop("response")
    return feed.one_per_seq(out).select("seq", "tool_names", "has_tool_calls")


def extract_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count and last user text of each upsert record."""
    once = feed.one_per_seq(_items(spark, data_dir, "messages"))
    return extract.extract_messages(once).drop("messages")


def extract_client_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device id, session id and first forwarded address of each upsert record."""
    once = feed.one_per_seq(_items(spark, data_dir, "metadata"))
    return extract.extract_client_ids(once).drop("metadata")


def model_parameter_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token limit, streaming, temperature and extended thinking of each request."""
    once = feed.one_per_seq(_items(spark, data_dir, "model_parameters"))
    return extract.extract_model_parameters(once).drop("model_parameters")


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upsert record (valid or not) as the 23 typed columns of a log row."""
    once = feed.one_per_seq(_upserts(spark, data_dir))
    return extract.normalize(feed.decode_items(once), keep=("seq",))


def partition_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day partition of each upsert record, from its own start time."""
    items = _items(spark, data_dir, "start_time")
    dated = feed.with_partition_columns(items, F.col("start_time"), FALLBACK_DATE)
    return feed.one_per_seq(dated.drop("start_time"))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records that fail validation, with the error and their key attributes."""
    return ingest.reject_rows(Tables(spark, data_dir).change_records(), FALLBACK_DATE)


def feed_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed, rejected and skipped records per delivery batch."""
    return ingest.feed_ingest_stats(Tables(spark, data_dir).change_records())


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery batches that arrived more than once, with their extra rows."""
    return ingest.duplicate_deliveries(Tables(spark, data_dir).change_records())


def partitions_touched_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log day partitions touched by the records of each arrival day."""
    return ingest.partitions_touched_by_arrival(Tables(spark, data_dir).change_records(), FALLBACK_DATE)


def ingest_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed into a fresh log; returns the written log."""
    root = work_dir(spark, "ingest-batch")
    ingest.ingest_batch(Tables(spark, data_dir).change_records(), root, FALLBACK_DATE)
    return ingest.read_log(spark, root)


def ingest_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Ingest the JSON envelopes under ``path`` into a fresh log; returns the written log."""
    root = work_dir(spark, "ingest-envelopes")
    ingest.ingest_batch(tables.read_change_feed(spark, path), root, FALLBACK_DATE)
    return ingest.read_log(spark, root)


def ingest_feed_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed one arrival day at a time, as a daily schedule would.

    Runs every arrival day in ascending order, then repeats the first day
    (which must add nothing), and finally shows recovery: an attempt for the
    last day that stops before recording its work, followed by the full run.
    Returns the log after all runs.
    """
    changes = ingest.file_by_arrival(Tables(spark, data_dir).change_records(), work_dir(spark, "arrivals"))
    root = work_dir(spark, "ingest-incremental")
    days = ingest.arrival_days(changes)
    for day in days[:-1]:
        ingest.ingest_arrival_day(changes, root, day, FALLBACK_DATE)
    if days:
        ingest.ingest_arrival_day(changes, root, days[0], FALLBACK_DATE)
        ingest.ingest_arrival_day(changes, root, days[-1], FALLBACK_DATE, commit=False)
        ingest.ingest_arrival_day(changes, root, days[-1], FALLBACK_DATE)
    return ingest.read_log(spark, root)


def merge_items_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed call table as it stands after the whole feed."""
    return lifecycle.merge_snapshot(Tables(spark, data_dir).change_records())


def item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every item of the keyed call table, with the time it held."""
    root = work_dir(spark, "item-history")
    history.extend_history(Tables(spark, data_dir).change_records(), root)
    return history.read_history(spark, root)


def team_spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend of the current calls per team, with the team budget."""
    t = Tables(spark, data_dir)
    return reports.team_spend_by_month(t.change_records(), t.device_teams(), t.teams())


def expire_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot items still alive at 2026-04-20 00:00 UTC."""
    return lifecycle.expire_items(merge_items_snapshot(spark, data_dir), EXPIRY_AS_OF)


def items_expiring_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current items per UTC expiry day."""
    return lifecycle.items_expiring_by_day(merge_items_snapshot(spark, data_dir))


def feed_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log rows of the feed without writing them (26 columns)."""
    return ingest.log_rows(Tables(spark, data_dir).change_records(), FALLBACK_DATE).select(*LOG_COLUMNS)


