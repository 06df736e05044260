"""Ingest of the change feed into the day-partitioned audit log and rejects.

The batch job reads the feed, keeps upserts, validates them, extracts the log
columns and appends rows under ``logs/year=/month=/day=/run=<run>``; invalid
records go to ``errors/`` with the same layout. Writes replace only their own
``run`` partitions (dynamic partition overwrite), so running the same run
again writes the same log instead of doubling it, and a run that died midway
is repaired by running it again.

Plan per write: one shuffle. Rows are hash-partitioned by their day and a
file number derived from ``seq``; copies of a re-delivered record share both,
so the deduplication on ``seq`` runs inside that partitioning with no second
exchange. An ordinary day is written as one file, and a day holding a large
share of the feed as several. Extraction runs after the shuffle, on
deduplicated rows, whatever the layout of the input files.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.functions import dates
from auditlake.operators import extract, feed
from auditlake.operators.sizing import ROWS_PER_FILE, file_of_day
from auditlake.sources import tables
from auditlake.sources.schemas import LOG_COLUMNS, PARTITION_COLUMNS

DEFAULT_FALLBACK_DATE = "2026-05-01"
RUN_COLUMN = "run"
ARRIVAL_COLUMN = "arrival_day"


@dataclass(frozen=True)
class IngestStats:
    processed: int
    errors: int


def log_dir(root: str) -> str:
    return os.path.join(root, "logs")


def errors_dir(root: str) -> str:
    return os.path.join(root, "errors")


def log_rows(changes: DataFrame, fallback_date: str = DEFAULT_FALLBACK_DATE,
             rows_per_file: int = ROWS_PER_FILE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid upsert records as log rows (26 columns plus ``keep``), once per ``seq``."""
    n = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid, _ = feed.split_valid(feed.keep_upserts(changes))
    dated = feed.with_partition_columns(feed.numbered(valid), feed.attribute_text("startTime"), fallback_date)
    filed = dated.withColumn("_file", file_of_day(dated, PARTITION_COLUMNS, F.xxhash64("seq"), rows_per_file))
    spread = filed.repartition(n, *PARTITION_COLUMNS, "_file")
    once = feed.one_per_seq(spread, *PARTITION_COLUMNS, "_file")
    items = feed.decode_items(once, keep=tuple(dict.fromkeys(("seq", *keep, *PARTITION_COLUMNS))))
    out = extract.normalize(items, keep=tuple(dict.fromkeys(("seq", *keep, *PARTITION_COLUMNS))))
    return out.select(*keep, *LOG_COLUMNS)


def reject_rows(changes: DataFrame, fallback_date: str = DEFAULT_FALLBACK_DATE) -> DataFrame:
    """Invalid upsert records as rejects ``(seq, error, raw_record, year, month, day)``.

    Only the key attributes are read, so this pass scans a small part of the feed.
    """
    narrow = changes.select(
        "seq", "event_name",
        F.struct(*[F.col("new_image")[a].alias(a) for a in feed.REJECT_ATTRIBUTES]).alias("_img"),
        F.col("new_image").isNotNull().alias("_has_image"),
    ).select("seq", "event_name", F.when(F.col("_has_image"), F.col("_img")).alias("new_image"))
    _, invalid = feed.split_valid(feed.keep_upserts(narrow))
    return feed.one_per_seq(feed.to_rejects(feed.numbered(invalid), fallback_date))


def ingest_batch(changes: DataFrame, root: str, fallback_date: str = DEFAULT_FALLBACK_DATE,
                 run: str | None = None, fmt: str = "parquet", rows_per_file: int = ROWS_PER_FILE) -> IngestStats:
    """Write the log and rejects of ``changes`` under ``root``; return the counts.

    ``processed`` is the number of log rows written and ``errors`` the number
    of rejects; both are observed while writing, with no extra pass. A ``run``
    replaces what an earlier attempt of that name wrote; without a name, rows are only added.
    """
    run = run or uuid.uuid4().hex
    seen = Observation("ingest_log")
    rows = log_rows(changes, fallback_date, rows_per_file).withColumn(RUN_COLUMN, F.lit(run))
    rows = rows.observe(seen, F.count(F.lit(1)).alias("processed"))
    tables.write_audit_log(rows, log_dir(root), fmt=fmt, mode="overwrite",
                           extra_partitions=(RUN_COLUMN,))
    rejected = Observation("ingest_rejects")
    rejects = reject_rows(changes, fallback_date).withColumn(RUN_COLUMN, F.lit(run))
    rejects = rejects.observe(rejected, F.count(F.lit(1)).alias("errors"))
    tables.write_rejects(rejects, errors_dir(root), fmt=fmt, mode="overwrite",
                         extra_partitions=(RUN_COLUMN,))
    return IngestStats(int(seen.get.get("processed", 0)), int(rejected.get.get("errors", 0)))


def read_log(spark, root: str, fmt: str = "parquet") -> DataFrame:
    """The log written under ``root`` (all runs), 26 columns; empty when none yet."""
    path = log_dir(root)
    if not _exists(spark, path):
        return spark.createDataFrame([], tables.S.AUDIT_LOG)
    return tables.read_audit_log(spark, path, fmt=fmt)


def read_rejects(spark, root: str, fmt: str = "parquet") -> DataFrame:
    path = errors_dir(root)
    if not _exists(spark, path):
        return spark.createDataFrame([], tables.S.REJECT_LOG)
    return tables.read_reject_log(spark, path, fmt=fmt)


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def feed_ingest_stats(changes: DataFrame) -> DataFrame:
    """Per delivery batch: distinct records, and how many were processed, rejected, skipped."""
    flagged = changes.select(
        "batch_id", "seq",
        F.col("event_name").isin(*feed.UPSERT_EVENTS).alias("_upsert"),
        (F.col("new_image").isNotNull() & feed.is_valid()).alias("_valid"),
    ).dropDuplicates(["batch_id", "seq"])
    upsert = F.col("_upsert")
    return flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(upsert & F.col("_valid")).alias("processed"),
        F.count_if(upsert & ~F.col("_valid")).alias("errors"),
        F.count_if(~upsert).alias("skipped"),
    )


def duplicate_deliveries(changes: DataFrame) -> DataFrame:
    """Delivery batches in which some record arrived more than once."""
    per_seq = changes.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("n"))
    agg = per_seq.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").cast("long").alias("row_count")
    )
    out = agg.withColumn("extra_rows", F.col("row_count") - F.col("records"))
    return out.where(F.col("extra_rows") > 0)


def partitions_touched_by_arrival(changes: DataFrame,
                                  fallback_date: str = DEFAULT_FALLBACK_DATE) -> DataFrame:
    """Per arrival day: which log day partitions its valid upsert records land in."""
    valid, _ = feed.split_valid(feed.keep_upserts(changes.select(
        "seq", "event_name", "approx_arrival",
        F.struct(*[F.col("new_image")[a].alias(a) for a in ("id", "startTime")]).alias("_img"),
        F.col("new_image").isNotNull().alias("_has"),
    ).select("seq", "event_name", "approx_arrival", F.when(F.col("_has"), F.col("_img")).alias("new_image"))))
    dated = feed.with_partition_columns(valid, feed.attribute_text("startTime"), fallback_date)
    once = dated.select(F.to_date("approx_arrival").alias("arrival_date"), "seq", *PARTITION_COLUMNS)
    once = once.dropDuplicates(["seq"])
    return once.groupBy("arrival_date", *PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("records"))


# Incremental ingest --------------------------------------------------------

# Seqs already written, as text, by a day that all copies of a record share and the run that wrote them.
LEDGER_SCHEMA = "seq string, day string, run string"


def ledger_dir(root: str) -> str:
    return os.path.join(root, "_ingested")


def _arrival_date() -> Column:
    return F.coalesce(F.date_format(F.to_date("approx_arrival"), "yyyy-MM-dd"), F.lit("unknown"))


def _shared_day(changes: DataFrame) -> Column:
    """The day a record arrived on or, where the feed doesn't tell that, the day its call started on."""
    if "approx_arrival" in changes.columns:
        return _arrival_date()
    return F.coalesce(dates.day_text(feed.attribute_text("startTime")), F.lit("unknown"))


def read_ledger(spark, root: str) -> DataFrame:
    """The seqs that committed runs have written; empty when there are none."""
    if not _exists(spark, ledger_dir(root)):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir(root))


def file_by_arrival(changes: DataFrame, path: str) -> DataFrame:
    """``changes`` written to a folder for each arrival day, with that day as ``arrival_day``, so that a day's ingest reads no other.

    Takes one pass over the feed, without a shuffle.
    """
    changes.withColumn(ARRIVAL_COLUMN, _arrival_date()).write.partitionBy(ARRIVAL_COLUMN).parquet(path)
    schema = T.StructType([*changes.schema, T.StructField(ARRIVAL_COLUMN, T.StringType())])
    return changes.sparkSession.read.schema(schema).parquet(path)


def arrival_days(changes: DataFrame) -> list[str]:
    """Arrival days present in the feed, ascending (one value per day)."""
    return sorted(r.d for r in changes.select(_arrival_date().alias("d")).distinct().collect() if r.d != "unknown")


def ingest_new(changes: DataFrame, root: str, run: str, fallback_date: str = DEFAULT_FALLBACK_DATE,
               fmt: str = "parquet", commit: bool = True) -> IngestStats:
    """Ingest the records of ``changes`` that no other run has written, in any order of arrival.

    Copies of a record share their day, so only the ledger's entries of
    the days in ``changes`` are read. A record without a ``seq`` is never a copy. A run that is repeated replaces its own rows
    and entry. Writing the entry comes last and marks the run as done.
    """
    day = _shared_day(changes)
    days = [r.d for r in changes.select(day.alias("d")).distinct().collect()]
    done = read_ledger(changes.sparkSession, root).where(F.col("day").isin(days) & (F.col("run") != run)).select(F.col("seq").alias("_written"))
    fresh = changes.join(done, F.col("seq").cast("string") == F.col("_written"), "left_anti")
    stats = ingest_batch(fresh, root, fallback_date, run=run, fmt=fmt)
    if commit:
        entry = feed.keep_upserts(fresh).where("seq is not null").select(F.col("seq").cast("string").alias("seq"), day.alias("day"), F.lit(run).alias("run"))
        (entry.distinct().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "run").parquet(ledger_dir(root)))
    return stats


def ingest_arrival_day(changes: DataFrame, root: str, day: str,
                       fallback_date: str = DEFAULT_FALLBACK_DATE, fmt: str = "parquet",
                       commit: bool = True) -> IngestStats:
    """Ingest the records that arrived on ``day`` (UTC) and are not yet recorded.

    Each committed run of a day has a number of its own, so records that turn up later
    are added to those written before. An attempt that died is replaced by the next one.
    Of a feed from ``file_by_arrival`` only the day's folder is read.
    """
    if ARRIVAL_COLUMN in changes.columns:
        changes = changes.where(F.col(ARRIVAL_COLUMN) == day).drop(ARRIVAL_COLUMN)
    start = F.lit(day).cast("timestamp_ntz")
    arrived = changes.where((F.col("approx_arrival") >= start)
                            & (F.col("approx_arrival") < start + F.expr("INTERVAL 1 DAY")))
    earlier = read_ledger(changes.sparkSession, root).where(F.col("day") == day).select("run").distinct().count()
    return ingest_new(arrived, root, f"arrival-{day}-{earlier}", fallback_date, fmt, commit)
