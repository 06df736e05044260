"""Readers and writers of every table, always with a declared schema.

Tables live as Parquet (the default) or newline-delimited JSON. The log and
the rejects are written partitioned by ``year/month/day`` so that a date range
search prunes whole folders; readers pass the schema explicitly so that
partition values stay zero-padded text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.sources import schemas as S


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file or folder that holds table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(path)


def read_change_records(spark: SparkSession, path: str) -> DataFrame:
    """The change feed, one row per delivered record."""
    return _read(spark, path, S.CHANGE_RECORDS)


def read_audit_log(spark: SparkSession, path: str, fmt: str = "parquet",
                   view: str | None = None) -> DataFrame:
    """The audit log (26 columns). With ``view``, also registers it for SQL.

    ``path`` may be a single file or the root of a ``year=/month=/day=`` tree;
    extra partition levels written by the ingest jobs (run and batch markers)
    are dropped from the result.
    """
    df = spark.read.format(fmt).schema(S.AUDIT_LOG).load(path).select(*S.LOG_COLUMNS)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_reject_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored rejects: ``error``, ``raw_record`` and the day partition."""
    return spark.read.format(fmt).schema(S.REJECT_LOG).load(path).select(
        *[f.name for f in S.REJECT_LOG.fields]
    )


def read_model_catalog(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.MODEL_CATALOG)


def read_model_aliases(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.MODEL_ALIASES)


def read_teams(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.TEAMS)


def read_device_teams(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.DEVICE_TEAMS)


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.SEARCH_REQUESTS)


def read_gateway_requests(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.GATEWAY_REQUESTS)


def read_call_charges(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.CALL_CHARGES)


def envelope_records(envelopes: DataFrame, body: str) -> DataFrame:
    """The change records in the JSON envelopes ``{"Records": [...]}`` of a text column.

    Returns one row ``(seq, event_name, new_image)`` per record, as the ingest
    reads them. ``seq`` is the sequence number as text, of any length, and NULL
    for a record without one. A body that is no JSON object or has no list of
    records gives no rows; a record without ``NewImage`` has a NULL image, which
    the ingest rejects.
    """
    parsed = F.from_json(body, S.FEED_ENVELOPE)
    whole = F.transform(F.array(parsed), lambda e: F.when(e[S.CORRUPT_COLUMN].isNull(), e["Records"]))[0]
    records = envelopes.where(F.col(body).rlike(r"^\s*\{")).select(F.explode(whole).alias("r"))
    return records.select(
        F.col("r.dynamodb.SequenceNumber").alias("seq"),
        F.col("r.eventName").alias("event_name"),
        F.col("r.dynamodb.NewImage").alias("new_image"),
    )


def read_change_feed(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Change feed delivered as JSON envelopes, one per line; see ``envelope_records``."""
    reader = spark.readStream if streaming else spark.read
    return envelope_records(reader.text(path), "value")


def read_trigger_events(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """The envelopes that a stream trigger delivered, as a table or as a stream of its files."""
    reader = (spark.readStream if streaming else spark.read).schema(S.TRIGGER_EVENTS)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_audit_log(df: DataFrame, root: str, fmt: str = "parquet", mode: str = "append",
                    extra_partitions: tuple[str, ...] = (), lookup_columns: tuple[str, ...] = ("id",)) -> None:
    """Append log rows under ``root/year=/month=/day=`` (no rows, no files).

    With ``mode="overwrite"`` and extra partition levels (a run or batch
    marker), only the partitions this write produces are replaced, which is
    what makes a repeated run idempotent. Parquet files get Bloom filters of the ``lookup_columns``.
    """
    cols = [*S.LOG_COLUMNS, *extra_partitions]
    parts = [*S.PARTITION_COLUMNS, *extra_partitions]
    out = df.select(*cols)
    writer = out.write.mode(mode).partitionBy(*parts).format(fmt)
    if mode == "overwrite" and extra_partitions:
        # Replace only the partitions this write produces.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    if fmt == "parquet":  # random ids span the same range in every file, so only a Bloom filter can rule a file out
        writer = writer.options(**{f"parquet.bloom.filter.enabled#{c}": "true" for c in lookup_columns}, **{"parquet.bloom.filter.adaptive.enabled": "true"})
    writer.save(root)


def write_rejects(df: DataFrame, root: str, fmt: str = "parquet", mode: str = "append",
                  extra_partitions: tuple[str, ...] = ()) -> None:
    """Write ``error`` and ``raw_record`` under ``root/year=/month=/day=``."""
    cols = ["error", "raw_record", *S.PARTITION_COLUMNS, *extra_partitions]
    writer = df.select(*cols).write.mode(mode).partitionBy(*S.PARTITION_COLUMNS, *extra_partitions).format(fmt)
    if mode == "overwrite" and extra_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(root)
