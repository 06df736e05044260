"""Erasure of client devices from a stored log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from auditlake.functions import literals
from auditlake.operators.ingest import RUN_COLUMN
from auditlake.operators.sizing import broadcast_if_small
from auditlake.sources import tables
from auditlake.sources.schemas import AUDIT_LOG, PARTITION_COLUMNS

FOLDER = [*PARTITION_COLUMNS, RUN_COLUMN]


def devices_of(device_teams: DataFrame, team_id: str) -> DataFrame:
    """``device_id`` of every device whose latest assignment names the team, one of equally late ones being enough."""
    latest = device_teams.where("device_id != ''").groupBy("device_id").agg(
        F.max(F.struct("assigned_at", F.coalesce(F.col("team_id") == team_id, F.lit(False)).alias("own"))).alias("latest"))
    return latest.where("latest.own").select("device_id")


def marked_rows(log: DataFrame, devices: DataFrame) -> DataFrame:
    """``log`` with ``erased``: whether its stored device, or the one its raw metadata names, is among ``devices``."""
    known = broadcast_if_small(devices.select("device_id"))
    stored = known.select(F.col("device_id").alias("_stored"))
    named = known.select(F.col("device_id").alias("_named"))
    read = log.withColumn("_read", literals.decode_client(F.col("raw_metadata"))["device_id"])
    met = read.join(stored, F.col("device_id") == F.col("_stored"), "left").join(named, F.col("_read") == F.col("_named"), "left")
    return met.withColumn("erased", F.col("_stored").isNotNull() | F.col("_named").isNotNull()).drop("_stored", "_named", "_read")


def _counts(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Kept and erased rows per folder of the log; reads no text but the metadata."""
    return marked_rows(log.select(*FOLDER, "device_id", "raw_metadata"), devices).groupBy(*FOLDER).agg(
        F.count_if(~F.col("erased")).alias("kept_rows"), F.count_if("erased").alias("erased_rows"))


def erase_devices(spark: SparkSession, folder: str, devices: DataFrame) -> DataFrame:
    """Remove every row of ``devices`` from the log written under ``folder``; returns kept and erased rows per day.

    Only folders that lose rows are written again, each replaced when its new
    files are complete, so an erasure that died can be repeated. A second run erases nothing. Raises
    if a row of the devices is left.
    """
    log = spark.read.schema(StructType([*AUDIT_LOG, StructField(RUN_COLUMN, StringType())])).parquet(folder)
    devices = devices.distinct().checkpoint()
    counts = _counts(log, devices).checkpoint()
    losing = counts.where("erased_rows > 0").select(*FOLDER, "kept_rows").collect()  # at most one row per folder
    if losing:
        touched = F.struct(*FOLDER).isin([F.struct(*[F.lit(r[c]) for c in FOLDER]) for r in losing])
        kept = marked_rows(log.where(touched), devices).where("not erased")
        tables.write_audit_log(kept, folder, mode="overwrite", extra_partitions=(RUN_COLUMN,))
        for r in losing:
            if not r.kept_rows:  # a write without rows replaces no folder
                path = os.path.join(folder, *[f"{c}={r[c]}" for c in FOLDER])
                spark.createDataFrame([], log.drop(*FOLDER).schema).write.mode("overwrite").parquet(path)
        log = spark.read.schema(log.schema).parquet(folder)
        left = _counts(log.where(touched), devices).agg(F.sum("erased_rows")).first()[0]
        if left:
            raise RuntimeError(f"{left} rows of erased devices are left in {folder}")
    return counts.groupBy(*PARTITION_COLUMNS).agg(F.sum("kept_rows").alias("kept_rows"), F.sum("erased_rows").alias("erased_rows"))
