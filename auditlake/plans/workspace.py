"""The shared work folder of a session and the tables of a data folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from auditlake.session import ship_package
from auditlake.sources import tables


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the shared storage the
    cluster names for lineage cuts and job outputs; it must be set.
    """
    base = checkpoint_root(spark)
    return os.path.join(base, "auditlake", f"{job}-{uuid.uuid4().hex[:12]}")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered for ``DataFrame.checkpoint``.

    On a cluster it must be configured (``spark.checkpoint.dir``). A local
    session without one gets a private folder on this machine, which is
    where all of its executors run anyway.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="auditlake-")
        spark.conf.set("spark.checkpoint.dir", base)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


class Tables:
    """Readers of the tables of one data folder, each with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        checkpoint_root(spark)
        ship_package(spark)

    def path(self, name: str) -> str:
        return tables.table_path(self.data_dir, name)

    def change_records(self) -> DataFrame:
        return tables.read_change_records(self.spark, self.path("change_records"))

    def audit_log(self, view: str | None = None) -> DataFrame:
        return tables.read_audit_log(self.spark, self.path("audit_log"), view=view)

    def reject_log(self) -> DataFrame:
        return tables.read_reject_log(self.spark, self.path("reject_log"))

    def model_catalog(self) -> DataFrame:
        return tables.read_model_catalog(self.spark, self.path("model_catalog"))

    def model_aliases(self) -> DataFrame:
        return tables.read_model_aliases(self.spark, self.path("model_aliases"))

    def teams(self) -> DataFrame:
        return tables.read_teams(self.spark, self.path("teams"))

    def device_teams(self) -> DataFrame:
        return tables.read_device_teams(self.spark, self.path("device_teams"))

    def search_requests(self) -> DataFrame:
        return tables.read_search_requests(self.spark, self.path("search_requests"))

    def gateway_requests(self) -> DataFrame:
        return tables.read_gateway_requests(self.spark, self.path("gateway_requests"))

    def call_charges(self) -> DataFrame:
        return tables.read_call_charges(self.spark, self.path("call_charges"))

    def feed_glob(self) -> str:
        """The change feed as a stream source path."""
        return self.stream_source("change_records")

    def stream_source(self, name: str) -> str:
        """A table as a stream source path.

        A folder of files is used as it is; a single file is matched by a
        glob that names only it, since a file source watches folders.
        """
        path = self.path(name)
        if os.path.isdir(path):
            return path
        return path[:-1] + "[" + path[-1] + "]"
