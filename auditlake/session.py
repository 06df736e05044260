"""Session helpers: a configured local session and shipping this package to executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_SHIPPED_KEY = "auditlake.shipped"

# Settings every job relies on: adaptive execution (coalescing and skew
# splitting), UTC session zone (the log's times are zone-less text anyway),
# and Arrow transfer for the pandas decoders.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the library's defaults (for tests and single-machine runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("auditlake")
    conf = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession, folder: str | None = None) -> None:
    """Make ``auditlake`` importable by Python workers (once per session).

    The pandas decoders run in Python workers, which must import this
    package. It is zipped into ``folder`` (default: the session's checkpoint
    folder, else a private temporary folder on this machine) and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_KEY, None) == "1" or getattr(sc, "_auditlake_shipped", False):
        return
    base = folder or spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="auditlake-")
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        # addPyFile ships from the driver; the archive only needs to exist here.
        target_dir = tempfile.mkdtemp(prefix="auditlake-")
    else:
        target_dir = os.path.join(base, "auditlake-package")
        os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"auditlake-{os.getpid()}.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    sc._auditlake_shipped = True
