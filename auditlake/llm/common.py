"""Helpers shared by the training-data operators."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.plans.workspace import checkpoint_root, work_dir
from auditlake.session import ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, with the session ready for jobs that save tables or run Python."""
    checkpoint_root(spark)
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


_folders = WeakKeyDictionary()  # of the tables that ``saved`` has written


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Cuts the lineage with a copy that survives the loss of executors, and
    gives later joins the real size of the table.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def together(tables: list[DataFrame]) -> DataFrame:
    """All rows of tables that ``saved`` has written with the same columns.

    Spark plans and compiles one scan for them, where a union has one for each table every time it is used.
    """
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*(_folders[t] for t in tables))


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables made by ``saved``, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


SMALL_KEYS = 2_000_000  # fixed-width keys; 16 MB as 64-bit integers


def sized(keys: DataFrame) -> DataFrame:
    """``keys`` to join with: to be sent to every executor if there are at most ``SMALL_KEYS``, else as they are."""
    return F.broadcast(keys) if keys.limit(SMALL_KEYS + 1).count() <= SMALL_KEYS else keys


def rows_with(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is among the distinct 64-bit integers of ``keys``.

    Up to ``SMALL_KEYS`` keys are sent to every executor, so that wide rows stay
    where they are. Beyond that, both sides are shuffled.
    """
    return df.join(sized(keys), column, "left_semi")


def rows_without(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is null or not among the distinct 64-bit integers of ``keys``; see ``rows_with``."""
    return df.join(sized(keys), column, "left_anti")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_ids(docs: DataFrame, name: str = "row_id") -> DataFrame:
    """``docs`` with a column ``name`` that only rows of equal ``doc_id`` and ``text`` share.

    It is the ``doc_id`` itself, but for null ids and for all but one of the texts under
    one id. These have a hash that is larger than usual ids, so they come later in order, null ids last.
    """
    mark, first = F.xxhash64("text"), free_name(docs, "first_text")
    several = saved(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(mark).alias(first), F.max(mark).alias("last"))
                    .where(F.col(first) != F.col("last")).drop("last"), "ids-of-several-texts")
    own = F.col("doc_id").isNotNull() & F.coalesce(F.col(first) == mark, F.lit(True))
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 3) + F.when(F.col("doc_id").isNull(), F.lit(3 << 61)).otherwise(F.lit(1 << 62))
    return docs.join(several, "doc_id", "left").select(*docs.columns, F.when(own, F.col("doc_id").cast("long")).otherwise(hashed).alias(name))


def bound(value, body):
    """``body`` of a column that is computed once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def summed(parts: DataFrame, size: int, kind: type = np.int64, finish: Callable[[np.ndarray], np.ndarray] = lambda total: total) -> np.ndarray:
    """``finish`` of the element-wise sum of ``size`` counts, each row of ``parts`` the bytes of one array of ``kind``.

    Sums within ever fewer tasks, so that neither a task nor the driver receives
    more than a bounded number of arrays. ``finish`` runs in the last task, and only what it returns
    is sent to the driver, compressed.
    """
    def adder(kind: type, last: bool):
        def add(batches):
            total = np.zeros(size, dtype=np.int64)
            for batch in batches:
                for part in batch.column(0):
                    total += np.frombuffer(part.as_py(), dtype=kind)
            out = zlib.compress(pickle.dumps(finish(total)), 1) if last else total.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([out], pa.binary())], names=["counts"])
        return add

    tasks = parts.rdd.getNumPartitions()
    while tasks > 32:
        tasks = -(-tasks // 32)
        parts = saved(parts.coalesce(tasks).mapInArrow(adder(kind, False), "counts binary"), "counts")
        kind = np.int64
    last = parts.coalesce(1).mapInArrow(adder(kind, True), "counts binary").first()
    return pickle.loads(zlib.decompress(last.counts)) if last else finish(np.zeros(size, dtype=np.int64))
