"""Rewrites a stored log so that searches for a device, a session or a model open little of a busy day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.sizing import ROWS_PER_FILE
from auditlake.sources import tables
from auditlake.sources.schemas import PARTITION_COLUMNS

CLUSTERED_BY = ("device_id", "session_id", "model")
BITS = 12


def curve_position(columns: tuple[str, ...] = CLUSTERED_BY, bits: int = BITS) -> Column:
    """Place on a Z-order curve through the hashes of ``columns``: their bits taken in turn, highest first."""
    places = [F.getbit(F.xxhash64(c), F.lit(bit)).cast("long") * (1 << (bit * len(columns) + i))
              for i, c in enumerate(columns) for bit in range(bits)]
    return sum(places[1:], places[0])


def write_clustered(log: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Add ``log`` under ``root/year=/month=/day=``, each day along the Z-order curve.

    Each file then has few of the day's devices, sessions and models. Searches for one value skip the other files by the
    dictionaries and Bloom filters in their footers. Rows with equal values, as of a very busy
    session, are split by their ids. Finding the ranges of the files reads the log once more.
    """
    files = max(1, -(-log.count() // rows_per_file))
    order = [*PARTITION_COLUMNS, "_place", "id", "start_time"]
    placed = log.withColumn("_place", curve_position()).repartitionByRange(files, *order).sortWithinPartitions(*order)
    tables.write_audit_log(placed, root, lookup_columns=("id", *CLUSTERED_BY))
