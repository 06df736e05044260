"""Broadcast only what is proven small, and write day folders in few files.

A side is broadcast after counting its rows against a bound; beyond the
bound the join is left to the planner (sort-merge, with adaptive skew
handling). Counting a dimension or a result page is cheap next to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000
# Log rows, texts included, that one file of a day folder should hold.
ROWS_PER_FILE = 50_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def file_of_day(df: DataFrame, day: list[str], row_hash: Column, rows_per_file: int = ROWS_PER_FILE) -> Column:
    """Number of the file, within its day folder, that a row of ``df`` goes to.

    Days are counted first, from the ``day`` columns alone. A day of up to
    ``rows_per_file`` rows gets one file; only busier days, at most one entry per
    calendar day, come back to be split by ``row_hash``.
    """
    counts = df.groupBy(*day).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > rows_per_file)
    files = {"-".join(str(r[c]) for c in day): -(-r.rows // rows_per_file) for r in counts.collect()}
    if not files:
        return F.pmod(row_hash, F.lit(1))
    busy = F.create_map(*[F.lit(v) for item in sorted(files.items()) for v in item])
    return F.pmod(row_hash, F.coalesce(F.try_element_at(busy, F.concat_ws("-", *day)), F.lit(1)).cast("long"))
