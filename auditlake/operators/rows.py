"""Row-set operators: distinct rows, latest versions, and global positions.

The stored log repeats rows (replayed writes) and keeps several versions of a
key (a ``MODIFY`` appends). Reports therefore work on either the distinct rows
or the latest version of each ``(id, start_time)`` key. Both are expressed as
aggregations so that Spark combines repeats map-side before the shuffle; a
key or a group of copies holding a large share of all rows is thus reduced in
every map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.operators.sizing import BROADCAST_MAX_ROWS


def fingerprint(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """A 128-bit fingerprint of a whole row: two independent 64-bit hashes.

    Equal rows always share it; distinct rows differ except with negligible
    probability. It lets a deduplication carry a short key instead of the
    row's long texts.
    """
    names = list(cols) if cols is not None else df.columns
    # Hashes pass over NULLs, so the flags tell which column is missing.
    values = [*(F.col(c) for c in names), F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in names))]
    return F.struct(
        F.xxhash64(*values).alias("h1"),
        F.xxhash64(F.lit("salt"), *values).alias("h2"),
    )


def distinct_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Project ``keep`` from each distinct row of ``df`` (repeats count once).

    Two distinct rows that agree on ``keep`` both stay, so the result is the
    projection of the distinct rows as a multiset, but only the projected
    columns and a fingerprint travel through the shuffle.
    """
    marked = df.select(*keep, fingerprint(df).alias("_fp"))
    return marked.dropDuplicates(["_fp", *keep]).drop("_fp")


def distinct_texts(df: DataFrame, max_repeated: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The distinct rows of ``df``, whose long texts stay where they are unless a row occurs more than once.

    Repeated rows are found by their fingerprints. Where more than ``max_repeated``
    rows are repeated, all rows are shuffled once instead.
    """
    marked = df.withColumn("_fp", fingerprint(df))
    repeated = marked.groupBy("_fp").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("_fp").limit(max_repeated + 1).checkpoint()
    if repeated.count() > max_repeated:
        return df.distinct()
    single = marked.join(F.broadcast(repeated), "_fp", "left_anti")
    copies = marked.join(F.broadcast(repeated), "_fp", "left_semi").dropDuplicates(["_fp"])
    return single.union(copies).drop("_fp")


def latest_versions(df: DataFrame, keys: Sequence[str] = ("id", "start_time"),
                    order: Sequence[str] = ("end_time",),
                    cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Ties on ``order`` are broken by the remaining columns, so the choice is
    deterministic. ``cols`` limits the output (and the shuffle) to the columns
    a report needs; by default every column is kept, in the input order.
    """
    out_cols = list(cols) if cols is not None else [c for c in df.columns]
    rest = [c for c in out_cols if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(
        *[F.col(k) if k in keys else F.col("_best")[k].alias(k) for k in out_cols]
    )


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in a total order over all rows.

    The rows are range-partitioned on ``order`` (with a per-row tiebreaker so
    that a heavy run of equal keys is split too) and sorted inside each
    partition; each partition then counts its rows, and a row's position is
    the number of rows in earlier partitions plus its index inside its own.
    Only the per-partition counts (one row per partition) are gathered. The
    sorted data is checkpointed first so both passes see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.monotonically_increasing_id().alias("_tie")
    keyed = df.withColumn("_tie", tie)
    sort_cols = [*order, F.col("_tie").asc()]
    ranged = keyed.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    local = ranged.withColumn("_id", F.monotonically_increasing_id())
    local = local.withColumn("_part", F.shiftrightunsigned("_id", 33)).withColumn(
        "_index", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").count()
    offsets = counts.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = local.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_index")
    )
    return out.drop("_tie", "_id", "_part", "_index", "_offset")
