"""Change history of the keyed call table, written as a table that later changes extend.

Replaced versions never change, so each run only adds those that its events replaced.
The newest version of every key is kept apart, and is all that the next run has to
read of the past.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions import text
from auditlake.operators import feed, lifecycle

HISTORY_SCHEMA = ("id string, start_time string, version long, seq long, valid_from timestamp_ntz, valid_to timestamp_ntz, ended_by string, "
                  "end_time string, call_type string, model string, total_tokens long, finish_reason string")


def _columns() -> list[str]:
    return [column.split()[0] for column in HISTORY_SCHEMA.split(", ")]


def item_versions(changes: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Every version that ``changes`` (feed rows) made or closed, with the time it held and the event that ended it.

    Events of a key apply in ``seq`` order and copies count once. ``newest``
    holds the last version of each key after earlier changes; numbering goes on
    from there. The column ``last`` marks the newest version of a key now.
    """
    usage, response = feed.attribute_text("usage"), feed.attribute_text("response")
    # Texts are read before rows move, so only their short fields do.
    events = lifecycle.change_events(
        changes, F.col("approx_arrival").alias("valid_from"), text.token_count(usage, "total_tokens", True).alias("total_tokens"),
        text.finish_reason(response).alias("finish_reason"),
    ).dropDuplicates(["last_seq"]).withColumnRenamed("last_seq", "seq").drop("ttl")
    if newest is not None:
        events = events.unionByName(newest.withColumn("last_event", F.lit(feed.UPSERT_EVENTS[0])), allowMissingColumns=True)
    else:
        events = events.selectExpr("*", "cast(null as long) version", "cast(null as timestamp_ntz) valid_to", "cast(null as string) ended_by")

    in_order = Window.partitionBy("id", "start_time").orderBy("seq")
    made = F.col("last_event").isin(*feed.UPSERT_EVENTS)
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    earlier = F.coalesce(F.max("version").over(upto), F.lit(0))
    new = F.count_if(made & F.col("version").isNull()).over(upto)
    numbered = events.select(
        "*", (earlier + new).alias("_version"), F.lead("valid_from").over(in_order).alias("_next_at"), F.lead("last_event").over(in_order).alias("_next"),
        F.count_if(made).over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    closed = F.col("ended_by").isNotNull()
    return numbered.where(made).withColumns({
        "version": F.col("_version"), "last": F.col("_later") == 0,
        "valid_to": F.when(closed, F.col("valid_to")).otherwise(F.col("_next_at")), "ended_by": F.coalesce("ended_by", "_next"),
    }).select(*_columns(), "last")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{HISTORY_SCHEMA}, run int, last boolean").parquet(root)


def extend_history(changes: DataFrame, root: str, run: int = 0) -> None:
    """Apply ``changes`` to the history under ``root`` as its run number ``run``, counted from 0.

    Changes of a run come after those of earlier runs in ``seq``. A run that is repeated replaces its own output.
    """
    newest = _stored(changes.sparkSession, root).where((F.col("run") == run - 1) & F.col("last")).drop("run", "last") if run else None
    item_versions(changes, newest).write.mode("overwrite").partitionBy("last").parquet(os.path.join(root, f"run={run}"))


def read_history(spark: SparkSession, root: str, run: int = 0) -> DataFrame:
    """The history after run number ``run``: the versions that runs have replaced, and the newest of each key."""
    return _stored(spark, root).where((F.col("run") == run) | (F.col("run") < run) & ~F.col("last")).select(*_columns())
