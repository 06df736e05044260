"""Threads of requests: clients resend the whole conversation, so each request continues an earlier one.

Every beginning of a message list has a fingerprint. A request continues an earlier
one if that one's whole list has the fingerprint of one of its own beginnings, so
threads are found by grouping fingerprints, and requests are never compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import transcripts


def conversation_threads(requests: DataFrame) -> DataFrame:
    """Per request with a session and messages: the request it continues, where its thread began and how many messages it adds.

    ``parent_id`` is the earlier request of the session with the longest list that begins, or equals, its own; of equal lists,
    the latest. Copies of a request count once. Without a time, a request neither continues another nor is continued.
    Ends are reduced per hour first, so that a busy session with one common first message is never put in order as a whole.
    """
    sent = requests.where("session_id != '' and messages is not null").select(
        "attempt_id", "session_id", "received_at", transcripts.beginnings("messages").alias("_marks"))
    once = sent.where(F.size("_marks") > 0).dropDuplicates(["attempt_id"])
    at = F.struct("received_at", "attempt_id")
    passed = once.select(
        "attempt_id", "session_id", "received_at", F.date_trunc("hour", "received_at").alias("_hour"),
        F.size("_marks").alias("_size"), F.posexplode("_marks").alias("_place", "_mark"),
    ).withColumn("_ends", F.when((F.col("_place") + 1 == F.col("_size")) & F.col("received_at").isNotNull(), at)).checkpoint()

    node = ["session_id", "_mark"]
    hours = Window.partitionBy(*node).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = passed.groupBy(*node, "_hour").agg(F.max("_ends").alias("_ends")).select(
        *node, "_hour", F.max("_ends").over(hours).alias("_before")).where("_before is not null")
    in_hour = Window.partitionBy(*node, "_hour").orderBy("received_at", "attempt_id").rowsBetween(Window.unboundedPreceding, -1)
    met = passed.withColumn("_last", F.max("_ends").over(in_hour)).join(before, [*node, "_hour"], "left").withColumn(
        "_last", F.coalesce("_last", "_before"))
    longest = F.max(F.when(F.col("_last").isNotNull(), F.struct((F.col("_place") + 1).alias("size"), F.col("_last.attempt_id").alias("id"))))
    links = met.groupBy("attempt_id", "session_id", "_size").agg(longest.alias("_parent")).select(
        "attempt_id", "session_id", F.col("_parent.id").alias("parent_id"),
        (F.col("_size") - F.coalesce("_parent.size", F.lit(0))).alias("new_messages")).checkpoint()
    return links.join(_roots(links), "attempt_id").select("attempt_id", "session_id", "parent_id", "root_id", "new_messages")


def _roots(links: DataFrame) -> DataFrame:
    """``(attempt_id, root_id)``: where following ``parent_id`` ends. Each pass doubles the steps taken, so long threads need few."""
    reached = links.select("attempt_id", F.coalesce("parent_id", "attempt_id").alias("root_id"))
    while True:
        further = reached.select(F.col("attempt_id").alias("root_id"), F.col("root_id").alias("_next"))
        moved = reached.join(further, "root_id").select("attempt_id", "root_id", "_next").checkpoint()
        reached = moved.select("attempt_id", F.col("_next").alias("root_id"))
        if moved.where("root_id != _next").isEmpty():
            return reached
