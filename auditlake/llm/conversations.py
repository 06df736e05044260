"""Chat training examples from logged conversations, each kept once at its full length.

A client logs the whole conversation after every turn, so a log is full of
conversations that begin longer ones. Each turn has a hash of all turns up to
it. A conversation whose last hash occurs inside another one is a prefix of it
and goes; of equal conversations one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.llm.common import read_table, rows_with, saved

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_copies)`` of the conversations in ``turns(conv_id, turn, role, text)`` that begin no longer one.

    Equal conversations are named by the smallest id and counted in ``n_copies``. Turns are ordered by
    number, null first, and ties by content; repeated rows count once. Rows with a null id are ignored. Only hashes are shuffled. One
    conversation is ordered in one task, as it becomes one example.
    """
    content = F.xxhash64(F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", content.alias("content")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "content")
    placed = rows.withColumn("at", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = saved(placed.select("conv_id", "at", F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"), *(
        F.bit_xor(F.xxhash64(F.lit(salt), "at", "content")).over(so_far).alias(name) for salt, name in enumerate("ab"))), "turn-prefixes")
    whole = hashed.where("at = n_turns").groupBy("a", "b", "n_turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = hashed.where("at < n_turns").select("a", "b").distinct()
    return whole.join(begun, ["a", "b"], "left_anti").select("conv_id", "n_turns", "n_copies")


def chat_examples(turns: DataFrame) -> DataFrame:
    """The maximal conversations with their ``text`` in chat markup. Null roles and texts are empty; markup inside texts is broken up by a space."""
    kept = saved(maximal_conversations(turns), "maximal-conversations")
    clean = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    content = F.xxhash64(F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
    piece = F.concat(F.lit(OPEN), clean(F.col("role")), F.lit("\n"), clean(F.col("text")), F.lit(CLOSE + "\n"))
    texts = (rows_with(turns.select(F.col("conv_id"), "turn", content.alias("content"), piece.alias("piece")), kept.select("conv_id"), "conv_id")
             .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "content", "piece"))).alias("pieces")))
    return kept.join(texts, "conv_id").select("conv_id", "n_turns", "n_copies", F.array_join("pieces.piece", "").alias("text"))


def conversation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the log, rendered for training."""
    return chat_examples(read_table(spark, data_dir, "conversations"))
