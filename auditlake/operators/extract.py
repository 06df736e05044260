"""Extraction of typed log fields from the texts of a call.

Each operator adds columns to a DataFrame of items (see
:func:`auditlake.operators.feed.decode_items`) and never fails on bad text:
a field that cannot be read takes its default (``0``, ``''``, ``'unknown'``,
``false`` or ``[]``). Regex fields run as JVM built-ins; the three
Python-literal texts go through Arrow-batched decoders, which give exactly
what the standard library reads from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions import literals, text
from auditlake.operators import feed
from auditlake.sources.schemas import LOG_DATA_COLUMNS


def extract_usage(df: DataFrame, col: str = "usage") -> DataFrame:
    """The five token counts read from the usage repr (first match wins, else 0)."""
    usage = F.coalesce(F.col(col), F.lit(""))
    for out, name, guarded in text.USAGE_FIELDS:
        df = df.withColumn(out, text.token_count(usage, name, guarded))
    return df


def extract_response(df: DataFrame, col: str = "response") -> DataFrame:
    """``finish_reason`` and a 500-character ``response_preview``."""
    response = F.coalesce(F.col(col), F.lit(""))
    return df.withColumn("finish_reason", text.finish_reason(response)).withColumn(
        "response_preview", text.response_preview(response)
    )


def extract_tool_calls(df: DataFrame, col: str = "response") -> DataFrame:
    """``tool_names`` (distinct, first-seen order) and ``has_tool_calls``."""
    response = F.coalesce(F.col(col), F.lit(""))
    return df.withColumn("tool_names", text.tool_names(response)).withColumn(
        "has_tool_calls", F.size("tool_names") > 0
    )


def extract_messages(df: DataFrame, col: str = "messages") -> DataFrame:
    """``message_count`` and the last non-empty user text, cut to 500 characters."""
    decoded = literals.decode_messages(F.col(col))
    return df.withColumn("_m", decoded).select(
        "*", F.col("_m.message_count").alias("message_count"),
        F.col("_m.user_message_preview").alias("user_message_preview"),
    ).drop("_m")


def extract_client_ids(df: DataFrame, col: str = "metadata") -> DataFrame:
    """``device_id``, ``session_id`` and ``source_ip`` from the metadata literal."""
    return df.withColumn("_c", literals.decode_client(F.col(col))).select(
        "*",
        F.col("_c.device_id").alias("device_id"),
        F.col("_c.session_id").alias("session_id"),
        F.col("_c.source_ip").alias("source_ip"),
    ).drop("_c")


def extract_call_literals(df: DataFrame, messages: str = "messages", metadata: str = "metadata") -> DataFrame:
    """The columns of :func:`extract_messages` and :func:`extract_client_ids` together.

    Both texts go to Python in the same Arrow batches, so each row makes one
    round trip to a Python worker instead of two.
    """
    decoded = literals.decode_call(F.col(messages), F.col(metadata))
    names = literals.CALL_FIELDS.fieldNames()
    return df.withColumn("_l", decoded).select("*", *[F.col(f"_l.{n}").alias(n) for n in names]).drop("_l")


def extract_user_agent(df: DataFrame, col: str = "metadata", out: str = "user_agent") -> DataFrame:
    """The client's ``user-agent`` header from the metadata literal ('' when absent)."""
    return df.withColumn(out, literals.decode_user_agent(F.col(col)))


def extract_model_parameters(df: DataFrame, col: str = "model_parameters") -> DataFrame:
    """``max_tokens``, ``stream``, ``temperature`` and ``has_thinking`` of the request."""
    return df.withColumn("_p", literals.decode_parameters(F.col(col))).select(
        "*", *[F.col(f"_p.{f}").alias(f) for f in literals.PARAMETER_FIELDS.fieldNames()]
    ).drop("_p")


def normalize(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Items to the 23 data columns of a log row, plus the ``keep`` columns.

    The raw usage text, ``ttl`` and unknown attributes are dropped; the four
    raw texts are passed through unchanged. No output column is NULL.
    """
    df = extract_usage(items)
    df = extract_response(df)
    df = extract_tool_calls(df)
    df = extract_call_literals(df)
    df = (
        df.withColumnRenamed("messages", "raw_messages")
        .withColumnRenamed("response", "raw_response")
        .withColumnRenamed("metadata", "raw_metadata")
        .withColumnRenamed("model_parameters", "raw_model_parameters")
    )
    return df.select(*keep, *LOG_DATA_COLUMNS)


def feed_to_log_rows(valid: DataFrame, fallback_date: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid upsert records of the feed to full log rows with their day partition."""
    items = feed.decode_items(valid, keep=tuple(dict.fromkeys(("seq", *keep))))
    rows = normalize(items, keep=tuple(dict.fromkeys(("seq", *keep))))
    return feed.with_partition_columns(rows, F.col("start_time"), fallback_date)
