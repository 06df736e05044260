"""Drift between stored log fields and a fresh extraction from the row's raw texts.

Rows of the log written by an older parser may disagree with what the
current rules extract from the same raw columns. Each stored row is
re-extracted where it lies (no shuffle of the raw texts); the comparison
yields one short row per differing field, and only those short rows are
deduplicated, keyed by a fingerprint of the stored row, so exact repeats
of a row report once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import literals, text
from auditlake.operators import rows
from auditlake.sources.schemas import LOG_COLUMNS

# Fields re-derived from the raw texts, in report order.
CHECKED_FIELDS = [
    "message_count", "user_message_preview",
    "finish_reason", "response_preview", "tool_names", "has_tool_calls",
    "device_id", "session_id", "source_ip",
]


def _as_text(c: Column, kind: str) -> Column:
    if kind == "array":
        return F.to_json(c)
    if kind == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def extraction_drift(log: DataFrame) -> DataFrame:
    """``(id, start_time, end_time, field, stored, derived)`` for each differing field."""
    fp = rows.fingerprint(log, LOG_COLUMNS)
    response = F.coalesce(F.col("raw_response"), F.lit(""))
    derived = log.select(
        "id", "start_time", "end_time", fp.alias("_fp"),
        *[F.col(c).alias(f"s_{c}") for c in CHECKED_FIELDS],
        literals.decode_messages(F.col("raw_messages")).alias("_m"),
        literals.decode_client(F.col("raw_metadata")).alias("_c"),
        text.finish_reason(response).alias("d_finish_reason"),
        text.response_preview(response).alias("d_response_preview"),
        text.tool_names(response).alias("d_tool_names"),
    ).select(
        "*",
        F.col("_m.message_count").alias("d_message_count"),
        F.col("_m.user_message_preview").alias("d_user_message_preview"),
        (F.size("d_tool_names") > 0).alias("d_has_tool_calls"),
        F.col("_c.device_id").alias("d_device_id"),
        F.col("_c.session_id").alias("d_session_id"),
        F.col("_c.source_ip").alias("d_source_ip"),
    )
    kinds = {"tool_names": "array", "has_tool_calls": "boolean", "message_count": "int"}
    checks = []
    for name in CHECKED_FIELDS:
        stored, fresh = F.col(f"s_{name}"), F.col(f"d_{name}")
        differs = stored.isNull() | ~stored.eqNullSafe(fresh)
        kind = kinds.get(name, "string")
        checks.append(F.when(differs, F.struct(
            F.lit(name).alias("field"),
            _as_text(stored, kind).alias("stored"),
            _as_text(fresh, kind).alias("derived"),
        )))
    found = derived.select("id", "start_time", "end_time", "_fp",
                           F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("d"))
    out = found.select("id", "start_time", "end_time", "_fp", "d.field", "d.stored", "d.derived")
    return out.dropDuplicates(["_fp", "field"]).drop("_fp")
