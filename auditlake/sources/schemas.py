"""Declared schemas of every table the library reads or writes.

Nothing is inferred: the change feed and the log are always read with these
``StructType``s so that, for example, a ``month=02`` folder stays the text
``'02'`` and an absent attribute is a NULL struct rather than a missing field.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A type-tagged attribute value of the keyed source table: the value sits in
# S (string) or N (number, written as text) according to its tag.
TAGGED = T.StructType([
    T.StructField("S", T.StringType()),
    T.StructField("N", T.StringType()),
])

# Attributes of one call item, in the order the feed stores them.
IMAGE_ATTRIBUTES = [
    "id", "startTime", "endTime", "call_type", "model", "messages", "response",
    "usage", "metadata", "modelParameters", "ttl", "spend", "cache_hit",
]

IMAGE = T.StructType([T.StructField(a, TAGGED) for a in IMAGE_ATTRIBUTES])

KEYS = T.StructType([
    T.StructField("id", TAGGED),
    T.StructField("startTime", TAGGED),
])

CHANGE_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("approx_arrival", T.TimestampNTZType()),
    T.StructField("keys", KEYS),
    T.StructField("new_image", IMAGE),
])

# The 19 columns of a search result page, in display order.
LIST_COLUMNS = [
    "id", "call_type", "model", "start_time", "end_time",
    "completion_tokens", "prompt_tokens", "total_tokens", "cached_tokens", "reasoning_tokens",
    "finish_reason", "response_preview", "has_tool_calls", "tool_names",
    "message_count", "user_message_preview", "device_id", "session_id", "source_ip",
]

RAW_COLUMNS = ["raw_messages", "raw_response", "raw_metadata", "raw_model_parameters"]
PARTITION_COLUMNS = ["year", "month", "day"]

# The 23 data columns of a log row (list columns plus the raw source texts).
LOG_DATA_COLUMNS = LIST_COLUMNS + RAW_COLUMNS
# All 26 columns of the stored log, partition keys last.
LOG_COLUMNS = LOG_DATA_COLUMNS + PARTITION_COLUMNS

TOKEN_COLUMNS = [
    "completion_tokens", "prompt_tokens", "total_tokens", "cached_tokens", "reasoning_tokens",
]

_LOG_TYPES = {
    **{c: T.StringType() for c in LOG_COLUMNS},
    **{c: T.LongType() for c in TOKEN_COLUMNS},
    "has_tool_calls": T.BooleanType(),
    "tool_names": T.ArrayType(T.StringType()),
    "message_count": T.IntegerType(),
}

AUDIT_LOG = T.StructType([T.StructField(c, _LOG_TYPES[c]) for c in LOG_COLUMNS])

REJECT_LOG = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("raw_record", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

MODEL_CATALOG = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("api_base", T.StringType()),
    T.StructField("rpm_limit", T.IntegerType()),
])

MODEL_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("model_name", T.StringType()),
])

TEAMS = T.StructType([
    T.StructField("team_id", T.StringType()),
    T.StructField("team_alias", T.StringType()),
    T.StructField("models", T.ArrayType(T.StringType())),
    T.StructField("max_budget", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

DEVICE_TEAMS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("assigned_at", T.TimestampNTZType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("finish_reason", T.StringType()),
    T.StructField("has_tool_calls", T.BooleanType()),
    T.StructField("min_total_tokens", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
])

# Every request as a client sent it, retries included.
GATEWAY_REQUESTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("messages", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("spend_micros", T.LongType()),
])

# Deliveries of the stream trigger, each with the JSON text of an envelope.
TRIGGER_EVENTS = T.StructType([
    T.StructField("envelope_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# What calls were charged, corrections included.
CALL_CHARGES = T.StructType([
    T.StructField("charge_id", T.LongType()),
    T.StructField("charged_at", T.TimestampNTZType()),
    T.StructField("call_id", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("amount_micros", T.LongType()),
])

# Filled by the JSON reader with a text that doesn't parse.
CORRUPT_COLUMN = "_corrupt_record"

# Change feed as delivered by a stream trigger: one JSON envelope per batch,
# each record carrying its sequence number and new image.
FEED_ENVELOPE = T.StructType([
    T.StructField(CORRUPT_COLUMN, T.StringType()),
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventName", T.StringType()),
        T.StructField("dynamodb", T.StructType([
            T.StructField("SequenceNumber", T.StringType()),
            T.StructField("NewImage", IMAGE),
        ])),
    ]))),
])

# Limits of the search service.
PREVIEW_MAX_CHARS = 500
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 200
