"""Field extraction from the object-repr texts of a call, as Spark built-ins.

The response and usage of a call are stored as the ``repr`` of client objects,
e.g. ``Usage(completion_tokens=7, prompt_tokens=40, ...)``. They are read with
regular expressions that run inside the JVM (``regexp_extract`` and
``regexp_extract_all``), so extraction stays in whole-stage code generation.

Java's ``\\w`` and ``\\s`` are ASCII-only unless ``(?U)`` is given, so every
pattern that must accept Unicode word characters (tool names such as ``检索``)
carries that flag; patterns whose match may span lines also carry ``(?s)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.sources.schemas import PREVIEW_MAX_CHARS

# Token counts read from the usage repr: (output column, attribute name, must
# the name not follow a word character). The guard keeps, for example,
# ``max_completion_tokens=9`` from being read as the completion count, while
# the cached and reasoning names are matched wherever they occur.
USAGE_FIELDS = [
    ("completion_tokens", "completion_tokens", True),
    ("prompt_tokens", "prompt_tokens", True),
    ("total_tokens", "total_tokens", True),
    ("cached_tokens", "cached_tokens", False),
    ("reasoning_tokens", "reasoning_tokens", False),
]

# Finish reason: the single-quoted word after ``finish_reason=``.
FINISH_REASON_PATTERN = r"(?U)finish_reason='(\w+)'"
# Reply text: the content of the first message object, up to the quote that
# is followed by the ``role=`` field; it may span lines.
PREVIEW_PATTERN = r"(?sU)message=Message\(content='(.*?)',\s*role="
# Fallback reply text when the pattern above finds nothing: the first
# single-quoted ``content=`` value anywhere.
PREVIEW_FALLBACK_PATTERN = r"(?s)content='(.*?)'"
# Tool names: the word-character name closing each ``Function(arguments=...)``.
TOOL_NAME_PATTERN = r"(?sU)Function\(arguments=.*?, name='(\w+)'\)"


def token_count(usage: Column, name: str, guarded: bool) -> Column:
    """Digits after the first ``name=`` that is directly followed by digits.

    0 when there is no such place, or when the digits do not fit a bigint.
    """
    pattern = ("(?U)(?<!\\w)" if guarded else "(?U)") + name + r"=(\d+)"
    digits = F.regexp_extract(usage, pattern, 1)
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def finish_reason(response: Column) -> Column:
    """The finish reason of the first choice, or ``'unknown'``."""
    found = F.regexp_extract(response, FINISH_REASON_PATTERN, 1)
    return F.when(found == "", F.lit("unknown")).otherwise(found)


def response_preview(response: Column) -> Column:
    """First 500 code points of the reply text; escapes are left as written.

    The fallback pattern is used only when the primary pattern does not match
    at all, so an empty primary match stays empty.
    """
    primary = F.regexp_extract(response, PREVIEW_PATTERN, 1)
    fallback = F.regexp_extract(response, PREVIEW_FALLBACK_PATTERN, 1)
    text = F.when(response.rlike(PREVIEW_PATTERN), primary).otherwise(fallback)
    return F.substring(text, 1, PREVIEW_MAX_CHARS)


def tool_names(response: Column) -> Column:
    """Distinct tool names in first-seen order (``[]`` when none)."""
    return F.array_distinct(F.regexp_extract_all(response, F.lit(TOOL_NAME_PATTERN), 1))
