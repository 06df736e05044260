"""Fields read from Python literals, compared with the objects that the texts were written from."""

from __future__ import annotations

import json
import random

import pytest
from auditlake.operators import extract

# Made-up message texts: JSON-only tokens and escapes that Python reads differently, and halves of an emoji.
MESSAGE_TEXTS = [
    ("[{'role': 'user', 'content': 'hi'}, true]", 0, ""),
    ("[{'role': 'user', 'content': 'x'}, null]", 0, ""),
    ("[{'role': 'user', 'content': 'x'}, NaN]", 0, ""),
    ("[{'role': 'user', 'content': 'a\\/b'}]", 1, "a\\/b"),
    ("[{'role': 'user', 'content': 'caf\\xe9'}, None, True]", 3, "caf\u00e9"),
    ("[{'role': 'user', 'content': 'x'}] trailing", 0, ""),
    ("({'role': 'user', 'content': 'tuple'},)", 0, ""),
    ("[{'role': 'user', 'content': 'cut \\ud83d'}]", 1, "cut \ufffd"),
    ("[{'role': 'user', 'content': '\\ud83d\\ude00'}]", 1, "\U0001f600"),
    ("[" * 5000, 0, ""), (None, 0, ""), ("", 0, ""),
]


def test_messages_decode_as_python_reads_them(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in MESSAGE_TEXTS], "messages string")
    got = {r.messages: (r.message_count, r.user_message_preview) for r in extract.extract_messages(df).collect()}
    assert got == {text: (count, preview) for text, count, preview in MESSAGE_TEXTS}


DEEP = "{" + '"a":[' * 100_000
