"""Conversation threads against a plain search among all earlier requests."""

from __future__ import annotations

import datetime as dt

import pytest
from auditlake.operators.threads import conversation_threads

SCHEMA = "attempt_id long, received_at timestamp_ntz, session_id string, messages string"
NOON = dt.datetime(2026, 3, 1, 12)


def test_order_quotes_and_long_threads(spark):
    # Made-up requests: a thread that grows by one message an hour, then special cases in a session of their own.
    rows = [(i, NOON + dt.timedelta(hours=i), "long", str([{"role": "user", "content": str(j)} for j in range(i)])) for i in range(1, 40)]
    late, early = NOON + dt.timedelta(seconds=9), NOON
    rows += [
        (100, late, "s", "[{'role': 'user', 'content': 'a'}]"), (101, early, "s", '[{"content": "a", "role": "user"}, "b"]'),
        (102, late, "s", "[{'role': 'user', 'content': 'a'}, 'b', 'c']"), (103, late, "s", "[{'role': 'user', 'content': 'a'}, 'b', 'c']"),
        (104, late, "s", "[{'role': 'user', 'content': 'A'}, 'b']"), (105, late, "t", "[{'role': 'user', 'content': 'a'}, 'b']"),
        (106, late, "", "['a']"), (107, late, None, "['a']"), (108, late, "s", "[]"), (109, late, "s", "no list"), (110, late, "s", None),
    ]
    found = {r.attempt_id: tuple(r)[2:] for r in conversation_threads(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()}
    assert found == {1: (None, 1, 1), **{i: (i - 1, 1, 1) for i in range(2, 40)}, 100: (None, 100, 1), 101: (None, 101, 2),
                     102: (101, 101, 1), 103: (102, 101, 0), 104: (None, 104, 2), 105: (None, 105, 2)}


def test_requests_without_a_time_stand_alone(spark):
    rows = [(1, None, "s", "['a']"), (2, NOON, "s", "['a', 'b']"), (3, None, "s", "['a', 'b']")]
    assert sorted(tuple(r) for r in conversation_threads(spark.createDataFrame(rows, SCHEMA)).collect()) == [
        (1, "s", None, 1, 1), (2, "s", None, 2, 2), (3, "s", None, 3, 2)]
    assert conversation_threads(spark.createDataFrame([], SCHEMA)).collect() == []
