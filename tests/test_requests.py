"""Retry loops and budget overruns against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from auditlake.operators import requests
from auditlake.plans.workspace import Tables

SCHEMA = ("attempt_id long, received_at timestamp_ntz, session_id string, device_id string, model string, "
          "messages string, status_code int, spend_micros long")
NOON = dt.datetime(2026, 3, 1, 12)


def at(seconds: float) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def replays(rows) -> set:
    """Retry loops found one request at a time."""
    sent = defaultdict(list)
    for r in {r.attempt_id: r for r in rows}.values():
        if r.session_id and r.messages:
            sent[r.session_id, r.messages].append(r)
    found = set()
    for group in sent.values():
        group.sort(key=lambda r: (r.received_at, r.attempt_id))
        loop = []
        for r in [*group, None]:
            if loop and (r is None or r.received_at - loop[-1].received_at > dt.timedelta(seconds=300)):
                if len(loop) > 1:
                    failed = sum(x.status_code is None or x.status_code >= 400 for x in loop)
                    found.add((loop[0].attempt_id, loop[0].session_id, loop[0].received_at, loop[-1].received_at, len(loop), failed))
                loop = []
            loop.append(r)
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replays_match_a_plain_loop(spark, folder, request):
    table = Tables(spark, request.getfixturevalue(folder)).gateway_requests()
    expected = replays(table.collect())
    assert expected
    assert {tuple(r)[:6] for r in requests.session_replays(table).collect()} == expected


def test_a_loop_crosses_hours_and_ends_after_the_gap(spark):
    # Made-up requests; the third comes exactly 300 seconds after the second, the fourth a microsecond later than that.
    text = "[{'role': 'user', 'content': 'again'}]"
    times = [at(3500), at(3590), at(3890), at(4190.000001), at(4200)]
    rows = [(i, t, "s", None, "m", text, 500 if i == 1 else 200, 0) for i, t in enumerate(times, 1)]
    rows += [rows[0], (9, at(3501), "s", None, "m", text + " ", 200, 0), (10, at(0), "", None, "m", text, 200, 0)]
    found = requests.session_replays(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.first_attempt_id, r.attempts, r.failed, r.user_text) for r in found} == {(1, 3, 1, "again"), (4, 2, 0, "again")}


def overruns(rows, assigned, teams) -> set:
    """Budgets followed one request at a time."""
    budgets = {t.team_id: t.max_budget for t in teams if t.max_budget is not None and not math.isnan(t.max_budget)}
    spent = defaultdict(list)
    for r in {r.attempt_id: r for r in rows}.values():
        holders = [(a.assigned_at, a.team_id) for a in assigned if r.device_id and a.device_id == r.device_id and a.assigned_at <= r.received_at]
        if holders and max(holders)[1] in budgets:
            spent[max(holders)[1], r.received_at.strftime("%Y-%m")].append((r.received_at, r.attempt_id, r.spend_micros))
    found = set()
    for (team, month), items in spent.items():
        total, over, late, late_spend = 0, None, 0, 0
        for when, _, spend in sorted(items):
            if over:
                late, late_spend = late + 1, late_spend + spend
            total += spend
            if not over and total > round(budgets[team] * 1_000_000):
                over = when
        found.add((team, month, total, over, late, late_spend))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_overruns_match_a_plain_loop(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    # Small budgets, so that some run out in every folder.
    teams = t.teams().selectExpr("team_id", "max_budget / 50 AS max_budget")
    expected = overruns(t.gateway_requests().collect(), t.device_teams().collect(), teams.collect())
    assert any(row[3] for row in expected)
    found = requests.team_budget_overruns(t.gateway_requests(), t.device_teams(), teams)
    assert {tuple(r) for r in found.collect()} == expected


def test_endless_and_missing_budgets(spark):
    rows = [(1, NOON, None, "d", "m", None, 200, 5), (2, at(1), None, "e", "m", None, 200, 5), (3, at(1), None, "", "m", None, 200, 5)]
    assigned = spark.createDataFrame([("d", "a", at(-1)), ("e", "b", at(-1))], "device_id string, team_id string, assigned_at timestamp_ntz")
    teams = spark.createDataFrame([("a", math.inf), ("b", math.nan), ("c", None)], "team_id string, max_budget double")
    found = requests.team_budget_overruns(spark.createDataFrame(rows, SCHEMA), assigned, teams).collect()
    assert [tuple(r) for r in found] == [("a", "2026-03", 5, None, 0, 0)]
