"""Jobs without SQL checked against brute-force Python over the same tables."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from auditlake.operators import reports
from auditlake.plans import feed_jobs, log_jobs
from auditlake.plans.workspace import Tables
from tests.helpers import assert_same, spark_rows


def _log(data_dir):
    return pq.read_table(f"{data_dir}/audit_log.parquet").to_pylist()


def _latest(log):
    best = {}
    for r in log:
        k = (r["id"], r["start_time"])
        if k not in best or r["end_time"] > best[k]["end_time"]:
            best[k] = r
    return list(best.values())


def _like(text, keyword):
    # LIKE '%kw%' with % and _ as wildcards, everything else literal.
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in keyword.lower())
    return re.search(pattern, (text or "").lower(), re.S) is not None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_saved_searches(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = _log(data_dir)
    checked = {r.request_id: r for r in log_jobs.validate_search_requests(spark, data_dir).collect()}
    expected = Counter()
    for q in pq.read_table(f"{data_dir}/search_requests.parquet").to_pylist():
        v = checked[q["request_id"]]
        if v.status != "ok":
            continue
        start, end = q["start_date"].strip(), q["end_date"].strip()
        hits = []
        for r in log:
            if not (start <= r["start_time"] < end):
                continue
            if any((q[c] or "").strip() and r[c] != (q[c] or "").strip()
                   for c in ("model", "call_type", "session_id", "device_id", "source_ip", "finish_reason")):
                continue
            if q["has_tool_calls"] and not r["has_tool_calls"]:
                continue
            if q["min_total_tokens"] is not None and r["total_tokens"] < q["min_total_tokens"]:
                continue
            kw = (q["keyword"] or "").strip()
            if kw and not (_like(r["user_message_preview"], kw) or _like(r["response_preview"], kw)):
                continue
            hits.append(r)
        hits.sort(key=lambda r: (r["start_time"], r["id"]), reverse=True)
        for i, r in enumerate(hits[: v.effective_page_size]):
            expected[(q["request_id"], i + 1, r["start_time"], r["id"])] += 1
    got = spark_rows(log_jobs.run_saved_searches(spark, data_dir), ["request_id", "rank", "start_time", "id"])
    assert_same(got, expected, f"saved searches on {folder}")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_detail_view_and_payload_sizes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = _log(data_dir)
    expected = Counter()
    for r in {tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in sorted(x.items())): x for x in log}.values():
        p, c = r["prompt_tokens"], r["cached_tokens"]
        pct = f"{((c * 2000 + p) // (2 * p)) / 10:.1f}" if p > 0 else "0"
        dash = lambda v: v if v else "—"
        expected[(r["id"], r["start_time"][:19], f"{p:,} / {r['completion_tokens']:,} / {r['total_tokens']:,}",
                  f"{c:,} ({pct}%)", dash(r["session_id"]), dash(r["device_id"]), dash(r["source_ip"]),
                  r["user_message_preview"] or "(empty)", r["response_preview"] or "(empty)")] += 1
    cols = ["id", "time", "tokens", "cached", "session", "device", "ip", "user_text", "response_text"]
    assert_same(spark_rows(log_jobs.detail_view(spark, data_dir), cols), expected, "detail view")

    sizes = {}
    for r in _latest(log):
        s = sizes.setdefault(r["model"], [0, 0, 0, 0, 0])
        m = len(r["raw_messages"])
        s[0] += 1
        s[1] = max(s[1], m)
        s[2] += m
        s[3] = max(s[3], len(r["raw_response"]))
        s[4] += m + len(r["raw_response"]) + len(r["raw_metadata"]) + len(r["raw_model_parameters"])
    for row in log_jobs.payload_sizes_by_model(spark, data_dir).collect():
        n, mx, total, mr, raw = sizes[row.model]
        assert (row.calls, row.max_messages_chars, row.max_response_chars, row.raw_chars) == (n, mx, mr, raw)
        assert math.isclose(row.avg_messages_chars, total / n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_reports_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    calls = _latest(_log(data_dir))
    exact = {}
    for r in calls:
        if re.match(r"^\d{4}-\d{2}-\d{2}", r["start_time"]):
            exact.setdefault(r["start_time"][:10], set())
            if r["device_id"]:
                exact[r["start_time"][:10]].add(r["device_id"])
    for row in log_jobs.approx_distinct_devices_daily(spark, data_dir).collect():
        truth = len(exact[row.day])
        assert abs(row.devices - truth) <= math.ceil(0.05 * truth)
    per_model = {}
    for r in reports._durations(Tables(spark, data_dir).audit_log()).collect():
        per_model.setdefault(r.model, []).append(r.duration_ms)
    for q in log_jobs.approx_latency_quantiles(spark, data_dir).collect():
        values = per_model[q.model]
        n = len(values)
        assert q.calls == n
        for p, v in zip((0.5, 0.95, 0.99), (q.p50_ms, q.p95_ms, q.p99_ms)):
            assert v in values
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - p - 0.01) * n


def test_export_writes_csv_with_header(spark, sf001):
    out = log_jobs.export_results(spark, sf001)
    page = log_jobs.search_calls(spark, sf001)
    assert out.count() == page.count()
    assert all(t == "string" for c, t in out.dtypes if c != "rank")
    first = out.orderBy("rank").first()
    assert first.tool_names.startswith("[") and first.has_tool_calls == "true"


def test_peek_is_contained_in_the_log(spark, odd):
    got = spark_rows(log_jobs.peek_calls(spark, odd))
    stored = Counter((r["id"], r["model"], r["start_time"], r["total_tokens"]) for r in _log(odd))
    assert sum(got.values()) == 5 and not (got - stored)


def test_unified_log_is_history_plus_feed(spark, sf001):
    unified = log_jobs.unified_call_log(spark, sf001)
    parts = spark_rows(log_jobs.migrate_legacy_log(spark, sf001)) + spark_rows(feed_jobs.ingest_feed_batch(spark, sf001))
    assert_same(spark_rows(unified), parts, "unified log")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_client_agents(spark, request, folder):
    import ast

    data_dir = request.getfixturevalue(folder)
    expected = {}
    for r in _latest(_log(data_dir)):
        try:
            meta = ast.literal_eval(r["raw_metadata"]) if r["raw_metadata"] else None
        except Exception:
            meta = None
        headers = meta.get("headers") if isinstance(meta, dict) else None
        agent = headers.get("user-agent") if isinstance(headers, dict) else None
        agent = agent if isinstance(agent, str) else ""
        e = expected.setdefault(agent, [0, 0, set(), set()])
        e[0] += 1
        e[1] += r["total_tokens"]
        if r["device_id"]:
            e[2].add(r["device_id"])
        e[3].add(r["model"])
    got = {row.user_agent: (row.calls, row.total_tokens, row.devices, row.models)
           for row in log_jobs.client_agents(spark, data_dir).collect()}
    assert got == {k: (v[0], v[1], len(v[2]), len(v[3])) for k, v in expected.items()}


def test_feed_log_rows_equal_the_written_log(spark, sf001):
    assert_same(spark_rows(feed_jobs.feed_log_rows(spark, sf001)),
                spark_rows(feed_jobs.ingest_feed_batch(spark, sf001)), "dry run")


def _current_items(data_dir):
    """Current item per key of the feed: last event by seq, REMOVE deletes."""
    last = {}
    for r in pq.read_table(f"{data_dir}/change_records.parquet").to_pylist():
        keys = r["keys"] or {}
        key_id = ((keys.get("id") or {}).get("S")) or ""
        key_start = (keys.get("startTime") or {}).get("S")
        if key_id == "" or key_start is None:
            continue
        k = (key_id, key_start)
        if k not in last or r["seq"] > last[k]["seq"]:
            last[k] = r
    return [(k, r) for k, r in last.items() if r["event_name"] in ("INSERT", "MODIFY")]


def _spend(image):
    import decimal

    text = ((image or {}).get("spend") or {}).get("N")
    try:
        value = decimal.Decimal(text.strip()) if isinstance(text, str) else None
    except decimal.InvalidOperation:
        return None
    return value if value is not None and value.is_finite() else None


def _team_at(assignments, device, ts):
    rows_ = sorted((a for a in assignments if a["device_id"] == device and a["assigned_at"] is not None),
                   key=lambda a: (a["assigned_at"], a["team_id"]))
    for a, b in zip(rows_, rows_[1:] + [None]):
        if a["assigned_at"] <= ts and (b is None or ts < b["assigned_at"]):
            return a["team_id"]
    return None


def _round(v):
    return float(f"{v:.9g}") if isinstance(v, float) else v
