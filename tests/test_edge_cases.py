"""Edge cases of the field rules and operators on small rows built here.

All payloads below are made up for the tests; they only imitate the shape of
gateway objects.
"""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from auditlake.functions import dates
from auditlake.operators import enrich, extract, lifecycle, rows, search
from auditlake.sources.schemas import CHANGE_RECORDS


def one(spark, schema, values, fn):
    df = spark.createDataFrame([values], schema)
    return fn(df).first()


def test_usage_guard_and_none(spark):
    u = "Usage(max_completion_tokens=9, completion_tokens=2, prompt_tokens=None, prompt_tokens=5, "\
        "uncached_tokens=7, reasoning_tokens=99999999999999999999)"
    r = one(spark, "usage string", (u,), extract.extract_usage)
    assert (r.completion_tokens, r.prompt_tokens, r.total_tokens) == (2, 5, 0)
    assert r.cached_tokens == 7
    assert r.reasoning_tokens == 0


@pytest.mark.parametrize("response, reason, preview", [
    ("ModelResponse(choices=[Choices(finish_reason='stop', message=Message(content=\"it's fine\", role='assistant'))])",
     "stop", ""),
    ("Choices(finish_reason='tool_use', message=Message(content='', role='assistant', reasoning_content='x'))",
     "tool_use", ""),
    ("Choices(finish_reason=None, message=Message(content=None, role='a'), extra=Thing(content='later'))",
     "unknown", "later"),
    ("Message(content='line one\\nline two', role='assistant')", "unknown", "line one\\nline two"),
    ("garbage", "unknown", ""),
])
def test_response_preview_rules(spark, response, reason, preview):
    r = one(spark, "response string", (response,), extract.extract_response)
    assert (r.finish_reason, r.response_preview) == (reason, preview)


def test_preview_is_cut_to_500_code_points(spark):
    text = "😀" * 600
    r = one(spark, "response string", (f"message=Message(content='{text}', role='x')",), extract.extract_response)
    assert r.response_preview == "😀" * 500


def test_tool_names_rules(spark):
    call = "ChatCompletionMessageToolCall(function=Function(arguments='{{}}', name='{}'), id='t', type='function')"
    response = "tool_calls=[" + ", ".join(call.format(n) for n in ["b", "a", "b", "web-search", "c", "检索"]) + "]"
    r = one(spark, "response string", (response,), extract.extract_tool_calls)
    # web-search is skipped and its span runs on to the next tool's name.
    assert r.tool_names == ["b", "a", "c", "检索"]
    assert r.has_tool_calls


@pytest.mark.parametrize("messages, count, preview", [
    ("[{'role': 'user', 'content': 'first'}, {'role': 'assistant', 'content': 'x'}, "
     "{'role': 'user', 'content': [{'type': 'tool_result', 'content': 'r'}]}]", 3, "first"),
    ("[{'role': 'user', 'content': [{'type': 'text', 'text': 'a'}, {'type': 'text', 'text': 'b'}]}]", 1, "b"),
    ("[{'role': 'user', 'content': \"[{'type': 'text'}]\"}]", 1, "[{'type': 'text'}]"),
    ("[{'role': 'user', 'content': 'caf\\xe9 \\U0001f600', 'x': None, 'y': True},]", 1, "café 😀"),
    ("{'role': 'user', 'content': 'q'}", 0, ""),
    ("[1, {'role': 'user', 'content': 'q'}]", 2, "q"),
    ("not a literal", 0, ""),
])
def test_messages_rules(spark, messages, count, preview):
    r = one(spark, "messages string", (messages,), extract.extract_messages)
    assert (r.message_count, r.user_message_preview) == (count, preview)


@pytest.mark.parametrize("metadata, expected", [
    ("{'user_id': '{broken', 'headers': {'x-forwarded-for': ' 10.0.0.1 , 10.0.0.2'}}", ("", "", "10.0.0.1")),
    ("{'user_id': '{\"device_id\": \"d\", \"session_id\": null}', 'headers': {'X-Forwarded-For': '1.2.3.4'}}",
     ("d", "", "")),
    ("{'user_id': None, 'headers': {'x-forwarded-for': ['1.1.1.1']}}", ("", "", "")),
    ("['not', 'a', 'dict']", ("", "", "")),
])
def test_client_identity_rules(spark, metadata, expected):
    r = one(spark, "metadata string", (metadata,), extract.extract_client_ids)
    assert (r.device_id, r.session_id, r.source_ip) == expected


@pytest.mark.parametrize("start, parts", [
    ("2026-12-31 23:59:59.999999", ("2026", "12", "31")),
    ("2027-01-01 00:00:00.000001", ("2027", "01", "01")),
    ("2026-04-07T10:11:12.123Z", ("2026", "04", "07")),
    ("junk", ("2026", "05", "01")),
    ("2026-02-30 10:00:00", ("2026", "05", "01")),
    ("", ("2026", "05", "01")),
])
def test_partition_dates(spark, start, parts):
    df = spark.createDataFrame([(start,)], "s string")
    y, m, d = dates.partition_parts(F.col("s"), "2026-05-01")
    assert tuple(df.select(y, m, d).first()) == parts


def test_durations(spark):
    df = spark.createDataFrame([
        ("2026-01-01 00:00:00.5", "2026-01-01 00:00:01.2495"),
        ("2026-01-01 00:00:02", "2026-01-01 00:00:01.9995"),
        ("2026-01-01 00:00:00", "junk"),
    ], "start_time string, end_time string")
    assert [r.duration_ms for r in enrich.with_duration(df).collect()] == [749, 0, None]


def _log(spark, rows_):
    cols = "id string, start_time string, user_message_preview string, response_preview string, " \
           "has_tool_calls boolean, total_tokens long, model string"
    return spark.createDataFrame(rows_, cols)


def test_date_range_is_half_open_and_reversed_is_empty(spark):
    df = _log(spark, [(f"r{i}", s, "", "", False, 1, "m") for i, s in
                      enumerate(["2026-01-08 00:00:00.000000", "2026-01-22 00:00:00.000000", "2026-01-21 23:59:59"])])
    kept = search.filter_date_range(df, "2026-01-08", "2026-01-22").select("id").collect()
    assert sorted(r.id for r in kept) == ["r0", "r2"]
    assert search.filter_date_range(df, "2026-01-22", "2026-01-08").count() == 0
    with pytest.raises(ValueError):
        search.filter_date_range(df, "2026/01/08", "2026-01-22")


def test_keyword_wildcards_and_literals(spark):
    df = _log(spark, [("a", "t", "don't stop", "", False, 1, "m"), ("b", "t", "axb", "", False, 1, "m"),
                      ("c", "t", "a_b", "", False, 1, "m"), ("d", "t", "back\\slash", "", False, 1, "m")])
    assert {r.id for r in search.filter_keyword(df, "DON'T").collect()} == {"a"}
    assert {r.id for r in search.filter_keyword(df, "a_b").collect()} == {"b", "c"}
    assert {r.id for r in search.filter_keyword(df, "a_b", literal=True).collect()} == {"c"}
    assert {r.id for r in search.filter_keyword(df, "k\\s").collect()} == {"d"}
    assert search.filter_keyword(df, "select").count() == 0


def test_page_size_cap_and_refusal():
    assert search.effective_page_size(9999) == 200
    assert search.effective_page_size(None) == 50
    with pytest.raises(ValueError):
        search.effective_page_size(-1)


def test_pages_keep_ties_across_the_edge(spark):
    # 7 rows share one key, so a page edge falls inside the run of equal keys.
    data = [("same", "2026-02-03 00:00:00", "", "", False, 1, "m")] * 7 + \
           [(f"k{i}", f"2026-02-0{i % 9 + 1} 01:00:00", "", "", False, 1, "m") for i in range(20)]
    df = _log(spark, data).withColumn("end_time", F.lit("e"))
    request = search.SearchRequest("2026-02-01", "2026-03-01", page_size=4)
    pages = search.all_pages(df, request).collect()
    assert len(pages) == len(data)
    assert sorted((p.page, p.rank) for p in pages) == [(i // 4 + 1, i % 4 + 1) for i in range(len(data))]
    ordered = sorted(pages, key=lambda p: (p.page, p.rank))
    keys = [(p.start_time, p.id) for p in ordered]
    assert keys == sorted(keys, reverse=True)


def test_cache_pct_and_labels(spark):
    df = spark.createDataFrame([(29, 2000, "us.acme.big-opus-1-v1:0"), (5, 0, "gpt-4.1"), (20, 100, "Cloud-Sonnet")],
                               "cached_tokens long, prompt_tokens long, model string")
    out = enrich.with_model_labels(enrich.with_cache_pct(df)).collect()
    assert [r.cache_pct for r in out] == [1.5, 0.0, 20.0]
    assert [(r.model_family, r.model_label) for r in out] == [
        ("opus", "big-opus-1"), ("gpt", "1"), ("sonnet", "Cloud-Sonnet")]


def test_retention_boundary(spark):
    df = spark.createDataFrame([("2026", "01", "15"), ("2026", "01", "16"), ("20x6", "01", "01")],
                               "year string, month string, day string")
    out = {(r.day, r.age_days, r.expired) for r in lifecycle.partition_ages(df, "logs", "2026-04-15").collect()}
    assert out == {("15", 90, True), ("16", 89, False), ("01", None, False)}


def _changes(spark, events):
    rows_ = []
    for seq, name, key, end in events:
        keys = {"id": {"S": key, "N": None}, "startTime": {"S": "2026-01-01 00:00:00", "N": None}}
        image = None if name == "REMOVE" else {**keys, "endTime": {"S": end, "N": None}}
        rows_.append((seq, f"e{seq}", name, "s", 1, _dt.datetime(2026, 1, 1), keys, image))
    return spark.createDataFrame(rows_, CHANGE_RECORDS)


def test_snapshot_merge_law(spark):
    events = [(1, "INSERT", "a", "1"), (2, "INSERT", "b", "1"), (3, "MODIFY", "a", "2"), (4, "REMOVE", "b", ""),
              (5, "INSERT", "c", "1"), (6, "REMOVE", "c", ""), (7, "INSERT", "c", "3"), (7, "INSERT", "c", "3")]
    whole = lifecycle.merge_snapshot(_changes(spark, events))
    got = {(r.id, r.end_time, r.last_seq) for r in whole.collect()}
    assert got == {("a", "2", 3), ("c", "3", 7)}
    for cut in range(1, 8):
        first = lifecycle.merge_snapshot(_changes(spark, [e for e in events if e[0] < cut]))
        later = lifecycle.merge_snapshot(_changes(spark, [e for e in events if e[0] >= cut]), snapshot=first)
        assert {(r.id, r.end_time, r.last_seq) for r in later.collect()} == got


def test_latest_versions_combine_copies(spark):
    df = spark.createDataFrame([("a", "t", "1", 5), ("a", "t", "2", 7), ("a", "t", "2", 7), ("b", "t", "1", 1)],
                               "id string, start_time string, end_time string, total_tokens long")
    out = {(r.id, r.end_time, r.total_tokens) for r in rows.latest_versions(df).collect()}
    assert out == {("a", "2", 7), ("b", "1", 1)}
    assert rows.distinct_rows(df, ["id"]).count() == 3
