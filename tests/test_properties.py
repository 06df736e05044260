"""Property tests: generated literals decode as Python reads them; splits and pages lose nothing.

Each generated example is a whole batch of rows, so one Spark job checks many
values and the number of jobs stays small.
"""

from __future__ import annotations

import datetime as _dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from auditlake.operators import extract, lifecycle, rows, search
from auditlake.plans.workspace import Tables

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up conversation and client values; text may hold quotes, backslashes,
# line breaks and any code point, as user input does.
TEXT = st.text(max_size=700)
SCALAR = st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20), st.floats(allow_nan=False, allow_infinity=False), TEXT)
BLOCK = st.one_of(
    st.fixed_dictionaries({"type": st.sampled_from(["text", "image", "tool_result"]), "text": st.one_of(TEXT, SCALAR)}),
    st.dictionaries(st.sampled_from(["type", "text", "source"]), SCALAR, max_size=3),
    SCALAR,
)
MESSAGE = st.one_of(
    st.fixed_dictionaries({"role": st.sampled_from(["user", "assistant", "system", "tool"]),
                           "content": st.one_of(TEXT, st.lists(BLOCK, max_size=4), SCALAR)}),
    st.dictionaries(st.sampled_from(["role", "content", "name"]), SCALAR, max_size=3),
    SCALAR,
)
MESSAGES = st.one_of(st.lists(MESSAGE, max_size=6), st.tuples(MESSAGE), SCALAR)
IDS = st.one_of(
    st.builds(lambda d, s: '{"device_id": %s, "session_id": %s}' % (d, s),
              st.sampled_from(['"dev-1"', '"dév-2"', "7", "null", '""']),
              st.sampled_from(['"s-1"', '"s 2"', "[]", "null"])),
    TEXT,
)
METADATA = st.one_of(
    st.fixed_dictionaries({
        "user_id": st.one_of(IDS, SCALAR),
        "headers": st.one_of(
            st.fixed_dictionaries({"x-forwarded-for": st.one_of(
                st.builds(lambda a, b: f" {a}\t, {b}", st.ip_addresses().map(str), st.ip_addresses().map(str)),
                SCALAR)}),
            SCALAR),
    }),
    SCALAR,
)


def user_texts(messages) -> set[str]:
    """Every text that a user message of the conversation holds, cut as a preview is."""
    said = {""}
    for m in messages if isinstance(messages, list) else []:
        if isinstance(m, dict) and m.get("role") == "user":
            content = m.get("content")
            blocks = content if isinstance(content, list) else [{"text": content}]
            said |= {b["text"][:500] for b in blocks if isinstance(b, dict) and isinstance(b.get("text"), str)}
    return said


@SETTINGS
@given(st.lists(st.tuples(MESSAGES, METADATA, st.integers(0, 3)), min_size=20, max_size=40))
def test_generated_literals_decode_as_python_reads_them(spark, batch):
    # Every fourth conversation is cut short, as a truncated write would leave it.
    texts = [(i, repr(m)[:-1] if cut == 0 else repr(m), repr(d)) for i, (m, d, cut) in enumerate(batch)]
    df = spark.createDataFrame(texts, "n int, messages string, metadata string")
    for r in extract.extract_call_literals(df).collect():
        messages, metadata, cut = batch[r.n]
        assert r.message_count == (len(messages) if isinstance(messages, list) and cut else 0)
        assert r.user_message_preview in (user_texts(messages) if cut else {""})
        headers = metadata.get("headers") if isinstance(metadata, dict) else None
        address = headers.get("x-forwarded-for") if isinstance(headers, dict) else None
        assert r.source_ip == (address.split(",")[0].strip() if isinstance(address, str) else "")


@SETTINGS
@given(st.dates(_dt.date(2025, 12, 1), _dt.date(2026, 9, 1)), st.sampled_from(["logs", "rejects", "results"]))
def test_retention_split_is_a_partition(spark, sf001, as_of, kind):
    log = Tables(spark, sf001).audit_log()
    kept, expired = lifecycle.apply_retention(log, kind, as_of.isoformat())
    marked = [d.select(rows.fingerprint(d).alias("fp")) for d in (log, kept, expired)]
    all_fp, kept_fp, expired_fp = ([r.fp for r in m.collect()] for m in marked)
    assert sorted(kept_fp + expired_fp) == sorted(all_fp)


@SETTINGS
@given(st.integers(1, 200), st.dates(_dt.date(2026, 1, 1), _dt.date(2026, 3, 1)), st.integers(1, 60))
def test_pages_join_up_to_the_sorted_result(spark, sf001, page_size, start, days):
    log = Tables(spark, sf001).audit_log()
    request = search.SearchRequest(start.isoformat(), (start + _dt.timedelta(days=days)).isoformat(),
                                   page_size=page_size)
    pages = search.all_pages(log, request).orderBy("page", "rank").collect()
    assert [(r.page, r.rank) for r in pages] == [(i // page_size + 1, i % page_size + 1) for i in range(len(pages))]
    everything = log.where(request.predicate()).orderBy(*search.newest_first_order())
    assert [(r.start_time, r.id) for r in pages] == [(r.start_time, r.id) for r in everything.collect()]
    first = search.search(log, request).orderBy("rank").collect()
    assert [(r.start_time, r.id) for r in first] == [(r.start_time, r.id) for r in pages[:page_size]]


def test_keyword_wildcards_match_like_semantics(spark):
    # Made-up previews for the check.
    df = spark.createDataFrame(
        [("a%b", ""), ("axb", ""), ("", "A_B"), ("ab", "")], "user_message_preview string, response_preview string")
    hits = {r.user_message_preview + "|" + r.response_preview
            for r in df.where(search.keyword_predicate("a_b")).collect()}
    assert hits == {"a%b|", "axb|", "|A_B"}
    literal = {r.user_message_preview for r in df.where(search.keyword_predicate("a%b", literal=True)).collect()}
    assert literal == {"a%b"}
