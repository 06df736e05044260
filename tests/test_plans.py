"""Physical plans of the hot paths: what reaches the scan, and how many shuffles run.

Search must push its bounds and filters into the Parquet reader, read no raw
text for a list page and run without any exchange; on a log filed by start
day it must also prune day folders. Ingest must shuffle once and decode the
Python literals in a single Arrow pass.
"""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from auditlake.operators import ingest, rows, search
from auditlake.plans import log_jobs
from auditlake.plans.workspace import Tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scan_sections(plan: str) -> list[str]:
    return [s for s in plan.split("\n\n") if re.match(r"\(\d+\) Scan parquet", s.strip())]


def test_flagship_search_is_a_pushed_down_top_k(spark, sf001):
    plan = plan_text(log_jobs.search_calls(spark, sf001))
    assert "Exchange" not in plan
    assert "TakeOrderedAndProject" in plan
    (scan,) = scan_sections(plan)
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "raw_" not in read_schema
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    for bound in ("GreaterThanOrEqual(start_time,2026-02-02)", "LessThan(start_time,2026-02-16)",
                  "EqualTo(has_tool_calls,true)", "GreaterThanOrEqual(total_tokens,1000)"):
        assert bound in pushed


def test_search_prunes_day_folders_of_an_ingested_log(spark, sf001, scratch):
    root = os.path.join(scratch, "ingested")
    ingest.ingest_batch(Tables(spark, sf001).change_records(), root)
    log = ingest.read_log(spark, root)
    plan = plan_text(search.search(log, log_jobs.FLAGSHIP, prune_partitions=True))
    (scan,) = scan_sections(plan)
    partition_filters = next(line for line in scan.splitlines() if line.startswith("PartitionFilters"))
    assert "concat_ws" in partition_filters and "2026-02-02" in partition_filters
    assert "Exchange" not in plan


def test_ingest_shuffles_once_and_decodes_in_one_pass(spark, sf001):
    plan = plan_text(ingest.log_rows(Tables(spark, sf001).change_records()))
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert tree.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in tree


def test_daily_usage_aggregates_map_side(spark, sf001):
    plan = plan_text(log_jobs.daily_usage_by_model(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "partial_max" in plan


@pytest.mark.parametrize("max_repeated", [200_000, 0])
def test_only_repeated_texts_are_shuffled(spark, odd, max_repeated):
    texts = Tables(spark, odd).audit_log().select("id", "start_time", "raw_messages")
    once = rows.distinct_texts(texts, max_repeated)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, texts.distinct().collect()))
    assert once.count() < texts.count()
    plan = once._jdf.queryExecution().executedPlan().toString()
    # The rows that occur once are a branch without an exchange of its own.
    assert ("LeftAnti" in plan) == bool(max_repeated)
    assert "SortMergeJoin" not in plan
