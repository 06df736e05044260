"""Stored search results, saved searches, and the files that ingest and migration write."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from auditlake.operators import ingest, lifecycle, search
from auditlake.plans import log_jobs
from auditlake.plans.workspace import Tables
from auditlake.sources import tables
from tests.test_plans import plan_text


def test_csv_cells_come_back_unchanged(spark, scratch):
    # Made-up cells that a careless CSV writer changes.
    cells = ["", " padded\t", 'a "quote"', '"', "back\\slash\\", '\\"', "two\nlines", "cr\r\nlf", "a,b", "日本語", "null"]
    df = spark.createDataFrame([(i, c, "2026-01-05") for i, c in enumerate(cells)], "n int, text string, export_date string")
    search.write_exports(df, scratch + "/out")
    back = search.read_exports(spark, scratch + "/out", "n int, text string, export_date date").orderBy("n").collect()
    assert [r.text for r in back] == cells


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_rows_equal_the_saved_searches(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    stored = log_jobs.saved_search_exports(spark, data_dir).collect()
    assert sum(r.row_count for r in stored) == log_jobs.run_saved_searches(spark, data_dir).count() > 0
    valid = log_jobs.validate_search_requests(spark, data_dir).where("status = 'ok'")
    assert sorted(r.request_id for r in stored) == sorted(r.request_id for r in valid.collect())


def test_results_expire_at_seven_days(spark):
    days = spark.createDataFrame([(dt.date(2026, 4, d),) for d in (8, 9, 20)], "export_date date")
    aged = lifecycle.result_ages(days, "2026-04-15").collect()
    assert [(r.age_days, r.expired) for r in aged] == [(7, True), (6, False), (-5, False)]


@pytest.mark.parametrize("broadcast", ["-1", "10485760"])
def test_saved_searches_join_on_equality(spark, sf001, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        plan = plan_text(log_jobs.run_saved_searches(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_last_week_is_the_same_with_and_without_pruning(spark, odd):
    log = log_jobs.unified_call_log(spark, odd)
    valid = log.where(F.try_to_date(F.substring("start_time", 1, 10), "yyyy-MM-dd").isNotNull())
    keys = ("rank", "start_time", "id", "end_time")
    page = log_jobs.search_last_week(spark, odd)
    assert "2026-03-28" in next(line for line in plan_text(page).splitlines() if line.startswith("PartitionFilters"))
    assert page.select(*keys).collect() == search.search(valid, log_jobs.LAST_WEEK).select(*keys).collect()


def test_a_day_is_one_file_and_a_busy_day_several(spark, sf001, scratch):
    t = Tables(spark, sf001)
    for name, rows_per_file in (("few", 1000), ("split", 3)):
        ingest.ingest_batch(t.change_records(), f"{scratch}/{name}", rows_per_file=rows_per_file)
        tables.write_audit_log(lifecycle.migrate_legacy_log(t.audit_log(), rows_per_file), f"{scratch}/{name}/old")
        for root in (f"{scratch}/{name}/logs", f"{scratch}/{name}/old"):
            files = [len(glob.glob(f"{day}/**/*.parquet", recursive=True)) for day in glob.glob(f"{root}/year=*/month=*/day=*")]
            assert max(files) == 1 if name == "few" else max(files) > 1


def test_rejects_that_are_not_json_have_no_id(spark, scratch):
    records = ['{"id": {"S": "a"}, "model": {"S": "m"}}', "{'id': {'S': 'b'}}", '{"id": {"S": "c"}} tail', '{"id": {"S": "d"}}}',
               '{"id": {"S": "e"}}]', '{"id": {"S": "f"}}, {}', '{"id": {"S": "g"', ""]
    rows = [("missing", r, "2026", "01", "02") for r in records]
    spark.createDataFrame(rows, "error string, raw_record string, year string, month string, day string").write.parquet(
        f"{scratch}/reject_log.parquet")
    (row,) = log_jobs.reject_log_summary(spark, scratch).collect()
    assert (row.rejects, row.with_id, row.models) == (len(records), 1, 1)


def _requests_without_a_day(spark):
    """A valid request for two days, and made-up ones whose days are blank, missing or no dates."""
    submitted = dt.datetime(2026, 4, 9, 8)
    asked = [(1, "2026-02-01", "2026-02-03"), (2, "", "2026-02-03"), (3, "2026-02-01", " "), (4, None, "2026-02-03"), (5, "2026-02-30", "soon")]
    return spark.createDataFrame([{"request_id": n, "submitted_at": submitted, "start_date": a, "end_date": b} for n, a, b in asked], tables.S.SEARCH_REQUESTS)


def _log_of_three_days(spark):
    times = [f"2026-02-0{day} 10:00:00.000000" for day in (1, 2, 3)]
    return spark.createDataFrame([{"id": f"call-{t[9]}", "start_time": t, "end_time": t, "model": "m", "total_tokens": 1} for t in times], tables.S.AUDIT_LOG)
