"""Searches that read little of a stored log: same results, fewer rows, days and files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from auditlake.functions import dates
from auditlake.operators import keyword_index, layout, search
from auditlake.plans import log_jobs
from auditlake.sources import tables
from tests.helpers import assert_same, spark_rows


def scan_metrics(df) -> dict[str, int]:
    """Runs ``df`` and returns what its file scans report, summed."""
    df.collect()
    found, todo = {}, [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
            continue
        if node.nodeName().endswith("QueryStage"):
            todo.append(node.plan())
            continue
        if node.nodeName().startswith("Scan parquet"):
            metrics = node.metrics()
            for name in ("numOutputRows", "numFiles", "numPartitions"):
                if metrics.contains(name):
                    found[name] = found.get(name, 0) + metrics.apply(name).value()
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return found


@pytest.fixture(scope="module")
def unified(spark, sf001):
    return log_jobs.unified_call_log(spark, sf001)


def test_lookup_skips_files_without_the_id(spark, unified):
    total = unified.count()
    wanted = unified.orderBy(F.xxhash64("id")).first()
    found = search.get_record(unified, wanted.id)
    assert found.first().id == wanted.id
    assert 0 < scan_metrics(search.get_record(unified, wanted.id))["numOutputRows"] < total / 10
    missing = search.get_record(unified, wanted.id[:-1] + "~")
    assert missing.count() == 0
    assert scan_metrics(missing)["numOutputRows"] < total / 10


def test_latest_page_reads_only_the_newest_days(spark, unified):
    dated = unified.where(dates.date_prefix(F.col("start_time")).isNotNull())
    for size in (5, 200):
        page = search.latest_page(unified, page_size=size)
        assert_same(spark_rows(page), spark_rows(search.newest_first(search.list_view(dated), size)), f"page of {size}")
        assert scan_metrics(page)["numPartitions"] <= len(search.stored_days(unified)) / 4


def test_latest_page_of_a_search(spark, unified):
    requests = [
        log_jobs.FLAGSHIP, log_jobs.MONTH_KEYWORD, search.SearchRequest("2026-01-01", "2026-05-01", keyword="no such words", page_size=3),
        search.SearchRequest("2030-01-01", "2031-01-01"), search.SearchRequest("2026-03-02", "2026-03-01"), search.SearchRequest("2026-02-01", "2026-03-01", page_size=0),
    ]
    for request in requests:
        want = search.search(unified, request, prune_partitions=True)
        assert_same(spark_rows(search.latest_page(unified, request)), spark_rows(want), repr(request))


def test_raw_texts_come_from_the_files_of_the_page(spark, unified, scratch):
    request = search.SearchRequest("2026-02-02", "2026-02-16", page_size=20)
    page = search.page_texts(unified, request, prune_partitions=True)
    full = search.newest_first(unified.where(request.predicate(True)), 20).select(page.columns)
    assert_same(spark_rows(page), spark_rows(full), "texts")
    files = unified.where(request.predicate(True)).select("*", F.col("_metadata.file_path").alias("file"))
    holding = {r.file for r in search.newest_first(files, 20).collect()}
    assert scan_metrics(page)["numFiles"] == len(holding) < len(unified.inputFiles()) / 4
    assert search.page_texts(unified, search.SearchRequest("2030-01-01", "2030-02-01")).count() == 0
    folder = os.path.join(scratch, "a folder with spaces")
    unified.where("month = '02'").coalesce(1).write.parquet(folder)
    copied = spark.read.schema(unified.schema).parquet(folder)
    assert_same(spark_rows(search.page_texts(copied, request)), spark_rows(full), "texts of another folder")


def test_clustered_days_keep_a_device_in_few_files(spark, unified, scratch):
    busy = unified.withColumns({"year": F.lit("2026"), "month": F.lit("03"), "day": F.lit("01")})  # all rows in one day
    layout.write_clustered(busy, scratch, rows_per_file=40)
    log = tables.read_audit_log(spark, scratch)
    assert len(log.inputFiles()) >= busy.count() // 40
    columns = [c for c in busy.columns if c not in ("tool_call_names",)]
    assert_same(spark_rows(log, columns), spark_rows(busy, columns), "rows")
    for column, most in (("device_id", 0.5), ("session_id", 0.5), ("model", 0.7)):
        values = [r[0] for r in busy.where(f"{column} != ''").groupBy(column).count().orderBy("count", column).select(column).collect()]
        read = [scan_metrics(log.where(F.col(column) == value).select("id", column))["numOutputRows"] for value in values[::max(1, len(values) // 4)]]
        assert sum(read) / len(read) < most * busy.count(), column


def test_keyword_index_rules_files_out(spark, unified, scratch):
    folder, index = os.path.join(scratch, "a log"), os.path.join(scratch, "index")
    tables.write_audit_log(unified.where("month = '03' and day < '20'"), folder)
    keyword_index.index_files(tables.read_audit_log(spark, folder), index)
    tables.write_audit_log(unified.where("month = '03' and day >= '20'"), folder)  # not in the index
    log = tables.read_audit_log(spark, folder)
    text = log.where("length(response_preview) > 60 and day < '20'").orderBy("id").first().response_preview
    keywords = [text[20:50], text[10:20].upper() + "%" + text[30:45], "Don't", "e_", "%", "no such words", "\u03a3\u0130", text[5:9] + "_" + text[10:14]]
    for literal in (False, True):
        for keyword in keywords:
            request = search.SearchRequest("2026-03-01", "2026-04-01", keyword=keyword, page_size=200, literal_keyword=literal)
            want = search.search(log, request)
            assert_same(spark_rows(keyword_index.indexed_search(log, index, request)), spark_rows(want), keyword)
    rare = search.SearchRequest("2026-03-01", "2026-04-01", keyword="no such words")
    unknown = len(tables.read_audit_log(spark, folder).where("day >= '20'").select("day").distinct().collect())
    assert unknown <= scan_metrics(keyword_index.indexed_search(log, index, rare))["numFiles"] < len(log.inputFiles())
