"""Ingest laws: batch, incremental and streaming ingest write the same log, once."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.operators import ingest
from auditlake.plans import feed_jobs, stream_jobs
from auditlake.plans.workspace import Tables
from auditlake.sources import tables
from auditlake.sources.schemas import CHANGE_RECORDS, IMAGE, IMAGE_ATTRIBUTES, LOG_COLUMNS
from auditlake.streaming import jobs
from tests.helpers import assert_same, spark_rows


def _expected_log(spark, data_dir):
    rows = feed_jobs.normalize_items(spark, data_dir)
    parts = feed_jobs.partition_dates(spark, data_dir)
    valid = rows.where((F.col("id") != "") & (F.col("start_time") != ""))
    return valid.join(parts, "seq").select(*LOG_COLUMNS)


def test_batch_ingest_writes_valid_rows_once_and_reruns_idempotently(spark, sf001, scratch):
    changes = Tables(spark, sf001).change_records()
    first = ingest.ingest_batch(changes, scratch, run="april")
    again = ingest.ingest_batch(changes, scratch, run="april")
    log = ingest.read_log(spark, scratch)
    assert_same(spark_rows(log), spark_rows(_expected_log(spark, sf001)), "batch log")
    assert first == again
    assert first.processed == log.count()
    rejects = ingest.read_rejects(spark, scratch)
    assert first.errors == rejects.count() == feed_jobs.feed_rejects(spark, sf001).count()
    distinct_upserts = changes.where(F.col("event_name").isin("INSERT", "MODIFY")).select("seq").distinct().count()
    assert first.processed + first.errors == distinct_upserts


def test_runs_without_a_name_only_add_rows(spark, sf001, scratch):
    changes = Tables(spark, sf001).change_records()
    halves = [changes.where(f"seq % 2 = {k}") for k in (0, 1)]
    processed = [ingest.ingest_batch(half, scratch).processed for half in halves]
    assert ingest.read_log(spark, scratch).count() == sum(processed) == _expected_log(spark, sf001).count()


def test_records_that_arrive_later_on_an_ingested_day_are_added(spark, sf001, scratch):
    changes = Tables(spark, sf001).change_records()
    day = ingest.arrival_days(changes)[3]
    arrived = changes.where(F.to_date("approx_arrival") == day)
    want = ingest.log_rows(arrived).count()
    first = ingest.ingest_arrival_day(changes.where("seq % 2 = 0"), scratch, day)
    died = ingest.ingest_arrival_day(changes, scratch, day, commit=False)
    second = ingest.ingest_arrival_day(changes, scratch, day)
    third = ingest.ingest_arrival_day(changes, scratch, day)
    assert 0 < first.processed < want and died == second and third.processed == 0
    assert first.processed + second.processed == want == ingest.read_log(spark, scratch).count()


def test_stream_takes_files_in_any_order(spark, sf001, scratch):
    os.makedirs(os.path.join(scratch, "feed"))
    paths = _split_feed(sf001, os.path.join(scratch, "feed"))
    for age, path in enumerate(paths):  # the newest records are read first
        os.utime(path, (1_700_000_000 - age * 100,) * 2)
    root = os.path.join(scratch, "out")
    jobs.run_to_end(jobs.ingest_stream(spark, os.path.join(scratch, "feed"), root, os.path.join(scratch, "checkpoint"), max_files_per_trigger=1))
    assert_same(spark_rows(ingest.read_log(spark, root)), spark_rows(_expected_log(spark, sf001)), "log")


def test_rejects_keep_the_tagged_key_attributes(spark, odd):
    source = {r["seq"]: r for r in pq.read_table(f"{odd}/change_records.parquet").to_pylist()}
    rejects = feed_jobs.feed_rejects(spark, odd).collect()
    attribute = lambda r, k: (((r["new_image"] or {}).get(k) or {}).get("S")) or ""
    assert {r.seq for r in rejects} == {
        k for k, r in source.items() if r["event_name"] in ("INSERT", "MODIFY") and not (attribute(r, "id") and attribute(r, "startTime"))}
    assert len(rejects) == feed_jobs.feed_ingest_stats(spark, odd).agg(F.sum("errors")).first()[0]
    for row in rejects:
        image = source[row.seq]["new_image"] or {}
        want = {
            k: {t: v for t, v in image[k].items() if v is not None}
            for k in ("id", "startTime", "model", "call_type") if image.get(k) is not None
        }
        assert json.loads(row.raw_record) == want
        assert row.error == "Record missing required fields"


def test_incremental_ingest_equals_batch(spark, sf001):
    batch = feed_jobs.ingest_feed_batch(spark, sf001)
    incremental = feed_jobs.ingest_feed_incremental(spark, sf001)
    assert_same(spark_rows(incremental), spark_rows(batch), "incremental log")


def _split_feed(data_dir, folder, parts=4, redeliver=True):
    """Feed files in seq order, the last one also re-delivering rows of the first."""
    table = pq.read_table(f"{data_dir}/change_records.parquet").sort_by("seq")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if redeliver and i == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, 20)])
        paths.append(os.path.join(folder, f"part-{i:03d}.parquet"))
        pq.write_table(chunk, paths[-1])
    return paths


def test_stream_restart_and_replay_equal_batch(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(staged)
    os.makedirs(feed_dir)
    files = _split_feed(sf001, staged)
    root, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    # First run sees half of the files, one file per micro-batch.
    for f in files[:2]:
        shutil.copy(f, feed_dir)
    jobs.run_to_end(jobs.ingest_stream(spark, feed_dir, root, checkpoint, max_files_per_trigger=1))
    # The last micro-batch is forgotten as if the job died before recording it;
    # the restart runs it again and must not repeat its rows.
    commits = sorted(os.listdir(os.path.join(checkpoint, "commits")), key=lambda s: (len(s), s))
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(os.path.join(checkpoint, "commits", last))
    crc = os.path.join(checkpoint, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    for f in files[2:]:
        shutil.copy(f, feed_dir)
    jobs.run_to_end(jobs.ingest_stream(spark, feed_dir, root, checkpoint, max_files_per_trigger=1))
    streamed = ingest.read_log(spark, root)
    batch = feed_jobs.ingest_feed_batch(spark, sf001)
    assert_same(spark_rows(streamed), spark_rows(batch), "streamed log")
    stats = spark.read.parquet(os.path.join(root, "stats")).agg(F.sum("processed"), F.sum("errors")).first()
    assert stats[0] == batch.count()
    assert stats[1] == feed_jobs.feed_rejects(spark, sf001).count()


def test_stream_aggregates_equal_batch(spark, sf001):
    batch = feed_jobs.ingest_feed_batch(spark, sf001)
    counts = batch.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("row_count"))
    assert_same(spark_rows(stream_jobs.stream_partition_counts(spark, sf001)), spark_rows(counts), "partitions")
    stats = feed_jobs.feed_ingest_stats(spark, sf001).where("errors > 0").select("batch_id", "errors")
    assert_same(spark_rows(stream_jobs.stream_reject_monitor(spark, sf001)), spark_rows(stats), "rejects")
    rows = feed_jobs.normalize_items(spark, sf001).where("id != '' and start_time != ''")
    latest = rows.groupBy("id", "start_time").agg(F.max_by(F.struct("model", "total_tokens"), "seq").alias("v"))
    usage = latest.groupBy(F.col("v.model").alias("model")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("v.total_tokens").cast("long").alias("total_tokens"))
    assert_same(spark_rows(stream_jobs.stream_live_usage_by_model(spark, sf001)), spark_rows(usage), "live usage")


def test_a_new_checkpoint_keeps_the_rows_of_an_earlier_one(spark, sf001, scratch):
    files = _split_feed(sf001, scratch, parts=2)
    root = os.path.join(scratch, "out")
    for k, path in enumerate(files):
        folder = os.path.join(scratch, f"half-{k}")
        os.makedirs(folder)
        shutil.copy(path, folder)
        jobs.run_to_end(jobs.ingest_stream(spark, folder, root, os.path.join(scratch, f"checkpoint-{k}")))
    assert_same(spark_rows(ingest.read_log(spark, root)), spark_rows(_expected_log(spark, sf001)), "log")


def _record(number, n, **image):
    """A change record made up for the tests, as a stream trigger delivers it."""
    attributes = {"id": {"S": f"call-{n}"}, "startTime": {"S": f"2026-04-0{n} 01:00:00.000000"}, **image}
    return {"eventName": "INSERT", "dynamodb": {"NewImage": attributes} | ({"SequenceNumber": number} if number else {})}


def test_envelope_records_count_once_by_their_whole_number(spark, scratch):
    long = [_record(f"10000000000000000000{n}", n) for n in range(1, 6)]  # 21 digits, more than a bigint holds
    unnumbered = [_record(None, n) for n in (1, 1, 2, 3, 4)]
    bodies = [{"Records": long}, {"Records": long[2:]}, {"Records": unnumbered}, {}, {"Records": None}, {"Records": {}}, [{"Records": long}], 5,
              {"Records": [{"eventName": "INSERT", "dynamodb": {"SequenceNumber": "7"}}, {"eventName": "REMOVE"}]}]
    texts = [json.dumps(b) for b in bodies] + ['{"Records": [' + json.dumps(_record("8", 1)), "", " no json", None]
    envelopes = spark.createDataFrame([(t,) for t in texts], "body string").repartition(3)
    stats = ingest.ingest_batch(tables.envelope_records(envelopes, "body"), scratch)
    assert (stats.processed, stats.errors) == (10, 1)
    ids = sorted(r.id for r in ingest.read_log(spark, scratch).collect())
    assert ids == sorted([f"call-{n}" for n in range(1, 6)] + [f"call-{n}" for n in (1, 1, 2, 3, 4)])


def _delivered(data_dir):
    """The records of all trigger envelopes, decoded with the json module: once per number, all without one."""
    records, seen = [], set()
    for text in pq.read_table(f"{data_dir}/trigger_events.parquet")["body"].to_pylist():
        body = json.loads(text)
        for r in (body.get("Records") or []) if isinstance(body, dict) else []:
            number = r["dynamodb"].get("SequenceNumber")
            if number is None or number not in seen:
                seen.add(number)
                image = r["dynamodb"].get("NewImage")
                tagged = image and {k: {t: v for t, v in image[k].items() if t in ("S", "N")} for k in IMAGE_ATTRIBUTES if k in image}
                records.append((len(records), r["eventName"], tagged))
    return records


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trigger_events_streamed_with_two_checkpoints(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("event_name", T.StringType()), T.StructField("new_image", IMAGE)])
    changes = spark.createDataFrame(_delivered(data_dir), schema)
    want = spark_rows(ingest.log_rows(changes))
    assert_same(spark_rows(stream_jobs.ingest_trigger_events(spark, data_dir)), want, "one stream")
    table, root = pq.read_table(f"{data_dir}/trigger_events.parquet"), os.path.join(scratch, "out")
    for k in range(2):
        source, middle = os.path.join(scratch, f"half-{k}"), table.num_rows // 2
        os.makedirs(source)
        for i in range(3):
            pq.write_table(table.slice(k * middle, middle + k * table.num_rows).take(list(range(i, middle + k * (table.num_rows - 2 * middle), 3))), f"{source}/{i}.parquet")
        events = tables.read_trigger_events(spark, source, streaming=True, max_files_per_trigger=1)
        jobs.run_to_end(jobs.ingest_changes(tables.envelope_records(events, "body"), root, os.path.join(scratch, f"checkpoint-{k}")))
    assert_same(spark_rows(ingest.read_log(spark, root)), want, "two checkpoints")
    stats = spark.read.parquet(os.path.join(root, "stats")).agg(F.sum("processed"), F.sum("errors")).first()
    assert tuple(stats) == (sum(want.values()), ingest.reject_rows(changes).count())


def test_a_day_of_a_filed_feed_reads_no_other_day(spark, scratch):
    arrivals = [dt.datetime(2026, 4, d, h) for d in (1, 2) for h in (0, 23)]
    start = {"startTime": {"S": "2026-04-01 10:00:00.000000"}}
    rows = [{"seq": i, "event_name": "INSERT", "approx_arrival": a, "new_image": {"id": {"S": f"call-{i}"}, **start}} for i, a in enumerate(arrivals)]
    changes = spark.createDataFrame(rows, T.StructType([T.StructField(f.name, f.dataType) for f in CHANGE_RECORDS]))
    filed = ingest.file_by_arrival(changes, scratch + "/arrivals")
    assert sorted(r.seq for r in filed.collect()) == [0, 1, 2, 3]
    for file in glob.glob(scratch + "/arrivals/arrival_day=2026-04-01/*.parquet"):
        with open(file, "wb") as damaged:
            damaged.write(b"made up for this test: no Parquet file")
    assert ingest.ingest_arrival_day(filed, scratch + "/log", "2026-04-02").processed == 2
    assert sorted(r.id for r in ingest.read_log(spark, scratch + "/log").collect()) == ["call-2", "call-3"]
