"""The stream that keeps live items, stopped and started between parts of the feed."""

from __future__ import annotations

from auditlake.operators import lifecycle
from auditlake.plans import stream_jobs
from auditlake.plans.workspace import Tables
from auditlake.streaming import jobs


def test_items_expire_across_restarts(spark, sf001, scratch):
    changes = Tables(spark, sf001).change_records()
    first, second = changes.approxQuantile("seq", [0.4, 0.8], 0)
    source, root = f"{scratch}/feed", f"{scratch}/items"
    # The last records come before those in the middle.
    for part in (f"seq <= {first}", f"seq > {second}", f"seq > {first} and seq <= {second}"):
        changes.where(part).coalesce(2).write.mode("append").parquet(source)
        jobs.run_to_end(jobs.item_expiry_stream(spark, source, root, f"{scratch}/checkpoint", max_files_per_trigger=1))
        read = spark.read.schema(changes.schema).parquet(source)
        clock = read.selectExpr("max(approx_arrival)").first()[0]
        live = lifecycle.expire_items(lifecycle.merge_snapshot(read), clock)
        assert {tuple(r) for r in jobs.read_live_items(spark, root).collect()} == {(r.id, r.start_time, r.ttl) for r in live.collect()}
    gone = {tuple(r) for r in jobs.read_gone_items(spark, root).collect()}
    assert any(r[3] for r in gone) and any(r[4] for r in gone)
    assert gone == {tuple(r) for r in stream_jobs.stream_item_expiry(spark, sf001).collect()}
