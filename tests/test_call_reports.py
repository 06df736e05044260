"""Reports over all calls, the history of items and the erasure of devices, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from auditlake.operators import erasure, history
from auditlake.plans import feed_jobs
from auditlake.plans.workspace import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_in_two_runs_is_that_of_one(spark, folder, request, scratch):
    data_dir = request.getfixturevalue(folder)
    changes = Tables(spark, data_dir).change_records()
    for share in (0.3, 0.7):
        split = changes.approxQuantile("seq", [share], 0)[0]
        root = f"{scratch}/{share}"
        history.extend_history(changes.where(f"seq <= {split}"), root)
        for _ in range(2):  # the second time as after a failure
            history.extend_history(changes.where(f"seq > {split}"), root, run=1)
        whole = feed_jobs.item_history(spark, data_dir)
        assert sorted(map(repr, history.read_history(spark, root, 1).collect())) == sorted(map(repr, whole.collect()))
    live = {(r.id, r.start_time, r.seq) for r in whole.where("ended_by is null").collect()}
    assert live == {(r.id, r.start_time, r.last_seq) for r in feed_jobs.merge_items_snapshot(spark, data_dir).collect()}


def test_devices_follow_their_latest_assignment(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [("a", "t", early), ("a", "u", late), ("b", "u", early), ("b", "t", late), ("c", "t", late), ("c", "u", late), ("", "t", late), (None, "t", late)]
    assigned = spark.createDataFrame(rows, "device_id string, team_id string, assigned_at timestamp_ntz")
    assert {r.device_id for r in erasure.devices_of(assigned, "t").collect()} == {"b", "c"}
